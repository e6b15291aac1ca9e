"""Updates of stored films from made-up responses, some of which arrive late."""

import json

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.operators import updates as U
from reelhouse.session import new_work_dir
from reelhouse.sources.warehouse import Warehouse

STORED = {
    "genre": [(1, "Drama"), (2, "Comedy")],
    "movie": [(7, "Old"), (8, "Alone")],
    "movie_genre": [(7, 1), (8, 1)],
    "actor": [(70, "Ann"), (71, "Bob")],
    "director": [(90, "Dee")],
    "movie_cast": [(70, "x", 0, 7), (71, "y", 0, 8)],
    "movie_direction": [(90, None, 7)],
    "review": [(7, "s", "t", 5.0, "a", None, 1.0, 0.0), (7, "s", "t", 5.0, "a", None, 2.0, 0.0)],
}
RESPONSES = [  # endpoint, day of the fetch, body, in order of arrival
    ("movie", 5, {"id": 7, "title": "New", "genres": [{"id": 2}, {"id": 3}]}),
    ("movie", 3, {"id": 7, "title": "Late", "genres": [{"id": 1}]}),
    ("movie", 9, {"id": 9, "title": "Not stored"}),
    ("genres", 5, {"genres": [{"id": 1, "name": "Drama"}, {"id": 2, "name": "Comedies"}, {"id": 3, "name": "War"},
                              {"id": 4, "name": "g" * 21}]}),
    ("genres", 4, {"genres": [{"id": 2, "name": "Late"}, {"id": 3, "name": "Late"}]}),
    ("credits", 5, {"id": 7, "cast": [{"id": 70, "character": "z", "order": 0}, {"id": 72, "order": 1}, {"id": 73, "order": 2}],
                    "crew": [{"id": 91, "job": "Director"}, {"id": 92, "job": "Editor"}]}),
    ("credits", 4, {"id": 7, "cast": []}),
    ("credits", 5, {"id": 9, "cast": [{"id": 74, "order": 0}]}),
    *[("person", 5, {"id": i, "name": name}) for i, name in (
        (70, "Ann B."), (71, "b" * 101), (72, "Cy"), (74, "Of another film"), (91, "Eli"), (92, "Editor"))],
    ("person", 4, {"id": 70, "name": "Late"}),
]
CHANGES = {  # stored before, inserted, updated, deleted, stored after
    "genre": (2, 1, 1, 0, 3), "movie": (2, 0, 1, 0, 2), "movie_genre": (2, 2, 0, 1, 3), "actor": (2, 1, 1, 0, 3),
    "director": (1, 1, 0, 0, 2), "movie_cast": (2, 2, 0, 1, 3), "movie_direction": (1, 1, 0, 1, 1), "review": (2, 0, 0, 1, 1),
}


def _table(spark, name, rows):
    schema = S.warehouse_schema(name)
    return spark.createDataFrame([(*r, *[None] * (len(schema) - len(r))) for r in rows], schema)


def _responses(spark, rows):
    rows = [(i, 1, endpoint, str(i), 200, f"2024-03-{day:02} 00:00:00", json.dumps(body))
            for i, (endpoint, day, body) in enumerate(rows, start=1)]
    df = spark.createDataFrame(rows, "response_id long, run_id long, endpoint string, request_key string, status int, "
                                     "fetched_at string, body string")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def _update(spark, folder, responses, reviews):
    wh = Warehouse(spark, folder)
    newest = U.newest_responses(_responses(spark, responses), wh.read("movie").select("movie_id"), new_work_dir(spark, "newest"))
    return {r["table_name"]: tuple(r)[1:] for r in U.update_warehouse(wh, newest, _table(spark, "review", reviews))}


def test_newest_values_replace_stored_ones(spark, tmp_path):
    folder = str(tmp_path / "warehouse")
    wh = Warehouse(spark, folder)
    for name, rows in STORED.items():
        wh.append(name, _table(spark, name, rows), 1)
    wh.write("_loads", spark.createDataFrame([("genre", 2, 0, 0, 1)], "table_name string, loaded long, skipped long, rejected long, batch_id long"))
    wh.commit(1)
    reviews = [(7, "s", "t", 5.0, "a", None, 2.0, 0.0), (9, "s", "t", 5.0, "a", None, 2.0, 0.0)]
    assert _update(spark, folder, RESPONSES, reviews) == CHANGES
    wh = Warehouse(spark, folder)
    found = {name: {tuple(r)[:len(STORED[name][0])] for r in wh.read(name).collect()} for name in STORED}
    assert found == {
        "genre": {(1, "Drama"), (2, "Comedies"), (3, "War")}, "movie": {(7, "New"), (8, "Alone")},
        "movie_genre": {(7, 2), (7, 3), (8, 1)}, "actor": {(70, "Ann B."), (71, "Bob"), (72, "Cy")},
        "director": {(90, "Dee"), (91, "Eli")}, "movie_cast": {(70, "z", 0, 7), (72, None, 1, 7), (71, "y", 0, 8)},
        "movie_direction": {(91, None, 7)}, "review": {reviews[0]}}
    assert sorted((r["table_name"], r["reason"]) for r in wh.rejects().collect()) == [
        ("actor", "too_long"), ("genre", "too_long"), ("movie_cast", "foreign_key")]
    assert wh.load_counts().count() == 1 and 1 in wh.batches()
    # Nothing new has been fetched: whatever order the responses arrived in, a second update changes nothing.
    assert _update(spark, folder, RESPONSES[::-1], reviews) == {
        name: (after, 0, 0, 0, after) for name, (*_, after) in CHANGES.items()}


def test_an_update_that_fails_changes_nothing(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "warehouse")
    wh = Warehouse(spark, folder)
    wh.append("movie", _table(spark, "movie", STORED["movie"]), 1)
    wh.commit(1)

    def stop(*batches):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(Warehouse, "commit", lambda self, *batches: stop(*batches))
    with pytest.raises(RuntimeError):
        _update(spark, folder, RESPONSES, [])
    assert {r["title"] for r in Warehouse(spark, folder).read("movie").collect()} == {"Old", "Alone"}
