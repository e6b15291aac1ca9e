"""Which film ids are known and which keys are new, against plain Python."""

import datetime as dt

from reelhouse.operators import tracking as K
from reelhouse.plans import build_jobs
from tests import brute_force as bf

CUTOFF = dt.datetime(2024, 7, 1)


def test_crosswalk_keeps_every_film_ever_tracked(spark):
    """Made-up cohorts of three runs; the second gives a film another id, and drops one."""
    at = [dt.datetime(2024, 1, day) for day in (1, 8, 15)]
    cohorts = spark.createDataFrame(
        [(1, 30, "a", 1, at[0]), (1, 30, "b", 2, at[0]), (2, 10, "a", 5, at[1]), (3, 20, "a", 5, at[2]), (3, 20, "c", 3, at[2])],
        "seq INT, run_id BIGINT, imdb_id STRING, movie_id INT, started_at TIMESTAMP")
    got = {r["imdb_id"]: (r["movie_id"], r["first_run_id"], r["runs"]) for r in K.crosswalk(cohorts).collect()}
    assert got == {"a": (5, 30, 3), "b": (2, 30, 1), "c": (3, 20, 1)}
    assert {tuple(r) for r in K.crosswalk_before(cohorts, at[1]).collect()} == {("a", 1), ("b", 2)}


def _keys(payloads):
    """Ids of films with details, and of credited people with a response of their own."""
    found = {"movie": set(), "actor": set(), "director": set()}
    people = set()
    for r in payloads:
        body = bf.json_object(r["body"]) if r["status"] == 200 else None
        if body is None or bf.as_int(body.get("id")) is None:
            continue
        if r["endpoint"] == "movie":
            found["movie"].add(body["id"])
        elif r["endpoint"] == "person":
            people.add(body["id"])
        elif r["endpoint"] == "credits":
            found["actor"] |= {c.get("id") for c in body.get("cast") or []}
            found["director"] |= {c.get("id") for c in body.get("crew") or [] if c.get("job") == "Director"}
    return {("movie", i) for i in found["movie"]} | {(kind, i) for kind in ("actor", "director") for i in found[kind] & people}


def test_only_keys_that_are_not_stored_are_new(spark, odd):
    payloads = bf.distinct_by(bf.rows(odd, "api_payloads"), "response_id")
    stored = _keys(r for r in payloads if r["fetched_at"].replace(tzinfo=None) < CUTOFF)
    want = _keys(payloads) - stored
    got = [tuple(r) for r in build_jobs.filter_new_rows(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == want and stored and want
