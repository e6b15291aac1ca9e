import datetime as dt
import json
import os

from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.operators import quality as Q
from reelhouse.plans.ingest import StagingStore
from reelhouse.plans.load import load_batch
from reelhouse.sources.warehouse import BatchStore, Warehouse


def _tables(spark, **rows):
    out = {}
    for t in S.WAREHOUSE_TABLES:
        out[t] = spark.createDataFrame(rows.get(t, []), S.warehouse_schema(t))
    return out


def _movie(mid, title="t"):
    return (mid, title, 0, None, None, 1.0, None, dt.date(2024, 1, 1), 0.0, 90, "Released", None, 5.0, 1.0)


def _counts(df):
    return {r["table_name"]: (r["loaded"], r["skipped"], r["rejected"]) for r in df.collect()}


def test_second_load_adds_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    tables = _tables(spark, genre=[(1, "Drama")], movie=[_movie(10)], movie_genre=[(10, 1), (10, None)],
                     review=[(10, "s", "t", None, "a", None, 1.0, 0.0), (10, "s", "t", None, "a", None, 1.0, 0.0)])
    first = _counts(load_batch(wh, tables, 1))
    assert first["genre"] == (1, 0, 0) and first["movie_genre"] == (2, 0, 0) and first["review"] == (2, 0, 0)
    second = _counts(load_batch(wh, tables, 2))
    assert all(v[0] == 0 for v in second.values())
    assert second["genre"] == (0, 1, 0) and second["movie_genre"] == (0, 2, 0)
    assert wh.read("movie_genre").count() == 2


def test_stored_rows_never_change(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load_batch(wh, _tables(spark, movie=[_movie(10, "old")]), 1)
    counts = _counts(load_batch(wh, _tables(spark, movie=[_movie(10, "new")]), 2))
    assert counts["movie"] == (0, 1, 0)
    assert [r["title"] for r in wh.read("movie").collect()] == ["old"]


def test_rejects_constraints_and_orphans(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    long_author = "x" * 101
    tables = _tables(spark, movie=[_movie(10)],
                     movie_cast=[(7, "c", 1, 10), (None, "c", 2, 10)],
                     review=[(10, "s", "t", None, long_author, None, 0.0, 0.0), (None, "s", "t", None, "a", None, 0.0, 0.0),
                             (99, "s", "t", None, "a", None, 0.0, 0.0)],
                     genre=[(1, "A"), (1, "B"), (2, "x" * 21)])
    counts = _counts(load_batch(wh, tables, 1))
    assert counts["genre"] == (0, 0, 3)
    assert counts["movie_cast"] == (1, 0, 1)
    assert counts["review"] == (1, 0, 2)
    reasons = {(r["table_name"], r["reason"]) for r in wh.rejects().collect()}
    assert ("review", "too_long") in reasons and ("review", "foreign_key") in reasons
    assert ("movie_cast", "foreign_key") in reasons and ("genre", "duplicate_key") in reasons


def test_failed_batch_is_invisible_and_replay_equals_clean_run(spark, tmp_path):
    tables = _tables(spark, genre=[(1, "Drama")], movie=[_movie(10)], movie_genre=[(10, 1)])
    clean = Warehouse(spark, str(tmp_path / "clean"))
    load_batch(clean, tables, 1)
    crashed = Warehouse(spark, str(tmp_path / "crashed"))
    crashed.append("genre", tables["genre"], 1)
    assert crashed.read("genre").count() == 0
    load_batch(crashed, tables, 1)
    load_batch(crashed, tables, 1)
    for t in S.WAREHOUSE_TABLES:
        assert sorted(map(tuple, crashed.read(t).collect())) == sorted(map(tuple, clean.read(t).collect()))


def test_rerun_without_rows_hides_rows_of_the_failed_attempt(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.append("genre", _tables(spark, genre=[(1, "Drama")])["genre"], 1)
    load_batch(wh, _tables(spark, movie=[_movie(10)]), 1)
    assert wh.read("genre").count() == 0 and wh.read("movie").count() == 1


def test_staging_a_run_again_replaces_collections_that_became_empty(spark, tmp_path):
    store = StagingStore(spark, str(tmp_path / "staging"))
    none = {n: spark.createDataFrame([], f"{S.STAGING_SCHEMAS[n]}, run_id BIGINT") for n in S.STAGING_COLLECTIONS}
    skipped = spark.createDataFrame([], "reason STRING, run_id BIGINT")
    genre = none["movie_genres"].schema
    rows = spark.range(2).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in genre if f.name != "run_id"], (F.col("id") + 1).alias("run_id"))
    store.write_runs([1, 2], none | {"movie_genres": rows}, skipped)
    store.write_runs([1], none, skipped)
    assert [(r["run_id"], r["collection"], r["rows"]) for r in store.counts().collect()] == [(2, "movie_genres", 1)]


def test_empty_batch_gives_empty_typed_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    counts = _counts(load_batch(wh, _tables(spark), 1))
    assert set(counts) == set(S.WAREHOUSE_TABLES) and all(v == (0, 0, 0) for v in counts.values())
    for t in S.WAREHOUSE_TABLES:
        assert wh.read(t).schema == S.warehouse_schema(t)
        assert os.path.isdir(os.path.join(str(tmp_path / "wh"), t))


def test_rejected_rows_keep_their_reason_and_content(spark):
    tables = _tables(spark, genre=[(1, "A"), (1, "x" * 21)], movie=[_movie(10)], movie_genre=[(10, 1), (10, 7), (None, 1)])
    broken = sorted((r["table_name"], r["reason"], json.loads(r["row"])["name"]) for r in Q.violating_rows(tables).collect())
    assert broken == [("genre", "duplicate_key", "A"), ("genre", "duplicate_key", "x" * 21), ("genre", "too_long", "x" * 21)]
    orphans = [(r["column_name"], r["missing_id"], json.loads(r["row"])) for r in Q.orphan_rows(tables).collect()]
    assert orphans == [("genre_id", 7, {"movie_id": 10, "genre_id": 7})]


def test_written_files_declare_types_keys_and_lengths(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.conform_tables()
    load_batch(wh, _tables(spark, movie=[_movie(10)]), 1)
    for table in S.WAREHOUSE_TABLES:
        stored = [(f.name, f.dataType.simpleString(), f.metadata.get("max_length"), f.metadata.get("key", False)) for f in wh.stored_schema(table)]
        assert stored == [(f.name, f.dataType.simpleString(), limit, S.PRIMARY_KEYS.get(table) == f.name)
                          for f, (_, _, limit) in zip(S.warehouse_schema(table), S.WAREHOUSE_COLUMNS[table], strict=True)]
    wrong = Warehouse(spark, str(tmp_path / "wrong"))
    wrong.write("genre", spark.createDataFrame([("1", "Drama", 1)], "genre_id STRING, name STRING, batch_id BIGINT"))
    assert wrong.stored_schema("genre")["genre_id"].dataType.simpleString() == "string"


def test_batches_are_written_in_few_files(spark, tmp_path):
    """Forty small batches whose rows lie in all tasks share one file, in which each one's rows are together."""
    store = BatchStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(0, 800, 1, 16).selectExpr("id", "id % 40 AS batch_id"))
    files = [f for _, _, names in os.walk(store.path("t")) for f in names if f.endswith(".parquet")]
    assert len(files) == 1
    assert store.written("t", "id BIGINT").count() == 800
    stored = [r["batch_id"] for r in store.written("t", "id BIGINT").collect()]
    assert stored == sorted(stored)


def test_replaying_one_batch_leaves_the_others_of_its_file(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(6).selectExpr("id", "id % 3 AS batch_id"))
    store.commit(0, 1)
    store.write("t", spark.range(10, 11).selectExpr("id", "1L AS batch_id"))
    store.commit(1)
    rows = store.committed_rows("t", "id BIGINT")
    assert sorted(map(tuple, rows.collect())) == [(0, 0), (3, 0), (10, 1)]
    assert [r["id"] for r in store.committed_rows("t", "id BIGINT", but=[0]).collect()] == [10]


def test_leaving_out_many_batches_takes_few_calls_to_spark(spark, tmp_path, monkeypatch):
    store = BatchStore(spark, str(tmp_path))
    store.write("t", spark.createDataFrame([(-1,), (2,), (7000,)], "batch_id BIGINT"))
    store.commit(-1, 2, 7000)
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k))
    rows = store.committed_rows("t", "v INT", but=[-1, *range(3, 5000)])
    assert len(calls) < 1000
    assert sorted(r["batch_id"] for r in rows.collect()) == [2, 7000]
