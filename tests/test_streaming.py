"""Streams against one batch, with replays, late rows and changed ids."""

import json

from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.plans import load_jobs
from reelhouse.sources.raw import read_raw
from reelhouse.streaming.staging_stream import StreamStaging, envelopes, staged_tables, stage_micro_batch, stream_staging_load


def _rows(tables):
    return {name: sorted(map(repr, table.collect())) for name, table in tables.items()}


def test_replayed_micro_batches_add_nothing_and_match_one_batch(spark, odd, tmp_path):
    pages, payloads = read_raw(spark, odd, "review_pages"), read_raw(spark, odd, "api_payloads")
    cut = payloads.agg(F.percentile_approx("response_id", 0.5)).first()[0]
    first = envelopes(pages.where(F.col("page_id") < cut), payloads.where(F.col("response_id") < cut))
    second = envelopes(pages.where(F.col("page_id") >= cut), payloads.where(F.col("response_id") >= cut))
    staging = StreamStaging(spark, str(tmp_path / "staging"))
    for number, batch in enumerate([first, first, second, second]):
        stage_micro_batch(staging, batch, number // 2)
    assert _rows(staged_tables(staging)) == _rows(load_jobs.transformed_tables(spark, odd))


def test_late_details_renamed_genres_and_changed_film_ids(spark, small, tmp_path):
    """One real review page, then made-up responses: its film's details, later a new id for it and another name of a genre."""
    landing = str(tmp_path / "landing")
    page = read_raw(spark, small, "review_pages").orderBy("page_id").limit(1)
    page.write.parquet(f"{landing}/review_pages")
    site_id = page.first()["imdb_id"]

    def arrive(*bodies):
        rows = [(n, 1, kind, "x", 200, None, json.dumps(body)) for n, kind, body in bodies]
        spark.createDataFrame(rows, S.RAW_SCHEMAS["api_payloads"]).coalesce(1).write.mode("append").parquet(f"{landing}/api_payloads")
        return {r["table_name"]: r["rows"] for r in stream_staging_load(spark, landing, str(tmp_path / "job")).collect()}

    first = arrive((1, "genres", {"genres": [{"id": 1, "name": "Drama"}]}))
    assert (first["genre"], first["review"]) == (1, 0)
    known = arrive((2, "movie", {"id": 5, "imdb_id": site_id, "title": "A"}))
    assert known["movie"] == 1 and known["review"] > 0
    moved = arrive((3, "movie", {"id": 6, "imdb_id": site_id, "title": "A"}), (4, "genres", {"genres": [{"id": 1, "name": "Dramas"}]}))
    assert (moved["genre"], moved["movie"], moved["review"]) == (2, 2, known["review"])
