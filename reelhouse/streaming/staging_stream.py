"""Streaming loads: fetched pages and API responses arriving as files.

Both jobs read landing folders with Structured Streaming (declared schemas,
a checkpoint of processed files, ``availableNow`` triggers) and handle each
micro-batch in ``foreachBatch``:

* a micro-batch is read, parsed and appended once, and reads nothing that earlier
  ones stored, so the work grows with the input alone;
* every write of micro-batch ``k`` goes to partitions keyed by ``k`` and
  replaces them, so a micro-batch replayed after a crash rewrites its own
  output instead of adding to it;
* state lives in those Parquet partitions, not in executor memory, and a
  restarted query resumes from its checkpoint.

There is no watermark: pages stored long after they were fetched still count.

Rows that belong together may arrive in any order and in different micro-batches: a
review before its film's details, a person before the credits that name them, a film
under a new id. So staged rows are merged when the stream has caught up: the eight
tables are then built from all staged rows, as from one batch. Until its film's
details arrive, a review waits in staging under its site id.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.operators import pages as P
from reelhouse.operators import tables as TB
from reelhouse.operators.tracking import REVIEW_IDENTITY
from reelhouse.plans.ingest import staged_columns
from reelhouse.plans.load_jobs import table_counts, write_tables
from reelhouse.session import ship_package
from reelhouse.sources import payloads as J
from reelhouse.sources.warehouse import read_or_empty, write_partition

_FIELD_TYPES = {f.name: f.dataType for t in ("review_pages", "api_payloads") for f in S.RAW_SCHEMAS[t].fields}

_ENVELOPE = ["kind", "row_id", "run_id", "fetch_id", "imdb_id", "page_no", "fetched_at", "html",
             "endpoint", "request_key", "status", "body"]


def _envelope(df: DataFrame, kind: str, row_id: str) -> DataFrame:
    cols = []
    for name in _ENVELOPE:
        if name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif name == "row_id":
            cols.append(F.col(row_id).alias("row_id"))
        elif name in df.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast(_FIELD_TYPES[name]).alias(name))
    return df.select(*cols)


def raw_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """Review pages and API responses from their landing folders as one stream of envelopes."""
    pages = (spark.readStream.schema(S.RAW_SCHEMAS["review_pages"]).option("maxFilesPerTrigger", max_files)
             .parquet(os.path.join(landing, "review_pages")))
    payloads = (spark.readStream.schema(S.RAW_SCHEMAS["api_payloads"]).option("maxFilesPerTrigger", max_files)
                .parquet(os.path.join(landing, "api_payloads")))
    return envelopes(pages, payloads)


def _pages_of(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("kind") == "page").select(
        F.col("row_id").alias("page_id"), "fetch_id", "run_id", "imdb_id", "page_no", "fetched_at", "html")


def _payloads_of(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("kind") == "payload").select(
        F.col("row_id").alias("response_id"), "run_id", "endpoint", "request_key", "status", "fetched_at", "body")


# Staged collections of the stream. People are staged once, whatever their
# role; actors and directors are told apart by the credits that name them.
STREAM_COLLECTIONS = {
    "movie_genres": "movie_genres", "movie_details": "movie_details", "movie_reviews": "movie_reviews",
    "movie_actor_credits": "movie_actor_credits", "people": "actor_details",
    "movie_director_credits": "movie_director_credits",
}


class StreamStaging:
    """Staged rows of the stream, one partition per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        write_partition(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.path(name))

    def read(self, name: str) -> DataFrame:
        schema = S.STAGING_SCHEMAS[STREAM_COLLECTIONS[name]] + ", batch_id BIGINT"
        return read_or_empty(self.spark, self.path(name), schema)


def stage_micro_batch(staging: StreamStaging, batch: DataFrame, batch_id: int) -> None:
    """Extract and decode one micro-batch's raw rows into the seven staging collections."""
    api = _payloads_of(batch)
    credits = J.decode_credits(api)
    collections = {
        "movie_genres": J.decode_genres(api),
        "movie_details": J.decode_movie_details(api).where(~F.col("corrupt")),
        "movie_reviews": P.review_fields(P.review_blocks(P.review_pages_read(_pages_of(batch)))),
        "movie_actor_credits": J.explode_cast(credits),
        "people": J.decode_people(api),
        "movie_director_credits": J.explode_directors(credits),
    }
    for name, schema_name in STREAM_COLLECTIONS.items():
        staging.write(name, collections[name].select(*[F.col(f"`{c}`") for c in staged_columns(schema_name)]),
                      batch_id)


def staged_tables(staging: StreamStaging) -> dict[str, DataFrame]:
    """The eight warehouse tables, built from all rows staged so far."""
    rows = {name: staging.read(name).drop("batch_id") for name in STREAM_COLLECTIONS}
    people = rows.pop("people")
    for role, credits in (("actor", rows["movie_actor_credits"]), ("director", rows["movie_director_credits"])):
        rows[f"{role}_details"] = people.join(credits.where(F.col("id").isNotNull()).select("id").distinct(), "id", "left_semi")
    return TB.build_tables(TB.Batch.conformed(rows))


def envelopes(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Raw pages and responses in the stream's envelope shape (for batch input or tests)."""
    return _envelope(pages, "page", "page_id").unionByName(_envelope(payloads, "payload", "response_id"))


def stream_staging_load(spark: SparkSession, landing: str, work: str, max_files: int = 1) -> DataFrame:
    """Stage every file that has landed, micro-batch by micro-batch, then write the eight tables; their row counts.

    Calling it again later picks up only files that landed since (the
    checkpoint under ``work`` records what was processed) and writes the tables anew.
    """
    ship_package(spark)
    staging = StreamStaging(spark, os.path.join(work, "staging"))
    query = (raw_stream(spark, landing, max_files).writeStream
             .foreachBatch(lambda batch, batch_id: stage_micro_batch(staging, batch, batch_id))
             .option("checkpointLocation", os.path.join(work, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table_counts(write_tables(staged_tables(staging), os.path.join(work, "tables", uuid.uuid4().hex)))


# ------------------------------------------------------------ review stats

def stream_review_stats(spark: SparkSession, landing: str, work: str, max_files: int = 1) -> DataFrame:
    """Per film: distinct fetches, distinct reviews and latest fetch time over all landed review pages."""
    ship_package(spark)
    state = os.path.join(work, "state")
    fetch_path, review_path = os.path.join(state, "fetches"), os.path.join(state, "reviews")
    fetch_schema = "imdb_id STRING, fetch_id BIGINT, fetched_at TIMESTAMP, batch_id BIGINT"
    review_schema = "imdb_id STRING, digest STRING, batch_id BIGINT"

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.select("page_id", "fetch_id", "run_id", "imdb_id", "page_no", "fetched_at", "html")
        fetches = pages.groupBy("imdb_id", "fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
        # Digests tell reviews apart, so that counting them later moves no texts.
        reviews = P.review_fields(P.review_blocks(P.review_pages_read(pages))).select(
            "imdb_id", TB.row_digest(REVIEW_IDENTITY).alias("digest")).distinct()
        write_partition(fetches.withColumn("batch_id", F.lit(batch_id).cast("bigint")), fetch_path)
        write_partition(reviews.withColumn("batch_id", F.lit(batch_id).cast("bigint")), review_path)

    pages = (spark.readStream.schema(S.RAW_SCHEMAS["review_pages"]).option("maxFilesPerTrigger", max_files)
             .parquet(os.path.join(landing, "review_pages")))
    query = (pages.writeStream.foreachBatch(handle)
             .option("checkpointLocation", os.path.join(work, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    fetches = read_or_empty(spark, fetch_path, fetch_schema)
    reviews = read_or_empty(spark, review_path, review_schema)
    per_film = fetches.groupBy("imdb_id").agg(F.countDistinct("fetch_id").alias("fetches"),
                                              F.max("fetched_at").alias("last_fetched_at"))
    counted = reviews.select("imdb_id", "digest").distinct().groupBy("imdb_id").agg(F.count(F.lit(1)).alias("reviews"))
    return per_film.join(counted, "imdb_id", "left").select(
        "imdb_id", "fetches", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"), "last_fetched_at")
