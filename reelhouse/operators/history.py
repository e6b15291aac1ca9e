"""Dated versions of each film's details, from a store that keeps every response's values.

The store is a log: each load appends the values that its responses hold, as one
batch that shows whole or not at all. Versions follow from the log when it is read.
So late responses need no repair of earlier versions, which they may split or join,
and neither the order of loads nor a repeated load changes the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.operators import tables as TB
from reelhouse.sources import payloads as J
from reelhouse.sources.warehouse import BatchStore

DETAILS = S.warehouse_columns("movie")
SIGHTINGS = "fetched_at TIMESTAMP, response_id BIGINT, " + ", ".join(
    f"`{name}` {kind}" for name, kind, _ in S.WAREHOUSE_COLUMNS["movie"])


def detail_sightings(api: DataFrame) -> DataFrame:
    """The values of every usable details response: per film and fetch time, those of the last response."""
    details = J.decode_movie_details(api).where(~F.col("corrupt") & F.col("id").isNotNull())
    return last_of_each_time(TB.movie_values(details, by=["fetched_at", "response_id"]))


def last_of_each_time(sightings: DataFrame) -> DataFrame:
    row = F.struct(*sightings.columns)
    return sightings.groupBy("movie_id", "fetched_at").agg(F.max_by(row, "response_id").alias("r")).select("r.*")


def update_history(store: BatchStore, api: DataFrame) -> None:
    """Add the details in all responses that arrived since the last update, however old the responses are.

    Response ids increase with arrival. An update that fails leaves the store as it was.
    """
    newest = store.committed_rows("film_details", SIGHTINGS).agg(F.max("response_id")).first()[0]
    if newest is not None:
        api = api.where(F.col("response_id") > newest)
    batch_id = store.new_batch()
    store.begin()
    store.write("film_details", detail_sightings(api).withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    store.commit(batch_id)


def film_versions(store: BatchStore) -> DataFrame:
    """One row per film and version: ``valid_from``, ``valid_to`` (NULL for the current one) and the details.

    Windows hold one row for each response about a film.
    """
    seen = last_of_each_time(store.committed_rows("film_details", SIGHTINGS).drop("batch_id"))
    by_time = Window.partitionBy("movie_id").orderBy("fetched_at")
    seen = seen.withColumn("digest", TB.row_digest(DETAILS)).withColumn("before", F.lag("digest").over(by_time))
    starts = seen.where(F.col("before").isNull() | (F.col("before") != F.col("digest")))
    return starts.select("movie_id", F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(by_time).alias("valid_to"), *DETAILS[1:])
