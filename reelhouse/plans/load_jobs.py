"""Jobs that write the warehouse: transform, load, table creation, appends, deletes and reports."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse import session as Z
from reelhouse.operators import quality as Q
from reelhouse.operators import reports as R
from reelhouse.operators import tables as TB
from reelhouse.operators import updates as U
from reelhouse.plans.build_jobs import _raw
from reelhouse.plans.ingest import all_review_fields, batch_from_raw
from reelhouse.plans.load import load_batch
from reelhouse.sources import payloads as J
from reelhouse.sources.warehouse import Warehouse, read_or_empty


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table (empty ones included) with its declared types; return the written tables."""
    out = {}
    for name in S.WAREHOUSE_TABLES:
        path = os.path.join(folder, name)
        TB.conform(tables[name], name).write.mode("overwrite").parquet(path)
        out[name] = read_or_empty(tables[name].sparkSession, path, S.warehouse_schema(name))
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([tables[n].agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table_name"), "rows") for n in S.WAREHOUSE_TABLES])


def transformed_tables(spark: SparkSession, root: str, work: str | None = None) -> dict[str, DataFrame]:
    """All raw input as one batch, built into the eight tables and written under ``work``.

    The raw tables are only read; staging stays as it is.
    """
    work = work or Z.new_work_dir(spark, "transform")
    # Page copies give identical reviews, merged by the review table's distinct.
    batch = batch_from_raw(_raw(spark, root))
    return write_tables(TB.build_tables(batch), os.path.join(work, "tables"))


def transform_all(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the eight warehouse tables built from all input as one batch."""
    return table_counts(transformed_tables(spark, root))


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the built tables into an empty warehouse, then load them again: the replay adds nothing."""
    work = Z.new_work_dir(spark, "load")
    tables = transformed_tables(spark, root, work)
    wh = Warehouse(spark, os.path.join(work, "warehouse"))
    loads = [load_batch(wh, tables, n).withColumn("load", F.lit(n)) for n in (1, 2)]
    return _union(loads).select("table_name", "load", "loaded", "skipped", "rejected")


def update_all_films(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Give every stored film, its people, links and reviews their newest values; what changed in each table.

    ``home`` holds the ``warehouse`` to update; without it, all input is loaded into a new one
    first. Films that aren't stored are not added.
    """
    raw = _raw(spark, root)
    work = Z.new_work_dir(spark, "update")
    fields = Z.materialize(all_review_fields(raw), os.path.join(work, "reviews"))
    wh = Warehouse(spark, os.path.join(home or work, "warehouse"))
    if home is None:
        load_batch(wh, write_tables(TB.build_tables(batch_from_raw(raw, fields)), os.path.join(work, "tables")), 1)
    films = wh.read("movie").select("movie_id")
    newest = U.newest_responses(raw.api_payloads, films, os.path.join(work, "newest"))
    reviews = R.current_reviews(fields, TB.film_map(J.decode_movie_details(raw.api_payloads))).drop("fetches")
    return spark.createDataFrame(U.update_warehouse(wh, newest, reviews), U.COUNTS)


def conform_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the eight tables, write the built rows, and describe the columns as the written files declare them."""
    work = Z.new_work_dir(spark, "conform")
    wh = Warehouse(spark, os.path.join(work, "warehouse"))
    wh.conform_tables()
    tables = transformed_tables(spark, root, work)
    load_batch(wh, tables, 1)
    rows = []
    for table in S.WAREHOUSE_TABLES:
        for pos, field in enumerate(wh.stored_schema(table), start=1):
            rows.append((table, field.name, pos, field.dataType.simpleString().upper().replace("INTEGER", "INT"),
                         field.metadata.get("max_length"), field.metadata.get("key", False)))
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, position INT, data_type STRING, "
                                       "max_length INT, key_column BOOLEAN")


def append_table(spark: SparkSession, root: str) -> DataFrame:
    """The review table appended twice, columns supplied in reverse order and matched by name."""
    work = Z.new_work_dir(spark, "append")
    review = transformed_tables(spark, root, work)["review"]
    wh = Warehouse(spark, os.path.join(work, "warehouse"))
    reversed_cols = review.select(*reversed(review.columns))
    for batch in (1, 2):
        wh.append("review", reversed_cols, batch)
        wh.commit(batch)
    stored = wh.committed_rows("review", S.warehouse_schema("review"))
    return stored.select(F.col("batch_id").cast("int").alias("batch"), *S.warehouse_columns("review"))


def cascade_delete_ids(tables: dict[str, DataFrame], ids: DataFrame, folder: str) -> DataFrame:
    """Remove films and every bridge and review row referring to them; write the new versions."""
    spark = ids.sparkSession
    doomed = ids.select(F.col("movie_id")).where(F.col("movie_id").isNotNull()).distinct()
    frames = []
    for table in ["movie", "movie_genre", "movie_cast", "movie_direction", "review"]:
        before = tables[table]
        flagged = before.join(doomed.withColumn("_doomed", F.lit(True)), "movie_id", "left")
        path = os.path.join(folder, table)
        flagged.where(F.col("_doomed").isNull()).drop("_doomed").select(*before.columns) \
            .write.mode("overwrite").parquet(path)
        after = read_or_empty(spark, path, S.warehouse_schema(table))
        frames.append(after.groupBy().agg(F.count(F.lit(1)).alias("remaining")).select(
            F.lit(table).alias("table_name"), "remaining").join(
            flagged.groupBy().agg(F.count(F.lit(1)).alias("before")).select(
                F.lit(table).alias("table_name"), "before"), "table_name").select(
            "table_name", (F.col("before") - F.col("remaining")).alias("removed"), "remaining"))
    return _union(frames)


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete the films whose status is 'Canceled' and everything that refers to them."""
    work = Z.new_work_dir(spark, "delete")
    tables = transformed_tables(spark, root, work)
    canceled = tables["movie"].where(F.col("status") == "Canceled").select("movie_id")
    return cascade_delete_ids(tables, canceled, os.path.join(work, "after_delete"))


def load_new_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genres inserted response by response: each id once, named by the first response listing it."""
    genres = J.decode_genres(_raw(spark, root).api_payloads).where(F.col("genre_id").isNotNull())
    return genres.groupBy("genre_id").agg(
        F.min_by(F.struct("name", "response_id"), F.struct("response_id", "pos")).alias("g")).select(
        "genre_id", F.col("g.name").alias("name"), F.col("g.response_id").alias("response_id"))


def _first_load(spark: SparkSession, root: str):
    work = Z.new_work_dir(spark, "report")
    raw = _raw(spark, root)
    batch = batch_from_raw(raw)
    # The extracted reviews feed the review table and the reports: written once, read by each.
    batch = TB.Batch(**{**batch.collections(),
                        "movie_reviews": Z.materialize(batch.movie_reviews, os.path.join(work, "reviews"))})
    tables = write_tables(TB.build_tables(batch), os.path.join(work, "tables"))
    wh = Warehouse(spark, os.path.join(work, "warehouse"))
    counts = load_batch(wh, tables, 1)
    return raw, batch, tables, wh, counts


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected inputs and rows by stage and reason: unusable inputs, unmapped reviews, load rejects."""
    from reelhouse.operators import pages as P
    raw, batch, tables, wh, _ = _first_load(spark, root)
    entries = P.listing_entries(P.listing_pages_read(raw.listing_pages))
    cast = J.explode_cast(J.decode_credits(raw.api_payloads))
    inputs = (Q.unusable_inputs(raw.api_payloads, entries, cast).groupBy("source", "reason")
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("input").alias("stage"), "source", "reason", "rows"))
    films = TB.film_map(batch.movie_details)
    unmapped = (batch.movie_reviews.join(films, "imdb_id", "left_anti").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit("review_id").alias("stage"), F.lit("review").alias("source"),
                        F.lit("unmapped").alias("reason"), "rows"))
    load = (wh.rejects().groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("load").alias("stage"), F.col("table_name").alias("source"),
                    F.when(F.col("reason") == "foreign_key", F.lit("foreign_key")).otherwise(F.lit("constraint"))
                    .alias("reason"), "rows")
            .groupBy("stage", "source", "reason").agg(F.sum("rows").cast("bigint").alias("rows")))
    return inputs.unionByName(unmapped).unionByName(load).where(F.col("rows") > 0)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per table: candidates = loaded + duplicates + rejected, for the first load of all input."""
    from reelhouse.plans.build_jobs import distinct_row_counts, version_counts
    raw, batch, tables, _, counts = _first_load(spark, root)
    keyless = distinct_row_counts(batch).select("table_name", F.col("input_rows").alias("candidates"))
    versions = version_counts(raw.api_payloads)
    keyed = []
    for table, kind in [("movie", "movie"), ("actor", "person"), ("director", "person")]:
        key = S.PRIMARY_KEYS[table]
        kept = tables[table].select(F.col(key).alias("id"))
        keyed.append(versions.where(F.col("table_name") == kind).join(kept, "id", "left_semi")
                     .agg(F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("candidates"))
                     .select(F.lit(table).alias("table_name"), "candidates"))
    candidates = _union([keyless] + keyed)
    built = table_counts(tables)
    return (candidates.join(built, "table_name").join(counts, "table_name")
            .select("table_name", "candidates", (F.col("candidates") - F.col("rows")).alias("duplicates"),
                    "rejected", "loaded")
            .withColumn("balanced", F.col("candidates") == F.col("loaded") + F.col("duplicates") + F.col("rejected")))
