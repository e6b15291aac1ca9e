"""The warehouse store: eight Parquet tables with batch-level commits.

Layout under the warehouse folder::

    <table>/attempt=<a>/part-*.parquet   rows that an attempt appended, partitioned by their batch_id
    _rejects/..., _loads/...              rejected rows with reasons; load counts
    _commits/                             one row per committed batch: its id and attempt

Every attempt at a load writes into a folder of its own and commits last, by
appending its batches' ids to ``_commits``. A batch's rows lie together and in order,
so that a reader of one batch skips the others' row groups; small batches share a file,
because a rebuild has thousands of them. Readers see only the latest committed
attempt of each batch. Whatever a failed attempt wrote
stays invisible, also when its rerun has no rows for some table. Replaying a
batch replaces what its earlier attempt had stored. Stored rows are never
updated: the store is append-only per batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas as S
from reelhouse.functions.columns import one_of
from reelhouse.operators.tables import conform

REJECTS_SCHEMA = "table_name STRING, reason STRING, row STRING, batch_id BIGINT"
LOADS_SCHEMA = "table_name STRING, loaded BIGINT, skipped BIGINT, rejected BIGINT, batch_id BIGINT"
COMMITS_SCHEMA = "batch_id BIGINT, attempt STRING, committed_at TIMESTAMP"


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet folder with a declared schema; a folder not yet written reads as no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_partition(df: DataFrame, path: str) -> None:
    """Write a DataFrame partitioned by batch_id, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def described(df: DataFrame, table: str) -> DataFrame:
    """The DataFrame with each column's text length limit and whether it is the table's key, which Parquet files keep."""
    for name, _, limit in S.WAREHOUSE_COLUMNS[table]:
        details = {"max_length": limit} if limit else {}
        if S.PRIMARY_KEYS.get(table) == name:
            details["key"] = True
        df = df.withMetadata(name, details)
    return df


class BatchStore:
    """A folder of Parquet tables whose rows belong to batches that become visible whole or not at all."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.begin()

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def begin(self) -> None:
        """Start a new attempt: rows written before and not committed stay invisible for good."""
        self.attempt = f"a-{uuid.uuid4().hex}"
        self._committed: list[str] | None = None

    def write(self, name: str, rows: DataFrame) -> None:
        """Append rows of one or more batches (a ``batch_id`` column) to a table, within this attempt.

        Each batch's rows meet first, in as many tasks as their size asks for. The number of
        files follows from the rows' size, not from the number of batches or tasks.
        """
        rows = rows.hint("rebalance", "batch_id").sortWithinPartitions("batch_id")
        rows.write.mode("append").parquet(os.path.join(self.path(name), f"attempt={self.attempt}"))

    def commit(self, *batch_ids: int) -> None:
        """Make this attempt's rows of the batches visible, all at once. Written last."""
        markers = self.spark.createDataFrame([(b, self.attempt) for b in batch_ids], "batch_id BIGINT, attempt STRING")
        markers.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.path("_commits"))
        self.begin()

    def committed(self) -> list[str]:
        """Each batch's latest committed attempt as ``attempt/batch_id``, as of the current attempt's begin."""
        if self._committed is None:
            commits = read_or_empty(self.spark, self.path("_commits"), COMMITS_SCHEMA)
            latest = commits.groupBy("batch_id").agg(F.max_by("attempt", "committed_at").alias("attempt"))
            self._committed = [f"{r.attempt}/{r.batch_id}" for r in latest.collect()]
        return self._committed

    def batches(self) -> set[int]:
        """The ids of all committed batches."""
        return {int(batch.rsplit("/", 1)[1]) for batch in self.committed()}

    def new_batch(self) -> int:
        """An id for a batch that is no run's: below zero, where runs have no ids."""
        return min(self.batches() | {0}) - 1

    def all_rows(self, name: str, schema: T.StructType | str) -> DataFrame:
        """Every row written to a table, with ``attempt`` and ``batch_id``, committed or not."""
        fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        own = [f for f in fields if f.name != "batch_id"]
        keys = [T.StructField("attempt", T.StringType()), T.StructField("batch_id", T.LongType())]
        return read_or_empty(self.spark, self.path(name), T.StructType(own + keys))

    def committed_rows(self, name: str, schema: T.StructType | str, but: list[int] | None = None) -> DataFrame:
        """A table's visible rows with their ``batch_id``, leaving out the batches ``but``."""
        rows = self.all_rows(name, schema)
        if but:
            rows = rows.where(~one_of("batch_id", but))
        # Whole lists as text: one call to Spark instead of one for each of thousands of batches.
        batches = ", ".join(f"'{b}'" for b in self.committed()) or "NULL"
        attempts = ", ".join(sorted({f"'{b.split('/')[0]}'" for b in self.committed()})) or "NULL"
        return rows.where(f"attempt IN ({attempts}) AND concat_ws('/', attempt, batch_id) IN ({batches})").drop("attempt")

    def written(self, name: str, schema: T.StructType | str) -> DataFrame:
        """What this attempt has written to a table so far, not committed yet."""
        return self.all_rows(name, schema).where(F.col("attempt") == self.attempt).drop("attempt")


class Warehouse(BatchStore):
    """The eight tables, with the rejects and counts of each load."""

    def conform_tables(self, tables=S.WAREHOUSE_TABLES) -> None:
        """Create any of the tables that does not exist yet (as an empty typed table); existing ones are kept."""
        for table in tables:
            existing = self.all_rows(table, S.warehouse_schema(table))
            if not existing.inputFiles():
                described(self.spark.createDataFrame([], existing.schema), table).write.mode("append").parquet(self.path(table))

    def stored_schema(self, table: str) -> T.StructType:
        """A table's columns as its files declare them, with the details of ``described``; the files must exist."""
        stored = self.spark.read.parquet(self.path(table)).schema
        return T.StructType([f for f in stored if f.name not in ("attempt", "batch_id")])

    def read(self, table: str, but: list[int] | None = None) -> DataFrame:
        """Visible rows of a table, leaving out the batches ``but``."""
        return self.committed_rows(table, S.warehouse_schema(table), but).drop("batch_id")

    def append(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Append one batch's rows, matched by column name and cast to the declared types."""
        self.write(table, described(conform(rows, table), table).withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    def append_batches(self, table: str, rows: DataFrame) -> None:
        """Append rows of several batches (a ``batch_id`` column)."""
        self.write(table, described(conform(rows, table, keep=[F.col("batch_id").cast("bigint")]), table))

    def rejects(self) -> DataFrame:
        return self.committed_rows("_rejects", REJECTS_SCHEMA)

    def load_counts(self) -> DataFrame:
        return self.committed_rows("_loads", LOADS_SCHEMA)

    def table_counts(self) -> DataFrame:
        """Visible row count of every table."""
        parts = [self.read(t).select(F.lit(t).alias("table_name")) for t in S.WAREHOUSE_TABLES]
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.unionByName(p)
        base = self.spark.createDataFrame([(t,) for t in S.WAREHOUSE_TABLES], "table_name STRING")
        got = counts.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
        return base.join(got, "table_name", "left").select(
            "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
