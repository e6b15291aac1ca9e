"""Reading the raw input tables with their declared schemas.

The raw tables hold what the fetchers stored on arrival: a run log, listing
pages, review pages and metadata API responses. Some rows are stored twice;
copies share their row id (``RAW_ROW_IDS``) and are identical. Review pages
lose their copies before they are parsed; the other tables after decoding has
shrunk the rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas as S
from reelhouse.functions.columns import one_of


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema (no schema inference)."""
    return spark.read.schema(S.RAW_SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))


class RawTables:
    """The four raw tables under one folder; with ``run_ids``, only what these runs fetched and the whole run log."""

    def __init__(self, spark: SparkSession, root: str, run_ids: list[int] | None = None):
        self.spark = spark
        self.root = root
        self.run_ids = run_ids

    def table(self, name: str) -> DataFrame:
        rows = read_raw(self.spark, self.root, name)
        return rows if self.run_ids is None or name == "flow_runs" else rows.where(one_of("run_id", self.run_ids))

    @property
    def flow_runs(self) -> DataFrame:
        return self.table("flow_runs").dropDuplicates(["run_id"])

    @property
    def listing_pages(self) -> DataFrame:
        return self.table("listing_pages")

    @property
    def review_pages(self) -> DataFrame:
        return self.table("review_pages")

    @property
    def api_payloads(self) -> DataFrame:
        return self.table("api_payloads")
