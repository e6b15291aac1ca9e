"""Session settings and the shared working folder.

Jobs write staging, warehouse and state tables under a folder that every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; only a local session without that setting gets a
private temporary folder, set as its checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Review and listing pages are large, so Arrow
# batches into the HTML extractor are kept small; AQE coalesces small shuffles,
# splits skewed join partitions and turns joins with a small measured side
# into broadcast joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "32",
}


def build_session(master: str | None = None, app_name: str = "reelhouse", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the settings the jobs depend on for correct results.

    Dates and times are UTC, so run dates and release windows do not move
    with the machine's zone. The Arrow batch bound keeps large HTML pages from
    building huge batches; it is only lowered, never raised.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    current = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000"))
    if not 0 < current <= 32:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "32")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    The pandas UDFs that read HTML run in executor Python processes, which
    import this package by name. Like ``--py-files``, the package is zipped
    once per SparkContext and added to every executor's Python path.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="reelhouse-py-"), "reelhouse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job output, from the session's checkpoint setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return os.path.join(shared_dir(spark), "reelhouse", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame once and read it back, so later steps share one result.

    Used where one expensive intermediate (such as extracted pages) feeds
    several branches of a job: the branches read the written table instead of
    recomputing it, and a lost executor recomputes nothing upstream.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
