"""Exact duplicates by sorting whole texts, in DataFrame operations only.

Sampled splitters deal the texts to ranges of their first characters and their hash,
each range is sorted on disk if need be, and equal texts meet as neighbours that are
compared in full. Only a text that makes up more than one in ``SHARE`` of all rows is too
much for one range: its rows are split by ``doc_id``, each part is decided by its
neighbours, and the few parts' results are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.names import free_name
from reelhouse.session import materialize, new_work_dir

SHARE = 4096
PART_BITS = 8
HEAD_CHARS = 32


def exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Texts are equal when all their bytes are; null counts as empty, and empty texts
    equal each other. ``keep`` says whether the ``smallest`` or ``largest`` doc_id of
    equal texts stays; of a row stored several times, one is ``kept``, and
    ``group_size`` counts each. Rows without a ``doc_id`` are left out; no rows give no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    folder = new_work_dir(docs.sparkSession, "exact-copies")
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    # At most SHARE texts are that frequent, so their hashes fit anywhere.
    least = rows.count() / SHARE
    frequent = rows.groupBy("hash").agg(F.count("*").alias("copies")).where((F.col("copies") > least) & (F.col("copies") > 1 << PART_BITS))
    frequent = [r["hash"] for r in frequent.select("hash").collect()]
    part = F.when(F.col("hash").isin(frequent), F.shiftright("doc_id", PART_BITS)) if frequent else F.lit(None).cast("long")
    # Splitters are sampled from the texts' beginnings, so that few bytes of each reach the driver.
    rows = rows.withColumns({"head": F.substring("text", 1, HEAD_CHARS), "part": part})
    equal = Window.partitionBy("head", "hash", "part", "text")
    order = F.col("doc_id").asc() if keep == "smallest" else F.col("doc_id").desc()
    rows = rows.repartitionByRange("head", "hash", "part").select(
        "doc_id", best("doc_id").over(equal).alias("keep_id"), F.count("*").over(equal).alias("group_size"),
        (F.row_number().over(equal.orderBy(order)) == 1).alias("kept"), F.sha2("text", 256).alias("text_sha256"), F.col("part").isNotNull().alias("split"),
    )
    if not frequent:
        return rows.drop("split")
    rows = materialize(rows, f"{folder}/rows")
    merged = rows.where("split AND kept").groupBy("text_sha256").agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    merged = materialize(merged, f"{folder}/merged")
    split = rows.where("split").select("doc_id", "kept", "text_sha256").join(merged, "text_sha256")
    split = split.withColumn("kept", F.col("kept") & (F.col("doc_id") == F.col("keep_id")))
    return rows.where("NOT split").drop("split").unionByName(split)


def without_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay when each group of equal texts keeps one.

    A row without a ``doc_id`` stays if no row with one has its text.
    """
    digest = free_name(docs, "sha256")
    kept = exact_copies(docs, keep).where("kept").select("doc_id", F.col("text_sha256").alias(digest))
    rows = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    # Rows stored several times are joined into one before they are dealt out.
    named = rows.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", digest]).join(kept, ["doc_id", digest], "left_semi")
    others = rows.where("doc_id IS NULL").dropDuplicates([digest]).join(kept, digest, "left_anti")
    return named.select(*docs.columns).union(others.select(*docs.columns))
