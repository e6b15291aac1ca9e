"""Loading batches of built tables into the warehouse.

Tables load parents first (genre, movie, movie_genre, actor, director,
movie_cast, movie_direction, review), batch after batch. Every candidate row
of batch ``b`` gets one status:

* ``rejected`` when a column constraint flags it (within its own batch), or
  when one of its non-NULL references has no parent among committed rows or
  rows loaded by this batch or an earlier one;
* ``skipped`` when the warehouse already holds its key (keyed tables) or an
  equal row, NULL equal to NULL (keyless tables), stored before or loaded by
  an earlier batch; stored rows never change;
* ``loaded`` otherwise.

Because the store is insert-only, "loaded by an earlier batch" has a closed
form: a row (or key) loads in the first batch in which it passes its checks.
So many batches — every run of a rebuild — are decided together with joins
and groupings on the key (or a digest of all columns) plus the batch's position,
instead of one load after another. Each table is then written once,
partitioned by batch; rejects and counts follow and the commit marker of the
batches is written last. A failure at any point leaves the batches
invisible, and a replay writes them anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.operators.quality import constraint_flags
from reelhouse.operators.tables import conform, row_digest
from reelhouse.sources.warehouse import LOADS_SCHEMA, Warehouse

BATCH = "batch_id"


def _decide(wh: Warehouse, table: str, candidates: DataFrame, order: DataFrame, batch_ids: list[int],
            parent_first: dict[str, DataFrame]) -> DataFrame:
    """Candidate rows of all batches with their status and reject reason."""
    cols = S.warehouse_columns(table)
    rows = conform(candidates, table, keep=[BATCH]).join(F.broadcast(order), BATCH)
    flagged, flag_cols = constraint_flags(rows, table, by=[BATCH])
    rows = flagged.drop(*flag_cols)
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        if child != table:
            continue
        first = parent_first[parent].select(F.col(pcol).alias(col), F.col("_first").alias("_parent_first"))
        rows = rows.join(first, col, "left")
        missing = F.col(col).isNotNull() & (F.col("_parent_first").isNull()
                                            | (F.col("_parent_first") > F.col("_seq")))
        rows = rows.withColumn("_constraint", F.coalesce(
            "_constraint", F.when(missing, F.lit("foreign_key")))).drop("_parent_first")
    # Keyless rows are told apart by a digest of all columns: it moves less than their texts do, and a
    # film with very many reviews spreads over all tasks.
    key = S.PRIMARY_KEYS.get(table)
    identity = F.col(key) if key else row_digest(cols)
    # A replayed batch must decide exactly as its first attempt did, so its own rows never count as stored.
    stored = wh.read(table, but=batch_ids).select(identity.alias("_identity")).distinct().withColumn("_stored", F.lit(True))
    rows = rows.withColumn("_identity", identity).join(stored, "_identity", "left")
    passed = F.col("_constraint").isNull()
    first_pass = F.min(F.when(passed, F.col("_seq"))).over(Window.partitionBy("_identity"))
    status = (F.when(~passed, F.lit("rejected"))
              .when(F.col("_stored").isNotNull() | (first_pass < F.col("_seq")), F.lit("skipped"))
              .otherwise(F.lit("loaded")))
    return rows.select(BATCH, "_seq", *[F.col(f"`{c}`") for c in cols],
                       F.col("_constraint").alias("reason"), status.alias("_status"))


def load_batches(wh: Warehouse, tables: dict[str, DataFrame], batch_ids: list[int]) -> DataFrame:
    """Load the eight tables of several batches, in the order of ``batch_ids``.

    ``tables`` carry a ``batch_id`` column. Returns loaded, skipped and
    rejected counts per batch and table.
    """
    spark = wh.spark
    wh.begin()
    order = spark.createDataFrame([(b, i + 1) for i, b in enumerate(batch_ids)], f"{BATCH} BIGINT, _seq INT")
    parent_first, decided = {}, []
    for table in S.WAREHOUSE_TABLES:
        tagged = _decide(wh, table, tables[table], order, batch_ids, parent_first).persist(
            StorageLevel.MEMORY_AND_DISK)
        decided.append((table, tagged))
        loaded = tagged.where(F.col("_status") == "loaded")
        key = S.PRIMARY_KEYS.get(table)
        if key:
            # Parent keys with the position of the batch that first holds them (stored ones from 0).
            held = wh.read(table, but=batch_ids).select(key).withColumn("_first", F.lit(0))
            parent_first[table] = (loaded.select(key, F.col("_seq").alias("_first")).unionByName(held)
                                   .where(F.col(key).isNotNull()).groupBy(key).agg(F.min("_first").alias("_first")))
        wh.append_batches(table, loaded.select(BATCH, *S.warehouse_columns(table)))
    rejects = reduce(lambda a, b: a.unionByName(b), [
        tagged.where(F.col("_status") == "rejected").select(
            F.lit(table).alias("table_name"), "reason",
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in S.warehouse_columns(table)])).alias("row"), BATCH)
        for table, tagged in decided])
    wh.write("_rejects", rejects)
    counted = reduce(lambda a, b: a.unionByName(b), [
        tagged.groupBy(BATCH).agg(
            F.lit(table).alias("table_name"),
            F.count(F.when(F.col("_status") == "loaded", 1)).alias("loaded"),
            F.count(F.when(F.col("_status") == "skipped", 1)).alias("skipped"),
            F.count(F.when(F.col("_status") == "rejected", 1)).alias("rejected"))
        for table, tagged in decided]).collect()
    got = {(r[BATCH], r["table_name"]): (r["loaded"], r["skipped"], r["rejected"]) for r in counted}
    rows = [(t, *got.get((b, t), (0, 0, 0)), b) for b in batch_ids for t in S.WAREHOUSE_TABLES]
    counts = spark.createDataFrame(rows, LOADS_SCHEMA)
    wh.write("_loads", counts)
    # Tables that received no rows still exist afterwards, empty and typed.
    wh.conform_tables([t for t in S.WAREHOUSE_TABLES if not any(got.get((b, t), (0,))[0] for b in batch_ids)])
    wh.commit(*batch_ids)
    for _, tagged in decided:
        tagged.unpersist()
    return counts


def load_batch(wh: Warehouse, tables: dict[str, DataFrame], batch_id: int) -> DataFrame:
    """Load the eight tables of one batch; returns loaded, skipped and rejected counts per table."""
    tagged = {t: df.withColumn(BATCH, F.lit(batch_id).cast("bigint")) for t, df in tables.items()}
    return load_batches(wh, tagged, [batch_id]).drop(BATCH)
