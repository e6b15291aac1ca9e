"""Constraint checks, reference checks and the inventory of unusable inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.sources import payloads as J


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------ column constraints

def constraint_flags(df: DataFrame, table: str, by=()):
    """Add one boolean column per (column, violation) of a warehouse table.

    Violations: ``null_key`` and ``duplicate_key`` on the primary key (every
    row of a key held more than once, within each ``by`` group), ``too_long`` on text columns with a
    declared limit (in characters; NULL text is never too long). Key counts
    come from a grouped count joined back, which aggregates on the map side.
    """
    flags = []
    key = S.PRIMARY_KEYS.get(table)
    out = df
    if key:
        dup_keys = (df.where(F.col(key).isNotNull()).groupBy(*by, key).count()
                    .where(F.col("count") > 1).select(*by, key, F.lit(True).alias("_dup")))
        out = out.join(dup_keys, [*by, key], "left")
        out = out.withColumn(f"_v|{key}|null_key", F.col(key).isNull())
        out = out.withColumn(f"_v|{key}|duplicate_key", F.coalesce("_dup", F.lit(False))).drop("_dup")
        flags += [f"_v|{key}|null_key", f"_v|{key}|duplicate_key"]
    for col, _, limit in S.WAREHOUSE_COLUMNS[table]:
        if limit is not None:
            name = f"_v|{col}|too_long"
            out = out.withColumn(name, F.coalesce(F.char_length(F.col(f"`{col}`")) > limit, F.lit(False)))
            flags.append(name)
    reason = F.lit(None).cast("string")
    for name in reversed(flags):
        reason = F.when(F.col(f"`{name}`"), F.lit(name.split("|")[2])).otherwise(reason)
    return out.withColumn("_constraint", reason), flags


def row_text(table: str) -> Column:
    """A warehouse row as JSON, the form in which rejects keep it."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in S.warehouse_columns(table)]))


def violating_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a column constraint, once per column and violation: ``table_name, column_name, reason, row``."""
    frames = []
    for table in S.WAREHOUSE_TABLES:
        flagged, flags = constraint_flags(tables[table], table)
        if not flags:
            continue
        broken = F.array(*[
            F.when(F.col(f"`{f}`"), F.struct(F.lit(f.split("|")[1]).alias("column_name"), F.lit(f.split("|")[2]).alias("reason")))
            for f in flags])
        rows = flagged.withColumn("_v", F.explode(F.array_compact(broken)))
        frames.append(rows.select(F.lit(table).alias("table_name"), "_v.*", row_text(table).alias("row")))
    return _union_all(frames)


# --------------------------------------------------------------- references

def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key no parent row has: ``table_name, column_name, missing_id, reason, row``."""
    frames = []
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        parents = tables[parent].select(F.col(pcol).alias(col))
        orphans = tables[child].where(F.col(col).isNotNull()).join(parents, col, "left_anti")
        frames.append(orphans.select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).cast("int").alias("missing_id"),
            F.lit("foreign_key").alias("reason"), row_text(child).alias("row")))
    return _union_all(frames)


# ---------------------------------------------------------- unusable inputs

def unusable_responses(api: DataFrame) -> DataFrame:
    """Responses the load cannot use, each with its first failing reason."""
    find_body = F.from_json("body", S.FIND_BODY)
    first_id = F.get(find_body.getField("movie_results"), 0).getField("id")
    checked = api.select(
        "response_id", "run_id", "endpoint", "status",
        J.is_json_object().alias("json_ok"),
        F.when(F.col("endpoint") == "find", first_id).alias("first_id"),
    ).dropDuplicates(["response_id"])
    reason = (F.when(F.col("status") != 200, F.lit("http_error"))
              .when(~F.col("json_ok"), F.lit("bad_json"))
              .when((F.col("endpoint") == "find")
                    & (F.col("first_id").isNull() | (F.col("first_id") == 0)), F.lit("unresolved")))
    return checked.select(
        F.lit("response").alias("source"), F.col("response_id").alias("row_id"),
        F.lit(None).cast("int").alias("pos"), reason.alias("reason"), "run_id").where(
        F.col("reason").isNotNull())


def unusable_inputs(api: DataFrame, entries: DataFrame, cast_entries: DataFrame) -> DataFrame:
    """Failed responses, bad JSON, unresolved lookups, listing entries and cast entries without ids."""
    listing = entries.where(F.col("imdb_id").isNull()).select(
        F.lit("listing").alias("source"), F.col("page_id").alias("row_id"),
        F.col("position").cast("int").alias("pos"), F.lit("no_title_id").alias("reason"), "run_id")
    cast = cast_entries.where(F.col("id").isNull()).select(
        F.lit("cast").alias("source"), F.col("response_id").alias("row_id"),
        F.col("pos").cast("int").alias("pos"), F.lit("no_person_id").alias("reason"), "run_id")
    return unusable_responses(api).unionByName(listing).unionByName(cast)
