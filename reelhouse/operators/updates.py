"""Bringing stored films up to date: the newest usable response about each film, genre and person decides.

Loads never change stored rows. An update writes all eight tables anew and commits
them in place of every earlier batch, so readers see the old warehouse or the new one.
What the newest responses say does not depend on when they arrived, so a second
update changes nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.operators import quality as Q
from reelhouse.operators import tables as TB
from reelhouse.session import materialize
from reelhouse.sources import payloads as J
from reelhouse.sources.warehouse import LOADS_SCHEMA, REJECTS_SCHEMA, Warehouse

COUNTS = "table_name STRING, stored_before BIGINT, inserted BIGINT, updated BIGINT, deleted BIGINT, stored_after BIGINT"


@dataclass
class Newest:
    """What the newest responses say about the stored films (``films``) and all genres and people."""

    films: DataFrame
    genres: DataFrame
    details: DataFrame
    credits: DataFrame
    people: DataFrame


def newest_version(rows: DataFrame, key: str) -> DataFrame:
    """The row of each non-NULL key that was fetched last (then the largest response id)."""
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    return (rows.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(row, F.struct("fetched_at", "response_id")).alias("newest")).select("newest.*"))


def newest_genres(api: DataFrame) -> DataFrame:
    """Each genre's names (more than one only by mistake) in the last fetched response that lists it."""
    fetched = api.where(F.col("endpoint") == "genres").select("response_id", "fetched_at").distinct()
    listed = J.decode_genres(api).join(fetched, "response_id").groupBy("genre_id", "fetched_at", "response_id").agg(
        F.collect_set(F.struct("name")).alias("names"))
    newest = listed.groupBy("genre_id").agg(F.max_by("names", F.struct("fetched_at", "response_id")).alias("names"))
    return newest.select("genre_id", F.explode("names").alias("n")).select("genre_id", "n.name")


def newest_responses(api: DataFrame, films: DataFrame, work: str) -> Newest:
    """What all responses say, written under ``work`` once, since several tables read it.

    ``films`` holds the stored ``movie_id``; only their details and credits count.
    """
    details = J.decode_movie_details(api).where(~F.col("corrupt"))
    details = details.join(films.select(F.col("movie_id").alias("id")), "id", "left_semi")
    credits = J.decode_credits(api).join(films, "movie_id", "left_semi")
    found = {"genres": newest_genres(api), "details": newest_version(details, "id"),
             "credits": newest_version(credits, "movie_id"), "people": newest_version(J.decode_people(api), "id")}
    return Newest(films, **{name: materialize(rows, os.path.join(work, name)) for name, rows in found.items()})


def _people(newest: Newest, credited: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Person records of everybody stored or credited."""
    ids = credited.select(F.col(key).alias("id")).union(stored.select(key)).distinct()
    return newest.people.join(ids, "id", "left_semi")


def replacements(newest: Newest, reviews: DataFrame, stored: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """Per table its new rows, and for tables without a key the films whose stored rows these replace."""
    cast = TB.build_movie_cast(J.explode_cast(newest.credits))
    direction = TB.build_movie_direction(J.explode_directors(newest.credits))
    credited = newest.credits.select("movie_id")
    return {
        "genre": (TB.build_genre(newest.genres), None),
        "movie": (TB.build_movie(newest.details), None),
        "movie_genre": (TB.build_movie_genre(newest.details), newest.details.select(F.col("id").alias("movie_id"))),
        "actor": (TB.build_actor(_people(newest, cast, stored["actor"], "actor_id")), None),
        "director": (TB.build_director(_people(newest, direction, stored["director"], "director_id")), None),
        "movie_cast": (cast, credited),
        "movie_direction": (direction, credited),
        "review": (reviews.join(newest.films, "movie_id", "left_semi"), newest.films),
    }


def _checked(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the ``reason`` to reject them, if any: a broken constraint or a missing parent."""
    flagged, flags = Q.constraint_flags(rows, table)
    reason: Column = F.col("_constraint")
    for child, column, parent, key in S.FOREIGN_KEYS:
        if child == table:
            known = parents[parent].select(F.col(key).alias(column), F.lit(True).alias(f"_has|{column}"))
            flagged = flagged.join(known, column, "left")
            reason = F.coalesce(reason, F.when(F.col(column).isNotNull() & F.col(f"`_has|{column}`").isNull(), "foreign_key"))
    return flagged.select(*S.warehouse_columns(table), reason.alias("reason"))


def _changes(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row of counts: keys that came, went or changed their other values. Tables without a key compare whole rows."""
    columns = S.warehouse_columns(table)
    digest = TB.row_digest(columns)
    key = F.col(S.PRIMARY_KEYS[table]).cast("string") if table in S.PRIMARY_KEYS else digest
    sides = [rows.select(key.alias("key"), digest.alias("digest"), F.lit(new).alias("new"))
             for rows, new in ((before, False), (after, True))]
    keys = sides[0].union(sides[1]).groupBy("key").agg(
        F.count_if(~F.col("new")).alias("old_rows"), F.count_if(F.col("new")).alias("new_rows"),
        F.max(F.when(~F.col("new"), F.col("digest"))).alias("old"), F.max(F.when(F.col("new"), F.col("digest"))).alias("now"))
    return keys.agg(
        F.coalesce(F.sum("old_rows"), F.lit(0)).alias("stored_before"), F.count_if(F.col("old_rows") == 0).alias("inserted"),
        F.count_if(F.col("old") != F.col("now")).alias("updated"), F.count_if(F.col("new_rows") == 0).alias("deleted"),
        F.coalesce(F.sum("new_rows"), F.lit(0)).alias("stored_after")).select(F.lit(table).alias("table_name"), "*")


def update_warehouse(wh: Warehouse, newest: Newest, reviews: DataFrame) -> list:
    """Write the eight tables with the newest values and commit them in place of all stored batches.

    ``reviews`` holds the current reviews of all films. New rows that a load would
    reject go to the rejects, and the stored row with their key stays. The rejects and counts of
    earlier loads are kept. Returns each table's counts, as in ``COUNTS``.
    """
    batch, replaced = wh.new_batch(), sorted(wh.batches())
    stored = {table: wh.read(table) for table in S.WAREHOUSE_TABLES}
    for name, schema in (("_rejects", REJECTS_SCHEMA), ("_loads", LOADS_SCHEMA)):
        wh.write(name, wh.committed_rows(name, schema))
    parents, counts = {}, []
    for table, (rows, films) in replacements(newest, reviews, stored).items():
        checked = _checked(rows, table, parents).persist()
        good = checked.where("reason IS NULL").drop("reason")
        key = S.PRIMARY_KEYS.get(table)
        kept = stored[table].join(good if key else films, key or "movie_id", "left_anti")
        wh.append(table, good.unionByName(kept), batch)
        wh.write("_rejects", checked.where("reason IS NOT NULL").select(
            F.lit(table).alias("table_name"), "reason", Q.row_text(table).alias("row"), F.lit(batch).cast("bigint").alias("batch_id")))
        checked.unpersist()
        parents[table] = wh.written(table, S.warehouse_schema(table)).drop("batch_id")
        counts += _changes(table, stored[table], parents[table]).collect()
    wh.commit(batch, *replaced)
    return counts
