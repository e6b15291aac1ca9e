"""Jobs that build warehouse tables from all fetched input as one batch, and their checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse import session as Z
from reelhouse.functions import columns as C
from reelhouse.operators import quality as Q
from reelhouse.operators import tables as TB
from reelhouse.plans.ingest import batch_from_raw
from reelhouse.sources import payloads as J
from reelhouse.sources.raw import RawTables


def _raw(spark: SparkSession, root: str, run_ids: list[int] | None = None) -> RawTables:
    Z.apply_job_settings(spark)
    return RawTables(spark, root, run_ids)


def _batch(spark: SparkSession, root: str) -> TB.Batch:
    return batch_from_raw(_raw(spark, root))


def all_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight tables built from every raw row as one batch."""
    return TB.build_tables(_batch(spark, root))


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


# -------------------------------------------------------------- table builds

def build_genre(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genre id and name pairs from the genres responses."""
    return TB.build_genre(_batch(spark, root).movie_genres)


def build_movie(spark: SparkSession, root: str) -> DataFrame:
    """One row per film from its first usable details response, typed and cleaned."""
    return TB.build_movie(_batch(spark, root).movie_details)


def build_movie_genre(spark: SparkSession, root: str) -> DataFrame:
    """Film-to-genre pairs from every version of each film's details."""
    return TB.build_movie_genre(_batch(spark, root).movie_details)


def build_actor(spark: SparkSession, root: str) -> DataFrame:
    """One row per credited cast member with a usable person response."""
    return TB.build_actor(_batch(spark, root).actor_details)


def build_director(spark: SparkSession, root: str) -> DataFrame:
    """One row per credited director with a usable person response."""
    return TB.build_director(_batch(spark, root).director_details)


def build_movie_cast(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (actor, character, order, film) rows from all credits responses."""
    return TB.build_movie_cast(_batch(spark, root).movie_actor_credits)


def build_movie_direction(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (director, department, film) rows from all credits responses."""
    return TB.build_movie_direction(_batch(spark, root).movie_director_credits)


def build_review(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted review mapped to its film id, ratings numeric, exact repeats removed.

    Stored copies of a page give identical reviews, which the whole-row
    de-duplication merges, so pages are not de-duplicated separately.
    """
    batch = _batch(spark, root)
    return TB.build_review(batch.movie_reviews, TB.film_map(batch.movie_details))


def film_review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per film: distinct reviews, reviews with a rating, and the average rating."""
    reviews = build_review(spark, root)
    return reviews.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"))


def review_volume_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Per film and week of review date (weeks start on Monday): reviews, rated reviews, average rating.

    Reviews without a date are left out. Grouping is by film and week, so a
    hot film's reviews spread over its weeks and combine on the map side.
    """
    reviews = build_review(spark, root).where(F.col("date").isNotNull())
    week = F.date_trunc("week", F.col("date")).cast("date").alias("week_start")
    return reviews.groupBy("movie_id", week).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.avg("rating").alias("avg_rating"))


def build_poster_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each film's poster path and full poster URL."""
    kept = TB.movie_rows(_batch(spark, root).movie_details)
    return kept.select(F.col("id").alias("movie_id"), "poster_path", C.poster_url("poster_path").alias("poster_url"))


def blanks_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Per text or double column of movie, movie_cast and movie_direction: values the build nulls."""
    batch = _batch(spark, root)
    kept = TB.movie_rows(batch.movie_details)
    movie_cols = {"title": "title", "homepage": "homepage", "overview": "overview",
                  "poster_path": "poster_path", "status": "film_status", "tagline": "tagline",
                  "popularity": "popularity", "vote_average": "vote_average",
                  "vote_count": "vote_count", "revenue": "revenue"}
    doubles = {"popularity", "vote_average", "vote_count", "revenue"}

    def blank(col: str, is_double: bool):
        c = F.col(col)
        if is_double:
            return F.isnan(c.cast("double"))
        return c == ""

    def counts(df: DataFrame, table: str, cols: dict[str, str]) -> DataFrame:
        agg = df.agg(*[F.count(F.when(blank(src, out in doubles), 1)).alias(out) for out, src in cols.items()])
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(out).alias("column_name"),
                     F.col(out).cast("bigint").alias("nulled")) for out in cols])).alias("v")).select("v.*")

    cast = batch.movie_actor_credits.where(F.col("id").isNotNull()).select(
        "id", "character", "order", "movie_tmdb_id").distinct()
    direction = batch.movie_director_credits.where(F.col("id").isNotNull()).select(
        "id", "known_for_department", "movie_tmdb_id").distinct()
    return _union([counts(kept, "movie", movie_cols),
                   counts(cast, "movie_cast", {"character": "character"}),
                   counts(direction, "movie_direction", {"known_for_department": "known_for_department"})])


# ------------------------------------------------------------ keys and dedup

def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """For films and people fetched several times: the first-arrived version per key and the version count."""
    return version_counts(_raw(spark, root).api_payloads)


def version_counts(api: DataFrame) -> DataFrame:
    """First-arrived response and number of versions per film id and per person id."""
    movies = J.decode_movie_details(api).where(~F.col("corrupt") & F.col("id").isNotNull()).select(
        F.lit("movie").alias("table_name"), "id", "response_id")
    people = J.decode_people(api).where(F.col("id").isNotNull()).select(
        F.lit("person").alias("table_name"), "id", "response_id")
    return movies.unionByName(people).groupBy("table_name", "id").agg(
        F.min("response_id").alias("kept_response_id"), F.countDistinct("response_id").alias("versions"))


def id_map_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """One film id per site title id: the last-arrived details response wins."""
    details = J.decode_movie_details(_raw(spark, root).api_payloads)
    return TB.film_map(details).select("imdb_id", "movie_id", "response_id", "ids")


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after whole-row de-duplication of the keyless tables."""
    return distinct_row_counts(_batch(spark, root))


def distinct_row_counts(batch: TB.Batch) -> DataFrame:
    """Candidate rows and distinct rows of the keyless tables of one batch."""
    films = TB.film_map(batch.movie_details)
    candidates = {
        "genre": TB.conform(batch.movie_genres.select("genre_id", "name"), "genre"),
        "movie_genre": TB.movie_genre_rows(batch.movie_details),
        "movie_cast": TB.cast_rows(batch.movie_actor_credits),
        "movie_direction": TB.direction_rows(batch.movie_director_credits),
        "review": TB.review_rows(batch.movie_reviews, films),
    }
    frames = []
    for table, rows in candidates.items():
        # One grouping over all columns (NULL equal to NULL) gives both counts.
        groups = rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).count()
        frames.append(groups.agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("input_rows"),
            F.count(F.lit(1)).alias("output_rows")).select(
            F.lit(table).alias("table_name"), "input_rows", "output_rows"))
    return _union(frames)


def filter_acting_cast(spark: SparkSession, root: str) -> DataFrame:
    """People credited in cast entries of the Acting department, with how often."""
    api = _raw(spark, root).api_payloads
    cast = J.explode_cast(J.decode_credits(api)).where(
        F.col("id").isNotNull() & (F.col("known_for_department") == "Acting"))
    names = TB.first_version(J.decode_people(api), "id").select("id", "name")
    return (cast.groupBy("id").agg(F.count(F.lit(1)).alias("credits"))
            .join(names, "id", "left").select(F.col("id").alias("person_id"), "credits", "name"))


def enrich_people(spark: SparkSession, root: str) -> DataFrame:
    """Each cast and director credit with the person behind it, if a usable response exists."""
    api = _raw(spark, root).api_payloads
    credits = J.decode_credits(api)
    cast = J.explode_cast(credits).select("response_id", F.lit("cast").alias("role"), "pos", "id")
    crew = J.explode_directors(credits).select("response_id", F.lit("director").alias("role"), "pos", "id")
    names = TB.first_version(J.decode_people(api), "id").select("id", "name", F.lit(True).alias("_found"))
    return (cast.unionByName(crew).where(F.col("id").isNotNull()).join(names, "id", "left")
            .select("response_id", "role", "pos", F.col("id").alias("person_id"),
                    F.coalesce("_found", F.lit(False)).alias("found"), "name"))


def filter_new_rows(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Films, actors and directors whose key is not stored yet, stored meaning fetched before ``cutoff``."""
    raw = _raw(spark, root)
    before = F.col("fetched_at") < F.to_timestamp(F.lit(cutoff))

    class Earlier(RawTables):
        @property
        def api_payloads(self):
            return super().api_payloads.where(before)

        @property
        def review_pages(self):
            return super().review_pages.where(before)

    empty = spark.createDataFrame([], S.STAGING_SCHEMAS["movie_reviews"])
    stored = batch_from_raw(Earlier(spark, root), reviews=empty)
    incoming = batch_from_raw(raw, reviews=empty)
    frames = []
    for table, build, coll in [("movie", TB.build_movie, "movie_details"),
                               ("actor", TB.build_actor, "actor_details"),
                               ("director", TB.build_director, "director_details")]:
        key = S.PRIMARY_KEYS[table]
        new = build(getattr(incoming, coll)).select(key)
        old = build(getattr(stored, coll)).select(key)
        frames.append(new.join(old, key, "left_anti").select(F.lit(table).alias("table_name"),
                                                             F.col(key).alias("id")))
    return _union(frames)


# ------------------------------------------------------------------ checks

def write_rejects(rejects: DataFrame, job: str) -> DataFrame:
    """Write rejected rows with their reasons to a rejects table of the job, and read it back."""
    return Z.materialize(rejects, f"{Z.new_work_dir(rejects.sparkSession, job)}/rejects")


def check_column_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Reject rows breaking key uniqueness, non-NULL keys or text length limits, and count them."""
    rejects = write_rejects(Q.violating_rows(all_tables(spark, root)), "constraints")
    return rejects.groupBy("table_name", "column_name", F.col("reason").alias("violation")).agg(F.count("*").alias("rows"))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reject child rows whose film, genre, actor or director key has no parent row, and count them per key."""
    rejects = write_rejects(Q.orphan_rows(all_tables(spark, root)), "references")
    return rejects.groupBy("table_name", "column_name", "missing_id").agg(F.count("*").alias("rows"))


def split_unusable_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Reject raw inputs the load cannot use, each with one reason."""
    from reelhouse.operators import pages as P
    raw = _raw(spark, root)
    entries = P.listing_entries(P.listing_pages_read(raw.listing_pages))
    cast = J.explode_cast(J.decode_credits(raw.api_payloads))
    rejects = write_rejects(Q.unusable_inputs(raw.api_payloads, entries, cast), "unusable-inputs")
    return rejects.select("source", "row_id", "pos", "reason")
