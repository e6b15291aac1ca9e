"""Building the eight warehouse tables from one batch of staged collections.

A batch is the seven staging collections (genres, film details, reviews,
cast credits, actor details, director credits, director details) as flat
DataFrames. Each ``build_*`` function turns one collection into one typed
warehouse table. Keyed tables keep the first-arrived version per key
(smallest response id) with ``min_by``, which aggregates partially on the map
side and so never gathers a hot key's rows in one task; keyless tables remove
whole-row duplicates with ``distinct`` (NULL equal to NULL).
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions import columns as C


@dataclass
class Batch:
    """The seven staging collections of one batch."""

    movie_genres: DataFrame
    movie_details: DataFrame
    movie_reviews: DataFrame
    movie_actor_credits: DataFrame
    actor_details: DataFrame
    movie_director_credits: DataFrame
    director_details: DataFrame

    def collections(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    @classmethod
    def conformed(cls, collections: dict[str, DataFrame]) -> "Batch":
        """A batch whose collections carry exactly the staging columns, in order."""
        return cls(**{name: collections[name].select(*[F.col(f"`{n}`") for n in S.staging_columns(name)])
                      for name in S.STAGING_COLLECTIONS})


def conform(df: DataFrame, table: str, keep=()) -> DataFrame:
    """Columns of a warehouse table, in declared order, cast to declared types (after any ``keep`` columns)."""
    return df.select(*keep, *[F.col(f"`{c}`").cast(t).alias(c) for c, t, _ in S.WAREHOUSE_COLUMNS[table]])


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's columns; rows have the same one when all columns are equal, NULL equal to NULL."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])), 256)


def first_version(df: DataFrame, key: str, order: str = "response_id", by=()) -> DataFrame:
    """The whole first-arrived row per non-NULL key (smallest ``order``), per ``by`` group."""
    cols = [c for c in df.columns if c not in by]
    return (df.where(F.col(key).isNotNull())
            .groupBy(*by, key)
            .agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in cols]), order).alias("_first"))
            .select(*by, "_first.*"))


def film_map(details: DataFrame, by=()) -> DataFrame:
    """One film id per site title id: the details response with the largest response id wins."""
    return (details.where(~F.col("corrupt") if "corrupt" in details.columns else F.lit(True))
            .where(F.col("imdb_id").isNotNull() & F.col("id").isNotNull())
            .groupBy(*by, "imdb_id")
            .agg(F.max_by("id", "response_id").alias("movie_id"),
                 F.max("response_id").alias("response_id"),
                 F.countDistinct("id").alias("ids")))


# ------------------------------------------------------------------ builders
#
# Every builder takes ``by``: extra columns (such as ``batch_id``) that split
# the input into independent batches, so many runs' tables are built at once.

def build_genre(movie_genres: DataFrame, by=()) -> DataFrame:
    return conform(movie_genres.select(*by, "genre_id", "name").distinct(), "genre", by)


def movie_rows(details: DataFrame, by=()) -> DataFrame:
    """The kept details row per film: its first usable response."""
    return first_version(details, "id", by=by)


def movie_values(details: DataFrame, by=()) -> DataFrame:
    """Every details row as a typed and cleaned row of the movie table, after the ``by`` columns."""
    return conform(details.select(
        *by,
        F.col("id").alias("movie_id"),
        C.blank_to_null("title").alias("title"),
        "budget",
        C.blank_to_null("homepage").alias("homepage"),
        C.blank_to_null("overview").alias("overview"),
        C.nan_to_null("popularity").alias("popularity"),
        C.poster_url("poster_path").alias("poster_path"),
        C.iso_date("release_date").alias("release_date"),
        F.col("revenue").cast("double").alias("revenue"),
        "runtime",
        C.blank_to_null("film_status").alias("status"),
        C.blank_to_null("tagline").alias("tagline"),
        C.nan_to_null("vote_average").alias("vote_average"),
        F.col("vote_count").cast("double").alias("vote_count"),
    ), "movie", by)


def build_movie(details: DataFrame, by=()) -> DataFrame:
    return movie_values(movie_rows(details, by), by)


def movie_genre_rows(details: DataFrame, by=()) -> DataFrame:
    """Candidate (film, genre) pairs: one per film version and non-NULL genre id."""
    return conform(details.where(F.col("id").isNotNull())
                   .select(*by, F.col("id").alias("movie_id"), F.explode("genres").alias("g"))
                   .select(*by, "movie_id", F.col("g.id").alias("genre_id"))
                   .where(F.col("genre_id").isNotNull()), "movie_genre", by)


def build_movie_genre(details: DataFrame, by=()) -> DataFrame:
    """Distinct (film, genre) pairs from every version of each film's details."""
    return movie_genre_rows(details, by).distinct()


def _build_person(people: DataFrame, table: str, by=()) -> DataFrame:
    key = S.PRIMARY_KEYS[table]
    kept = first_version(people, "id", by=by)
    return conform(kept.select(
        *by, F.col("id").alias(key), "name", C.gender_label("gender").alias("gender"),
        C.iso_date("birthday").alias("birthday"), C.iso_date("deathday").alias("deathday"),
        "popularity", "place_of_birth"), table, by)


def build_actor(actor_details: DataFrame, by=()) -> DataFrame:
    return _build_person(actor_details, "actor", by)


def build_director(director_details: DataFrame, by=()) -> DataFrame:
    return _build_person(director_details, "director", by)


def cast_rows(credits: DataFrame, by=()) -> DataFrame:
    """Candidate cast bridge rows, before de-duplication."""
    return conform(credits.where(F.col("id").isNotNull()).select(
        *by, F.col("id").alias("actor_id"), C.blank_to_null("character").alias("character"),
        F.col("order").alias("order_num"), F.col("movie_tmdb_id").alias("movie_id")), "movie_cast", by)


def build_movie_cast(credits: DataFrame, by=()) -> DataFrame:
    return cast_rows(credits, by).distinct()


def direction_rows(credits: DataFrame, by=()) -> DataFrame:
    return conform(credits.where(F.col("id").isNotNull()).select(
        *by, F.col("id").alias("director_id"),
        C.blank_to_null("known_for_department").alias("known_for_department"),
        F.col("movie_tmdb_id").alias("movie_id")), "movie_direction", by)


def build_movie_direction(credits: DataFrame, by=()) -> DataFrame:
    return direction_rows(credits, by).distinct()


def review_rows(reviews: DataFrame, films: DataFrame, by=(), keep=()) -> DataFrame:
    """Candidate review rows: each review mapped to its film id, after its ``keep`` columns; unmapped reviews drop out.

    ``films`` maps imdb_id (per ``by`` group) to movie_id. It is small next
    to the reviews; AQE broadcasts it when its measured size allows and
    otherwise splits the hot films' partitions of the sort-merge join.
    """
    mapped = reviews.join(films.select(*by, "imdb_id", "movie_id"), [*by, "imdb_id"])
    return conform(mapped.select(
        *by, *keep, "movie_id", F.col("summary").alias("review_summary"), F.col("text").alias("review_text"),
        C.rating_value("rating").alias("rating"), "author", "date",
        F.col("helpful").cast("double").alias("helpful"),
        F.col("not_helpful").cast("double").alias("not_helpful")), "review", [*by, *keep])


def build_review(reviews: DataFrame, films: DataFrame, by=()) -> DataFrame:
    return review_rows(reviews, films, by).distinct()


def build_tables(batch: Batch, films: DataFrame | None = None, by=()) -> dict[str, DataFrame]:
    """The eight warehouse tables of a batch (or of each ``by`` group), in load order.

    ``films`` maps the batch's reviews to film ids; by default it comes from
    the batch's own film details.
    """
    if films is None:
        films = film_map(batch.movie_details, by)
    return {
        "genre": build_genre(batch.movie_genres, by),
        "movie": build_movie(batch.movie_details, by),
        "movie_genre": build_movie_genre(batch.movie_details, by),
        "actor": build_actor(batch.actor_details, by),
        "director": build_director(batch.director_details, by),
        "movie_cast": build_movie_cast(batch.movie_actor_credits, by),
        "movie_direction": build_movie_direction(batch.movie_director_credits, by),
        "review": build_review(batch.movie_reviews, films, by),
    }
