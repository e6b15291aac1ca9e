"""Staging: turning raw fetched input into the seven staging collections.

``batch_from_raw`` treats every raw row as one batch. ``ingest_window``
stages one run, following what that run fetched: its listed films, the
lookup that resolves each to a film id, the film's details, its first review
fetch, its latest credits and one person record per credit. Filters on the
run id are pushed into the Parquet scans; the review pages of only the
wanted fetches reach the HTML extractor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions import columns as C
from reelhouse.operators import pages as P
from reelhouse.operators.quality import unusable_inputs
from reelhouse.operators.tables import Batch
from reelhouse.sources import payloads as J
from reelhouse.sources.raw import RawTables
from reelhouse.session import materialize
from reelhouse.sources.warehouse import BatchStore


def staged_reviews(fields: DataFrame) -> DataFrame:
    return fields.select(*S.staging_columns("movie_reviews"))


def all_review_fields(raw: RawTables) -> DataFrame:
    return P.review_fields(P.review_blocks(P.review_pages_read(raw.review_pages)))


def batch_from_raw(raw: RawTables, reviews: DataFrame | None = None) -> Batch:
    """Every raw row as one batch: all genres, film versions, reviews, credits and credited people."""
    api = raw.api_payloads
    details = J.decode_movie_details(api).where(~F.col("corrupt"))
    credits = J.decode_credits(api)
    cast = J.explode_cast(credits)
    directors = J.explode_directors(credits)
    people = J.decode_people(api)
    cast_ids = cast.where(F.col("id").isNotNull()).select("id").distinct()
    director_ids = directors.where(F.col("id").isNotNull()).select("id").distinct()
    if reviews is None:
        reviews = all_review_fields(raw)
    return Batch.conformed({
        "movie_genres": J.decode_genres(api),
        "movie_details": details,
        "movie_reviews": staged_reviews(reviews),
        "movie_actor_credits": cast,
        "actor_details": people.join(cast_ids, "id", "left_semi"),
        "movie_director_credits": directors,
        "director_details": people.join(director_ids, "id", "left_semi"),
    })


def _latest_per_key(df: DataFrame, key="request_key") -> DataFrame:
    """The whole row with the largest response id per key (a column name or a list of them)."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in df.columns]), "response_id").alias("_r"))
            .select("_r.*"))


def resolved_films(finds: DataFrame, listed: DataFrame) -> DataFrame:
    """Listed films (per run) with the id of their latest usable lookup: a first result with a non-NULL, non-zero id."""
    latest = _latest_per_key(finds.where("first_id <> 0"), ["run_id", "request_key"])
    return (listed.join(latest, (listed["run_id"] == latest["run_id"])
                        & (listed["imdb_id"] == latest["request_key"]))
            .select(listed["run_id"], listed["imdb_id"], F.col("first_id").alias("movie_id"),
                    F.col("response_id").alias("find_response_id")))


_PERSON_COLS = ["response_id", "id", "name", "gender", "birthday", "deathday", "popularity", "place_of_birth"]


class RunIngest:
    """What each run stages, for many runs at once, as lazy DataFrames keyed by ``run_id``.

    A run stages its listed films that resolve through its own lookups and
    have a usable details response in the run; for each, the reviews of its
    first review fetch in the run, the cast and directing entries (with ids)
    of its latest credits response, and one person record per such entry
    from the run's person responses. Genres are the entries of the run's
    genres responses. Every step is a join or grouping on ``run_id`` plus
    the film or person key, so all runs are staged in one pass.
    """

    def __init__(self, raw: RawTables, run_ids: list[int] | None = None, windows: DataFrame | None = None,
                 work: str | None = None, pages_read: DataFrame | None = None):
        self.raw = raw
        self.pages_read = pages_read
        self.run_ids = run_ids

        def only(df: DataFrame) -> DataFrame:
            return df if run_ids is None else df.where(C.one_of("run_id", run_ids))

        self.api = only(raw.api_payloads)
        self.review_pages = only(raw.review_pages)
        listing_pages = only(raw.listing_pages)
        if windows is not None:
            inside = ((F.col("date_from") >= F.col("window_from")) & (F.col("date_to") <= F.col("window_to")))
            listing_pages = listing_pages.join(F.broadcast(windows), "run_id").where(inside).drop(
                "window_from", "window_to")
        self.listing = P.listing_entries(P.listing_pages_read(listing_pages))
        listed = self.listing.where(F.col("imdb_id").isNotNull()).select("run_id", "imdb_id").distinct()
        self.resolved = resolved_films(J.decode_find(self.api), listed)
        movies = _latest_per_key(J.decode_movie_details(self.api).where(~F.col("corrupt")),
                                 ["run_id", "request_key"])
        r = self.resolved
        self.films = r.join(movies, (movies["run_id"] == r["run_id"])
                            & (movies["request_key"] == r["movie_id"].cast("string"))).select(
            r["imdb_id"].alias("listed_imdb_id"), r["movie_id"].alias("staged_id"),
            *[movies[c] for c in movies.columns])
        if work is not None:
            # Staged films feed every collection; written once, read by each.
            self.listing = materialize(self.listing, os.path.join(work, "listing_entries"))
            self.films = materialize(self.films, os.path.join(work, "staged_films"))
        self.details = self.films.dropDuplicates(["run_id", "response_id"])
        wanted = self.films.select("run_id", F.col("staged_id").cast("string").alias("request_key")).distinct()
        credits = _latest_per_key(J.decode_credits(self.api), ["run_id", "request_key"]).join(
            wanted, ["run_id", "request_key"], "left_semi")
        self.cast = J.explode_cast(credits).where(F.col("id").isNotNull())
        self.directors = J.explode_directors(credits).where(F.col("id").isNotNull())
        person = _latest_per_key(J.decode_people(self.api), ["run_id", "id"])
        self.actor_details = self.cast.select("run_id", "id").join(person, ["run_id", "id"]).select(
            "run_id", *_PERSON_COLS)
        self.director_details = self.directors.select("run_id", "id").join(person, ["run_id", "id"]).select(
            "run_id", *_PERSON_COLS)
        self.genres = J.decode_genres(self.api)

    def review_fields(self) -> DataFrame:
        """Reviews of the first review fetch of each staged film, per run."""
        pages = self.review_pages
        wanted = self.films.select("run_id", F.col("listed_imdb_id").alias("imdb_id")).distinct()
        first_fetch = (pages.select("run_id", "imdb_id", "fetch_id")
                       .join(wanted, ["run_id", "imdb_id"], "left_semi")
                       .groupBy("run_id", "imdb_id").agg(F.min("fetch_id").alias("fetch_id")))
        if self.pages_read is not None:
            # Pages already extracted by the caller: pick the wanted fetches from them.
            chosen = self.pages_read.join(first_fetch, ["run_id", "imdb_id", "fetch_id"], "left_semi")
            return P.review_fields(P.review_blocks(chosen))
        chosen = pages.join(first_fetch, ["run_id", "imdb_id", "fetch_id"], "left_semi")
        return P.review_fields(P.review_blocks(P.review_pages_read(chosen)))

    def collections(self) -> dict[str, DataFrame]:
        """The seven collections with a ``run_id`` column."""
        return {
            "movie_genres": self.genres,
            "movie_details": self.details,
            "movie_reviews": self.review_fields(),
            "movie_actor_credits": self.cast,
            "actor_details": self.actor_details,
            "movie_director_credits": self.directors,
            "director_details": self.director_details,
        }

    def skipped(self) -> DataFrame:
        """Unusable inputs of the runs, each with its reason and run."""
        cast_all = J.explode_cast(J.decode_credits(self.api))
        return unusable_inputs(self.api, self.listing, cast_all)


def staged_columns(name: str) -> list[str]:
    return S.staging_columns(name)


# ------------------------------------------------------------ staging store

class StagingStore(BatchStore):
    """Staged collections, one folder per collection; each run is a batch (``batch_id``)."""

    def write_runs(self, run_ids: list[int], collections: dict[str, DataFrame], skipped: DataFrame) -> None:
        """Stage runs from collections carrying ``run_id``, without de-duplication.

        Whatever was staged for these runs before is replaced, also in collections
        that now have no rows.
        """
        self.begin()
        batch = F.col("run_id").cast("bigint").alias("batch_id")
        for name in S.STAGING_COLLECTIONS:
            self.write(name, collections[name].select(*[F.col(f"`{c}`") for c in staged_columns(name)], batch))
        self.write("_skipped", skipped.select("*", batch).drop("run_id"))
        self.commit(*run_ids)

    def read(self, name: str) -> DataFrame:
        return self.committed_rows(name, S.STAGING_SCHEMAS[name])

    def counts(self) -> DataFrame:
        """Documents stored per run and collection."""
        frames = [self.read(n).groupBy(F.col("batch_id").alias("run_id"))
                  .agg(F.count(F.lit(1)).alias("rows")).withColumn("collection", F.lit(n))
                  for n in S.STAGING_COLLECTIONS]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select("run_id", "collection", "rows")
