"""Jobs for film resolution, weekly cohorts, review deltas, cursors and run recovery."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse import session as Z
from reelhouse.operators import pages as P
from reelhouse.operators import tables as TB
from reelhouse.operators import tracking as K
from reelhouse.plans.build_jobs import _raw
from reelhouse.plans.ingest import _latest_per_key
from reelhouse.sources import payloads as J
from reelhouse.sources.raw import RawTables
from reelhouse.sources.warehouse import read_or_empty, write_partition


class TrackingInputs:
    """Shared inputs of the tracking jobs, computed once per job.

    Review pages are extracted once and written under the job's work folder,
    because fetch summaries, deltas and staged reviews all read them.
    """

    def __init__(self, spark: SparkSession, root: str, work: str | None = None, run_ids: list[int] | None = None):
        self.spark = spark
        self.raw = _raw(spark, root, run_ids)
        self.work = work or Z.new_work_dir(spark, "tracking")
        self._pages = None
        self._entries = None

    @property
    def entries(self) -> DataFrame:
        if self._entries is None:
            self._entries = Z.materialize(
                P.listing_entries(P.listing_pages_read(self.raw.listing_pages)),
                os.path.join(self.work, "listing_entries"))
        return self._entries

    @property
    def pages(self) -> DataFrame:
        if self._pages is None:
            self._pages = Z.materialize(P.review_pages_read(self.raw.review_pages),
                                        os.path.join(self.work, "review_pages_read"))
        return self._pages

    def fields(self) -> DataFrame:
        return P.review_fields(P.review_blocks(self.pages))

    def fetches(self) -> DataFrame:
        return K.fetch_summary(self.pages, self.fields(), P.review_totals(self.pages))

    def resolved(self) -> DataFrame:
        # The newest lookup of a listed film counts, whichever run made it.
        return resolve(RawTables(self.spark, self.raw.root), self.entries)

    def weekly(self) -> DataFrame:
        return K.completed_runs(self.raw.flow_runs, "weekly")

    def cohorts_by_run(self) -> DataFrame:
        cohorts = K.top_popular(self.entries, self.resolved())
        return K.weekly_cohorts(cohorts, self.weekly())


def resolve(raw: RawTables, entries: DataFrame) -> DataFrame:
    """Listed films whose latest usable lookup names a non-NULL, non-zero first film id."""
    listed = entries.where(F.col("imdb_id").isNotNull()).select("imdb_id").distinct()
    latest = _latest_per_key(J.decode_find(raw.api_payloads))
    return (listed.join(latest, listed["imdb_id"] == latest["request_key"])
            .where(F.col("first_id").isNotNull() & (F.col("first_id") != 0))
            .select(listed["imdb_id"], F.col("first_id").alias("movie_id"), "response_id"))


# --------------------------------------------------------------- resolution

def resolve_movie_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each listed site title id mapped to the film id of its lookup's first result."""
    raw = _raw(spark, root)
    entries = P.listing_entries(P.listing_pages_read(raw.listing_pages))
    return resolve(raw, entries)


def enrich_movies(spark: SparkSession, root: str) -> DataFrame:
    """Resolved films with details: title, review count and credit counts."""
    raw = _raw(spark, root)
    entries = P.listing_entries(P.listing_pages_read(raw.listing_pages))
    films = resolve(raw, entries).select("imdb_id", "movie_id")
    details = J.decode_movie_details(raw.api_payloads).where(~F.col("corrupt"))
    titles = TB.first_version(details, "id").select(F.col("id").alias("movie_id"), "title")
    reviews = (P.review_blocks(P.review_pages_read(raw.review_pages)).groupBy("imdb_id")
               .agg(F.count(F.lit(1)).alias("reviews")))
    credits = J.decode_credits(raw.api_payloads).where(F.col("movie_id").isNotNull())
    latest = (credits.groupBy("movie_id").agg(F.max_by(F.struct(
        F.size("cast").alias("cast_entries"),
        F.size(F.filter("crew", lambda c: c["job"] == S.DIRECTOR_JOB)).alias("director_entries")),
        "response_id").alias("c")))
    return (films.join(titles, "movie_id").join(reviews, "imdb_id", "left").join(latest, "movie_id", "left")
            .select("imdb_id", "movie_id", "title",
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                    F.coalesce(F.col("c.cast_entries"), F.lit(0)).cast("bigint").alias("cast_entries"),
                    F.coalesce(F.col("c.director_entries"), F.lit(0)).cast("bigint").alias("director_entries")))


# ------------------------------------------------------------------ cohorts

def limit_listing(spark: SparkSession, root: str, n: int | None = S.COHORT_CANDIDATES) -> DataFrame:
    """The first ``n`` entries of each listing page (the advertised total bounds it when ``n`` is None)."""
    raw = _raw(spark, root)
    read = P.listing_pages_read(raw.listing_pages)
    entries = P.listing_entries(read)
    return K.limit_listing(entries, P.listing_totals(read), n).select("page_id", "position", "imdb_id", "title")


def top_popular_movies(spark: SparkSession, root: str) -> DataFrame:
    """Per listing page, the tracked cohort: the first ten resolvable films of its first thirty entries."""
    raw = _raw(spark, root)
    entries = P.listing_entries(P.listing_pages_read(raw.listing_pages))
    return K.top_popular(entries, resolve(raw, entries)).select("page_id", "rank", "position", "imdb_id", "movie_id")


def trailing_week(spark: SparkSession, root: str) -> DataFrame:
    """The release window of each weekly run and whether the run listed exactly that window."""
    raw = _raw(spark, root)
    return K.trailing_week(raw.flow_runs, raw.listing_pages)


def rotate_tracked_set(spark: SparkSession, root: str) -> DataFrame:
    """Tracked films per weekly run labelled added, kept or evicted."""
    t = TrackingInputs(spark, root)
    return K.rotate_tracked_set(t.cohorts_by_run(), t.weekly())


def extend_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Every site id ever recorded by a weekly cohort with its latest film id.

    Each run's recorded pairs are written as that run's crosswalk version (a
    partition per run); the crosswalk is the latest pair per site id over all
    versions, and no pair is ever pruned.
    """
    return save_crosswalk(TrackingInputs(spark, root))


def save_crosswalk(t: TrackingInputs) -> DataFrame:
    """Write each run's recorded pairs; returns the crosswalk over all versions."""
    path = os.path.join(t.work, "crosswalk")
    pairs = t.cohorts_by_run().select("seq", "imdb_id", "movie_id", F.col("run_id").cast("bigint").alias("batch_id"))
    write_partition(pairs, path)
    log = read_or_empty(t.spark, path, "seq INT, imdb_id STRING, movie_id INT, batch_id BIGINT").withColumnRenamed(
        "batch_id", "run_id")
    return K.crosswalk(log).select("imdb_id", "movie_id", "first_run_id", "runs")


def cursor_history(spark: SparkSession, root: str) -> DataFrame:
    """The tracked-film cursors saved after each weekly run, one state version (partition) per run.

    Rewriting a run's version replaces it, so a replayed run does not add cursors.
    """
    return save_cursors(TrackingInputs(spark, root))


def save_cursors(t: TrackingInputs) -> DataFrame:
    """Write each run's cursors; returns those of all runs."""
    path = os.path.join(t.work, "cursors")
    cursors = K.cursor_history(t.cohorts_by_run(), t.fetches())
    write_partition(cursors.withColumn("batch_id", F.col("run_id").cast("bigint")).drop("run_id"), path)
    saved = read_or_empty(t.spark, path, "imdb_id STRING, total_reviews BIGINT, last_date_review DATE, batch_id BIGINT")
    return saved.select(F.col("batch_id").alias("run_id"), "imdb_id", "total_reviews", "last_date_review")


# ------------------------------------------------------------------ deltas

def review_delta(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch: reviews seen by the film's previous fetch, advertised now, and the new count."""
    t = TrackingInputs(spark, root)
    return K.review_delta(t.fetches()).select("fetch_id", "imdb_id", "seen", "total", "new_count", "work")


def take_new_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The reviews of each fetch that are new since the film's previous fetch."""
    t = TrackingInputs(spark, root)
    blocks = P.review_blocks(t.pages)
    return K.take_new_reviews(blocks, K.review_delta(t.fetches())).select("fetch_id", "review_pos", "imdb_id")


def upsert_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Each film's review cursor after applying all its fetches in order; written as a new version."""
    t = TrackingInputs(spark, root)
    cursors = K.upsert_cursors(t.fetches())
    return Z.materialize(cursors, os.path.join(t.work, "cursors", "version=1"))


def refresh_staged(t: TrackingInputs) -> DataFrame:
    """Reviews staged per weekly run for tracked films (old cohort deltas and new cohort fetches)."""
    return K.refresh_reviews(t.cohorts_by_run(), t.weekly(), t.fetches(), K.review_delta(t.fetches()), t.fields())


def refresh_tracked_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly run, film and cohort: the number of distinct reviews staged by the refresh.

    The merged reviews are written to staging, then each run's cursors, crosswalk
    pairs and tracked set as that run's state.
    """
    t = TrackingInputs(spark, root)
    merged = K.merge_review_sets(refresh_staged(t), ["run_id", "imdb_id", "cohort"])
    merged = Z.materialize(merged, os.path.join(t.work, "refreshed_reviews"))
    save_cursors(t)
    save_crosswalk(t)
    Z.materialize(K.rotate_tracked_set(t.cohorts_by_run(), t.weekly()), os.path.join(t.work, "tracked_set"))
    return (merged
            .groupBy("run_id", "imdb_id", "cohort").agg(F.count(F.lit(1)).alias("reviews")))


def map_review_ids_for(t: TrackingInputs, run_id: int, started_at) -> DataFrame:
    """Each review fetched in a run with its film id: the run's details first, else the crosswalk."""
    run = F.col("run_id") == F.lit(run_id)
    blocks = P.review_blocks(t.pages.where(run))
    details = J.decode_movie_details(t.raw.api_payloads.where(run))
    own = TB.film_map(details).select("imdb_id", F.col("movie_id").alias("own_id"))
    walk = K.crosswalk_before(t.cohorts_by_run(), started_at).select(
        "imdb_id", F.col("movie_id").alias("walk_id"))
    mapped = blocks.join(own, "imdb_id", "left").join(walk, "imdb_id", "left")
    return mapped.select(
        "fetch_id", "review_pos", "imdb_id", F.coalesce("own_id", "walk_id").alias("movie_id"),
        F.when(F.col("own_id").isNotNull(), F.lit("details"))
        .when(F.col("walk_id").isNotNull(), F.lit("crosswalk")).alias("source"),
        F.coalesce("own_id", "walk_id").isNull().alias("rejected"))


def default_run(flow_runs: DataFrame, flow: str | None = None):
    """The latest run by start time (of one flow if given): (run_id, started_at)."""
    runs = flow_runs.where(F.col("flow") == flow) if flow else flow_runs
    row = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).select("run_id", "started_at").first()
    return (row["run_id"], row["started_at"]) if row else (None, None)


def map_review_ids(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Film ids of the reviews one run fetched (default: the latest run); misses go to the rejects."""
    t = TrackingInputs(spark, root)
    if run_id is None:
        run_id, started = default_run(t.raw.flow_runs)
    else:
        started = t.raw.flow_runs.where(F.col("run_id") == run_id).select("started_at").first()[0]
    mapped = map_review_ids_for(t, run_id, started)
    rejects = mapped.where("rejected").select(F.lit("review").alias("table_name"), F.lit("unmapped").alias("reason"),
                                              F.to_json(F.struct("fetch_id", "review_pos", "imdb_id")).alias("row"))
    rejects.write.mode("overwrite").parquet(os.path.join(t.work, "rejects"))
    return mapped


# --------------------------------------------------------------- recovery

def resume_stopped_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per run: whether its batch takes effect, and which rerun supersedes a stopped run."""
    runs = _raw(spark, root).flow_runs
    stopped = F.col("state").isin("FAILED", "CRASHED")
    reruns = (runs.where(F.col("retry_of").isNotNull())
              .groupBy(F.col("retry_of").alias("run_id"))
              .agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("rerun")))
    return runs.join(reruns, "run_id", "left").select(
        "run_id", (F.col("state") == "COMPLETED").alias("effective"),
        F.when(stopped, F.col("rerun")).alias("superseded_by"))
