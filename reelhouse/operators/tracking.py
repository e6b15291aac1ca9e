"""Weekly tracking of popular films: cohorts, review deltas, cursors and the id crosswalk.

Every weekly run selects a cohort (the first ten resolvable films of its
listing page), takes the new reviews of last week's cohort, records review
cursors and grows the site-id to film-id crosswalk. The state a run depends
on is "the previous weekly run", so these jobs number the completed weekly
runs in schedule order and join run ``k`` to run ``k - 1``: all runs are
computed in one pass, with no loop over runs on the Spark driver.

Fetch-level windows (the previous fetch of a film) are partitioned by film
over one row per fetch, and a film has one fetch per run, so no partition
grows with the number of reviews, however skewed reviews are across films.
The run-order window covers one row per scheduled run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas as S


# ------------------------------------------------------------------- runs

def completed_runs(flow_runs: DataFrame, flow: str | None = None) -> DataFrame:
    """Completed runs numbered in schedule order (start time, then id, breaking ties)."""
    runs = flow_runs.where(F.col("state") == "COMPLETED")
    if flow:
        runs = runs.where(F.col("flow") == flow)
    order = Window.orderBy("scheduled_for", "started_at", "run_id")
    return runs.select("run_id", "flow", "scheduled_for", "started_at", "parameters",
                       F.row_number().over(order).alias("seq"))


def trailing_week(flow_runs: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Release window of each weekly run: its UTC run date and the six days before."""
    weekly = flow_runs.where(F.col("flow") == "weekly").select(
        "run_id", F.to_date("scheduled_for").alias("run_date"))
    windows = weekly.select("run_id", "run_date", F.date_sub("run_date", 6).alias("date_from"),
                            F.col("run_date").alias("date_to"))
    listed = listing_pages.select("run_id", "date_from", "date_to").distinct().withColumn("_l", F.lit(True))
    return windows.join(listed, ["run_id", "date_from", "date_to"], "left").select(
        "run_id", "run_date", "date_from", "date_to", F.coalesce("_l", F.lit(False)).alias("listed"))


def run_windows(flow_runs: DataFrame) -> DataFrame:
    """Release window each run asks for: a weekly run's trailing week, a backfill run's parameters."""
    run_date = F.to_date("scheduled_for")
    weekly = F.col("flow") == "weekly"

    def param(key: str):
        return F.try_to_date(F.get_json_object("parameters", f"$.{key}"), "yyyy-MM-dd")

    return flow_runs.select(
        "run_id",
        F.when(weekly, F.date_sub(run_date, 6)).otherwise(param("release_date_from")).alias("window_from"),
        F.when(weekly, run_date).otherwise(param("release_date_to")).alias("window_to"))


# ---------------------------------------------------------------- cohorts

def limit_listing(entries: DataFrame, totals: DataFrame | None = None, n: int | None = S.COHORT_CANDIDATES) -> DataFrame:
    """The first ``n`` entries of each page; with ``n=None`` the page's advertised total bounds it."""
    if n is not None:
        return entries.where(F.col("position") <= n)
    bound = totals.select("page_id", "total")
    return (entries.join(bound, "page_id", "left")
            .where(F.col("total").isNull() | (F.col("position") <= F.col("total"))).drop("total"))


def top_popular(entries: DataFrame, resolved: DataFrame, size: int = S.COHORT_SIZE,
                candidates: int = S.COHORT_CANDIDATES) -> DataFrame:
    """Per listing page: of its first ``candidates`` entries, the first ``size`` that resolve."""
    qualifying = (limit_listing(entries, n=candidates).where(F.col("imdb_id").isNotNull())
                  .join(resolved.select("imdb_id", "movie_id"), "imdb_id"))
    rank = F.row_number().over(Window.partitionBy("page_id").orderBy("position"))
    return (qualifying.withColumn("rank", rank).where(F.col("rank") <= size)
            .select("page_id", "run_id", "rank", "position", "imdb_id", "movie_id"))


def weekly_cohorts(cohorts: DataFrame, weekly: DataFrame) -> DataFrame:
    """Cohort films of each completed weekly run, with the run's sequence number."""
    return cohorts.join(weekly.select("run_id", "seq", "started_at"), "run_id").select(
        "run_id", "seq", "started_at", "imdb_id", "movie_id", "rank", "position")


def rotate_tracked_set(cohorts_by_run: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per run: films added (new only), kept (both) or evicted (old cohort only)."""
    new = cohorts_by_run.select("seq", "imdb_id").distinct().withColumn("_new", F.lit(True))
    old = (cohorts_by_run.select((F.col("seq") + 1).alias("seq"), "imdb_id").distinct()
           .withColumn("_old", F.lit(True)))
    both = new.join(old, ["seq", "imdb_id"], "full").join(weekly.select("seq", "run_id"), "seq")
    label = (F.when(F.col("_new").isNotNull() & F.col("_old").isNotNull(), F.lit("kept"))
             .when(F.col("_new").isNotNull(), F.lit("added")).otherwise(F.lit("evicted")))
    return both.select("run_id", "imdb_id", label.alias("label"))


def crosswalk(cohorts_by_run: DataFrame) -> DataFrame:
    """Site id to film id pairs recorded by cohorts; the latest run's pair wins, none is pruned."""
    return (cohorts_by_run.groupBy("imdb_id")
            .agg(F.max_by("movie_id", "seq").alias("movie_id"),
                 F.min_by("run_id", "seq").alias("first_run_id"),
                 F.countDistinct("run_id").alias("runs")))


def crosswalk_before(cohorts_by_run: DataFrame, started_at) -> DataFrame:
    """The crosswalk as recorded by runs started before ``started_at``."""
    return crosswalk(cohorts_by_run.where(F.col("started_at") < started_at)).select("imdb_id", "movie_id")


# ---------------------------------------------------------------- fetches

def fetch_summary(pages_read: DataFrame, fields: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per review fetch: film, run, advertised total, first dated review and parsed count."""
    runs = pages_read.groupBy("fetch_id").agg(F.max("run_id").alias("run_id"))
    dated = F.when(F.col("date").isNotNull(), F.struct("review_pos", "date"))
    parsed = fields.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("parsed"), F.min(dated).getField("date").alias("last_date_review"))
    return (totals.join(runs, "fetch_id", "left").join(parsed, "fetch_id", "left")
            .select("fetch_id", "imdb_id", "run_id", "total",
                    F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"), "last_date_review"))


def review_delta(fetches: DataFrame) -> DataFrame:
    """Per fetch: the previous fetch's total (seen), this total, the new count and whether there is work."""
    prev = Window.partitionBy("imdb_id").orderBy("fetch_id")
    with_prev = fetches.select(
        "fetch_id", "imdb_id", "run_id", "total",
        F.lag("fetch_id").over(prev).alias("prev_fetch_id"),
        F.lag("total").over(prev).alias("prev_total"),
        F.lag("last_date_review").over(prev).alias("cursor_date"))
    seen = F.coalesce("prev_total", F.lit(0)).cast("bigint")
    work = F.col("total") > seen
    return with_prev.select(
        "fetch_id", "imdb_id", "run_id", seen.alias("seen"), "total",
        F.when(work, F.col("total") - seen).otherwise(F.lit(0)).cast("bigint").alias("new_count"),
        work.alias("work"), "prev_fetch_id", "cursor_date")


def take_new_reviews(blocks: DataFrame, deltas: DataFrame) -> DataFrame:
    """Reviews of a fetch that are new since the previous fetch, counted by totals.

    Without a cursor date every review of a fetch with work is kept; with one,
    the first ``new_count`` reviews in page order.
    """
    d = deltas.where(F.col("work")).select("fetch_id", "new_count", "cursor_date")
    return (blocks.join(d, "fetch_id")
            .where(F.col("cursor_date").isNull() | (F.col("review_pos") <= F.col("new_count")))
            .drop("new_count", "cursor_date"))


def upsert_cursors(fetches: DataFrame) -> DataFrame:
    """Each film's cursor after applying its fetches in order.

    A fetch sets the cursor when its total exceeds every earlier total of the
    film (and 0); the running maximum is a window over the film's fetches.
    The date is the last setting fetch's first dated review, an earlier one
    kept when that is NULL.
    """
    before = Window.partitionBy("imdb_id").orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    best = F.coalesce(F.max("total").over(before), F.lit(0))
    setting = fetches.withColumn("_sets", F.col("total") > best).where("_sets")
    dated = F.when(F.col("last_date_review").isNotNull(), F.struct("fetch_id", "last_date_review"))
    return setting.groupBy("imdb_id").agg(
        F.max("total").cast("bigint").alias("total_reviews"),
        F.max(dated).getField("last_date_review").alias("last_date_review"),
        F.count(F.lit(1)).alias("updates"))


def cursor_history(cohorts_by_run: DataFrame, fetches: DataFrame) -> DataFrame:
    """Tracked-film state after each weekly run: one cursor per cohort film from its latest fetch in the run."""
    latest = (fetches.groupBy("run_id", "imdb_id")
              .agg(F.max_by(F.struct("total", "last_date_review"), "fetch_id").alias("f")))
    films = cohorts_by_run.select("run_id", "imdb_id").distinct()
    return films.join(latest, ["run_id", "imdb_id"], "left").select(
        "run_id", "imdb_id", F.coalesce(F.col("f.total"), F.lit(0)).cast("bigint").alias("total_reviews"),
        F.col("f.last_date_review").alias("last_date_review"))


def refresh_reviews(cohorts_by_run: DataFrame, weekly: DataFrame, fetches: DataFrame, deltas: DataFrame,
                    reviews: DataFrame) -> DataFrame:
    """Reviews each weekly run stages for tracked films, tagged with run and cohort.

    For run k with a non-empty cohort k-1 ('old'): each old film's new reviews
    from its first fetch in the run; each film of cohort k ('new'): every
    review of its last fetch in the run. The first run stages none. Runs come
    from ``weekly``, so old films are refreshed by a run with an empty cohort too.
    A run tracks ten films, so their fetches are few: they are sent to the reviews,
    and only the reviews they choose are shuffled.
    """
    runs_with_old = cohorts_by_run.select((F.col("seq") + 1).alias("seq")).distinct()
    run_of_seq = weekly.select("seq", "run_id")
    old = (cohorts_by_run.select((F.col("seq") + 1).alias("seq"), "imdb_id").distinct()
           .join(run_of_seq, "seq"))
    new = (cohorts_by_run.select("seq", "run_id", "imdb_id").distinct()
           .join(runs_with_old, "seq", "left_semi"))
    by_run = fetches.groupBy("run_id", "imdb_id").agg(
        F.min("fetch_id").alias("first_fetch"), F.max("fetch_id").alias("last_fetch"))
    old_fetch = old.join(by_run, ["run_id", "imdb_id"]).select(
        "run_id", "imdb_id", F.col("first_fetch").alias("fetch_id"), F.lit("old").alias("cohort"))
    new_fetch = new.join(by_run, ["run_id", "imdb_id"]).select(
        "run_id", "imdb_id", F.col("last_fetch").alias("fetch_id"), F.lit("new").alias("cohort"))
    r = reviews.drop("run_id", "imdb_id")
    old_reviews = take_new_reviews(r.join(F.broadcast(old_fetch), "fetch_id"), deltas)
    new_reviews = r.join(F.broadcast(new_fetch), "fetch_id")
    return old_reviews.unionByName(new_reviews)


REVIEW_IDENTITY = ["summary", "text", "rating", "author", "date", "helpful", "not_helpful"]


def merge_review_sets(reviews: DataFrame, by: list[str]) -> DataFrame:
    """Distinct reviews per group on all seven review fields, NULL equal to NULL."""
    return reviews.select(*by, *REVIEW_IDENTITY).distinct()
