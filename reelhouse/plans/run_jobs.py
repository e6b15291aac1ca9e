"""Run-level jobs: staging runs, the backfill and weekly entry points, and the full rebuild.

Staging is computed for all runs in one pass (``RunIngest``) and written
partitioned by run. Loading is inherently ordered: each run's batch loads
into the warehouse left by the runs before it, so the entry points walk the
(small) list of runs in schedule order and run one distributed load per run.
Each batch commits last; replaying runs adds nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse import session as Z
from reelhouse.functions import columns as C
from reelhouse.operators import pages as P
from reelhouse.operators import tables as TB
from reelhouse.operators import tracking as K
from reelhouse.plans.build_jobs import _raw
from reelhouse.plans.extract_jobs import scan_release_window
from reelhouse.plans.ingest import RunIngest, StagingStore, batch_from_raw, staged_columns
from reelhouse.plans.load import load_batch, load_batches
from reelhouse.plans.track_jobs import TrackingInputs, default_run
from reelhouse.sources import payloads as J
from reelhouse.sources.raw import RawTables
from reelhouse.sources.warehouse import BatchStore, Warehouse


def _collection_counts(spark: SparkSession, store: StagingStore, run_id: int) -> DataFrame:
    names = spark.createDataFrame([(n,) for n in S.STAGING_COLLECTIONS], "collection STRING")
    got = store.counts().where(F.col("run_id") == run_id).select("collection", "rows")
    return names.join(got, "collection", "left").select(
        "collection", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def stage_runs(raw, store: StagingStore, run_ids: list[int],
               windows: DataFrame | None = None, pages_read: DataFrame | None = None) -> None:
    ingest = RunIngest(raw, run_ids, windows, work=os.path.join(store.root, "_work", uuid.uuid4().hex[:8]),
                       pages_read=pages_read)
    store.write_runs(run_ids, ingest.collections(), ingest.skipped())


def ingest_window(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Stage one run (default: the latest run) as the seven collections; rows per collection."""
    t = TrackingInputs(spark, root)
    if run_id is None:
        run_id, _ = default_run(t.raw.flow_runs)
    store = StagingStore(spark, os.path.join(t.work, "staging"))
    stage_runs(t.raw, store, [run_id])
    return _collection_counts(spark, store, run_id)


def _run_ids(flow_runs: DataFrame) -> list[int]:
    return [r["run_id"] for r in flow_runs.select("run_id").distinct().collect()]


def scan_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged film details of every run, read back with their declared schema."""
    t = TrackingInputs(spark, root)
    store = StagingStore(spark, os.path.join(t.work, "staging"))
    stage_runs(t.raw, store, _run_ids(t.raw.flow_runs))
    return store.read("movie_details").select(
        F.col("batch_id").alias("run_id"), F.col("id").alias("movie_id"), "imdb_id", "response_id")


def append_staging(spark: SparkSession, root: str) -> DataFrame:
    """Documents stored per run and collection after staging every run twice (the second replaces the first)."""
    t = TrackingInputs(spark, root)
    store = StagingStore(spark, os.path.join(t.work, "staging"))
    runs = _run_ids(t.raw.flow_runs)
    ingest = RunIngest(t.raw, runs, work=os.path.join(t.work, "ingest"))
    collections = ingest.collections()
    # Read from their pages once, stored twice.
    collections["movie_reviews"] = Z.materialize(collections["movie_reviews"], os.path.join(t.work, "ingest", "reviews"))
    for _ in range(2):
        store.write_runs(runs, collections, ingest.skipped())
    return store.counts()


# -------------------------------------------------------------- run batches

class RunFlows:
    """Processing runs: extracted pages, staging, tracking state and a warehouse.

    All runs in scope are staged, transformed and decided in one pass, keyed
    by ``batch_id`` (the run id), then loaded by one ordered multi-batch load.
    The warehouse and the tracking state live under ``home`` (default: a fresh
    folder). With ``run_ids`` only these runs' pages are read; what the tracking
    needs of other runs comes from the state. A stopped run is never loaded, but its
    review fetches count as a film's previous ones: the next load reads them and
    keeps their totals in the state.
    """

    def __init__(self, spark: SparkSession, root: str, home: str | None = None, run_ids: list[int] | None = None):
        self.spark = spark
        work = Z.new_work_dir(spark, "tracking")
        self.wh = Warehouse(spark, os.path.join(home or work, "warehouse"))
        self.state = BatchStore(spark, os.path.join(home or work, "state"))
        log = RawTables(spark, root).flow_runs
        if run_ids is not None:
            known = self.state.committed_rows("fetches", "run_id BIGINT", but=run_ids).select("run_id").distinct()
            log = log.join(known, "run_id", "left_anti")
        self.stopped = _run_ids(log.where(F.col("state") != "COMPLETED"))
        self.t = TrackingInputs(spark, root, work, None if run_ids is None else [*run_ids, *self.stopped])
        self.run_ids = run_ids
        self.work = work
        self.store = StagingStore(spark, os.path.join(self.work, "staging"))
        self._staged = False
        self._refresh = None
        self._cohorts = None
        self._fetches = None

    def stage(self, run_ids: list[int]) -> None:
        if not self._staged:
            stage_runs(self.t.raw, self.store, run_ids, K.run_windows(self.t.raw.flow_runs), self.t.pages)
            self._staged = True

    @property
    def cohorts(self) -> DataFrame:
        if self._cohorts is None:
            cohorts = self.t.cohorts_by_run().drop("position")
            if self.run_ids is not None:
                films = cohorts.select("run_id", "imdb_id", "movie_id", "rank")
                earlier = self.state.committed_rows("tracked_set", films.schema, but=self.run_ids).drop("batch_id")
                cohorts = cohorts.unionByName(earlier.join(self.t.weekly().select("run_id", "seq", "started_at"), "run_id"))
            self._cohorts = Z.materialize(cohorts, os.path.join(self.work, "cohorts"))
        return self._cohorts

    @property
    def fetches(self) -> DataFrame:
        if self._fetches is None:
            fetches = self.t.fetches()
            if self.run_ids is not None:
                earlier = self.state.committed_rows("fetches", fetches.schema, but=self.run_ids).drop("batch_id")
                fetches = fetches.unionByName(earlier)
            self._fetches = Z.materialize(fetches, os.path.join(self.work, "fetches"))
        return self._fetches

    @property
    def refresh(self) -> DataFrame:
        if self._refresh is None:
            staged = K.refresh_reviews(self.cohorts, self.t.weekly(), self.fetches, K.review_delta(self.fetches), self.t.fields())
            self._refresh = Z.materialize(
                staged.select("run_id", "cohort", *staged_columns("movie_reviews")),
                os.path.join(self.work, "refresh_reviews"))
        return self._refresh

    def batches(self, runs: list, weekly_runs: list[int]) -> TB.Batch:
        """Staged collections of the runs (with ``batch_id``), refreshed reviews added to weekly ones.

        A review that both hold is merged when the review table is built.
        """
        ids = [r["run_id"] for r in runs]
        staged = {n: self.store.read(n).where(C.one_of("batch_id", ids)) for n in S.STAGING_COLLECTIONS}
        if not weekly_runs:
            return TB.Batch(**staged)
        extra = (self.refresh.where(C.one_of("run_id", weekly_runs))
                 .select(F.col("run_id").cast("bigint").alias("batch_id"), *staged_columns("movie_reviews")))
        return TB.Batch(**{**staged, "movie_reviews": staged["movie_reviews"].unionByName(extra)})

    def review_films(self, batch: TB.Batch, runs: list) -> DataFrame:
        """Per run and site id: the run's own details map, else the crosswalk recorded by earlier runs.

        The crosswalk lookup is an as-of join: the film's cohort records with
        a start time before the run's, latest first, matched on the site id.
        """
        started = self.spark.createDataFrame([(r["run_id"], r["started_at"]) for r in runs],
                                             "batch_id BIGINT, run_started TIMESTAMP")
        details = J.decode_movie_details(self.t.raw.api_payloads).withColumn(
            "batch_id", F.col("run_id").cast("bigint")).join(F.broadcast(started.select("batch_id")), "batch_id")
        own = TB.film_map(details, by=["batch_id"]).select("batch_id", "imdb_id", F.col("movie_id").alias("own_id"))
        keys = batch.movie_reviews.select("batch_id", "imdb_id").distinct().join(F.broadcast(started), "batch_id")
        walk = (keys.join(self.cohorts.select("imdb_id", "seq", "started_at", "movie_id"), "imdb_id")
                .where(F.col("started_at") < F.col("run_started"))
                .groupBy("batch_id", "imdb_id").agg(F.max_by("movie_id", "seq").alias("walk_id")))
        return own.join(walk, ["batch_id", "imdb_id"], "full").select(
            "batch_id", "imdb_id", F.coalesce("own_id", "walk_id").alias("movie_id"))

    def write_state(self, run_ids: list[int], weekly_runs: list[int]) -> None:
        """Fetch totals of the runs and of stopped ones; cursors, crosswalk pairs and tracked set of the weekly ones.

        The crosswalk as of a run is the latest pair per site id over that run
        and the runs before it; pairs are never pruned.
        """
        tables = {"fetches": self.fetches.where(C.one_of("run_id", [*run_ids, *self.stopped]))}
        if weekly_runs:
            cohort = self.cohorts.where(C.one_of("run_id", weekly_runs))
            tables |= {"cursors": K.cursor_history(cohort, self.fetches),
                       "crosswalk": cohort.select("run_id", "seq", "imdb_id", "movie_id"),
                       "tracked_set": cohort.select("run_id", "imdb_id", "movie_id", "rank")}
        self.state.begin()
        batch = F.when(C.one_of("run_id", run_ids), F.col("run_id")).otherwise(run_ids[-1] if run_ids else None)
        for name, rows in tables.items():
            self.state.write(name, rows.withColumn("batch_id", batch.cast("bigint")))
        self.state.commit(*run_ids)

    def process(self, runs: list, review_films: str = "run", batch_ids: list[int] | None = None) -> DataFrame:
        """Stage, transform and load the runs in order; counts per run (``batch_id``) and table.

        ``review_films`` is 'run' (the run's details, then the crosswalk) or
        'batch' (the batch's own details only).
        """
        ids = [r["run_id"] for r in runs]
        self.stage(ids)
        weekly = [r["run_id"] for r in runs if r["flow"] == "weekly"]
        batch = self.batches(runs, weekly)
        films = self.review_films(batch, runs) if review_films == "run" else None
        tables = TB.build_tables(batch, films, by=["batch_id"])
        self.write_state(ids, weekly)
        if batch_ids is not None:
            renumber = self.spark.createDataFrame(list(zip(ids, batch_ids)), "batch_id BIGINT, new_id BIGINT")
            tables = {t: df.join(F.broadcast(renumber), "batch_id").drop("batch_id")
                      .withColumnRenamed("new_id", "batch_id") for t, df in tables.items()}
            ids = batch_ids
        return load_batches(self.wh, tables, ids)

    def completed(self, flow: str | None = None) -> list:
        return K.completed_runs(self.t.raw.flow_runs, flow).orderBy("seq").collect()


def _completed_run(spark: SparkSession, root: str, run_id: int | None, flow: str | None = None) -> list:
    """The completed run of that id, or the last scheduled one; at most one row."""
    runs = K.completed_runs(RawTables(spark, root).flow_runs, flow)
    if run_id is not None:
        runs = runs.where(F.col("run_id") == run_id)
    return runs.orderBy(F.desc("seq")).limit(1).collect()


def backfill_run(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Backfill entry point: stage one backfill run's range, transform it and load it into an empty warehouse.

    The range comes from the run's parameters; only listing pages inside it
    are staged. Review film ids come from the batch's own film details.
    """
    run = _completed_run(spark, root, run_id, "backfill")
    flows = RunFlows(spark, root, run_ids=[r["run_id"] for r in run])
    return flows.process(run, review_films="batch").select("table_name", "loaded", "rejected")


def load_run(spark: SparkSession, root: str, home: str, run_id: int | None = None) -> DataFrame:
    """Load one completed run into the warehouse kept under ``home``; rows loaded, skipped and rejected per table.

    Of other runs only lookups and the review fetches of stopped runs are read. Earlier
    cohorts, review totals and film ids come from the state that earlier loads left
    under ``home``, so runs are to be loaded in schedule order. Without ``run_id`` the last
    scheduled run is loaded. A run that is loaded again skips its stored rows and leaves
    the state as it is. An empty or missing ``home`` starts a new warehouse.
    """
    run = _completed_run(spark, root, run_id)
    flows = RunFlows(spark, root, home, [r["run_id"] for r in run])
    stored = [r["run_id"] for r in run if r["run_id"] in flows.wh.batches()]
    counts = flows.process(run, batch_ids=[flows.wh.new_batch()] if stored else None)
    return counts.select("table_name", "loaded", "skipped", "rejected")


NEXT_WEEK_COLUMNS = ("table_name STRING, stored_before BIGINT, loaded BIGINT, skipped BIGINT, rejected BIGINT, "
                     "stored_after BIGINT")


def load_next_week(spark: SparkSession, root: str, home: str | None = None, run_id: int | None = None) -> DataFrame:
    """Load one completed weekly run into a stored warehouse; rows per table before, during and after the load.

    ``home`` holds the warehouse and the state that earlier loads left; without it, the
    completed runs scheduled before this one are loaded into a new one first. By default
    the last scheduled weekly run is loaded. Loading it again adds nothing. Without a
    completed weekly run there are no rows.
    """
    run = _completed_run(spark, root, run_id, "weekly")
    if not run:
        return spark.createDataFrame([], NEXT_WEEK_COLUMNS)
    if home is None:
        home = Z.new_work_dir(spark, "warehouse")
        earlier = []
        for r in K.completed_runs(RawTables(spark, root).flow_runs).orderBy("seq").collect():
            if r["run_id"] == run[0]["run_id"]:
                break
            earlier.append(r)
        if earlier:
            RunFlows(spark, root, home, [r["run_id"] for r in earlier]).process(earlier)
    before = _stored(spark, home)
    counts = load_run(spark, root, home, run[0]["run_id"]).collect()
    after = _stored(spark, home)
    rows = [(r["table_name"], before[r["table_name"]], r["loaded"], r["skipped"], r["rejected"], after[r["table_name"]])
            for r in counts]
    return spark.createDataFrame(rows, NEXT_WEEK_COLUMNS)


def _stored(spark: SparkSession, home: str) -> dict[str, int]:
    counts = Warehouse(spark, os.path.join(home, "warehouse")).table_counts()
    return {r["table_name"]: r["rows"] for r in counts.collect()}


def backfill_dates(spark: SparkSession, root: str, date_from: str = "2024-01-01", date_to: str = "2024-01-02",
                   home: str | None = None) -> DataFrame:
    """Load the films released in a range of dates, with all that belongs to them, whichever runs fetched it.

    A film without a release date is taken if a listing of releases inside the range
    names it. The films' rows are those that all input as one batch gives, so ranges can
    be loaded in any order, and a range loaded again adds nothing. Only the films' own
    review pages are parsed. ``home`` holds the warehouse to load into (default: a new
    one). Returns the rows loaded, skipped and rejected per table.
    """
    raw = _raw(spark, root)
    home = home or Z.new_work_dir(spark, "backfill")
    details = J.decode_movie_details(raw.api_payloads).where(~F.col("corrupt"))
    films = TB.film_map(details)
    listed = films.join(scan_release_window(spark, root, date_from, date_to), "imdb_id", "left_semi")
    movie = TB.build_movie(details)
    inside = F.col("release_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
    chosen = movie.where(inside).select("movie_id").union(
        movie.where(F.col("release_date").isNull()).select("movie_id").join(listed, "movie_id", "left_semi"))
    chosen = Z.materialize(chosen, os.path.join(Z.new_work_dir(spark, "backfill"), "films"))

    pages = raw.review_pages.join(films.join(chosen, "movie_id", "left_semi"), "imdb_id", "left_semi")
    reviews = P.review_fields(P.review_blocks(P.review_pages_read(pages)))
    tables = TB.build_tables(batch_from_raw(raw, reviews), films)
    for name in ("movie", "movie_genre", "movie_cast", "movie_direction", "review"):
        tables[name] = tables[name].join(chosen, "movie_id", "left_semi")
    tables["actor"] = tables["actor"].join(tables["movie_cast"], "actor_id", "left_semi")
    tables["director"] = tables["director"].join(tables["movie_direction"], "director_id", "left_semi")
    wh = Warehouse(spark, os.path.join(home, "warehouse"))
    return load_batch(wh, tables, wh.new_batch()).select("table_name", "loaded", "skipped", "rejected")


def weekly_run(spark: SparkSession, root: str) -> DataFrame:
    """Weekly entry point for every completed weekly run in order: rows loaded, skipped and rejected."""
    flows = RunFlows(spark, root)
    runs = flows.completed("weekly")
    if not runs:
        return spark.createDataFrame([], "run_id BIGINT, table_name STRING, loaded BIGINT, skipped BIGINT, "
                                         "rejected BIGINT")
    counts = flows.process(runs)
    return counts.select(F.col("batch_id").alias("run_id"), "table_name", "loaded", "skipped", "rejected")


def rebuild_warehouse(spark: SparkSession, root: str, replay: bool = False) -> DataFrame:
    """Replay every completed run in schedule order from empty state; final row count per table.

    With ``replay`` the same runs are processed a second time as new
    batches, which adds nothing.
    """
    flows = RunFlows(spark, root)
    runs = flows.completed()
    if runs:
        flows.process(runs)
        if replay:
            offset = max(r["run_id"] for r in runs) + 1
            flows.process(runs, batch_ids=[offset + i for i in range(len(runs))])
    return flows.wh.table_counts()
