from datetime import date

import datetime as dt
import os

from reelhouse import schemas as S
from reelhouse.operators import pages as P
from reelhouse.operators import tracking as K
from reelhouse.plans import track_jobs

D1, D2, D3 = dt.date(2024, 1, 3), dt.date(2024, 1, 5), dt.date(2024, 1, 9)
FETCH = "fetch_id BIGINT, imdb_id STRING, run_id BIGINT, total BIGINT, parsed BIGINT, last_date_review DATE"


def test_review_delta_and_new_reviews(spark):
    fetches = spark.createDataFrame([
        (1, "a", 1, 10, 10, D1), (2, "a", 2, 13, 13, D2),      # date cursor: first 3 reviews
        (3, "b", 1, 10, 10, None), (4, "b", 2, 13, 13, None),  # no cursor date: every review
        (5, "c", 1, 10, 10, D1), (6, "c", 2, 9, 9, D1),        # total fell: nothing
        (7, "d", 1, 0, 0, None),                               # total 0: never work
    ], FETCH)
    deltas = {r["fetch_id"]: (r["seen"], r["total"], r["new_count"], r["work"])
              for r in K.review_delta(fetches).collect()}
    assert deltas[2] == (10, 13, 3, True) and deltas[1] == (0, 10, 10, True)
    assert deltas[6] == (10, 9, 0, False) and deltas[7] == (0, 0, 0, False)
    blocks = spark.createDataFrame([(f, p, "x") for f in (2, 4, 6) for p in range(1, 14)],
                                   "fetch_id BIGINT, review_pos INT, imdb_id STRING")
    kept = K.take_new_reviews(blocks, K.review_delta(fetches)).groupBy("fetch_id").count().collect()
    assert {r["fetch_id"]: r["count"] for r in kept} == {2: 3, 4: 13}


def test_cursor_follows_rising_totals_and_keeps_old_dates(spark):
    fetches = spark.createDataFrame([
        (1, "a", 1, 0, 0, None), (2, "a", 2, 5, 5, D1), (3, "a", 3, 3, 3, D3),
        (4, "a", 4, 7, 7, None), (5, "a", 5, 7, 7, D2),
    ], FETCH)
    (row,) = K.upsert_cursors(fetches).collect()
    assert (row["imdb_id"], row["total_reviews"], row["last_date_review"], row["updates"]) == ("a", 7, D1, 2)


def test_first_dated_review_is_the_cursor(spark):
    fields = spark.createDataFrame([(1, "a", 1, None), (1, "a", 2, D1), (1, "a", 3, D2), (2, "b", 1, None)],
                                   "fetch_id BIGINT, imdb_id STRING, review_pos INT, date DATE")
    got = {r["fetch_id"]: r["last_date_review"] for r in P.latest_review_dates(fields).collect()}
    assert got == {1: D1, 2: None}


def test_cohort_takes_first_ten_resolvable_of_first_thirty(spark):
    entries = spark.createDataFrame([(1, 1, p, f"tt{p}") for p in range(1, 41)],
                                    "page_id BIGINT, run_id BIGINT, position INT, imdb_id STRING")
    resolved = spark.createDataFrame([(f"tt{p}", p) for p in range(25, 41)], "imdb_id STRING, movie_id INT")
    rows = K.top_popular(entries, resolved).orderBy("rank").collect()
    assert [(r["rank"], r["position"]) for r in rows] == [(i + 1, 25 + i) for i in range(6)]


def test_rotation_labels_and_next_set_is_the_new_cohort(spark):
    cohorts = spark.createDataFrame([(10, 1, "a"), (10, 1, "b"), (20, 2, "b"), (20, 2, "c")],
                                    "run_id BIGINT, seq INT, imdb_id STRING")
    weekly = spark.createDataFrame([(10, 1), (20, 2)], "run_id BIGINT, seq INT")
    got = {(r["run_id"], r["imdb_id"]): r["label"] for r in K.rotate_tracked_set(cohorts, weekly).collect()}
    assert got == {(10, "a"): "added", (10, "b"): "added", (20, "a"): "evicted", (20, "b"): "kept",
                   (20, "c"): "added"}


def _write_runs(spark, folder, rows):
    spark.createDataFrame(rows, S.RAW_SCHEMAS["flow_runs"]).write.parquet(os.path.join(folder, "flow_runs.parquet"))


def test_stopped_runs_and_their_reruns(spark, tmp_path):
    t = dt.datetime(2024, 1, 7, 23)
    _write_runs(spark, str(tmp_path), [
        (1, "weekly", t, t, None, "CRASHED", "{}", None),
        (2, "weekly", t, t + dt.timedelta(hours=1), t, "FAILED", "{}", 1),
        (3, "weekly", t, t + dt.timedelta(hours=2), t, "COMPLETED", "{}", 2),
        (4, "weekly", t, t + dt.timedelta(hours=3), t, "COMPLETED", "{}", 1),
        (5, "backfill", t, t, None, "FAILED", "{}", None),
    ])
    got = {r["run_id"]: (r["effective"], r["superseded_by"])
           for r in track_jobs.resume_stopped_runs(spark, str(tmp_path)).collect()}
    assert got == {1: (False, 4), 2: (False, 3), 3: (True, None), 4: (True, None), 5: (False, None)}


def test_trailing_week_is_the_run_date_and_six_days_before(spark, tmp_path):
    t = dt.datetime(2024, 1, 7, 23)
    _write_runs(spark, str(tmp_path), [(1, "weekly", t, t, t, "COMPLETED", "{}", None),
                                       (2, "weekly", t + dt.timedelta(days=7), t, t, "COMPLETED", "{}", None),
                                       (3, "backfill", t, t, t, "COMPLETED", "{}", None)])
    spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 7), t, "")],
                          S.RAW_SCHEMAS["listing_pages"]).write.parquet(str(tmp_path / "listing_pages.parquet"))
    got = {r["run_id"]: (r["run_date"], r["date_from"], r["date_to"], r["listed"])
           for r in track_jobs.trailing_week(spark, str(tmp_path)).collect()}
    assert got == {1: (dt.date(2024, 1, 7), dt.date(2024, 1, 1), dt.date(2024, 1, 7), True),
                   2: (dt.date(2024, 1, 14), dt.date(2024, 1, 8), dt.date(2024, 1, 14), False)}


def test_old_films_are_refreshed_by_a_run_without_a_cohort(spark):
    """Made-up runs: the first tracks one film, the second lists none."""
    from reelhouse.operators import tracking as K
    cohorts = spark.createDataFrame([(1, 10, "tt1")], "seq INT, run_id BIGINT, imdb_id STRING")
    weekly = spark.createDataFrame([(1, 10), (2, 20)], "seq INT, run_id BIGINT")
    fetches = spark.createDataFrame([(5, "tt1", 10, 1, date(2024, 3, 5)), (6, "tt1", 20, 2, None)],
                                    "fetch_id BIGINT, imdb_id STRING, run_id BIGINT, total BIGINT, last_date_review DATE")
    reviews = spark.createDataFrame([(5, 1, "a", 10, "tt1"), (6, 1, "b", 20, "tt1"), (6, 2, "a", 20, "tt1")],
                                    "fetch_id BIGINT, review_pos INT, summary STRING, run_id BIGINT, imdb_id STRING")
    staged = K.refresh_reviews(cohorts, weekly, fetches, K.review_delta(fetches), reviews).collect()
    assert [(r["run_id"], r["cohort"], r["summary"]) for r in staged] == [(20, "old", "b")]
