import math

import pytest

from reelhouse.plans import build_jobs, extract_jobs, load_jobs
from tests import brute_force as bf


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_film_review_stats_matches_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = bf.film_review_stats(folder)
    got = {r["movie_id"]: (r["reviews"], r["rated"], r["avg_rating"])
           for r in build_jobs.film_review_stats(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, (n, rated, avg) in expected.items():
        assert got[k][:2] == (n, rated) and _close(got[k][2], avg)


def test_build_review_matches_brute_force(spark, odd):
    got = {tuple(r) for r in build_jobs.build_review(spark, odd).collect()}
    assert got == bf.review_table(odd)


def test_review_blocks_are_keyed_by_fetch_and_position(spark, odd):
    blocks = extract_jobs.split_review_blocks(spark, odd)
    assert blocks.count() == blocks.select("fetch_id", "review_pos").distinct().count()


def test_transform_all_counts_equal_the_builds(spark, odd):
    counts = {r["table_name"]: r["rows"] for r in load_jobs.transform_all(spark, odd).collect()}
    assert counts["review"] == len(bf.review_table(odd))
    assert counts["movie"] == build_jobs.build_movie(spark, odd).count()
    assert counts["actor"] == build_jobs.build_actor(spark, odd).count()


@pytest.mark.parametrize("which", ["odd", "small"])
def test_ingest_window_matches_brute_force_for_every_run(spark, which, request):
    from reelhouse import schemas as S
    from reelhouse.plans import run_jobs
    folder = request.getfixturevalue(which)
    for run in bf.distinct_by(bf.rows(folder, "flow_runs"), "run_id"):
        expected = bf.ingest_counts(folder, run["run_id"], S.LISTING_TOTAL_PATH)
        got = {r["collection"]: r["rows"] for r in run_jobs.ingest_window(spark, folder, run["run_id"]).collect()}
        assert got == expected, run["run_id"]


def test_weekly_tracking_matches_brute_force(spark, odd):
    from reelhouse import schemas as S
    from reelhouse.plans import track_jobs
    history, refresh = bf.tracking(odd, S.LISTING_TOTAL_PATH)
    got_history = {(r["run_id"], r["imdb_id"]): (r["total_reviews"], r["last_date_review"])
                   for r in track_jobs.cursor_history(spark, odd).collect()}
    got_refresh = {(r["run_id"], r["imdb_id"], r["cohort"]): r["reviews"]
                   for r in track_jobs.refresh_tracked_reviews(spark, odd).collect()}
    assert got_history == history
    assert got_refresh == refresh


def test_nested_reviews_flatten_back_to_the_extracted_reviews(spark, odd):
    from pyspark.sql import functions as F
    nested = extract_jobs.nest_reviews(spark, odd)
    flat = nested.select("fetch_id", "page_no", F.posexplode("Reviews").alias("i", "r")).select(
        (F.lit(25) * (F.col("page_no") - 1) + F.col("i") + 1).alias("review_pos"), "fetch_id", "r.*")
    got = {(r["fetch_id"], r["review_pos"]): (r["Review Summary"], r["Review"], r["Rating"], r["Author"],
                                              r["Date"], r["Helpful"], r["Not Helpful"]) for r in flat.collect()}
    fields = extract_jobs.fill_review_defaults(spark, odd).join(
        extract_jobs.extract_reviews_modern(spark, odd).unionByName(extract_jobs.extract_reviews_legacy(spark, odd))
        .select("fetch_id", "review_pos", "date", "helpful", "not_helpful"), ["fetch_id", "review_pos"])
    want = {(r["fetch_id"], r["review_pos"]): (r["summary"], r["text"], r["rating"], r["author"],
                                               None if r["date"] is None else r["date"].isoformat(),
                                               r["helpful"], r["not_helpful"]) for r in fields.collect()}
    assert got == want


def test_review_volume_by_week_matches_brute_force(spark, odd):
    import datetime as dt
    from reelhouse.plans import build_jobs as B
    per = {}
    for row in bf.review_table(odd):
        if row[5] is None:
            continue
        week = row[5] - dt.timedelta(days=row[5].weekday())
        per.setdefault((row[0], week), []).append(row[3])
    want = {k: (len(v), sum(x is not None for x in v)) for k, v in per.items()}
    got = {(r["movie_id"], r["week_start"]): (r["reviews"], r["rated"])
           for r in B.review_volume_by_week(spark, odd).collect()}
    assert got == want
