from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.plans import build_jobs, run_jobs


def _rows(warehouse):
    return {t: sorted(map(repr, warehouse.read(t).collect())) for t in S.WAREHOUSE_TABLES}


def test_runs_loaded_one_by_one_give_the_rebuilt_warehouse(spark, odd, tmp_path):
    whole = run_jobs.RunFlows(spark, odd)
    runs = whole.completed()
    whole.process(runs)
    home = str(tmp_path / "home")
    for run in runs:
        run_jobs.load_run(spark, odd, home, run["run_id"])
    one_by_one = run_jobs.Warehouse(spark, f"{home}/warehouse")
    assert _rows(one_by_one) == _rows(whole.wh)
    assert one_by_one.read("review").count() > 0


def _stored(spark, home):
    counts = run_jobs.Warehouse(spark, f"{home}/warehouse").table_counts()
    return {r["table_name"]: r["rows"] for r in counts.collect()}


def test_next_week_equals_the_rebuild_up_to_its_run(spark, small, tmp_path):
    whole = run_jobs.RunFlows(spark, small)
    runs = whole.completed()
    last = max(i for i, r in enumerate(runs) if r["flow"] == "weekly")
    whole.process(runs[:last + 1])
    home = str(tmp_path / "home")
    run_jobs.RunFlows(spark, small, home, [r["run_id"] for r in runs[:last]]).process(runs[:last])
    state = run_jobs.BatchStore(spark, f"{home}/state")
    first = run_jobs.load_next_week(spark, small, home).collect()
    saved = sorted(map(tuple, state.committed_rows("tracked_set", "run_id BIGINT, imdb_id STRING").collect()))
    assert {r["table_name"]: r["stored_after"] for r in first} == _stored(spark, whole.work) == _stored(spark, home)
    assert all(r["stored_before"] + r["loaded"] == r["stored_after"] for r in first) and sum(r["loaded"] for r in first) > 0
    again = run_jobs.load_next_week(spark, small, home).collect()
    assert all(r["loaded"] == 0 and r["stored_before"] == r["stored_after"] for r in again)
    assert [r["loaded"] + r["skipped"] for r in first] == [r["skipped"] for r in again]
    state.begin()
    assert saved == sorted(map(tuple, state.committed_rows("tracked_set", "run_id BIGINT, imdb_id STRING").collect())) != []
    assert _rows(whole.wh) == _rows(run_jobs.Warehouse(spark, f"{home}/warehouse"))


def test_date_ranges_load_in_any_order(spark, odd, tmp_path):
    early, late = ("2024-01-01", "2024-06-30"), ("2024-04-01", "2024-12-31")
    homes = [str(tmp_path / "a"), str(tmp_path / "b")]
    for home, order in zip(homes, ([early, late], [late, early])):
        for dates in order:
            counts = run_jobs.backfill_dates(spark, odd, *dates, home=home).collect()
            assert [r["table_name"] for r in counts] == list(S.WAREHOUSE_TABLES)
    assert all(r["loaded"] == 0 for r in run_jobs.backfill_dates(spark, odd, *early, home=homes[0]).collect())
    stored = [run_jobs.Warehouse(spark, f"{home}/warehouse") for home in homes]
    assert _rows(stored[0]) == _rows(stored[1])
    films = {r["movie_id"] for r in stored[0].read("movie").collect()}
    dated = {r["movie_id"] for r in build_jobs.build_movie(spark, odd).where("release_date IS NOT NULL").collect()}
    assert dated and dated <= films
    reviews = build_jobs.build_review(spark, odd).where(F.col("movie_id").isin(films))
    assert stored[0].read("review").count() + stored[0].rejects().where("table_name = 'review'").distinct().count() >= reviews.count()
    none = run_jobs.backfill_dates(spark, odd, *reversed(early)).collect()
    assert {r["table_name"] for r in none if r["loaded"]} == {"genre"}
