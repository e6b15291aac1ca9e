import contextlib
import io

from reelhouse.plans import build_jobs


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_each_review_page_is_read_once(spark, small):
    plan = _plan(build_jobs.build_review(spark, small))
    assert plan.count("ArrowEvalPython (") == 1


def test_filters_and_pruning_reach_the_page_scan(spark, small):
    from pyspark.sql import functions as F
    from reelhouse.operators import pages as P
    from reelhouse.sources.raw import RawTables
    raw = RawTables(spark, small)
    plan = _plan(P.review_totals(P.review_pages_read(raw.review_pages.where(F.col("run_id") == 7))))
    assert "EqualTo(run_id,7)" in plan
    assert "fetched_at" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_page_copies_meet_in_one_shuffle_before_parsing(spark, small):
    from reelhouse.operators import pages as P
    from reelhouse.sources.raw import RawTables
    plan = _plan(P.review_pages_read(RawTables(spark, small).review_pages))
    assert plan.count(" Exchange (") == 1 or plan.count("Exchange (") == 1
    tree = plan.split("(1)")[0]
    assert tree.index("ArrowEvalPython") < tree.index("Exchange")


def test_python_gets_few_pages_at_a_time(spark, small):
    """Also where the session sets no bound (0): a worker's memory would grow with the pages of its task."""
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for bound in ("0", "10000", "8"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", bound)
            build_jobs.build_review(spark, small)
            assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) == min(int(bound) or 32, 32)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_refresh_shuffles_only_the_reviews_of_tracked_fetches(spark):
    """Tracked films have few fetches, which go to the reviews, whatever size Spark expects of them."""
    from reelhouse.operators import tracking as K
    cohorts = spark.createDataFrame([], "seq INT, run_id BIGINT, imdb_id STRING")
    weekly = spark.createDataFrame([], "seq INT, run_id BIGINT")
    fetches = spark.createDataFrame([], "fetch_id BIGINT, imdb_id STRING, run_id BIGINT, total BIGINT, last_date_review DATE")
    reviews = spark.createDataFrame([(5, 1, "a", 10, "tt1")],
                                    "fetch_id BIGINT, review_pos INT, text STRING, run_id BIGINT, imdb_id STRING")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(K.refresh_reviews(cohorts, weekly, fetches, K.review_delta(fetches), reviews))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin Inner") == 2
