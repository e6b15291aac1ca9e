import datetime as dt

from pyspark.sql import functions as F

from reelhouse.functions import columns as C


def _one(spark, values, expr, ddl="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_titles(spark):
    got = _one(spark, ["12. Paper Moons", "3. 2001. Again", "1917", "    7.\tSpaced  \n", None, ""],
               C.clean_title)
    assert got == ["Paper Moons", "2001. Again", "1917", "Spaced", "N/A", ""]


def test_title_ids(spark):
    got = _one(spark, ["/title/tt0000042/?ref_=x", None, "/name/x/", "/title/", "/x/title/TT9/", "/title/tt1"],
               C.title_id)
    assert got == ["tt0000042", None, None, None, "TT9", "tt1"]


def test_vote_counts(spark):
    got = _one(spark, ["87", "1.2K", "32.3K", "4.1M", None, "n/a", "1.2k", "", "1.5"], C.vote_count)
    assert got == [87, 1200, 32299, 4099999, 0, None, None, None, None]


def test_helpful_sentences(spark):
    df = spark.createDataFrame([("7 out of 10 found this helpful.",),
                                ("950 out of 1,020 found this helpful",), (None,), ("Was this helpful?",)], "v STRING")
    h, n = C.helpful_votes("v")
    assert [tuple(r) for r in df.select(h, n).collect()] == [(7, 3), (0, 0), (0, 0), (0, 0)]


def test_review_dates(spark):
    rows = [("5 March 2024", "legacy"), ("05 march 2024", "legacy"), ("31 February 2024", "legacy"),
            ("Mar 5, 2024", "modern"), ("No date", "modern"), ("", "modern"), (None, "legacy"),
            ("Mar 5, 2024", "legacy")]
    df = spark.createDataFrame(rows, "v STRING, layout STRING")
    got = [r[0] for r in df.select(C.review_date("v", "layout")).collect()]
    d = dt.date(2024, 3, 5)
    assert got == [d, d, None, d, None, None, None, None]


def test_ratings(spark):
    got = _one(spark, ["8", "No rating", "8/10", "NaN", " 7.5 ", "-1e2", "Infinity", "1e999", "", None],
               C.rating_value)
    assert got == [8.0, None, None, None, 7.5, -100.0, None, None, None, None]


def test_gender_labels(spark):
    got = _one(spark, [0, 1, 2, 3, 4, None], C.gender_label, "v INT")
    assert got == ["Not set / not specified", "Female", "Male", "Non-binary", "4", None]


def test_poster_urls(spark):
    got = _one(spark, ["/a.jpg", "", None, "  "], C.poster_url)
    assert got == ["https://image.tmdb.org/t/p/w500/a.jpg", None, None, "https://image.tmdb.org/t/p/w500  "]


def test_count_tokens(spark):
    df = spark.createDataFrame([("1-50 of 1,234",), ("2,310 reviews",), ("",), (None,), ("of many",)], "v STRING")
    got = [tuple(r) for r in df.select(C.count_token(C.last_token("v")), C.count_token(C.first_token("v"))).collect()]
    assert got == [(1234, None), (None, 2310), (None, None), (None, None), (None, None)]
