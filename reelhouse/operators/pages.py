"""Extraction jobs over fetched listing and review pages.

Each page is read once by an Arrow UDF that returns raw field
strings (see ``reelhouse.functions.html``); everything after that is Spark:
``posexplode`` flattens entries and review blocks, and column expressions
clean titles, ids, counts, dates and ratings. Filters on the page tables
(run, film, window) are applied before the UDF so the scan prunes row groups
and Python only sees pages that are needed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas as S
from reelhouse.functions import columns as C
from reelhouse.functions.html import REVIEW_FIELDS, read_listing_page, read_review_page

_LISTING_READ = T.StructType([
    T.StructField("header", T.StringType()),
    T.StructField("entries", T.ArrayType(T.StructType([
        T.StructField("href", T.StringType()),
        T.StructField("raw_title", T.StringType()),
    ]))),
])

_REVIEW_READ = T.StructType([
    T.StructField("modern_total", T.StringType()),
    T.StructField("legacy_total", T.StringType()),
    T.StructField("blocks", T.ArrayType(T.StructType(
        [T.StructField("layout", T.StringType())]
        + [T.StructField(f, T.StringType()) for f in REVIEW_FIELDS]))),
])


# The same two types in Arrow's terms.
_LISTING_ROW = pa.struct({"header": pa.string(), "entries": pa.list_(pa.struct({"href": pa.string(), "raw_title": pa.string()}))})
_REVIEW_ROW = pa.struct({"modern_total": pa.string(), "legacy_total": pa.string(),
                         "blocks": pa.list_(pa.struct(dict.fromkeys(("layout", *REVIEW_FIELDS), pa.string())))})


@F.arrow_udf(_LISTING_READ)
def _read_listing_html(html: pa.Array) -> pa.Array:
    rows = []
    for page in html:
        header, items = read_listing_page(page.as_py(), S.LISTING_TOTAL_PATH)
        rows.append({"header": header, "entries": [{"href": href, "raw_title": title} for href, title in items]})
    return pa.array(rows, _LISTING_ROW)


@F.arrow_udf(_REVIEW_READ)
def _read_review_html(html: pa.Array) -> pa.Array:
    """Pages turn into Arrow data one by one, so that only one page's elements and texts are Python objects."""
    read = []
    for page in html:
        modern, legacy, blocks = read_review_page(page.as_py())
        read.append(pa.array([{"modern_total": modern, "legacy_total": legacy, "blocks": blocks}], _REVIEW_ROW))
    return pa.concat_arrays(read) if read else pa.array([], _REVIEW_ROW)


# Marked non-deterministic so that Catalyst never copies a page read into a
# pushed-down filter (such as the non-empty check it infers for posexplode),
# which would parse every page twice; filters are applied before the read.
read_listing_html = _read_listing_html.asNondeterministic()
read_review_html = _read_review_html.asNondeterministic()


# ------------------------------------------------------------------ listings

def listing_pages_read(listing_pages: DataFrame) -> DataFrame:
    """Distinct listing pages with their header text and entries (href, raw_title)."""
    return (listing_pages
            .select("page_id", "run_id", "date_from", "date_to", "fetched_at",
                    read_listing_html("html").alias("p"))
            .select("page_id", "run_id", "date_from", "date_to", "fetched_at",
                    F.col("p.header").alias("header"), F.col("p.entries").alias("entries"))
            .dropDuplicates(["page_id"]))


def listing_entries(pages_read: DataFrame) -> DataFrame:
    """One row per listing entry: position (1-based, page order), href, raw_title, imdb_id, title."""
    return (pages_read
            .select("page_id", "run_id", "date_from", "date_to", "fetched_at",
                    F.posexplode("entries").alias("p0", "e"))
            .select("page_id", "run_id", "date_from", "date_to", "fetched_at",
                    (F.col("p0") + 1).alias("position"),
                    F.col("e.href").alias("href"), F.col("e.raw_title").alias("raw_title"))
            .withColumn("imdb_id", C.title_id("href"))
            .withColumn("title", C.clean_title("raw_title")))


def listing_totals(pages_read: DataFrame) -> DataFrame:
    """Advertised result count (last header token, commas removed) and number of entries per page."""
    return pages_read.select(
        "page_id", "run_id",
        C.count_token(C.last_token("header"), "int").alias("total"),
        F.size("entries").alias("entries"))


# ------------------------------------------------------------------- reviews

def review_pages_read(review_pages: DataFrame) -> DataFrame:
    """Review pages with their two header texts and raw review blocks, one row per page.

    One shuffle on ``page_id`` spreads the pages over all tasks, whatever files
    they came in, and brings stored copies of a page together, so that each page
    is parsed once.
    """
    keep = ["page_id", "fetch_id", "run_id", "imdb_id", "page_no", "fetched_at"]
    pages = review_pages.select(*keep, "html").repartition("page_id").dropDuplicates(["page_id"])
    return (pages
            .select(*keep, read_review_html("html").alias("p"))
            .select(*keep, "p.modern_total", "p.legacy_total", "p.blocks"))


def review_blocks(pages_read: DataFrame) -> DataFrame:
    """One row per review block with its position in the fetch, layout and raw field texts."""
    keep = ["page_id", "fetch_id", "run_id", "imdb_id", "page_no", "fetched_at"]
    return (pages_read
            .select(*keep, F.posexplode("blocks").alias("p0", "b"))
            .select(*keep,
                    (F.lit(S.REVIEWS_PER_PAGE) * (F.col("page_no") - 1) + F.col("p0") + 1)
                    .cast("int").alias("review_pos"),
                    F.col("b.layout").alias("layout"),
                    *[F.col(f"b.{f}").alias(f"raw_{f}") for f in REVIEW_FIELDS]))


def review_fields(blocks: DataFrame) -> DataFrame:
    """Review blocks with placeholders filled, dates parsed and votes counted."""
    helpful, not_helpful = C.helpful_votes("raw_sentence")
    modern = F.col("layout") == "modern"
    return blocks.select(
        "page_id", "fetch_id", "run_id", "imdb_id", "page_no", "fetched_at", "review_pos", "layout",
        *C.with_placeholders("raw_rating", "raw_summary", "raw_text", "raw_author"),
        F.coalesce("raw_date", F.lit(S.NO_DATE)).alias("date_text"),
        C.review_date("raw_date", "layout").alias("date"),
        F.when(modern, C.vote_count("raw_up")).otherwise(helpful).alias("helpful"),
        F.when(modern, C.vote_count("raw_down")).otherwise(not_helpful).alias("not_helpful"),
    )


def page_review_total(pages_read: DataFrame) -> Column:
    modern = C.count_token(C.first_token("modern_total"))
    legacy = C.count_token(C.first_token("legacy_total"))
    return F.coalesce(modern, legacy)


def review_totals(pages_read: DataFrame) -> DataFrame:
    """Advertised review count per fetch, read from its page 1 (0 without one)."""
    first_page = F.col("page_no") == 1
    return (pages_read
            .select("fetch_id", "imdb_id", "page_no", page_review_total(pages_read).alias("page_total"))
            .groupBy("fetch_id")
            .agg(F.coalesce(F.max(F.when(first_page, F.col("imdb_id"))), F.max("imdb_id")).alias("imdb_id"),
                 F.coalesce(F.max(F.when(first_page, F.col("page_total"))), F.lit(0)).cast("bigint")
                 .alias("total")))


def fetch_totals(review_pages: DataFrame) -> DataFrame:
    """Advertised total per fetch, parsing only first pages; fetches without one get 0."""
    first = review_totals(review_pages_read(review_pages.where(F.col("page_no") == 1)))
    fetches = review_pages.groupBy("fetch_id").agg(F.max("imdb_id").alias("any_imdb_id"))
    return fetches.join(first, "fetch_id", "left").select(
        "fetch_id", F.coalesce("imdb_id", "any_imdb_id").alias("imdb_id"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))


def latest_review_dates(fields: DataFrame) -> DataFrame:
    """Per fetch, the date of its first dated review in page order (not the latest date)."""
    dated = F.when(F.col("date").isNotNull(), F.struct("review_pos", "date"))
    return (fields.groupBy("fetch_id")
            .agg(F.max("imdb_id").alias("imdb_id"),
                 F.min(dated).getField("date").alias("last_date_review")))



# Field names of a nested review document, in order.
NESTED_REVIEW_FIELDS = ["Review Summary", "Review", "Rating", "Author", "Date", "Helpful", "Not Helpful"]


def nest_reviews(pages_read: DataFrame) -> DataFrame:
    """Each fetched page's reviews as one document: ``Movie ID`` and a ``Reviews`` array in page order.

    The page's extracted block array is already in page order, so the
    documents are built with ``transform`` on that array, row by row: no
    grouping, and no document grows past one page of reviews however many
    reviews a film has. Dates are ISO text (NULL when missing or invalid).
    """
    def document(b):
        modern = b["layout"] == "modern"
        helpful, not_helpful = C.helpful_votes(b["sentence"])
        rating, summary, text, author = C.with_placeholders(b["rating"], b["summary"], b["text"], b["author"])
        return F.struct(
            summary.alias("Review Summary"), text.alias("Review"), rating.alias("Rating"), author.alias("Author"),
            F.date_format(C.review_date(b["date"], b["layout"]), "yyyy-MM-dd").alias("Date"),
            F.when(modern, C.vote_count(b["up"])).otherwise(helpful).alias("Helpful"),
            F.when(modern, C.vote_count(b["down"])).otherwise(not_helpful).alias("Not Helpful"))

    return pages_read.select(
        F.col("imdb_id").alias("Movie ID"), "fetch_id", "page_no", "page_id",
        F.transform("blocks", document).alias("Reviews"))
