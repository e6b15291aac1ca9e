"""Jobs over fetched pages and API responses: extraction, decoding and cleaning.

Every function takes a session and the folder holding the raw tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import session as Z
from reelhouse.functions import columns as C
from reelhouse.operators import pages as P
from reelhouse.sources import payloads as J
from reelhouse.sources.raw import RawTables


def _raw(spark: SparkSession, root: str) -> RawTables:
    Z.apply_job_settings(spark)
    return RawTables(spark, root)


def _entries(raw: RawTables) -> DataFrame:
    return P.listing_entries(P.listing_pages_read(raw.listing_pages))


def _fields(raw: RawTables) -> DataFrame:
    return P.review_fields(P.review_blocks(P.review_pages_read(raw.review_pages)))


# ------------------------------------------------------------------ listings

def extract_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per film entry of each listing page, in page order, with title and site id."""
    return _entries(_raw(spark, root)).select("page_id", "position", "imdb_id", "title")


def extract_listing_total(spark: SparkSession, root: str) -> DataFrame:
    """The result count a listing page advertises, next to its number of entries."""
    raw = _raw(spark, root)
    return P.listing_totals(P.listing_pages_read(raw.listing_pages)).select("page_id", "total", "entries")


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    """Listing titles trimmed, with one leading rank number removed; 'N/A' when missing."""
    return _entries(_raw(spark, root)).select("page_id", "position", "raw_title", "title")


def extract_title_ids(spark: SparkSession, root: str) -> DataFrame:
    """The site title id of each listing entry's link; entries without one are rejected."""
    return _entries(_raw(spark, root)).select(
        "page_id", "position", "href", "imdb_id", F.col("imdb_id").isNull().alias("rejected"))


def scan_release_window(spark: SparkSession, root: str, date_from: str = "2024-01-01",
                        date_to: str = "2024-01-02") -> DataFrame:
    """Films listed on listing pages whose release window lies inside [date_from, date_to]."""
    raw = _raw(spark, root)
    pages = raw.listing_pages.where((F.col("date_from") >= F.lit(date_from).cast("date"))
                                    & (F.col("date_to") <= F.lit(date_to).cast("date")))
    entries = P.listing_entries(P.listing_pages_read(pages)).where(F.col("imdb_id").isNotNull())
    return entries.groupBy("imdb_id").agg(
        F.min("fetched_at").alias("first_seen"), F.countDistinct("page_id").alias("listings"))


def scan_review_pages(spark: SparkSession, root: str) -> DataFrame:
    """For each listed film, the pages of its latest review fetch (page HTML is not read)."""
    raw = _raw(spark, root)
    wanted = _entries(raw).where(F.col("imdb_id").isNotNull()).select("imdb_id").distinct()
    pages = (raw.review_pages.select("imdb_id", "fetch_id", "page_no", "page_id", "fetched_at")
             .join(wanted, "imdb_id", "left_semi"))
    latest = pages.groupBy("imdb_id").agg(F.max("fetch_id").alias("fetch_id"))
    return (pages.join(latest, ["imdb_id", "fetch_id"], "left_semi").dropDuplicates(["page_id"])
            .select("imdb_id", "fetch_id", "page_no", "page_id", "fetched_at"))


# ------------------------------------------------------------------- reviews

def extract_review_total(spark: SparkSession, root: str) -> DataFrame:
    """The review count each fetch advertises on its first page (0 without one)."""
    return P.fetch_totals(_raw(spark, root).review_pages)


def split_review_blocks(spark: SparkSession, root: str) -> DataFrame:
    """One row per user review block, with its position in the fetch and its layout."""
    raw = _raw(spark, root)
    return P.review_blocks(P.review_pages_read(raw.review_pages)).select(
        "page_id", "fetch_id", "imdb_id", "review_pos", "layout")


def _reviews_of_layout(spark, root, layout):
    fields = _fields(_raw(spark, root)).where(F.col("layout") == layout)
    return fields.select("fetch_id", "review_pos", "imdb_id", "rating", "summary", "text", "author",
                         "date", "helpful", "not_helpful")


def extract_reviews_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Fields of each legacy-layout review block."""
    return _reviews_of_layout(spark, root, "legacy")


def extract_reviews_modern(spark: SparkSession, root: str) -> DataFrame:
    """Fields of each modern-layout review block."""
    return _reviews_of_layout(spark, root, "modern")


def expand_vote_counts(spark: SparkSession, root: str) -> DataFrame:
    """Modern vote labels ('87', '1.2K', '4.1M') as whole numbers."""
    blocks = P.review_blocks(P.review_pages_read(_raw(spark, root).review_pages))
    return blocks.where(F.col("layout") == "modern").select(
        "fetch_id", "review_pos", F.col("raw_up").alias("up_label"), F.col("raw_down").alias("down_label"),
        C.vote_count("raw_up").alias("helpful"), C.vote_count("raw_down").alias("not_helpful"))


def split_helpful_votes(spark: SparkSession, root: str) -> DataFrame:
    """Legacy 'X out of Y found this helpful' sentences as helpful and not-helpful counts."""
    blocks = P.review_blocks(P.review_pages_read(_raw(spark, root).review_pages))
    helpful, not_helpful = C.helpful_votes("raw_sentence")
    return blocks.where(F.col("layout") == "legacy").select(
        "fetch_id", "review_pos", F.col("raw_sentence").alias("sentence"),
        helpful.alias("helpful"), not_helpful.alias("not_helpful"))


def normalize_review_dates(spark: SparkSession, root: str) -> DataFrame:
    """Review dates of both layouts as DATEs; blank, missing or impossible dates are NULL."""
    blocks = P.review_blocks(P.review_pages_read(_raw(spark, root).review_pages))
    return blocks.select("fetch_id", "review_pos", "layout", F.col("raw_date").alias("raw_date"),
                         C.review_date("raw_date", "layout").alias("date"))


def fill_review_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Review fields with placeholders where the page lacks the element; never NULL."""
    return _fields(_raw(spark, root)).select(
        "fetch_id", "review_pos", "rating", "summary", "text", "author", "date_text")


def coerce_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Review ratings as numbers; placeholders and other text are NULL."""
    return _fields(_raw(spark, root)).select(
        "fetch_id", "review_pos", F.col("rating").alias("rating_text"), C.rating_value("rating").alias("rating"))


def latest_review_date(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch, the date of its first dated review in page order."""
    return P.latest_review_dates(_fields(_raw(spark, root))).select("fetch_id", "imdb_id", "last_date_review")


def review_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch: reviews parsed, reviews advertised and the gap (one pass over the pages)."""
    pages = P.review_pages_read(_raw(spark, root).review_pages)
    first_page = F.col("page_no") == 1
    per_fetch = pages.groupBy("fetch_id").agg(
        F.coalesce(F.max(F.when(first_page, F.col("imdb_id"))), F.max("imdb_id")).alias("imdb_id"),
        F.sum(F.size("blocks")).cast("bigint").alias("parsed"),
        F.coalesce(F.max(F.when(first_page, P.page_review_total(pages))), F.lit(0)).cast("bigint")
        .alias("advertised"))
    return per_fetch.select("fetch_id", "imdb_id", "parsed", "advertised",
                            (F.col("advertised") - F.col("parsed")).alias("gap"))


def nest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews of each fetched page as one nested document per page, in page order."""
    return P.nest_reviews(P.review_pages_read(_raw(spark, root).review_pages))


def merge_review_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per film, the number of distinct reviews over all its fetches (all seven fields compared)."""
    from reelhouse.operators.tracking import merge_review_sets as merge
    fields = _fields(_raw(spark, root))
    return merge(fields, ["imdb_id"]).groupBy("imdb_id").agg(F.count(F.lit(1)).alias("reviews"))


# ------------------------------------------------------------------ payloads

def decode_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry of each genres response's list."""
    return J.decode_genres(_raw(spark, root).api_payloads).select("response_id", "pos", "genre_id", "name")


def decode_movie_details(spark: SparkSession, root: str) -> DataFrame:
    """Each film details response as a typed record; bodies that are not JSON objects are flagged."""
    return J.decode_movie_details(_raw(spark, root).api_payloads).select(
        "response_id", "corrupt", *J.MOVIE_FIELDS)


def decode_credits(spark: SparkSession, root: str) -> DataFrame:
    """Each usable credits response as its film id and cast and crew arrays."""
    return J.decode_credits(_raw(spark, root).api_payloads).select("response_id", "movie_id", "cast", "crew")


def decode_people(spark: SparkSession, root: str) -> DataFrame:
    """Each usable person response as a typed record."""
    return J.decode_people(_raw(spark, root).api_payloads).select("response_id", *J.PERSON_FIELDS)


def decode_gender(spark: SparkSession, root: str) -> DataFrame:
    """Person gender codes with their labels."""
    people = J.decode_people(_raw(spark, root).api_payloads)
    return people.select("response_id", F.col("gender").alias("gender_code"),
                         C.gender_label("gender").alias("gender"))


def explode_cast(spark: SparkSession, root: str) -> DataFrame:
    """One row per cast entry of each credits response."""
    credits = J.decode_credits(_raw(spark, root).api_payloads)
    return J.explode_cast(credits).select("response_id", "pos", "movie_tmdb_id", "id", "character", "order",
                                          "known_for_department")


def explode_directors(spark: SparkSession, root: str) -> DataFrame:
    """One row per directing crew entry of each credits response."""
    credits = J.decode_credits(_raw(spark, root).api_payloads)
    return J.explode_directors(credits).select("response_id", "pos", "movie_tmdb_id", "id", "job",
                                               "known_for_department")
