"""Declared schemas and fixed values of the raw inputs, staging and warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw inputs

RAW_SCHEMAS = {
    "flow_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("flow", T.StringType()),
        T.StructField("scheduled_for", T.TimestampType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("parameters", T.StringType()),
        T.StructField("retry_of", T.LongType()),
    ]),
    "listing_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "review_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]),
    "api_payloads": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
}

# Row id of each raw table: rows equal in it are stored copies of one row.
RAW_ROW_IDS = {
    "flow_runs": "run_id",
    "listing_pages": "page_id",
    "review_pages": "page_id",
    "api_payloads": "response_id",
}

# ------------------------------------------------------------- JSON bodies

GENRE_ENTRY = "STRUCT<id: INT, name: STRING>"

MOVIE_BODY = (
    "id INT, imdb_id STRING, title STRING, budget BIGINT, homepage STRING, overview STRING, "
    "popularity DOUBLE, poster_path STRING, release_date STRING, revenue BIGINT, runtime INT, "
    f"status STRING, tagline STRING, vote_average DOUBLE, vote_count BIGINT, genres ARRAY<{GENRE_ENTRY}>"
)
CAST_ENTRY = "STRUCT<id: INT, character: STRING, order: INT, known_for_department: STRING>"
CREW_ENTRY = "STRUCT<id: INT, job: STRING, known_for_department: STRING>"
CREDITS_BODY = f"id INT, cast ARRAY<{CAST_ENTRY}>, crew ARRAY<{CREW_ENTRY}>"
PERSON_BODY = (
    "id INT, name STRING, gender INT, birthday STRING, deathday STRING, popularity DOUBLE, "
    "place_of_birth STRING"
)
GENRES_BODY = f"genres ARRAY<{GENRE_ENTRY}>"
FIND_BODY = "movie_results ARRAY<STRUCT<id: INT>>"

# ------------------------------------------------------------------ staging

# Staging schemas are DDL strings, accepted by spark.read.schema and createDataFrame.

# The seven staging collections of one batch, in the order they are written.
STAGING_COLLECTIONS = (
    "movie_genres",
    "movie_details",
    "movie_reviews",
    "movie_actor_credits",
    "actor_details",
    "movie_director_credits",
    "director_details",
)

STAGING_SCHEMAS = {
    "movie_genres": (
        "response_id BIGINT, pos INT, genre_id INT, name STRING"),
    "movie_details": (
        "response_id BIGINT, id INT, imdb_id STRING, title STRING, budget BIGINT, homepage STRING, "
        "overview STRING, popularity DOUBLE, poster_path STRING, release_date STRING, revenue BIGINT, "
        "runtime INT, film_status STRING, tagline STRING, vote_average DOUBLE, vote_count BIGINT, "
        f"genres ARRAY<{GENRE_ENTRY}>"),
    "movie_reviews": (
        "fetch_id BIGINT, review_pos INT, imdb_id STRING, rating STRING, summary STRING, text STRING, "
        "author STRING, date DATE, helpful BIGINT, not_helpful BIGINT"),
    "movie_actor_credits": (
        "response_id BIGINT, pos INT, movie_tmdb_id INT, id INT, character STRING, order INT, "
        "known_for_department STRING"),
    "actor_details": (
        "response_id BIGINT, id INT, name STRING, gender INT, birthday STRING, deathday STRING, "
        "popularity DOUBLE, place_of_birth STRING"),
    "movie_director_credits": (
        "response_id BIGINT, pos INT, movie_tmdb_id INT, id INT, job STRING, known_for_department STRING"),
    "director_details": (
        "response_id BIGINT, id INT, name STRING, gender INT, birthday STRING, deathday STRING, "
        "popularity DOUBLE, place_of_birth STRING"),
}


def staging_columns(name: str) -> list[str]:
    """Column names of a staging collection, in order (nested types stay whole)."""
    ddl, parts, depth, start = STAGING_SCHEMAS[name], [], 0, 0
    for i, ch in enumerate(ddl):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    return [part.strip().split(" ")[0] for part in parts]


# ---------------------------------------------------------------- warehouse

# Warehouse tables in load order (parents before children). Each column is
# (name, Spark type, max length in characters or None).
WAREHOUSE_COLUMNS = {
    "genre": [("genre_id", "int", None), ("name", "string", 20)],
    "movie": [
        ("movie_id", "int", None), ("title", "string", None), ("budget", "bigint", None),
        ("homepage", "string", None), ("overview", "string", None), ("popularity", "double", None),
        ("poster_path", "string", None), ("release_date", "date", None), ("revenue", "double", None),
        ("runtime", "int", None), ("status", "string", 50), ("tagline", "string", None),
        ("vote_average", "double", None), ("vote_count", "double", None),
    ],
    "movie_genre": [("movie_id", "int", None), ("genre_id", "int", None)],
    "actor": [
        ("actor_id", "int", None), ("name", "string", 100), ("gender", "string", 50),
        ("birthday", "date", None), ("deathday", "date", None), ("popularity", "double", None),
        ("place_of_birth", "string", None),
    ],
    "director": [
        ("director_id", "int", None), ("name", "string", 100), ("gender", "string", 50),
        ("birthday", "date", None), ("deathday", "date", None), ("popularity", "double", None),
        ("place_of_birth", "string", None),
    ],
    "movie_cast": [
        ("actor_id", "int", None), ("character", "string", 255), ("order_num", "int", None),
        ("movie_id", "int", None),
    ],
    "movie_direction": [
        ("director_id", "int", None), ("known_for_department", "string", 20), ("movie_id", "int", None),
    ],
    "review": [
        ("movie_id", "int", None), ("review_summary", "string", None), ("review_text", "string", None),
        ("rating", "double", None), ("author", "string", 100), ("date", "date", None),
        ("helpful", "double", None), ("not_helpful", "double", None),
    ],
}

WAREHOUSE_TABLES = tuple(WAREHOUSE_COLUMNS)

# Primary key of each keyed table; the other four tables have none.
PRIMARY_KEYS = {"genre": "genre_id", "movie": "movie_id", "actor": "actor_id", "director": "director_id"}

# The seven references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("movie_genre", "movie_id", "movie", "movie_id"),
    ("movie_genre", "genre_id", "genre", "genre_id"),
    ("movie_cast", "actor_id", "actor", "actor_id"),
    ("movie_cast", "movie_id", "movie", "movie_id"),
    ("movie_direction", "director_id", "director", "director_id"),
    ("movie_direction", "movie_id", "movie", "movie_id"),
    ("review", "movie_id", "movie", "movie_id"),
]


_SPARK_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "string": T.StringType(), "date": T.DateType(),
}


def warehouse_schema(table: str) -> T.StructType:
    """Spark schema of one warehouse table, all columns nullable."""
    return T.StructType([T.StructField(c, _SPARK_TYPES[t]) for c, t, _ in WAREHOUSE_COLUMNS[table]])


def warehouse_columns(table: str) -> list[str]:
    return [c for c, _, _ in WAREHOUSE_COLUMNS[table]]


# ------------------------------------------------------------ fixed values

# Placeholders a review gets when its page lacks the element.
NO_RATING = "No rating"
NO_SUMMARY = "No summary"
NO_CONTENT = "No content"
UNKNOWN_AUTHOR = "Unknown Author"
NO_DATE = "No date"

# Person gender codes of the metadata API and their labels.
GENDER_LABELS = {0: "Not set / not specified", 1: "Female", 2: "Male", 3: "Non-binary"}

# Prefix that turns a poster path into a full image URL.
POSTER_URL_PREFIX = "https://image.tmdb.org/t/p/w500"

# Reviews shown per review page; a block's position in its fetch counts pages of this size.
REVIEWS_PER_PAGE = 25

# The popular-film step reads this many listing entries and tracks this many films.
COHORT_CANDIDATES = 30
COHORT_SIZE = 10

# Crew job that makes a credit a directing credit (exact, case-sensitive).
DIRECTOR_JOB = "Director"

# Child path, under the element with id "__next", of a listing page's result-count header.
LISTING_TOTAL_PATH = "main/div[2]/div[3]/section/section/div/section/section/div[2]/div/section/div[2]/div[2]/div[1]/div[1]"
