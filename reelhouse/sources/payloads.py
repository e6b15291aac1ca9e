"""Decoding metadata API responses (JSON bodies) into typed rows.

A response is usable when its status is 200 and its body parses as a JSON
object. Bodies are decoded with ``from_json`` against declared schemas: absent
keys and JSON nulls become NULL, numbers take the declared types and a value
that does not fit its type is NULL. Truncated or otherwise invalid bodies are
detected with ``json_object_keys``, which is NULL exactly when the text is not
a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas as S


def is_json_object(body="body") -> Column:
    body = F.col(body) if isinstance(body, str) else body
    return F.json_object_keys(body).isNotNull()


def usable(api: DataFrame) -> DataFrame:
    return api.where((F.col("status") == 200) & is_json_object())


def of_endpoint(api: DataFrame, endpoint: str, ok_only: bool = True) -> DataFrame:
    df = api.where(F.col("endpoint") == endpoint)
    return df.where(F.col("status") == 200) if ok_only else df


def decode_genres(api: DataFrame) -> DataFrame:
    """One row per element of each genres response's list: response_id, run_id, pos, genre_id, name."""
    genres = (of_endpoint(api, "genres").where(is_json_object())
              .select("response_id", "run_id",
                      F.from_json("body", S.GENRES_BODY).getField("genres").alias("genres"))
              .dropDuplicates(["response_id"]))
    return genres.select("response_id", "run_id", F.posexplode("genres").alias("p0", "g")).select(
        "response_id", "run_id", (F.col("p0") + 1).alias("pos"),
        F.col("g.id").alias("genre_id"), F.col("g.name").alias("name"))


MOVIE_FIELDS = ["id", "imdb_id", "title", "budget", "homepage", "overview", "popularity", "poster_path",
                "release_date", "revenue", "runtime", "film_status", "tagline", "vote_average",
                "vote_count", "genres"]


def decode_movie_details(api: DataFrame) -> DataFrame:
    """One typed record per film details response; ``corrupt`` flags bodies that are not JSON objects."""
    corrupt = ~is_json_object()
    body = F.from_json("body", S.MOVIE_BODY)
    fields = [F.when(~corrupt, body.getField("status" if f == "film_status" else f)).alias(f)
              for f in MOVIE_FIELDS]
    return (of_endpoint(api, "movie")
            .select("response_id", "run_id", "request_key", "fetched_at", corrupt.alias("corrupt"), *fields)
            .dropDuplicates(["response_id"]))


def decode_credits(api: DataFrame) -> DataFrame:
    """Film id plus cast and crew arrays of each usable credits response."""
    body = F.from_json("body", S.CREDITS_BODY)
    empty_cast = F.array().cast(f"ARRAY<{S.CAST_ENTRY}>")
    empty_crew = F.array().cast(f"ARRAY<{S.CREW_ENTRY}>")
    return (of_endpoint(api, "credits").where(is_json_object())
            .select("response_id", "run_id", "request_key", "fetched_at",
                    body.getField("id").alias("movie_id"),
                    F.coalesce(body.getField("cast"), empty_cast).alias("cast"),
                    F.coalesce(body.getField("crew"), empty_crew).alias("crew"))
            .dropDuplicates(["response_id"]))


PERSON_FIELDS = ["id", "name", "gender", "birthday", "deathday", "popularity", "place_of_birth"]


def decode_people(api: DataFrame) -> DataFrame:
    """One typed record per usable person response; no cleaning."""
    body = F.from_json("body", S.PERSON_BODY)
    return (of_endpoint(api, "person").where(is_json_object())
            .select("response_id", "run_id", "request_key", "fetched_at",
                    *[body.getField(f).alias(f) for f in PERSON_FIELDS])
            .dropDuplicates(["response_id"]))


def decode_find(api: DataFrame) -> DataFrame:
    """Usable lookup responses with the id of their first result (NULL when there is none)."""
    body = F.from_json("body", S.FIND_BODY)
    return (of_endpoint(api, "find").where(is_json_object())
            .select("response_id", "run_id", "request_key", "fetched_at",
                    F.get(body.getField("movie_results"), 0).getField("id").alias("first_id"))
            .dropDuplicates(["response_id"]))


def explode_cast(credits: DataFrame) -> DataFrame:
    """One row per cast entry, stamped with the film id; entries without an id are kept."""
    return credits.select("response_id", "run_id", F.col("movie_id").alias("movie_tmdb_id"),
                          F.posexplode("cast").alias("p0", "c")).select(
        "response_id", "run_id", (F.col("p0") + 1).alias("pos"), "movie_tmdb_id",
        F.col("c.id").alias("id"), F.col("c.character").alias("character"),
        F.col("c.order").alias("order"), F.col("c.known_for_department").alias("known_for_department"))


def explode_directors(credits: DataFrame) -> DataFrame:
    """One row per crew entry whose job is exactly 'Director'; pos counts the whole crew array."""
    return credits.select("response_id", "run_id", F.col("movie_id").alias("movie_tmdb_id"),
                          F.posexplode("crew").alias("p0", "c")).where(
        F.col("c.job") == S.DIRECTOR_JOB).select(
        "response_id", "run_id", (F.col("p0") + 1).alias("pos"), "movie_tmdb_id",
        F.col("c.id").alias("id"), F.col("c.job").alias("job"),
        F.col("c.known_for_department").alias("known_for_department"))
