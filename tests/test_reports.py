"""The dashboard's jobs against pure-Python versions, and their behaviour on late or repeated input."""

import math
import random

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import history as H
from reelhouse.sources.warehouse import BatchStore


def test_late_responses_give_the_same_history(spark, tmp_path):
    """Made-up responses about one film; the stored history takes some of them days late."""
    def response(number, day, title, film=7):
        return (number, 1, "movie", str(film), 200, f"2024-03-{day:02} 00:00:00", f'{{"id": {film}, "title": "{title}"}}')

    def versions(*updates):
        store = BatchStore(spark, str(tmp_path / str(len(list(tmp_path.iterdir())))))
        for rows in updates:
            df = spark.createDataFrame(rows, "response_id long, run_id long, endpoint string, request_key string, status int, fetched_at string, body string")
            H.update_history(store, df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")))
        found = H.film_versions(store).select("movie_id", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "title")
        return sorted(map(tuple, found.collect()))

    first = [response(1, 1, "A"), response(2, 5, "A"), response(3, 9, "B")]
    late = [response(4, 3, "B"), response(5, 9, "C"), response(6, 7, "A", film=8)]  # one splits A, one replaces B
    whole = versions(first + late)
    assert whole == [(7, 1, 3, "A"), (7, 3, 5, "B"), (7, 5, 9, "A"), (7, 9, None, "C"), (8, 7, None, "A")]
    assert versions(first, first + late) == whole == versions(first, late, late) and versions([]) == []
