"""Films for reviewers who have not reviewed them yet, by a model learned from how all reviewers rate films.

The model factors the ratings' distances from their mean (alternating least squares), so
reviewers who agree on some films lend each other their views of the rest. How far its
ratings may depart from the mean is set on ratings that it hasn't learned from.
"""

from __future__ import annotations

import os

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse import schemas as S

LEAST, MOST = 1.0, 10.0
NUMBER_RANGES = 4096


def signed(reviews: DataFrame) -> DataFrame:
    """Reviews whose author is named."""
    return reviews.where(F.col("author").isNotNull() & ~F.col("author").isin("", S.UNKNOWN_AUTHOR))


def counted_ratings(reviews: DataFrame) -> DataFrame:
    """Each named reviewer's rating (1 to 10) of each film; several ratings of one film count as their mean."""
    rated = signed(reviews).where(F.col("rating").between(LEAST, MOST) & F.col("movie_id").isNotNull())
    return rated.groupBy("author", "movie_id").agg(F.avg("rating").alias("rating"))


def number_reviewers(ratings: DataFrame) -> DataFrame:
    """Each author with a number from 0, since the factor model takes 32-bit numbers.

    Authors are numbered within ranges of a hash; only the ranges' sizes are summed in one task.
    """
    authors = ratings.select("author").distinct().withColumn("part", F.pmod(F.xxhash64("author"), F.lit(NUMBER_RANGES)))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = authors.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("author")) - 1
    return authors.join(F.broadcast(starts), "part").select("author", (F.col("start") + place).cast("int").alias("reviewer"))


def _fit(ratings: DataFrame, mean: float) -> ALSModel:
    als = ALS(userCol="reviewer", itemCol="movie_id", ratingCol="above", rank=10, regParam=0.1, maxIter=10, seed=1)
    return als.fit(ratings.withColumn("above", F.col("rating") - F.lit(mean)))


class TasteModel:
    """Expected ratings: ``mean``, and how far (``trust``) the factors may depart from it."""

    def __init__(self, factors: ALSModel, mean: float, trust: float):
        self.factors, self.mean, self.trust = factors, mean, trust

    def expected(self, above: Column) -> Column:
        """The rating from 1 to 10 that the factors' distance from the mean stands for."""
        return F.greatest(F.lit(LEAST), F.least(F.lit(MOST), F.lit(self.mean) + F.lit(self.trust) * above))

    def departures(self, ratings: DataFrame) -> DataFrame:
        """``ratings`` with the factors' distance from the mean as ``away``: 0 for unknown reviewers and films."""
        return self.factors.transform(ratings).withColumn("away", F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)))

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.factors.write().save(os.path.join(folder, "factors"))
        SparkSession.getActiveSession().createDataFrame(
            [(self.mean, self.trust)], "mean DOUBLE, trust DOUBLE").write.parquet(os.path.join(folder, "scale"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TasteModel":
        scale = spark.read.parquet(os.path.join(folder, "scale")).first()
        return cls(ALSModel.load(os.path.join(folder, "factors")), scale["mean"], scale["trust"])


def learn_tastes(ratings: DataFrame) -> tuple[TasteModel | None, dict[str, float]]:
    """A model of ``ratings`` (``reviewer, movie_id, rating``), and its error on a fifth that a trial model left out.

    The trial model learns from three fifths; another fifth sets ``trust``. The model that
    is returned learns from all. The report holds the number of ratings kept out, and their
    mean squared error under the trial model and under the learned ratings' mean. Without
    ratings there is no model.
    """
    rated = ratings.withColumn("part", F.pmod(F.xxhash64("reviewer", "movie_id"), F.lit(5)))
    sums = {r["part"]: r for r in rated.groupBy("part").agg(F.count("*").alias("n"), F.sum("rating").alias("sum")).collect()}
    if not sums:
        return None, {"held_out": 0}

    def mean(parts) -> float:
        known = [sums[p] for p in parts if p in sums]
        return sum(r["sum"] for r in known) / sum(r["n"] for r in known)

    trust, report = 0.05, {"held_out": 0}
    if sums.keys() & {2, 3, 4}:
        base = mean((2, 3, 4))
        trial = TasteModel(_fit(rated.where("part >= 2"), base), base, 1.0)
        beyond = F.col("rating") - F.lit(base)
        if 1 in sums:
            # The best share of the departures from the mean is both / own (least squares). Two standard errors are
            # taken off, so that few ratings earn little trust; some always stays, to rank films.
            fit = trial.departures(rated.where("part = 1")).agg(
                F.sum(F.col("away") * beyond).alias("both"), F.sum(F.col("away") ** 2).alias("own"),
                F.sqrt(F.sum((F.col("away") * beyond) ** 2)).alias("error")).first()
            trust = min(1.0, max(0.05, (fit["both"] - 2 * fit["error"]) / fit["own"])) if fit["own"] else 0.05
        if 0 in sums:
            trial.trust = trust
            error = trial.departures(rated.where("part = 0")).agg(
                F.avg((trial.expected(F.col("away")) - F.col("rating")) ** 2).alias("model"), F.avg(beyond ** 2).alias("mean")).first()
            report = {"held_out": sums[0]["n"], "squared_error": error["model"], "squared_error_of_mean": error["mean"]}
    whole = mean(sums)
    return TasteModel(_fit(rated, whole), whole, trust), report


def suggest_films(model: TasteModel, reviewers: DataFrame, reviewed: DataFrame, films: int = 10) -> DataFrame:
    """For each of ``reviewers`` (``author, reviewer``) the films they are expected to rate highest, but not ``reviewed`` ones.

    ``reviewed`` holds distinct ``reviewer, movie_id``. A reviewer of n films gets enough
    suggestions to spare n of them; reviewers are asked for in groups of similar n, so that
    one with very many reviews doesn't lengthen everybody's list.
    """
    level = F.ceil(F.log2(F.count("*") + 1)).cast("int").alias("level")
    levels = reviewed.groupBy("reviewer").agg(level)
    found = None
    for row in levels.select("level").distinct().orderBy("level").collect():
        some = levels.where(F.col("level") == row["level"]).select("reviewer")
        best = model.factors.recommendForUserSubset(some, films + 2 ** row["level"])
        found = best if found is None else found.unionByName(best)
    rows = found.select("reviewer", F.explode("recommendations").alias("r")).select("reviewer", "r.movie_id", "r.rating")
    rows = rows.join(reviewed, ["reviewer", "movie_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("reviewer").orderBy(F.desc("rating"), "movie_id"))
    best = rows.withColumn("place", place).where(F.col("place") <= films)
    return best.join(reviewers, "reviewer").select(
        "author", "movie_id", model.expected(F.col("rating").cast("double")).alias("predicted"))
