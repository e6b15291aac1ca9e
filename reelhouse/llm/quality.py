"""Quality scores learned from preference pairs (Bradley-Terry).

Every document of good quality is preferred over every one of poor quality. The
chance of a preference is the logistic function of the difference of two scores,
and scores are linear in features of the text's form: how its bytes divide into
classes (small and capital letters, digits, each common punctuation mark, ...),
which classes follow each other, and how often words repeat. The texts' words
themselves are no features, so scores carry over to other languages and topics.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words
from reelhouse.session import materialize, new_work_dir, ship_package

MARKS = b".,!?;:'\"-|*#$%&<>/()"
CLASSES = len(MARKS) + 8
_CLASS = np.full(256, 7, np.int64)  # 7: other ASCII characters
_CLASS[128:] = 0
_CLASS[97:123] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[words.SPACE] = 4
_CLASS[10] = 5
_CLASS[list(MARKS)] = np.arange(8, CLASSES)


def features(texts: pa.Array) -> np.ndarray:
    """One row of features per text; shares of the text, so that its length matters little."""
    data, offsets = words.flat(texts)
    n, sizes = len(texts), np.diff(offsets)
    owner = np.repeat(np.arange(n), sizes)
    kind = _CLASS[data]
    before = np.concatenate([[6], kind[:-1]])  # 6: the text's begin
    before[offsets[:-1][sizes > 0]] = 6
    pairs = np.bincount((owner * CLASSES + before) * CLASSES + kind, minlength=n * CLASSES**2).reshape(n, CLASSES**2)
    pairs = np.sqrt(pairs / np.maximum(sizes, 1)[:, None])

    starts, bounds = words.spans(data, offsets)
    hashes = words.span_hashes(data, starts)
    count = np.diff(bounds)
    word_owner = np.repeat(np.arange(n), count)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    many = np.maximum(count, 1)
    more = [np.bincount(word_owner, again, n) / many, distinct / many, np.log1p(count) / 10, np.minimum(sizes / many, 50) / 50]
    return np.column_stack([pairs, *more])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the raw score from which a text counts as good."""

    weights: np.ndarray
    threshold: float
    share: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; a text at the threshold gets ``share``."""
        raw = features(texts) @ self.weights - self.threshold + np.log(self.share / (1 - self.share))
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def all_good(share: float) -> QualityModel:
    """A model that scores all texts alike, clearly above ``share``."""
    return QualityModel(np.zeros(CLASSES**2 + 4), -5.0, share)


def fit_pairs(good: np.ndarray, poor: np.ndarray, pairs: int = 40_000, steps: int = 300) -> np.ndarray:
    """Weights that maximise the likelihood of the preferences ``good`` over ``poor``; every row is in some pair."""
    rng = np.random.default_rng(7)
    pairs = max(pairs, len(good), len(poor))
    scale = 1 / (np.concatenate([good, poor]).std(0, dtype=float) + 0.02).astype(np.float32)
    a, b = (rng.permutation(np.resize(np.arange(len(x)), pairs)) for x in (good, poor))
    x, y = good * scale, poor * scale
    cross = np.outer(x.mean(0), y.mean(0))
    spread = x.T @ x / len(x) + y.T @ y / len(y) - cross - cross.T  # of the differences, without forming them
    w = np.zeros(x.shape[1], np.float32)
    ahead, rate = w, np.float32(4.0 / (np.linalg.eigvalsh(spread)[-1] * 1.2 + 1e-3))
    for step in range(steps):
        doubt = 1 / (1 + np.exp(np.clip((x @ ahead)[a] - (y @ ahead)[b], -80, 80)))
        pull = np.bincount(a, doubt, len(x)).astype(np.float32) @ x - np.bincount(b, doubt, len(y)).astype(np.float32) @ y
        new = ahead - rate * (np.float32(1e-3) * ahead - pull / pairs)
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
    return (w * scale).astype(float)


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Measured features, one row per text."""
    return np.frombuffer(b"".join(map(zlib.decompress, column.to_pylist())), np.float32).reshape(len(column), -1)


def fit_quality(docs: DataFrame, labels: DataFrame, share: float = 0.3, part_size: int = 12_000) -> QualityModel:
    """Learn from all ``labels`` (``doc_id, quality``: 1 good, 0 poor) of ``docs``.

    The labelled documents are dealt to parts of ``part_size`` or so by a hash of their id. Each
    part learns weights of its own, and the model has their mean. Of a rare label every part gets
    a twelfth of its size, or all there is. The threshold is the quantile of all labelled documents' scores
    that leaves as many below it as are poor. Other labels and null are ignored. With one label
    missing, there is nothing to tell texts apart by: all score alike, as good ones.

    Texts are measured where they lie, and only their packed features travel to the labels.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("doc_id IS NOT NULL AND quality IN (0, 1)")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = features(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([zlib.compress(r.tobytes(), 1) for r in found], pa.binary())], ["doc_id", "x"])

    def learn(part: pa.Table) -> pa.Table:
        part = part.sort_by([("doc_id", "ascending"), ("x", "ascending")])
        x, y = _rows(part["x"]), part["quality"].to_numpy()
        found = [fit_pairs(x[y == 1], x[y == 0])] if 0 < y.sum() < len(y) else []
        return pa.table({"part": part["part"][: len(found)], "weights": pa.array(found, pa.list_(pa.float64()))})

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_rows(batch.column("x")) @ weights if batch.num_rows else [], pa.float64())], ["raw"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, x binary")
    measured = materialize(found.join(labels, "doc_id"), f"{new_work_dir(spark, 'quality')}/measured")
    sizes = {r.quality: r["count"] for r in measured.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return all_good(share)
    total = sum(sizes.values())
    parts = -(-total // part_size)
    copies = [min(parts, -(-parts * part_size // (12 * sizes[q]))) for q in (0, 1)]
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("quality") == 0, copies[0]).otherwise(copies[1]) - 1))
    dealt = measured.withColumn("copy", copy).withColumn("part", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(parts)))
    learned = dealt.drop("copy").groupBy("part").applyInArrow(learn, "part long, weights array<double>").collect()
    if not learned:
        return all_good(share)
    weights = np.mean([r.weights for r in sorted(learned)], 0)
    # The last two scores below the threshold, and the first above it; halves keep ranks clear of rounding.
    at = [(rank - 0.5) / total for rank in range(max(sizes[0] - 1, 1), sizes[0] + 2)]
    near = measured.select("x").mapInArrow(rate, "raw double").agg(F.percentile_approx("raw", at, 100_000)).first()[0]
    return QualityModel(weights, float(np.mean(near)), share)


def good_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose score reaches the model's ``share``, with or without a ``doc_id``."""
    ship_package(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            yield batch.filter(pa.array(model.score(batch.column("text")) >= model.share))

    return docs.mapInArrow(keep, docs.schema)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; a null text scores like an empty one."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
