"""An interpolated modified Kneser-Ney bigram model, counted in Spark and scored from memory-mapped arrays.

Tasks count word pairs as sorted arrays of hashes and send each shard its part;
shards merge the counts and write them as NumPy files to a folder that all
executors share. Scoring tasks map those files into memory, so a worker holds no
copy of the model and the operating system loads only the pages that are used.

Words count by 64-bit hashes; inside pairs each word has 32 bits, so that a pair
is one integer. Two words that share 32 bits share their statistics.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words
from reelhouse.llm.groups import whole_groups
from reelhouse.session import materialize, new_work_dir, ship_package

HALF = np.uint64(32)
BEGIN, END = (words.mix(np.array([x], np.uint64))[0] for x in (1, 2))
WAITING = 3_000_000


def shared_path(folder: str) -> str:
    """The file-system path of a shared folder; memory maps need one that is mounted on all executors."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"the model's arrays are memory-mapped: {folder} must be a mounted file system")
    return url.path


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's words and its end as hashes, the token before each, and each text's offset."""
    hashes, bounds = words.word_hashes(texts)
    found = np.insert(hashes, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.concatenate([[BEGIN], found[:-1]])
    before[bounds[:-1]] = BEGIN
    return found, before, bounds


def pack(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """A pair of tokens as one integer."""
    return (before >> HALF << HALF) | (token >> HALF)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard that holds a key."""
    return ((words.mix(keys) >> HALF) * np.uint64(shards) >> HALF).astype(np.int64)


def added(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their rows of values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(values, first) if len(first) else values


def squeeze(array: np.ndarray) -> bytes:
    """An array as compressed bytes; bytes of the same place stand together, for sorted keys repeat their first ones."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T.tobytes())


def expand(data: bytes, kind: type) -> np.ndarray:
    """Undo ``squeeze``."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def save(path: str, array: np.ndarray) -> None:
    """Write an array whole or not at all; a task that runs again replaces it by the same."""
    own = f"{path}.{os.getpid()}.part"
    with open(own, "wb") as f:
        np.save(f, array)
    os.replace(own, path)


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and more, from how many keys have count 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(max(x, 1)) for x in counts)
    y = n1 / (n1 + 2 * n2)
    raw = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.05), k - 0.05) for k, d in zip((1, 2, 3), raw[1:], strict=True))])


SCHEMA = "kind int, shard int, keys binary, rows binary"
FIELDS = 5  # of a word: tokens after it, words that follow it once, twice, more often, and words it follows


def _row(kind: int, shard: int, keys: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([kind], pa.int32()), pa.array([shard], pa.int32()), pa.array([squeeze(keys)], pa.binary()), pa.array([squeeze(rows.ravel())], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["kind", "shard", "keys", "rows"])


def _parts(kind: int, keys: np.ndarray, rows: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    """Rows by shard, from summed keys in order."""
    shard = shard_of(keys, shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for k in range(shards):
        if cuts[k + 1] > cuts[k]:
            mine = order[cuts[k] : cuts[k + 1]]
            yield _row(kind, k, keys[mine], rows[mine])


@dataclass
class BigramModel:
    """Where the arrays of a trained model lie, and its corpus-wide figures."""

    folder: str
    shards: int
    n_tokens: int
    n_distinct: int
    n_pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float
    maps: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"maps": {}}

    def find(self, kind: str, keys: np.ndarray) -> np.ndarray:
        """The stored rows of distinct keys; zeros for keys that training did not meet."""
        shard = shard_of(keys, self.shards)
        order = np.lexsort((keys, shard))
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1))
        out = None
        for k in range(self.shards):
            mine = order[cuts[k] : cuts[k + 1]]
            if (kind, k) not in self.maps:
                paths = [f"{self.folder}/{kind}-{k}-{part}.npy" for part in ("keys", "rows")]
                self.maps[kind, k] = [np.load(p, mmap_mode="r") for p in paths] if os.path.exists(paths[1]) else None
            if len(mine) and self.maps[kind, k]:
                stored, rows = self.maps[kind, k]
                at = np.minimum(np.searchsorted(stored, keys[mine]), len(stored) - 1)
                hit = stored[at] == keys[mine]
                if out is None:
                    out = np.zeros((len(keys), *rows.shape[1:]), np.float64)
                out[mine[hit]] = rows[at[hit]]
        return out if out is not None else np.zeros((len(keys), FIELDS) if kind == "words" else len(keys))

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probabilities under add-0.1 unigrams and under the model."""
        found, before, bounds = tokens(texts)
        kinds, back = np.unique(np.concatenate([found, before]), return_inverse=True)
        token, context = back[: len(found)], back[len(found) :]
        count = self.find("tokens", kinds)
        base = np.log10((count + 0.1) / (self.n_tokens + 0.1 * (self.n_distinct + 1)))
        short, place = np.unique(kinds >> HALF, return_inverse=True)
        stats = self.find("words", short)[place]
        lead = stats[:, 4]
        lower = np.maximum(lead - self.word_discounts[np.minimum(lead, 3).astype(int)], 0) / max(self.n_pairs, 1)
        lower += self.word_rest / (self.n_distinct + 1)
        pairs, back = np.unique(pack(before, found), return_inverse=True)
        seen = self.find("pairs", pairs)[back]
        total = stats[context, 0]
        rest = (stats[:, 1:4] @ self.pair_discounts[1:])[context]
        own = np.maximum(seen - self.pair_discounts[np.minimum(seen, 3).astype(int)], 0)
        chance = np.where(total > 0, (own + rest * lower[token]) / np.maximum(total, 1), lower[token])
        sums = lambda x: np.add.reduceat(x, bounds[:-1])  # every text has its end as a token
        return {"n_tokens": np.diff(bounds), "n_known": sums((count > 0)[token].astype(np.int64)), "base_score": sums(base[token]), "score": sums(np.log10(chance))}


def train_bigrams(docs: DataFrame) -> BigramModel:
    """Count the words and word pairs of all ``text`` of ``docs``; null counts as empty.

    The number of shards is the session's number of shuffle partitions. With no
    rows, the model gives every token the same chance.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "bigrams")
    home = shared_path(folder)
    os.makedirs(f"{home}/model")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def send() -> Iterator[pa.RecordBatch]:
            for kind in (0, 1):
                keys = np.concatenate([x[kind] for x in held])
                yield from _parts(kind, *np.unique(keys, return_counts=True), shards)
            held.clear()

        for batch in words.slices(batches, "text"):
            found, before, _ = tokens(batch.column("text"))
            held.append((found, pack(before, found)))
            if sum(len(x[0]) for x in held) > WAITING:
                yield from send()
        if held:
            yield from send()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["kind", "shard"]):
            kind, shard = group.column("kind")[0].as_py(), group.column("shard")[0].as_py()
            keys = np.concatenate([expand(x, np.uint64) for x in group.column("keys").to_pylist()])
            keys, counts = added(keys, np.concatenate([expand(x, np.int64) for x in group.column("rows").to_pylist()]))
            name = ("tokens", "pairs")[kind]
            save(f"{home}/model/{name}-{shard}-keys.npy", keys)
            save(f"{home}/model/{name}-{shard}-rows.npy", counts.astype(np.min_scalar_type(int(counts.max()))))
            if kind == 0:
                yield _row(2, 0, np.zeros(0, np.uint64), np.array([counts.sum(), len(keys)]))
                continue
            yield _row(3, 0, np.zeros(0, np.uint64), np.bincount(np.minimum(counts, 5), minlength=6)[1:5])
            ahead, behind = np.zeros((len(keys), FIELDS), np.int32), np.zeros((len(keys), FIELDS), np.int32)
            ahead[:, 0], behind[:, 4] = counts, 1
            ahead[np.arange(len(keys)), np.minimum(counts, 3)] = 1
            low = np.uint64(2**32 - 1)
            ahead = added(keys >> HALF, ahead)
            behind = added(keys & low, behind)
            found = added(np.concatenate([ahead[0], behind[0]]), np.concatenate([ahead[1], behind[1]]))
            yield from _parts(4, found[0], found[1].astype(np.int32), shards)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["shard"]):
            shard = group.column("shard")[0].as_py()
            keys = np.concatenate([expand(x, np.uint64) for x in group.column("keys").to_pylist()])
            rows = np.concatenate([expand(x, np.int32).reshape(-1, FIELDS) for x in group.column("rows").to_pylist()])
            keys, rows = added(keys, rows.astype(np.int64))
            save(f"{home}/model/words-{shard}-keys.npy", keys)
            save(f"{home}/model/words-{shard}-rows.npy", rows.astype(np.float32))
            yield _row(5, 0, np.zeros(0, np.uint64), np.bincount(np.minimum(rows[:, 4], 5), minlength=6)[1:5])

    def sums(rows: DataFrame, kind: int, n: int) -> np.ndarray:
        found = [expand(bytes(r.rows), np.int64) for r in rows.where(F.col("kind") == kind).select("rows").collect()]
        return np.sum(found, axis=0) if found else np.zeros(n, np.int64)

    counted = docs.select("text").mapInArrow(count, SCHEMA).repartition("kind", "shard").sortWithinPartitions("kind", "shard")
    merged = materialize(counted.mapInArrow(gather, SCHEMA), f"{folder}/merged")
    stats = merged.where("kind = 4").repartition("shard").sortWithinPartitions("shard")
    stats = materialize(stats.mapInArrow(finish, SCHEMA), f"{folder}/stats")
    (n_tokens, n_distinct), by_count, by_lead = sums(merged, 2, 2), sums(merged, 3, 4), sums(stats, 5, 4)
    n_pairs = merged_pairs(f"{home}/model", shards)
    word_discounts = discounts(by_lead)
    more = n_distinct - by_lead[:2].sum()
    rest = float(word_discounts[1:] @ [by_lead[0], by_lead[1], more]) / n_pairs if n_pairs else 1.0
    return BigramModel(f"{home}/model", shards, int(n_tokens), int(n_distinct), n_pairs, discounts(by_count), word_discounts, rest)


def merged_pairs(model: str, shards: int) -> int:
    """How many distinct pairs the shards hold."""
    paths = [f"{model}/pairs-{k}-keys.npy" for k in range(shards)]
    return sum(len(np.load(p, mmap_mode="r")) for p in paths if os.path.exists(p))


def score_texts(docs: DataFrame, model: BigramModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``; null counts as empty."""
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = model.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x) for x in found.values())], ["doc_id", *found])

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema)
