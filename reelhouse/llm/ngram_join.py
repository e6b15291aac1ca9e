"""Jaccard self-join of documents on word n-grams, as a blocked sparse matrix product.

Rows of the incidence matrix are documents, columns are n-grams. Multiplying it
with its own transpose gives all overlap counts, which is far too much for a
whole corpus, so sizes bound the work twice:

1. Two sets of similarity t differ in at most D = (1-t)/(1+t) * (sizes' sum)
   columns. With the columns cut into more than D blocks, they agree in one block
   at least. Documents that share no block are never compared. Each set offers
   only its D + 1 fullest blocks: a block of one column says little, and chance
   alone lets very many sets share one.
2. Documents connected by shared blocks form families. A passage that many texts
   quote can hold a family together, so families are first split: sets that differ
   in at most D columns also differ by at most D in how many columns they have in
   each of some fixed ranges, and these counts are small enough to compare widely.
3. What stays connected is multiplied. Rows are taken
   tile by tile, a block of columns at a time, and a tile ends as soon as its
   counts can neither reach nor miss the overlap that the sizes ask for.

All bounds are exact: no link is lost and none is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm import words
from reelhouse.llm.components import components, local_components
from reelhouse.llm.groups import whole_groups
from reelhouse.llm.names import free_name
from reelhouse.session import materialize, new_work_dir, ship_package

TILE = 512
TILE_ENTRIES = 1_000_000
COLUMNS = 2048
COUNTED_TILE = 4096
COUNTED_ENTRIES = 100_000_000
RANGE_BITS = 7
RANGE_COLUMNS = 8
RECENT = 32


def size_classes(percent: int, most: int = 1 << 40) -> np.ndarray:
    """Lower bounds of size classes; sets that reach the similarity lie in the same or in neighbouring classes."""
    bounds = [1]
    while bounds[-1] < most:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def block_keys(values: np.ndarray, percent: int, bounds: np.ndarray) -> np.ndarray:
    """Keys of the fullest blocks of columns of one set, cut once for its own size class and once for the next.

    Similar sets differ in at most ``differ`` blocks. At most that many can be fuller than the fullest
    one that they share, so it is among the first ``differ + 1`` of both.
    """
    keys = []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(values), dtype=np.uint64)])
    own = int(np.searchsorted(bounds, len(values), "right")) - 1
    for size_class in (own, own + 1):
        differ = 2 * int(bounds[size_class + 1] - 1) * (100 - percent) // (100 + percent)
        blocks = differ + differ // 5 + 1
        edges = (np.arange(1, blocks, dtype=np.float64) / blocks * 2.0**64).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])
        content = sums[cuts[1:]] - sums[cuts[:-1]]
        block = words.mix(content + words.mix(np.arange(blocks, dtype=np.uint64) + np.uint64(size_class << 40)))
        keys.append(block[np.argsort(cuts[:-1] - cuts[1:], kind="stable")[: differ + 1]])
    return np.concatenate(keys)


def combined(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same links between owners of equal keys, with each of the given keys once.

    Owners of one key are linked by keys of their own, one for each pair, so that a
    key that very many sets share is sent once and not once for each set.
    """
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    head = owners[np.flatnonzero(first)][np.cumsum(first) - 1]
    pairs = np.unique(np.stack([head[~first], owners[~first]], 1), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    links = words.mix(words.mix(pairs[:, 0].view(np.uint64)) + pairs[:, 1].view(np.uint64)) if len(pairs) else np.zeros(0, np.uint64)
    return np.concatenate([keys[first], links, links]), np.concatenate([owners[first], pairs[:, 0], pairs[:, 1]])


def text_sets(batch: pa.RecordBatch, n: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted hashes."""
    return words.sets(*words.shingles(*words.word_hashes(batch.column("text")), n))


def set_key(values: np.ndarray) -> int:
    """A signed 64-bit key of a whole set."""
    return int(words.mix(np.array([words.mix(values).sum(dtype=np.uint64) + np.uint64(len(values))])).view(np.int64)[0])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach the similarity: a matrix product over blocks of columns."""
    sizes = np.array([len(s) for s in sets])
    total = sizes[:, None] + sizes[None, :]
    need = -(-percent * total // (100 + percent))
    columns, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[where] > 1
    number = np.cumsum(counts > 1) - 1
    row, column = row[shared], number[where[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left = np.bincount(row, minlength=len(sets))
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int((counts > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + COLUMNS])
        tile = np.zeros((len(sets), COLUMNS), np.float32)
        tile[row[a:b], column[a:b] - begin] = 1
        overlap += tile @ tile.T
        left = left - np.bincount(row[a:b], minlength=len(sets))
        if not ((overlap < need) & (overlap + np.minimum(left[:, None], left[None, :]) >= need)).any():
            break
    return overlap >= need


def column_counts(values: np.ndarray) -> bytes:
    """How many columns a set has in each range, up to 255; large sets have more ranges, so that few columns fall into each."""
    bits = max(int(len(values) // RANGE_COLUMNS).bit_length(), RANGE_BITS)
    counts = np.bincount((values >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def counts_matrix(counts: list[bytes]) -> np.ndarray:
    """The sets' column counts over the ranges of the set that has the fewest."""
    ranges = min(len(c) for c in counts)
    return np.stack([np.frombuffer(c, np.uint8).reshape(ranges, -1).sum(1, dtype=np.int16) for c in counts])


def maybe_linked(counts: np.ndarray, sizes: np.ndarray, smaller: np.ndarray, percent: int) -> np.ndarray:
    """For each set one member of its component, with links wherever sizes and counts by range allow the similarity.

    Sets marked ``smaller`` are of the next lower size class; they are compared with the others only.
    """
    order = np.argsort(sizes, kind="stable")
    counts, sizes = counts[order], sizes[order]
    lows = np.searchsorted(sizes, -(-sizes * percent // 100))
    label = np.arange(len(sizes))

    def near(i: int, others: slice | np.ndarray) -> np.ndarray:
        apart = np.abs(counts[others] - counts[i]).sum(1, dtype=np.int32)
        return label[others][apart * (100 + percent) <= (100 - percent) * (sizes[others] + sizes[i])]

    for i in range(int(smaller.sum()), len(sizes)):
        # Once a set has joined a component, that component's other members need no comparison.
        low = int(lows[i])
        middle = max(low, i - RECENT)
        joined = np.unique(near(i, slice(middle, i)))
        rest = slice(low, middle) if not len(joined) else low + np.flatnonzero(label[low:i] != joined[0])
        joined = np.union1d(joined, near(i, rest))
        if len(joined):
            label[i] = joined[0]
        if len(joined) > 1:
            label[:i][np.isin(label[:i], joined)] = joined[0]
    found = np.empty_like(label)
    found[order] = order[label]
    return found


def in_tiles(rows: DataFrame, most: int, folder: str, entries: int | None = None) -> DataFrame:
    """Deal each ``family`` of ``rows`` to tiles ``i, j``; every two rows meet in one.

    A tile holds twice ``most`` rows or so, and twice ``entries`` n-grams or so if given.
    """
    share = F.count("*") / most
    if entries:
        share = F.greatest(share, F.sum("n_shingles") / entries)
    sizes = materialize(rows.groupBy("family").agg(F.ceil(share).cast("int").alias("parts")), folder)
    part = F.pmod(F.xxhash64("set_key"), "parts").cast("int")
    tiles = rows.join(sizes, "family").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return tiles.withColumns({"i": F.least(part, "other"), "j": F.greatest(part, "other")}).drop("parts", "other")


def similar_sets(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``docs`` needs ``doc_id`` (unique long) and ``text``; other columns are ignored.
    A document's set holds its distinct runs of ``n`` words (fewer words: the whole
    sequence). Documents link when ``100 * intersection >= percent * union``;
    ``component_id`` is the smallest ``doc_id`` reachable by links. Null, empty and
    blank texts have an empty set and link with nothing. Rows without a ``doc_id``
    are left out. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "ngram-join")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    bounds = size_classes(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            sets = text_sets(batch, n)
            keys = pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())
            columns = [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), keys, pa.array([column_counts(s) for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "counts"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # of this task: copies of a set send their keys once
        for batch in words.slices(batches, "text", 8_000_000):
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for s in text_sets(batch, n):
                if len(s) and (own := set_key(s)) not in seen:
                    seen.add(own)
                    keys.append(block_keys(s, percent, bounds))
                    owners.append(np.full(len(keys[-1]), own))
            keys, owners = combined(np.concatenate(keys), np.concatenate(owners))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owners)], ["block", "set_key"])

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in whole_groups(batches, ["family", "i", "j"]):
            counts = counts_matrix(tile.column("counts").to_pylist())
            smaller = tile.column("smaller").to_numpy(zero_copy_only=False)
            labels = maybe_linked(counts, tile.column("n_shingles").to_numpy(), smaller, percent)
            owner = tile.column("set_key").to_numpy()
            moved = labels != np.arange(len(labels))
            yield pa.RecordBatch.from_arrays([pa.array(owner[labels[moved]]), pa.array(owner[moved])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in whole_groups(batches, ["family", "i", "j"]):
            sets = [s for part in words.slices(iter([tile]), "text") for s in text_sets(part, n)]
            labels = local_components(tile.num_rows, *np.nonzero(linked(sets, percent)))
            owner = tile.column("set_key").to_numpy()
            moved = labels != np.arange(len(labels))
            yield pa.RecordBatch.from_arrays([pa.array(owner[labels[moved]]), pa.array(owner[moved])], ["a", "b"])

    members = materialize(texts.mapInArrow(describe, "doc_id long, n_shingles long, set_key long, counts binary"), f"{folder}/members")
    blocks = texts.mapInArrow(keyed, "block long, set_key long")
    first = F.min("set_key").over(Window.partitionBy("block"))
    families = components(blocks.select(first.alias("a"), F.col("set_key").alias("b")).where("a <> b").distinct())

    sets = members.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "counts")).alias("s"))
    sets = materialize(sets.select("set_key", "s.*"), f"{folder}/sets")
    own = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100.0 / percent)) + 1e-9)
    rows = families.join(sets, families.node == sets.set_key).withColumn("size_class", F.explode(F.array(own, own + 1)))
    rows = rows.select(F.xxhash64("root", "size_class").alias("family"), "set_key", "n_shingles", "counts", (own < F.col("size_class")).alias("smaller"))
    tiles = in_tiles(materialize(rows, f"{folder}/counted"), COUNTED_TILE, f"{folder}/counted-sizes", COUNTED_ENTRIES)
    tiles = tiles.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "set_key")
    families = components(tiles.mapInArrow(narrow, "a long, b long"))

    rows = families.join(sets, families.node == sets.set_key).select("doc_id", "set_key", "n_shingles", F.col("root").alias("family"))
    tiles = in_tiles(materialize(rows, f"{folder}/rows"), TILE, f"{folder}/sizes", TILE_ENTRIES)
    # The texts are always joined by a shuffle: the families' rows have no bound that would allow a broadcast.
    tiles = tiles.hint("merge").join(texts, "doc_id").select("family", "i", "j", "set_key", "text")
    tiles = tiles.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "set_key")
    classes = components(tiles.mapInArrow(compare, "a long, b long"))

    ids = sets.join(classes, sets.set_key == classes.node, "left").select("set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    ids = materialize(ids, f"{folder}/ids")
    least = materialize(ids.groupBy("root").agg(F.min("doc_id").alias("component_id")), f"{folder}/least")
    ids = materialize(ids.join(least, "root").select("set_key", "component_id"), f"{folder}/classes")
    found = members.join(ids, "set_key", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents left when each group of similar documents keeps its smallest ``doc_id``.

    Rows without a ``doc_id`` are compared too; those with one are preferred. They
    count by a number made from their text, above all ids below 2**62.
    """
    made = F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    own = free_name(docs, "number")
    rows = docs.withColumn(own, F.coalesce(F.col("doc_id").cast("long"), made))
    found = similar_sets(rows.select(F.col(own).alias("doc_id"), "text"), n, percent)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias(own)).distinct()
    return rows.join(kept, own, "left_semi").select(*docs.columns)
