"""The trie of conversations that begin alike, built as burst tries.

Conversations start in one container under the root. A container with too many turns
bursts: its top becomes a node of the trie's head, and its conversations move into one
container for each next turn. What remains is dealt to shards; each container is
sorted and swept into its nodes, with their sums. The nodes of the head, few as
they are, are then added up from the lowest level to the root.

Turns travel as a hash and a size only. Copies of a conversation are counted before
anything else, so that a conversation that very many people had weighs no more than one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.groups import joined, whole_groups
from reelhouse.session import materialize, new_work_dir, ship_package

CONTAINER_TURNS = 500_000
SUMS = ["n_convs", "n_leaves", "saved_tokens"]


def sweep(turns: np.ndarray, sizes: np.ndarray, offsets: np.ndarray, heads: np.ndarray, depth: int, count: np.ndarray, least: np.ndarray) -> dict[str, np.ndarray]:
    """All nodes of containers whose heads have this depth, in preorder.

    Row r holds the turns ``offsets[r]`` to ``offsets[r+1]`` of a conversation that ``count``
    people had; rows are distinct and sorted by ``heads`` and turns. ``least`` is each row's smallest id.
    """
    n = np.diff(offsets)
    row = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(turns)) - offsets[row]
    # How many turns each row shares with the row before it; a new container shares not even its top.
    before = offsets[np.maximum(row - 1, 0)] + place
    same = (row > 0) & (place < n[np.maximum(row - 1, 0)])
    same &= turns == turns[np.where(same, before, 0)]
    shared = n.copy()
    np.minimum.at(shared, row[~same], place[~same])
    shared[np.r_[True, heads[1:] != heads[:-1]]] = depth - 1
    new = n - shared
    first = np.cumsum(new) - new
    owner = np.repeat(np.arange(len(n)), new)
    at = np.arange(len(owner)) - first[owner] + shared[owner] + 1  # each node's depth
    total = len(at)
    by_depth = np.lexsort((np.arange(total), at))
    # The parent is the last node before that is one level higher.
    ranks = at[by_depth] * total + by_depth
    parent = by_depth[np.maximum(np.searchsorted(ranks, (at - 1) * total + np.arange(total)) - 1, 0)]
    parent[at == depth] = -1
    node_size = np.where(at > 0, sizes[np.minimum(offsets[owner] + np.maximum(at - 1, 0), max(len(sizes) - 1, 0))] if len(sizes) else 0, 0)
    ends = first + new - 1
    nodes = {name: np.zeros(total, np.int64) for name in ("n_children", *SUMS)}
    nodes |= {"depth": at, "parent": parent, "size": node_size, "row": np.full(total, -1), "conv_id": np.full(total, np.iinfo(np.int64).max)}
    nodes["n_convs"][ends], nodes["conv_id"][ends], nodes["row"][ends] = count, least, np.arange(len(n))
    np.add.at(nodes["n_children"], parent[parent >= 0], 1)
    nodes["n_leaves"][nodes["n_children"] == 0] = 1
    levels = np.flatnonzero(np.r_[True, np.diff(at[by_depth]) > 0, True])
    for a, b in zip(levels[-2::-1], levels[:0:-1], strict=True):
        level = by_depth[a:b]
        nodes["saved_tokens"][level] += (nodes["n_convs"][level] - 1) * node_size[level]
        if at[level[0]] > depth:
            for name in SUMS:
                np.add.at(nodes[name], parent[level], nodes[name][level])
            np.minimum.at(nodes["conv_id"], parent[level], nodes["conv_id"][level])
    return nodes


def conversation_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, turns, sizes``: per conversation, its turns' hashes and text sizes in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.struct("turn", F.xxhash64(role, text).alias("id"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    found = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return found.select("conv_id", F.col("t.id").alias("turns"), F.col("t.size").alias("sizes"))


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per key of the sorted rows: the number of conversations, the smallest id, and the SHA-256 of all ids."""
    key, count, least, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        rows = []
        for new, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if new != key:
                if count:
                    rows.append((key, count, least, digest.hexdigest()))
                key, count, least, digest = new, 0, conv_id, hashlib.sha256()
            digest.update(b"%s%d" % (b"," if count else b"", conv_id))
            count += 1
        yield digest_rows(rows)
    if count:
        yield digest_rows([(key, count, least, digest.hexdigest())])


def digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    kinds = (pa.binary(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "count", "least", "ends_sha256"])


NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per node of the trie of all conversations' beginnings.

    ``turns`` needs ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns count in order of ``turn``, null first; several with one number count in a fixed
    order, repeated rows each as a turn. Null roles and texts are empty ones. ``conversations`` may
    name more ``conv_id`` values, of conversations without turns. Rows without a ``conv_id``
    are left out. The root stands for no turn; without any conversation there is none.

    ``conv_id`` is the smallest id of the node's ``n_convs`` conversations, ``parent_conv_id`` that of its
    parent. ``n_leaves`` and ``saved_tokens`` cover the node and all below it: childless nodes,
    and the UTF-8 bytes of last turns that need not be stored again. ``ends_sha256`` is a digest
    of the ids of the conversations that end at the node, ascending and joined by commas.

    A conversation takes 16 bytes for each turn, and has to fit into a task.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "prefix-trie")
    key = F.unhex(F.sha2(F.array_join(F.col("turns").cast("array<string>"), ","), 256))
    convs = materialize(conversation_turns(turns, conversations).withColumn("key", key), f"{folder}/conversations")
    ids = convs.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    distinct = materialize(ids.mapInArrow(digests, "key binary, count long, least long, ends_sha256 string"), f"{folder}/distinct")
    rows = convs.join(distinct, (convs["conv_id"] == distinct["least"]) & (convs["key"] == distinct["key"]))
    # ``path`` holds the keys of the heads above a container, from the root to its own.
    rows = rows.select("turns", "sizes", "count", "least", "ends_sha256", F.array(F.lit(0).cast("long")).alias("path"))
    head = F.element_at("path", -1)

    done, burst = [], []
    depth = 0
    while True:
        rows = materialize(rows, f"{folder}/level{depth}")
        large = rows.groupBy(head.alias("head")).agg(F.sum(F.size("turns") - depth).alias("turns"), F.count("*").alias("rows"))
        large = materialize(large.where((F.col("turns") > container_turns) & (F.col("rows") > 1)).select("head"), f"{folder}/burst{depth}")
        burst.append(large)
        if large.isEmpty():
            done.append((depth, rows))
            break
        moving = rows.join(large, head == large["head"], "left_semi")
        # A conversation that ends at the burst head stays there, as a container of its own.
        done.append((depth, rows.join(large, head == large["head"], "left_anti").union(moving.where(F.size("turns") == depth))))
        following = F.xxhash64(head, F.get("turns", F.lit(depth)))
        rows = moving.where(F.size("turns") > depth).withColumn("path", F.concat("path", F.array(following)))
        depth += 1

    swept = [materialize(sweep_containers(part, level, container_turns), f"{folder}/nodes{level}") for level, part in done]
    inner = [part.where("path IS NULL") for part in swept]
    # Add up the heads from the lowest level to the root: what ended at a burst head, and the heads below it.
    tops = swept[-1].where("path IS NOT NULL")
    heads = []
    for level in range(depth, -1, -1):
        heads.append(materialize(tops, f"{folder}/heads{level}"))
        if not level:
            break
        above = heads[-1].withColumn("path", F.slice("path", 1, level)).groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_children"), *[F.sum(c).alias(c) for c in SUMS],
            F.min(F.slice("head_sizes", 1, level - 1)).alias("head_sizes"), F.min(F.element_at(F.concat(F.array(F.lit(0).cast("long")), "head_sizes"), level)).alias("size"))
        own = swept[level - 1].where("path IS NOT NULL")
        ended = own.select("path", F.col("conv_id").alias("own_id"), F.col("n_convs").alias("own"), F.col("ends_sha256"))
        merged = above.join(ended, "path", "left").select(
            "path", "head_sizes", "size", F.least("conv_id", "own_id").alias("conv_id"), F.lit(level - 1).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
            (F.col("n_convs") + F.coalesce("own", F.lit(0))).alias("n_convs"), "n_children", "n_leaves", "saved_tokens", "ends_sha256")
        merged = merged.withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).drop("size")
        tops = own.join(above, "path", "left_anti").unionByName(merged)
    named = [heads[-1]]
    for upper, lower in zip(heads[:0:-1], heads[-2::-1], strict=True):
        parents = upper.select(F.col("path").alias("above"), F.col("conv_id").alias("parent"))
        found = lower.join(parents, F.slice("path", 1, F.size("path") - 1) == F.col("above"))
        named.append(found.withColumn("parent_conv_id", F.col("parent")).drop("above", "parent"))
    columns = [c.split()[0] for c in NODES.split(", ")]
    nodes = reduce(DataFrame.union, [part.select(columns) for part in [*inner, *named]])
    return nodes.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def sweep_containers(rows: DataFrame, depth: int, container_turns: int) -> DataFrame:
    """The nodes of all containers under heads of one depth; only the containers' tops have a ``path``."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole containers, several together as long as they are small."""
        held, size = [], 0
        for container in whole_groups(batches, ["head"]):
            held.append(container)
            size += len(container.column("turns").flatten()) + container.num_rows
            if size >= container_turns // 2:
                yield joined(held)
                held, size = [], 0
        if held:
            yield joined(held)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            lists = chunk.column("turns")
            offsets = np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
            turns, sizes = (chunk.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("turns", "sizes"))
            found = sweep(turns, sizes, offsets, *(chunk.column("head").to_numpy(), depth), *(chunk.column(c).to_numpy() for c in ("count", "least")))
            top = found["parent"] < 0
            container = np.cumsum(top) - 1
            heads = chunk.column("head").to_numpy()
            first_rows = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]])
            above = np.where(top, 0, found["conv_id"][found["parent"]])
            path = chunk.column("path").take(pa.array(np.where(top, first_rows[container], 0), mask=~top))
            ends = chunk.column("ends_sha256").take(pa.array(np.maximum(found["row"], 0), mask=found["row"] < 0))
            upper = [sizes[offsets[r] : offsets[r] + depth] for r in first_rows]
            head_sizes = pa.array(upper, pa.list_(pa.int64())).take(pa.array(container, mask=~top))
            columns = [found["conv_id"], found["depth"], pa.array(above, mask=top), *(found[c] for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), ends, path, head_sizes]
            names = [c.split()[0] for c in NODES.split(", ")] + ["path", "head_sizes"]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    dealt = rows.withColumn("head", F.element_at("path", -1)).repartition("head").sortWithinPartitions("head", "turns")
    return dealt.mapInArrow(find, f"{NODES}, path array<long>, head_sizes array<long>")
