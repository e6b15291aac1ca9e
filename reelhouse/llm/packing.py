"""Best-fit packing of token sequences, by rounds over ever fewer bins.

Every piece starts as a bin of its own. In each round the bins that still have
room are dealt to tasks, which pack them best-fit as if they were single items;
nearly full ones are done, the others go on to the next round with fewer tasks.
A bin keeps its pieces as plain rows, so no group is ever gathered whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words
from reelhouse.llm.token_ids import word_tokenizer
from reelhouse.llm.names import free_name
from reelhouse.session import materialize, new_work_dir, ship_package


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each text's ids and ``end_id``, cut into pieces of ``size`` at most.

    ``tokenizer`` is the path of a lower-casing word tokenizer on all executors.
    Null counts as empty, so every row gives one piece at least.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in words.slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            pieces = -(-np.diff(bounds) // size)
            owner = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = bounds[owner] + piece * size
            stop = np.minimum(begin + size, bounds[owner + 1])
            raw = memoryview(ids.tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), stop.tolist(), strict=True)]
            columns = [batch.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(piece * size), pa.array(stop - begin), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item the item that opened its bin, and its place there; longest first, each into the fullest bin with room."""
    opener, place = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r: a bin with room r is open
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
            opener[i], place[i] = bin_, size - room
        else:
            room, bin_ = size, i
        if room > length:
            open_bins[room - length].append(bin_)
            rooms |= 1 << (room - length)
    return opener, place


def pack_pieces(pieces: DataFrame, size: int, spare: int = 4, task_bins: int = 50_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence is longer than ``size``, and none has gaps.

    ``pieces`` needs ``length`` (1 to ``size``); other columns stay, but for any of the two
    names above, which is replaced. Each row is packed, repeated ones too; pieces of one
    length may take each other's places; no rows give no rows. Sequences with at
    most ``spare`` free places are done after the round that made them. Rounds end
    when one task packs all that is left, or when a round joins hardly any bins.
    """
    folder = new_work_dir(pieces.sparkSession, "packing")
    pieces = pieces.drop("sequence_id", "offset")
    full = free_name(pieces, "used")
    state = f"sequence_id long, offset long, `{full}` long"
    rows = pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumns({"offset": F.lit(0).cast("long"), full: F.col("length").cast("long")})
    rows = materialize(rows, f"{folder}/round0")
    kept = [f.name for f in rows.schema if f.name not in ("sequence_id", "offset", full)]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            ids, offset, used = (table[c].to_numpy() for c in ("sequence_id", "offset", full))
            bins, first, back = np.unique(ids, return_index=True, return_inverse=True)
            opener, place = best_fit(used[first], size)
            total = np.bincount(opener, used[first], len(bins)).astype(np.int64)
            moved = [pa.array(bins[opener][back]), pa.array(offset + place[back]), pa.array(total[opener][back])]
            yield from pa.table([*(table[c] for c in kept), *moved], [*kept, "sequence_id", "offset", full]).to_batches()

    done, step = [], 0
    waiting = rows.where(F.col(full) < size - spare)
    bins = waiting.where("offset = 0").count()
    while bins:
        step += 1
        done.append(rows.where(F.col(full) >= size - spare))
        tasks = -(-bins // task_bins)
        dealt = waiting.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset")
        rows = materialize(dealt.mapInArrow(pack, f"{types}, {state}"), f"{folder}/round{step}")
        waiting = rows.where(F.col(full) < size - spare)
        before, bins = bins, waiting.where("offset = 0").count()
        if tasks == 1 or bins > 0.98 * before:
            break
    for part in done:
        rows = rows.union(part)
    return rows.drop(full)
