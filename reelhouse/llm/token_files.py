"""Token ids of a corpus as compact files.

A file is Parquet with one row per block of consecutive documents, so Spark's
committer writes each file whole or not at all. A block holds its documents' ids
and sizes, the position of its first id in the whole corpus (``start``), and the
token ids: every id becomes its rank by frequency, stored in as many bytes as the
rank needs (``data``); ``control`` holds two bits per id, the number of bytes less
one. Frequent ids take one byte. A block is decoded by NumPy lookups of whole
control bytes. ``start`` ascends with ``doc_id``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import words
from reelhouse.llm.token_ids import word_tokenizer
from reelhouse.session import materialize, new_work_dir, ship_package

_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1  # of the four ids of a control byte
BLOCK = "shard int, start long, doc_ids binary, sizes binary"


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    sizes = 1 + (ranks > 0xFF).astype(np.int64) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = sizes - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8)
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), raw[np.arange(4) < sizes[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """Undo ``encode_ranks`` for n ranks."""
    sizes = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:n]
    raw = np.zeros((n, 4), np.uint8)
    raw[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return raw.view("<u4").ravel()


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> str:
    """Write all texts' token ids in order of ``doc_id``; returns the new folder's path.

    ``docs`` needs ``doc_id`` (unique long) and ``text``; null counts as empty, other
    columns are ignored. ``end_id`` follows every text. ``tokenizer`` is the path of
    a lower-casing word tokenizer on all executors. ``folder`` must not exist yet.
    Ids, that of the end too, lie below 65536. Rows without a ``doc_id`` are left out.
    """
    if not 0 <= end_id < 1 << 16:
        raise ValueError(f"an end id lies between 0 and 65535, not at {end_id}")
    spark = docs.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "token-files")
    folder = folder or f"{work}/files"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = word_tokenizer(tokenizer), 0
        for batch in words.slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u2")
            sizes = np.diff(bounds) + 1
            columns = [[TaskContext.get().partitionId()], [start], [batch.column("doc_id").to_numpy().tobytes()], [sizes.tobytes()], [ids.tobytes()]]
            kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["shard", "start", "doc_ids", "sizes", "ids"])
            start += len(ids)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=1 << 16)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, f"{BLOCK}, ids binary")
    rows.write.option("compression", "zstd").parquet(f"{work}/plain")
    plain = spark.read.schema(rows.schema).parquet(f"{work}/plain")

    counts = plain.select("ids").mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = [r.id for r in counts.orderBy(F.desc("n"), "id").collect()]  # at most one row per id of the vocabulary
    rank = np.zeros(1 << 16, np.uint32)
    rank[ranked] = np.arange(len(ranked))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, ids in enumerate(batch.column("ids")):
                control, data = encode_ranks(rank[np.frombuffer(ids.as_buffer(), "<u2")])
                own = [batch.column(c).slice(i, 1) for c in ("shard", "start", "doc_ids", "sizes")]
                yield pa.RecordBatch.from_arrays([*own, pa.array([control]), pa.array([data])], ["shard", "start", "doc_ids", "sizes", "control", "data"])

    ends = plain.groupBy("shard").agg(F.max(F.col("start") + F.length("ids") / 2).cast("long").alias("n"))
    before, starts = 0, []
    for r in ends.orderBy("shard").collect():  # one row per written file
        starts.append((r.shard, before))
        before += r.n
    shards = spark.createDataFrame(starts, "shard int, before long")
    coded = plain.mapInArrow(code, f"{BLOCK}, control binary, data binary").join(shards, "shard")
    coded = coded.select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "sizes", "control", "data")
    coded.write.option("compression", "zstd").parquet(f"{folder}/blocks")
    spark.createDataFrame([(i, k) for k, i in enumerate(ranked)], "id int, rank int").coalesce(1).write.parquet(f"{folder}/ranks")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document in files of ``write_token_files``."""
    ship_package(spark)
    ranks = spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()
    ids_by_rank = np.array([r.id for r in ranks], "<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                sizes = np.frombuffer(block["sizes"], np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                ids = ids_by_rank[decode_ranks(block["control"], block["data"], int(ends[-1]))]
                raw = memoryview(ids.tobytes())
                parts = [raw[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                columns = [np.frombuffer(block["doc_ids"], np.int64), block["start"] + ends[:-1], sizes, np.array([zlib.crc32(p) for p in parts])]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), lists], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")
