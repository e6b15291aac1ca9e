"""Sampled segmentations of whole texts into SentencePiece pieces, and their decoding.

A text's possible segmentations form a lattice: characters are nodes, pieces are
edges. Forward filtering sums the weights of all ways to reach each node; backward
sampling then walks from the end to the start and picks each edge by its share.
Random numbers are hashes of the row's key and the place in the text, so a row
always gets the same pieces, whichever task handles it.

No piece holds a space behind another character, so the lattice falls apart at
the words. Each distinct word of a batch is filtered once; all its occurrences
are sampled from the same sums, with numpy over many words at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words
from reelhouse.session import ship_package

MARK = 0x2581  # stands for a space in pieces
LITERAL = 0x110000  # that character itself in a text: no piece may match it
TABLE_BITS = 20


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _values(points: np.ndarray) -> np.ndarray:
    return words.mix(points.astype(np.uint64) + np.uint64(77))


class PieceSampler:
    """Encode and decode with the pieces of a SentencePiece BPE model with byte pieces.

    A piece's weight falls with its rank in the vocabulary; ``sharpness`` above 1
    favours frequent, long pieces more, below 1 less.
    """

    def __init__(self, path: str, sharpness: float = 0.5):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(pieces)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.byte = np.array([next(i for i in range(len(pieces)) if pieces[i] == f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.longest = max(len(pieces[i]) for i in plain)
        keys = np.array([self.key(_points(pieces[i])) for i in plain], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain, np.int32)[order]
        weights = (1.0 / (np.arange(len(pieces)) + 2.0)) ** sharpness
        self.weights = weights / weights.sum()
        slots = self.keys >> np.uint64(64 - TABLE_BITS)
        self.slots = np.zeros(1 << TABLE_BITS, np.int32)
        self.slots[slots] = np.arange(len(slots))
        self.shared = np.zeros(1 << TABLE_BITS, bool)
        self.shared[slots[1:][slots[1:] == slots[:-1]]] = True
        raw = [b""] * len(pieces)
        for i in plain:
            raw[i] = pieces[i].replace(chr(MARK), " ").encode()
        for b, i in enumerate(self.byte):
            raw[i] = bytes([b])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.sizes = np.array([len(x) for x in raw])
        self.begins = np.cumsum(self.sizes) - self.sizes

    @staticmethod
    def key(points: np.ndarray) -> np.uint64:
        """The hash of one piece."""
        return words.mix(np.array([(_values(points) * words.powers("up", len(points))[: len(points)]).sum(dtype=np.uint64)]))[0]

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's offset."""
        points = _points("".join(" " + t if t else "" for t in texts)).copy()
        bounds = np.concatenate([[0], np.cumsum([len(t) + 1 if t else 0 for t in texts])])
        if not len(points):
            return np.zeros(0, np.int32), bounds
        points[points == MARK] = LITERAL
        points[points == 32] = MARK
        starts = self.cut(points, bounds)
        units = np.searchsorted(starts, bounds)
        sizes = np.diff(np.append(starts, len(points)))
        hashes = np.add.reduceat(_values(points) * words.powers("up", len(points))[: len(points)], starts)
        _, first, kind = np.unique(words.mix(hashes * words.powers("down", len(points))[starts]), return_index=True, return_inverse=True)

        order = np.argsort(-sizes[first], kind="stable")  # longest units first
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        first, kind = first[order], place[kind]
        size = sizes[first]
        ends = np.cumsum(size)
        chars = points[np.repeat(starts[first] - (ends - size), size) + np.arange(ends[-1])]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_values(chars) * words.powers("up", len(chars))[: len(chars)], dtype=np.uint64)])
        shares = self.lattice(sums, ends - size, size)

        owner = np.repeat(np.arange(len(texts)), np.diff(units))
        seed = words.mix(keys.astype(np.int64).view(np.uint64) + np.uint64(1))[owner] + (starts - bounds[owner]).astype(np.uint64)
        node, stop = ends[kind] - 1, (ends - size)[kind]
        count = np.zeros(len(starts), np.int64)
        steps = []
        active = np.arange(len(starts))
        while len(active):
            chance = ((words.mix(seed[active] + np.uint64(len(steps))) >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52
            ways = shares[node[active]]
            length = (ways < (chance * ways[:, -1]).astype(np.float32)[:, None]).sum(1) + 1
            node[active] -= length
            steps.append((active, node[active] + 1, length))
            count[active] += 1
            active = active[node[active] >= stop[active]]
        last = np.cumsum(count) - 1
        begin, length = np.zeros((2, last[-1] + 1), np.int64)
        for step, (unit, at, n) in enumerate(steps):
            begin[last[unit] - step], length[last[unit] - step] = at, n
        ids, many = self.piece_ids(chars, sums, begin, length)
        places = np.concatenate([[0], np.cumsum(np.add.reduceat(many, last + 1 - count))])
        return ids, places[units]

    def look_up(self, sums: np.ndarray, begin: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """The place in the sorted vocabulary of each stretch of characters; -1: no piece."""
        keys = words.mix((sums[begin + length] - sums[begin]) * words.powers("down", len(sums))[begin])
        slots = keys >> np.uint64(64 - TABLE_BITS)
        found = self.slots[slots]
        again = np.flatnonzero(self.shared[slots])
        found[again] = np.minimum(np.searchsorted(self.keys, keys[again]), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, found, -1)

    def piece_ids(self, chars: np.ndarray, sums: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all stretches in one array, and how many each has; a character without a piece has one per byte."""
        found = self.look_up(sums, begin, length)
        many = np.ones(len(begin), np.int64)
        raw = np.flatnonzero(found < 0)
        if not len(raw):
            return self.ids[found], many
        kinds, back = np.unique(chars[begin[raw]], return_inverse=True)
        coded = [chr(MARK if c == LITERAL else c).encode() for c in kinds.tolist()]
        many[raw] = np.array([len(c) for c in coded])[back]
        ids = np.repeat(self.ids[found], many)
        places = (np.cumsum(many) - many)[raw]
        table = np.array([np.pad(self.byte[list(c)], (0, 4 - len(c))) for c in coded])[back]
        for k in range(4):
            here = many[raw] > k
            ids[places[here] + k] = table[here, k]
        return ids, many

    @staticmethod
    def cut(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where units begin: at spaces after other characters and around line ends."""
        begins = np.zeros(len(points), bool)
        space, line = points == MARK, points == 10
        begins[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        return np.flatnonzero(begins)

    def lattice(self, sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each character, the cumulated shares of pieces of 1, 2, ... characters that end with it.

        Units come longest first, so those that reach a certain length are the first ones.
        Only the ratios of sums count, so those still needed are scaled up now and then, which
        keeps the sums of runs of any length in range.
        """
        place = np.arange(int(sizes.sum()))
        left = np.repeat(starts + sizes, sizes) - place
        ways = np.zeros((len(place), self.longest), np.float32)
        for length in range(1, self.longest + 1):
            at = place[left >= length]
            found = self.look_up(sums, at, length)
            none = self.weights[-1] if length == 1 else 0  # such a character goes by its bytes
            ways[at + length - 1, length - 1] = np.where(found >= 0, self.weights[self.ids[found]], none)
        total = np.zeros(len(place))
        reach = np.searchsorted(-sizes, -np.arange(1, int(sizes[0]) + 1), "right")
        for depth, n in enumerate(reach.tolist(), 1):
            at = starts[:n] + depth - 1
            k = min(depth, self.longest)
            before = total[at[:, None] - np.arange(1, k + 1)]
            if k == depth:
                before[:, -1] = 1
            mass = ways[at, :k] * before
            total[at] = mass.sum(1)
            ways[at, :k] = mass / total[at][:, None]
            if depth % self.longest == 0:
                total[at[:, None] - np.arange(self.longest)] /= total[at][:, None]
        return np.cumsum(ways, axis=1, out=ways)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of ids; the space before a text's first character is not part of it."""
        sizes = self.sizes[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        raw = self.raw[np.repeat(self.begins[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        places = ends[bounds]
        return [raw[a + 1 : b].decode() for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)]


_LOADED: dict[tuple[str, float], PieceSampler] = {}


def piece_sampler(path: str, sharpness: float) -> PieceSampler:
    """The worker's sampler for a model file."""
    if (path, sharpness) not in _LOADED:
        _LOADED[path, sharpness] = PieceSampler(path, sharpness)
    return _LOADED[path, sharpness]


def encode_pieces(docs: DataFrame, model: str, sharpness: float = 0.5) -> DataFrame:
    """``doc_id, ids, lossless`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``model`` is the
    path of a SentencePiece model on all executors. Rows of equal ``doc_id`` and text
    get equal ids; a null ``doc_id`` counts as 0. Null and empty texts have no ids.
    ``lossless`` says whether the ids decode to the text, as they should always do.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model, sharpness)
        for batch in words.slices(batches, "text", most_bytes=4_000_000):  # more words recur in longer slices
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, bounds = sampler.encode(texts, batch.column("doc_id").fill_null(0).to_numpy())
            same = [a == b for a, b in zip(sampler.decode(ids, bounds), texts, strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(same)], ["doc_id", "ids", "lossless"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, text`` of rows with ``doc_id, ids``; null and empty lists give empty texts."""
    ship_package(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = piece_sampler(model, 1.0)
        for batch in batches:
            lists = batch.column("ids").fill_null([])
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
            texts = sampler.decode(lists.flatten().to_numpy(), bounds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")
