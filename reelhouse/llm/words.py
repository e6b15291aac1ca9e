"""Words of whole texts as 64-bit hashes, computed with numpy over the bytes of a batch.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z count as a-z.
All functions work on one flat array for many texts, with offsets that mark where
each text begins, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_FACTOR = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_EXACT[SPACE] = 0
_BYTE = _EXACT.copy()
_BYTE[65:91] = _BYTE[97:123]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice's texts hold about ``most_bytes``; one longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + most_bytes, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def powers(kind: str, n: int) -> np.ndarray:
    """Powers of the hash factor ("up") or of its inverse modulo 2**64 ("down"), n at least."""
    if len(_POWERS[kind]) < n:
        factor = _FACTOR if kind == "up" else pow(_FACTOR, -1, 2**64)
        steps = np.full(max(n, 1 << 20), factor, np.uint64)
        steps[0] = 1
        _POWERS[kind] = np.multiply.accumulate(steps)
    return _POWERS[kind]


def spans(data: np.ndarray, offsets: np.ndarray, starts_word: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and the offset of each text's first word among them.

    ``starts_word`` may mark more bytes at which a new word begins.
    """
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = solid[heads]
    if starts_word is not None:
        begins |= starts_word & solid
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, fold: bool = True) -> np.ndarray:
    """One hash per word, of its bytes from its start to the next space or word; A-Z count as a-z if ``fold``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = (_BYTE if fold else _EXACT)[data]
    values *= powers("up", len(data))[: len(data)]
    return mix(np.add.reduceat(values, starts) * powers("down", len(data))[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the offset of each text's first word."""
    data, offsets = flat(texts)
    starts, words = spans(data, offsets)
    return span_hashes(data, starts), words


def shingles(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words, and each text's offset; 1 to k-1 words make one run."""
    counts = np.diff(offsets)
    ends = np.repeat(offsets[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for j in range(k):
        here = at + j < ends
        total[here] += words[at[here] + j] * np.uint64((2 * j + 3) * _FACTOR % 2**64 | 1)
    whole = at + k <= ends
    whole[offsets[:-1][counts > 0]] = True
    kept = np.concatenate([[0], np.cumsum(whole)])
    return mix(total[whole]), kept[offsets]


def sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct values in ascending order."""
    return [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
