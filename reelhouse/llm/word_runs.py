"""Periodic runs of words: stretches that repeat one phrase four times or more.

Dyadic square catching: words are appended one after another, and each completed
block of 1, 2, 4, ... words becomes a catcher. A catcher of L words watches for its
block to come back L to 2L-1 words later. Each appended word faces one catcher of
each size: the words before both are compared backwards, and if the whole block
agrees, the catcher reports a square. Squares with the same distance that follow each
other merge into one run. A run of period q repeats a block of more than q/2 words
within its first three periods, so none is missed, and n words need n log n comparisons.

A text is at hand as a whole, so numpy makes the comparisons of all appended words with
the catchers of one size together, for all texts of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm import words
from reelhouse.session import ship_package

REPEATS = 4
LEAST_WORDS = 6
COMPARED = 1_000_000


def agreeing(ids: np.ndarray, at: np.ndarray, back: np.ndarray, step: int, most: int) -> np.ndarray:
    """For how many words, up to ``most``, the text agrees with itself ``back`` words earlier, from ``at`` on in direction ``step``."""
    found = np.zeros(len(at), np.int64)
    going = np.arange(len(at))
    width = 1
    done = 0
    while len(going) and done < most:
        width = max(1, min(width, most - done, COMPARED // len(going)))
        place = at[going, None] + step * np.arange(done, done + width)
        inside = (place - back[going, None] >= 0) & (place < len(ids))
        place = np.where(inside, place, 0)
        same = inside & (ids[place] == ids[place - np.where(inside, back[going, None], 0)])
        run = np.where(same.all(1), width, np.argmin(same, 1))
        found[going] += run
        going = going[run == width]
        done += width
        width *= 2
    return found


def word_runs(ids: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every maximal run of at least four periods and six words, by start and period.

    ``ids`` holds the words of texts of up to ``longest`` words, each text followed by a word of its own.
    """
    n = len(ids)
    covers = np.arange(n)  # the first word of the runs so far that hold each word
    runs = []
    size = 1
    while REPEATS * size <= longest:
        # Word i faces the last block that ended at least ``size`` words before it.
        ends = ids[size - 1 :: size]
        first = 2 * size - 1
        rows = -(-(n - first) // size)
        faced = np.repeat(ends[:rows], size)[: n - first]
        at = np.flatnonzero(ids[first:] == faced)
        back = size + at % size
        at += first
        # A square inside a run that is known has a multiple of its period.
        new = covers[at] > at - back - size + 1
        at, back = at[new], back[new]
        caught = agreeing(ids, at, back, -1, size) == size
        at, back = at[caught], back[caught]
        if len(at):
            order = np.lexsort((at, back))
            at, back = at[order], back[order]
            heads = np.flatnonzero(np.r_[True, (back[1:] != back[:-1]) | (at[1:] - at[:-1] > size)])
            begin, end, back = at[heads] - size + 1, at[np.r_[heads[1:] - 1, len(at) - 1]] + 1, back[heads]
            # Both ends lie less than one block further out.
            begin = begin - agreeing(ids, begin - 1, back, -1, size)
            end = end + agreeing(ids, end, back, 1, size)
            start, length = begin - back, end - begin + back
            for s, m, q in sorted(set(zip(start.tolist(), length.tolist(), back.tolist(), strict=True))):
                if m >= max(LEAST_WORDS, REPEATS * q):
                    runs.append((s, m, q))
                    covers[s : s + m] = np.minimum(covers[s : s + m], s)
        size *= 2
    found = np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)
    return found[:, 0], found[:, 1], found[:, 2]


def joined_words(data: np.ndarray, starts: np.ndarray, kept: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text with one space between them: all bytes, and each text's offset.

    ``starts`` are the words' first bytes, ``offsets`` each text's first word.
    """
    solid = ~words.SPACE[data]
    stops = np.add.reduceat(solid, starts).astype(np.int64) if len(starts) else np.zeros(0, np.int64)
    sizes = np.where(kept, stops + 1, 0)  # with the space after the word
    # The last kept word of a text has no space after it.
    places = np.flatnonzero(kept)
    text = np.searchsorted(offsets, places, "right") - 1
    last = places[np.r_[text[1:] != text[:-1], True]] if len(places) else places
    sizes[last] -= 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(bounds[-1], 32, np.uint8)
    length = stops[places]
    inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    out[np.repeat(bounds[places], length) + inside] = data[np.repeat(starts[places], length) + inside]
    return out, bounds[offsets]


RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def find_word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, text`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words are what
    stands between white space, compared exactly, and numbered from 0. ``runs`` are the
    maximal stretches of at least four periods and six words, each with its smallest
    period, by start and then period. ``text`` holds the words that stay when every
    run keeps only its first period, with single spaces between them. Null, empty and blank
    texts have no words, no runs and an empty ``text``. Repeated rows and rows without a
    ``doc_id`` each give a row; no rows give no rows. A text is held whole in one
    task, with about 100 bytes of memory for each of its words.
    """
    ship_package(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            data, bounds = words.flat(batch.column("text"))
            starts, offsets = words.spans(data, bounds)
            hashes = words.span_hashes(data, starts, fold=False)
            texts = np.arange(batch.num_rows)
            ids = np.insert(hashes, offsets[1:], words.mix(~texts.astype(np.uint64)))
            start, length, period = word_runs(ids, int(np.diff(offsets).max()))
            owner = np.searchsorted(offsets[1:] + texts, start, "left")  # each text is one word longer in ids
            start = start - owner  # as the words are numbered in the batch
            ends = np.zeros(len(starts) + 1, np.int64)
            np.add.at(ends, start + period, 1)
            np.add.at(ends, start + length, -1)
            text, cuts = joined_words(data, starts, np.cumsum(ends[:-1]) == 0, offsets)
            fields = [pa.array(x, pa.int64()) for x in (start - offsets[owner], length, period)]
            runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32()), runs)
            strings = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(text))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), lists, strings], ["doc_id", "n_words", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, n_words long, runs {RUNS}, text string")
