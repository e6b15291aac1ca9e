"""Benchmark passages in a corpus, found by a suffix automaton of the benchmark's words.

The automaton knows every run of words of every test item. A document's words stream
through it one after another; its state always stands for the longest run of words, up
to the current one, that some item holds too. Where that run is as long as a window,
the window's words are hit.

The benchmark is cut into blocks of a bounded number of words, with one automaton each,
so that a task never holds more than one block. Each further block reads the corpus
once more; a block holds about a million characters of items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import words
from reelhouse.llm.names import free_name
from reelhouse.session import materialize, new_work_dir, ship_package

BLOCK_WORDS = 200_000
# Letters, digits and all characters beyond ASCII make words; A-Z count as a-z.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normal_words(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, normalised."""
    return text.translate(NORMAL).split()


class Automaton:
    """A generalised suffix automaton of numbered items' words, with the items that hold each window."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.window = window
        for _, item in items:
            last = 0
            for word in item:
                last = self._append(last, word)
        self.items: dict[int, set[int]] = {}  # by the state of a window
        whole = set()  # states of items that are shorter than a window, and count as one
        # For each state the one that holds the last ``window`` words of its runs, and the longest short item that they end with.
        self.cut = [0] * len(self.link)
        self.short = [0] * len(self.link)
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in order:
            above = self.link[state]
            self.cut[state] = state if self.length[above] < window else self.cut[above]
        for number, item in items:
            state = 0
            for i, word in enumerate(item):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.items.setdefault(self.cut[state], set()).add(number)
            if 0 < len(item) < window:
                self.items.setdefault(-state, set()).add(number)
                whole.add(state)
        for state in order:
            self.short[state] = state if state in whole else self.short[self.link[state]]

    def _append(self, last: int, word: bytes) -> int:
        """The state of the run that ends with ``word`` after the one of ``last``, with all states that it needs."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._new(self.length[last] + 1, {}, 0)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return state

    def _new(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """A state of its own for the shorter runs of ``known`` that follow ``last``."""
        state = self._new(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = state
        while last != -1 and self.next[last].get(word) == known:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def search(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """The stretches of words that windows cover, as first word and end, and the items that hold the windows."""
        following, link, length, short = self.next, self.link, self.length, self.short
        state = matched = 0
        spans: list[tuple[int, int]] = []
        seen = set()
        for i, word in enumerate(text):
            to = following[state].get(word)
            if to is None:
                while state and to is None:
                    state = link[state]
                    to = following[state].get(word)
                matched = length[state]
                if to is None:
                    continue
            state = to
            matched += 1
            item = short[state]
            if matched < self.window and not item:
                continue
            if length[item] > matched:  # only the state's longer runs end with this item
                item = short[link[item]]
            if matched >= self.window:
                seen.add(self.cut[state])
                begin = i + 1 - self.window
            elif item:
                begin = i + 1 - length[item]
            else:
                continue
            while item:
                seen.add(-item)
                item = short[link[item]]
            while spans and spans[-1][1] >= begin:
                begin = min(begin, spans.pop()[0])
            spans.append((begin, i + 1))
        return spans, {number for window in seen for number in self.items[window]}


SPANS = "array<struct<start:bigint,end:bigint>>"


def item_blocks(benchmark: DataFrame, window: int, block_words: int) -> list[DataFrame]:
    """The items' words (``item, words``) in blocks of about ``block_words``; long items are cut so that no window is lost."""
    most = max(block_words // 8, 2 * window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = normal_words((text or "").encode())
                for begin in range(0, max(len(found) - window + 1, 1), most - window + 1):
                    part = found[begin : begin + most]
                    rows.append((item, len(part), b" ".join(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.binary()), strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays(columns, ["item", "n_words", "words"])

    folder = new_work_dir(benchmark.sparkSession, "benchmark")
    named = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    parts = materialize(named.mapInArrow(cut, "item string, n_words long, words binary").where("n_words > 0"), f"{folder}/items")
    blocks = -(-(parts.agg(F.sum("n_words")).first()[0] or 0) // block_words)
    return [parts.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == i) for i in range(blocks)]


def find_benchmarks(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, text_key, n_words, spans, items`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. A window is any run of ``window`` words of an item; a shorter item
    is one window. ``spans`` are the stretches of a text's words that windows cover, and
    ``items`` the ids (as strings, each once) of the items that hold them. ``text_key`` is a hash
    of the text. Null and empty texts have no words, whichever side they are on. An item
    without an id marks spans, but isn't listed. Repeated rows each give a row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def scan(block: DataFrame | None) -> DataFrame:
        rows = block.select("item", "words").collect() if block is not None else []  # block_words bounds them
        sent = spark.sparkContext.broadcast([(r["item"], bytes(r["words"])) for r in rows])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = [name for name, _ in sent.value]
            automaton = Automaton([(i, item.split()) for i, (_, item) in enumerate(sent.value)], window)
            for batch in words.slices(batches, "text"):
                sizes, spans, items = [], [], []
                for text in batch.column("text"):
                    found = normal_words(text.as_buffer().to_pybytes()) if text.is_valid else []
                    stretches, held = automaton.search(found)
                    sizes.append(len(found))
                    spans.append([{"start": a, "end": b} for a, b in stretches])
                    items.append(sorted({names[i] for i in held} - {None}))
                pairs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(spans, pairs), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_words", "spans", "items"])

        kind = texts.schema["doc_id"].dataType.simpleString()
        return texts.mapInArrow(search, f"doc_id {kind}, text_key long, n_words long, spans {SPANS}, items array<string>")

    blocks = item_blocks(benchmark, window, block_words)
    found = scan(blocks[0] if blocks else None)
    if len(blocks) < 2:
        return found
    # Each block's findings are written before the next one is searched for.
    folder = new_work_dir(spark, "decontamination")
    more = [materialize(scan(block).where("size(spans) > 0").distinct(), f"{folder}/{i}") for i, block in enumerate(blocks[1:])]
    rest = more[0]
    for part in more[1:]:
        rest = rest.union(part)
    rest = rest.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.flatten(F.collect_list("spans")).alias("also"), F.flatten(F.collect_list("items")).alias("others"))
    both = found.join(rest, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    none = F.array()
    spans = F.array_sort(F.concat("spans", F.coalesce("also", none.cast(SPANS))))
    items = F.array_sort(F.array_distinct(F.concat("items", F.coalesce("others", none.cast("array<string>")))))
    return both.select("doc_id", "text_key", "n_words", merged(spans).alias("spans"), items.alias("items"))


def merged(spans: Column) -> Column:
    """Sorted spans, joined where they touch or overlap."""

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touching = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
        return F.when(touching, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast(SPANS), add)


def without_benchmarks(docs: DataFrame, benchmark: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` without the stretches of text that benchmark windows cover, and without documents that hold too many.

    A document goes when windows cover more than the share ``most`` of its words. In the
    others each covered stretch is cut out, from its first word to the white space and
    punctuation before the next one. All other documents and columns stay as they are.
    """
    spans, words_ = free_name(docs, "spans"), free_name(docs, "words")
    hit = find_benchmarks(docs, benchmark, window).where("size(spans) > 0").distinct()
    hit = hit.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias(spans), F.col("n_words").alias(words_))
    rows = docs.join(hit, docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["_key"]), "left").drop("_id", "_key")
    covered = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    rows = rows.where(F.col(spans).isNull() | (covered <= F.lit(most) * F.col(words_)))

    @F.pandas_udf("string")
    def cut(texts, stretches):
        left = []
        for text, found in zip(texts, stretches, strict=True):
            data = text.encode()
            starts = [m.start() for m in re.finditer(rb"\S+", data.translate(NORMAL))] + [len(data)]
            parts, at = [], 0
            for span in found:
                parts.append(data[at : starts[span["start"]]])
                at = starts[span["end"]]
            left.append(b"".join([*parts, data[at:]]).decode())
        return pd.Series(left)

    clean = F.when(F.col(spans).isNull(), F.col("text")).otherwise(cut(F.when(F.col(spans).isNull(), "").otherwise(F.col("text")), F.coalesce(spans, F.array().cast(SPANS))))
    return rows.withColumn("text", clean).select(*docs.columns)
