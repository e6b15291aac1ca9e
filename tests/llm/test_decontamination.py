"""Benchmark passages against a brute-force search for every window."""

from __future__ import annotations

import random
import re

from reelhouse.llm.decontamination import find_benchmarks, without_benchmarks

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    for text in docs:
        words, hit, held = split(text), set(), set()
        for name, item in items:
            parts = split(item)
            for i in range(max(len(parts) - window + 1, 1) if parts else 0):
                run = parts[i : i + window]
                for j in range(len(words) - len(run) + 1):
                    if words[j : j + len(run)] == run:
                        hit |= set(range(j, j + len(run)))
                        held |= {str(name)} if name is not None else set()
        yield len(words), sorted(hit), sorted(held)


def made_up(seed: int):
    """Items and documents of few different words, so that they share many runs, and odd ones."""
    rng = random.Random(seed)
    items = [(i, " ".join(rng.choices("abcd", k=rng.choice([1, 2, 3, 4, 5, 9, 30])))) for i in range(8, 30)]
    items += [(1, None), (2, " .. "), (3, items[0][1]), (8, "É1 x"), (None, "only no id")]
    docs = [" ".join(rng.choices("abcdE", k=rng.randrange(40))) for _ in range(60)]
    docs += [rng.choice(["x ", "A, b-"]) + items[rng.randrange(22)][1].upper() + " é1" for _ in range(20)]
    return [*docs, None, "", "?!", "É1 X", "é1 x", "Only, no-id", docs[0]], items


def test_windows_in_one_and_in_several_blocks(spark):
    for seed, window, block in ((1, 4, 200_000), (2, 5, 40), (3, 1, 200_000)):
        docs, items = made_up(seed)
        rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, spans int").repartition(3)
        found = find_benchmarks(rows, spark.createDataFrame(items, "item_id long, text string"), window, block).collect()
        got = {r.doc_id: (r.n_words, [i for s in r.spans for i in range(s.start, s.end)], sorted(r["items"])) for r in found}
        assert got == dict(enumerate(brute_force(docs, items, window))) and len(found) == len(docs)


def test_texts_without_benchmarks(spark):
    passage = "one two three four five six"
    docs = [(1, f"Start here, {passage.title()}! And end with these words of one's own.", "a"), (2, f"x {passage}", "b"), (3, "one two three", "c"), (4, None, "d")]
    rows = spark.createDataFrame(docs, "doc_id int, text string, words string")
    items = spark.createDataFrame([("q", passage)], "item_id string, text string")
    left = without_benchmarks(rows, items, window=5)
    expected = {(1, "Start here, And end with these words of one's own.", "a"), docs[2], docs[3]}
    assert {tuple(r) for r in left.collect()} == expected and left.columns == rows.columns


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_benchmarks(docs, some.toDF("item_id", "text")).collect() == []
    assert [tuple(r)[2:] for r in find_benchmarks(some, items).collect()] == [(2, [], [])]
