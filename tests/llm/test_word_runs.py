"""Periodic runs of words against a brute-force search."""

from __future__ import annotations

import hashlib
import random
import re

from reelhouse.llm.queries import word_run_digests
from reelhouse.llm.word_runs import find_word_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of each maximal stretch, found by trying all periods from the smallest."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            run = (i - q, j - i + q, q)
            inside = any(s <= run[0] and run[0] + run[1] <= s + m and p < q for s, m, p in found)
            if run[1] >= max(6, 4 * q) and not inside:
                found.append(run)
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x\x1cy\x0bx\x1cy x\x1cy x\x1cy x\x1cy x\x1cy", "ß " * 9]
    for i in range(300):
        words = [rng.choice("ab" if i % 3 else "abcdefgh") for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            phrase = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 17]))]
            words += phrase * rng.choice([2, 3, 4, 5, 9]) + phrase[: rng.randrange(len(phrase) + 1)]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words) + rng.choice(["", " "]))
    return texts + ["long " * 50_000 + "end", " ".join(str(i % 7001) for i in range(60_000))]


def test_runs_and_what_is_left(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, runs array<int>").repartition(3)
    got = {r.doc_id: r for r in find_word_runs(docs).collect()}
    digests = {r.doc_id: r for r in word_run_digests(docs).collect()}
    assert got.keys() == digests.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, 50_000, 1)] if words[0] == "long" else [(0, 60_000, 7001)]
        assert [tuple(r) for r in got[i].runs] == runs, text
        dropped = {k for s, m, q in runs for k in range(s + q, s + m)}
        left = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert (got[i].text, got[i].n_words) == (left, len(words))
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else None
        expected = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        lines = "".join(f"{s},{m},{q}\n" for s, m, q in runs)
        assert tuple(digests[i])[1:] == (len(runs), *expected, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, left)))


def test_no_documents(spark):
    assert find_word_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
