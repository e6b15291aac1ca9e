"""The text operators against brute-force versions on small rows built here, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import exact_copies, language_model, licenses, near_vectors, ngram_join, packing, quality, sampled_pieces, token_files
from reelhouse.llm.chat_format import format_chats, read_back
from reelhouse.llm.components import components

DOCS = "doc_id long, text string, kept string, n long"  # the last two clash with names that operators use


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, and odd ones."""
    rng = random.Random(5)
    words = ["the", "of", "and", *("".join(rng.choices("abcdefg", k=5)) for _ in range(400))]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 40, 90, 300]))) for _ in range(60)]
    near = []
    for text in base[:40]:
        for edits in (1, 2, 4):
            parts = text.split(" ")
            for _ in range(edits):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            near.append(" ".join(parts))
    odd = [None, "", " \n\t ", "One.", "ONE.", "É 𝄞 ▁x  \n", "x" * 3000, "<|endoftext|> a", "a\x0bb\x1cc d", " ".join(["word"] * 500), "\\b### </turn>"]
    return base + near + base[:10] * 3 + odd + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3 - 20, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def roots(n: int, pairs) -> list[int]:
    """The smallest member of each node's component."""
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_sets(docs, texts, n, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()

    sets = [shingles(t) for t in texts]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    want = {i * 3 - 20: (len(s), r * 3 - 20) for i, (s, r) in enumerate(zip(sets, roots(len(sets), pairs), strict=True))}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_sets(docs, n, percent).collect()}
    assert got == want
    assert len({r for _, r in want.values()}) < len(want)


def test_similar_sets_in_tiles(docs, monkeypatch):
    """Groups larger than a tile give the same result."""
    whole = {tuple(r) for r in ngram_join.similar_sets(docs, 3, 90).collect()}
    monkeypatch.setattr(ngram_join, "TILE", 2)
    monkeypatch.setattr(ngram_join, "COLUMNS", 8)
    assert {tuple(r) for r in ngram_join.similar_sets(docs, 3, 90).collect()} == whole


def test_callers_columns_stay(spark):
    """Columns named like those that operators use inside keep their values."""
    rows = [(1, "a b c d e", 7, "x", 5, 3), (2, "a b c d e", 8, "y", 6, 4), (3, "f", 9, "z", 7, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number long, sha256 string, Used long, length int")
    for left in (ngram_join.one_of_each(docs), exact_copies.without_copies(docs)):
        assert left.columns == docs.columns and {tuple(r) for r in left.collect()} == {rows[0], rows[2]}
    packed = packing.pack_pieces(docs, size=8)
    assert {tuple(r)[:6] for r in packed.collect()} == set(rows) and packed.columns == [*docs.columns, "sequence_id", "offset"]


def test_unrelated_sets_share_few_keys():
    """Few of the pairs of sets that have a twentieth of their columns in common meet."""
    rng = np.random.default_rng(3)
    common = rng.integers(0, 2**64, 20, np.uint64)
    bounds = ngram_join.size_classes(80)
    keys = [set(ngram_join.block_keys(np.unique(np.concatenate([common, rng.integers(0, 2**64, 380, np.uint64)])), 80, bounds).tolist()) for _ in range(40)]
    met = sum(bool(keys[i] & keys[j]) for i in range(40) for j in range(i))
    assert met < 70  # of 780


def test_common_empty_blocks_join_nothing():
    """Unrelated sets share no key, though each has blocks without columns."""
    rng = np.random.default_rng(3)
    bounds = ngram_join.size_classes(80)
    sets = [np.unique(rng.integers(0, 2**64, size, np.uint64)) for size in range(40, 400)]
    keys = np.concatenate([np.unique(ngram_join.block_keys(s, 80, bounds)) for s in sets])
    shared = np.unique(keys, return_counts=True)[1]
    assert shared.max() <= 20 and (shared > 1).mean() < 0.001


def test_components(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)] + [(200 + i, 201 + i) for i in range(40)] + [(300, i) for i in range(260, 300)]
    want = roots(301, pairs)
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: want[x] for p in pairs if p[0] != p[1] for x in p}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(docs, texts, keep):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i * 3 - 20)
    want = set()
    for text, ids in groups.items():
        best = min(ids) if keep == "smallest" else max(ids)
        want |= {(i, best, len(ids), i == best, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    assert {tuple(r) for r in exact_copies.exact_copies(docs, keep).collect()} == want
    assert exact_copies.without_copies(docs, keep).columns == docs.columns


def test_text_of_a_third_of_all_rows(spark):
    """One text has too many rows for one range; each row still meets all its copies."""
    rows = [(i, "common" if i % 3 == 0 else f"text {i // 2}") for i in range(-900, 2100)]
    for keep, best in (("smallest", min), ("largest", max)):
        groups: dict[str, list[int]] = {}
        for i, text in rows:
            groups.setdefault(text, []).append(i)
        got = exact_copies.exact_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), keep).collect()
        assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == {(i, best(groups[t]), len(groups[t]), i == best(groups[t])) for i, t in rows}
        assert len(got) == len(rows)


def test_repeated_rows_and_rows_without_id(spark):
    """A row stored twice counts twice and stays once; rows without an id are filtered like others."""
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(5, "a b"), (5, "a b"), (7, "a b"), (7, "c"), (9, "c"), (9, "c"), (None, "c"), (None, "d"), (None, "d"), (None, None), (3, long), (None, f"{long} x"), (None, f"y {long} z"), (None, f"other {long[:200]}")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(3)
    for keep, best in (("smallest", {"a b": 5, "c": 7, long: 3}), ("largest", {"a b": 7, "c": 9, long: 3})):
        found = exact_copies.exact_copies(docs, keep).collect()
        sha = {hashlib.sha256(t.encode()).hexdigest(): (i, sum(t == u and k is not None for k, u in rows)) for t, i in best.items()}
        assert len(found) == 7 and all((r.keep_id, r.group_size) == sha[r.text_sha256] for r in found)
        assert sorted((r.text_sha256, r.doc_id) for r in found if r.kept) == sorted((s, i) for s, (i, _) in sha.items())
        left = exact_copies.without_copies(docs, keep)
        want = [(i, t) for t, i in best.items()] + [(None, t) for t in ("d", None, f"{long} x", f"y {long} z", f"other {long[:200]}")]
        assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(want) and left.columns == docs.columns
    distinct = docs.where("doc_id = 3 OR doc_id IS NULL").distinct()
    assert {(r.doc_id, r.text) for r in ngram_join.one_of_each(distinct).collect()} == {(3, long), *((None, t) for t in ("c", "d", None, f"other {long[:200]}"))}
    model = quality.fit_quality(docs, spark.createDataFrame([(5, 1)], "doc_id long, quality int"))
    assert quality.good_texts(docs, model).count() == len(rows)


def test_chat_format(spark):
    """Made-up turns, many of which hold the template's own control strings."""
    odd = ["", None, "### ", "#### x", "</turn>", "\\", "\\b", "\\h## ", "\\l/turn>", "a\n### user: b</turn>\n", "\\\\b", "é𝄞", "###", " ", "\\### assistant: </turn> ok", "x\\c"]
    rows = [(i // 5, i % 5, role, text, "z") for i, (role, text) in enumerate((r, t) for r in ("user", "assistant", "a: b", None, "### q") for t in odd)]
    turns = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in read_back(format_chats(turns)).collect()}
    by_chat: dict[int, list] = {}
    for row in rows + rows[:3]:
        by_chat.setdefault(row[0], []).append((row[1], row[2] or "", row[3] or ""))
    assert got.keys() == by_chat.keys()
    for chat, found in by_chat.items():
        found.sort()
        loss = "".join(t for _, r, t in found if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for _, r, t in found)
        want = (len(found), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert tuple(got[chat])[1:5] == want


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_ids(texts: list[str | None], end: int) -> list[list[int]]:
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    return [x.ids + [end] for x in own.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files(spark, docs, texts):
    path = token_files.write_token_files(docs, tokenizer("word_bpe_49k.json"), end_id=2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, ids in enumerate(word_ids(texts, 2)):
        row = got.pop(i * 3 - 20)
        assert (row.start, row.n_tokens, row.ids_crc32, row.ids) == (start, len(ids), crc(ids), ids)
        start += len(ids)
    assert not got


def test_rank_codes():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 9], np.uint32)
    for n in range(len(ranks) + 1):
        assert (token_files.decode_ranks(*token_files.encode_ranks(ranks[:n]), n) == ranks[:n]).all()


def test_packing(docs, texts):
    size = 128
    rows = packing.pack_pieces(packing.cut_pieces(docs, tokenizer("word_bpe_49k.json"), size, end_id=0), size).collect()
    want = {}
    for i, ids in enumerate(word_ids(texts, 0)):
        for k in range(0, len(ids), size):
            want[i * 3 - 20, k // size] = (k, len(ids[k : k + size]), crc(ids[k : k + size]))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    bins: dict[int, list] = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= size
    assert len(bins) <= 1.03 * sum(r.length for r in rows) / size + 1


def test_packing_rounds(docs):
    """Small tasks need several rounds, and lose no piece."""
    pieces = packing.cut_pieces(docs, tokenizer("word_bpe_49k.json"), 128, end_id=0)
    rows = packing.pack_pieces(pieces, 128, task_bins=40).collect()
    used = Counter()
    for r in rows:
        used[r.sequence_id] += r.length
    assert len(rows) == pieces.count() and max(used.values()) <= 128
    assert len(used) <= 1.15 * sum(used.values()) / 128 + 1


def test_sampled_pieces(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    found = sampled_pieces.encode_pieces(docs, path)
    rows = {r.doc_id: r for r in found.collect()}
    again = {r.doc_id: r.ids for r in sampled_pieces.encode_pieces(docs.repartition(3), path).collect()}
    back = {r.doc_id: r.text for r in sampled_pieces.decode_pieces(found, path).collect()}
    own = SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        row = rows[i * 3 - 20]
        assert row.lossless and row.ids == again[row.doc_id]
        assert back[row.doc_id] == own.decode(row.ids) == (text or "")


def test_pieces_follow_their_weights():
    """Of all segmentations of a short word, each comes up as often as the product of its weights says."""
    sampler = sampled_pieces.PieceSampler(tokenizer("piece_bpe_32k.model"), sharpness=0.2)
    ids, bounds = sampler.encode(["and"] * 40_000, np.arange(40_000))
    seen = Counter(tuple(ids[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:], strict=True))
    weight = {k: float(np.prod(sampler.weights[list(k)])) for k in seen}
    total = sum(weight.values())
    assert len(seen) > 3
    for k, n in seen.items():
        assert abs(n / 40_000 - weight[k] / total) < 0.01


def test_long_runs_are_one_lattice():
    """In a long run without spaces the last piece follows the sums over all segmentations, taken here in logarithms."""
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    sampler, own = sampled_pieces.PieceSampler(path, sharpness=0.2), SentencePieceProcessor(model_file=path)
    text = "standing" * 100
    run = "\u2581" + text
    sums = [0.0]
    for end in range(1, len(run) + 1):
        ways = {}
        for start in range(max(0, end - sampler.longest), end):
            piece = own.piece_to_id(run[start:end])
            if piece != own.unk_id():
                ways[piece] = sums[start] + np.log(sampler.weights[piece])
        sums.append(np.logaddexp.reduce(list(ways.values())))
    n = 3000
    ids, bounds = sampler.encode([text] * n, np.arange(n))
    last = Counter(ids[bounds[1:] - 1].tolist())
    for piece, way in ways.items():
        assert abs(last[piece] / n - np.exp(way - sums[-1])) < 0.04
    places = np.cumsum(sampler.sizes[ids[: bounds[1]]])
    assert own.decode(ids[: bounds[1]].tolist()) == text and places[-1] == len(text) + 1
    across = sum(40 not in np.cumsum(sampler.sizes[ids[x:y]]) for x, y in zip(bounds[:-1], bounds[1:], strict=True))
    assert across > n / 2


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 16)
    monkeypatch.setattr(near_vectors, "BLOCK", 5)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 20))
    x = np.concatenate([base, base[:15] + rng.normal(size=(15, 20)) * 0.3, base[:5], base[:20] * 2 + rng.normal(size=(20, 20)) * 0.6]).astype(np.float32)
    rows = [(i * 2, [float(v) for v in r], i % 3 if i < 60 else 1) for i, r in enumerate(x)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, [float("inf")] * 20, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd + odd)] + [(2000 + i, [float(v) for v in x[0]], None) for i in range(2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    pairs = []
    for i, (_, a, k) in enumerate(rows):
        for j, (_, b, m) in enumerate(rows[:i]):
            if k is None or k != m or not a or not b or len(a) != len(b) or None in a or None in b:
                continue
            p, q = np.array(a), np.array(b)
            size = np.linalg.norm(p) * np.linalg.norm(q)
            if np.isfinite(size) and size and p @ q / size >= 0.93:
                pairs.append((i, j))
    links = Counter(x for p in pairs for x in p)
    want = {rows[i][0]: (links[i], rows[r][0], i == r) for i, r in enumerate(roots(len(rows), pairs))}
    assert {r.vec_id: tuple(r)[1:] for r in near_vectors.near_vectors(table).collect()} == want
    assert len(pairs) > 20


def test_language_model(docs, texts):
    model = language_model.train_bigrams(docs.where("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    parts = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    train = [p for i, p in enumerate(parts) if (i * 3 - 20) % 2 == 0]
    count = Counter(w for p in train for w in p)
    pairs = Counter(x for p in train for x in zip(["<"] + p, p, strict=False))
    lead, total = Counter(b for _, b in pairs), Counter()
    follow: dict = {}
    for (a, _), n in pairs.items():
        total[a] += n
        follow.setdefault(a, Counter())[min(n, 3)] += 1
    cut = [language_model.discounts([sum(v == k for v in c.values()) for k in (1, 2, 3, 4)]) for c in (pairs, lead)]
    n, v = sum(count.values()), len(count)
    assert (model.n_tokens, model.n_distinct, model.n_pairs) == (n, v, len(pairs))
    rest = sum(cut[1][min(c, 3)] for c in lead.values()) / len(pairs)

    def lower(b):
        return max(lead[b] - cut[1][min(lead[b], 3)], 0) / len(pairs) + rest / (v + 1)

    def chance(a, b):
        if not total[a]:
            return lower(b)
        c = pairs[a, b]
        return (max(c - cut[0][min(c, 3)], 0) + sum(cut[0][k] * m for k, m in follow[a].items()) * lower(b)) / total[a]

    for a in ["<", "the", "never-seen"]:
        assert abs(sum(chance(a, b) for b in [*count, "unknown"]) - 1) < 1e-9
    for i, p in enumerate(parts):
        row = got[i * 3 - 20]
        assert (row.n_tokens, row.n_known) == (len(p), sum(count[w] > 0 for w in p))
        assert row.base_score == pytest.approx(sum(log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in p))
        assert row.score == pytest.approx(sum(log10(chance(a, b)) for a, b in zip(["<"] + p, p, strict=False)), rel=1e-5)


def test_licenses(spark):
    mit = " ".join(licenses.TEXTS["MIT"])
    rows = [
        ("Words.\nLicensed under CC BY-NC 4.0.\nMore", ["CC-BY-NC-4.0"]),
        ("This work is licensed under the GNU General Public License, version 3. Released under the MIT License.", ["GPL-3.0", "MIT"]),
        (f"Free.\n{mit} x", ["MIT"]),
        (" ".join(reversed(licenses.TEXTS["MIT"])), []),
        ("I lost my driving license. The Apache License, Version 2.0 differs.", []),
        ("", []),
        (None, []),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(rows)], "doc_id long, text string, licenses string")
    assert {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()} == {i: want for i, (_, want) in enumerate(rows)}
    assert all(re.search(licenses.HINT, s) for _, sentences in licenses.rules() for s in sentences)


MIT_TEXT = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
APACHE_HEADER = """Copyright 2020 A. Writer

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""


def licenses_of(spark, texts: list[str]) -> list[list[str]]:
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.licenses for r in sorted(rows)]


def test_wrapped_licenses(spark):
    """Sentences go on over line ends, also behind comment marks, but not over blank lines."""
    untitled = MIT_TEXT.partition("\n")[2]
    headers = ["".join(f"{mark}{line}\n" for line in APACHE_HEADER.splitlines()) for mark in ("", "# ", " * ", "// ")]
    assert licenses_of(spark, [MIT_TEXT, untitled, untitled.replace("\n", "\r\n")]) == [["MIT"]] * 3
    assert licenses_of(spark, headers) == [["Apache-2.0"]] * 4
    assert licenses_of(spark, ["A heading\nReleased under the\nMIT License\nand more", "Released under the Mozilla\n\nPublic License 2.0"]) == [["MIT"], []]


GNU_NOTICE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version.
"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE FOR ANY DAMAGES.
"""
BSD_NAMES = """3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software.
"""


def test_standard_notices(spark):
    """Every licence by its usual notice or text."""
    gpl, lesser, affero = "General Public License", "Lesser General Public License", "Affero General Public License"
    want = {
        GNU_NOTICE.format(gpl, 3): ["GPL-3.0"],
        GNU_NOTICE.format(gpl, 2).replace("software:", "software;").replace("Foundation,", "Foundation;"): ["GPL-2.0"],
        GNU_NOTICE.format(lesser, 3).replace("program", "library"): ["LGPL-3.0"],
        GNU_NOTICE.format(affero, 3): ["AGPL-3.0"],
        BSD_TEXT.format(""): ["BSD-2-Clause"],
        BSD_TEXT.format(BSD_NAMES.format("the copyright holder")): ["BSD-3-Clause"],
        BSD_TEXT.format(BSD_NAMES.format("Some Company Inc.")): ["BSD-3-Clause"],
        BSD_TEXT.format(BSD_ADVERTISING + BSD_NAMES.format("the author")): [],
        APACHE_HEADER.partition("\n\nLicensed")[2].partition("\n")[2]: ["Apache-2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "To the extent possible under law, A. Writer has waived all copyright and related or neighboring rights to Some Work.": ["CC0-1.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This text is licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "The photos are available under the Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "This library is licensed under the MIT License.": ["MIT"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": ["GPL-2.0"],
        "# SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Ask whether it is licensed under the MIT License. Nothing here is licensed under the MIT License.": [],
        "This library is not licensed under the MIT License.": [],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "It is licensed under the ISC licence (see COPYING).": ["ISC"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "This crate is released under both the MIT License and the\nApache License 2.0.\nThanks.": ["Apache-2.0", "MIT"],
        "This crate is not licensed under either the MIT License or the Apache License 2.0.": [],
        GNU_NOTICE.format(lesser, "2.1").replace("program", "library"): ["LGPL-2.1"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.": ["Unlicense"],
        "Licensed under CC BY 3.0.": ["CC-BY-3.0"],
        "/* SPDX-License-Identifier: ISC */": ["ISC"],
        "# SPDX-License-Identifier: EPL-2.0": ["EPL-2.0"],
        "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": ["Apache-2.0"],
        "He works at MIT. Available under the counter, either fresh or frozen.": [],
    }
    assert dict(zip(want, licenses_of(spark, list(want)), strict=True)) == want


def test_quality_on_held_out_texts(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, labels = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where("doc_id % 3 > 0"))
    found = quality.score_quality(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert ((found.score >= model.share) == (found.quality == 1)).mean() > 0.95


def test_quality_sends_no_texts_to_the_labels(spark, docs, monkeypatch):
    """Texts are measured before they are joined, so that only features are shuffled."""
    plans = []
    keep = quality.materialize
    monkeypatch.setattr(quality, "materialize", lambda df, path: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df, path))
    quality.fit_quality(docs, spark.createDataFrame([(1, 1), (4, 0)], "doc_id long, quality int"))
    assert 0 <= plans[0].index("Join") < plans[0].index("MapInArrow")


def test_quality_learns_from_all_labels(spark):
    """Made-up texts: all but the last 400 by a hash of their id are alike, so only those tell good from poor."""
    rows = spark.range(13000).withColumn("quality", (F.col("id") % 2).cast("int"))
    place = F.expr("row_number() OVER (PARTITION BY quality ORDER BY xxhash64(id), id)")
    text = F.when(place <= 6300, "some words").when(F.col("quality") == 1, "Good, plain words.").otherwise("$$$ 100% ### 99")
    rows = rows.withColumn("text", text).withColumnRenamed("id", "doc_id").cache()
    model = quality.fit_quality(rows, rows.select("doc_id", "quality"), part_size=4000)
    good, alike, poor = model.score(pa.array(["Good, plain words.", "some words", "$$$ 100% ### 99"]))
    assert good > alike + 0.1 and alike > poor + 0.1


def test_quality_of_odd_texts(spark, docs, texts):
    labels = spark.createDataFrame([(1, 1), (4, 0), (7, None), (None, 1)], "doc_id long, quality int")
    for chosen in (labels, labels.where("quality = 1"), labels.limit(0)):
        scores = [r.score for r in quality.score_quality(docs, quality.fit_quality(docs, chosen)).collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)


def test_quality_with_one_label(spark, docs, texts):
    """Without both labels, no document falls below the threshold."""
    labels = spark.createDataFrame([(1, 1), (4, 0), (-999, 1), (-998, 0)], "doc_id long, quality int")
    for chosen in ("quality = 1", "quality = 0", "doc_id < -900", "doc_id = 0"):
        model = quality.fit_quality(docs, labels.where(chosen))
        scores = [r.score for r in quality.score_quality(docs, model).collect()]
        assert model.share == 0.3 and len(scores) == len(texts)
        assert all(s > 0.9 for s in scores)


def test_empty_tables(spark, empty):
    model, word_file = language_model.train_bigrams(empty), tokenizer("word_bpe_49k.json")
    pieces = packing.cut_pieces(empty, word_file, 16, 0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for found in (
        ngram_join.similar_sets(empty), exact_copies.exact_copies(empty), language_model.score_texts(empty, model), packing.pack_pieces(pieces, 16),
        near_vectors.near_vectors(vectors), format_chats(turns), licenses.find_licenses(empty), sampled_pieces.encode_pieces(empty, tokenizer("piece_bpe_32k.model")),
        token_files.read_token_files(spark, token_files.write_token_files(empty, word_file, 2)),
    ):
        assert found.count() == 0
