"""The trie of conversation beginnings against one built turn by turn in memory."""

from __future__ import annotations

import hashlib
import random

from reelhouse.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, path string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations of few different turns, many of them alike, some empty and one very long."""
    rng = random.Random(seed)
    turns = [("user", "é"), ("assistant", "é"), ("user", ""), ("", "long text")]
    found = {i * 3 - 30: [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in range(200)}
    found |= {i: [turns[0]] * 5 + [("user", str(i % 7))] for i in range(1000, 1060)}
    return found | {5000: [turns[0]] * 3000}


def test_every_node_with_and_without_bursting(spark):
    for seed, size in ((1, 500_000), (2, 40), (3, 4000)):
        conversations = made_up(seed)
        rows = [(c, t - 1 if t else None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
        random.Random(seed).shuffle(rows)
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        found = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "no id", "x")], TURNS).repartition(3), ids, size)
        got = [tuple(r) for r in found.collect()]
        assert set(got) == brute_force(conversations) and len(got) == len(set(got))


def test_no_conversations(spark):
    turns, ids = spark.createDataFrame([], TURNS), spark.createDataFrame([(3,)], "conv_id long")
    assert prefix_trie(turns).collect() == []
    assert [tuple(r)[:7] for r in prefix_trie(turns, ids).collect()] == [(3, 0, None, 1, 0, 1, 0)]
