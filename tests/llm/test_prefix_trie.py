"""The prefix trie against a trie of plain dictionaries.  All turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from vellum.llm import prefix_trie as P

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(talks):
    """Rows of all nodes; ``talks`` maps each conversation to its list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = {node: [m for m in members if m[: len(node)] == node] for node in members}
    out = []
    for node, convs in members.items():
        children = [m for m in below[node] if len(m) == len(node) + 1]
        leaves = [m for m in below[node] if not any(len(x) == len(m) + 1 for x in below[m])]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below[node] if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(out)


def trie_of(spark, rows, **more):
    df = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id bigint, turn bigint, role string, text string, node string")
    return Counter(tuple(r) for r in P.prefix_trie(df.repartition(4), **more).select(*COLUMNS).collect())


@pytest.mark.parametrize("shard,band,piece", [(500_000, 64, 100_000), (60, 2, 3), (15, 3, 1)])
def test_trie_equals_dictionaries(spark, monkeypatch, shard, band, piece):
    for name, value in {"SHARD_TURNS": shard, "BAND_COLUMNS": band, "ENDS_PER_PIECE": piece}.items():
        monkeypatch.setattr(P, name, value)
    draw = random.Random(11)
    talks = {i: [(draw.choice(["user", "assistant"]), draw.choice(["a", "hello", "é日本"])) for _ in range(draw.randint(1, 7))] for i in range(120)}
    talks |= {200 + i: [("user", "hi"), ("assistant", "hello there")] for i in range(40)}  # the same talk many times
    talks |= {300: [("user", f"turn {i}") for i in range(150)], 301: [("user", f"turn {i}") for i in range(140)], -5: [("user", "")]}
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows += [(400, None, None, None), (400, 3, "user", "later"), (None, 1, "user", "no conversation")]
    talks[400] = [("", ""), ("user", "later")]
    silent = spark.createDataFrame([(401,), (402,), (300,), (None,)], "conv_id bigint")
    talks |= {401: [], 402: []}
    draw.shuffle(rows)
    assert trie_of(spark, rows, conversations=silent) == brute_force(talks)


def test_small_tables(spark):
    assert not trie_of(spark, [])
    silent = spark.createDataFrame([(3,), (2,), (2,)], "conv_id bigint")
    assert trie_of(spark, [], conversations=silent) == brute_force({2: [], 3: []})
    # A repeated turn is a turn of its own.
    assert trie_of(spark, [(1, 0, "user", "x"), (1, 0, "user", "x")]) == brute_force({1: [("user", "x"), ("user", "x")]})
