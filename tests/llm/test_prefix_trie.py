"""The conversation trie against one built from dictionaries."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from trendlens.llm import prefix_trie
from trendlens.llm.prefix_trie import conversation_trie


def trie(conversations):
    """Expected rows of conversations given as {id: ((role, text), ...)}."""
    members, below = defaultdict(list), defaultdict(list)
    for i in sorted(conversations):
        for depth in range(len(conversations[i]) + 1):
            members[conversations[i][:depth]].append(i)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1].split() if node else ()) + sum(saved[k] for k in below[node])
    for node, own in members.items():
        ends = ",".join(str(i) for i in own if conversations[i] == node)
        yield (own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(below[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("height", [1 + 1, 3, 8])
def test_equals_a_trie_in_memory(spark, monkeypatch, height):
    monkeypatch.setattr(prefix_trie, "RUN", 16)
    rng = random.Random(height)
    made_up = {i: tuple((rng.choice("ab"), rng.choice(["", "x", "two words"])) for _ in range(rng.randrange(7))) for i in range(150)}
    made_up |= {i: (("a", "x"),) * 30 for i in range(200, 260)}  # one deep path that many share
    made_up[300] = made_up[200][:20] + (("b", "an end of its own"),)
    rows = [(i, turn, role or None, text or None, 1) for i, turns in made_up.items() for turn, (role, text) in enumerate(turns)]
    rows = [(i, turn or None, *rest) for i, turn, *rest in rows] + [(None, 1, "a", "without a conversation", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key int").repartition(5)
    listed = spark.createDataFrame([(i,) for i in made_up], "conv_id long")
    assert sorted(map(tuple, conversation_trie(turns, listed, height).collect()), key=str) == sorted(trie(made_up), key=str)


def test_repeated_rows_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 1, "a", "x")] * 2 + [(2, 1, "a", "x")], "conv_id long, turn long, role string, text string")
    assert {(r.conv_id, r.depth, r.n_convs) for r in conversation_trie(turns).collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert conversation_trie(turns.where("false")).count() == 0
