"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from trendlens.llm import search
from trendlens.llm.search import branches, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(documents, items, count):
    found = [(i, terms(t)) for i, t in documents]
    number, length = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    frequency = Counter(t for _, c in found for t in c)
    for item, text in items:
        scores = []
        for i, own in found:
            m = 25 + 75 * own.total() * number // length
            score = sum(n * math.floor(1000 * math.log((2 * number + 2) / (2 * frequency[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t, n in terms(text).items() if own[t])
            scores.append((-score, i))
        yield from ((item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:count]) if s)


@pytest.mark.parametrize("blocks", [1, 3])
def test_finds_what_scoring_every_document_finds(spark, documents, monkeypatch, blocks):
    rng = random.Random(blocks)
    def made_up(n):
        return " ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(n))
    texts = [made_up(rng.randrange(60)) for _ in range(700)]
    texts += [None, "", " .,", "É é ÉÉ W1", "w1 " * 30_000, *["a copy with w3 and w77"] * 60, *["w5"] * 20]
    items = [(k, made_up(12)) for k in range(7)] + [(7, "É,é W1 w1"), (8, None), (9, "?"), (10, "absent"), (11, "w77 copy"), (11, "w77 copy"), (None, "w5")]
    monkeypatch.setattr(search, "ITEMS", -(-len(items) // blocks))
    rows = search_documents(documents(texts).selectExpr("*", "1 as terms", "'x' as item_id"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in rows.collect()} == set(ranked(list(enumerate(texts)), items[:-2] + items[-1:], 10))


def test_nothing_to_search(spark, documents):
    item = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(documents([]), item).count() == 0
    assert search_documents(documents([None, ""]), item).count() == 0
    assert search_documents(documents(["a"]), item.where("false")).count() == 0


def test_tree_splits_all_documents_once():
    rng = np.random.default_rng(1)
    rows = sorted([sorted(rng.choice(30, rng.integers(0, 9), replace=False).tolist()) for _ in range(2000)] + [[1, 2, 3]] * 100)
    ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    spans, below = branches(ends, np.array([t for r in rows for t in r]))
    for (low, high), nodes in zip(spans, below):
        if nodes:
            assert [spans[k][0] for k in nodes] + [high] == [low] + [spans[k][1] for k in nodes]
        else:
            assert high - low <= search.LEAF or len({tuple(r) for r in rows[low:high]}) == 1
