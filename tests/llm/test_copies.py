"""Near-duplicate documents, embedding links, components and repeated passages against brute force."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from trendlens.llm.components import connected_components
from trendlens.llm.embedding_links import embedding_links, linked
from trendlens.llm.near_duplicates import minima, near_duplicates, shingle_hashes
from trendlens.llm.repeats import remove_repeats
from trendlens.llm.scratch import Scratch
from trendlens.llm.words import word_hashes

ODD = [None, "", " \t\n", "x", "1 2 3", "é ß 漢字 \U0001F600 \u00a0 y", "long " * 60_000]


def _groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_words_are_split_at_ascii_white_space_only():
    texts = [None, " a\tb\x0bc\x0cd\re\nf ", "a\u00a0b A", "", "A a"]
    hashes, at = word_hashes(pa.array(texts))
    assert np.diff(at).tolist() == [0, 6, 2, 0, 2]
    assert hashes[at[1]] == hashes[at[4] + 1] and hashes[at[4]] == hashes[at[2] + 1] != hashes[at[1]]
    lower, _ = word_hashes(pa.array(texts), lower=True)
    assert lower[at[4]] == lower[at[4] + 1]
    sliced, _ = word_hashes(pa.array(texts)[2:])
    assert sliced.tolist() == hashes[at[2]:].tolist()


def test_minima_estimate_similarity():
    one = " ".join(f"w{k}" for k in range(600))
    other = " ".join(f"w{k}" if k % 40 else f"x{k}" for k in range(600))
    hashes, offsets = shingle_hashes(pa.array([one, other]))
    x, y = set(hashes[:offsets[1]].tolist()), set(hashes[offsets[1]:].tolist())
    least = minima(hashes, offsets, 2048)
    assert abs((least[:, 0] == least[:, 1]).mean() - len(x & y) / len(x | y)) < 0.05


def test_components_of_chains_stars_and_cycles(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300), (None, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    nodes = [n for n in {n for link in links for n in link} if n not in (None, 300)]
    assert {r.node: r.component for r in got.collect()} == _groups(nodes, [x for x in links if None not in x and 300 not in x])
    assert connected_components(spark.createDataFrame([], "a long, b long"), Scratch(spark, "test")).count() == 0


def test_near_duplicates_match_brute_force(documents, words):
    rng, texts = random.Random(2), list(ODD) + ["a b c", "A b  C", "a b c d"]
    for _ in range(6):
        base = words(rng.choice([30, 120]))
        texts += [" ".join(base)] * 3
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = _groups(range(len(texts)), links)
    got = near_duplicates(documents(texts).withColumnRenamed("lang", "kept")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(sets[k]), want[k], want[k] == k) for k in want}


def test_near_duplicates_with_null_and_repeated_ids_and_no_rows(documents):
    got = near_duplicates(documents([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (3, "A B c d e f")])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (False, 3, 3, True), (False, 4, 3, False), (False, 4, 3, False), (True, 0, None, True)]
    assert near_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("size", [3, 64, 2000])
def test_tiles_find_exactly_the_similar_pairs(size):
    rng = np.random.default_rng(size)
    x = rng.normal(size=(60, size))
    y = np.concatenate([x[:30] * 3 + rng.normal(size=(30, size)) * rng.choice([0.1, 0.5, 0.7], (30, 1)), rng.normal(size=(20, size))])
    cosine = x @ y.T / np.linalg.norm(x, axis=1)[:, None] / np.linalg.norm(y, axis=1)
    assert (linked(x, y, 0.98) == (cosine >= 0.98)).all()


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 16))
    rows = [(k, (base[k % 12] * rng.choice([1, 2]) + rng.normal(size=16) * 0.12).tolist(), k % 2 if k % 12 > 2 else None) for k in range(240)]
    rows += [(1000 + k, rows[5][1], 1) for k in range(30)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(2000 + k, v, 1) for k, v in enumerate(odd)]
    usable = [(i, np.array(v), l) for i, v, l in rows if l is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = [(a[0], b[0]) for a, b in itertools.combinations(usable, 2) if a[2] == b[2] and len(a[1]) == len(b[1])
             and a[1] @ b[1] / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.98]
    want = _groups([r[0] for r in rows], links)
    got = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=20).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (sum(i in link for link in links), g, g == i) for i, g in want.items()}
    assert embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_repeated_passages_match_brute_force(documents, words):
    shared, texts = words(70), list(ODD)
    for k in range(30):
        own = words(40)
        texts.append(" ".join(own[:k] + shared[k:k + 12 + k] + own[k:] + (own[:25] if k % 3 == 0 else [])))
    texts += [texts[-1], texts[-1]]
    seen, want = set(), {}
    for k, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(w)
        for p in range(len(w) - 19):
            run = tuple(w[p:p + 20])
            if run in seen:
                gone[p:p + 20] = [True] * 20
            seen.add(run)
        want[k] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    got = remove_repeats(documents(texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    assert remove_repeats(documents([])).count() == 0


def test_repeats_with_null_and_repeated_ids(documents, words):
    text = " ".join(words(30))
    got = remove_repeats(documents([(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 30)]


def test_repeated_rows_keep_the_first_place_of_a_passage_inside(documents, words):
    passage, between, after = words(25), words(30), words(30)
    text = " ".join(passage + between + passage + after)
    rows = remove_repeats(documents([(1, text), (1, text)]).coalesce(1)).collect()
    assert [(r.n_removed, r.kept_text) for r in rows] == [(25, " ".join(passage + between + after))] * 2
