import itertools
import random
from collections import Counter, deque

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendlens.operators import graph as G


@pytest.fixture
def small_graph(spark):
    posts = spark.createDataFrame([("p1", "ann"), ("p2", "bob"), ("p3", "eve")],
                                  "post_id string, post_author string")
    comments = spark.createDataFrame(
        [("p1", "bob"), ("p1", "bob"), ("p1", "cat"), ("p1", "ann"), ("p1", "[deleted]"),
         ("p2", "ann"), ("p2", "dan"), ("p9", "fay")], "post_id string, comment_author string")
    return posts, comments


def test_edges_and_centralities(spark, small_graph):
    nodes, edges = G.build_graph(*small_graph)
    got = {(r.src, r.dst): (r.weight, r.type) for r in edges.collect()}
    assert got == {
        ("ann", "bob"): (4, "author_comment"), ("ann", "cat"): (2, "author_comment"),
        ("bob", "dan"): (1, "author_comment"), ("[deleted]", "fay"): (1, "author_comment"),
        ("ann", "dan"): (1, "co_comment"), ("bob", "cat"): (1, "co_comment"),
        ("[deleted]", "ann"): (1, "co_comment"), ("[deleted]", "bob"): (1, "co_comment"),
        ("[deleted]", "cat"): (1, "co_comment"),
    }
    central = {r.user: r for r in G.centralities(nodes, edges).collect()}
    expected = {"ann": (4 / 6, 1 / 10, 0.276068), "bob": (4 / 6, 1 / 10, 0.243652),
                "[deleted]": (4 / 6, 4 / 15, 0.165298), "cat": (3 / 6, 0, 0.147767),
                "dan": (2 / 6, 0, 0.083309), "fay": (1 / 6, 0, 0.059516), "eve": (0, 0, 0.024390)}
    assert set(central) == set(expected)
    for user, (deg, btw, pr) in expected.items():
        assert central[user].degree == pytest.approx(deg, abs=1e-9)
        assert central[user].betweenness == pytest.approx(btw, abs=1e-9)
        assert central[user].pagerank == pytest.approx(pr, abs=1e-4)
    assert sum(r.pagerank for r in central.values()) == pytest.approx(1.0, abs=1e-6)


def test_min_edge_weight(spark, small_graph):
    _, edges = G.build_graph(*small_graph, min_edge_weight=2)
    got = {(r.src, r.dst): (r.weight, r.type) for r in edges.collect()}
    assert got[("ann", "bob")] == (3, "author_comment")
    assert got[("ann", "cat")] == (1, "co_comment")
    assert ("bob", "dan") not in got and ("[deleted]", "fay") not in got


def _brute_betweenness(users, pairs):
    adj = {u: set() for u in users}
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    n = len(users)
    score = Counter()
    for s in users:
        dist, sigma, order, preds = {s: 0}, Counter({s: 1}), [], {u: [] for u in users}
        q = deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = Counter()
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                score[w] += delta[w]
    scale = 1 / ((n - 1) * (n - 2)) if n > 2 else 0
    return {u: score[u] * scale for u in users}


def test_betweenness_matches_brute_force(spark):
    users = [f"u{i}" for i in range(12)]
    pairs = [(users[i], users[j]) for i, j in itertools.combinations(range(12), 2) if (i * 7 + j * 3) % 5 == 0]
    pairs += [("u0", "u11"), ("u3", "u4")]
    pairs = sorted({tuple(sorted(p)) for p in pairs})
    nodes = spark.createDataFrame([(u,) for u in users], "user string")
    edges = spark.createDataFrame([(a, b, 1) for a, b in pairs], "src string, dst string, weight bigint")
    got = {r.user: r.betweenness for r in G.betweenness(nodes, edges, len(users)).collect()}
    want = _brute_betweenness(users, pairs)
    for u in users:
        assert got[u] == pytest.approx(want[u], abs=1e-9)
    # sampling every node is the exact measure
    full = {r.user: r.betweenness for r in G.betweenness(nodes, edges, len(users), k=len(users)).collect()}
    assert full == pytest.approx(got)


def test_betweenness_with_twins_matches_brute_force(spark):
    # three posts with commenters of one post each (linked twins), two stars (twins apart) and a bridge
    groups = ["abcdxy", "efgxz", "hiz"]
    pairs = {tuple(sorted(p)) for g in groups for p in itertools.combinations(g, 2)}
    pairs |= {("a", c) for c in "mnop"} | {("m", "z"), ("n", "z"), ("o", "z"), ("p", "z")} | {("q", "z"), ("r", "z")}
    pairs, users = sorted(tuple(sorted(p)) for p in pairs), sorted("abcdefghimnopqrxyz" + "s")
    nodes = spark.createDataFrame([(u,) for u in users], "user string")
    edges = spark.createDataFrame([(a, b, 1) for a, b in pairs], "src string, dst string, weight bigint")
    twins, links = G.merge_twins(edges)
    assert {tuple(r) for r in twins.where("size > 1").collect()} == {
        *((u, "b", 4, False) for u in "bcdy"), *((u, "e", 3, False) for u in "efg"), *((u, "h", 2, False) for u in "hi"),
        *((u, "m", 4, True) for u in "mnop"), *((u, "q", 2, True) for u in "qr")}
    assert links.count() < len(pairs)
    want = _brute_betweenness(users, pairs)
    for batch in (100, 3):
        got = {r.user: r.betweenness for r in G.betweenness(nodes, edges, len(users), batch_size=batch).collect()}
        assert got == pytest.approx(want, abs=1e-9)


def test_centralities_from_posts_equal_those_of_the_edge_table(spark, small_graph):
    nodes, counts, ties = G.graph_parts(*small_graph)
    got = {r.user: r[1:] for r in G.centralities(nodes, ties, counts=counts).collect()}
    want = {r.user: r[1:] for r in G.centralities(*G.build_graph(*small_graph)).collect()}
    assert got == {user: pytest.approx(values, abs=1e-6) for user, values in want.items()}


@pytest.mark.parametrize("pairs,users,expected", [
    ([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")], "abcde", [0, 0.5, 2 / 3, 0.5, 0]),
    ([("a", "b"), ("b", "c"), ("c", "d"), ("a", "d")], "abcd", [1 / 6] * 4),
])
def test_path_and_cycle(spark, pairs, users, expected):
    nodes = spark.createDataFrame([(u,) for u in users], "user string")
    edges = spark.createDataFrame([(a, b, 1) for a, b in pairs], "src string, dst string, weight bigint")
    got = {r.user: r.betweenness for r in G.betweenness(nodes, edges, len(users)).collect()}
    assert [got[u] for u in users] == pytest.approx(expected)


def test_empty_and_single_node(spark):
    empty_nodes = spark.createDataFrame([], "user string")
    empty_edges = spark.createDataFrame([], "src string, dst string, weight bigint")
    assert G.centralities(empty_nodes, empty_edges).count() == 0
    one = G.centralities(spark.createDataFrame([("solo",)], "user string"), empty_edges).collect()
    assert [(r.user, r.degree, r.betweenness, r.pagerank) for r in one] == [("solo", 1.0, 0.0, pytest.approx(1.0))]


def test_salted_pairs_equal_unsalted(spark):
    # one big post plus small ones; a tiny bucket size forces salting
    rows = [("big", f"user{i}") for i in range(40)] + [("p1", "user1"), ("p1", "user2"), ("p2", "user3")]
    counts = G.commenter_counts(spark.createDataFrame(rows, "post_id string, comment_author string"))
    salted = sorted(G.co_comment_edges(counts, bucket_size=3).collect())
    plain = sorted(G.co_comment_edges(counts).collect())
    assert salted == plain
    brute = Counter()
    by_post = {}
    for p, u in rows:
        by_post.setdefault(p, set()).add(u)
    for members in by_post.values():
        for a, b in itertools.combinations(sorted(members), 2):
            brute[(a, b)] += 1
    assert {(r.src, r.dst): r.weight for r in plain} == dict(brute)


def test_top_and_subgraph(spark, small_graph):
    nodes, edges = G.build_graph(*small_graph)
    central = G.centralities(nodes, edges)
    top = G.top_influencers(central, 3).orderBy("rank").collect()
    assert [r.user for r in top] == ["ann", "bob", "[deleted]"]
    sub = G.influencer_subgraph(G.top_influencers(central, 3), edges).collect()
    assert {(r.src, r.dst) for r in sub} == {("ann", "bob"), ("[deleted]", "ann"), ("[deleted]", "bob")}
    pr = {r.user: r.pagerank for r in top}
    for r in sub:
        assert r.src_size == pytest.approx(5000 * pr[r.src] + 100)
        assert r.dst_label == r.dst


def test_exclude_users(spark, small_graph):
    nodes, edges = G.build_graph(*small_graph, exclude_users=["[deleted]"])
    pairs = {(r.src, r.dst) for r in edges.collect()}
    assert not any("[deleted]" in p for p in pairs)
    assert ("ann", "bob") in pairs


def test_exclude_post_author(spark, small_graph):
    nodes, edges = G.build_graph(*small_graph, exclude_users=["ann"])
    pairs = {(r.src, r.dst): r.type for r in edges.collect()}
    assert not any("ann" in p for p in pairs)
    # comments on ann's post are not re-attributed to anyone
    assert ("[deleted]", "bob") in pairs and pairs[("[deleted]", "bob")] == "co_comment"
    assert "ann" not in {r.user for r in nodes.collect()}


def test_pagerank_by_posts_equals_pagerank_over_pairs(spark, small_graph):
    nodes, edges = G.build_graph(*small_graph)
    n = nodes.count()
    by_pairs = {r.user: r.pagerank for r in G.pagerank(nodes, edges, n, abs_tol=0.05).collect()}
    by_posts = {r.user: r.pagerank for r in G.pagerank_by_posts(*G.graph_parts(*small_graph), n, abs_tol=0.05).collect()}
    assert by_posts == {user: pytest.approx(rank, abs=1e-7) for user, rank in by_pairs.items()}


def test_listing_users_forms_no_pairs(spark, small_graph):
    nodes, _ = G.build_graph(*small_graph)
    plan = nodes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # commenters with the authors of their posts


def test_pairs_are_never_shuffled(spark, small_graph):
    nodes, edges = G.build_graph(*small_graph)
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("FlatMapGroupsInArrow")]
