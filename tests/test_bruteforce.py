"""Jobs without reference SQL, checked against plain-Python versions on real tables."""
import json
from collections import Counter, deque

import pyarrow.parquet as pq
import pytest

from trendlens.plans import runs


def _walk(children, depth, out):
    for child in children:
        if not isinstance(child, dict) or child.get("kind") != "t1":
            continue
        data = child.get("data") if isinstance(child.get("data"), dict) else {}
        author, body = data.get("author"), data.get("body")
        out.append((data.get("id") if isinstance(data.get("id"), str) else None,
                    author if isinstance(author, str) and author else "[deleted]",
                    body if isinstance(body, str) and body else "", depth))
        replies = data.get("replies")
        if isinstance(replies, dict):
            inner = replies.get("data")
            if isinstance(inner, dict) and isinstance(inner.get("children"), list):
                _walk(inner["children"], depth + 1, out)


def _flatten(payload):
    if payload is None:
        return None
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(doc, list) or len(doc) < 2 or not isinstance(doc[1], dict):
        return "bad_shape"
    out = []
    data = doc[1].get("data")
    if isinstance(data, dict) and isinstance(data.get("children"), list):
        _walk(data["children"], 0, out)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_and_outcomes(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    threads = pq.read_table(f"{tables_dir}/threads.parquet").to_pylist()
    expected, outcomes = [], {}
    for t in threads:
        flat = _flatten(t["payload"])
        if isinstance(flat, list):
            expected += [(t["fetch_id"], t["post_id"], i + 1, *row) for i, row in enumerate(flat)]
        if t["http_status"] != 200:
            outcome, n = "http_error", 0
        elif flat is None:
            outcome, n = "unparseable", 0
        elif flat == "bad_shape":
            outcome, n = "bad_shape", 0
        else:
            outcome, n = ("empty", 0) if not flat else ("ok", len(flat))
        o = outcomes.setdefault(outcome, [0, set(), 0])
        o[0] += 1
        o[1].add(t["post_id"])
        o[2] += n
    got = sorted(tuple(r) for r in runs.flatten_comments(spark, tables_dir).collect())
    assert got == sorted(expected)
    got_outcomes = {r.outcome: (r.fetches, r.posts, r.comments) for r in runs.thread_fetch_outcomes(spark, tables_dir).collect()}
    assert got_outcomes == {k: (v[0], len(v[1]), v[2]) for k, v in outcomes.items()}


def _brute_centralities(users, edges):
    n = len(users)
    adj = {u: {} for u in users}
    for s, d, w in edges:
        adj[s][d] = w
        adj[d][s] = w
    degree = {u: (len(adj[u]) / (n - 1) if n > 1 else 1.0) for u in users}
    bc = Counter()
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
                bc[w] += delta[w]
    scale = 1 / ((n - 1) * (n - 2)) if n > 2 else 0.0
    rank = {u: 1 / n for u in users}
    out_w = {u: sum(adj[u].values()) for u in users}
    for _ in range(1000):
        dangling = sum(rank[u] for u in users if out_w[u] == 0)
        new = {u: 0.15 / n + 0.85 * dangling / n for u in users}
        for u in users:
            for v, w in adj[u].items():
                new[v] += 0.85 * rank[u] * w / out_w[u]
        done = sum(abs(new[u] - rank[u]) for u in users) < 1e-12
        rank = new
        if done:
            break
    return {u: (degree[u], bc[u] * scale, rank[u]) for u in users}


def test_influencers_match_brute_force(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    users = [r.user for r in runs.graph_nodes(spark, tables_dir).collect()]
    edges = [(r.src, r.dst, r.weight) for r in runs.interaction_edges(spark, tables_dir).collect()]
    want = _brute_centralities(users, edges)
    got = {r.user: r for r in runs.detect_influencers(spark, tables_dir).collect()}
    assert set(got) == set(users)
    for u, (deg, btw, pr) in want.items():
        assert got[u].degree == pytest.approx(deg, abs=1e-9)
        assert got[u].betweenness == pytest.approx(btw, abs=1e-9)
        assert got[u].pagerank == pytest.approx(pr, abs=1e-4)
    top = runs.top_influencers(spark, tables_dir).orderBy("rank").collect()
    assert len(top) == min(50, len(users))
    keys = [(-round(r.pagerank, 6), -round(r.degree, 6), -round(r.betweenness, 6), r.user) for r in top]
    assert keys == sorted(keys)


def test_models_meet_quality_gate(spark, sf001):
    metrics = runs.train_models(spark, sf001).collect()
    split = runs.train_test_split(spark, sf001)
    joined = runs.join_trend_sentiment(spark, sf001)
    test = split.where("split = 'test'").join(joined, ["post_id_x", "post_id_y"])
    counts = Counter(r.engagement_label for r in test.select("engagement_label").collect())
    majority = max(counts.values()) / sum(counts.values())
    for model in ("random_forest", "logistic_regression"):
        rows = [r for r in metrics if r.model == model]
        assert rows and rows[0].accuracy >= majority - 0.02
        support = {r["class"]: r.support for r in rows if "avg" not in r["class"]}
        assert support == dict(counts)


def test_thread_coverage(spark, sf001):
    threads = pq.read_table(f"{sf001}/threads.parquet").to_pylist()
    chosen = {}
    for t in threads:
        if t["http_status"] == 200:
            best = chosen.get(t["post_id"])
            if best is None or (t["fetched_at"], t["fetch_id"]) > (best["fetched_at"], best["fetch_id"]):
                chosen[t["post_id"]] = t
    tree = set()
    for post_id, t in chosen.items():
        flat = _flatten(t["payload"])
        if isinstance(flat, list):
            tree |= {(post_id, cid) for cid, *_ in flat if cid is not None}
    latest = {}
    for c in pq.read_table(f"{sf001}/comments.parquet").to_pylist():
        if c["comment_id"] not in latest or c["ingested_at"] > latest[c["comment_id"]]["ingested_at"]:
            latest[c["comment_id"]] = c
    archive = {(c["post_id"], cid) for cid, c in latest.items()}
    want = {}
    for key in tree | archive:
        row = want.setdefault(key[0], [0, 0, 0])
        row[0] += key in tree
        row[1] += key in archive
        row[2] += key in tree and key in archive
    got = {r.post_id: [r.tree_comments, r.archive_comments, r.in_both] for r in runs.thread_coverage(spark, sf001).collect()}
    assert got == want
