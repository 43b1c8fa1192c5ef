import json

import pytest

from trendlens.sources import json_walk
from trendlens.sources.threads import extract_thread_comments, flatten_comments, parse_payloads, thread_fetch_outcomes

TREE = json.dumps([
    {"data": {"children": []}},
    {"data": {"children": [
        {"kind": "t1", "data": {"id": "c1", "author": "ann", "body": "good", "replies": {"data": {"children": [
            {"kind": "t1", "data": {"id": "c2", "author": None, "body": None, "replies": ""}},
            {"kind": "more", "data": {}}]}}}},
        {"kind": "t1", "data": {"id": "c3", "author": "bob", "body": "not good é", "replies": ""}}]}}])
SCHEMA = "fetch_id long, post_id string, permalink string, fetched_at timestamp_ntz, http_status int, payload string"


def _threads(spark, rows):
    from datetime import datetime
    return spark.createDataFrame(
        [(i, p, f"/r/x/{p}/", datetime(2026, 3, 1, i), s, pl) for i, p, s, pl in rows], SCHEMA)


def test_pre_order_and_defaults(spark):
    threads = _threads(spark, [(1, "p", 200, TREE), (2, "q", 200, TREE[:40]), (3, "q", 200, '{"a": 1}'),
                               (4, "r", 200, "[1]"), (5, "s", 404, None)])
    rows = flatten_comments(threads).orderBy("fetch_id", "seq").collect()
    assert [(r.fetch_id, r.seq, r.comment_id, r.author, r.body, r.depth) for r in rows] == [
        (1, 1, "c1", "ann", "good", 0), (1, 2, "c2", "[deleted]", "", 1), (1, 3, "c3", "bob", "not good é", 0)]


def test_outcomes_and_extraction(spark):
    empty = json.dumps([{}, {"data": {"children": []}}])
    threads = _threads(spark, [(1, "p", 200, TREE), (2, "p", 500, "<html>"), (3, "q", 200, "[{"),
                               (4, "r", 200, '{"a": 1}'), (5, "s", 200, empty), (6, "s", 200, TREE)])
    outcomes = {r.outcome: (r.fetches, r.posts, r.comments) for r in thread_fetch_outcomes(threads).collect()}
    assert outcomes == {"ok": (2, 2, 6), "http_error": (1, 1, 0), "unparseable": (1, 1, 0),
                        "bad_shape": (1, 1, 0), "empty": (1, 1, 0)}
    comments, quarantine = extract_thread_comments(threads)
    assert sorted({(r.post_id, r.fetch_id) for r in comments.collect()}) == [("p", 1), ("s", 6)]
    assert sorted((r.post_id, r.reason) for r in quarantine.collect()) == [
        ("q", "invalid_json"), ("r", "not_a_listing_pair")]


def test_deep_and_long_payloads_and_text_after_the_end(spark):
    # made-up trees: 250 reply levels, one body of 25 million characters, and text after a whole tree
    deep = '""'
    for k in range(250):
        deep = '{"data":{"children":[{"kind":"t1","data":{"id":"c%d","replies":%s}}]}}' % (k, deep)
    long = json.dumps([{}, {"data": {"children": [{"kind": "t1", "data": {"id": "c", "body": "x" * 25_000_000}}]}}])
    threads = _threads(spark, [(1, "p", 200, f"[{{}},{deep}]"), (2, "q", 200, TREE + " junk"), (3, "r", 200, TREE + "]"), (4, "s", 200, "[1],[2]")])
    assert [r.valid_json for r in parse_payloads(threads).orderBy("fetch_id").collect()] == [True, False, False, False]
    rows = flatten_comments(_threads(spark, [(1, "p", 200, long)])).selectExpr("comment_id", "length(body) as n").collect()
    assert [tuple(r) for r in rows] == [("c", 25_000_000)]


def test_trees_that_the_built_in_parser_refuses(spark):
    # made-up trees: 5,000 replies below each other, and objects that repeat a key
    deep = '""'
    for k in reversed(range(5000)):
        deep = '{"data":{"children":[{"kind":"t1","data":{"id":"c%d","author":"ann","body":"b","replies":%s}}]}}' % (k, deep)
    twice = '[{"a":1,"a":2},{"data":{"children":[{"kind":"t1","data":{"id":"x","id":"y","body":"\\ud800 é","author":""}}, {"kind":"more"}]}}]'
    threads = _threads(spark, [(1, "p", 200, f"[{{}},{deep}]"), (2, "q", 200, twice), (3, "r", 200, '{"a":1,"a":2}'), (4, "s", 200, "[" * 9000), (5, "t", 200, TREE)])
    rows = flatten_comments(threads).orderBy("fetch_id", "seq").collect()
    assert [(r.seq, r.comment_id, r.depth) for r in rows if r.fetch_id == 1] == [(k + 1, f"c{k}", k) for k in range(5000)]
    assert [tuple(r) for r in rows if r.fetch_id == 2] == [(2, "q", 1, "y", "[deleted]", "\ufffd é", 0)]
    assert [r.comment_id for r in rows if r.fetch_id == 5] == ["c1", "c2", "c3"]
    outcomes = {r.outcome: (r.fetches, r.comments) for r in thread_fetch_outcomes(threads).collect()}
    assert outcomes == {"ok": (3, 5004), "bad_shape": (1, 0), "unparseable": (1, 0)}
    _, quarantine = extract_thread_comments(threads)
    assert sorted((r.post_id, r.reason) for r in quarantine.collect()) == [("r", "not_a_listing_pair"), ("s", "invalid_json")]


def _numbers_as_zero(text):
    return json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0)


@pytest.mark.parametrize("text", [TREE, " [ 1 , -2.5e+3 , { } , [ ] , true,false,null ] ", '"a\\u00e9\\n"', '{"a":{"b":[{"c":"d"},[]]},"e":0}'])
def test_walker_reads_what_json_reads(text):
    assert json_walk.parse_json(text) == _numbers_as_zero(text)


@pytest.mark.parametrize("text", ["", "[", "[1,]", "{,}", '{"a"}', '{"a":}', "[1] 2", "01", "+1", '"a', "nul", "[1}", '{"a":1,}', "NaN", '"\n"'])
def test_walker_refuses_broken_text(text):
    with pytest.raises(ValueError):
        json_walk.parse_json(text)
