import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from trendlens.operators.redaction import redact_payload, write_redacted
from trendlens.schemas import COMMENTS, POSTS, THREADS
from trendlens.sources.json_walk import parse_json, walk_comments
from trendlens.sources.tables import Tables

BOTH = [("comment", "a", True, True)]


def _tree(*nodes):
    return json.dumps([{"kind": "Listing", "data": {}}, {"data": {"children": [{"kind": "t1", "data": d} for d in nodes]}}])


# all names and texts in these tests are made up
def test_payload_changes_only_hidden_values():
    inner = {"id": "a", "author": "ann", "body": "say \"ann\", {x}", "score": 1.50, "replies": ""}
    payload = _tree({"id": "b", "author": "ann", "body": "ann", "replies": {"data": {"children": [{"kind": "t1", "data": inner}]}}})
    hidden = redact_payload(payload, BOTH)
    assert hidden == payload.replace('"author": "ann", "body": "say \\"ann\\", {x}"', '"author": "[deleted]", "body": "[deleted]"')
    assert redact_payload(hidden, BOTH) == hidden
    assert redact_payload(payload, [("comment", "a", False, True)]).count('"ann"') == 3
    assert redact_payload(payload, [("post", "a", True, True)]) == payload


def test_payload_of_odd_form():
    twice = '[{},{"data":{"children":[{"data":{"author":"x1","author":"x2","id":"a","body":null},"kind":"t1"}]}}]'
    assert redact_payload(twice, BOTH) == twice.replace('"x1"', '"[deleted]"').replace('"x2"', '"[deleted]"')
    broken = '[{},{"data":{"children":[{"kind":"t1","data":{"id":"a","author":"ann","body":"cut of\\'
    assert redact_payload(broken, BOTH) == broken.split('"ann"')[0] + '"[deleted]","body":"[deleted]"'
    post = '[{"data":{"children":[{"kind":"t3","data":{"id":"a","author":"ann","selftext":"text","num":1}}]}}]'
    assert redact_payload(post, [("post", "a", True, True)]) == post.replace('"ann"', '"[deleted]"').replace('"text"', '"[deleted]"')
    deep = '{"kind":"t1","data":{"replies":' * 20_000 + '{"kind":"t1","data":{"id":"a","author":"ann"}}' + "}}" * 20_000
    assert redact_payload(deep, BOTH) == deep.replace("ann", "[deleted]")
    for text in ("", "]}", "null", '"', "{,:}", '{"data":[{"id":"a"}],"kind":{}}'):
        assert redact_payload(text, BOTH) == text


def _expected(posts, comments, downloads):
    seen = defaultdict(list)
    for r in posts:
        seen["post", r["post_id"]].append((r["snapshot_ts"], r["author"], r["text"]))
    for r in comments:
        seen["comment", r["comment_id"]].append((r["ingested_at"], r["comment_author"], r["body"]))
    for r in downloads:
        try:
            value = parse_json(r["payload"] or "")
        except ValueError:
            continue
        for key, author, body, _ in walk_comments(value[1] if isinstance(value, list) and len(value) > 1 else None):
            seen["comment", key].append((r["fetched_at"], author, body))
    rows = set()
    for (kind, key), all_ in seen.items():
        last = max(at for at, _, _ in all_)
        names = {at for at, name, _ in all_ if name not in (None, "", "[deleted]")}
        texts = {at for at, _, text in all_ if text not in (None, "", "[deleted]", "[removed]")}
        author = bool(names) and any(at == last and name in (None, "", "[deleted]") for at, name, _ in all_)
        text = bool(texts) and any(at == last and text in ("[deleted]", "[removed]") for at, _, text in all_)
        if key and (author or text):
            rows.add((kind, key, author, text, len((names if author else set()) | (texts if text else set()))))
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, scratch, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    before = {name: getattr(t, name)().collect() for name in ("posts", "comments", "threads", "recrawls")}
    hidden = {tuple(r) for r in write_redacted(t.posts(), t.comments(), t.threads(), t.recrawls(), f"{scratch}/once").collect()}
    assert hidden and hidden == _expected(before["posts"], before["comments"], before["threads"] + before["recrawls"])
    new = Tables(spark, f"{scratch}/once")
    after = {name: getattr(new, name)().collect() for name in before}
    assert _expected(after["posts"], after["comments"], after["threads"] + after["recrawls"]) == set()
    flags = {(kind, key): (author, text) for kind, key, author, text, _ in hidden}
    for name, kind, key, author, text in (("posts", "post", "post_id", "author", "text"), ("comments", "comment", "comment_id", "comment_author", "body")):
        expected = Counter()
        for r in before[name]:
            hide, row = flags.get((kind, r[key]), (False, False)), r.asDict()
            if hide[0] and row[author]:
                row[author] = "[deleted]"
            if hide[1] and row[text] and row[text] != "[removed]":
                row[text] = "[deleted]"
            expected[tuple(row.values())] += 1
        assert Counter(map(tuple, after[name])) == expected
    items = [(*key, *value) for key, value in flags.items()]
    for name in ("threads", "recrawls"):
        assert Counter(map(tuple, after[name])) == Counter(
            (*r[:5], r["payload"] and redact_payload(r["payload"], items)) for r in before[name])


def test_empty_and_null(spark, scratch):
    none = spark.createDataFrame([], THREADS)
    day = datetime(2026, 3, 1)
    comments = spark.createDataFrame([("", "p", None, "ann", "x", 1, "s", 1.0, None, day), (None, "p", None, None, "[removed]", 1, "s", 1.0, None, day)], COMMENTS)
    threads = spark.createDataFrame([(1, "p", None, day, 500, None)], THREADS)
    assert write_redacted(spark.createDataFrame([], POSTS), comments, threads, none, scratch + "/out").collect() == []
    assert spark.read.parquet(scratch + "/out/comments.parquet").count() == 2 and spark.read.parquet(scratch + "/out/threads.parquet").count() == 1
