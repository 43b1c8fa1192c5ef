import json
from datetime import datetime

from trendlens.operators.backfill import backfill_comments

DOWNLOADS = "fetch_id long, post_id string, fetched_at timestamp_ntz, payload string"
COMMENTS = "comment_id string, post_id string, comment_author string, body string, ingested_at timestamp_ntz"


def _tree(*nodes):
    children = [{"kind": "t1", "data": {"id": i, "author": a, "body": b, "replies": ""}} for i, a, b in nodes]
    return json.dumps([{}, {"data": {"children": children}}])


def _day(n):
    return datetime(2026, 3, n)


def test_archive_wins_then_the_newest_download(spark):
    # made-up comments
    comments = spark.createDataFrame([
        ("a", "p", "ann", "old", _day(1)), ("a", "p", None, None, _day(2)), ("b", "p", "bob", " kept ", _day(1))], COMMENTS)
    threads = spark.createDataFrame([
        (9, "p", _day(5), _tree(("a", "x", "tree"), ("c", "cat", "thread"), ("", "x", "no id"), (None, "x", "no id"))),
        (1, "q", _day(7), _tree(("d", "dan", "first"), ("d", "eve", "second"))), (2, "q", _day(8), "[{"), (3, "q", _day(8), None)], DOWNLOADS)
    recrawls = spark.createDataFrame([
        (1, "p", _day(5), _tree(("c", "", "recrawl"))), (2, "q", _day(6), _tree(("d", "dan", "older")))], DOWNLOADS)
    rows = backfill_comments(comments, threads, recrawls).collect()
    assert sorted(map(tuple, rows)) == [
        ("a", "p", "[deleted]", "", "both"), ("b", "p", "bob", " kept ", "archive"),
        ("c", "p", "[deleted]", "recrawl", "tree"), ("d", "q", "dan", "first", "tree")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOWNLOADS)
    assert backfill_comments(spark.createDataFrame([], COMMENTS), none, none).count() == 0
