from datetime import datetime

from pyspark.sql import functions as F

from trendlens.operators import joins as J
from trendlens.operators.joins import join_on_ordinal, join_trend_sentiment
from trendlens.plans.current import read_current_posts, upsert_posts
from trendlens.schemas import POSTS
from trendlens.sources.stage_io import csv_round_trip

TREND_COLS = ("post_id string, subreddit string, title string, song string, artist string, score long, "
              "num_comments long, trend_keywords string, engagement_label string, engagement_score double, "
              "permalink string")
SENT_COLS = ("post_id string, permalink string, title string, song string, artist string, avg_neg double, "
             "avg_neu double, avg_pos double, avg_compound double, sentiment_label string")


def test_fan_out_and_empty_keys(spark):
    trend = spark.createDataFrame(
        [(p, "Music", "t", None, None, 1, 1, "", "LOW", 1.0, link) for p, link in
         [("a", "/r/x/1/"), ("b", " /r/x/1/"), ("c", None), ("d", "/r/x/9/")]], TREND_COLS)
    sent = spark.createDataFrame(
        [(p, link, "t", None, None, 0.0, 1.0, 0.0, 0.0, "neutral") for p, link in
         [("a", "https://www.reddit.com/r/x/1/"), ("b", "https://www.reddit.com/r/x/1/"), ("c", "")]], SENT_COLS)
    rows = join_trend_sentiment(trend, sent).collect()
    assert len(rows) == 6
    assert sum(r.post_id_y is None for r in rows) == 2


def test_ordinal_join_pads(spark):
    trend = spark.createDataFrame([("b", "t2", 1.0), ("a", "t1", 2.0), ("c", "t3", 3.0)],
                                  "post_id string, title string, engagement_score double").repartition(3)
    sent = spark.createDataFrame([("y", "s2", 0.5, "positive"), ("x", "s1", 0.0, "neutral")],
                                 "post_id string, title string, avg_compound double, sentiment_label string")
    rows = join_on_ordinal(trend, sent).orderBy("ordinal").collect()
    assert [(r.ordinal, r.post_id, r.post_id_sent) for r in rows] == [(1, "a", "x"), (2, "b", "y"), (3, "c", None)]


def _post(row_id, post_id, ts, score):
    return (row_id, post_id, "Music", f"title {score}", None, "ann", score, 1, 1.0e9, "u", "/r/p/", 1,
            datetime(2026, 3, 1, ts))


def test_current_posts_batches_commute(spark, scratch):
    records = [_post(1, "p", 1, 10), _post(2, "p", 2, 20), _post(3, "p", 2, 20), _post(4, "q", 1, 5),
               _post(5, "p", 3, None)]
    upsert_posts(spark.createDataFrame(records, POSTS), f"{scratch}/whole")
    for part in (records[3:], records[:2], records[2:3], records[:2]):
        upsert_posts(spark.createDataFrame(part, POSTS), f"{scratch}/split")
    a = sorted(read_current_posts(spark, f"{scratch}/whole").collect())
    assert a == sorted(read_current_posts(spark, f"{scratch}/split").collect())
    assert read_current_posts(spark, f"{scratch}/none").count() == 0
    p = [r for r in a if r.post_id == "p"][0]
    assert (p.post_row_id, p.score, p.times_seen, p.first_seen) == (5, None, 3, datetime(2026, 3, 1, 1))


def test_csv_round_trip_keeps_values(spark, scratch):
    # awkward text invented for the test: quotes, separators, tabs, line breaks, blanks
    values = ['say "hi", ok', "tab\there", "two\nlines\r\nthree", "  padded  ", "", None, "é 🔥"]
    df = spark.createDataFrame([(i, v, i * 0.1) for i, v in enumerate(values)], "id long, text string, x double")
    back = {int(r.id): r for r in csv_round_trip(df, f"{scratch}/csv").collect()}
    for i, v in enumerate(values):
        assert back[i].text == (v if v else None)
        assert float(back[i].x) == i * 0.1


def test_column_resolution_rules():
    from trendlens.sources.comments import resolve_comment_table_columns, resolve_post_table_columns
    assert resolve_post_table_columns(["post_row_id", "post_id", "url", "author"]) == ("post_id", "author")
    assert resolve_post_table_columns(["Title", "URL", "score"]) == ("URL", None)
    assert resolve_post_table_columns(["title", "permalink_x", "user_name"]) == ("permalink_x", "user_name")
    assert resolve_comment_table_columns(["comment_id", "post_id", "comment_author"]) == ("post_id", "comment_author")
    assert resolve_comment_table_columns(["link", "who", "body"]) == ("link", "who")


def test_missing_table_and_csv_tables(spark, scratch):
    import pytest
    from trendlens.sources.stage_io import write_csv
    from trendlens.sources.tables import read_table
    with pytest.raises(FileNotFoundError):
        read_table(spark, scratch, "posts")
    lexicon = spark.createDataFrame([("good", 2.0), ("bad, really", -1.5)], "token string, valence double")
    write_csv(lexicon, f"{scratch}/lexicon")
    assert sorted(read_table(spark, scratch, "lexicon", fmt="csv").collect()) == sorted(lexicon.collect())


def test_fan_out_dedupe(spark):
    trend = spark.createDataFrame(
        [(p, "Music", "t", None, None, 1, 1, "", "LOW", 1.0, "/r/x/1/") for p in ("a", "b")], TREND_COLS)
    sent = spark.createDataFrame(
        [(p, "https://www.reddit.com/r/x/1/", "t", None, None, 0.0, 1.0, 0.0, 0.0, "neutral") for p in ("a", "b")],
        SENT_COLS)
    assert join_trend_sentiment(trend, sent).count() == 4
    rows = join_trend_sentiment(trend, sent, dedupe=True).collect()
    assert sorted((r.post_id_x, r.post_id_y) for r in rows) == [("a", "a"), ("b", "a")]


def test_titles_that_many_posts_share_are_joined_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(J, "PAIRS_PER_TASK", 100)
    titles = ["same"] * 60 + ["one", "two", "two", None, "left only"]
    trend = spark.createDataFrame([(f"a{k}", t, "s", "x", k, k, 1.0) for k, t in enumerate(titles)],
                                  "post_id string, title string, song string, artist string, score long, num_comments long, engagement_score double")
    sentiment = spark.createDataFrame([(f"b{k}", t, 0.5, "positive") for k, t in enumerate(titles[:-1])],
                                      "post_id string, title string, avg_compound double, sentiment_label string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = J.join_on_title(trend, sentiment).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = [(f"a{i}", f"b{j}") for i, t in enumerate(titles) for j, u in enumerate(titles[:-1]) if t is not None and t == u]
    assert sorted((r.post_id_x, r.post_id_y or "") for r in rows) == sorted(want + [("a63", ""), ("a64", "")])
    assert len({r.task for r in rows if r.title == "same"}) > 1
