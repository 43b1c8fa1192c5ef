"""Approximate jobs stay within their promised error on real tables."""
from pyspark.sql import functions as F

from trendlens.operators import activity as A
from trendlens.plans import runs
from trendlens.sources.tables import Tables


def test_distinct_commenters_close_to_exact(spark, sf001):
    got = {r.subreddit: r for r in runs.approx_distinct_commenters(spark, sf001).collect()}
    comments = Tables(spark, sf001).comments()
    exact = (comments.where(F.col("subreddit").isNotNull())
             .groupBy("subreddit")
             .agg(F.count_distinct(F.when(F.col("comment_author") != "[deleted]", F.col("comment_author"))).alias("c"),
                  F.count_distinct("comment_id").alias("m")).collect())
    for r in exact:
        approx = got[r.subreddit]
        assert approx.comments == r.m
        if r.c < 100:
            assert approx.commenters == r.c
        else:
            assert abs(approx.commenters - r.c) <= 0.05 * r.c


def test_quartile_ranks(spark, sf001):
    q = {r.engagement_label: r for r in runs.approx_engagement_quartiles(spark, sf001).collect()}
    scores = runs.post_engagement(spark, sf001).where("engagement_score IS NOT NULL")
    for label, r in q.items():
        values = sorted(x.engagement_score for x in scores.where(F.col("engagement_label") == label).collect())
        n = len(values)
        assert r.n == n and r.q1 <= r.median <= r.q3
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert min(abs(lo - p * n), abs(hi - p * n)) <= 0.01 * n + 1 or lo <= p * n <= hi


def test_small_communities_are_counted_exactly(spark):
    rows = spark.range(300 * 90 * 2).selectExpr(
        "concat('s', id % 300) as subreddit", "concat('u', id div 300 % 90) as comment_author", "cast(id as string) as comment_id")
    got = A.approx_distinct_commenters(rows).collect()
    assert len(got) == 300 and {(r.commenters, r.comments) for r in got} == {(90, 180)}


def test_reply_cycles_are_broken(spark):
    rows = [("a", "t1_b"), ("b", "t1_c"), ("c", "t1_a"), ("d", "t1_a"), ("e", "t3_p"), ("f", "t1_e"), ("g", "t1_missing"), ("h", "t1_h")]
    comments = spark.createDataFrame([(c, "p", parent) for c, parent in rows], "comment_id string, post_id string, parent_id string").withColumn(
        "ingested_at", F.lit("2026-03-01").cast("timestamp_ntz"))
    got = {r.comment_id: (r.depth, r.root_id, r.broken) for r in A.reply_depth(comments).collect()}
    assert got == {c: (None, None, True) for c in "abcdgh"} | {"e": (0, "e", False), "f": (1, "e", False)}
