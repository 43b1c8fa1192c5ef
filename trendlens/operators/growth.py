"""How a post's votes and comments grow from one listing snapshot to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.functions.engagement import engagement_label
from trendlens.sources.records import latest_by


def _gain(value: str) -> Column:
    """Last value less the first one, over the sightings that have one."""
    seen = F.when(F.col(value).isNotNull(), F.col("snapshot_ts"))
    return F.max_by(value, seen) - F.min_by(value, seen)


def post_growth(posts: DataFrame) -> DataFrame:
    """Per post: its sightings, gains in votes and comments, top speed, and since when it is trending.

    A page delivered twice counts once. ``top_speed`` is the greatest change of the score per hour between
    neighbouring sightings with a score, null with fewer than two. Gains and speed may be negative.
    """
    sightings = latest_by(posts.select("post_id", "snapshot_ts", "post_row_id", "score", "num_comments"),
                          ["post_id", "snapshot_ts"], ["post_row_id"])
    # a post has at most one sighting in each snapshot, so a window over them stays small
    before = W.partitionBy("post_id").orderBy("snapshot_ts").rowsBetween(W.unboundedPreceding, -1)
    scored = F.when(F.col("score").isNotNull(), F.struct("snapshot_ts", "score"))
    hours = F.expr("cast(cast(snapshot_ts - last.snapshot_ts as interval second) as decimal(18, 6))").cast("double") / 3600
    steps = sightings.withColumn("last", F.last(scored, ignorenulls=True).over(before)).withColumn(
        "speed", (F.col("score") - F.col("last.score")) / hours)
    return steps.groupBy("post_id").agg(
        F.count("*").alias("sightings"), F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
        _gain("score").alias("score_gain"), _gain("num_comments").alias("comments_gain"), F.max("speed").alias("top_speed"),
        F.min(F.when(engagement_label() == "TRENDING", F.col("snapshot_ts"))).alias("trending_since"))
