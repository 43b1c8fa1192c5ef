"""Trend summaries that combine the trend, sentiment, comment and influence tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.engagement import SENTIMENT_THRESHOLD
from trendlens.functions.text import split_keywords


def day_of(epoch_seconds: str = "created_utc"):
    """UTC calendar date of an epoch-seconds column (independent of the session time zone)."""
    return F.date_from_unix_date(F.floor(F.col(epoch_seconds) / 86400).cast("int"))


def daily_trend_posts(trend: DataFrame) -> DataFrame:
    """Trend posts per community and UTC day with song count, mean engagement and TRENDING count."""
    return trend.groupBy("subreddit", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("song").alias("with_song"),
        F.avg("engagement_score").alias("avg_engagement"),
        F.count(F.when(F.col("engagement_label") == "TRENDING", True)).alias("trending"))


def song_artist_mentions(trend: DataFrame) -> DataFrame:
    """Trend posts per (song, artist) with their community count and mean engagement."""
    named = trend.where(F.col("song").isNotNull() & (F.col("song") != ""))
    return named.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("subreddit").alias("communities"),
        F.avg("engagement_score").alias("avg_engagement"))


def keyword_engagement(trend: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per keyword: trend posts carrying it, mean engagement, mean comment sentiment, TRENDING share."""
    rows = trend.select("post_id", "trend_keywords", "engagement_label", "engagement_score").join(
        sentiment.select("post_id", "avg_compound"), "post_id")
    tagged = rows.select(F.explode(split_keywords("trend_keywords")).alias("keyword"),
                         "engagement_label", "engagement_score", "avg_compound")
    return tagged.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("engagement_score").alias("avg_engagement"),
        F.avg("avg_compound").alias("avg_compound"),
        F.avg(F.when(F.col("engagement_label") == "TRENDING", 1.0).otherwise(0.0)).alias("share_trending"))


def community_sentiment_summary(trend: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per community: trend posts, posts with comments, mean sentiment and label counts.

    ``sentiment`` must carry the per-post ``comments`` count.
    """
    rows = sentiment.select("post_id", "avg_compound", "sentiment_label", "comments").join(
        trend.select("post_id", "subreddit"), "post_id")
    label = F.col("sentiment_label")
    return rows.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("trend_posts"),
        F.count(F.when(F.coalesce(F.col("comments"), F.lit(0)) > 0, True)).alias("scored_posts"),
        F.avg("avg_compound").alias("avg_compound"),
        F.count(F.when(label == "positive", True)).alias("positive"),
        F.count(F.when(label == "neutral", True)).alias("neutral"),
        F.count(F.when(label == "negative", True)).alias("negative"))


def artist_sentiment(trend: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per artist named in trend posts: how the comments received those posts.

    ``posts`` counts the trend posts naming the artist and ``avg_engagement`` averages all of them;
    ``scored_posts``, ``avg_compound`` and the ``positive`` / ``negative`` label counts cover only
    the posts with at least one scored comment, so posts nobody commented on do not pull the mean
    towards zero. ``sentiment`` must carry the per-post ``comments`` count. The grouping aggregates
    partially before its shuffle, so an artist named in a large share of the posts is no hot spot.
    """
    named = trend.where(F.col("artist").isNotNull() & (F.col("artist") != ""))
    rows = named.select("post_id", "artist", "engagement_score").join(
        sentiment.select("post_id", "avg_compound", "sentiment_label", "comments"), "post_id")
    scored = F.coalesce(F.col("comments"), F.lit(0)) > 0
    label = F.col("sentiment_label")
    return rows.groupBy("artist").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(scored, True)).alias("scored_posts"),
        F.avg(F.when(scored, F.col("avg_compound"))).alias("avg_compound"),
        F.count(F.when(scored & (label == "positive"), True)).alias("positive"),
        F.count(F.when(scored & (label == "negative"), True)).alias("negative"),
        F.avg("engagement_score").alias("avg_engagement"))


def influencer_sentiment(top: DataFrame, trend_comment_rows: DataFrame, scored: DataFrame) -> DataFrame:
    """How much and how positively each top user comments on trend posts.

    ``top`` holds at most a few dozen users, so it is broadcast to filter the comment rows before
    they meet the comment scores.
    """
    users = F.broadcast(top.select("user", "pagerank"))
    theirs = trend_comment_rows.join(users.select(F.col("user").alias("comment_author")),
                                     "comment_author", "left_semi")
    with_scores = theirs.join(scored.select("comment_id", "compound"), "comment_id", "left")
    stats = with_scores.groupBy(F.col("comment_author").alias("user")).agg(
        F.count(F.lit(1)).alias("trend_comments"),
        F.count_distinct("post_id").alias("trend_posts"),
        F.avg("compound").alias("avg_compound"),
        F.avg(F.when(F.col("compound") > SENTIMENT_THRESHOLD, 1.0).otherwise(0.0)).alias("positive_share"))
    return users.join(stats, "user", "left").select(
        "user", "pagerank",
        F.coalesce("trend_comments", F.lit(0)).cast("long").alias("trend_comments"),
        F.coalesce("trend_posts", F.lit(0)).cast("long").alias("trend_posts"),
        "avg_compound", "positive_share")


def comment_sentiment_daily(comments: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Per community and UTC day of writing: comments (latest version of each), mean compound score,
    and the shares of positive (> 0.1) and negative (< -0.1) comments."""
    from trendlens.operators.sentiment import score_text
    from trendlens.sources.comments import latest_comments
    latest = latest_comments(comments.select("comment_id", "subreddit", "created_utc", "body", "ingested_at"))
    scored = score_text(latest, lexicon, modifiers, key=["comment_id"], carry=["subreddit", "created_utc"])
    compound = F.col("compound")
    return scored.groupBy("subreddit", day_of().alias("day")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(compound).alias("avg_compound"),
        F.avg(F.when(compound > SENTIMENT_THRESHOLD, 1.0).otherwise(0.0)).alias("positive_share"),
        F.avg(F.when(compound < -SENTIMENT_THRESHOLD, 1.0).otherwise(0.0)).alias("negative_share"))
