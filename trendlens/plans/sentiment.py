"""Sentiment of trend posts: score their comments and average per post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.engagement import normalize_permalink, sentiment_label
from trendlens.operators.sentiment import score_text
from trendlens.schemas import SENTIMENT_COLUMNS
from trendlens.sources.comments import latest_comments

SENTIMENT_DATASET_COLUMNS = ["post_id", "permalink", "title", "song", "artist",
                             *SENTIMENT_COLUMNS, "sentiment_label"]


def scored_latest_comments(comments: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                           posts_of_interest: DataFrame | None = None) -> DataFrame:
    """Scores of the latest version of each comment, optionally only on the given posts.

    Choosing the latest version partitions the comments by comment_id; scoring then runs in that
    same stage with no further shuffle.
    """
    source = comments.select("comment_id", "post_id", "body", "ingested_at")
    if posts_of_interest is not None:
        source = source.join(posts_of_interest.select("post_id"), "post_id", "left_semi")
    latest = latest_comments(source)
    return score_text(latest, lexicon, modifiers, key=["comment_id"], carry=["post_id", "ingested_at"])


def per_post_sentiment(scored: DataFrame) -> DataFrame:
    """Mean scores and comment count per post (partial aggregation, so hot posts stay cheap)."""
    return scored.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"),
        *[F.avg(c).alias(f"avg_{c}") for c in ("neg", "neu", "pos", "compound")])


def sentiment_dataset(trend: DataFrame, comments: DataFrame, lexicon: DataFrame,
                      modifiers: DataFrame, keep_counts: bool = False) -> DataFrame:
    """One row per trend row: mean comment sentiment (zeros without comments) and its label.

    With ``keep_counts`` the per-post ``comments`` count (null without comments) is kept too.
    """
    trend_keys = trend.select("post_id").distinct()
    per_post = per_post_sentiment(scored_latest_comments(comments, lexicon, modifiers, trend_keys))
    rows = trend.select("post_id", normalize_permalink("permalink").alias("permalink"),
                        "title", "song", "artist")
    joined = rows.join(per_post, "post_id", "left")
    filled = joined.select(
        "post_id", "permalink", "title", "song", "artist",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SENTIMENT_COLUMNS],
        F.col("comments"))
    extra = ["comments"] if keep_counts else []
    return filled.withColumn("sentiment_label", sentiment_label("avg_compound")).select(
        *SENTIMENT_DATASET_COLUMNS, *extra)


def write_sentiment_stage(trend: DataFrame, comments: DataFrame, lexicon: DataFrame,
                          modifiers: DataFrame, out_dir: str) -> dict:
    """Write post_sentiment and comments_raw (both keep their schema when empty)."""
    from trendlens.operators.joins import trend_comments
    paths = {"post_sentiment": f"{out_dir}/post_sentiment", "comments_raw": f"{out_dir}/comments_raw"}
    sentiment_dataset(trend, comments, lexicon, modifiers).write.parquet(
        paths["post_sentiment"])
    trend_comments(trend, comments).write.parquet(paths["comments_raw"])
    return paths
