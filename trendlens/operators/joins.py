"""Joins between the trend, sentiment, comment and post tables.

Comments are skewed by post (a megathread holds a large share of them), so joins of comments with
per-post tables either run after a partial aggregation per post or leave the hot key to adaptive
execution's skewed-join splitting; the per-post side always has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.engagement import normalize_permalink
from trendlens.operators.sizing import with_ordinal
from trendlens.sources.comments import DELETED, author_or_deleted, latest_comments
from trendlens.sources.posts import current_posts

#: Joined rows of one title from which on it is split over several tasks.
PAIRS_PER_TASK = 250_000
TREND_SIDE = ["post_id", "subreddit", "title", "song", "artist", "score", "num_comments",
              "trend_keywords", "engagement_label", "engagement_score"]
SENTIMENT_SIDE = ["post_id", "title", "song", "artist", "avg_neg", "avg_neu", "avg_pos",
                  "avg_compound", "sentiment_label"]


def trend_comments(trend: DataFrame, comments: DataFrame) -> DataFrame:
    """The comments of every trend post (latest version of each), with their authors.

    One row per (trend row, comment). Trend posts without comments give no rows.
    """
    latest = latest_comments(comments.select("comment_id", "post_id", "comment_author", "ingested_at"))
    posts = trend.select("post_id", normalize_permalink("permalink").alias("permalink"))
    return latest.join(posts, "post_id").select(
        "post_id", "permalink", "comment_id",
        author_or_deleted("comment_author", empty_too=True).alias("comment_author"))


def _suffixed(left: DataFrame, right: DataFrame, key: str, left_cols, right_cols,
              left_suffix: str, right_suffix: str):
    shared = (set(left_cols) & set(right_cols)) - {key}

    def name(c, suffix):
        return f"{c}{suffix}" if c in shared else c

    lsel = [F.col(c).alias(name(c, left_suffix)) for c in left_cols]
    rsel = [F.col(c).alias(name(c, right_suffix)) for c in right_cols]
    return lsel, rsel, name


def join_trend_sentiment(trend: DataFrame, sentiment: DataFrame, dedupe: bool = False) -> DataFrame:
    """Left join of trend rows to sentiment rows on the normalised permalink.

    Empty permalinks never match; a permalink held by k rows on each side gives k x k rows.
    With ``dedupe`` only the sentiment row with the smallest post_id per permalink is joined, so
    every trend row gives exactly one row. Columns present on both sides (other than permalink)
    get ``_x`` (trend) and ``_y`` (sentiment).
    """
    left = trend.select(*TREND_SIDE, normalize_permalink("permalink").alias("permalink"))
    if dedupe:
        sentiment = (sentiment.groupBy("permalink").agg(F.min(F.struct("post_id", *[
            c for c in SENTIMENT_SIDE if c != "post_id"])).alias("_first"))
            .select("permalink", "_first.*"))
    right = sentiment.select(*SENTIMENT_SIDE, F.col("permalink").alias("_rkey"))
    lsel, rsel, name = _suffixed(left, right, "permalink", TREND_SIDE, SENTIMENT_SIDE, "_x", "_y")
    lsel.append(F.col("permalink"))
    rsel.append(F.col("_rkey"))
    joined = left.select(*lsel).join(
        right.select(*rsel),
        (F.col("permalink") == F.col("_rkey")) & (F.col("permalink") != ""), "left")
    order = ["post_id_x", "post_id_y", "permalink", "subreddit", "title_x", "title_y", "song_x",
             "song_y", "artist_x", "artist_y", "score", "num_comments", "trend_keywords",
             "engagement_label", "engagement_score", "avg_neg", "avg_neu", "avg_pos",
             "avg_compound", "sentiment_label"]
    return joined.select(*order)


def joined_sides(trend: DataFrame, sentiment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trend and the sentiment side of ``join_trend_sentiment``, without forming the joined rows.

    Every row stands once, with ``copies``: in how many joined rows it would stand. So a permalink that many
    posts share costs a row per post, not one per pair. Trend rows without a partner count on the sentiment side
    as one row of nulls per permalink.
    """
    left = trend.select(*TREND_SIDE, normalize_permalink("permalink").alias("permalink"))
    right = sentiment.where(F.col("permalink") != "").select("permalink", "avg_neg", "avg_neu", "avg_pos", "avg_compound")
    partners = right.groupBy("permalink").agg(F.count("*").alias("copies"))
    sharing = left.groupBy("permalink").agg(F.count("*").alias("copies"))
    return (left.join(partners, "permalink", "left").withColumn("copies", F.coalesce("copies", F.lit(1))),
            sharing.join(right, "permalink", "left"))


def join_on_title(trend: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join on exactly equal titles (null never matches); the fallback when a key is missing.

    A title that k rows share gives about k x k rows. Such titles are split over several tasks: each trend row
    goes to one of them, the sentiment rows to all.
    """
    left = trend.select("post_id", "title", "song", "artist", "score", "num_comments", "engagement_score")
    right = sentiment.select(F.col("post_id").alias("post_id_y"), F.col("title").alias("_rtitle"),
                             "avg_compound", "sentiment_label")
    shared = left.groupBy(F.col("title").alias("_shared")).agg(F.count("*").alias("_k")).where(F.col("_k") * F.col("_k") > PAIRS_PER_TASK)
    shared = shared.select("_shared", F.ceil(F.col("_k") * F.col("_k") / PAIRS_PER_TASK).cast("int").alias("_parts"))
    parts = F.coalesce(F.col("_parts"), F.lit(1))
    left = left.join(shared, F.col("title") == F.col("_shared"), "left").withColumn("_part", F.pmod(F.xxhash64("post_id"), parts)).drop("_shared", "_parts")
    right = right.join(shared, F.col("_rtitle") == F.col("_shared"), "left").withColumn(
        "_rpart", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_shared", "_parts")
    joined = left.withColumnRenamed("post_id", "post_id_x").join(
        right.hint("merge"), (F.col("title") == F.col("_rtitle")) & (F.col("_part") == F.col("_rpart")), "left")
    return joined.select("post_id_x", "post_id_y", "title", F.col("song").alias("song_x"),
                         F.col("artist").alias("artist_x"), "score", "num_comments",
                         "engagement_score", "avg_compound", "sentiment_label")


def join_on_ordinal(trend: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Pair the i-th trend row with the i-th sentiment row (each side sorted by post_id).

    The last-resort join when no key exists. The longer side is padded with nulls; right-side
    columns carry the suffix ``_sent``.
    """
    left = with_ordinal(trend.select("post_id", "title", "engagement_score"), ["post_id"])
    right = with_ordinal(sentiment.select("post_id", "title", "avg_compound", "sentiment_label"),
                         ["post_id"])
    right = right.select("ordinal", *[F.col(c).alias(f"{c}_sent") for c in
                                      ("post_id", "title", "avg_compound", "sentiment_label")])
    return left.join(right, "ordinal", "full").select(
        "ordinal", "post_id", "title", "engagement_score", "post_id_sent", "title_sent",
        "avg_compound_sent", "sentiment_label_sent")


def attach_post_author(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Every comment (latest version) with the author of its post; orphans get '[deleted]'."""
    latest = latest_comments(comments.select("comment_id", "post_id", "comment_author", "ingested_at"))
    authors = current_posts(posts.select("post_id", "author", "snapshot_ts", "post_row_id"))
    joined = latest.join(authors.select("post_id", "author"), "post_id", "left")
    return joined.select("comment_id", "post_id",
                         F.coalesce(F.col("author"), F.lit(DELETED)).alias("post_author"),
                         F.coalesce(F.col("comment_author"), F.lit(DELETED)).alias("comment_author"))
