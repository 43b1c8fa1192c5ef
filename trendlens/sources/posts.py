"""Listing snapshots: current posts, listing collection and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import strip_ws
from trendlens.schemas import RAW_POST_FIELDS
from trendlens.sources.records import latest_by

DELETED = "[deleted]"
DEFAULT_COMMUNITIES = ("Music", "PopHeads", "HipHopHeads")
LISTING_LIMIT = 200
REQUIRED_POST_FIELDS = ("subreddit", "title", "score", "num_comments", "permalink")


def current_posts(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per post_id: the record of its newest snapshot (ties: greatest post_row_id).

    Pass the ``columns`` you need: the newest record is chosen as one packed struct, which the
    optimizer cannot prune afterwards, so projecting first keeps unread columns out of the scan.
    """
    if columns is not None:
        keep = ["post_id", "snapshot_ts", "post_row_id"]
        posts = posts.select(*keep, *[c for c in columns if c not in keep])
    return latest_by(posts, ["post_id"], ["snapshot_ts", "post_row_id"])


def collect_listings(posts: DataFrame, communities: Sequence[str] = DEFAULT_COMMUNITIES,
                     n: int = LISTING_LIMIT) -> DataFrame:
    """The first ``n`` listed posts of each chosen community in its latest snapshot.

    The community filter reaches the Parquet scan. The latest snapshot per community is a
    partial aggregation with at most ``len(communities)`` result rows, so broadcasting it is safe.
    A listing page delivered twice gives one row per (subreddit, post_id).
    """
    chosen = posts.where(F.col("subreddit").isin(list(communities)))
    latest = chosen.groupBy("subreddit").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    listed = (chosen.join(F.broadcast(latest), ["subreddit", "snapshot_ts"], "left_semi")
              .where(F.col("listing_rank") <= n))
    one = latest_by(listed, ["subreddit", "post_id"], ["post_row_id"])
    return one.select(*RAW_POST_FIELDS, "post_id", "author", "text", "permalink", "listing_rank")


def validate_posts(posts: DataFrame, required: Sequence[str] = REQUIRED_POST_FIELDS) -> DataFrame:
    """Per listing record: ``valid`` and ``reason`` (the required fields that are null, in order).

    A permalink of only white space counts as null. Nothing else is judged.
    """
    def missing(c: str):
        value = F.col(c)
        if c == "permalink":
            return value.isNull() | (strip_ws(value) == "")
        return value.isNull()

    reason = F.nullif(F.concat_ws(", ", *[F.when(missing(c), F.lit(c)) for c in required]), F.lit(""))
    return (posts.select("post_row_id", "post_id", reason.alias("reason"))
            .select("post_row_id", "post_id", F.col("reason").isNull().alias("valid"), "reason"))


UNKNOWN_AUTHOR = "[unknown]"


def conform_posts(posts: DataFrame) -> DataFrame:
    """Post key and author pair of the interaction graph, one row per listing record.

    The id and author columns are found by name (``resolve_post_table_columns``); a table without
    any author column gives '[unknown]' authors.
    """
    from trendlens.sources.comments import resolve_post_table_columns
    key, author = resolve_post_table_columns(posts.columns)
    author_col = F.coalesce(F.col(author).cast("string"), F.lit(DELETED)) if author else F.lit(UNKNOWN_AUTHOR)
    return posts.select(
        "post_row_id",
        strip_ws(F.col(key).cast("string")).alias("post_id"),
        author_col.alias("post_author"),
    )

