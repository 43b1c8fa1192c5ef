"""A persistent table of current posts, one row per post, fed batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.schemas import POSTS
from trendlens.sources.appended import append_records, read_records


def upsert_posts(batch: DataFrame, path: str) -> None:
    """Add listing records to the table at ``path``; the cost follows the batch, not the table."""
    append_records(batch.select(*POSTS.fieldNames()), path)


def read_current_posts(spark: SparkSession, path: str) -> DataFrame:
    """Each post's newest record, with ``first_seen`` and ``times_seen`` (different snapshots it was in).

    Newest is the greatest ``snapshot_ts``, then ``post_row_id``. Records that were added twice, or late,
    change nothing.
    """
    values = ["snapshot_ts", "post_row_id", *(c for c in POSTS.fieldNames() if c not in ("post_id", "snapshot_ts", "post_row_id"))]
    posts = read_records(spark, path, POSTS).groupBy("post_id").agg(
        F.max(F.struct(*values)).alias("newest"), F.min("snapshot_ts").alias("first_seen"), F.count_distinct("snapshot_ts").alias("times_seen"))
    order = ["post_id", "post_row_id", *(c for c in POSTS.fieldNames() if c not in ("post_id", "post_row_id"))]
    return posts.select("post_id", "newest.*", "first_seen", "times_seen").select(*order, "first_seen", "times_seen")
