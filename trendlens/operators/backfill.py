"""Completing the comment archive from downloaded comment trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.sources.comments import author_or_deleted
from trendlens.sources.threads import flatten_parsed, parse_payloads


def backfill_comments(comments: DataFrame, threads: DataFrame, recrawls: DataFrame) -> DataFrame:
    """One row per comment of the archive or of any tree: comment_id, post_id, comment_author, body, source.

    Archived comments keep their latest version there, whatever the trees say. Others come from the newest
    download (a recrawl before a first download of the same time, then the greater fetch_id) and from their
    first place in it. ``source`` is 'archive', 'tree' or 'both'. Tree comments without an id are left out.
    """
    columns = ["fetch_id", "post_id", "fetched_at", "payload"]
    downloads = threads.select(*columns, F.lit(0).alias("recrawl")).unionByName(recrawls.select(*columns, F.lit(1).alias("recrawl")))
    tree = flatten_parsed(parse_payloads(downloads), keys=["fetch_id", "post_id", "fetched_at", "recrawl"]).where("comment_id <> ''")
    from_trees = tree.select("comment_id", F.lit(False).alias("archived"), F.col("fetched_at").alias("at"), "recrawl", "fetch_id",
                             (-F.col("seq")).alias("place"), "post_id", F.col("author").alias("comment_author"), "body")
    none = F.lit(0).cast("long")
    from_archive = comments.select("comment_id", F.lit(True).alias("archived"), F.col("ingested_at").alias("at"), F.lit(0).alias("recrawl"),
                                   none.alias("fetch_id"), none.alias("place"), "post_id", "comment_author", "body")
    # the greatest struct is the record to keep: archived ones first, then the newest
    rank = [c for c in from_trees.columns if c != "comment_id"]
    kept = from_archive.unionByName(from_trees).groupBy("comment_id").agg(
        F.max(F.struct(*rank)).alias("kept"), F.bool_and("archived").alias("no_tree"))
    source = F.when(~F.col("kept.archived"), "tree").when(F.col("no_tree"), "archive").otherwise("both")
    return kept.select("comment_id", "kept.post_id", "kept.comment_author", "kept.body", source.alias("source")).withColumns(
        {"comment_author": author_or_deleted(empty_too=True), "body": F.coalesce("body", F.lit(""))})
