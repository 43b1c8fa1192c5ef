"""Archive summaries: repeated links, orphan comments, user activity, reply trees, approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import cut_lineage
from trendlens.sources.comments import DELETED, latest_comments
from trendlens.sources.posts import current_posts

#: A sketch keeps up to 2^14 hashes: exact up to there, within about 0.8 percent (one deviation) above.
SKETCH_LOG_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def repeated_post_urls(posts: DataFrame) -> DataFrame:
    """Link targets held by at least two current posts, with post and community counts."""
    current = current_posts(posts.select("post_id", "url", "subreddit", "snapshot_ts", "post_row_id"))
    return (current.where(F.col("url").isNotNull()).groupBy("url")
            .agg(F.count_distinct("post_id").alias("posts"),
                 F.count_distinct("subreddit").alias("communities"))
            .where(F.col("posts") >= 2))


def orphan_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post_id missing from the post archive: distinct comments and commenters, first and last time."""
    known = posts.select("post_id").distinct()
    orphans = comments.join(known, "post_id", "left_anti")
    return orphans.groupBy("post_id").agg(
        F.count_distinct("comment_id").alias("comments"),
        F.count_distinct("comment_author").alias("commenters"),
        F.min("created_utc").alias("first_created"),
        F.max("created_utc").alias("last_created"))


def user_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posting and commenting volume per named user (not null, not '[deleted]')."""
    current = current_posts(posts.select("post_id", "author", "snapshot_ts", "post_row_id"))
    named = (F.col("user").isNotNull()) & (F.col("user") != DELETED)
    authored = (current.select(F.col("author").alias("user")).where(named)
                .groupBy("user").agg(F.count(F.lit(1)).alias("posts_authored")))
    latest = latest_comments(comments.select("comment_id", "post_id", "comment_author", "subreddit",
                                             "created_utc", "ingested_at"))
    mine = latest.select(F.col("comment_author").alias("user"), "post_id", "subreddit",
                         "created_utc").where(named)
    commented = mine.groupBy("user").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("post_id").alias("posts_commented"),
        F.count_distinct("subreddit").alias("communities"),
        F.min("created_utc").alias("first_comment"),
        F.max("created_utc").alias("last_comment"))
    # comments on one's own posts: reduce to (post, user) counts before meeting the post authors
    per_post = mine.groupBy("post_id", "user").agg(F.count(F.lit(1)).alias("n"))
    own = (per_post.join(current.select("post_id", F.col("author").alias("user")), ["post_id", "user"])
           .groupBy("user").agg(F.sum("n").alias("self_comments")))
    return (authored.join(commented, "user", "full").join(own, "user", "left")
            .select("user",
                    F.coalesce("posts_authored", F.lit(0)).cast("long").alias("posts_authored"),
                    F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
                    F.coalesce("posts_commented", F.lit(0)).cast("long").alias("posts_commented"),
                    F.coalesce("communities", F.lit(0)).cast("long").alias("communities"),
                    "first_comment", "last_comment",
                    F.coalesce("self_comments", F.lit(0)).cast("long").alias("self_comments")))


def reply_depth(comments: DataFrame) -> DataFrame:
    """Depth and top-level ancestor of every comment (latest version), by pointer jumping.

    Each round joins every unresolved comment to the current state of its ancestor pointer and
    either finishes it (the ancestor is resolved), marks it broken (the ancestor is missing or
    broken) or doubles its pointer, so a chain of length L needs about log2(L) rounds. What is
    still open after log2(number of comments) + 1 rounds hangs on a cycle and is reported as broken.
    """
    latest = latest_comments(comments.select("comment_id", "post_id", "parent_id", "ingested_at"))
    parent = F.col("parent_id")
    top = parent.startswith("t3_")
    reply = parent.startswith("t1_")
    state = latest.select(
        "comment_id", "post_id",
        F.when(top, F.col("comment_id")).when(reply, F.substring(parent, 4, 1 << 20)).alias("anc"),
        F.when(top, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.when(top, F.lit("done")).when(reply, F.lit("open")).otherwise(F.lit("broken")).alias("status"))
    state = cut_lineage(state)
    for _ in range(state.count().bit_length() + 1):
        if state.where(F.col("status") == "open").isEmpty():
            break
        target = state.select(F.col("comment_id").alias("anc"), F.col("anc").alias("t_anc"),
                              F.col("dist").alias("t_dist"), F.col("status").alias("t_status"))
        open_rows = state.where(F.col("status") == "open").join(target, "anc", "left")
        advanced = open_rows.select(
            "comment_id", "post_id",
            F.when(F.col("t_status") == "done", F.col("t_anc"))
             .when(F.col("t_status") == "open", F.col("t_anc")).otherwise(F.col("anc")).alias("anc"),
            (F.col("dist") + F.coalesce(F.col("t_dist"), F.lit(0))).alias("dist"),
            F.when(F.col("t_status").isNull() | (F.col("t_status") == "broken"), F.lit("broken"))
             .otherwise(F.col("t_status")).alias("status"))
        state = cut_lineage(state.where(F.col("status") != "open").unionByName(advanced))
    done = F.col("status") == "done"
    return state.select(
        "comment_id", "post_id",
        F.when(done, F.col("dist")).cast("int").alias("depth"),
        F.when(done, F.col("anc")).alias("root_id"),
        (~done).alias("broken"))


def approx_distinct_commenters(comments: DataFrame, log_entries: int = SKETCH_LOG_ENTRIES) -> DataFrame:
    """Distinct named commenters (theta sketch) and exact distinct comments per community.

    Each is an aggregate of its own, so one sketch per community and task is shuffled, not one per comment.
    """
    known = comments.where(F.col("subreddit").isNotNull())
    named = F.when(F.col("comment_author") != DELETED, F.col("comment_author"))
    people = known.groupBy("subreddit").agg(
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(named, log_entries)), F.lit(0)).cast("long").alias("commenters"))
    return people.join(known.groupBy("subreddit").agg(F.count_distinct("comment_id").alias("comments")), "subreddit")


def approx_engagement_quartiles(engagement: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of engagement_score per label (each an actual value of the group)."""
    q = F.percentile_approx("engagement_score", [0.25, 0.5, 0.75], accuracy)
    return (engagement.where(F.col("engagement_score").isNotNull()).groupBy("engagement_label")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("engagement_label", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def thread_coverage(thread_comments: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post: comments in its latest downloaded tree, in the archive (latest versions), and in both.

    ``thread_comments`` is the flat output of ``extract_thread_comments``. Both sides are reduced
    to (post_id, comment_id) before meeting, and the counts are taken per post after one join on
    the comment key, so a post with a huge thread is no more expensive than others.
    """
    tree = thread_comments.where(F.col("comment_id").isNotNull()).select(
        "post_id", "comment_id", F.lit(True).alias("in_tree")).distinct()
    archive = latest_comments(comments.select("comment_id", "post_id", "ingested_at")).select(
        "post_id", "comment_id", F.lit(True).alias("in_archive"))
    both = tree.join(archive, ["post_id", "comment_id"], "full")
    return both.groupBy("post_id").agg(
        F.count(F.when(F.col("in_tree"), True)).alias("tree_comments"),
        F.count(F.when(F.col("in_archive"), True)).alias("archive_comments"),
        F.count(F.when(F.col("in_tree") & F.col("in_archive"), True)).alias("in_both"))
