"""How mentions of songs rise, spread between communities and pass from user to user.

A current post mentions the song in its title and text, and each comment, in its latest version, the
song in its body. Songs are found before comments are reduced to one version each, so bodies are never
shuffled. Counts are made per group before any ranking, so a song that everybody mentions is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.functions import text as T
from trendlens.operators.graph import co_comment_edges
from trendlens.session import cut_lineage
from trendlens.sources.comments import DELETED, latest_comments
from trendlens.sources.posts import current_posts

#: Related songs that are listed for each song.
RELATED = 10


def song_mentions(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per post or comment that mentions a song: song, user, subreddit, created_utc."""
    by_posts = current_posts(posts, ["title", "text", "author", "subreddit", "created_utc"]).select(
        T.extract_song(T.clean_text(T.full_text())).alias("song"), F.col("author").alias("user"), "subreddit", "created_utc")
    versions = comments.select("comment_id", "ingested_at", T.extract_song(T.clean_text("body")).alias("song"),
                               F.col("comment_author").alias("user"), "subreddit", "created_utc")
    by_comments = latest_comments(versions).select("song", "user", "subreddit", "created_utc")
    return by_posts.unionByName(by_comments).where("song <> ''")


def week_start(created_utc: str) -> Column:
    """The Monday that starts the UTC week of an epoch time (day 0 was a Thursday)."""
    day = F.floor(F.col(created_utc) / 86400)
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def weekly_song_chart(mentions: DataFrame) -> DataFrame:
    """Rank the songs of each UTC week by their mentions; equal numbers share a rank.

    ``previous_rank`` is the rank in the calendar week just before, ``best_rank`` and ``weeks`` cover all
    weeks up to this one. Ranks come from the number of songs for each number of mentions, a short table
    however many songs a week has.
    """
    counts = mentions.groupBy(week_start("created_utc").alias("week"), "song").agg(F.count("*").alias("mentions"))
    above = W.partitionBy("week").orderBy(F.desc("mentions")).rowsBetween(W.unboundedPreceding, -1)
    ranks = counts.groupBy("week", "mentions").agg(F.count("*").alias("songs")).select(
        "week", "mentions", (F.coalesce(F.sum("songs").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    weeks = W.partitionBy("song").orderBy("week")
    is_next = F.date_sub("week", 7) == F.lag("week").over(weeks)
    return counts.join(ranks, ["week", "mentions"]).select(
        "week", "song", "mentions", "rank", F.when(is_next, F.lag("rank").over(weeks)).alias("previous_rank"),
        F.min("rank").over(weeks).alias("best_rank"), F.row_number().over(weeks).cast("long").alias("weeks"))


def song_spread(mentions: DataFrame) -> DataFrame:
    """When each community took up each song, and in which order; equal times share a position."""
    first = mentions.where("subreddit is not null").groupBy("song", "subreddit").agg(
        F.count("*").alias("mentions"), F.min("created_utc").alias("first_mention"))
    order = W.partitionBy("song").orderBy("first_mention")
    return first.select("*", F.rank().over(order).alias("position"),
                        ((F.col("first_mention") - F.min("first_mention").over(order)) / 3600).alias("delay_hours"))


def named_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions by users with a name."""
    return mentions.where(F.col("user").isNotNull() & ~F.col("user").isin("", DELETED))


def related_songs(mentions: DataFrame, top: int = RELATED) -> DataFrame:
    """For each song the ``top`` songs that it shares most of its users with.

    ``similarity`` is the number of users who mention both songs over that of users who mention either.
    Pairs are formed within each user's songs; users with very many songs, such as bots, are split over
    several tasks.
    """
    named = cut_lineage(named_mentions(mentions).select("user", "song").distinct())
    sizes = named.groupBy("song").agg(F.count("*").alias("users"))
    pairs = co_comment_edges(named.select(F.col("user").alias("post_id"), F.col("song").alias("commenter"))).join(
        sizes.select(F.col("song").alias("src"), F.col("users").alias("n_src")), "src").join(
        sizes.select(F.col("song").alias("dst"), F.col("users").alias("n_dst")), "dst")
    similarity = F.col("weight") / (F.col("n_src") + F.col("n_dst") - F.col("weight"))
    both = F.explode(F.array(F.struct(F.col("src").alias("song"), F.col("dst").alias("related")),
                             F.struct(F.col("dst").alias("song"), F.col("src").alias("related"))))
    rows = pairs.select(both.alias("pair"), F.col("weight").alias("common"), similarity.alias("similarity")).select("pair.*", "common", "similarity")
    order = W.partitionBy("song").orderBy(F.desc("similarity"), F.desc("common"), "related")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "song", "rank", "related", "common", "similarity")


def song_leaders(mentions: DataFrame) -> DataFrame:
    """Per user: songs mentioned, songs that nobody mentioned earlier, and users who followed with a song.

    A user's time for a song is their first mention of it. Later users are counted by hour first, then
    within the hour, so no task holds all users of a song.
    """
    times = named_mentions(mentions).groupBy("user", "song").agg(F.min("created_utc").alias("time")).withColumn("hour", F.floor(F.col("time") / 3600))
    later_hours = W.partitionBy("song").orderBy(F.desc("hour")).rowsBetween(W.unboundedPreceding, -1)
    hours = times.groupBy("song", "hour").agg(F.count("*").alias("users"), F.min("time").alias("first")).select(
        "song", "hour", F.coalesce(F.sum("users").over(later_hours), F.lit(0)).alias("later"),
        F.min("first").over(W.partitionBy("song")).alias("first"))
    later_in_hour = F.rank().over(W.partitionBy("song", "hour").orderBy(F.desc("time"))) - 1
    ranked = times.join(hours, ["song", "hour"]).withColumn("followers", F.col("later") + later_in_hour)
    return ranked.groupBy("user").agg(
        F.count("*").alias("songs"), F.count_if(F.col("time") == F.col("first")).alias("started"), F.sum("followers").alias("followers"))
