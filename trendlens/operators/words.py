"""Words that surge in the discussion of a week, found without a list of keywords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.functions import text as T
from trendlens.operators.songs import week_start
from trendlens.sources.comments import latest_comments
from trendlens.sources.posts import current_posts

#: Emerging words that are listed for each week.
WORDS = 20
_PUNCTUATION = r"[!-/:-@\[-`{-~]"
#: Runs of punctuation at the start or at the end of a word.
_EDGES = rf"(?<![^ ]){_PUNCTUATION}++|(?<!{_PUNCTUATION}){_PUNCTUATION}++(?![^ ])"


def distinct_words(text: Column) -> Column:
    """The words of a cleaned text, each once, without ASCII punctuation at their ends."""
    return F.array_remove(F.array_distinct(F.split(F.regexp_replace(text, _EDGES, ""), " ")), "")


def discussion_words(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per current post and comment (latest version): created_utc and its distinct words."""
    by_posts = current_posts(posts, ["title", "text", "created_utc"]).select(
        "created_utc", distinct_words(T.clean_text(T.full_text())).alias("words"))
    by_comments = latest_comments(comments.select("comment_id", "ingested_at", "created_utc", "body")).select(
        "created_utc", distinct_words(T.clean_text(F.coalesce("body", F.lit("")))).alias("words"))
    return by_posts.unionByName(by_comments)


def emerging_words(texts: DataFrame, top: int = WORDS) -> DataFrame:
    """The ``top`` words of each week whose share of texts has risen most clearly over all weeks before.

    ``texts`` and ``earlier`` count the texts with the word in the week and before it. ``strength`` is the
    log-likelihood ratio (G) of these counts against equal shares, so it needs no least count: a word must be
    frequent enough for its rise to mean something. Words are counted per week before any ranking.
    """
    dated = texts.select(week_start("created_utc").alias("week"), "words")
    counts = dated.select("week", F.explode("words").alias("word")).groupBy("week", "word").agg(F.count("*").alias("texts"))
    before = W.orderBy("week").rowsBetween(W.unboundedPreceding, -1)
    # one row per week
    weeks = dated.groupBy("week").agg(F.count("*").alias("all")).select("week", "all", F.sum("all").over(before).alias("all_before"))
    earlier = F.coalesce(F.sum("texts").over(W.partitionBy("word").orderBy("week").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    rows = counts.withColumn("earlier", earlier).join(F.broadcast(weeks.where("all_before is not null")), "week")
    rows = rows.where("texts * all_before > earlier * all")

    total = F.col("all") + F.col("all_before")
    holding = F.col("texts") + F.col("earlier")
    strength = F.lit(0.0)
    for size, found in (("all", "texts"), ("all_before", "earlier")):
        for observed, row in ((F.col(found), holding), (F.col(size) - F.col(found), total - holding)):
            expected = row.cast("double") * F.col(size) / total
            strength = strength + F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
    order = W.partitionBy("week").orderBy(F.desc("strength"), "word")
    return rows.withColumn("strength", 2 * strength).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= top).select("week", "rank", "word", "texts", "earlier", "strength")
