"""Cleaning and trend tagging of current posts (one narrow stage after the current-record choice)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import engagement as E
from trendlens.functions import text as T
from trendlens.sources.posts import current_posts

POST_COLUMNS = ["post_id", "subreddit", "title", "text", "author", "score", "num_comments",
                "created_utc", "url", "permalink"]
# Post columns that relevance and engagement tagging read.
TAG_INPUTS = ["post_id", "title", "text", "score", "num_comments"]
TREND_COLUMNS = POST_COLUMNS + ["full_text", "clean_text", "song", "artist",
                                "trend_keywords", "engagement_label", "engagement_score"]


def add_clean_columns(df: DataFrame) -> DataFrame:
    """Add full_text, clean_text, song and artist."""
    return (df.withColumn("full_text", T.full_text("title", "text"))
              .withColumn("clean_text", T.clean_text("full_text"))
              .withColumn("song", T.extract_song("clean_text"))
              .withColumn("artist", T.extract_artist("clean_text")))


def add_trend_columns(df: DataFrame, keywords: Sequence[str] = T.TREND_KEYWORDS) -> DataFrame:
    """Add trend_keywords, engagement_label and engagement_score."""
    return df.withColumns({
        "trend_keywords": T.trend_keywords("clean_text", keywords),
        "engagement_label": E.engagement_label("score", "num_comments"),
        "engagement_score": E.engagement_score("score", "num_comments"),
    })


def is_trend_relevant() -> F.Column:
    """A post is kept when it names a song or carries at least one keyword."""
    return F.col("song").isNotNull() | (F.col("trend_keywords") != "")


def cleaned_posts(posts: DataFrame) -> DataFrame:
    """All current posts with their cleaned text, song and artist (the cleaned_posts stage table)."""
    return add_clean_columns(current_posts(posts, POST_COLUMNS).select(*POST_COLUMNS))


def clean_posts(posts: DataFrame) -> DataFrame:
    """The cleaned text columns of every current post."""
    return cleaned_posts(posts).select("post_id", "full_text", "clean_text", "song", "artist")


def post_engagement(posts: DataFrame) -> DataFrame:
    """Engagement label and weighted score of every current post."""
    current = current_posts(posts, ["score", "num_comments"])
    return current.select("post_id", "score", "num_comments",
                          E.engagement_label().alias("engagement_label"),
                          E.engagement_score().alias("engagement_score"))


def trend_dataset(posts: DataFrame, keywords: Sequence[str] = T.TREND_KEYWORDS,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Current posts that name a song or carry a trend keyword, with all derived columns.

    ``columns`` narrows the result for jobs that need only a few of the trend columns; post
    columns outside it and outside the tagging inputs are then never read from the scan.
    """
    columns = list(TREND_COLUMNS if columns is None else columns)
    read = [c for c in POST_COLUMNS if c in columns or c in TAG_INPUTS]
    current = current_posts(posts, read).select(*read)
    tagged = add_trend_columns(add_clean_columns(current), keywords)
    return tagged.where(is_trend_relevant()).select(*columns)


def trend_dataset_from_cleaned(cleaned: DataFrame,
                               keywords: Sequence[str] = T.TREND_KEYWORDS) -> DataFrame:
    """As ``trend_dataset``, starting from an already cleaned post table."""
    return add_trend_columns(cleaned, keywords).where(is_trend_relevant()).select(*TREND_COLUMNS)
