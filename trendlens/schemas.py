"""Declared schemas of the input tables and of the stage tables the jobs write.

Reading with a declared schema avoids inference passes over large inputs and fixes column types
regardless of what a particular file happens to contain.
"""

from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("post_row_id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("url", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("listing_rank", T.LongType()),
    T.StructField("snapshot_ts", T.TimestampNTZType()),
])

COMMENTS = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("comment_author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("edited_utc", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

THREADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

MODIFIERS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

TABLES = {
    "posts": POSTS,
    "comments": COMMENTS,
    "threads": THREADS,
    "recrawls": THREADS,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
}

#: The raw listing fields, in the order the listing collector emits them.
RAW_POST_FIELDS = ["subreddit", "title", "score", "num_comments", "created_utc", "url"]

#: Numeric features of the engagement models and reports, in order.
NUMERIC_FEATURES = ["score", "num_comments", "engagement_score",
                    "avg_neg", "avg_neu", "avg_pos", "avg_compound"]

SENTIMENT_COLUMNS = ["avg_neg", "avg_neu", "avg_pos", "avg_compound"]
