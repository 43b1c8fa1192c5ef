"""Comment records: versions, conforming and post-key resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import strip_ws
from trendlens.sources.records import latest_by

DELETED = "[deleted]"


def latest_comments(comments: DataFrame) -> DataFrame:
    """Each comment_id once, in its latest-arriving version (greatest ingested_at).

    Records equal in (comment_id, ingested_at) are exact copies, so the choice among them does not
    matter. The result is hash-partitioned by comment_id, which later per-comment steps reuse.
    """
    return latest_by(comments, ["comment_id"], ["ingested_at"])


def comment_records(comments: DataFrame) -> DataFrame:
    """Each delivered record once: exact re-deliveries collapse to one row per (comment_id, ingested_at)."""
    return latest_by(comments, ["comment_id", "ingested_at"], [])


def author_or_deleted(c: str = "comment_author", empty_too: bool = False):
    """The user name, or '[deleted]' when it is null (and, if asked, when it is empty)."""
    name = F.col(c)
    if empty_too:
        return F.when(name.isNull() | (name == ""), F.lit(DELETED)).otherwise(name)
    return F.coalesce(name, F.lit(DELETED))


def conform_comments(comments: DataFrame) -> DataFrame:
    """Post key and commenter pair of the interaction graph, one row per distinct record.

    The key and commenter columns are found by name (``resolve_comment_table_columns``), so the
    same step accepts comment tables exported with other column names.
    """
    key, author = resolve_comment_table_columns(comments.columns)
    return comment_records(comments).select(
        "comment_id", "ingested_at",
        strip_ws(F.col(key).cast("string")).alias("post_id"),
        F.coalesce(F.col(author).cast("string"), F.lit(DELETED)).alias("comment_author"),
    )


def _first_named(columns, names):
    wanted = set(names)
    return next((c for c in columns if c.lower() in wanted), None)


def _first_containing(columns, parts):
    return next((c for c in columns if any(p in c.lower() for p in parts)), None)


def resolve_post_table_columns(columns: list[str]) -> tuple[str, str | None]:
    """(id column, author column or None) of a post table whose names are not declared.

    Id: the first column named id, post_id, link_id, name, permalink or url, else the first whose
    name contains id, link, perma or url. Author: the first column named author, post_author,
    username or by, else the first containing author, user or by; None means every post's
    author is unknown. Names compare in lower case, in schema order.
    """
    key = (_first_named(columns, ("id", "post_id", "link_id", "name", "permalink", "url"))
           or _first_containing(columns, ("id", "link", "perma", "url")))
    if key is None:
        raise ValueError(f"no post id column among {columns}; add an explicit id column")
    author = (_first_named(columns, ("author", "post_author", "username", "by"))
              or _first_containing(columns, ("author", "user", "by")))
    return key, author


def resolve_comment_table_columns(columns: list[str]) -> tuple[str, str]:
    """(post key column, commenter column) of a comment table whose names are not declared.

    Post key: the first column named post_id, link_id, post, permalink or url, else the first
    containing post, link, perma or url, else the first column. Commenter: the first column named
    author, comment_author, user, username or by, else the second column (the first if only one).
    """
    key = (_first_named(columns, ("post_id", "link_id", "post", "permalink", "url"))
           or _first_containing(columns, ("post", "link", "perma", "url")) or columns[0])
    author = (_first_named(columns, ("author", "comment_author", "user", "username", "by"))
              or (columns[1] if len(columns) > 1 else columns[0]))
    return key, author


def resolve_post_key_column(columns: list[str]) -> str:
    """The column that identifies a post when none is declared.

    ``permalink``, else ``url``, else the first column whose lower-cased name contains 'link',
    'post' or 'id', else the first column.
    """
    for exact in ("permalink", "url"):
        if exact in columns:
            return exact
    for c in columns:
        lowered = c.lower()
        if any(part in lowered for part in ("link", "post", "id")):
            return c
    return columns[0]


def resolve_post_key(df: DataFrame) -> DataFrame:
    """Add a ``permalink`` column holding the resolved post-key column's value, unchanged."""
    key = resolve_post_key_column(df.columns)
    if key == "permalink":
        return df
    return df.withColumn("permalink", F.col(key).cast("string"))
