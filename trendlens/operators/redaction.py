"""Taking names and texts that have since been deleted out of every archived copy.

When a user deletes a post, a comment or their account, later records show a placeholder, but older records
and downloaded comment trees still hold the name or the text.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import cut_lineage
from trendlens.sources.threads import flatten_parsed, parse_payloads

DELETED = "[deleted]"
NO_NAME, NO_TEXT = ("", DELETED), ("", DELETED, "[removed]")
#: What a comment tree calls posts and comments, and where each keeps its text.
KINDS, TEXT_FIELDS = {"post": "t3", "comment": "t1"}, {"t3": "selftext", "t1": "body"}
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+(?:"|\\?\Z)|[{}\[\],:]|[^\s"{}\[\],:]+', re.DOTALL)


def _sightings(kind: str, rows: DataFrame, key: str, at: str, author: str, text: str) -> DataFrame:
    name, words = F.coalesce(F.col(author), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    return rows.where(F.col(key) != "").select(
        F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(at).alias("at"),
        name.isin(*NO_NAME).alias("no_author"), (~name.isin(*NO_NAME)).alias("author"),
        words.isin(*NO_TEXT[1:]).alias("no_text"), (~words.isin(*NO_TEXT)).alias("text"))


def hidden_content(posts: DataFrame, comments: DataFrame, downloads: DataFrame) -> DataFrame:
    """Posts and comments whose newest record hides a name or text that some record shows.

    One row per item: kind ('post' or 'comment'), id, author_hidden, text_hidden, and ``exposures``, the number
    of distinct times at which a record shows what is hidden now. Records delivered twice change nothing.
    """
    tree = flatten_parsed(parse_payloads(downloads), keys=["fetch_id", "post_id", "fetched_at"])
    seen = (_sightings("post", posts, "post_id", "snapshot_ts", "author", "text")
            .unionByName(_sightings("comment", comments, "comment_id", "ingested_at", "comment_author", "body"))
            .unionByName(_sightings("comment", tree, "comment_id", "fetched_at", "author", "body")))
    flags = ["no_author", "no_text", "author", "text"]
    times = seen.groupBy("kind", "id", "at").agg(*[F.bool_or(flag).alias(flag) for flag in flags])
    items = times.groupBy("kind", "id").agg(
        F.max(F.struct("at", "no_author", "no_text")).alias("last"), F.count_if("author").alias("authors"),
        F.count_if("text").alias("texts"), F.count_if(F.col("author") | F.col("text")).alias("either"))
    items = items.select("kind", "id", (F.col("last.no_author") & (F.col("authors") > 0)).alias("author_hidden"),
                         (F.col("last.no_text") & (F.col("texts") > 0)).alias("text_hidden"), "authors", "texts", "either")
    exposures = F.when(~F.col("text_hidden"), F.col("authors")).when(~F.col("author_hidden"), F.col("texts")).otherwise(F.col("either"))
    return items.where("author_hidden or text_hidden").select("kind", "id", "author_hidden", "text_hidden", exposures.alias("exposures"))


def redact_payload(payload: str, hidden: list) -> str:
    """A comment tree without the names and texts of ``hidden`` items (kind, id, author_hidden, text_hidden).

    Only these values change; all other characters stay. The text is read token by token, so trees of any depth,
    repeated keys and downloads that broke off are redacted, too.
    """
    wanted = {(KINDS[kind], key): (author, text) for kind, key, author, text in hidden}
    cuts, opened = [], []

    def value(span: tuple[int, int]) -> str:
        raw = payload[slice(*span)]
        if raw[0] != '"':
            return raw
        try:
            return json.loads(raw, strict=False)
        except ValueError:  # broken off
            return raw[1:]

    def close(fields: dict) -> None:
        kinds = [value(v) for v in fields.get("kind", ()) if isinstance(v, tuple)]
        for data in fields.get("data", ()) if kinds else ():
            if isinstance(data, dict):
                for key in [(kind, value(v)) for kind in kinds for v in data.get("id", ()) if isinstance(v, tuple)]:
                    author, text = wanted.get(key, (False, False))
                    for hide, field, none in ((author, "author", NO_NAME), (text, TEXT_FIELDS.get(key[0]), NO_TEXT)):
                        cuts.extend(v for v in data.get(field, ()) if hide and isinstance(v, tuple)
                                    and payload[v[0]] == '"' and value(v) not in none)

    for token in _TOKEN.finditer(payload):
        first, span = token[0][0], token.span()
        box = opened[-1] if opened else None  # fields by name (None in an array), and the name now read
        if first in "}]":
            if opened:
                close(opened.pop()[0] or {})
        elif first == ",":
            if box:
                box[1] = None
        elif first != ":":
            fields = {} if first == "{" else None
            if box and box[0] is not None:
                if box[1] is None:
                    box[1] = value(span)
                    continue
                box[0].setdefault(box[1], []).append(span if first not in "{[" else fields)
            if first in "{[":
                opened.append([fields, None])
    while opened:
        close(opened.pop()[0] or {})
    parts, at = [], 0
    for start, end in sorted(set(cuts)):
        parts += [payload[at:start], f'"{DELETED}"']
        at = end
    return "".join([*parts, payload[at:]])


def redact_rows(rows: DataFrame, hidden: DataFrame, kind: str, key: str, author: str, text: str) -> DataFrame:
    """Post or comment records with '[deleted]' in place of hidden names and texts; all else stays."""
    found = hidden.where(F.col("kind") == kind).select(F.col("id").alias("_id"), "author_hidden", "text_hidden")
    joined = rows.join(found, F.col(key) == F.col("_id"), "left")
    return joined.select(*[
        F.when(F.col(flag) & ~F.col(c).isin(*none), F.lit(DELETED)).otherwise(F.col(c)).alias(c) if flag else F.col(c)
        for c in rows.columns for flag, none in [{author: ("author_hidden", NO_NAME), text: ("text_hidden", NO_TEXT)}.get(c, (None, ()))]])


def redact_downloads(downloads: DataFrame, hidden: DataFrame) -> DataFrame:
    """Downloaded comment trees without hidden names and texts; only trees that hold such items are rewritten."""
    keyed = downloads.withColumn("_tree", F.sha2("payload", 256))
    ids = keyed.select("_tree", F.explode(F.array_distinct(F.expr(r"""regexp_extract_all(payload, r'"id"\s*:\s*"?([^",}\s]+)', 1)"""))).alias("id"))
    held = ids.distinct().join(hidden, "id").groupBy("_tree").agg(
        F.collect_list(F.struct("kind", "id", "author_hidden", "text_hidden")).alias("_hidden"))
    # a plain function gets few rows at a time, which suits trees of many megabytes; it needs no others
    rewrite = F.udf(lambda payload, items: items and redact_payload(payload, items), "string", useArrow=False)
    changed = rewrite(F.when(F.col("_hidden").isNotNull(), F.col("payload")), "_hidden")
    return keyed.join(held, "_tree", "left").withColumn("payload", F.coalesce(changed, "payload")).select(*downloads.columns)


def write_redacted(posts: DataFrame, comments: DataFrame, threads: DataFrame, recrawls: DataFrame, out_dir: str) -> DataFrame:
    """Write all four tables anew under ``out_dir`` without hidden content; return what was hidden."""
    columns = ["fetch_id", "post_id", "fetched_at", "payload"]
    hidden = cut_lineage(hidden_content(posts, comments, threads.select(*columns).unionByName(recrawls.select(*columns))))
    for name, table in {
        "posts": redact_rows(posts, hidden, "post", "post_id", "author", "text"),
        "comments": redact_rows(comments, hidden, "comment", "comment_id", "comment_author", "body"),
        "threads": redact_downloads(threads, hidden),
        "recrawls": redact_downloads(recrawls, hidden),
    }.items():
        table.write.parquet(f"{out_dir}/{name}.parquet")
    return hidden
