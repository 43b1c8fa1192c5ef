"""Downloaded comment-tree payloads: flattening, fetch outcomes and per-post extraction.

A payload is parsed once into Spark's VARIANT type, and the tree is walked one nesting level per
round: the children arrays of the current level are exploded, ``t1`` children are kept, and their
reply listings form the next level. The walk carries each comment's path of child positions, and
sorting by that path restores the pre-order. Every round is checkpointed, so deep trees do not grow
the plan, and the loop ends when a level is empty.

The few payloads that this parser refuses (broken ones, but also valid ones nested very deeply or with
a repeated key) are read by ``json_walk``, one at a time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import cut_lineage
from trendlens.sources import json_walk

DELETED = "[deleted]"
#: JSON levels that Spark's parser may nest: a reply takes four or five. Deeper trees are read by ``json_walk``.
MAX_NESTING = 500
#: Characters in one JSON string at most; Spark's own limit for a string.
MAX_STRING = 2_000_000_000
CHILDREN_OF_LISTING = "'$[1].data.children', 'array<variant>'"


def _string_field(v: str, path: str) -> F.Column:
    """The field as a string when it is a JSON string, else null."""
    field = F.expr(f"variant_get({v}, '{path}')")
    return F.when(F.schema_of_variant(field) == "STRING",
                  F.expr(f"try_variant_get({v}, '{path}', 'string')"))


def parse_json(payload: str) -> F.Column:
    """A text column as VARIANT; null where the text is not exactly one JSON value, or nested too deeply.

    The value is parsed as the first of two in an array, so that anything after it shows.
    """
    limits = f"map('maxNestingDepth', '{MAX_NESTING}', 'maxStringLen', '{MAX_STRING}')"
    pair = f"from_json(concat('[', {payload}, ',0]'), 'variant', {limits})"
    return F.expr(f"if(size(try_variant_get({pair}, '$', 'array<variant>')) = 2, variant_get({pair}, '$[0]'), null)")


READ = "valid boolean, listing boolean, object boolean, comments array<struct<comment_id:string,author:string,body:string,depth:int>>"


def _read_refused(payloads: pd.Series) -> pd.DataFrame:
    rows = []
    for payload in payloads:
        try:
            value = None if payload is None else json_walk.parse_json(payload)
            valid = payload is not None
        except ValueError:
            value, valid = None, False
        listing = isinstance(value, list) and len(value) >= 2
        second = value[1] if listing else None
        rows.append((valid, listing, isinstance(second, dict),
                     [dict(zip(("comment_id", "author", "body", "depth"), c)) for c in json_walk.walk_comments(second)]))
    return pd.DataFrame(rows, columns=["valid", "listing", "object", "comments"])


def parse_payloads(threads: DataFrame) -> DataFrame:
    """Add the parsed payload and its shape.

    ``doc`` is the payload as VARIANT; where Spark's parser refuses it, ``doc`` is null and ``read`` holds the
    comments found another way. ``valid_json``, ``listing_shape`` (an array of two or more) and
    ``second_is_object`` hold for both.
    """
    parsed = threads.withColumn("doc", parse_json("payload"))
    # parsed payloads go to Python as nulls
    parsed = parsed.withColumn("read", F.pandas_udf(_read_refused, READ)(F.when(F.col("doc").isNull(), F.col("payload"))))
    as_array = F.expr("try_variant_get(doc, '$', 'array<variant>')")
    return parsed.withColumns({
        "valid_json": F.col("doc").isNotNull() | F.col("read.valid"),
        "listing_shape": F.coalesce(F.size(as_array) >= 2, F.lit(False)) | F.col("read.listing"),
        "second_is_object": F.expr("try_variant_get(doc, '$[1]', 'map<string, variant>')").isNotNull() | F.col("read.object"),
    })


def flatten_parsed(parsed: DataFrame, keys=("fetch_id", "post_id")) -> DataFrame:
    """One row per comment of each parsed payload, in pre-order: keys, seq, comment_id, author, body, depth."""
    keys = list(keys)
    level = parsed.select(*keys, F.expr(f"try_variant_get(doc, {CHILDREN_OF_LISTING})").alias("children"),
                          F.array().cast("array<int>").alias("path"), F.lit(0).alias("depth"))
    level = level.where(F.col("children").isNotNull())
    found = []
    while True:
        exploded = level.select(*keys, "path", "depth", F.posexplode("children").alias("pos", "child"))
        comments = exploded.where(F.expr("try_variant_get(child, '$.kind', 'string')") == "t1").select(
            *keys, "depth",
            F.concat("path", F.array(F.col("pos").cast("int"))).alias("path"),
            F.expr("try_variant_get(child, '$.data.id', 'string')").alias("comment_id"),
            _string_field("child", "$.data.author").alias("author"),
            _string_field("child", "$.data.body").alias("body"),
            F.expr("try_variant_get(child, '$.data.replies.data.children', 'array<variant>')").alias("children"))
        comments = cut_lineage(comments)
        found.append(comments.drop("children"))
        level = comments.where(F.size("children") > 0).select(
            *keys, "children", "path", (F.col("depth") + 1).alias("depth"))
        if level.isEmpty():
            break
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    name = F.col("author")
    text = F.col("body")
    ordered = Window.partitionBy(*keys).orderBy("path")
    refused = parsed.where("doc is null and payload is not null").select(*keys, F.posexplode("read.comments").alias("pos", "c"))
    rows = rows.withColumn("seq", F.row_number().over(ordered)).select(*keys, "seq", "comment_id", "author", "body", "depth").unionByName(
        refused.select(*keys, (F.col("pos") + 1).alias("seq"), "c.*"))
    return rows.select(
        *keys,
        F.col("seq").cast("long").alias("seq"),
        "comment_id",
        F.when(name.isNull() | (name == ""), F.lit(DELETED)).otherwise(name).alias("author"),
        F.coalesce(F.nullif(text, F.lit("")), F.lit("")).alias("body"),
        F.col("depth").cast("int").alias("depth"))


def flatten_comments(threads: DataFrame) -> DataFrame:
    """Every comment of every payload (any status), one row each, in pre-order per fetch."""
    parsed = parse_payloads(threads.select("fetch_id", "post_id", "payload"))
    return flatten_parsed(parsed).select("fetch_id", "post_id", "seq", "comment_id", "author", "body", "depth")


def thread_fetch_outcomes(threads: DataFrame) -> DataFrame:
    """Fetches, posts and comments per outcome: http_error, unparseable, bad_shape, empty or ok."""
    parsed = cut_lineage(parse_payloads(threads.select("fetch_id", "post_id", "http_status", "payload")))
    per_fetch = (flatten_parsed(parsed.where(F.col("http_status") == 200), keys=["fetch_id"])
                 .groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n")))
    outcome = (F.when(F.col("http_status") != 200, "http_error")
               .when(~F.col("valid_json"), "unparseable")
               .when(~(F.col("listing_shape") & F.col("second_is_object")), "bad_shape")
               .when(F.coalesce(F.col("n"), F.lit(0)) == 0, "empty")
               .otherwise("ok"))
    tagged = parsed.join(per_fetch, "fetch_id", "left").select(
        "fetch_id", "post_id", outcome.alias("outcome"), F.coalesce("n", F.lit(0)).alias("n"))
    return tagged.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("post_id").alias("posts"),
        F.sum(F.when(F.col("outcome") == "ok", F.col("n")).otherwise(0)).cast("long").alias("comments"))


def latest_successful_fetch(threads: DataFrame) -> DataFrame:
    """Per post_id, its 200 fetch with the greatest fetched_at (ties: greatest fetch_id).

    The choice is made on the small columns first; the payloads of the chosen fetches are then
    picked by a semi-join, so no payload travels through the aggregation.
    """
    ok = threads.where(F.col("http_status") == 200)
    chosen = ok.groupBy("post_id").agg(
        F.max(F.struct("fetched_at", "fetch_id")).getField("fetch_id").alias("fetch_id"))
    return ok.join(chosen, ["post_id", "fetch_id"], "left_semi")


def extract_thread_comments(threads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flat comments of each post's latest successful fetch, and a quarantine of unusable payloads.

    Returns ``(comments, quarantine)``; quarantine rows are (fetch_id, post_id, reason) with reason
    'invalid_json' or 'not_a_listing_pair'.
    """
    chosen = cut_lineage(parse_payloads(
        latest_successful_fetch(threads.select("fetch_id", "post_id", "http_status", "fetched_at", "payload"))
        .select("fetch_id", "post_id", "payload")))
    comments = flatten_parsed(chosen).select("post_id", "fetch_id", "seq", "comment_id", "author",
                                             "body", "depth")
    reason = (F.when(~F.col("valid_json"), "invalid_json")
              .when(~F.col("listing_shape"), "not_a_listing_pair"))
    quarantine = chosen.select("fetch_id", "post_id", reason.alias("reason")).where(
        F.col("reason").isNotNull())
    return comments, quarantine
