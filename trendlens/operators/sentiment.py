"""Lexicon-based comment sentiment as a Spark job.

The rules follow the VADER scheme of Hutto and Gilbert (2014) for the parts listed below; its emoji,
idiom and special-phrase handling is not included, and the word lists are input tables
(``lexicon(token, valence)`` and ``modifiers(token, kind, weight)``), so scores equal VADER's only
as far as the tables and these rules agree.

1. Tokens: split the body on white space, strip ASCII punctuation from both ends, drop empties.
2. A token found in the lexicon (lower-cased) starts with its valence v.
3. An all-capitals token in a body that also has lower-case letters gains 0.733 in magnitude.
4. Each booster or dampener 1, 2 or 3 tokens earlier changes the magnitude by its weight times
   1, 0.95 or 0.9.
5. Each negator among the three previous tokens multiplies v by its weight.
6. Before the first 'but' token v is halved; after it, v is multiplied by 1.5.
7. s = sum of v. Emphasis e is 0.292 per '!' (at most four) plus 0.18 per '?' when there are two or
   three, or 0.96 when there are more; it increases the magnitude of a non-zero s, and
   compound = s / sqrt(s^2 + 15), rounded to four places.
8. Positive mass sums v + 1 over positive tokens, negative mass |v| + 1 over negative ones, the
   larger of the two gains e, and neutral mass counts the other tokens. neg, neu and pos are the
   shares of the total mass, rounded to three places. A null or blank body scores (0, 1, 0, 0).

Execution: tokens are exploded in place and looked up with broadcast hash joins against the word
lists, then summed per comment by a partial aggregation. When the input is already partitioned by
the comment key (as after choosing the latest version of each comment) the whole job is one stage
with no shuffle of tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import EDGE_PUNCTUATION, WHITESPACE, strip_ws
from trendlens.operators.sizing import broadcast_if_small

CAPS_BOOST = 0.733
DISTANCE_SCALE = (1.0, 0.95, 0.9)
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_WEIGHT, EXCLAMATION_CAP = 0.292, 4
QUESTION_WEIGHT, QUESTION_MAX_WEIGHT = 0.18, 0.96
NORMALIZER = 15.0
SCORE_COLUMNS = ["neg", "neu", "pos", "compound"]


def _count_char(c, ch: str):
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def score_text(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
               key: Sequence[str], carry: Sequence[str] = (), text: str = "body") -> DataFrame:
    """Score ``text`` of every row; one output row per ``key`` with ``carry`` columns and the scores.

    ``key`` must identify rows of ``df``. Each ``carry`` column must be constant per key.
    """
    key, carry = list(key), list(carry)
    body = F.col(text)
    tokens = F.filter(
        F.transform(F.split(F.coalesce(body, F.lit("")), WHITESPACE),
                    lambda t: F.regexp_replace(t, EDGE_PUNCTUATION, "")),
        lambda t: t != "")
    questions = _count_char(body, "?")
    emphasis = (F.least(_count_char(body, "!"), F.lit(EXCLAMATION_CAP)) * EXCLAMATION_WEIGHT
                + F.when(questions.between(2, 3), questions * QUESTION_WEIGHT)
                   .when(questions > 3, F.lit(QUESTION_MAX_WEIGHT)).otherwise(F.lit(0.0)))
    prepared = df.select(
        *key, *carry,
        (body.isNull() | (strip_ws(body) == "")).alias("_blank"),
        F.coalesce(body.rlike(r"\p{Ll}"), F.lit(False)).alias("_has_lower"),
        F.coalesce(emphasis, F.lit(0.0)).alias("_emphasis"),
        tokens.alias("_raw"),
    ).withColumn("_lc", F.transform("_raw", F.lower))
    prepared = prepared.withColumns({
        "_ntok": F.size("_lc"),
        "_but": F.array_position("_lc", "but"),
    })
    exploded = prepared.select(
        *key, *carry, "_blank", "_has_lower", "_emphasis", "_ntok", "_but", "_raw", "_lc",
        F.posexplode_outer("_lc").alias("_pos", "_tok"))
    exploded = exploded.select(
        *key, *carry, "_blank", "_has_lower", "_emphasis", "_ntok", "_but", "_pos", "_tok",
        F.get("_raw", F.col("_pos")).alias("_word"),
        *[F.get("_lc", F.col("_pos") - d).alias(f"_p{d}") for d in (1, 2, 3)])

    lex = broadcast_if_small(lexicon.select(F.col("token").alias("_tok"), F.col("valence").alias("_v0")))
    scored = exploded.join(lex, "_tok", "left")
    mods = broadcast_if_small(modifiers.select("token", "kind", "weight"))
    for d in (1, 2, 3):
        m = mods.select(F.col("token").alias(f"_p{d}"), F.col("kind").alias(f"_k{d}"),
                        F.col("weight").alias(f"_w{d}"))
        scored = scored.join(m, f"_p{d}", "left")

    v0 = F.col("_v0")
    sign = F.when(v0 < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    caps = (F.col("_has_lower") & (F.col("_word") == F.upper("_word"))
            & (F.col("_word") != F.lower("_word")))
    magnitude = F.abs(v0) + F.when(caps, F.lit(CAPS_BOOST)).otherwise(F.lit(0.0))
    negation = F.lit(1.0)
    for d, scale in zip((1, 2, 3), DISTANCE_SCALE):
        kind, weight = F.col(f"_k{d}"), F.col(f"_w{d}")
        magnitude = magnitude + F.when(kind.isin("booster", "dampener"), weight * scale).otherwise(0.0)
        negation = negation * F.when(kind == "negator", weight).otherwise(F.lit(1.0))
    position = F.col("_pos") + 1
    but = (F.when((F.col("_but") > 0) & (position < F.col("_but")), F.lit(BUT_BEFORE))
            .when((F.col("_but") > 0) & (position > F.col("_but")), F.lit(BUT_AFTER))
            .otherwise(F.lit(1.0)))
    valence = sign * magnitude * negation * but
    scored = scored.withColumn("_v", F.when(v0.isNotNull(), valence))

    v = F.col("_v")
    # Carried columns are constant per key, so grouping on them changes nothing but keeps the
    # aggregation buffer primitive (hash aggregation); partitioning by the key still satisfies it.
    sums = scored.groupBy(*key, *carry).agg(
        F.max("_blank").alias("_blank"),
        F.max("_emphasis").alias("_e"),
        F.max("_ntok").alias("_ntok"),
        F.round(F.coalesce(F.sum(v), F.lit(0.0)), 9).alias("_s"),
        F.coalesce(F.sum(F.when(v > 0, v + 1.0)), F.lit(0.0)).alias("_pm"),
        F.coalesce(F.sum(F.when(v < 0, -v + 1.0)), F.lit(0.0)).alias("_nm"),
        F.count(F.when(v != 0, True)).alias("_hits"),
    )
    s, e, pm, nm = F.col("_s"), F.col("_e"), F.col("_pm"), F.col("_nm")
    s_emph = F.when(s > 0, s + e).when(s < 0, s - e).otherwise(s)
    compound = F.round(s_emph / F.sqrt(s_emph * s_emph + F.lit(NORMALIZER)), 4)
    # Sums of word-list values (a few decimals each) are compared after rounding, so an exact tie or
    # an exact zero stays one whatever order the values were added in.
    pm_r, nm_r = F.round(pm, 9), F.round(nm, 9)
    pos_mass = F.when(pm_r > nm_r, pm + e).otherwise(pm)
    neg_mass = F.when(nm_r > pm_r, nm + e).otherwise(nm)
    neu_mass = (F.col("_ntok") - F.col("_hits")).cast("double")
    total = pos_mass + neg_mass + neu_mass

    def share(mass):
        return F.when(total > 0, F.round(mass / total, 3)).otherwise(F.lit(0.0))

    blank = F.col("_blank")
    return sums.select(
        *key, *carry,
        F.when(blank, 0.0).otherwise(share(neg_mass)).alias("neg"),
        F.when(blank, 1.0).otherwise(share(neu_mass)).alias("neu"),
        F.when(blank, 0.0).otherwise(share(pos_mass)).alias("pos"),
        F.when(blank, 0.0).otherwise(compound).alias("compound"),
    )


def score_comments(records: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Scores of every distinct comment record, keyed by (comment_id, ingested_at)."""
    from trendlens.sources.comments import comment_records
    distinct = comment_records(records.select("comment_id", "ingested_at", "post_id", "body"))
    return score_text(distinct, lexicon, modifiers, key=["comment_id", "ingested_at"],
                      carry=["post_id"])
