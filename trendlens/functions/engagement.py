"""Engagement labels and scores, sentiment labels and permalink normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlens.functions.text import strip_ws

PERMALINK_BASE = "https://www.reddit.com"

# Engagement thresholds: (label, score above, comments above), tested in this order.
ENGAGEMENT_LEVELS = (("TRENDING", 500, 200), ("EMERGING", 200, 80))
STABLE_SCORE = 50
SCORE_WEIGHT = 0.7
COMMENTS_WEIGHT = 0.3
SENTIMENT_THRESHOLD = 0.1


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def engagement_label(score: str | Column = "score", comments: str | Column = "num_comments") -> Column:
    """TRENDING, EMERGING, STABLE or LOW by strict thresholds; a null value fails its test."""
    s, n = _col(score), _col(comments)
    expr = None
    for label, s_min, n_min in ENGAGEMENT_LEVELS:
        cond = F.coalesce((s > s_min) | (n > n_min), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(F.coalesce(s > STABLE_SCORE, F.lit(False)), "STABLE").otherwise("LOW")


def engagement_score(score: str | Column = "score", comments: str | Column = "num_comments") -> Column:
    """0.7 * score + 0.3 * comments in double precision; null when either is null."""
    return (F.lit(SCORE_WEIGHT) * _col(score).cast("double")
            + F.lit(COMMENTS_WEIGHT) * _col(comments).cast("double"))


def sentiment_label(compound: str | Column = "avg_compound") -> Column:
    """positive above 0.1, negative below -0.1, else neutral (NaN and null are neutral)."""
    c = F.nanvl(_col(compound).cast("double"), F.lit(None).cast("double"))
    return (F.when(c > SENTIMENT_THRESHOLD, "positive")
            .when(c < -SENTIMENT_THRESHOLD, "negative")
            .otherwise("neutral"))


def normalize_permalink(c: str | Column = "permalink", base: str = PERMALINK_BASE) -> Column:
    """Strip white space; prefix the site when the value starts with '/'; null gives ''."""
    p = strip_ws(_col(c))
    return F.coalesce(F.when(p.startswith("/"), F.concat(F.lit(base), p)).otherwise(p), F.lit(""))
