"""Picking one record per key from tables that hold several versions of it.

Listing snapshots repeat a post many times and the comment archive re-delivers and re-edits
comments, so most jobs start by choosing the newest record per key. This is written as a grouped
``max`` over a struct whose leading fields are the ordering columns: the aggregation is partial
(each map task keeps only its newest record per key before the shuffle), so a key that holds a
large share of all rows costs no more shuffle than any other key, unlike a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` columns (compared left to right).

    Output columns keep the order of ``df``. Rows tied on every ordering column are resolved by
    the remaining columns, so the choice is deterministic.
    """
    keys, order = list(keys), list(order)
    values = [c for c in df.columns if c not in keys]
    packed = order + [c for c in values if c not in order]
    newest = df.groupBy(*keys).agg(F.max(F.struct(*packed)).alias("_newest"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_newest.{c}").alias(c)
                           for c in df.columns])
