"""Size-checked broadcasting and distributed row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import cut_lineage

#: Largest word list (rows) that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcasting only after counting it; otherwise leave the join to the planner.

    Meant for input word lists and other tables whose size is not derived from the large tables.
    Derived tables are left to adaptive execution, which measures them at run time.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def with_ordinal(df: DataFrame, order: Sequence[str], name: str = "ordinal") -> DataFrame:
    """Add a 1-based position after a global sort, without moving all rows into one task.

    The sort range-partitions the rows; each row gets its index within its partition, the per-
    partition counts (one row per partition, a bound set by the cluster, not the data) give each
    partition's offset, and the offsets are broadcast back. The sorted rows are checkpointed first
    so both passes see the same partitions.
    """
    tagged = cut_lineage(
        df.orderBy(*order)
          .withColumn("_part", F.spark_partition_id())
          .withColumn("_mono", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    tagged = tagged.withColumn("_idx", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(_all_rows_window()) - F.col("_n")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_idx") + 1)
            .drop("_part", "_mono", "_idx", "_offset"))


def _all_rows_window():
    from pyspark.sql import Window
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
