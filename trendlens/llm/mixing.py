"""Mixing sources to target sizes: weighted sampling with exponential keys, whole epochs first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.llm.scratch import Scratch

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MOST_EPOCHS = 3
#: Documents in a stretch of the sampling order, on average.
STRETCH = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """A text up to its word number ``count``; it must have more words than that."""
    space = r"[\x20\x09-\x0D]"
    # white space before the first word makes an empty piece of its own
    rest = F.element_at(F.split(text, f"{space}+", (count + 1 + text.rlike(f"^{space}").cast("int")).cast("int")), -1)
    return F.rtrim(F.substring(text, F.lit(1), F.length(text) - F.length(rest)), F.lit(" \t\n\v\f\r"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_EPOCHS,
                   share: float = 1.0) -> DataFrame:
    """Add to each source (``source``, ``source_size`` in words) its ``place`` and its ``target`` in words.

    All targets together are ``share`` of all sizes, split by weight; a target stops at ``most`` times
    its source, and what that leaves is shared among the others by weight. With t the words for each
    unit of weight, a source is full if most * size <= t * weight, so the full ones come first in the
    order of size / weight, and t follows from the sums behind the last full one. The table has one
    row per source and is small beside the documents.
    """
    everything = W.orderBy("ratio", "place").rowsBetween(W.unboundedPreceding, -1)
    rest = W.orderBy("ratio", "place").rowsBetween(W.currentRow, W.unboundedFollowing)
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sizes.withColumn("place", place).withColumn("weight", weight).withColumn("ratio", F.col("source_size") / F.col("weight"))
    everywhere = W.partitionBy()
    ranked = ranked.withColumn("total", share * F.sum("source_size").over(everywhere))
    # words for a unit of weight if all sources before this one are full and it is not
    level = (F.col("total") - most * F.coalesce(F.sum("source_size").over(everything), F.lit(0))) / F.sum("weight").over(rest)
    ranked = ranked.withColumn("level", level)
    open_level = F.min(F.when(most * F.col("ratio") > F.col("level"), F.struct("ratio", "place", "level"))).over(everywhere)["level"]
    target = F.least(most * F.col("source_size"), F.coalesce(open_level * F.col("weight"), most * F.col("source_size"))).cast("double")
    return ranked.withColumn("target", target).select(*sizes.columns, "place", "target")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_EPOCHS,
                share: float = 1.0, seed: int = 1) -> DataFrame:
    """Choose how many words the mix takes from each document.

    ``documents`` has ``doc_id``, ``source``, ``size`` (words) and ``quality`` (a weight above zero;
    null or other values count as 1). Returns ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` (of its source), ``epochs`` (whole times the document is taken), ``part`` (words of one
    more, last time) and ``taken`` (all words it gives).

    Every document is taken in each whole epoch that its source's target holds. The rest of the target
    goes to a weighted sample without replacement: documents sorted by -ln(u) / quality, with u drawn
    from the hash of the id, up to the target; the last one gives only its first words. A run over the
    same documents takes the same words. Rows without words give none; a null source is one of its own.

    A source is sorted in stretches of about 20,000 documents, cut at fixed places of the order, whose
    sizes are summed first: no task sorts a whole source.
    """
    scratch = Scratch(documents.sparkSession, "mix")
    u = (F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    quality = F.when(F.col("quality") > 0, F.col("quality").cast("double")).otherwise(1.0)
    rows = documents.select("doc_id", "source", F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"), (-F.log(u) / quality).alias("key"))
    rows = scratch.save(rows, "rows")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = scratch.save(source_targets(sources, weights, most, share), "sources")
    rows = rows.withColumnRenamed("source", "s").join(sources, F.expr("s <=> source")).drop("s")
    # 1 - exp(-key) rises with the key from 0 to 1 and is about even over the documents
    rows = rows.withColumn("stretch", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("n") / STRETCH)))
    sums = rows.groupBy("place", "stretch").agg(F.sum("size").alias("sum"))
    before = sums.select("place", "stretch", F.coalesce(F.sum("sum").over(
        W.partitionBy("place").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    order = W.partitionBy("place", "stretch").orderBy("key", "doc_id", "size").rowsBetween(W.unboundedPreceding, W.currentRow)
    rows = rows.join(before, ["place", "stretch"]).withColumn("start", F.col("before") + F.sum("size").over(order) - F.col("size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("epochs", epochs.cast("long"))
    left = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long") - F.col("start")
    rows = rows.withColumn("part", F.greatest(F.lit(0), F.least("size", left)).cast("long"))
    return rows.select("doc_id", "source", "size", "source_size", "target", "epochs", "part",
                       (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"))
