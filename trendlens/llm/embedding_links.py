"""Near-copies of embedding vectors: int8 tile products with error bounds, full precision in between."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.components import connected_components
from trendlens.llm.scratch import Scratch

#: Vectors in a block, on average; a tile compares two blocks.
BLOCK = 1024
#: Room for rounding in the products of two unit vectors; far above what double precision leaves.
ROUNDING = 1e-6


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors (rows), their scales, and the length of what the codes leave out."""
    scale = np.abs(unit).max(axis=1, initial=0) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` (double precision, not zero) have a cosine of at least ``least``.

    With x = s p + e and y = t q + f (codes p, q; rests e, f), x.y differs from st p.q by at most
    |e| |t q| + |f|, so only pairs whose bound reaches ``least`` are computed in double precision.
    """
    length_x, length_y = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    (p, s, e), (q, t, f) = quantise(x / length_x[:, None]), quantise(y / length_y[:, None])
    # sums of products of int8 are exact in single precision up to 2^24, in double far beyond
    exact = np.float32 if x.shape[1] * 127 * 127 < 1 << 24 else np.float64
    product = (p.astype(exact) @ q.astype(exact).T) * s[:, None] * t[None, :]
    found = product + e[:, None] * (1 + f)[None, :] + f[None, :] >= least - ROUNDING
    rows, columns = np.nonzero(found)
    for k in range(0, len(rows), 1 << 16):
        i, j = rows[k: k + (1 << 16)], columns[k: k + (1 << 16)]
        found[i, j] = np.einsum("ij,ij->i", x[i], y[j]) / (length_x[i] * length_y[j]) >= least
    return found


def _forest(found: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link for each row and column of ``found`` that joins all that its links join."""
    rows, columns = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
    found, far = found[np.ix_(rows, columns)], np.iinfo(np.int64).max
    label = left[rows]
    while True:
        across = np.where(found, label[:, None], far).min(axis=0, initial=far)
        new = np.where(found, across[None, :], far).min(axis=1, initial=far)
        if (new == label).all():
            return np.concatenate([left[rows], right[columns]]), np.concatenate([label, across])
        label = new


def _compare(least: float):
    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().flatten().to_numpy(zero_copy_only=False).reshape(len(column.flatten()), -1).astype(np.float64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {n: batch.column(n).slice(k, 1) for n in batch.schema.names}
                one, ids, times = row["one"][0].as_py(), row["ids"].flatten().to_numpy(), row["times"].flatten().to_numpy()
                x = matrix(row["vectors"])
                other, other_times, y = (ids, times, x) if one else (
                    row["other_ids"].flatten().to_numpy(), row["other_times"].flatten().to_numpy(), matrix(row["other_vectors"]))
                found = linked(x, y, least)
                if one:
                    np.fill_diagonal(found, False)
                if found.any():
                    a, b = _forest(found, ids, other)
                    links = found @ other_times if one else np.concatenate([found @ other_times, found.T @ times])
                    who = ids if one else np.concatenate([ids, other])
                    hit = links > 0
                    none = pa.nulls(len(a), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none], ["a", "b", "links"])
                    yield pa.RecordBatch.from_arrays([pa.array(who[hit]), pa.nulls(int(hit.sum()), pa.int64()), pa.array(links[hit])], ["a", "b", "links"])
    return compare


def embedding_links(vectors: DataFrame, least: float = 0.98, block: int = BLOCK) -> DataFrame:
    """Link vectors of the same label whose cosine similarity is ``least`` or more, and group them.

    ``vectors`` has ``vec_id`` (long, unique), ``embedding`` (array of numbers) and ``label``.
    Returns one row per vector: ``vec_id``, ``n_links`` (vectors linked with it directly),
    ``component_id`` (smallest id that a chain of links reaches, itself included) and ``kept`` (it is
    that vector). The cosine is computed in double precision for every pair near the limit or above.

    - Vectors that are null, empty, zero, or hold null, NaN or infinite numbers, and those with a null
      label or id, are linked with nothing. Vectors of different lengths are never linked.
    - Equal vectors of a label are compared once and counted as often as they occur.

    Each label is cut into blocks of about ``block`` distinct vectors, and every two blocks of a label
    make one tile, so a label with most of the rows spreads over many tasks. A tile returns counts and
    at most one link for each of its vectors, however many pairs it finds.
    """
    scratch = Scratch(vectors.sparkSession, "embedding-links")
    value = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(value, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", value.alias("vector"), usable.alias("usable"))
    # -0.0 and 0.0 are the same number: adding 0.0 leaves only the latter, so that equal vectors group
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    same = ["label", "vector"]
    distinct = scratch.save(rows.where("usable").groupBy(same).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("times")), "distinct")
    dims = F.size("vector").alias("dims")
    blocks = distinct.groupBy("label", dims).agg(F.ceil(F.count("*") / block).alias("blocks"))
    tiles = distinct.withColumn("dims", F.size("vector")).join(blocks, ["label", "dims"]).groupBy(
        "label", "dims", "blocks", F.pmod(F.xxhash64("id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("id", "times", "vector")).alias("x")).select(
        "label", "dims", "block", F.col("x.id").alias("ids"), F.col("x.times").alias("times"), F.col("x.vector").alias("vectors"))
    tiles = scratch.save(tiles, "blocks")
    # blocks meet by number first; the vectors follow, one tile to a row
    name = tiles.select("label", "dims", "block")
    pairs = name.join(name.withColumnRenamed("block", "other"), ["label", "dims"]).where("block <= other")
    theirs = tiles.select("label", "dims", F.col("block").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("ids", "times", "vectors")))
    pairs = pairs.join(tiles, ["label", "dims", "block"]).join(theirs, ["label", "dims", "other"])
    parts = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = scratch.save(pairs.select(F.expr("block = other").alias("one"), "ids", "times", "vectors", "other_ids", "other_times", "other_vectors")
                         .repartition(parts).mapInArrow(_compare(least), "a long, b long, links long"), "found")
    groups = connected_components(found.where("b is not null").select("a", "b"), scratch)
    counts = found.where("links is not null").groupBy("a").agg(F.sum("links").alias("links"))
    labels = distinct.join(counts.withColumnRenamed("a", "id"), "id", "left").join(
        groups.withColumnRenamed("node", "id"), "id", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.where("usable").join(labels, same).select("vec_id", "n_links", "component_id").union(
        rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
