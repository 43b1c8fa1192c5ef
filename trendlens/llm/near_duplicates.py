"""Near-copies of documents: b-bit MinHash candidates, confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.components import connected_components
from trendlens.llm.scratch import Scratch
from trendlens.llm.words import mix, slices, window_hashes, word_hashes

#: Words in a shingle.
WIDTH = 5
#: Bands of minima; two documents that agree on all minima of a band are candidates. A pair at the
#: least similarity of 0.75 is missed by all bands with probability (1 - 0.75^4)^32 = 5e-6.
BANDS, ROWS = 32, 4
#: Low bits kept of each minimum for the estimate.
BITS = 2
#: Minima of the longer signature, which only documents in a shared bucket get.
FINE = 2048
#: Candidates estimated this far below the least similarity are dropped, by the short and by the long
#: signature: each over five standard deviations.
MARGIN, FINE_MARGIN = 0.25, 0.06


def shingle_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a text column, repeats included, and the n + 1 offsets of its rows.

    A text with fewer words than a shingle gives its whole word sequence as one; one without words, none.
    """
    words, at = word_hashes(column, lower=True)
    counts = np.diff(at)
    number = np.where(counts >= WIDTH, counts - WIDTH + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(number)])
    # a short text is read with nothing (0) in the place of the missing words
    runs = window_hashes(np.concatenate([words, np.zeros(WIDTH, np.uint64)]), WIDTH)
    starts = np.repeat(at[:-1] - offsets[:-1], number) + np.arange(offsets[-1])
    hashes = runs[starts]
    for row in np.flatnonzero((counts > 0) & (counts < WIDTH)):
        alone = np.zeros(WIDTH, np.uint64)
        alone[: counts[row]] = words[at[row]: at[row + 1]]
        hashes[offsets[row]] = window_hashes(alone, WIDTH)[0]
    return hashes, offsets


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes


def minima(hashes: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """The least value of each of ``count`` hash functions over each text: one row per function."""
    rng, full = np.random.default_rng(count), np.flatnonzero(np.diff(offsets))
    factors = rng.integers(0, 1 << 31, count, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, count, np.uint32)
    out = np.zeros((count, len(offsets) - 1), np.uint32)
    if len(full):
        short, value = (hashes >> np.uint64(32)).astype(np.uint32), np.empty(len(hashes), np.uint32)
        for k in range(count):
            np.multiply(short, factors[k], out=value)
            np.add(value, shifts[k], out=value)
            np.bitwise_xor(value, value >> np.uint32(16), out=value)
            np.multiply(value, np.uint32(0x85EBCA6B), out=value)
            out[k, full] = np.minimum.reduceat(value, offsets[full])
    return out


def pack_low_bits(least: np.ndarray) -> pa.Array:
    """``BITS`` bits of every minimum of a text, packed into an array of longs."""
    low = ((least * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.uint64)
    packed = np.zeros((least.shape[1], len(least) * BITS // 64), np.uint64)
    for k in range(len(least)):
        packed[:, k * BITS // 64] |= low[k] << np.uint64(k * BITS % 64)
    return _longs(packed)


def _longs(rows: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(rows).reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), flat)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            hashes, offsets = shingle_hashes(part.column(1))
            n = len(part)
            size, total, folded = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            for row in np.flatnonzero(np.diff(offsets)):
                own = _distinct(hashes[offsets[row]: offsets[row + 1]])
                size[row], total[row], folded[row] = len(own), own.sum(), np.bitwise_xor.reduce(mix(own))
            least = minima(hashes, offsets, BANDS * ROWS)
            by_band = least.reshape(BANDS, ROWS, n).astype(np.uint64)
            bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], n, 1)
            for k in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + by_band[:, k])
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(size), pa.array(total.view(np.int64)), pa.array(folded.view(np.int64)),
                _longs(bands.T), pack_low_bits(least)], ["id", "n_shingles", "total", "folded", "bands", "bits"])


def _fine_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield pa.RecordBatch.from_arrays([part.column(0), pack_low_bits(minima(*shingle_hashes(part.column(1)), FINE))], ["id", "fine"])


def estimated_similarity(bits: Column, other: Column, count: int) -> Column:
    """Jaccard similarity from two packed signatures, corrected for minima that agree by chance."""
    def differing(x: Column, y: Column) -> Column:
        x = x.bitwiseXOR(y)
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    total = sum((differing(bits[k], other[k]) for k in range(count * BITS // 64)), F.lit(0))
    chance = 0.5 ** BITS
    return (1 - total / count - chance) / (1 - chance)


def _confirm(least: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                left, at = shingle_hashes(part.column(2))
                keep = np.zeros(len(part), bool)
                done = 0
                for piece in slices(part, "text_b"):
                    right, other = shingle_hashes(piece.column(3))
                    for row in range(len(piece)):
                        x = _distinct(left[at[done]: at[done + 1]])
                        y = _distinct(right[other[row]: other[row + 1]])
                        both = len(x) + len(y) - len(_distinct(np.concatenate([x, y])))
                        keep[done] = both and 100 * both >= least * (len(x) + len(y) - both)
                        done += 1
                yield part.select(["a", "b"]).filter(pa.array(keep))
    return confirm


def near_duplicates(documents: DataFrame, least_percent: int = 75, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (smallest id that a chain of links reaches, itself included) and ``kept`` (it is that document).

    - Words are lower-cased (A-Z) and split at white space. Fewer than five words make one shingle;
      null, empty or blank texts have none and are linked with nothing.
    - Rows that repeat an id with the same text stay as they are, in one group. A row with a null id
      is linked with nothing, has a null component and is kept. Other columns are ignored.

    Documents with equal sets are settled first, by their set's hash. Of the rest, each is compared
    with the best leader of its buckets; then only pairs of a shared bucket that are still in
    different groups. A large group of copies so costs about one comparison for each member.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = scratch.save(texts.mapInArrow(
        _signatures, "id long, n_shingles long, total long, folded long, bands array<long>, bits array<long>"), "signed")
    usable = signed.where("id is not null and n_shingles > 0")
    same = ["n_shingles", "total", "folded"]
    chosen = scratch.save(usable.groupBy(same).agg(F.min("id").alias("first")), "chosen")
    first = usable.join(chosen.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    first = scratch.save(first, "first")

    entries = first.select("id", F.explode("bands").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = scratch.save(entries.join(sizes, "bucket"), "shared")
    # the text that others were copied from shares most buckets with most of them
    fame = shared.groupBy("id").agg(F.sum("n").alias("fame"))
    leaders = shared.join(fame, "id").groupBy("bucket").agg(F.max_by("id", F.struct("fame", -F.col("id"))).alias("leader"))
    # most documents are compared with none; at any size, only the texts of the others are kept at hand
    needed = scratch.save(texts.join(fame.select("id").hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "texts")
    signs = first.select("id", "n_shingles", "bits")

    def with_signs(df: DataFrame, column: str, suffix: str) -> DataFrame:
        return df.join(signs.select(F.col("id").alias(column), F.col("n_shingles").alias(f"n_{suffix}"),
                                    F.col("bits").alias(f"bits_{suffix}")), column)

    estimate = estimated_similarity(F.col("bits_a"), F.col("bits_b"), BANDS * ROWS)
    likely = ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * least_percent) & (estimate >= least_percent / 100 - MARGIN))
    led = shared.join(leaders, "bucket").where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    led = with_signs(with_signs(led, "a", "a"), "b", "b").where(likely)
    led = scratch.save(led.groupBy("a").agg(F.max_by("b", F.struct(estimate, -F.col("b"))).alias("b")), "led")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        rows = pairs.join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        rows = rows.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        return scratch.save(rows.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(least_percent), "a long, b long"), name)

    links = confirmed(led, "led-links")
    groups = scratch.save(connected_components(links, scratch, "led-groups"), "groups")
    members = shared.select("bucket", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    members = scratch.save(members, "members")
    mixed = members.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    members = members.join(mixed.drop("groups"), "bucket")
    fine = scratch.save(needed.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(
        _fine_signatures, "id long, fine array<long>"), "fine")
    detail = first.select("id", F.col("n_shingles").alias("n"), "bits", "bands").join(fine, "id")
    members = scratch.save(members.join(detail, "id"), "mixed")
    one, two = (members.select("bucket", "largest", *(F.col(c).alias(f"{c}_{side}") for c in members.columns if c not in ("bucket", "largest")))
                for side in "ab")
    finely = estimated_similarity(F.col("fine_a"), F.col("fine_b"), FINE) >= least_percent / 100 - FINE_MARGIN
    pairs = one.where("component_a <> largest").join(two.drop("largest"), "bucket").where(
        F.expr("component_a <> component_b and (component_b = largest or id_a > id_b)") & likely
        # a pair that shares several buckets counts in one of them
        & (F.col("bucket") == F.array_min(F.array_intersect("bands_a", "bands_b"))) & finely)
    pairs = scratch.save(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), "pairs")
    links = links.union(confirmed(pairs, "pair-links"))
    groups = connected_components(links, scratch, "all-groups")

    labels = chosen.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    out = signed.select("id", *same).join(labels, same, "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
