"""Packing documents into token sequences of one length, with almost no padding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.llm.byte_pairs import token_ids
from trendlens.llm.scratch import Scratch
from trendlens.llm.tokens import load_encoding

#: Most rows of the table of offsets that is sent to every executor; above, it is joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def combinations(window: int) -> np.ndarray:
    """All two or three lengths that fill a window, in rising order; the first of two is 0."""
    a, b = np.triu_indices(window // 2 + 1)
    c = window - a - b
    fits = (c >= b) & (b > 0)
    return np.stack([a, b, c], axis=1)[fits]


def solve_repeats(histogram: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats of each set of lengths that come nearest to the histogram.

    Coordinate descent: always the one set whose best step lowers the squared rest most, so that few
    sets get repeats, as whole numbers need.
    """
    window = len(histogram)
    a, b, c = sets.T
    norm = 1.0 * ((a > 0) + 1 + 1) + 2 * ((a == b) + (b == c) + (a == c))
    repeats, rest = np.zeros(len(sets)), histogram.astype(float)
    rest[0] = 0
    for _ in range(4 * window):
        step = np.maximum((rest[a] + rest[b] + rest[c]) / norm, -repeats)
        gain = step * (2 * (rest[a] + rest[b] + rest[c]) - step * norm)
        k = int(gain.argmax())
        if gain[k] < 0.5:
            break
        repeats[k] += step[k]
        np.subtract.at(rest, sets[k], step[k])
        rest[0] = 0
    return repeats


def plan_tails(histogram: np.ndarray) -> tuple[list[tuple[int, int, int, int, int]], np.ndarray, int]:
    """Place all tails (pieces shorter than a window) by their length and their rank within it.

    ``histogram[n]`` counts the tails of n tokens. Returns rows (length, first rank, repeats, first
    sequence, offset), how many tails of each length they cover, and the number of sequences. The rows
    depend on the window only, not on the number of documents.
    """
    sets = combinations(len(histogram))
    left, wanted = histogram.astype(np.int64).copy(), solve_repeats(histogram, sets)
    left[0] = 0
    rows, covered, sequence = [], np.zeros(len(histogram), np.int64), 0

    def place(k: int, times: int) -> None:
        nonlocal sequence
        offset = 0
        for length in sets[k][sets[k] > 0].tolist():
            rows.append((length, int(covered[length]), times, sequence, offset))
            covered[length] += times
            left[length] -= times
            offset += length
        sequence += times

    def fits(k: int) -> int:
        return min(int(left[n]) // m for n, m in Counter(sets[k].tolist()).items() if n)

    for k in np.argsort(-wanted, kind="stable")[: np.count_nonzero(wanted >= 0.5)]:
        if times := min(round(wanted[k]), fits(k)):
            place(k, times)
    # what rounding has left: again and again the set that fits most often
    a, b, c = sets.T
    while True:
        often = np.minimum(np.where(a > 0, left[a], left[b]), np.minimum(left[b], left[c]))
        often //= 1 + (a == b) + (b == c)
        k = int(often.argmax()) if len(often) else 0
        if not len(often) or not often[k]:
            return rows, covered, sequence
        place(k, fits(k))


def _tokenise(path: str, window: int, end: int):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, chunk = load_encoding(path), TaskContext.get().partitionId()
        seen, whole = np.zeros(window, np.int64), 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids, ranks, firsts, sizes = [], [], [], []
                for text in part.column(1).to_pylist():
                    tokens = np.append(token_ids(path, text or ""), end)
                    tail = len(tokens) % window
                    ids.append(tokens.astype("<u2" if encoding.n_vocab <= 1 << 16 else "<u4").tobytes())
                    sizes.append(len(tokens))
                    ranks.append(seen[tail])
                    firsts.append(whole)
                    seen[tail] += 1
                    whole += len(tokens) // window
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([chunk] * len(part), pa.int32()), pa.array(sizes, pa.int64()),
                    pa.array(ranks, pa.int64()), pa.array(firsts, pa.int64()), pa.array(ids, pa.large_binary()).cast(pa.binary())],
                    ["doc_id", "chunk", "tokens", "rank", "whole", "ids"])
    return tokenise


def _place(window: int, width: int, plan: dict[int, np.ndarray], covered: np.ndarray, behind: np.ndarray, wholes: int, sets: int):
    """behind: tokens of uncovered tails shorter than each length, which stand before it in one stream."""
    def pieces(tokens: int, rank: int, whole: int) -> Iterator[tuple[int, int, int, int]]:
        for k in range(tokens // window):
            yield k * window, window, whole + k, 0
        tail = tokens % window
        if not tail:
            return
        start = tokens - tail
        if rank < covered[tail]:
            rows = plan[tail]
            row = rows[np.searchsorted(rows[:, 0], rank, "right") - 1]
            yield start, tail, int(wholes + row[1] + rank - row[0]), int(row[2])
            return
        at = int(behind[tail] + (rank - covered[tail]) * tail)
        first = min(tail, window - at % window)
        yield start, first, wholes + sets + at // window, at % window
        if first < tail:
            yield start + first, tail - first, wholes + sets + at // window + 1, 0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                rows, parts, ids = [], [], part.column(4)
                for k, (tokens, rank, whole) in enumerate(zip(*(part.column(i).to_pylist() for i in (1, 2, 3)))):
                    content = np.frombuffer(ids[k].as_buffer(), f"<u{width}")
                    for start, length, sequence, offset in pieces(tokens, rank, whole):
                        rows.append((k, start, length, tokens, sequence, offset))
                        parts.append(content[start: start + length].astype("<u4").tobytes())
                table = np.array(rows, np.int64).reshape(-1, 6)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(table[:, 0])), *(pa.array(table[:, k]) for k in range(1, 6)), pa.array(parts, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return place


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 1024, end: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut documents into pieces and pack these into sequences of ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read. A document is its
    token ids and the id ``end``; a null or empty text is ``end`` alone. Returns one row per piece:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (tokens before it in the sequence, which has no gaps) and ``ids``
    (little-endian unsigned 32-bit integers). Every id of every row is in exactly one piece, also where
    rows repeat. Only the last sequence can be shorter than the window.

    Whole windows of a document stand alone. What is left of each is shorter than a window, and the
    counts of these lengths, at most ``window`` numbers, are all that the driver sees: non-negative
    least squares finds how often to repeat each set of two or three lengths that fills a window.
    Lengths left over follow each other in a stream that is cut at every window.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    width = 2 if load_encoding(tokenizer).n_vocab <= 1 << 16 else 4
    kind = documents.schema[id_column].dataType.simpleString()
    rows = scratch.save(documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        _tokenise(tokenizer, window, end), f"doc_id {kind}, chunk int, tokens long, rank long, whole long, ids binary"), "tokens")
    rows = rows.withColumn("tail", F.pmod("tokens", F.lit(window)))
    counts = scratch.save(rows.groupBy("chunk", "tail").agg(
        F.count("*").alias("n"), F.sum(F.floor(F.col("tokens") / window)).alias("wholes")), "counts")
    histogram = np.zeros(window, np.int64)
    for row in counts.groupBy("tail").agg(F.sum("n").alias("n")).collect():  # one row for each length
        histogram[row["tail"]] = row["n"]
    wholes = counts.agg(F.sum("wholes")).first()[0] or 0
    placed, covered, sets = plan_tails(histogram)
    plan: dict[int, list] = {}
    for length, first, _, sequence, offset in placed:
        plan.setdefault(length, []).append((first, sequence, offset))
    rest = (histogram - covered) * np.arange(window)
    place = _place(window, width, {k: np.array(v) for k, v in plan.items()}, covered, np.cumsum(rest) - rest, wholes, sets)

    earlier = W.orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    by_chunk = counts.groupBy("chunk").agg(F.sum("wholes").alias("n")).select(
        "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("whole_before"))
    before = scratch.save(counts.select("chunk", "tail", F.coalesce(F.sum("n").over(
        W.partitionBy("tail").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("rank_before")).join(by_chunk, "chunk"), "before")
    before = F.broadcast(before) if before.count() <= BROADCAST_ROWS else before
    return rows.join(before, ["chunk", "tail"]).select(
        "doc_id", "tokens", F.col("rank") + F.col("rank_before"), F.col("whole") + F.col("whole_before"), "ids").mapInArrow(
        place, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
