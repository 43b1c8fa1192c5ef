"""Document quality: histogram gradient-boosted trees over statistics of the text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import slices, text_bytes, word_hashes, word_spans

#: Labelled documents that a model is fitted on at most; which ones, a hash of their ids decides.
FIT_ROWS = 20_000
TREES, DEPTH, BINS = 40, 4, 64
LEARNING_RATE, SHRINKAGE = 0.2, 1.0

STATISTICS = (
    "log_bytes", "log_words", "bytes_per_word", "upper", "lower", "digits", "symbols", "white_space", "not_ascii",
    "commonest_symbol", "lines_per_word", "distinct_words", "repeated_next", "words_ending_in_symbol",
    "words_without_letter", "upper_starts",
)

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_WIDE = _BYTES >= 128
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _SPACE | _WIDE)


def text_statistics(column: pa.Array) -> np.ndarray:
    """The ``STATISTICS`` of each text, one row each; an empty or null text has zeros."""
    data, ends = text_bytes(column)
    n = len(column)
    owner = np.repeat(np.arange(n) * 256, np.diff(ends))
    counts = np.bincount(owner + data, minlength=n * 256).reshape(n, 256).astype(float)
    size = np.maximum(counts.sum(axis=1), 1)
    hashes, at = word_hashes(column)
    start, stop, _ = word_spans(data, ends) if len(data) else (np.zeros(0, np.int64),) * 3
    words = np.diff(at)
    many, doc = np.maximum(words, 1), np.repeat(np.arange(n), words)

    def per_word(flags: np.ndarray) -> np.ndarray:
        return np.bincount(doc, flags, minlength=n) / many

    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    distinct = np.array([len(np.unique(hashes[at[k]: at[k + 1]])) for k in range(n)], float)
    letters = np.concatenate([[0], np.cumsum((_UPPER | _LOWER | _WIDE)[data])])
    return np.column_stack([
        np.log1p(counts.sum(axis=1)), np.log1p(words), counts.sum(axis=1) / many,
        *(counts[:, kind].sum(axis=1) / size for kind in (_UPPER, _LOWER, _DIGIT, _SYMBOL, _SPACE, _WIDE)),
        counts[:, _SYMBOL].max(axis=1) / size, counts[:, 10] / many, distinct / many, per_word(again),
        per_word(_SYMBOL[data[stop - 1]]), per_word(letters[stop] == letters[start]), per_word(_UPPER[data[start]]),
    ])


@dataclass
class BoostedTrees:
    """Trees of one depth as arrays: row t holds tree t, level by level; node k has the children 2k+1 and 2k+2."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (np.take_along_axis(x, self.feature[trees, node], axis=1) > self.limit[trees, node])
        return 1 / (1 + np.exp(-self.base - self.value[trees, node - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS) -> BoostedTrees:
    """Boost logistic loss; every split is the best border between two of ``bins`` quantile bins."""
    inner, columns = 2 ** depth - 1, x.shape[1]
    borders = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if len(x) else np.zeros((columns, bins - 1))
    binned = np.column_stack([np.searchsorted(b, v) for b, v in zip(borders, x.T)]) if len(x) else np.zeros((0, columns), int)
    share = (y.sum() + 1) / (len(y) + 2)
    model = BoostedTrees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    total = np.full(len(x), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = y - p, p * (1 - p), np.zeros(len(x), int)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * columns + np.arange(columns)) * bins + binned
            g, h = (np.bincount(at.ravel(), np.repeat(v, columns), minlength=width * columns * bins).reshape(width, columns, bins).cumsum(axis=2) for v in (slope, curve))
            gain = (g ** 2 / (h + SHRINKAGE) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + SHRINKAGE) - g[..., -1:] ** 2 / (h[..., -1:] + SHRINKAGE))[..., :-1]
            best = gain.reshape(width, -1).argmax(axis=1)
            column, border = best // (bins - 1), best % (bins - 1)
            useful = gain.reshape(width, -1).max(axis=1) > 1e-6
            model.feature[t, first: first + width] = column
            model.limit[t, first: first + width] = np.where(useful, borders[column, border], np.inf)
            own = node - first
            node = 2 * node + 1 + (x[np.arange(len(x)), column[own]] > model.limit[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, minlength=inner + 1) for v in (slope, curve))
        model.value[t] = LEARNING_RATE * g / (h + SHRINKAGE)
        total += model.value[t][leaf]
    return model


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Fold of a document: the CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            x = text_statistics(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(x), pa.list_(pa.float64()))], ["y", "x"])


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> BoostedTrees:
    """Fit a model on at most ``fit_rows`` documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers.

    Labels that are null or neither 0 nor 1 are left out, and so are documents without a label. Without
    any usable label, the model scores every text 0.5.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("y"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "y").limit(fit_rows)
    # the chosen rows are at most fit_rows, so they can go to every executor
    rows = documents.join(F.broadcast(chosen), "doc_id").select("y", "text").mapInArrow(_statistics, "y double, x array<double>").toPandas()
    rows = rows.iloc[np.lexsort(np.array(rows["x"].tolist()).reshape(len(rows), -1).T)] if len(rows) else rows
    return fit_trees(np.array(rows["x"].tolist()).reshape(-1, len(STATISTICS)), rows["y"].to_numpy(float))


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Score every whole text from 0 to 1: the higher, the likelier is label 1.

    Returns ``doc_id`` and ``score``, one row per document; null and empty texts count as zero
    statistics and get a score as well. Only the text decides: equal texts have equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.predict(text_statistics(part.column(1))))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
