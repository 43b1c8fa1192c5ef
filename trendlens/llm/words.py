"""Word hashes of whole Arrow text columns, computed with numpy over the column's own bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Equal words have equal 64-bit hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words.
SEPARATORS = b" \t\n\v\f\r"
#: Texts are hashed in slices of about this many bytes, so that memory doesn't follow the batch size.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), list(SEPARATORS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit of ``x`` over all 64 bits."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without gaps, and the n + 1 offsets of its rows; null is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    if not len(column) or ends[0] == ends[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0]: ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text; a longer text stands alone."""
    column = batch.column(batch.schema.get_field_index(text))
    _, ends = text_bytes(column)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the n + 1 word offsets of the texts."""
    solid = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last[:-1] &= ~solid[1:] | edge[1:-1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, ends)


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the n + 1 word offsets of its rows.

    ``lower``: A-Z count as a-z. Other letters are compared as they are.
    """
    data, ends = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), ends
    start, stop, offsets = word_spans(data, ends)
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] if lower else data).astype(np.uint64) * up[: len(data)] + up[: len(data)], out=total[1:])
    return mix((total[stop] - total[start]) * down[start]), offsets


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive entries of ``words``, by start; runs may span texts."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, factor = np.zeros(n, np.uint64), 1
    for k in range(width):
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
        out += words[k: k + n] * np.uint64(factor)
    return mix(out)
