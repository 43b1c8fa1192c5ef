"""Document fingerprints by winnowing: few hashes of a text that any long common passage shares."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlens.llm.words import mix, slices

#: Characters hashed together, and consecutive hashes of which the least is kept. Two texts that share
#: any GRAM + WINDOW - 1 = 120 characters in a row share a fingerprint entry.
GRAM, WINDOW = 20, 101
#: Characters hashed together, besides, in texts with fewer than 2 * GRAM characters.
SHORT_GRAM = 3


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) of a text and their positions in code points.

    Of every ``window`` consecutive hashes the least is kept, the rightmost of equal ones. A text with
    fewer characters than a gram is hashed whole; an empty one has no hash.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    gram = min(gram, len(points))
    # hash of a run of any length from those of its two halves' powers of two
    run, hashes, done, factor = points * np.uint64(0x9E3779B97F4A7C15), None, 0, 0xD6E8FEB86659FD93
    for bit in range(gram.bit_length()):
        if gram >> bit & 1:
            part = run[done:]
            hashes = part if hashes is None else hashes[: len(part)] * np.uint64(pow(factor, 1 << bit, 1 << 64)) + part
            done += 1 << bit
        if gram >> bit + 1:
            run = run[: -(1 << bit)] * np.uint64(pow(factor, 1 << bit, 1 << 64)) + run[1 << bit:]
    hashes = mix(hashes[: len(points) - gram + 1]) & np.uint64(0xFFFFFFFF00000000)
    # the position in the low half, counted down, lets a plain minimum prefer the rightmost
    least = hashes | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    window, width = min(window, len(least)), 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (kept >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.uint32)


def fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of a text and their positions, with a window that follows the length of short texts.

    A short text would keep about one hash by the full window, and often none that an edited copy has. A
    smaller window keeps all that a larger one keeps, so short texts still match passages of long ones. Texts
    of one length with four or more characters share an entry if their first or last two thirds are equal.
    """
    grams = [SHORT_GRAM] * (len(text) < 2 * GRAM) + [GRAM] * (len(text) >= GRAM)
    kept = [winnow(text, gram, min(WINDOW, 1 + max(0, len(text) - gram + 1) // 8)) for gram in grams]
    hashes, positions = (np.concatenate(part) for part in zip(*kept))
    order = np.argsort(positions, kind="stable")
    return hashes[order], positions[order]


def encode_fingerprint(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Each kept hash and its position as eight hexadecimal digits each, in the order of the text."""
    return np.column_stack([hashes, positions]).astype(">u4").tobytes().hex()


def decode_fingerprint(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    entries = np.frombuffer(bytes.fromhex(fingerprint), ">u4").reshape(-1, 2)
    return entries[:, 0], entries[:, 1]


def likeness(hashes: np.ndarray, others: np.ndarray) -> float:
    """Share of the distinct hashes of two fingerprints that both have; two empty ones are alike."""
    x, y = np.unique(hashes), np.unique(others)
    either = len(np.unique(np.concatenate([x, y])))
    return (len(x) + len(y) - either) / either if either else 1.0


def add_fingerprints(texts: DataFrame, first: str, *others: str) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``first`` becomes ``first_fingerprint``; each of ``others`` becomes ``<name>_fingerprint`` and
    ``<name>_near``, its likeness (0 to 1) to the first. All other columns stay. Null counts as an
    empty text, whose fingerprint is an empty string. Equal texts have equal fingerprints.
    """
    names = (first, *others)
    rest = [c for c in texts.columns if c not in names]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, first):
                kept = [[fingerprint(text or "") for text in part.column(len(rest) + k).to_pylist()] for k in range(len(names))]
                columns = [pa.array([encode_fingerprint(*x) for x in column]) for column in kept]
                near = [pa.array([likeness(x[0], y[0]) for x, y in zip(kept[0], column)], pa.float64()) for column in kept[1:]]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in range(len(rest))), *columns, *near], out.fieldNames())

    out = texts.select(rest).schema
    for name in names:
        out = out.add(f"{name}_fingerprint", "string")
    for name in others:
        out = out.add(f"{name}_near", "double")
    return texts.select(*rest, *names).mapInArrow(add, out)
