"""Removing passages that stand earlier in the corpus, word by word and wherever they begin."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.scratch import Scratch
from trendlens.llm.words import mix, slices, text_bytes, window_hashes, word_hashes, word_spans

#: Consecutive words that make a passage worth removing.
WINDOW = 20
#: Bytes of text whose windows are indexed together as one reference block.
BLOCK_BYTES = 1 << 23


def pack_places(docs: np.ndarray, starts: np.ndarray, hashes: np.ndarray | None = None) -> bytes:
    """Windows in the order of the text as bytes, all first bytes first, which compresses well."""
    columns = [np.diff(docs, prepend=0), starts, *([] if hashes is None else [hashes.view(np.int64)])]
    return np.column_stack(columns).astype("<i8", copy=False).view(np.uint8).T.tobytes()


def unpack_places(packed: pa.Scalar, columns: int) -> np.ndarray:
    """Rows (documents, starts and, with three columns, hashes) written by ``pack_places``."""
    table = np.frombuffer(packed.as_buffer(), np.uint8).reshape(8 * columns, -1).T.copy().view("<i8").T
    return np.concatenate([table[:1].cumsum(axis=1), table[1:]])


def _later(docs: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which windows also start earlier; by hash, document and start."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    repeated = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    repeated = repeated[np.lexsort((starts[repeated], docs[repeated], hashes[repeated]))]
    # the first of equal windows stays, and so does a repeated row of its document
    fresh = np.concatenate([[True], hashes[repeated[1:]] != hashes[repeated[:-1]]])[: len(repeated)]
    first = repeated[np.maximum.accumulate(np.where(fresh, np.arange(len(repeated)), 0))]
    return repeated[(docs[repeated] != docs[first]) | (starts[repeated] != starts[first])]


def _index(window: int, bits: int):
    def block(number: int, parts: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        parts.sort(key=lambda part: part[0])
        sizes = [len(hashes) for _, hashes in parts]
        hashes = np.concatenate([hashes for _, hashes in parts])
        docs = np.repeat(np.array([doc for doc, _ in parts], np.int64), sizes)
        starts = np.concatenate([np.arange(n) for n in sizes])
        late = np.zeros(len(hashes), bool)
        late[_later(docs, starts, hashes)] = True
        # what is settled already goes to any shard, evenly
        rows = [(int(mix(np.array([number], np.uint64))[0] >> np.uint64(64 - bits)), True, pack_places(docs[late], starts[late]))] if late.any() else []
        docs, starts, hashes = docs[~late], starts[~late], hashes[~late]
        shard = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        order = np.argsort(shard.astype(np.uint16) if bits <= 16 else shard, kind="stable")
        found, first = np.unique(shard[order], return_index=True)
        for key, own in zip(found.tolist(), np.split(order, first[1:])):
            rows.append((key, False, pack_places(docs[own], starts[own], hashes[own])))
        return pa.RecordBatch.from_arrays([
            pa.array([r[0] for r in rows], pa.int64()), pa.array([number] * len(rows), pa.int64()),
            pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows], pa.binary())], ["shard", "block", "known", "places"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in slices(batch):
                words, at = word_hashes(part.column(1))
                runs, size = window_hashes(words, window), size + len(text_bytes(part.column(1))[0])
                parts += [(doc, runs[at[k]: at[k + 1] - window + 1]) for k, doc in enumerate(part.column(0).to_pylist())
                          if at[k + 1] - at[k] >= window]
                if size >= BLOCK_BYTES and parts:
                    yield block(number, parts)
                    number, parts, size = number + 1, [], 0
        if parts:
            yield block(number, parts)
    return index


def _find_late(table: pa.Table) -> pa.Table:
    """Of all windows of one shard, those that also start earlier; by the block they stand in."""
    blocks, known, packed = (table.column(c) for c in ("block", "known", "places"))
    flags = np.array(known.to_pylist(), bool)
    out = [(blocks[int(k)].as_py(), packed[int(k)].as_py()) for k in np.flatnonzero(flags)]
    if len(rows := np.flatnonzero(~flags)):
        own = [unpack_places(packed[int(k)], 3) for k in rows]
        owner = np.repeat(rows, [x.shape[1] for x in own])
        docs, starts, hashes = np.concatenate(own, axis=1)
        late = _later(docs, starts, hashes)
        late = late[np.lexsort((starts[late], docs[late], owner[late]))]
        found, at = np.unique(owner[late], return_index=True)
        for k, places in zip(found.tolist(), np.split(late, at[1:])):
            out.append((blocks[k].as_py(), pack_places(docs[places], starts[places])))
    return pa.table({"block": pa.array([x[0] for x in out], pa.int64()), "places": pa.array([x[1] for x in out], pa.binary())})


def _join_spans(window: int):
    def join(table: pa.Table) -> pa.Table:
        """Spans of words (first, end) that the late windows of one block cover, by document."""
        docs, starts = np.concatenate([unpack_places(x, 2) for x in table.column("places")], axis=1)
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        begins = np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + window)])
        ends = np.concatenate([begins[1:], [True]])
        spans = np.column_stack([starts[begins], starts[ends] + window])
        found, at = np.unique(docs[begins], return_index=True)
        lists = pa.ListArray.from_arrays(pa.array(np.append(2 * at, spans.size), pa.int32()), pa.array(spans.ravel()))
        return pa.table({"doc_id": pa.array(found), "spans": lists})
    return join


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            data, ends = text_bytes(part.column(1))
            begin, end, at = word_spans(data, ends) if len(data) else (ends[:0], ends[:0], ends)
            removed, kept = np.zeros(len(part), np.int64), []
            for k, spans in enumerate(part.column(2).to_pylist()):
                first, last = at[k], at[k + 1]
                stays = np.ones(last - first, bool)
                for i in range(0, len(spans or ()), 2):
                    stays[spans[i]: spans[i + 1]] = False
                removed[k] = len(stays) - stays.sum()
                raw = data[ends[k]: ends[k + 1]].tobytes()
                if removed[k]:
                    kept.append(b" ".join(raw[i:j] for i, j in zip(begin[first:last][stays] - ends[k], end[first:last][stays] - ends[k])))
                else:
                    kept.append(b" ".join(raw.split()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(at)), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that a passage of ``window`` words covers whose words also stand earlier.

    Earlier means in a document with a smaller ``doc_id``, or in the same one from an earlier start.
    Passages are judged on the input, so the first place of each keeps its words. Words are runs of
    characters other than ASCII white space, compared as they are.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words
    left, joined by one space. Null and blank texts have no words. Rows that repeat an id and its text
    are treated alike, and none of them counts as earlier than the other. Texts with a null id stay whole.

    Documents are indexed in reference blocks: the hashes of all windows of a block, each once, dealt out
    by hash. So every window of a document meets all blocks, also where one passage ends and another
    begins, and a passage that a third of all documents share is one entry for each block.
    """
    scratch = Scratch(documents.sparkSession, "repeats")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bits = max(8, (8 * texts.rdd.getNumPartitions()).bit_length())
    entries = texts.where("doc_id is not null").mapInArrow(_index(window, bits), "shard long, block long, known boolean, places binary")
    late = entries.groupBy("shard").applyInArrow(_find_late, "block long, places binary")
    spans = scratch.save(late.groupBy("block").applyInArrow(_join_spans(window), "doc_id long, spans array<long>"), "spans")
    spans = spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    # spans grow with the corpus, so they meet the texts by a shuffle at any size
    return texts.join(spans.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept_text string")
