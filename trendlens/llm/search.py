"""Ranked search of documents by terms: branch and bound in trees over the documents' term vectors."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.llm.scratch import Scratch
from trendlens.llm.words import slices, text_bytes

#: Items searched in one pass over the documents, on average. Their terms go to every executor.
ITEMS = 500
#: Documents that share a tree, and the most that a leaf holds unless all have the same terms.
BLOCK, LEAF = 8192, 24

_TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text: runs of ASCII letters, digits and all characters from U+0080 on; A-Z lower-cased."""
    return text.translate(_TERM_BYTES).split()


def impact(counts: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    """What a document gains of a term's weight, in millionths: rises with the count, falls with ``m``."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * m)


def branches(ends: np.ndarray, terms: np.ndarray) -> tuple[list[tuple[int, int]], list[range]]:
    """The prefix tree of sorted term vectors (``terms[ends[k]:ends[k + 1]]``): spans of documents, and nodes below.

    Vectors that begin alike share a node. Small neighbouring branches are one leaf, and a path without
    branches is one node. Nodes below another one have higher numbers.
    """
    spans, below, waiting = [(0, len(ends) - 1)], [range(0)], [(0, 0)]
    while waiting:
        node, depth = waiting.pop()
        low, high = spans[node]
        while True:
            place = ends[low:high] + depth
            following = np.where(place < ends[low + 1: high + 1], terms[np.minimum(place, len(terms) - 1)], -1)
            depth += 1
            if following[0] != following[-1] or following[0] < 0:
                break
        cuts = np.flatnonzero(np.diff(following, prepend=-2, append=-2)).tolist()
        if len(cuts) < 3:
            continue  # all have the same terms
        parts: list[tuple[int, int, bool]] = []
        for start, end in zip(cuts, cuts[1:]):
            small = end - start <= LEAF
            if small and parts and parts[-1][2] and end - parts[-1][0] <= LEAF:
                parts[-1] = (parts[-1][0], end, True)
            else:
                parts.append((start, end, small))
        below[node] = range(len(spans), len(spans) + len(parts))
        waiting += [(k, depth) for k, part in zip(below[node], parts) if not part[2]]
        spans += [(low + start, low + end) for start, end, _ in parts]
        below += [range(0)] * len(parts)
    return spans, below


class Tree:
    """A block of documents as a prefix tree of their term vectors, terms being numbered by falling frequency.

    Each node keeps the greatest count of every term below it and the least ``m``. Their impact bounds
    what any document below can gain from the term.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        by = np.argsort(np.repeat(np.arange(len(ids)), sizes) * n_terms + terms)
        terms, counts, ends = terms[by], counts[by], np.concatenate([[0], np.cumsum(sizes)])
        raw = terms.astype(">u4").tobytes()
        order = np.array(sorted(range(len(ids)), key=lambda k: raw[4 * ends[k]: 4 * ends[k + 1]]), np.int64)
        self.ids, m, sizes = ids[order], m[order], sizes[order]
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.repeat(ends[order] - self.ends[:-1], sizes) + np.arange(len(terms))
        self.terms, counts = terms[entries], counts[entries]
        self.impacts = impact(counts, np.repeat(m, sizes))
        self.spans, self.below = branches(self.ends, self.terms)

        most, least = np.zeros((len(self.spans), n_terms), np.int32), np.zeros(len(self.spans), np.int64)
        for node in range(len(self.spans) - 1, -1, -1):
            low, high = self.spans[node]
            least[node] = m[low:high].min()
            if below := self.below[node]:
                most[node] = most[below[0]: below[-1] + 1].max(axis=0)
            else:
                own = slice(self.ends[low], self.ends[high])
                np.maximum.at(most[node], self.terms[own], counts[own].astype(np.int32))
        for node in range(len(self.spans)):
            most[node] = impact(most[node].astype(np.int64), least[node])
        self.bounds = most

    def search(self, terms: np.ndarray, weights: np.ndarray, by_term: np.ndarray, best: list[tuple[int, int]], count: int) -> None:
        """Put the best ``count`` documents for the weighted terms into ``best``, a heap of (score, -id).

        ``by_term`` holds the weight of every term. A branch is left out once its bound is below the last
        of the best, so ties are still seen.
        """
        waiting = [(int(self.bounds[0, terms] @ weights), 0)]
        while waiting:
            bound, node = waiting.pop()
            if not bound or len(best) == count and bound < best[0][0]:
                continue
            if below := self.below[node]:
                bounds = self.bounds[below[0]: below[-1] + 1, terms] @ weights
                # the most promising branch comes last, so it is searched first
                waiting += [(int(bounds[k]), below[k]) for k in np.argsort(bounds, kind="stable")]
                continue
            low, high = self.spans[node]
            own = slice(self.ends[low], self.ends[high])
            gained = np.concatenate([[0], np.cumsum(by_term[self.terms[own]] * self.impacts[own])])[self.ends[low: high + 1] - self.ends[low]]
            scores = np.diff(gained)
            for k in np.flatnonzero(scores >= (best[0][0] if len(best) == count else 1)):
                entry = int(scores[k]), -int(self.ids[low + k])
                if len(best) < count:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _count_terms(vocabulary: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, ends = text_bytes(part.column(1))
                raw, sizes, terms, counts, ats = data.tobytes(), [], [], [], [0]
                for low, high in zip(ends.tolist(), ends[1:].tolist()):
                    found = terms_of(raw[low:high])
                    own = Counter(map(vocabulary.get, found))
                    own.pop(None, None)
                    sizes.append(len(found))
                    terms += own.keys()
                    counts += own.values()
                    ats.append(len(terms))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ats, pa.int32()), pa.array(terms, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(ats, pa.int32()), pa.array(counts, pa.int32()))], ["doc_id", "size", "terms", "counts"])
    return count


def _search(shared, documents: int, length: int, count: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, items = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        by_term = np.zeros(len(ranks), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                ids, sizes = part.column(0).to_numpy(), part.column(1).to_numpy()
                lists, counts = part.column(2), part.column(3).flatten().to_numpy().astype(np.int64)
                m = 25 + 75 * sizes * documents // length
                tree = Tree(ids, m, np.diff(lists.offsets.to_numpy()), ranks[lists.flatten().to_numpy()], counts, len(ranks))
                for (terms, weights), own in zip(items, best):
                    by_term[terms] = weights
                    tree.search(terms, weights, by_term, own, count)
                    by_term[terms] = 0
        rows = [(k, -minus, score) for k, own in enumerate(best) for score, minus in own]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["item", "doc_id", "score"])
    return search


def search_documents(documents: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` documents that score highest for each item, by the terms of whole texts.

    ``documents`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id`` and ``text``. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0); equal scores go by ``doc_id``.

    - An item's score sums, over its terms with repeats, the term's weight by its frequency among the
      documents times its impact in the document (see ``impact``), which falls with the document's length.
    - Null and empty texts have no terms: such documents are never found, and such items find none.
    - Document rows that repeat are ranked side by side. Item rows with one id and different texts are
      one item with all their terms; equal rows count once. Other columns are ignored.

    Items are a stated set of questions: they are read in blocks of about ``ITEMS``, and each block takes
    one pass over all documents. From the documents, only counts of the items' terms are written, and
    a task returns ``count`` documents for each item.
    """
    spark, scratch = documents.sparkSession, Scratch(documents.sparkSession, "search")
    questions = items.select("item_id", "text").where("text is not null").distinct()
    blocks = max(1, -(-questions.count() // ITEMS))
    kind, found = items.schema["item_id"].dataType.simpleString(), []
    for number in range(blocks):
        own = questions.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        asked: dict = {}
        for item, text in zip(own.column(0).to_pylist(), own.column(1).to_pylist()):
            asked.setdefault(item, Counter()).update(terms_of(text.encode()))
        vocabulary = {term: k for k, term in enumerate(sorted(set().union(*asked.values())))}
        if not vocabulary:
            continue
        vectors = scratch.save(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _count_terms(vocabulary), "doc_id long, size long, terms array<int>, counts array<int>"), f"vectors-{number}")
        total, length = vectors.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not length:
            continue
        frequency = np.zeros(len(vocabulary), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each term of the items
            frequency[row["term"]] = row["count"]
        ranks = np.empty(len(vocabulary), np.int64)
        ranks[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))
        questions_of = []
        for terms in asked.values():
            numbers = [vocabulary[t] for t in terms]
            weights = [n * math.floor(1000 * math.log((2 * total + 2) / (2 * int(frequency[k]) + 1))) for k, n in zip(numbers, terms.values())]
            questions_of.append((ranks[numbers], np.array(weights, np.int64)))
        shared = spark.sparkContext.broadcast((ranks, questions_of))
        best = vectors.where("size(terms) > 0 and doc_id is not null").mapInArrow(_search(shared, total, length, count), "item long, doc_id long, score long")
        names = spark.createDataFrame([(k, item) for k, item in enumerate(asked)], f"item long, item_id {kind}")
        # each task gives few rows for an item, but there can be many tasks: rank in groups first
        for group in (["item", F.pmod("doc_id", F.lit(64))], ["item"]):
            order = W.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        found.append(scratch.save(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), f"best-{number}"))
    if not found:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for part in found[1:]:
        found[0] = found[0].union(part)
    return found[0]
