"""Language identification by cross-parsing: the language whose known text covers a text in fewest phrases."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.llm.words import slices

#: Characters of labelled text that a language is learned from, and documents looked at for them.
FIT_CHARS, FIT_DOCUMENTS = 40_000, 200
#: Letters that are told apart; rarer ones count as one.
LETTERS = 60
#: Symbols in a stretch of text; stretches are parsed side by side, each from its own start.
STRETCH = 512
UNDETERMINED = "und"
#: Least score at which a prediction counts more than a given language.
SURE = 0.9


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)


def symbols(text: str, numbers: np.ndarray) -> np.ndarray:
    """A lower-cased text as symbols: letters by ``numbers``, each run of anything else as one 0."""
    points = _code_points(text)
    letter = _is_letter()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.where(letter, numbers[points], 0)[keep].astype(np.uint8)


def suffix_automaton(text: np.ndarray, alphabet: int) -> np.ndarray:
    """Moves of the automaton that reads exactly the substrings of ``text``: state x symbol -> state, 0 if none.

    State 0 is the start; no move leads there.
    """
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[state] + 1 < length[target]:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    table = np.zeros((len(moves), alphabet), np.int32)
    for state, row in enumerate(moves):
        table[state, list(row)] = list(row.values())
    return table


@dataclass
class LanguageModel:
    """One automaton for each language, over the same symbols."""

    languages: list[str]
    automata: list[np.ndarray]
    letters: dict[int, int]

    def numbers(self) -> np.ndarray:
        numbers = np.full(0x110000, LETTERS + 1, np.uint8)
        numbers[list(self.letters)] = list(self.letters.values())
        return numbers


def fit_languages(texts: list[tuple[str, str]]) -> LanguageModel:
    """Build the automata from (language, text) pairs."""
    common = Counter(int(c) for _, text in texts for c in _code_points(text) if _is_letter()[c]).most_common(LETTERS)
    model = LanguageModel(sorted({name for name, _ in texts}), [], {c: k + 1 for k, (c, _) in enumerate(sorted(common, key=lambda x: (-x[1], x[0])))})
    numbers = model.numbers()
    for name in model.languages:
        own = [np.append(symbols(text, numbers), 0) for other, text in texts if other == name]
        model.automata.append(suffix_automaton(np.concatenate(own), LETTERS + 2))
    return model


def count_phrases(stretches: np.ndarray, sizes: np.ndarray, automaton: np.ndarray) -> np.ndarray:
    """Phrases that each stretch (a column, longest first) needs: each the longest match with known text."""
    moves, width = automaton.ravel(), automaton.shape[1]
    state, phrases = np.zeros(len(sizes), np.int32), np.ones(len(sizes), np.int64)
    active = np.searchsorted(-sizes, -np.arange(len(stretches)), "left")
    for step, n in enumerate(active):
        if not n:
            break
        symbol = stretches[step, :n]
        following = moves[state[:n] * width + symbol]
        ended = following == 0
        phrases[:n] += ended
        state[:n] = np.where(ended, automaton[0][symbol], following)
    return phrases


def predict_languages(column: pa.Array, model: LanguageModel, numbers: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The language of each text and a score: its weight if every phrase more halves a language's weight."""
    coded = [symbols(text or "", numbers) for text in column.to_pylist()]
    sizes = np.array([len(c) for c in coded], np.int64)
    if not model.languages or not sizes.sum():
        return [UNDETERMINED] * len(coded), np.zeros(len(coded))
    parts = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(coded)), parts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    length = np.minimum(STRETCH, sizes[owner] - number * STRETCH)
    order = np.argsort(-length, kind="stable")
    rows = np.zeros((len(owner), STRETCH), np.uint8)
    first = np.cumsum(parts) - parts
    for k in np.flatnonzero(parts):
        rows[first[k]: first[k] + parts[k]].reshape(-1)[: sizes[k]] = coded[k]
    stretches = np.ascontiguousarray(rows[order].T)
    phrases = np.stack([np.bincount(owner[order], count_phrases(stretches, length[order], a), minlength=len(coded)) for a in model.automata])
    best = phrases.argmin(axis=0)
    score = 1 / np.exp2(np.maximum(phrases.min(axis=0) - phrases, -1000)).sum(axis=0)
    return ([model.languages[b] if s else UNDETERMINED for b, s in zip(best, sizes)], np.where(sizes > 0, score, 0))


def is_sampled(hashed: str, count: str, wanted: int) -> Column:
    """Whether a row is among about ``wanted`` of ``count`` rows, at any count; decided by a hash of the row."""
    return F.pmod(hashed, F.lit(1 << 40)).cast("double") * F.col(count) <= float(wanted * (1 << 40))


def sample_texts(labelled: DataFrame, fit_chars: int = FIT_CHARS, fit_documents: int = FIT_DOCUMENTS) -> list[tuple[str, str]]:
    """Whole documents of each language (``lang``, ``text``), up to about ``fit_chars`` characters of each.

    Of about ``fit_documents`` documents for each language, chosen by a hash of the text, short ones come
    first; so a language is learned from many of them. Null languages and empty texts are left out.
    """
    labelled = labelled.where("lang is not null and length(text) > 0").select("lang", "text", F.xxhash64("text").alias("hash"))
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    near = labelled.join(F.broadcast(counts), "lang").where(is_sampled("hash", "n", fit_documents))
    order = W.partitionBy("lang").orderBy(F.length("text") > fit_chars // 10, "hash", "text")
    near = near.withColumn("before", F.sum(F.length("text")).over(order.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.length("text"))
    return sorted((row["lang"], row["text"]) for row in near.where(F.col("before") < fit_chars).select("lang", "text").collect())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), one row per document. A text that is null
    or has no letter is ``und`` with score 0. Ties go to the language first by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # FIT_CHARS bounds its size for each language

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        numbers = model.numbers()
        for batch in batches:
            for part in slices(batch):
                names, scores = predict_languages(part.column(1), model, numbers)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Keep the documents whose language can be told, with all their columns.

    Those with a null text or without any letter go. ``lang`` is set to the prediction if its score is at
    least ``SURE`` or no language was given; otherwise the given one stays, as a few letters decide little.
    """
    shared, names = documents.sparkSession.sparkContext.broadcast(model), documents.columns
    text, lang = names.index("text"), names.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        numbers = model.numbers()
        for batch in batches:
            for part in slices(batch):
                predicted, scores = predict_languages(part.column(text), model, numbers)
                found = pa.array([None if x == UNDETERMINED else x for x in predicted], pa.string())
                columns = list(part.columns)
                own = found.cast(columns[lang].type)
                columns[lang] = pc.if_else(pa.array(scores >= SURE), own, pc.coalesce(columns[lang], own))
                yield pa.RecordBatch.from_arrays(columns, names).filter(found.is_valid())

    return documents.mapInArrow(keep, documents.schema)
