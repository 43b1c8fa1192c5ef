"""Personal data in texts: fixed rules for known forms, and contexts learned from what these find."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.scratch import Scratch

#: Kinds of personal data, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Rounds of scoring; different known values that a context must be seen with; least confidence.
ROUNDS, LEAST_VALUES, CONFIDENCE = 3, 5, 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words with a digit or an at sign; of these, the ones that could be identifiers.
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_IDENTIFIER = re.compile(r"[^\W_](?:\S*[^\W_])?")


def _luhn(digits: str) -> bool:
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def find_known(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind by its place in ``KINDS``, end) of all known forms, sorted."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(found)


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before a value and the two after it, lower-cased; numbers in them count as one."""
    before, after = text[max(0, start - 64): start].lower().split()[-2:], text[end: end + 64].lower().split()[:2]
    return [re.sub(r"[0-9]+", "0", " ".join(x)) for x in ([*before, "_"], ["_", *after]) if len(x) == 3]


def find_candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, list[str], str]]:
    """Known values and other words like identifiers: (start, kind or -1, end, contexts, value)."""
    found = [(start, kind, end, _contexts(text, start, end), text[start:end]) for start, kind, end in known]
    taken = 0
    for m in _MARKED.finditer(text):
        while taken < len(known) and known[taken][2] <= m.start():
            taken += 1
        value = _IDENTIFIER.search(m[0])
        if value and (taken == len(known) or known[taken][0] >= m.end()) and ("@" in value[0] or sum("0" <= c <= "9" for c in value[0]) >= 4):
            start = m.start() + value.start()
            end = start + len(value[0])
            found.append((start, -1, end, _contexts(text, start, end), value[0]))
    return found


_SPANS = "array<struct<start:long,kind:int,end:long>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    seen = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("contexts", pa.list_(pa.string())), ("value", pa.string())]))
    for batch in batches:
        for begin in range(0, len(batch), 256):
            part = batch.slice(begin, 256)
            texts = [text or "" for text in part.column(2).to_pylist()]
            known = [find_known(text) for text in texts]
            yield pa.RecordBatch.from_arrays([
                part.column(0), part.column(1), pa.array([[dict(zip(("start", "kind", "end"), x)) for x in row] for row in known], span),
                pa.array([[dict(zip(("start", "kind", "end", "contexts", "value"), x)) for x in find_candidates(text, row)]
                          for text, row in zip(texts, known)], seen)], ["doc_id", "text_key", "known", "candidates"])


def score_contexts(seen: DataFrame, scratch: Scratch, rounds: int = ROUNDS, least_values: int = LEAST_VALUES,
                   confidence: float = CONFIDENCE) -> DataFrame:
    """Contexts that mark values of a kind: ``context``, ``kind`` and ``confidence``.

    ``seen`` has ``context``, ``value`` and ``kind`` (-1: unknown). Contexts and values form a graph. A
    context is as sure of a kind as the mean of its different values. It counts if it is sure enough and
    comes with ``least_values`` values known to be of the kind, so chance neighbours teach nothing. An
    unknown value beside such a context is as sure as the surest of them and counts as known in the next
    round, so discovered values lead to further contexts.
    """
    links = scratch.save(seen.groupBy("context", "value").agg(F.max("kind").alias("known")), "context-values")
    totals = scratch.save(links.groupBy("context").agg(F.count("*").alias("values")), "context-sizes")
    known = seeds = links.where("known >= 0").select("value", F.col("known").alias("kind"), F.lit(1.0).alias("sure")).distinct()
    for turn in range(rounds):
        gained = links.join(known, "value").groupBy("context", "kind").agg(F.sum("sure").alias("gained"), F.count("*").alias("n"))
        contexts = gained.where(F.col("n") >= least_values).join(totals, "context").select(
            "context", "kind", (F.col("gained") / F.col("values")).alias("confidence")).where(F.col("confidence") >= confidence)
        contexts = scratch.save(contexts, f"contexts-{turn}")
        found = links.where("known < 0").join(contexts, "context").groupBy("value", "kind").agg(F.max("confidence").alias("sure"))
        known = seeds.union(found)
    return contexts


def find_private_data(documents: DataFrame, confidence: float = CONFIDENCE, least_values: int = LEAST_VALUES) -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per document: ``doc_id``, ``text_key`` (a hash of the text), ``known`` (spans that the
    rules for e-mail and IP addresses, payment cards and phone numbers find) and ``spans`` (these and the
    ones learned), both arrays of (start, kind, end) in code points, end exclusive, ``kind`` being a
    place in ``KINDS``. Null and empty texts have none. Rows that repeat are searched alike.

    What the rules find are the seeds. The two words before a value and the two after it are its contexts;
    those that come with enough known values of a kind, and hardly with anything else, mark further values
    with digits or an at sign that no rule knows, and these lead to further contexts. Only such values and
    contexts are shuffled, never texts.
    """
    scratch = Scratch(documents.sparkSession, "private-data")
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = scratch.save(documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _scan, f"doc_id {kind}, text_key long, known {_SPANS}, candidates array<struct<start:long,kind:int,end:long,contexts:array<string>,value:string>>"), "rows")
    seen = rows.select("doc_id", "text_key", F.explode("candidates").alias("c")).select(
        "doc_id", "text_key", "c.start", "c.end", "c.kind", "c.value", F.explode("c.contexts").alias("context"))
    contexts = score_contexts(seen, scratch, least_values=least_values, confidence=confidence)
    best = contexts.groupBy("context").agg(F.max_by("kind", F.struct("confidence", -F.col("kind"))).alias("learned"))
    learned = seen.where("kind < 0").join(best, "context").groupBy("doc_id", "text_key", "start", "end").agg(F.min("learned").alias("learned"))
    learned = learned.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", F.col("learned").alias("kind"), "end")).alias("learned"))
    learned = learned.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "learned")
    return rows.join(learned, F.expr("doc_id <=> d and text_key = k"), "left").select(
        "doc_id", "text_key", "known", F.array_sort(F.concat("known", F.coalesce("learned", F.array().cast(_SPANS)))).alias("spans"))


def mask_private_data(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each found span in ``text`` by its kind in brackets, as in ``[email]``; other columns stay.

    ``spans`` is what ``find_private_data`` returns for these documents. Of overlapping spans, the text
    that any of them covers goes, and the first names it.
    """
    own = "_" * max(map(len, documents.columns))  # names made of it are free
    found = spans.where("size(spans) > 0").groupBy(F.col("doc_id").alias(f"{own}d"), F.col("text_key").alias(f"{own}k")).agg(F.first("spans").alias(f"{own}s"))
    rows = documents.join(found.hint("merge"), F.expr(f"doc_id <=> {own}d and xxhash64(text) = {own}k"), "left")
    done = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    names = F.array(*map(F.lit, KINDS))

    def step(acc, span):
        fresh = span["start"] >= acc["at"]
        return F.struct(
            F.when(fresh, F.concat(acc["text"], F.substring("text", acc["at"].cast("int") + 1, (span["start"] - acc["at"]).cast("int")),
                                   F.lit("["), F.get(names, span["kind"]), F.lit("]"))).otherwise(acc["text"]).alias("text"),
            F.greatest(acc["at"], span["end"]).alias("at"))

    masked = F.aggregate(f"{own}s", done, step, lambda acc: F.concat(acc["text"], F.substring("text", acc["at"].cast("int") + 1, F.length("text"))))
    return rows.withColumn("text", F.when(F.col(f"{own}s").isNotNull(), masked).otherwise(F.col("text"))).select(documents.columns)
