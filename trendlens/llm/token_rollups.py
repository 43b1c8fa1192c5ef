"""Token totals by source, language and tokenizer version, kept current from signed changes."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.byte_pairs import token_ids

KEYS = ("source", "lang", "tokenizer_version")
_DELTA = "source string, lang string, tokenizer_version string, documents long, tokens long, batch string, attempt string"


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``tokens``, the number of token ids of ``text``, and drop the text; null counts as empty.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read.
    """
    rest = [c for c in documents.columns if c not in ("text", "tokens")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(token_ids(tokenizer, text.as_py() or "")) for text in batch.column(len(rest))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sizes, pa.int64())], [*rest, "tokens"])

    return documents.select(*rest, "text").mapInArrow(count, documents.select(rest).schema.add("tokens", "long"))


def commit_changes(changes: DataFrame, store: str, batch: str) -> None:
    """Add one batch of changes to the totals in the folder ``store``.

    ``changes`` has ``source``, ``lang``, ``tokenizer_version``, ``tokens`` and ``sign``: 1 for a document
    that came, -1 for one that went. A revised document is its old count with -1 and its new one with 1.
    Null tokens count as none; null keys are a group of their own.

    A batch is one small file of sums, which appears whole or not at all. Committing a batch again, after
    a failure or by mistake, changes nothing, even with other rows: of several attempts, the first counts.
    """
    sums = changes.groupBy(*KEYS).agg(F.sum(F.col("sign").cast("long")).alias("documents"),
                                      F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).cast("long").alias("tokens"))
    sums.repartition(1).withColumns({"batch": F.lit(batch), "attempt": F.lit(f"{time.time_ns():020d}-{uuid.uuid4().hex}")}).write.mode("append").parquet(store)


def current_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer version after all committed batches.

    Groups whose documents have all gone again are left out.
    """
    deltas = spark.read.schema(_DELTA).parquet(store)
    chosen = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return deltas.join(chosen, ["batch", "attempt"]).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")
