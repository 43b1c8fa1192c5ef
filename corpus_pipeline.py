"""From raw documents to packed training sequences, one written table after the other.

``run(spark, tables_dir)`` applies all ``STAGES`` to ``<tables_dir>/documents.parquet``. A stage takes all
that the one before it kept, as ``(spark, documents, tables_dir)``, and returns documents with the same
columns; the last one returns pieces of sequences. Their tables go to ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.llm import jobs, language, mixing, near_duplicates, packing, private_data
from trendlens.llm.scratch import Scratch


def identify_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language (no text, or no letter in it); set the language of the others."""
    return language.keep_identified(documents, language.fit_languages(language.sample_texts(documents)))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, and one row of each repeated id."""
    dropped = near_duplicates.near_duplicates(documents).where("not kept").select("doc_id").distinct()
    order = W.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    name = "_row" + "_" * max(map(len, documents.columns))
    return documents.join(dropped.hint("merge"), "doc_id", "left_anti").withColumn(name, F.row_number().over(order)).where(
        (F.col(name) == 1) | F.col("doc_id").isNull()).select(documents.columns)


def mask_private_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return _measured(private_data.mask_private_data(documents, private_data.find_private_data(documents)))


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that every source meets its target of words.

    A document stands once for each time it is taken. The last one sampled from a source ends where the
    target is met.
    """
    chosen = mixing.mix_sources(jobs.sized_documents(documents, jobs.read_table(spark, tables_dir, "labels")))
    # rows that repeat an id and size are taken alike
    chosen = chosen.where("taken > 0").groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size")).agg(
        F.max("epochs").alias("_epochs"), F.max("part").alias("_part"))
    whole = F.array_repeat(F.lit(None).cast("long"), (F.col("_epochs") + (F.col("_part") == F.col("_size")).cast("long")).cast("int"))
    rest = F.when((F.col("_part") > 0) & (F.col("_part") < F.col("_size")), F.array("_part")).otherwise(F.array().cast("array<long>"))
    own = "_" * max(map(len, documents.columns))  # names made of it are free
    times = chosen.select(F.col("_id").alias(f"{own}id"), F.col("_size").alias(f"{own}size"), F.concat(whole, rest).alias(f"{own}times"))
    rows = documents.withColumn(f"{own}words", mixing.word_count(F.col("text"))).join(
        times.hint("merge"), F.expr(f"doc_id <=> {own}id and {own}words = {own}size"))
    rows = rows.withColumn(f"{own}first", F.explode(f"{own}times"))
    cut = mixing.first_words(F.col("text"), F.col(f"{own}first"))
    return _measured(rows.withColumn("text", F.when(F.col(f"{own}first").isNull(), F.col("text")).otherwise(cut)).select(documents.columns))


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack_documents(documents, jobs.tokenizer_path())


def _measured(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data masking", mask_private_data),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the packed pieces."""
    scratch = Scratch(spark, "corpus-pipeline")
    documents = jobs.read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        documents = scratch.save(stage(spark, documents, tables_dir), f"stage-{number + 1}")
    return documents
