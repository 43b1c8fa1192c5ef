"""One runner per corpus job, each ``(spark, tables_dir) -> DataFrame`` over whole tables.

Tables are Parquet files or folders ``<tables_dir>/<name>.parquet``: ``documents`` (doc_id, text, lang,
source), ``embeddings`` (vec_id, embedding, label) and ``labels`` (doc_id, quality). Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names in every Python process.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import embedding_links as vectors
from trendlens.llm import byte_pairs, language, mixing, near_duplicates, packing, private_data, quality, repeats, search

#: A quality score from here on counts as label 1.
QUALITY_LIMIT = 0.3


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document is in, and which document of it to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each embedding vector is in, and its number of links."""
    return vectors.embedding_links(read_table(spark, tables_dir, "embeddings"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four folds of five."""
    documents, held_out = read_table(spark, tables_dir, "documents"), quality.fold(F.col("doc_id")) == 0
    model = quality.fit_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because their passage stands earlier, and a hash of the rest."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled texts of four folds of five."""
    documents, held_out = read_table(spark, tables_dir, "documents"), quality.fold(F.col("doc_id")) == 0
    model = language.fit_languages(language.sample_texts(documents.where(~held_out)))
    return language.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def sized_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Id, source, size in words and quality weight of each document: 2 if labelled good, 1/2 if bad, else 1."""
    weights = labels.groupBy("doc_id").agg(F.pow(F.lit(2.0), 2 * F.max("quality") - 1).alias("quality"))
    return documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).join(weights, "doc_id", "left")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, so that sources meet their targets."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return mixing.mix_sources(sized_documents(documents, labels)).select("doc_id", "size", "source_size", "target", "taken")


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, private_data.KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of known forms, a hash of their places, and all places."""
    found = private_data.find_private_data(read_table(spark, tables_dir, "documents"))
    counts = (F.size(F.expr(f"filter(known, x -> x.kind = {k})")).cast("long").alias(f"n_{name}") for k, name in enumerate(private_data.KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed("known"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    return search.search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and hash of every document's token ids, and a hash of the text that they decode to."""
    encoded = byte_pairs.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_path())
    hashed = encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_pairs.decode_texts(hashed, tokenizer_path()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
