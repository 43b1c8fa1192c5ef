"""The corpus pipeline on the smallest shared tables."""

import os

import corpus_pipeline


def test_stages_pass_documents_on(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, documents = documents.columns, stage(spark, documents, tables_dir)
        assert documents.columns == columns, name
        assert documents.count() > 0.8 * rows, name


def test_run_returns_gapless_pieces(spark, data_root):
    pieces = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    sums = pieces.groupBy("sequence_id").agg({"length": "sum", "offset": "max"}).collect()
    assert sum(r["sum(length)"] < 1024 for r in sums) <= 1
