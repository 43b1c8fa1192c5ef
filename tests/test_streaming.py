"""Streaming jobs: any split into files and micro-batches, and a restart, give the batch result."""
import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from trendlens.plans import runs


def _split_table(src_dir, dst_dir, name, parts, order_column):
    table = pq.read_table(f"{src_dir}/{name}.parquet").sort_by(order_column)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/{name}-{i:03d}.parquet")


def _copy_word_lists(src_dir, dst_dir):
    for name in ("lexicon", "modifiers"):
        pq.write_table(pq.read_table(f"{src_dir}/{name}.parquet"), f"{dst_dir}/{name}.parquet")


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def split_dirs(data_root, tmp_path_factory):
    src = f"{data_root}/sf0.001"
    first = tmp_path_factory.mktemp("first")
    second = tmp_path_factory.mktemp("second")
    for name, col in (("comments", "ingested_at"), ("posts", "snapshot_ts")):
        _split_table(src, str(first), name, 4, col)
    _copy_word_lists(src, str(first))
    return src, str(first), str(second)


def _tables(spark, scratch, table, rows, schema):
    """A folder of tables in which ``table`` is a folder of part files, as clusters write it."""
    spark.createDataFrame(rows, schema).repartition(3).write.mode("append").parquet(f"{scratch}/{table}.parquet")
    return scratch


@pytest.mark.parametrize("runner", ["ingest_comments_incremental", "stream_post_sentiment", "stream_comment_counts_hourly",
                                    "stream_keyword_mentions_daily", "stream_song_mentions_hourly", "stream_upsert_posts",
                                    "stream_trend_tagging"])
def test_tables_stored_as_folders(spark, data_root, scratch, runner):
    src = f"{data_root}/sf0.001"
    for name in ("comments", "posts", "lexicon", "modifiers"):
        spark.read.parquet(f"{src}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    whole = _rows(getattr(runs, runner)(spark, src))
    assert whole and _rows(getattr(runs, runner)(spark, scratch)) == whole


def _comment(name, written, arrived, author="ann"):
    # made-up comments of March 2026; days may have fractions
    start = datetime(2026, 3, 1)
    return (name, "p", "t3_p", author, "a song", 1, "Music", 1772323200.0 + 86400 * written, None, start + timedelta(days=arrived))
