"""Stage tables as header CSV: writing and reading back without losing rows or values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",           # embedded separators, quotes and line breaks stay inside quotes
    "escape": '"',                # RFC 4180: a quote inside a value is doubled
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",          # values may span lines
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV into a new folder (an existing folder is an error, never replaced)."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV with a declared schema (no inference pass)."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_csv_as_text(spark, path: str, columns: list[str]) -> DataFrame:
    """Read header CSV with every column as a string."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return it read back as text, columns in the same order."""
    write_csv(df, path)
    return read_csv_as_text(df.sparkSession, path, df.columns)
