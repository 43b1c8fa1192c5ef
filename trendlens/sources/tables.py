"""Reading the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` of a folder with its declared schema.

    ``fmt`` "parquet" reads ``<tables_dir>/<name>.parquet``; "csv" reads the header-CSV folder
    ``<tables_dir>/<name>`` (as written by ``stage_io.write_csv``). Only the columns a query uses
    are read and filters are pushed into the scan, as the optimizer decides from the lazy plan.
    A missing table raises ``FileNotFoundError``.
    """
    from pyspark.errors import AnalysisException
    try:
        if fmt == "csv":
            from trendlens.sources.stage_io import read_csv
            return read_csv(spark, f"{tables_dir.rstrip('/')}/{name}", TABLES[name])
        return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise FileNotFoundError(f"table {name!r} not found in {tables_dir}") from err
        raise


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def posts(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "posts")

    def comments(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "comments")

    def threads(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "threads")

    def recrawls(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "recrawls")

    def lexicon(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "lexicon")

    def modifiers(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "modifiers")
