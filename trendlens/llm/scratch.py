"""Tables that a job writes for its own later steps, in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trendlens.session import checkpoint_dir


class Scratch:
    """A new folder under ``spark.checkpoint.dir`` for one run of one job.

    A written table survives lost executors, is computed once, and tells the planner its size.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self.made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads it."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this object has written and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name in self.made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self.made.discard(name)
