"""Session construction, lineage cutting and output folders.

Library functions receive a ``SparkSession`` and never reconfigure it. ``build_session`` is a
convenience for command-line use and tests; on a cluster, pass the session the platform provides.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are written for: adaptive execution (runtime broadcast decisions, partition
#: coalescing and skewed-join splitting), UTC session time and Arrow transfer for the few
#: pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # remove this application's checkpoint files once nothing references them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "trendlens",
                  shuffle_partitions: int = 8, driver_memory: str = "16g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Iterative jobs cut lineage there. The folder must be on storage every executor can reach, so
    the library never invents a machine-local default.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if directory is None:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running "
            "iterative or streaming jobs")
    return directory


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return a DataFrame reading it.

    Reliable checkpoints survive executor loss, unlike local checkpoints; the output partitioning
    is kept, so a later join on the same keys does not shuffle again.
    """
    from pyspark import StorageLevel
    checkpoint_dir(df.sparkSession)
    # Cache first: writing a reliable checkpoint is a second job over the same data, which would
    # otherwise recompute the whole plan.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def output_root(spark: SparkSession) -> str:
    """Default folder for stage tables: ``trendlens.output.dir`` or a folder under the checkpoint dir."""
    root = spark.conf.get("trendlens.output.dir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/trendlens-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` (never reused, so runs do not clobber each other)."""
    return f"{output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
