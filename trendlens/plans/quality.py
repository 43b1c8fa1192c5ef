"""Validation of listing records with a quarantine for records missing required fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.sources.posts import validate_posts


def write_validated_posts(posts: DataFrame, out_dir: str) -> dict:
    """Write the validity table, accepted records and quarantined records (with their reason).

    The validity table is written once and both outputs are filtered from it, so the checks run
    one time. ``run_log`` gets one row with the numbers of accepted and quarantined records.
    Returns the paths.
    """
    spark = posts.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("validity", "accepted", "quarantine", "run_log")}
    validity = validate_posts(posts)
    validity.write.parquet(paths["validity"])
    checked = spark.read.parquet(paths["validity"])
    tagged = posts.join(checked.select("post_row_id", "valid", "reason"), "post_row_id")
    tagged.where("valid").drop("valid", "reason").write.parquet(paths["accepted"])
    tagged.where(~F.col("valid")).drop("valid").write.parquet(paths["quarantine"])
    checked.agg(F.count(F.when(F.col("valid"), True)).alias("accepted"),
                F.count(F.when(~F.col("valid"), True)).alias("quarantined")).write.parquet(paths["run_log"])
    return paths
