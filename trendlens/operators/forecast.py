"""Forecasting which engagement level a post will reach, from the first listing that shows it.

The forecast is learned from posts that were first seen earlier and applied to later ones, as in
daily use. A fitted model takes plain listing records, so it can label a post the moment it appears.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions.engagement import engagement_label

SEED = 42
#: Share of posts, by the time they were first seen, that the model is fitted on.
FIT_SHARE = 0.75
NUM_TREES, MAX_DEPTH, MIN_ROWS_PER_LEAF = 100, 8, 5
ROWS_PER_PARTITION = 200_000
LABELS = ("TRENDING", "EMERGING", "STABLE", "LOW")
#: What a listing record tells about a post's future. Missing numbers are -1, which no real value of these is.
FEATURES = {
    "_votes": "ln(1 + greatest(score, 0))",
    "_comments": "ln(1 + greatest(num_comments, 0))",
    "_hours": "ln(1 + greatest(unix_seconds(timestamp(snapshot_ts)) - created_utc, 0) / 3600)",
    "_votes_per_hour": "ln(1 + greatest(score, 0) / (0.1 + greatest(unix_seconds(timestamp(snapshot_ts)) - created_utc, 0) / 3600))",
    "_comments_per_hour": "ln(1 + greatest(num_comments, 0) / (0.1 + greatest(unix_seconds(timestamp(snapshot_ts)) - created_utc, 0) / 3600))",
    "_rank": "ln(1 + greatest(listing_rank, 0))",
}
RECORD = ("snapshot_ts", "post_row_id", "score", "num_comments", "created_utc", "listing_rank")


def first_sightings(posts: DataFrame) -> DataFrame:
    """The first record of every post seen in two or more snapshots, with ``first_label`` and ``label``.

    ``label`` is the engagement level of the post's last record, ``first_label`` that of its first; of
    records of one snapshot, the greatest ``post_row_id`` counts. Records meet by partial aggregation, so a
    post that stands in every listing costs no more than others.
    """
    rows = posts.select("post_id", *RECORD)
    values = F.struct(*RECORD)
    seen = rows.groupBy("post_id").agg(
        F.min_by(values, F.struct("snapshot_ts", -F.col("post_row_id"))).alias("first"),
        F.max_by(F.struct("score", "num_comments"), F.struct("snapshot_ts", "post_row_id")).alias("last"),
        F.max("snapshot_ts").alias("until"))
    return seen.where(F.col("first.snapshot_ts") < F.col("until")).select(
        "post_id", "first.*", engagement_label(F.col("first.score"), F.col("first.num_comments")).alias("first_label"),
        engagement_label(F.col("last.score"), F.col("last.num_comments")).alias("label"))


def split_time(sightings: DataFrame, share: float = FIT_SHARE):
    """The earliest snapshot by which at least ``share`` of all posts had been seen first; None without posts.

    The table of counts has one row per snapshot, so its size follows the time covered, not the posts.
    """
    counts = sightings.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("n"))
    running, total = Window.orderBy("snapshot_ts").rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    reached = counts.select("snapshot_ts", (F.sum("n").over(running) >= share * F.sum("n").over(total)).alias("enough"))
    return reached.where("enough").agg(F.min("snapshot_ts")).first()[0]


def fit_forecast(sightings: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit a forest that maps listing records to ``prediction``, one of the four engagement levels.

    The same rows give the same model in any order and partitioning.
    """
    columns = ", ".join(f"coalesce(CAST({rule} AS DOUBLE), -1D) AS {name}" for name, rule in FEATURES.items())
    prepare = [SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"), VectorAssembler(inputCols=list(FEATURES), outputCol="_features")]
    labels = StringIndexerModel.from_labels(list(LABELS), inputCol="label", outputCol="_label")
    rows = labels.transform(PipelineModel(stages=prepare).transform(sightings)).select("post_id", "_features", "_label")
    # the forest's random samples follow partitions and the order of rows
    parts = max(1, -(-sightings.count() // ROWS_PER_PARTITION))
    rows = rows.repartition(parts, "post_id").sortWithinPartitions("post_id").persist()
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_level", probabilityCol="_chances", rawPredictionCol="_votes_of_trees",
        numTrees=NUM_TREES, maxDepth=MAX_DEPTH, minInstancesPerNode=MIN_ROWS_PER_LEAF, maxBins=64, featureSubsetStrategy="all", seed=seed).fit(rows)
    rows.unpersist()
    return PipelineModel(stages=[*prepare, forest, IndexToString(inputCol="_level", outputCol="prediction", labels=list(LABELS))])
