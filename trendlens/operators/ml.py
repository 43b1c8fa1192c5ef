"""Engagement classifiers with Spark ML: features, split, imputation, models and metrics.

The model input is the trend/sentiment join with missing values kept. Features are the seven
numeric columns followed by a one-hot encoding of the community. Note that the label
(engagement_label) is a function of score and num_comments, which are features too; the feature
list is a parameter so callers can leave them out.

Everything the fitted forest needs at prediction time (community encoding, training means for
imputation, feature assembly, label names) is stored in one ``PipelineModel``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (IndexToString, OneHotEncoder, SQLTransformer, StringIndexer,
                                StringIndexerModel, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.schemas import NUMERIC_FEATURES

SEED = 42
TEST_FRACTION = 0.25
NUM_TREES = 200
MAX_DEPTH = 20
LR_MAX_ITER = 2000
LR_TOL = 1e-4
# Iterative optimisers run one Spark job per iteration; partitions smaller than this only add
# scheduling overhead to every iteration.
ROWS_PER_TRAINING_PARTITION = 200_000
# A forest does far more work per row, so it is spread from fewer rows on. Every partition sends statistics
# of all tree nodes, so beyond this many partitions only their size grows, up to the rows above.
ROWS_PER_FOREST_PARTITION, MOST_SMALL_PARTITIONS = 10_000, 24
KEY = ["post_id_x", "post_id_y"]
# Stand-in category for a null community; placed last among the categories.
NULL_COMMUNITY = "\u0000null"


def training_partitions(rows: int, kind: str) -> int:
    """Partitions to train on; they depend on the rows alone, since bootstrap samples follow them."""
    small = min(MOST_SMALL_PARTITIONS, -(-rows // ROWS_PER_FOREST_PARTITION)) if kind == "random_forest" else 1
    return max(1, small, -(-rows // ROWS_PER_TRAINING_PARTITION))


# ---- encoding ------------------------------------------------------------------------------------

def community_categories(df: DataFrame, column: str = "subreddit") -> list[str]:
    """Distinct communities in code-point order, plus the null category last when nulls occur.

    The list becomes part of the model, so it is collected; it has one entry per community.
    """
    rows = (df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).select(column)
            .orderBy(F.col(column).asc_nulls_last()).collect())
    labels = [r[0] for r in rows if r[0] is not None]
    if any(r[0] is None for r in rows):
        labels.append(NULL_COMMUNITY)
    return labels


def community_encoder(df: DataFrame, column: str = "subreddit") -> PipelineModel:
    """Fitted one-hot encoding: one 0/1 entry per category; unseen values give all zeros."""
    key = SQLTransformer(statement=(
        f"SELECT *, coalesce({column}, '{NULL_COMMUNITY}') AS _community FROM __THIS__"))
    indexer = StringIndexerModel.from_labels(community_categories(df, column), inputCol="_community",
                                             outputCol="_community_idx", handleInvalid="keep")
    indexed = indexer.transform(key.transform(df.limit(0)))
    onehot = OneHotEncoder(inputCols=["_community_idx"], outputCols=["community_ohe"],
                           dropLast=True).fit(indexed)
    return PipelineModel(stages=[key, indexer, onehot])


def one_hot_community(df: DataFrame, encoder: PipelineModel | None = None) -> DataFrame:
    """Add ``community_vec`` (array<double>) to every row."""
    encoder = encoder or community_encoder(df)
    return encoder.transform(df).withColumn("community_vec", vector_to_array("community_ohe")).drop(
        "_community", "_community_idx", "community_ohe")


# ---- features, split, imputation -----------------------------------------------------------------

def numeric_features(df: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """The numeric features as doubles with missing values as NaN."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float("nan")))
                           for c in features})


def assemble_features(df: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """``features`` array (numeric features, then community entries) and ``label``."""
    encoded = one_hot_community(numeric_features(df, features))
    return encoded.select(*KEY, F.concat(F.array(*features), "community_vec").alias("features"),
                          F.col("engagement_label").alias("label"))


def train_test_split(df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Add ``split``: 'test' for about ``test_fraction`` of rows, decided by a seeded hash of the key.

    The split of a row depends only on its key and the seed, never on order or partitioning.
    """
    bucket = F.pmod(F.xxhash64(*[F.coalesce(F.col(k), F.lit("")) for k in KEY], F.lit(seed)),
                    F.lit(1_000_000))
    return df.withColumn("split", F.when(bucket < int(test_fraction * 1_000_000), "test").otherwise("train"))


def training_means(train: DataFrame, features=NUMERIC_FEATURES) -> dict[str, float]:
    """Mean of the non-missing values of each feature over training rows (0 when none).

    Means are rounded to 12 places, since the last digits of a sum depend on the order of its rows.
    """
    row = train.agg(*[F.round(F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))), 12).alias(c)
                      for c in features]).first()
    return {c: float(row[c]) if row[c] is not None else 0.0 for c in features}


def imputer_stage(means: dict[str, float]) -> SQLTransformer:
    """A pipeline stage replacing null or NaN features with the given training means."""
    cols = ", ".join(
        f"coalesce(nanvl(CAST({c} AS DOUBLE), CAST(NULL AS DOUBLE)), CAST({means[c]!r} AS DOUBLE)) AS {c}"
        for c in means)
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(means)}), {cols} FROM __THIS__")


def impute_mean(df: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """Fill missing numeric features of all rows with the training-split means."""
    means = training_means(df.where(F.col("split") == "train"), features)
    return imputer_stage(means).transform(df)


# ---- models --------------------------------------------------------------------------------------

def _feature_pipeline(train: DataFrame, features) -> PipelineModel:
    encoder = community_encoder(train)
    impute = imputer_stage(training_means(train, features))
    assembler = VectorAssembler(inputCols=list(features) + ["community_ohe"], outputCol="_features")
    return PipelineModel(stages=[*encoder.stages, impute, assembler])


def fit_engagement_model(train: DataFrame, kind: str = "random_forest", features=NUMERIC_FEATURES,
                         seed: int = SEED) -> PipelineModel:
    """Fit a model that maps model-input rows to a ``prediction`` engagement label.

    Categories and training means come from the training rows only, the label set from the
    training labels.
    """
    prep = _feature_pipeline(train, features)
    labels = StringIndexer(inputCol="engagement_label", outputCol="_label",
                           stringOrderType="alphabetAsc").fit(train)
    prepared = labels.transform(prep.transform(train))
    n_train = prepared.count()
    # bootstrap samples follow partitions and row order, so both are made to depend on the rows alone
    prepared = prepared.repartition(training_partitions(n_train, kind), *KEY).sortWithinPartitions(
        *KEY, *features, "_community_idx", "_label").persist()
    if kind == "random_forest":
        est = RandomForestClassifier(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                                     probabilityCol="_prob", rawPredictionCol="_raw",
                                     numTrees=NUM_TREES, seed=seed, featureSubsetStrategy="sqrt",
                                     impurity="gini", bootstrap=True, maxDepth=MAX_DEPTH, maxBins=64,
                                     # speed only: keep each row's node ids between levels and
                                     # split more nodes per pass (same trees)
                                     cacheNodeIds=True, maxMemoryInMB=512)
    elif kind == "logistic_regression":
        est = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                                 probabilityCol="_prob", rawPredictionCol="_raw",
                                 family="multinomial", maxIter=LR_MAX_ITER, elasticNetParam=0.0,
                                 regParam=1.0 / max(n_train, 1), standardization=False, tol=LR_TOL)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    model = est.fit(prepared)
    prepared.unpersist()
    to_label = IndexToString(inputCol="_pred", outputCol="prediction", labels=labels.labels)
    return PipelineModel(stages=[*prep.stages, model, to_label])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """(key..., label, prediction) for every row."""
    return model.transform(df).select(*KEY, F.col("engagement_label").alias("label"), "prediction")


def classification_report(predictions: DataFrame, model_name: str) -> DataFrame:
    """Precision, recall, F1 and support per class seen in the labels, plus macro and weighted means.

    A zero denominator gives 0. ``accuracy`` is repeated on every row.
    """
    pairs = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    truth = pairs.groupBy("label").agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    hits = pairs.where(F.col("label") == F.col("prediction")).select("label", F.col("n").alias("tp"))
    per_class = (truth.join(predicted, "label", "left").join(hits, "label", "left")
                 .select(F.col("label").alias("class"), F.col("support").cast("long").alias("support"),
                         F.coalesce("tp", F.lit(0)).cast("double").alias("tp"),
                         F.coalesce("predicted", F.lit(0)).cast("double").alias("predicted")))
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support").cast("double")), F.lit(0.0))
    per_class = per_class.select("class", "support", "tp", precision.alias("precision"),
                                 recall.alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    per_class = per_class.withColumn("f1", f1)
    # one aggregate row with two numbers, read on the driver
    totals = per_class.agg(F.sum("support").alias("total"), F.sum("tp").alias("correct")).first()
    accuracy = (float(totals["correct"]) / totals["total"]) if totals["total"] else 0.0
    macro = per_class.agg(F.lit("macro avg").alias("class"), F.sum("support").alias("support"),
                          F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                          F.avg("f1").alias("f1"))
    w = F.col("support").cast("double")
    weighted = per_class.agg(
        F.lit("weighted avg").alias("class"), F.sum("support").alias("support"),
        *[F.coalesce(F.try_divide(F.sum(F.col(m) * w), F.sum(w)), F.lit(0.0)).alias(m)
          for m in ("precision", "recall", "f1")])
    rows = (per_class.select("class", "precision", "recall", "f1", "support")
            .unionByName(macro.select("class", "precision", "recall", "f1", "support"))
            .unionByName(weighted.select("class", "precision", "recall", "f1", "support")))
    return rows.select(F.lit(model_name).alias("model"), "class", "precision", "recall", "f1",
                       F.col("support").cast("long").alias("support"), F.lit(accuracy).alias("accuracy"))
