"""Training and using the engagement classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators import forecast as FC
from trendlens.operators import ml as M
from trendlens.session import cut_lineage

MODELS = ("random_forest", "logistic_regression")


def split_model_input(joined: DataFrame) -> DataFrame:
    """Model input rows with their train/test split, materialised once for both models."""
    return cut_lineage(M.train_test_split(joined))


def train_models(joined: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Fit both models on the training split, report hold-out metrics, and save the forest.

    Returns one row per (model, class) with precision, recall, f1, support and accuracy.
    """
    rows = split_model_input(joined)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    reports = []
    for kind in MODELS:
        model = M.fit_engagement_model(train, kind)
        if kind == "random_forest" and model_dir is not None:
            model.write().save(model_dir)
        reports.append(M.classification_report(cut_lineage(M.predict(model, test)), kind))
    out = reports[0]
    for extra in reports[1:]:
        out = out.unionByName(extra)
    return out


def save_forest(joined: DataFrame, model_dir: str) -> None:
    """Fit only the random forest on the training split and save it."""
    train = split_model_input(joined).where(F.col("split") == "train")
    M.fit_engagement_model(train, "random_forest").write().save(model_dir)


def predictions_on_test(joined: DataFrame, kind: str) -> DataFrame:
    """Fit one model on the training split and predict the test split."""
    rows = split_model_input(joined)
    model = M.fit_engagement_model(rows.where(F.col("split") == "train"), kind)
    return M.predict(model, rows.where(F.col("split") == "test"))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_with_saved_model(model_dir: str, joined: DataFrame) -> DataFrame:
    """Predict an engagement label for every model-input row with a saved forest."""
    return M.predict(load_model(model_dir), joined)


def forecast_engagement(posts: DataFrame, model_dir: str) -> DataFrame:
    """Forecast the final engagement level of the newest quarter of posts from their first sighting.

    The model is fitted on the posts seen earlier, saved to ``model_dir`` and read back. Returns post_id,
    first_label, label and prediction; no row without posts that were seen in two snapshots.
    """
    sightings = cut_lineage(FC.first_sightings(posts))
    until = FC.split_time(sightings)
    if until is None:
        return sightings.select("post_id", "first_label", "label", F.lit("LOW").alias("prediction"))
    FC.fit_forecast(sightings.where(F.col("snapshot_ts") <= until)).write().save(model_dir)
    return load_model(model_dir).transform(sightings.where(F.col("snapshot_ts") > until)).select(
        "post_id", "first_label", "label", "prediction")
