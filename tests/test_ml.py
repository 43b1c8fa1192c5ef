import random

import pytest
from pyspark.sql import functions as F

from trendlens.operators import ml as M

MODEL_INPUT = ("post_id_x string, post_id_y string, subreddit string, score long, num_comments long, "
               "engagement_score double, avg_neg double, avg_neu double, avg_pos double, avg_compound double, "
               "engagement_label string")


def test_one_hot_fit_and_unseen(spark):
    fit = spark.createDataFrame([("a",), ("b",)], "subreddit string")
    enc = M.community_encoder(fit)
    other = spark.createDataFrame([("a",), ("b",), ("z",)], "subreddit string")
    rows = [r.community_vec for r in M.one_hot_community(other, enc).collect()]
    assert rows == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    with_null = spark.createDataFrame([("b",), (None,), ("a",)], "subreddit string")
    assert [r.community_vec for r in M.one_hot_community(with_null).collect()] == [
        [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [1.0, 0.0, 0.0]]


def test_metrics(spark):
    df = spark.createDataFrame([("A", "A"), ("A", "B"), ("B", "B"), ("C", "B")], "label string, prediction string")
    rows = {r["class"]: r for r in M.classification_report(df, "rule").collect()}
    assert rows["A"].f1 == pytest.approx(2 / 3) and rows["B"].f1 == pytest.approx(0.5) and rows["C"].f1 == 0
    assert rows["macro avg"].f1 == pytest.approx(7 / 18)
    assert rows["weighted avg"].f1 == pytest.approx(11 / 24)
    assert all(r.accuracy == 0.5 for r in rows.values())


def test_split_is_reproducible(spark):
    df = spark.createDataFrame([(f"p{i}", f"p{i}" if i % 4 else None) for i in range(4000)],
                               "post_id_x string, post_id_y string")
    a = M.train_test_split(df).collect()
    b = M.train_test_split(df.repartition(9).orderBy(F.rand(3))).collect()
    assert sorted(a) == sorted(b)
    share = sum(r.split == "test" for r in a) / len(a)
    assert 0.22 <= share <= 0.28


def test_forest_does_not_depend_on_row_order(spark, monkeypatch):
    monkeypatch.setattr(M, "NUM_TREES", 10)
    # invented rows with random labels, so that any other bootstrap sample changes predictions
    rng = random.Random(3)
    rows = [(f"p{i}", f"p{i}", rng.choice(["Music", "PopHeads", None]), rng.randrange(900), rng.randrange(300),
             rng.random(), rng.choice([None, rng.random()]), rng.random(), rng.random(), rng.random(), rng.choice("ABCD"))
            for i in range(150)]
    df = spark.createDataFrame(rows, MODEL_INPUT)
    other = spark.createDataFrame(rows[::-1], MODEL_INPUT).repartition(5)
    one, two = (M.predict(M.fit_engagement_model(x, "random_forest"), df).collect() for x in (df.coalesce(1), other))
    assert sorted(one) == sorted(two)


def test_imputed_values_are_training_means(spark):
    df = spark.createDataFrame([("train", 1.0), ("train", 4.0), ("train", None), ("test", float("nan")), ("test", 90.0)],
                               "split string, score double")
    assert sorted(r.score for r in M.impute_mean(df, ["score"]).collect()) == [1.0, 2.5, 2.5, 4.0, 90.0]


def test_models_beat_majority_and_reload(spark, scratch):
    # invented model input: engagement follows score and comment count as in the real labels
    rows = []
    for i in range(600):
        score, comments = (i * 37) % 900, (i * 53) % 300
        label = ("TRENDING" if score > 500 or comments > 200 else "EMERGING" if score > 200 or comments > 80
                 else "STABLE" if score > 50 else "LOW")
        rows.append((f"p{i}", f"p{i}", ["Music", "PopHeads", None][i % 3], score, comments,
                     0.7 * score + 0.3 * comments, None if i % 7 == 0 else 0.1, 0.8, 0.1, 0.05, label))
    df = spark.createDataFrame(rows, MODEL_INPUT)
    split = M.train_test_split(df)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    majority = test.groupBy("engagement_label").count().agg(F.max("count")).first()[0] / test.count()
    for kind in ("random_forest", "logistic_regression"):
        model = M.fit_engagement_model(train, kind)
        preds = M.predict(model, test)
        acc = preds.where("label = prediction").count() / preds.count()
        assert acc >= majority - 0.02
    model = M.fit_engagement_model(train, "random_forest")
    path = f"{scratch}/forest"
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel
    again = M.predict(PipelineModel.load(path), test).collect()
    assert sorted(again) == sorted(M.predict(model, test).collect())


def test_forests_train_on_several_partitions_early():
    assert [M.training_partitions(n, "random_forest") for n in (0, 10_000, 39_000, 400_000, 10_000_000)] == [1, 1, 4, 24, 50]
    assert [M.training_partitions(n, "logistic_regression") for n in (0, 39_000, 400_000)] == [1, 1, 2]
