from datetime import datetime, timedelta

from pyspark.sql import functions as F

from trendlens.operators.forecast import first_sightings, split_time
from trendlens.plans import runs
from trendlens.plans.training import forecast_engagement
from trendlens.schemas import POSTS


def _post(row, post, hour, score, comments=1):
    seen = datetime(2026, 3, 1) + timedelta(hours=hour)
    return (row, post, "Music", "title", None, "ann", score, comments, 1772323200.0, "u", "/r/p/", 1, seen)


def test_first_and_last_record_of_a_post(spark):
    rows = [_post(1, "p", 1, 10), _post(2, "p", 1, 60), _post(3, "p", 2, 900), _post(4, "p", 2, None, None), _post(5, "once", 1, 5),
            _post(6, "twice in one listing", 1, 5), _post(7, "twice in one listing", 1, 5), _post(8, "q", 3, None), _post(9, "q", 4, 201)]
    found = {r.post_id: (r.post_row_id, r.first_label, r.label) for r in first_sightings(spark.createDataFrame(rows, POSTS)).collect()}
    assert found == {"p": (2, "STABLE", "LOW"), "q": (8, "LOW", "EMERGING")}


def test_split_holds_three_quarters_of_the_posts(spark):
    def split(*hours):
        found = split_time(spark.createDataFrame([(datetime(2026, 3, 1, h),) for h in hours], "snapshot_ts timestamp_ntz"))
        return found and found.hour
    assert [split(1, 2, 3, 4), split(1, 2, 3, 4, 5), split(1, 1, 1, 1, 2), split(7), split()] == [3, 4, 1, 7, None]


def test_forecast_beats_the_first_label_in_any_row_order(spark, data_root, scratch):
    posts = spark.read.parquet(f"{data_root}/sf0.1/posts.parquet")
    rows = forecast_engagement(posts, f"{scratch}/one").collect()
    again = forecast_engagement(posts.orderBy(F.rand(1)).repartition(7), f"{scratch}/two").collect()
    assert sorted(rows) == sorted(again) and len(rows) > 1000
    assert {r.prediction for r in rows} <= {"TRENDING", "EMERGING", "STABLE", "LOW"}
    right, as_first = (sum(getattr(r, c) == r.label for r in rows) for c in ("prediction", "first_label"))
    assert right > as_first


def test_nothing_to_learn_from(spark, scratch):
    once = spark.createDataFrame([_post(1, "p", 1, 10)], POSTS)
    assert forecast_engagement(once, f"{scratch}/none").count() == 0


def test_runner_keeps_posts_with_missing_values(spark, data_root):
    rows = runs.forecast_engagement(spark, f"{data_root}/odd").collect()
    assert rows and all(r.prediction for r in rows)
