from pyspark.sql import functions as F

from trendlens.plans.quality import write_validated_posts
from trendlens.sources.tables import Tables


def test_every_record_is_accepted_or_quarantined_and_counted(spark, data_root, scratch):
    posts = Tables(spark, f"{data_root}/sf0.001").posts()
    # made up for the test: every tenth record has lost its permalink
    posts = posts.withColumn("permalink", F.when(F.pmod(F.xxhash64("post_row_id"), F.lit(10)) > 0, F.col("permalink")))
    paths = write_validated_posts(posts, f"{scratch}/validated")
    accepted, quarantine, log = (spark.read.parquet(paths[name]) for name in ("accepted", "quarantine", "run_log"))
    assert [tuple(r) for r in log.select("accepted", "quarantined").collect()] == [(accepted.count(), quarantine.count())]
    assert quarantine.where("permalink is null and reason is not null").count() == posts.where("permalink is null").count() > 0
    assert accepted.where("permalink is null").isEmpty()
    assert accepted.count() + quarantine.count() == posts.count()
