import pytest
from pyspark.sql import functions as F

from trendlens.functions import engagement as E
from trendlens.functions import text as T

CASES = [
    ('<b>"Blue Door"</b>\n BY  Ana Lee, live', '"blue door" by ana lee, live', "blue door", "ana lee", "", True),
    ("Trending: a new hit", "trending: a new hit", None, None, "trend, trending, hit, new hit", True),
    ("White photo", "white photo", None, None, "hit, hot", True),
    ("Lullaby - Side A", "lullaby - side a", None, "- side a", "", False),
    ("“Curly” from Zoé", "“curly” from zoé", None, "zo", "", False),
    ('say " " now', 'say " " now', "", None, "", True),
    ("a<i\nb>c<i\rb>d", "a<i b>cd", None, None, "", False),
    (" R&amp;B\tmix ", "r&amp;b mix", None, None, "", False),
    (None, "", None, None, "", False),
]


def test_clean_extract_and_tag(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    out = (df.withColumn("clean", T.clean_text("t"))
             .withColumn("song", T.extract_song("clean"))
             .withColumn("artist", T.extract_artist("clean"))
             .withColumn("kw", T.trend_keywords("clean"))
             .orderBy("i").collect())
    for row, (_, clean, song, artist, kw, kept) in zip(out, CASES):
        assert row["clean"] == clean
        assert row["song"] == song
        assert row["artist"] == artist
        assert row["kw"] == kw
        assert (row["song"] is not None or row["kw"] != "") == kept


def test_clean_text_laws_on_unicode_space(spark):
    # non-ASCII spaces and separators all collapse to one space
    raw = "A  B\u001cC\u0085D　 E"
    row = spark.createDataFrame([(raw,)], "t string").select(T.clean_text("t").alias("c")).first()
    assert row["c"] == "a b c d e"


@pytest.mark.parametrize("score,comments,label,value", [
    (501, 0, "TRENDING", 350.7), (0, 201, "TRENDING", 60.3), (500, 200, "EMERGING", 410.0),
    (0, 81, "EMERGING", 24.3), (200, 80, "STABLE", 164.0), (50, 80, "LOW", 59.0),
    (None, 201, "TRENDING", None), (None, None, "LOW", None),
])
def test_engagement(spark, score, comments, label, value):
    row = (spark.createDataFrame([(score, comments)], "score long, num_comments long")
           .select(E.engagement_label().alias("l"), E.engagement_score().alias("s")).first())
    assert row["l"] == label
    assert (row["s"] is None) if value is None else row["s"] == pytest.approx(value)


def test_permalink_and_sentiment_label(spark):
    df = spark.createDataFrame([(" /r/a/b/ ", 0.1), ("https://x/y", -0.1), (None, 0.104), ("x", -0.105)],
                               "p string, c double")
    rows = df.select(E.normalize_permalink("p").alias("p"), E.sentiment_label("c").alias("l")).collect()
    assert [r["p"] for r in rows] == ["https://www.reddit.com/r/a/b/", "https://x/y", "", "x"]
    assert [r["l"] for r in rows] == ["neutral", "neutral", "positive", "negative"]


def test_whole_word_options(spark):
    df = spark.createDataFrame([("white photo by ana",), ("baby shark hit",), ("a hit from bo",)], "t string")
    rows = df.select(T.trend_keywords("t", whole_word=True).alias("k"),
                     T.extract_artist("t", whole_word=True).alias("a"),
                     T.extract_artist("t").alias("a_any")).collect()
    assert [r.k for r in rows] == ["", "hit", "hit"]
    assert [r.a for r in rows] == ["ana", None, "bo"]
    assert rows[1].a_any == "shark hit"
