import pytest

from trendlens.operators.sentiment import score_text

BODIES = [
    (None, (0, 1, 0, 0)), ("   ", (0, 1, 0, 0)), ("  ", (0, 1, 0, 0)),
    ("good", (0, 0, 1, 0.4588)), ("very good", (0, 0.233, 0.767, 0.5095)),
    ("not good", (0.713, 0.287, 0, -0.357)), ("GOOD song", (0, 0.211, 0.789, 0.5766)),
    ("good but bad", (0.571, 0.143, 0.286, -0.4588)), ("good!!", (0, 0, 1, 0.555)),
    ("Listening now", (0, 1, 0, 0)),
]


@pytest.fixture
def word_lists(spark):
    # test word lists: values chosen to exercise the rules, not real sentiment strengths
    lexicon = spark.createDataFrame([("good", 2.0), ("great", 3.0), ("bad", -2.0), ("awful", -3.0)],
                                    "token string, valence double")
    modifiers = spark.createDataFrame([("very", "booster", 0.293), ("not", "negator", -0.74)],
                                      "token string, kind string, weight double")
    return lexicon, modifiers


def test_rules(spark, word_lists):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "id int, body string")
    out = {r["id"]: r for r in score_text(df, *word_lists, key=["id"]).collect()}
    for i, (_, expected) in enumerate(BODIES):
        got = (out[i]["neg"], out[i]["neu"], out[i]["pos"], out[i]["compound"])
        assert got == pytest.approx(expected, abs=1e-3), BODIES[i][0]


def test_does_not_depend_on_partitioning(spark, word_lists):
    rows = [(i, b) for i, (b, _) in enumerate(BODIES)] * 3
    df = spark.createDataFrame([(i * 10 + k, b) for k, (i, b) in enumerate(rows)], "id int, body string")
    a = sorted(score_text(df, *word_lists, key=["id"]).collect())
    b = sorted(score_text(df.repartition(5), *word_lists, key=["id"]).collect())
    assert a == b
