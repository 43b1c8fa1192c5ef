import random

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table from texts; ids count from 0 unless rows are (id, text) pairs."""
    def make(texts, lang="en", source="a"):
        rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    return make


@pytest.fixture
def words():
    """Random made-up words, the same in every run."""
    rng = random.Random(5)
    return lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]

