"""Related songs and emerging words against plain counting; all posts and comments are made up."""

import math
import random
import string
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from trendlens.operators.songs import related_songs, song_leaders, song_spread, weekly_song_chart
from trendlens.operators.words import discussion_words, distinct_words, emerging_words

MENTION = "song string, user string, subreddit string, created_utc double"
MONDAY = datetime(2026, 3, 2, tzinfo=timezone.utc).timestamp()
DAY = 86400


def test_related_songs(spark):
    rng = random.Random(1)
    rows = [(f"s{int(rng.paretovariate(0.7)) % 30}", f"u{rng.randrange(40)}", "Music", 0.0) for _ in range(400)]
    rows += [(f"s{k}", "bot", "Music", 0.0) for k in range(40)] + [("s1", name, "Music", 0.0) for name in (None, "", "[deleted]")] + [("alone", "one", "Music", 0.0)]
    users = defaultdict(set)
    for song, user, *_ in rows:
        if user not in (None, "", "[deleted]"):
            users[song].add(user)
    want = set()
    for song, own in users.items():
        near = sorted((-len(own & x) / len(own | x), -len(own & x), other) for other, x in users.items() if other != song and own & x)
        want |= {(song, k + 1, other, -common, -similarity) for k, (similarity, common, other) in enumerate(near[:10])}
    assert {tuple(r) for r in related_songs(spark.createDataFrame(rows, MENTION)).collect()} == want


def test_words_lose_punctuation_at_their_ends_only(spark):
    texts = ["\"it's\" (new) new!! -- a-b ...c", "", "!" * 20_000 + "x" + "?" * 20_000 + "y", "é. é"]
    got = [r[0] for r in spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k long, t string").orderBy("k").select(distinct_words("t")).collect()]
    assert got == [["it's", "new", "a-b", "c"], [], ["x" + "?" * 20_000 + "y"], ["é"]]
    assert all(w == w.strip(string.punctuation) for words in got for w in words)


def test_emerging_words(spark):
    rng = random.Random(2)
    texts = [(MONDAY + DAY * (7 * week + rng.random() * 7), sorted({f"w{int(rng.paretovariate(0.5 + week / 5)) % 50}" for _ in range(5)})) for week in (0, 1, 3) for _ in range(80)]
    texts += [(MONDAY, []), (MONDAY + 8 * DAY, [])]
    weeks = defaultdict(list)
    for at, words in texts:
        weeks[date(2026, 3, 2) + timedelta(weeks=int((at - MONDAY) // (7 * DAY)))].append(words)
    want, earlier, before = {}, Counter(), 0
    for week in sorted(weeks):
        counts, size = Counter(w for words in weeks[week] for w in words), len(weeks[week])
        found = []
        for word, n in counts.items():
            if before and n / size > earlier[word] / before:
                cells = [(n, size, 1), (size - n, size, 0), (earlier[word], before, 1), (before - earlier[word], before, 0)]
                rows = {1: n + earlier[word], 0: size + before - n - earlier[word]}
                found.append((-2 * sum(o * math.log(o * (size + before) / (rows[r] * c)) for o, c, r in cells if o), word, n, earlier[word]))
        want |= {(week, word): (n, e, pytest.approx(-s)) for s, word, n, e in sorted(found)[:7]}
        earlier += counts
        before += size
    got = emerging_words(spark.createDataFrame(texts, "created_utc double, words array<string>"), top=7).collect()
    assert {(r.week, r.word): (r.texts, r.earlier, r.strength) for r in got} == want
    assert all([r.rank for r in sorted(got, key=lambda r: r.rank) if r.week == week] == list(range(1, 8)) for week in {r.week for r in got})


def test_words_of_newest_versions(spark, data_root):
    posts, comments = (spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("posts", "comments"))
    rows = discussion_words(posts, comments).count()
    assert rows == posts.select("post_id").distinct().count() + comments.select("comment_id").distinct().count()


def test_charts_by_hand(spark):
    rows = [("a", "ann", "Music", MONDAY), ("a", "bob", "Pop", MONDAY + 3600), ("b", "bob", "Pop", MONDAY + 7200),
            ("b", "ann", "Pop", MONDAY + 7 * DAY), ("b", "eve", "Music", MONDAY + 7 * DAY), ("a", "ann", None, MONDAY + 13.9 * DAY), ("a", "eve", "Pop", MONDAY + 21 * DAY)]
    table = spark.createDataFrame(rows, MENTION)
    chart = {(r.week.day, r.song): (r.mentions, r["rank"], r.previous_rank, r.best_rank, r.weeks) for r in weekly_song_chart(table).collect()}
    assert chart == {(2, "a"): (2, 1, None, 1, 1), (2, "b"): (1, 2, None, 2, 1), (9, "b"): (2, 1, 2, 1, 2), (9, "a"): (1, 2, 1, 1, 2), (23, "a"): (1, 1, None, 1, 3)}
    spread = {(r.song, r.subreddit): (r.mentions, r.position, r.delay_hours) for r in song_spread(table).collect()}
    assert spread == {("a", "Music"): (1, 1, 0), ("a", "Pop"): (2, 2, 1), ("b", "Pop"): (2, 1, 0), ("b", "Music"): (1, 2, 166)}
    leaders = {r.user: (r.songs, r.started, r.followers) for r in song_leaders(table).collect()}
    assert leaders == {"ann": (2, 1, 2), "bob": (2, 1, 3), "eve": (2, 0, 0)}
