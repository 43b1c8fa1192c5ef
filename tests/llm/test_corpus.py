"""Packing, mixing, models, fingerprints, personal data and token totals on small tables."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendlens.llm.fingerprints import add_fingerprints, decode_fingerprint, winnow
from trendlens.llm.jobs import personal_data
from trendlens.llm.language import UNDETERMINED, fit_languages, identify_languages, is_sampled, keep_identified, sample_texts
from trendlens.llm.mixing import first_words, mix_sources, source_targets, word_count
from trendlens.llm.packing import pack_documents, plan_tails
from trendlens.llm.private_data import KINDS, find_known, find_private_data, mask_private_data
from trendlens.llm.quality import fit_quality, fit_trees, score_quality
from trendlens.llm.scratch import Scratch
from trendlens.llm.token_rollups import commit_changes, count_tokens, current_totals

ODD = [None, "", " \t\n", "x", "1 2 3", "é ß 漢字 \U0001F600 \u00a0 y", "<|endoftext|> z", "long " * 60_000]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_keeps_every_token_once(documents, words, tokenizer):
    texts = [*ODD, *(" ".join(words(n)) for n in range(0, 900, 9)), *["same text"] * 40]
    rows = pack_documents(documents(texts), tokenizer).collect()
    encoding, pieces, sequences = Tokenizer.from_file(tokenizer), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for k, text in enumerate(texts):
        ids = np.array(encoding.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted(pieces[k], key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == ids.tobytes() and {r.doc_tokens for r in own} == {len(ids)}
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
    sizes = []
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        sizes.append(sum(r.length for r in own))
    assert max(sizes) == 1024 and sum(s < 1024 for s in sizes) <= 1
    assert pack_documents(documents([]), tokenizer).count() == 0


def test_plan_covers_no_tail_twice():
    histogram = np.random.default_rng(3).integers(0, 40, 256)
    rows, covered, sequences = plan_tails(histogram)
    filled = Counter()
    for length, _, times, first, _ in rows:
        for k in range(times):
            filled[first + k] += length
    assert set(filled.values()) == {256} and len(filled) == sequences
    assert (covered[1:] <= histogram[1:]).all() and covered.sum() > 0.8 * histogram[1:].sum()


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 400), (None, 90), ("", 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # weights: '' 5, a 2, b 1, c 5, null 2; '' and a are full, and 970 words go to the other three
    assert got == {"": 0, "a": 30, "b": pytest.approx(970 / 8), "c": pytest.approx(5 * 970 / 8), None: pytest.approx(2 * 970 / 8)}


def test_mix_meets_targets_and_repeats(spark, documents, words):
    rows = [(k, "abc"[k % 3] if k % 10 else None, k % 17, 2.0 if k % 2 else None) for k in range(600)] + [(5, "a", None, 1.0)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double").repartition(4)
    got = mix_sources(table).collect()
    assert len(got) == 601 and all(0 <= r.taken <= 3 * r.size for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(mix_sources(table.repartition(7)).collect(), key=str) == sorted(got, key=str)
    assert mix_sources(table.limit(0)).count() == 0
    counts = documents(ODD).select("doc_id", word_count(F.col("text")).alias("n")).collect()
    assert [r.n for r in sorted(counts)] == [0, 0, 0, 1, 3, 6, 2, 60_000]  # a no-break space is a word


def test_first_words_keep_the_text_between(documents):
    table = documents(["a  b\tc d", " \n a b  c", "long " * 60_000])
    got = table.select("doc_id", first_words(F.col("text"), F.when(F.col("doc_id") < 2, 2).otherwise(59_000)).alias("t")).collect()
    assert {r.doc_id: r.t for r in got} == {0: "a  b", 1: " \n a b", 2: ("long " * 59_000).strip()}


def test_better_documents_are_sampled_more_often(spark):
    table = spark.range(4000).selectExpr("id as doc_id", "if(id < 2000, 'a', 'b') as source", "1L as size", "if(id % 2 = 0, 4.0, 1.0) as quality")
    got = mix_sources(table, weights=(1, 4)).where("source = 'a' and taken > 0").groupBy(F.col("doc_id") % 2).count().collect()
    got = dict(map(tuple, got))
    assert got[0] > 2 * got[1]


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((3000, 4))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = fit_trees(x[:2000], y[:2000])
    assert ((model.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95


def test_quality_of_held_out_texts(spark, documents, words):
    texts = [" ".join(words(60)) if k % 3 else " ".join(w + "###" for w in words(60)).upper() for k in range(300)] + ODD
    table = documents(texts)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(201, None), (9999, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(table, fit_quality(table, labels)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] > 0.5) == (k % 3 > 0) for k in range(200, 300))
    assert {r.score for r in score_quality(table, fit_quality(table, labels.limit(0))).collect()} == {0.5}
    assert score_quality(documents([]), fit_quality(table, labels)).count() == 0


def test_language_of_held_out_texts(documents):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ber", "ung", "ei"], None: ["xq"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40))
    known = documents([text("aa") for _ in range(30)], lang="aa").union(documents([text("bb") for _ in range(30)], lang="bb")).union(
        documents([text(None)], lang=None))
    model = fit_languages(sample_texts(known))
    assert model.languages == ["aa", "bb"]
    got = {r.doc_id: r for r in identify_languages(documents([text("aa"), text("bb") * 30, *ODD]), model).collect()}
    assert (got[0].lang_pred, got[1].lang_pred) == ("aa", "bb") and got[0].score > 0.99
    assert [got[2 + k].lang_pred == UNDETERMINED for k in range(len(ODD))] == [True, True, True, False, True, False, False, False]
    kept = keep_identified(documents([text("bb"), *ODD], lang=None), model).collect()
    assert len(kept) == 5 and {r.lang for r in kept if r.doc_id == 0} == {"bb"}
    # a clear text gets its own language, one letter that no language has keeps the given one
    relabelled = keep_identified(documents([text("aa"), text("bb"), "z"], lang="bb"), model).collect()
    assert {r.doc_id: r.lang for r in relabelled} == {0: "aa", 1: "bb", 2: "bb"}
    nothing = fit_languages(sample_texts(known.limit(0)))
    assert {r.lang_pred for r in identify_languages(documents(["a b"]), nothing).collect()} == {UNDETERMINED}


@pytest.mark.parametrize("size", [0, 1, 4, 5, 6, 11, 12, 90])
def test_winnowing_keeps_the_rightmost_least_hash(size):
    rng = random.Random(size)
    text = "".join(rng.choice("abé\U0001F600") for _ in range(size))
    hashes, positions = winnow(text, 5, 7)
    gram = min(5, size)
    all_hashes = [int(winnow(text[k:k + gram], 5, 7)[0][0]) for k in range(size - gram + 1)] if size else []
    width = min(7, len(all_hashes))
    want = sorted({max(j for j in range(k, k + width) if all_hashes[j] == min(all_hashes[k:k + width])) for k in range(len(all_hashes) - width + 1)}) if size else []
    assert positions.tolist() == want and hashes.tolist() == [all_hashes[k] for k in want]


def test_fingerprints_share_what_texts_share(spark, words):
    passage = " ".join(words(40))
    rows = [(1, passage + " ".join(words(50)), " ".join(words(60)) + passage), (2, "same", "same"), (3, None, ""), (4, "a" * 50_000, "b")]
    got = {r.id: r for r in add_fingerprints(spark.createDataFrame(rows, "id long, one string, two string"), "one", "two").collect()}
    assert set(decode_fingerprint(got[1].one_fingerprint)[0]) & set(decode_fingerprint(got[1].two_fingerprint)[0]) and 0 < got[1].two_near < 1
    assert got[2].two_near == 1 and got[3].one_fingerprint == "" and got[3].two_near == 1 and got[4].two_near == 0


def test_edited_short_texts_stay_alike(spark):
    rng = random.Random(11)
    rows = []
    for size in [*range(4, 200), *range(200, 900, 50)]:
        text, other = ("".join(rng.choice("abcdefghijklmnopqrstuvwxyz é漢") for _ in range(size)) for _ in range(2))
        rows.append((size, text, text[: size - size // 3] + other[: size // 3], other[: size // 3] + text[size // 3:], other))
    got = add_fingerprints(spark.createDataFrame(rows, "size long, text string, tail string, head string, other string"), "text", "tail", "head", "other").collect()
    assert len(got) == len(rows) and [r.size for r in got if not (r.tail_near and r.head_near)] == []
    assert sum(r.other_near for r in got) / len(got) < 0.01


def test_known_forms_of_personal_data():
    # all identifiers here are made up for the test
    text = "é a.b+c@mail.example.com, 1.2.3.400 10.0.0.255, 4111 1111-1111 1111, 4111111111111112, +1 (555) 010-9999. x@y @a.b"
    assert [(KINDS[k], text[s:e]) for s, k, e in find_known(text)] == [
        ("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert find_known("1" * 100_000 + "a" * 100_000 + "@") == []


def test_known_forms_are_counted_by_kind(spark, documents, scratch):
    # all identifiers here are made up for the test
    texts = ["ip 1.2.3.4, then a@b.example and c@d.example", "card 4111 1111 1111 1111", "call +1 (555) 010-9999", None]
    documents(texts).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data(spark, scratch).collect()}
    assert got == {0: (2, 1, 0, 0), 1: (0, 0, 1, 0), 2: (0, 0, 0, 1), 3: (0, 0, 0, 0)}


def test_contexts_discover_unknown_identifiers(documents, words):
    # made-up people and numbers: the rules need a plus sign, the context does not
    texts = [f"{' '.join(words(5))} please call me +1 555 010 {1000 + k} soon" for k in range(40)]
    texts += ["please call me 555-010-7777 soon", "in the year 1999-2000 it rained", *ODD]
    table = documents(texts)
    found = find_private_data(table)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(texts) and not got[40].known and not got[41].spans
    assert [(KINDS[s.kind], texts[40][s.start:s.end]) for s in got[40].spans] == [("phone", "555-010-7777")]
    masked = {r.doc_id: r.text for r in mask_private_data(table, found).collect()}
    assert masked[40] == "please call me [phone] soon" and masked[0].endswith("call me [phone] soon")
    assert all(masked[k] == texts[k] for k in range(41, len(texts)))
    assert find_private_data(documents([])).count() == 0


def test_discovered_values_lead_to_new_contexts(documents, words):
    # made-up phone numbers, and extensions that no rule knows; only the latter stand after "desk number"
    texts = [f"please call +1 555 01{k:05d} {' '.join(words(5))}" for k in range(60)]
    texts += [f"please call x{k:05d}y {' '.join(words(5))}" for k in range(8)]
    texts += [f"{' '.join(words(4))} desk number x{k:05d}y {' '.join(words(4))}" for k in range(9)]
    texts += [f"{' '.join(words(4))} item {' '.join(words(1))} {k:05d} {' '.join(words(4))}" for k in range(50)]
    table = documents(texts).selectExpr("*", "1 as d", "2 as k", "3 as found")
    found = find_private_data(table)
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in found.collect()}
    assert got[76] == ["x00008y"]  # seen nowhere else
    assert all(got[k] for k in range(77)) and not any(got[k] for k in range(77, len(texts)))
    assert mask_private_data(table, found).where("doc_id = 76").first().text.split()[6] == "[phone]"


def test_a_million_spaces_and_ten_billion_documents(spark, documents, tokenizer):
    text = " " * 1_000_000 + "a"
    want = len(Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids)
    assert {r.doc_tokens for r in pack_documents(documents([text]), tokenizer).collect()} == {want + 1}
    assert count_tokens(documents([text]), tokenizer).first().tokens == want
    rows = spark.range(100_000).selectExpr("xxhash64(id) as hash", "10000000000L as n")
    assert rows.where(is_sampled("hash", "n", 10**9)).count() == pytest.approx(10_000, rel=0.1)


def test_token_totals_follow_changes_once(spark, documents, tokenizer):
    table = count_tokens(documents(["one two", "three", None], source="s").withColumn("tokenizer_version", F.lit("1")), tokenizer)
    sizes = {r.doc_id: r.tokens for r in table.collect()}
    store = Scratch(spark, "test").root
    for _ in range(2):
        commit_changes(table.withColumn("sign", F.lit(1)), store, "load")
    commit_changes(table.limit(1).withColumn("sign", F.lit(5)), store, "load")  # the first attempt stays
    gone = table.where("doc_id = 0").withColumn("sign", F.lit(-1))
    commit_changes(gone, store, "delete")
    commit_changes(gone.limit(0), store, "nothing")
    got = current_totals(spark, store).collect()
    assert [(r.source, r.lang, r.documents, r.tokens) for r in got] == [("s", "en", 2, sizes[1])]
    commit_changes(table.where("doc_id > 0").withColumn("sign", F.lit(-1)), store, "rest")
    assert current_totals(spark, store).count() == 0
