"""Byte-pair encoding against the library that the tokenizer files are made for."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlens.llm.byte_pairs import decode_texts, encode_texts, load_byte_pairs

ODD = [None, "", " ", "\n\n a\t ", "x" * 5000, " " * 200_000 + "a", "é ß 漢字 \U0001F600   y", "<|endoftext|>", "a<|endoftext|><|endoftext|> b<|endo", "it's WE'LL 'S 12 1a"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(path, texts):
    return [np.array(x.ids, "<u4").tobytes() for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_and_round_trip_of_a_table(documents, path):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("aabcdeest  \n'.,1é漢", k=rng.randrange(80))) for _ in range(300)]
    encoded = encode_texts(documents(texts).withColumnRenamed("source", "ids"), path)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [bytes(rows[k].ids) for k in range(len(texts))] == expected(path, texts)
    assert all(r.n_tokens == len(r.ids) // 4 for r in rows.values())
    assert {r.doc_id: r.text for r in decode_texts(encoded, path).collect()} == {k: t or "" for k, t in enumerate(texts)}
    assert encode_texts(documents([]), path).count() == 0


def test_every_token_beside_itself_and_others(path):
    coder, rng = load_byte_pairs(path), random.Random(3)
    tokens = [t.decode("utf-8", "replace") for t in coder.content.values()]
    texts = [a + a + b for a, b in zip(tokens, rng.sample(tokens, len(tokens)))]
    assert list(map(coder.encode, texts)) == expected(path, texts)


def test_broken_characters_and_unknown_ids(path):
    coder = load_byte_pairs(path)
    half = coder.encode("漢")[:4]
    assert coder.decode(half + (60_000).to_bytes(4, "little") + coder.encode("a")) == "�a"
