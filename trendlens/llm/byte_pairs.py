"""Byte-pair encoding by dynamic programming over prefixes, and its decoding."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.tokens import SPLIT, load_encoding, token_bytes
from trendlens.llm.words import slices

#: Encoded pieces and tested pairs that a process remembers; how many changes its speed only.
KNOWN_PIECES, KNOWN_PAIRS = 500_000, 500_000


class _Pieces(dict):
    """Ids of pieces of text, as bytes; unknown pieces are encoded when asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= 64:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class BytePairs:
    """The encoder and decoder of one byte-level BPE tokenizer file (JSON).

    Merging pairs in the order of the file gives every prefix of a piece exactly one last token. So one
    pass finds it for each prefix in turn: of the tokens that end there, the one that stays apart from
    the last token of the prefix before it. Going back from the end then gives the ids, in a time
    linear in the piece, also for a million spaces.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.content = token_bytes(content)
        size = 1 + max(self.content)
        #: for each token the place of its merge in the file (-1: a byte) and the two tokens merged
        self.merged, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.pairs: dict[int, int] = {}
        for place, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token, one, two = vocabulary[left + right], vocabulary[left], vocabulary[right]
            self.merged[token], self.left[token], self.right[token] = place, one, two
            self.pairs[one << 32 | two] = place
        self.apart = lru_cache(KNOWN_PAIRS)(self.stay_apart)
        self.endings = ahocorasick.Automaton()
        for token in vocabulary.values():
            # a token that its own bytes don't merge to never comes out
            if self.merged[token] < 0 or self.stay_apart(self.left[token], self.right[token], self.merged[token]):
                text = self.content[token].decode("latin-1")
                self.endings.add_word(text, (token, len(text)))
        self.endings.make_automaton()
        self.split = regex.compile(SPLIT)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pieces = _Pieces(self.encode_piece)

    def stay_apart(self, one: int, two: int, before: float = float("inf")) -> bool:
        """Whether no merge earlier than ``before`` joins bytes of two neighbouring tokens.

        Takes the merges inside both tokens back, latest first: each state at their border existed until
        the merge taken back last, so a pair that merges sooner would have joined them.
        """
        while True:
            place = self.pairs.get(one << 32 | two)
            if place is not None and place < before:
                return False
            if self.merged[one] > self.merged[two]:
                before, one = self.merged[one], self.right[one]
            elif self.merged[two] >= 0:
                # equal pairs merge from left to right, so one across the border comes before one inside ``two``
                before, two = self.merged[two] + 1, self.left[two]
            else:
                return True

    def encode_piece(self, piece: str) -> bytes:
        text = piece.encode("utf-8", "replace").decode("latin-1")
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        for end, token in self.endings.iter(text):  # at each end, longer tokens first
            if last[end + 1] is None:
                before = last[end + 1 - token[1]]
                if before is None or self.apart(before[0], token[0]):
                    last[end + 1] = token
        ids, end = array("I"), len(text)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; special tokens in it get their ids."""
        if self.split_special is None or not any(name in text for name in self.special):
            return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))
        parts = self.split_special.split(text)
        return b"".join(self.special[part].to_bytes(4, "little") if k % 2 else self.encode(part) for k, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The text of ids; ids without a token give nothing, and broken characters become U+FFFD."""
        return b"".join(self.content.get(token, b"") for token in memoryview(ids).cast("I")).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_byte_pairs(path: str) -> BytePairs:
    """Read a tokenizer file; each process reads a file once."""
    return BytePairs(path)


def token_ids(path: str, text: str) -> np.ndarray:
    """Ids of a text, by the fastest encoder that takes it: that one refuses very long runs of white space."""
    try:
        return load_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.frombuffer(load_byte_pairs(path).encode(text), np.uint32)


def encode_texts(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text as the tokenizers library does, without added special tokens.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read. Returns one row per
    document: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers). Null counts
    as an empty text, which has no ids. Rows that repeat are encoded alike; other columns are ignored.
    Letters and numbers newer than the library's Unicode version may be split in other places.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_byte_pairs(tokenizer)
        for batch in batches:
            for part in slices(batch):
                ids = [coder.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids binary")


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace the column ``ids`` by the ``text`` that the ids stand for, special tokens included; null stays."""
    rest = [c for c in encoded.columns if c not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_byte_pairs(tokenizer)
        for batch in batches:
            # ids take about as much room as their text, so few rows at a time bound the memory
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [None if ids is None else coder.decode(ids) for ids in part.column(len(rest)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*rest, "text"])

    return encoded.select(*rest, "ids").mapInArrow(decode, encoded.select(rest).schema.add("text", "string"))
