"""Token ids of a public byte-level BPE vocabulary, fast enough for whole corpora."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

#: How this family of vocabularies splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_bytes(content: dict) -> dict[int, bytes]:
    """The bytes of every token of a byte-level BPE tokenizer file, special tokens included."""
    # these files write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}
    special = {x["id"]: x["content"].encode() for x in content["added_tokens"]}
    return {n: bytes(byte_of[c] for c in token) for token, n in content["model"]["vocab"].items() if n not in special} | special


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE tokenizer file (JSON). Each process reads a file once.

    The ids equal those of the file's own library; special tokens in a text get their ids there, too.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    ranks = {token: n for n, token in token_bytes(content).items() if n not in special.values()}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
