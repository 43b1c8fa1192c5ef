"""Comment trees read without recursion, for payloads that the built-in JSON parser refuses.

That parser stops at a few thousand nested levels and refuses objects that repeat a key. Both are valid JSON;
of equal keys the last one counts, as in most readers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from json.decoder import JSONDecodeError, scanstring

_SPACE = re.compile(r"[ \t\n\r]*")
_PLAIN = re.compile(r"true|false|null|-?(?:0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?")
_NAMES = {"true": True, "false": False, "null": None}


def parse_json(text: str) -> object:
    """The value of a JSON text, nested to any depth; ``ValueError`` if it isn't exactly one value."""
    def skip(at: int) -> int:
        return _SPACE.match(text, at).end()

    def read_key(at: int) -> tuple[str, int]:
        if text[at:at + 1] != '"':
            raise JSONDecodeError("no key", text, at)
        key, at = scanstring(text, at + 1)
        at = skip(at)
        if text[at:at + 1] != ":":
            raise JSONDecodeError("no colon", text, at)
        return key, skip(at + 1)

    around: list[tuple[dict | list, str]] = []  # open arrays and objects, each with what closes it
    key, keys, at = "", [], skip(0)
    while True:
        first = text[at:at + 1]
        if first in ("{", "["):
            box, end = ({}, "}") if first == "{" else ([], "]")
            at = skip(at + 1)
            if text[at:at + 1] != end:
                around.append((box, end))
                keys.append(key)
                if first == "{":
                    key, at = read_key(at)
                continue
            value, at = box, at + 1
        elif first == '"':
            value, at = scanstring(text, at + 1)
        else:
            plain = _PLAIN.match(text, at)
            if not plain:
                raise JSONDecodeError("no value", text, at)
            value, at = _NAMES.get(plain[0], 0), plain.end()  # what a number is doesn't matter here
        while True:  # put the value into what is around it, and close what ends here
            at = skip(at)
            if not around:
                if at < len(text):
                    raise JSONDecodeError("text after the value", text, at)
                return value
            box, end = around[-1]
            if end == "}":
                box[key] = value
            else:
                box.append(value)
            if text[at:at + 1] == ",":
                at = skip(at + 1)
                if end == "}":
                    key, at = read_key(at)
                break
            if text[at:at + 1] != end:
                raise JSONDecodeError("not closed", text, at)
            around.pop()
            value, key, at = box, keys.pop(), at + 1


def _get(value: object, *path: str) -> object:
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _text(value: object) -> str | None:
    # half of a surrogate pair, which JSON can escape alone, is no character
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else None


def walk_comments(listing: object) -> Iterator[tuple[str | None, str | None, str | None, int]]:
    """Id, author, body and depth of every comment of a listing, in pre-order."""
    def children(value: object) -> Iterator[object]:
        found = _get(value, "data", "children")
        return iter(found if isinstance(found, list) else ())

    levels = [children(listing)]
    while levels:
        child = next(levels[-1], levels)
        if child is levels:
            levels.pop()
        elif _get(child, "kind") == "t1":
            data = _get(child, "data")
            yield (*(_text(_get(data, name)) for name in ("id", "author", "body")), len(levels) - 1)
            levels.append(children(_get(data, "replies")))
