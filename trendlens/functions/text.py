"""Text cleaning, song and artist extraction and trend-keyword tagging as Spark column expressions.

All patterns run in the JVM's regex engine, so none of this needs a Python UDF. Two details make the
Java patterns agree with the usual Python reading of "white space" and "any character but a line
break": ``WHITESPACE`` adds U+001C..U+001F to Unicode white space, and ``TAG`` excludes only ``\\n``
(Java's ``.`` would also stop at ``\\r``).
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of white space: every Unicode space character plus the four information separators.
WHITESPACE = r"(?U)[\s\x1c-\x1f]+"
# Leading or trailing white space, for strip operations (Spark's trim removes only spaces).
EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# An HTML-like tag: '<', then anything but '>' or a line feed, then '>'.
TAG = r"<[^>\n]*>"
# A song title: the text between the leftmost pair of ASCII double quotes enclosing something.
SONG = r'"([^"]+)"'
# An artist: 'by' or 'from' (even inside a word), one space, then a run of these characters.
# Input is cleaned text, so it is lower case; dotless i and long s are the two non-ASCII letters
# that a case-insensitive [a-z] also accepts.
ARTIST = r"(?:by|from) ([a-z0-9 .'ıſ-]+)"
# The same, with 'by' or 'from' as whole words only.
ARTIST_WHOLE_WORD = r"\b(?:by|from) ([a-z0-9 .'ıſ-]+)"
# ASCII punctuation at either end of a token.
_PUNCT_CLASS = "".join("\\" + ch for ch in string.punctuation)
EDGE_PUNCTUATION = f"^[{_PUNCT_CLASS}]+|[{_PUNCT_CLASS}]+$"

# The default trend keywords, in output order.
TREND_KEYWORDS = (
    "trend", "trending", "viral", "tiktok", "blowing up", "blow up", "charting", "billboard",
    "hit", "popular", "streaming boost", "going viral", "exploding", "hot", "number one",
    "rising", "breakout", "new hit", "buzz", "hype", "hyped", "fresh",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (null stays null)."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def full_text(title: str | Column = "title", text: str | Column = "text") -> Column:
    """Title, one space, body; a missing part counts as empty and the space always stays."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(text), F.lit("")))


def clean_text(c: str | Column = "full_text") -> Column:
    """Lower-case, delete one-line tags, collapse white space runs to one space, strip; null gives ''."""
    lowered = F.lower(_col(c))
    no_tags = F.regexp_replace(lowered, TAG, "")
    collapsed = F.regexp_replace(no_tags, WHITESPACE, " ")
    return F.coalesce(F.trim(collapsed), F.lit(""))


def _first_group(c: Column, pattern: str) -> Column:
    # regexp_extract gives '' when nothing matches; the groups here always match something,
    # so '' means "no match" and becomes null before stripping.
    return F.trim(F.nullif(F.regexp_extract(c, pattern, 1), F.lit("")))


def extract_song(c: str | Column = "clean_text") -> Column:
    """Text inside the leftmost ASCII double-quote pair, stripped (may be ''); null when none."""
    return _first_group(_col(c), SONG)


def extract_artist(c: str | Column = "clean_text", whole_word: bool = False) -> Column:
    """The run after the leftmost 'by ' or 'from ' (even inside a word), stripped; null when none.

    With ``whole_word`` the marker must start a word ('baby ' no longer counts).
    """
    return _first_group(_col(c), ARTIST_WHOLE_WORD if whole_word else ARTIST)


def keyword_array(c: str | Column = "clean_text",
                  keywords: Sequence[str] = TREND_KEYWORDS, whole_word: bool = False) -> Column:
    """The keywords that occur as substrings of ``c``, in list order (overlaps all count).

    With ``whole_word`` a keyword must stand as whole words ('white' no longer tags 'hit').
    """
    text = F.coalesce(_col(c), F.lit(""))
    if whole_word:
        import re
        hits = [F.when(text.rlike(r"(?U)\b" + re.escape(k) + r"\b"), F.lit(k)) for k in keywords]
        return F.filter(F.array(*hits), lambda k: k.isNotNull())
    return F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: F.contains(text, k))


def trend_keywords(c: str | Column = "clean_text",
                   keywords: Sequence[str] = TREND_KEYWORDS, whole_word: bool = False) -> Column:
    """Matched keywords joined with ', '; '' when none matches."""
    return F.array_join(keyword_array(c, keywords, whole_word), ", ")


def split_keywords(c: str | Column = "trend_keywords") -> Column:
    """Inverse of ``trend_keywords``: the array of tagged keywords, without empty entries."""
    return F.filter(F.split(F.coalesce(_col(c), F.lit("")), ", "), lambda k: k != "")
