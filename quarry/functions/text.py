"""Whitespace tokenization and small string helpers as Spark column expressions.

Tokens are maximal runs of non-whitespace code points. The whitespace set is
exactly the one Python's ``str.split()`` uses; U+200B and U+FEFF are not
whitespace. Everything is built from Spark's string functions (translate,
split, regular expressions), evaluated on the JVM with no Python in the row
path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points treated as whitespace, as inclusive (first, last) ranges:
# U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028-2029, U+202F, U+205F, U+3000.
WHITESPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x001F),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)


def _class_body(ranges) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:04X}}}" if lo == hi else f"\\x{{{lo:04X}}}-\\x{{{hi:04X}}}")
    return "".join(parts)


# Java and RE2 both accept \x{HHHH} escapes, so one pattern serves Spark and DuckDB.
WHITESPACE_CLASS = "[" + _class_body(WHITESPACE_RANGES) + "]"
TOKEN_PATTERN = "[^" + _class_body(WHITESPACE_RANGES) + "]+"
BLANK_PATTERN = "^" + WHITESPACE_CLASS + "*\\z"


# Every whitespace code point, spelled out, for character-by-character translation.
WHITESPACE_CHARS = "".join(chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1))


def tokens(text: Column | str) -> Column:
    """Array of the whitespace-separated tokens of ``text``, in order (empty for blank text).

    Every whitespace code point is translated to a plain space, the text is split
    at single spaces (a literal split, no regular expression) and the empty pieces
    are dropped. This gives the same tokens as matching ``TOKEN_PATTERN`` and is
    several times faster.
    """
    col = F.col(text) if isinstance(text, str) else text
    spaced = F.translate(col, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_remove(F.split(spaced, " ", -1), "")


def is_blank(text: Column | str) -> Column:
    """True when ``text`` holds only whitespace code points (or nothing)."""
    col = F.col(text) if isinstance(text, str) else text
    return col.rlike(BLANK_PATTERN)


def strip_line_end(text: Column | str) -> Column:
    """Remove trailing CR and LF characters only; every other character stays."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, r"[\r\n]+\z", "")


def first_path_segment(path: Column | str) -> Column:
    """The text before the first '/', used as the dataset name of a corpus path."""
    col = F.col(path) if isinstance(path, str) else path
    return F.substring_index(col, "/", 1)


# Optionally signed ASCII integer, whole string.
ASCII_INT_PATTERN = r"^[+-]?[0-9]+\z"


def ascii_int(text: Column | str) -> Column:
    """The value of an optionally signed ASCII integer text, else null (also on overflow)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(ASCII_INT_PATTERN), col.try_cast("bigint"))
