"""Tokenisation of text lines: whitespace-separated tokens with case and punctuation kept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.split() treats as whitespace, as a Java regex class:
# U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F, U+3000. U+200B (zero width space) is not among them.
WHITESPACE_CLASS = (
    "[\\x{9}-\\x{D}\\x{1C}-\\x{1F}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_leading_bom(line: str | Column) -> Column:
    """Drop one U+FEFF at the very start of a line (a byte-order mark read as text)."""
    return F.regexp_replace(col_(line), "^\\x{FEFF}", "")


def strip_whitespace(text: str | Column) -> Column:
    """Remove leading and trailing whitespace (the same 29 code points)."""
    return F.regexp_replace(col_(text), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def tokens(line: str | Column) -> Column:
    """Array of maximal runs of non-whitespace characters, in order. Never NULL for a non-NULL line."""
    parts = F.split(strip_leading_bom(line), WHITESPACE_CLASS + "+", -1)
    return F.filter(parts, lambda t: t != F.lit(""))
