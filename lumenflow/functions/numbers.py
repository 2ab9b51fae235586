"""Parsing of numbers typed as text: only plain decimal literals count, everything else is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumenflow.functions.text import strip_whitespace

# Optional sign, digits with an optional fraction (or a fraction alone), optional exponent.
PLAIN_DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
MAX_EXPONENT = 5000

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_text(text: str | Column) -> Column:
    """The trimmed text if it is a plain decimal literal, else NULL."""
    t = strip_whitespace(col_(text))
    return F.when(t.rlike(PLAIN_DECIMAL), t)


def parse_double(text: str | Column) -> Column:
    """Text to DOUBLE: '85e-1' -> 8.5, ' 8.50' -> 8.5; '8,5', 'NaN', '1.2万', '' -> NULL."""
    return literal_text(text).try_cast("double")


def _parts(text: str | Column) -> tuple[Column, Column]:
    """The whole part of a literal, as signed digits, and the digits behind the point, both exact: the exponent only
    moves the point. Exponents count up to MAX_EXPONENT, beyond which no value here is in range."""
    t = literal_text(text)
    shape = "^[+-]?([0-9]*)\\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
    before, behind, power = (F.regexp_extract(t, shape, i) for i in (1, 2, 3))
    beyond = F.when(power.startswith("-"), -MAX_EXPONENT).otherwise(MAX_EXPONENT)
    power = F.when(power == "", 0).otherwise(F.coalesce(power.try_cast("int"), beyond))
    power = F.greatest(F.lit(-MAX_EXPONENT), F.least(F.lit(MAX_EXPONENT), power))
    digits = F.concat(before, behind)
    point = F.greatest(F.length(before) + power, F.lit(0))
    whole = F.concat(F.substring(digits, F.lit(1), point), F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    whole = F.regexp_replace(whole, "^0+", "")
    sign = F.when(t.startswith("-"), "-").otherwise("")
    return F.concat(sign, F.when(whole == "", "0").otherwise(whole)), F.substring(digits, point + 1, F.length(digits))


def parse_truncated(text: str | Column) -> Column:
    """Text to a whole decimal, truncated toward zero; NULL if unparsable or of more than 38 digits."""
    return _parts(text)[0].try_cast("decimal(38,0)")


def is_whole(text: str | Column) -> Column:
    """Whether a literal's value is a whole number; NULL if unparsable."""
    return _parts(text)[1].rlike("^0*$")


def _in_range(value: Column, lo: int, hi: int) -> Column:
    return (value >= F.lit(lo)) & (value <= F.lit(hi))


def parse_int(text: str | Column) -> Column:
    """Text to INT when the value is a whole number in INT range ('1994.0' -> 1994), else NULL."""
    value = parse_truncated(text)
    return F.when(is_whole(text) & _in_range(value, INT_MIN, INT_MAX), value.cast("int"))


def parse_long(text: str | Column) -> Column:
    """Text to BIGINT when the value is a whole number in BIGINT range, else NULL."""
    value = parse_truncated(text)
    return F.when(is_whole(text) & _in_range(value, LONG_MIN, LONG_MAX), value.cast("long"))


def parse_long_truncated(text: str | Column) -> Column:
    """Text to BIGINT truncated toward zero ('12.9' -> 12, '-0.5' -> 0); NULL if unparsable."""
    value = parse_truncated(text)
    return F.when(_in_range(value, LONG_MIN, LONG_MAX), value.cast("long"))
