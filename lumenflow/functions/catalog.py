"""Column expressions for the film catalog: rated test, genre tags, decades, exact means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores carry one decimal; six leave room for dirtier inputs while keeping sums exact.
SCORE_DECIMAL = "decimal(20,6)"
MEAN_DECIMAL = "decimal(38,18)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_rated(score: str | Column = "rating_score") -> Column:
    """True for a positive score. NULL gives NULL (filtered out) and NaN, which Spark orders above
    every number, is excluded explicitly."""
    s = col_(score)
    return (s > 0) & ~F.isnan(s)


def is_known_year(year: str | Column = "year") -> Column:
    return col_(year) > 0


def decade(year: str | Column = "year", width: int = 10) -> Column:
    """Floor of the year to its decade: 1994 -> 1990, 7 -> 0, -5 -> -10."""
    y = col_(year).cast("long")
    return (F.floor(y / F.lit(width)) * F.lit(width)).cast("int")


def tag_array(genres: str | Column = "genres", sep: str = "/") -> Column:
    """All pieces of a delimited tag string, empty pieces kept (positions count them)."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(col_(genres), pattern, -1)


def nonempty_tags(genres: str | Column = "genres", sep: str = "/") -> Column:
    """Pieces exactly as written, empty ones dropped; NULL input gives NULL (no tags)."""
    return F.filter(tag_array(genres, sep), lambda t: t != F.lit(""))


def as_decimal(c: str | Column) -> Column:
    return col_(c).cast(SCORE_DECIMAL)


def exact_mean(total: Column, n: Column) -> Column:
    """Mean from an exact decimal sum and a count, kept at 18 decimals; NULL when n is 0."""
    return F.try_divide(total.cast(MEAN_DECIMAL), n.cast("decimal(20,0)"))


def mean_of(c: str | Column) -> Column:
    """Aggregate: exact decimal mean of the non-NULL values of a column."""
    return exact_mean(F.sum(as_decimal(c)), F.count(col_(c)))


def round_half_away(c: Column, digits: int = 2) -> Column:
    """Round a decimal half away from zero and return a double (1.005 -> 1.01, -1.005 -> -1.01)."""
    return F.round(c, digits).cast("double")
