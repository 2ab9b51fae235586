"""Catalog cleaning: missing-value profile, drop and fill rules, audits, summaries, text coercion
and row validation. Profiles and audits are single aggregations: one scan however many columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenflow.functions.catalog import exact_mean, is_rated
from lumenflow.functions.numbers import (
    is_whole,
    parse_double,
    parse_int,
    parse_long,
    parse_long_truncated,
)
from lumenflow.functions.text import strip_whitespace

# Fill values of the cleaning job: zero for unknown year and vote count, and the catalog's own
# labels for unknown genre, region and director.
DEFAULT_FILLS = {
    "year": 0,
    "rating_count": 0,
    "genres": "未知类型",
    "countries": "未知地区",
    "directors": "未知导演",
}
REQUIRED = ["rating_score"]


def _is_missing_score(c: str) -> F.Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def drop_missing(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN, for floating columns) in any required column; keep all columns."""
    return df.dropna(how="any", subset=required or REQUIRED)


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace NULLs with fixed defaults in one projection. Blank strings are values, not NULLs."""
    fills = defaults or DEFAULT_FILLS
    return df.select([F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c)
                      if c in fills else F.col(c) for c in df.columns])


def clean_catalog(df: DataFrame, required: list[str] | None = None, defaults: dict | None = None) -> DataFrame:
    """Drop unscored rows, then fill defaults. Idempotent, and no shuffle."""
    return fill_defaults(drop_missing(df, required), defaults)


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: NULLs (and, for strings, values that are empty after removing
    U+0020 spaces) and their percentage of all rows (NULL for an empty table). One scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, T.StringType):
            missing = missing | (F.btrim(c, F.lit(" ")) == "")
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.col(f"_m{i}").alias("missing_count"),
                        F.try_divide(F.col(f"_m{i}") * F.lit(100.0), F.col("_rows")).alias("missing_pct"))
               for i, f in enumerate(df.schema.fields)]
    return counts.select(F.inline(F.array(*entries)))


def clean_audit(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Rows before cleaning, after the drop rule, and removed - one row, also for an empty table."""
    keep = F.lit(True)
    for c in required or REQUIRED:
        keep = keep & ~_is_missing_score(c)
    counts = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(keep).alias("rows_after"))
    return counts.select("rows_before", "rows_after",
                         (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))


def numeric_summary(cleaned: DataFrame) -> DataFrame:
    """Min, max and unrounded mean of year, score and vote count over the cleaned rows."""
    def mean(c: str, cast: str) -> F.Column:
        return exact_mean(F.sum(F.col(c).cast(cast)), F.count(F.col(c))).cast("double")
    return cleaned.agg(
        F.min("year").alias("year_min"), F.max("year").alias("year_max"),
        mean("year", "decimal(38,0)").alias("year_avg"),
        F.min("rating_score").alias("score_min"), F.max("rating_score").alias("score_max"),
        mean("rating_score", "decimal(30,6)").alias("score_avg"),
        F.min("rating_count").alias("count_min"), F.max("rating_count").alias("count_max"),
        mean("rating_count", "decimal(38,0)").alias("count_avg"))


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column, in table order: name, Spark type name, row count and column count."""
    n_columns = len(df.columns)
    counted = df.agg(F.count(F.lit(1)).alias("_rows"))
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("_rows").alias("n_rows"),
                        F.lit(n_columns).cast("int").alias("n_columns"))
               for f in df.schema.fields]
    return counted.select(F.inline(F.array(*entries)))


def preview(df: DataFrame, n: int = 5, width: int = 50, order: str = "movie_id") -> DataFrame:
    """The first ``n`` rows by ``order``; strings longer than ``width`` code points are cut to
    ``width - 3`` characters plus '...'."""
    def shorten(f: T.StructField) -> F.Column:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.when(F.length(c) > width,
                          F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(c).alias(f.name)
        return c
    return df.orderBy(F.col(order).asc()).limit(n).select([shorten(f) for f in df.schema.fields])


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Text export to numbers: year INT and vote count BIGINT when whole and in range, score DOUBLE;
    anything that is not a plain decimal literal becomes NULL."""
    return df.select("line_no", "title",
                     parse_int("year").alias("year"),
                     parse_double("rating_score").alias("rating_score"),
                     parse_long("rating_count").alias("rating_count"),
                     "genres", "countries", "directors")


def top_rated_coerced(df: DataFrame, n: int = 15, order: str = "line_no") -> DataFrame:
    """Q2 over the text export: parsed positive scores only, votes truncated to integers (0 when
    unparsable), ties broken by file order."""
    score = parse_double("rating_score")
    votes = F.coalesce(parse_long_truncated("rating_count"), F.lit(0).cast("long"))
    return (df.select(order, "title", "year", score.alias("rating_score"), votes.alias("rating_count"), "genres")
            .filter(F.col("rating_score") > 0)
            .orderBy(F.col("rating_score").desc(), F.col(order).asc())
            .limit(n))


def film_row_problems(df: DataFrame) -> F.Column:
    """Array of the problems of one text-export row, in a fixed order (empty when valid)."""
    title_missing = F.col("title").isNull() | (strip_whitespace("title") == "")
    year = parse_double("year")
    year_bad = F.col("year").isNotNull() & F.coalesce(
        ~(is_whole("year") & (year >= 0) & (year <= 9999)), F.lit(True))
    score = parse_double("rating_score")
    score_bad = F.col("rating_score").isNotNull() & F.coalesce(~((score >= 0) & (score <= 10)), F.lit(True))
    votes = parse_double("rating_count")
    votes_bad = F.col("rating_count").isNotNull() & F.coalesce(~(is_whole("rating_count") & (votes >= 0)), F.lit(True))
    return F.array_compact(F.array(
        F.when(title_missing, F.lit("title_missing")),
        F.when(year_bad, F.lit("year_invalid")),
        F.when(score_bad, F.lit("score_invalid")),
        F.when(votes_bad, F.lit("count_invalid"))))


def validate_film_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the text export into (typed valid rows, failing rows with their problems)."""
    checked = df.withColumn("problems", film_row_problems(df))
    failing = checked.filter(F.size("problems") > 0).select("line_no", "problems")
    valid = coerce_numeric(checked.filter(F.size("problems") == 0).drop("problems"))
    return valid, failing


def merge_catalogs(films: DataFrame, text_rows: DataFrame) -> DataFrame:
    """One row per film of the catalog and the older text export, with the newest known value of every field.

    A film is a title, outer white space and letter case aside, in a year, where a missing year counts as 0; rows without a title
    are left out. Rows of the catalog are newer than those of the export, and later rows newer than earlier ones. Score and votes
    come from the same row, the newest with a positive, finite score. Blank texts are no values. One aggregation, so a
    film that very many rows name is merged within each task first."""
    export = coerce_numeric(text_rows).withColumnRenamed("line_no", "row").withColumn("current", F.lit(False))
    rows = films.withColumnRenamed("movie_id", "row").withColumn("current", F.lit(True)).unionByName(export)
    age = F.struct("current", "row")

    def newest(value: str | F.Column, known: F.Column) -> F.Column:
        return F.max_by(value, F.when(known, age))

    def has_text(c: str) -> F.Column:
        return F.col(c).isNotNull() & (strip_whitespace(c) != "")

    finite = is_rated("rating_score") & (F.col("rating_score") < float("inf"))
    merged = rows.filter(has_text("title")).groupBy(
        F.lower(strip_whitespace("title")).alias("_film"), F.coalesce("year", F.lit(0)).alias("year")).agg(
        F.max_by("title", age).alias("title"), newest(F.struct("rating_score", "rating_count"), finite).alias("_rating"),
        *[newest(c, has_text(c)).alias(c) for c in ("genres", "countries", "directors")], F.count(F.lit(1)).alias("n_rows"))
    return fill_defaults(merged.select("title", "year", "_rating.rating_score", "_rating.rating_count", "genres", "countries",
                                       "directors", "n_rows"))
