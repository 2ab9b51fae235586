"""Cleaning reports over ``films`` and the text export ``film_text_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.operators import cleaning as ops
from lumenflow.sources.tables import read_table


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_text_rows")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.missing_profile(films(spark, data_dir))


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_audit(films(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.numeric_summary(ops.clean_catalog(films(spark, data_dir)))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.table_overview(films(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_missing(films(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fill_defaults(films(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.preview(films(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.coerce_numeric(text_rows(spark, data_dir))


def top_rated_coerced(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_rated_coerced(text_rows(spark, data_dir))


# Reference SQL (DuckDB dialect) over views ``films`` and ``film_text_rows``, used to test the
# queries above.
FILM_COLUMNS = ["movie_id", "title", "year", "rating_score", "rating_count", "genres", "countries", "directors"]
STRING_COLUMNS = {"title", "genres", "countries", "directors"}
FILM_TYPES = {"movie_id": "bigint", "title": "string", "year": "int", "rating_score": "double",
              "rating_count": "bigint", "genres": "string", "countries": "string", "directors": "string"}
SCORED = "rating_score IS NOT NULL AND NOT isnan(rating_score)"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')" if c in STRING_COLUMNS else f"{c} IS NULL"


MISSING_PROFILE_SQL = (
    "WITH c AS (SELECT count(*) AS n, "
    + ", ".join(f"count(*) FILTER (WHERE {_missing(c)}) AS m_{c}" for c in FILM_COLUMNS)
    + " FROM films) SELECT unnest(["
    + ", ".join(f"{{'column_name': '{c}', 'missing_count': m_{c}, "
                f"'missing_pct': CAST(100 AS DOUBLE) * m_{c} / nullif(n, 0)}}" for c in FILM_COLUMNS)
    + "], recursive := true) FROM c")

CLEAN_AUDIT_SQL = f"""
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed
FROM (SELECT count(*) AS rows_before, count(*) FILTER (WHERE {SCORED}) AS rows_after FROM films)
"""

CLEANED_SQL = f"""
SELECT movie_id, title, coalesce(year, 0) AS year, rating_score, coalesce(rating_count, 0) AS rating_count,
       coalesce(genres, '未知类型') AS genres, coalesce(countries, '未知地区') AS countries,
       coalesce(directors, '未知导演') AS directors
FROM films WHERE {SCORED}
"""

NUMERIC_SUMMARY_SQL = f"""
SELECT min(year) AS year_min, max(year) AS year_max, avg(year) AS year_avg,
       min(rating_score) AS score_min, max(rating_score) AS score_max, avg(rating_score) AS score_avg,
       min(rating_count) AS count_min, max(rating_count) AS count_max, avg(rating_count) AS count_avg
FROM ({CLEANED_SQL})
"""

TABLE_OVERVIEW_SQL = (
    "SELECT unnest(["
    + ", ".join(f"{{'column_name': '{c}', 'data_type': '{FILM_TYPES[c]}'}}" for c in FILM_COLUMNS)
    + "], recursive := true), n_rows, CAST(8 AS INTEGER) AS n_columns FROM (SELECT count(*) AS n_rows FROM films)")

DROP_MISSING_SQL = f"SELECT * FROM films WHERE {SCORED}"

FILL_DEFAULTS_SQL = """
SELECT movie_id, title, coalesce(year, 0) AS year, rating_score, coalesce(rating_count, 0) AS rating_count,
       coalesce(genres, '未知类型') AS genres, coalesce(countries, '未知地区') AS countries,
       coalesce(directors, '未知导演') AS directors
FROM films
"""


def _short(c: str) -> str:
    return f"CASE WHEN length({c}) > 50 THEN substr({c}, 1, 47) || '...' ELSE {c} END AS {c}" \
        if c in STRING_COLUMNS else c


PREVIEW_SQL = "SELECT " + ", ".join(_short(c) for c in FILM_COLUMNS) + " FROM films ORDER BY movie_id LIMIT 5"

WS = "[\\x{9}-\\x{D}\\x{1C}-\\x{1F}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
PLAIN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _num(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({trimmed}, '{PLAIN}') THEN TRY_CAST({trimmed} AS DOUBLE) END)"


COERCE_NUMERIC_SQL = f"""
SELECT line_no, title,
       CASE WHEN {_num('year')} = floor({_num('year')}) AND {_num('year')} BETWEEN -2147483648 AND 2147483647
            THEN CAST({_num('year')} AS INTEGER) END AS year,
       {_num('rating_score')} AS rating_score,
       CASE WHEN {_num('rating_count')} = floor({_num('rating_count')})
                 AND {_num('rating_count')} BETWEEN -9.2e18 AND 9.2e18
            THEN CAST({_num('rating_count')} AS BIGINT) END AS rating_count,
       genres, countries, directors
FROM film_text_rows
"""

TOP_RATED_COERCED_SQL = f"""
SELECT line_no, title, year, {_num('rating_score')} AS rating_score,
       coalesce(CAST(trunc({_num('rating_count')}) AS BIGINT), 0) AS rating_count, genres
FROM film_text_rows WHERE {_num('rating_score')} > 0
ORDER BY rating_score DESC, line_no LIMIT 15
"""

FILM_ROW_VALIDATION_SQL = f"""
WITH p AS (
  SELECT line_no, list_filter([
    CASE WHEN title IS NULL OR regexp_full_match(title, '{WS}*') THEN 'title_missing' END,
    CASE WHEN year IS NOT NULL AND coalesce(NOT ({_num('year')} = floor({_num('year')})
         AND {_num('year')} BETWEEN 0 AND 9999), true) THEN 'year_invalid' END,
    CASE WHEN rating_score IS NOT NULL AND coalesce(NOT ({_num('rating_score')} BETWEEN 0 AND 10), true)
         THEN 'score_invalid' END,
    CASE WHEN rating_count IS NOT NULL AND coalesce(NOT ({_num('rating_count')} = floor({_num('rating_count')})
         AND {_num('rating_count')} >= 0), true) THEN 'count_invalid' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM film_text_rows)
SELECT line_no, problems FROM p WHERE len(problems) > 0
"""


def clean_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning rules alone (drop unscored rows, fill defaults), without writing anything."""
    return ops.clean_catalog(films(spark, data_dir))

# The newest row of every film and the newest known value of each field, over both exports.
MERGED_CATALOG_SQL = f"""
WITH u AS (
  SELECT [1, movie_id] AS age, * EXCLUDE (movie_id) FROM films
  UNION ALL BY NAME SELECT [0, line_no] AS age, * EXCLUDE (line_no) FROM ({COERCE_NUMERIC_SQL})),
r AS (SELECT *, lower(regexp_replace(title, '^{WS}+|{WS}+$', '', 'g')) AS film,
             rating_score > 0 AND isfinite(rating_score) AS rated FROM u
      WHERE title IS NOT NULL AND NOT regexp_full_match(title, '{WS}*')),
m AS (SELECT coalesce(year, 0) AS year, arg_max(title, age) AS title, count(*) AS n_rows,
             arg_max({{'score': rating_score, 'votes': rating_count}}, age) FILTER (WHERE rated) AS rating,
             {', '.join(f"arg_max({c}, age) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{WS}*')) AS {c}"
                        for c in ('genres', 'countries', 'directors'))}
      FROM r GROUP BY film, coalesce(year, 0))
SELECT title, year, rating.score AS rating_score, coalesce(rating.votes, 0) AS rating_count,
       coalesce(genres, '未知类型') AS genres, coalesce(countries, '未知地区') AS countries,
       coalesce(directors, '未知导演') AS directors, n_rows
FROM m
"""
