"""Catalog analyses over ``<data_dir>/films.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.operators import catalog as ops
from lumenflow.operators import similar
from lumenflow.sources.tables import read_table


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.genre_stats(films(spark, data_dir))


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_rated(films(spark, data_dir))


def decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decade_trend(films(spark, data_dir))


def best_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.best_per_genre(films(spark, data_dir))


def above_decade_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.above_decade_avg(films(spark, data_dir))


def decade_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decade_baseline(films(spark, data_dir))


def decade_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decade_bucket(films(spark, data_dir))


def filter_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_rated(films(spark, data_dir))


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.explode_tags(films(spark, data_dir))


def genre_decade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.genre_decade_matrix(films(spark, data_dir))


def top_films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_films_per_genre(films(spark, data_dir))


def decade_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decade_rank(films(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_listings(films(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.genre_cooccurrence(films(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.score_histogram(films(spark, data_dir))


def director_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.director_stats(films(spark, data_dir))


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.country_stats(films(spark, data_dir))


def genre_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.genre_score_quantiles(films(spark, data_dir))


# Reference SQL (DuckDB dialect) over a view ``films``, used to test the queries above. Means are
# rounded exactly from integer tenths of a score: round_half_away(T / (10 n), 2) = floor((20T + n) / 2n) / 100.
RATED = "rating_score > 0 AND NOT isnan(rating_score)"
TENTHS = "CAST(round(rating_score * 10) AS BIGINT)"
DECADE = "CAST(floor(year / 10) * 10 AS INTEGER)"


def _rounded_mean(tenths_sum: str, n: str) -> str:
    return f"CAST((20 * {tenths_sum} + {n}) // (2 * {n}) AS DOUBLE) / 100"


RATED_TAGS_SQL = f"""
  SELECT movie_id, title, year, rating_score, {TENTHS} AS tenths, unnest(string_split(genres, '/')) AS genre
  FROM films WHERE {RATED}"""

GENRE_STATS_SQL = f"""
WITH t AS ({RATED_TAGS_SQL})
SELECT genre, count(*) AS movie_count, {_rounded_mean('sum(tenths)', 'count(*)')} AS avg_rating
FROM t WHERE genre <> '' GROUP BY genre ORDER BY movie_count DESC, genre LIMIT 10
"""

TOP_RATED_SQL = f"""
SELECT movie_id, title, year, rating_score, rating_count, genres FROM films
WHERE {RATED} ORDER BY rating_score DESC, movie_id LIMIT 15
"""

DECADE_TREND_SQL = f"""
SELECT {DECADE} AS decade, count(*) AS movie_count, {_rounded_mean(f'sum({TENTHS})', 'count(*)')} AS avg_rating
FROM films WHERE year > 0 AND {RATED} GROUP BY 1 ORDER BY 1
"""

BEST_PER_GENRE_SQL = f"""
WITH t AS ({RATED_TAGS_SQL})
SELECT genre, max(rating_score) AS rating_score FROM t WHERE genre <> ''
GROUP BY genre ORDER BY rating_score DESC, genre LIMIT 10
"""

DECADE_BASELINE_SQL = f"""
SELECT {DECADE} AS decade, CAST(sum({TENTHS}) AS DOUBLE) / (10 * count(*)) AS decade_avg, count(*) AS n_films
FROM films WHERE year > 0 AND {RATED} GROUP BY 1
"""

ABOVE_DECADE_AVG_SQL = f"""
WITH b AS (
  SELECT {DECADE} AS decade, sum({TENTHS}) AS t, count(*) AS n
  FROM films WHERE year > 0 AND {RATED} GROUP BY 1
), c AS (
  SELECT f.movie_id, f.title, f.year, f.rating_score, b.t, b.n, CAST(round(f.rating_score * 10) AS BIGINT) AS s
  FROM films f JOIN b ON CAST(floor(f.year / 10) * 10 AS INTEGER) = b.decade
  WHERE f.rating_score > 0 AND NOT isnan(f.rating_score)
)
SELECT movie_id, title, year, round(rating_score, 2) AS rating_score,
       {_rounded_mean('t', 'n')} AS decade_avg,
       CAST((20 * (s * n - t) + n) // (2 * n) AS DOUBLE) / 100 AS diff
FROM c WHERE s * n > t
ORDER BY CAST(s * n - t AS DOUBLE) / n DESC, movie_id LIMIT 15
"""

DECADE_BUCKET_SQL = f"SELECT movie_id, year, {DECADE} AS decade FROM films WHERE year IS NOT NULL"

FILTER_RATED_SQL = f"SELECT movie_id, title, year, rating_score, rating_count, genres FROM films WHERE {RATED}"

EXPLODE_TAGS_SQL = """
WITH p AS (
  SELECT movie_id, generate_subscripts(string_split(genres, '/'), 1) AS position,
         unnest(string_split(genres, '/')) AS genre
  FROM films)
SELECT movie_id, CAST(position AS INTEGER) AS position, genre FROM p WHERE genre <> ''
"""

GENRE_DECADE_MATRIX_SQL = f"""
WITH t AS (
  SELECT unnest(string_split(genres, '/')) AS genre, {DECADE} AS decade, {TENTHS} AS tenths
  FROM films WHERE year > 0 AND {RATED}
), g AS (
  SELECT genre, decade, count(*) AS movie_count, sum(tenths) AS t FROM t WHERE genre <> '' GROUP BY 1, 2
)
SELECT genre, decade, movie_count, {_rounded_mean('t', 'movie_count')} AS avg_rating,
       CAST(movie_count AS DOUBLE) / sum(movie_count) OVER (PARTITION BY decade) AS share
FROM g
"""

TOP_FILMS_PER_GENRE_SQL = f"""
WITH t AS ({RATED_TAGS_SQL}),
d AS (SELECT DISTINCT movie_id, title, rating_score, genre FROM t WHERE genre <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating_score DESC, movie_id) AS rnk FROM d)
SELECT genre, CAST(rnk AS INTEGER) AS rank, movie_id, title, rating_score FROM r WHERE rnk <= 3
"""

DECADE_RANK_SQL = f"""
WITH f AS (SELECT movie_id, {DECADE} AS decade, rating_score FROM films WHERE year > 0 AND {RATED})
SELECT movie_id, decade, rating_score,
       CAST(rank() OVER (PARTITION BY decade ORDER BY rating_score DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY decade) AS n_in_decade
FROM f
"""

DUPLICATE_LISTINGS_SQL = """
SELECT title, year, count(*) AS n_rows, list_sort(list(movie_id)) AS movie_ids, max(rating_count) AS best_votes
FROM films WHERE title IS NOT NULL GROUP BY title, year HAVING count(*) >= 2
"""

GENRE_COOCCURRENCE_SQL = """
WITH t AS (
  SELECT DISTINCT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '/')) AS genre FROM films)
  WHERE genre <> '')
SELECT a.genre AS tag_a, b.genre AS tag_b, count(*) AS n_films
FROM t a JOIN t b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""

SCORE_HISTOGRAM_SQL = f"""
SELECT CAST(floor({TENTHS} / 5) AS DOUBLE) / 2 AS bucket, count(*) AS movie_count
FROM films WHERE {RATED} GROUP BY 1
"""

# The 29 whitespace code points of the tokenizer, as an RE2 class.
WS = "[\\x{9}-\\x{D}\\x{1C}-\\x{1F}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

DIRECTOR_STATS_SQL = f"""
SELECT directors, count(*) AS n_films, {_rounded_mean(f'sum({TENTHS})', 'count(*)')} AS avg_rating,
       max(rating_score) AS best_score
FROM films WHERE {RATED} AND directors IS NOT NULL AND NOT regexp_full_match(directors, '{WS}*')
GROUP BY directors
"""

COUNTRY_STATS_SQL = f"""
SELECT countries, count(*) AS n_films, {_rounded_mean(f'sum({TENTHS})', 'count(*)')} AS avg_rating
FROM films WHERE {RATED} AND countries IS NOT NULL AND NOT regexp_full_match(countries, '{WS}*')
GROUP BY countries
"""


def genre_tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.genre_tag_variants(films(spark, data_dir))


def implausible_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.implausible_years(films(spark, data_dir))


GENRE_TAG_VARIANTS_SQL = f"""
WITH p AS (SELECT movie_id, unnest(string_split(genres, '/')) AS genre FROM films),
t AS (SELECT movie_id, genre, lower(regexp_replace(genre, '^{WS}+|{WS}+$', '', 'g')) AS tag FROM p WHERE genre <> '')
SELECT tag, count(DISTINCT genre) AS n_spellings, list_sort(list(DISTINCT genre)) AS spellings,
       count(DISTINCT movie_id) AS n_films
FROM t WHERE tag <> '' GROUP BY tag HAVING count(DISTINCT genre) >= 2
"""

IMPLAUSIBLE_YEARS_SQL = """
SELECT movie_id, title, year, CASE WHEN year < 1888 THEN 'before_first_year' ELSE 'after_last_year' END AS reason
FROM films WHERE year IS NOT NULL AND year <> 0 AND (year < 1888 OR year > 2030)
"""


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every film the five films of other titles with the most similar tags, the better rated first."""
    return similar.similar_films(films(spark, data_dir))


SIMILAR_FILMS_SQL = f"""
WITH t AS (SELECT movie_id, title, rating_score,
                  list_distinct(list_filter(string_split(genres, '/'), lambda x: x <> '')) AS tags FROM films),
e AS (SELECT *, unnest(tags) AS tag FROM t),
p AS (SELECT a.movie_id, b.movie_id AS similar_id, b.title, b.rating_score,
             CAST(count(*) AS DOUBLE) / (len(a.tags) + len(b.tags) - count(*)) AS similarity
      FROM e a JOIN (SELECT * FROM e WHERE {RATED} AND title IS NOT NULL) b ON a.tag = b.tag
      WHERE a.movie_id <> b.movie_id AND a.title IS DISTINCT FROM b.title
      GROUP BY a.movie_id, a.tags, b.movie_id, b.tags, b.title, b.rating_score),
f AS (SELECT *, row_number() OVER (PARTITION BY movie_id, title
                                   ORDER BY similarity DESC, rating_score DESC, similar_id) AS listing FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, rating_score DESC, similar_id) AS rank
      FROM f WHERE listing = 1)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_id, similarity FROM r WHERE rank <= 5
"""
