"""Run SQL text against tables registered under names for the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.sources.tables import read_table

# Q5 written as SQL over the view ``films``: films scoring above their decade's mean (exact decimal
# comparison, rounded output), the fifteen largest margins.
ABOVE_DECADE_AVG_SPARK_SQL = """
WITH baseline AS (
  SELECT CAST(floor(year / 10) * 10 AS INT) AS decade,
         sum(CAST(rating_score AS DECIMAL(20,6))) AS score_sum,
         count(*) AS n_films
  FROM films
  WHERE year > 0 AND rating_score > 0 AND NOT isnan(rating_score)
  GROUP BY 1
), scored AS (
  SELECT f.movie_id, f.title, f.year, f.rating_score,
         CAST(b.score_sum AS DECIMAL(38,18)) / CAST(b.n_films AS DECIMAL(20,0)) AS mean
  FROM films f
  JOIN baseline b ON CAST(floor(f.year / 10) * 10 AS INT) = b.decade
  WHERE f.rating_score > 0 AND NOT isnan(f.rating_score)
    AND CAST(f.rating_score AS DECIMAL(20,6)) * CAST(b.n_films AS DECIMAL(20,0)) > b.score_sum
)
SELECT movie_id, title, year,
       CAST(round(CAST(rating_score AS DECIMAL(20,6)), 2) AS DOUBLE) AS rating_score,
       CAST(round(mean, 2) AS DOUBLE) AS decade_avg,
       CAST(round(CAST(rating_score AS DECIMAL(38,18)) - mean, 2) AS DOUBLE) AS diff
FROM scored
ORDER BY CAST(rating_score AS DECIMAL(38,18)) - mean DESC, movie_id ASC
LIMIT 15
"""


def sql_over_view(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a session view under its keyword name and run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def above_decade_avg_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q5 through Spark SQL over the ``films`` view."""
    return sql_over_view(spark, ABOVE_DECADE_AVG_SPARK_SQL, films=read_table(spark, data_dir, "films"))
