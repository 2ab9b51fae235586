"""Whole jobs that load their input with a declared schema, compute, and write result tables.

Each ``run_*`` function takes DataFrames and an output folder so it can be pointed at any storage;
the ``(spark, data_dir)`` wrappers read the stored tables and write under a fresh run folder of the
session's shared checkpoint folder. Reports printed by the jobs are bounded (per column, one row, or
the first rows); data never passes through the Spark driver.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenflow.functions.time import utc_date
from lumenflow.operators import catalog as cat
from lumenflow.operators import cleaning as cln
from lumenflow.operators import series
from lumenflow.operators import telemetry as tel
from lumenflow.operators import text as txt
from lumenflow.plans import catalog as catalog_sql
from lumenflow.session import run_dir
from lumenflow.sources.csv import csv_scan_multiline
from lumenflow.sources.tables import FILMS_SCHEMA, read_table
from lumenflow.streaming.gateway import (
    GatewayTables,
    append_rejected,
    classify_batch,
    read_rejected,
    read_state,
    upsert_state,
)
from lumenflow.streaming.sinks import read_or_empty


@dataclass
class CleaningReport:
    cleaned_path: str
    profile: list = field(default_factory=list)
    audit: dict = field(default_factory=dict)
    summary: dict = field(default_factory=dict)
    preview: list = field(default_factory=list)


def write_all(tables: dict[str, DataFrame], output_dir: str, max_parallel: int = 8) -> None:
    """Write independent result tables as concurrent Spark jobs (one submitting thread each), so
    small jobs share the executors instead of running one after another."""
    def write(item: tuple[str, DataFrame]) -> None:
        item[1].write.mode("errorifexists").parquet(f"{output_dir}/{item[0]}")
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        list(pool.map(write, tables.items()))


def run_cleaning_job(films: DataFrame, output_dir: str, preview_rows: int = 10) -> CleaningReport:
    """Profile missing values of the raw table, drop unscored rows, fill defaults, write the cleaned
    table, and report counts, a numeric summary and the first cleaned rows."""
    write_all({"missing_profile": cln.missing_profile(films), "clean_audit": cln.clean_audit(films),
               "cleaned": cln.clean_catalog(films)}, output_dir)
    cleaned_path = f"{output_dir}/cleaned"
    spark = films.sparkSession
    cleaned = spark.read.schema(films.schema).parquet(cleaned_path)
    summary = cln.numeric_summary(cleaned)
    summary.write.mode("errorifexists").parquet(f"{output_dir}/numeric_summary")
    return CleaningReport(
        cleaned_path=cleaned_path,
        profile=[r.asDict() for r in spark.read.parquet(f"{output_dir}/missing_profile").collect()],
        audit=spark.read.parquet(f"{output_dir}/clean_audit").first().asDict(),
        summary=spark.read.parquet(f"{output_dir}/numeric_summary").first().asDict(),
        preview=[r.asDict() for r in cln.preview(cleaned, n=preview_rows, width=40).collect()])


def film_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog written by the cleaning job."""
    report = run_cleaning_job(read_table(spark, data_dir, "films"), run_dir(spark, "film_cleaning_job"))
    return spark.read.schema(FILMS_SCHEMA).parquet(report.cleaned_path)


def run_catalog_merge(films: DataFrame, text_rows: DataFrame, output_dir: str) -> str:
    """Merge the catalog with the older text export and write one row per film. Returns the table's path."""
    path = f"{output_dir}/merged_catalog"
    cln.merge_catalogs(films, text_rows).write.mode("errorifexists").parquet(path)
    return path


def catalog_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged catalog: one row per film, newest known values first."""
    films, text_rows = (read_table(spark, data_dir, name) for name in ("films", "film_text_rows"))
    return spark.read.parquet(run_catalog_merge(films, text_rows, run_dir(spark, "catalog_merge_job")))


ANALYSIS_QUERIES = {
    "genre_stats": cat.genre_stats,
    "top_rated": cat.top_rated,
    "decade_trend": cat.decade_trend,
    "best_per_genre": cat.best_per_genre,
    "above_decade_avg": cat.above_decade_avg,
}


def run_analysis_job(films: DataFrame, output_dir: str) -> DataFrame:
    """Run Q1 to Q5 on the raw catalog, write each result as its own table, and return
    (query, result_rows) read back from the written tables."""
    spark = films.sparkSession
    results = {name: query(films) for name, query in ANALYSIS_QUERIES.items()}
    write_all({"table_overview": cln.table_overview(films), **results}, output_dir)
    counts = []
    for name in ANALYSIS_QUERIES:
        counts.append(spark.read.parquet(f"{output_dir}/{name}")
                      .agg(F.count(F.lit(1)).alias("result_rows"))
                      .select(F.lit(name).alias("query"), "result_rows"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def film_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1 to Q5 on the raw catalog, each written as its own table; one row count per query."""
    return run_analysis_job(read_table(spark, data_dir, "films"), run_dir(spark, "film_analysis_job"))


def run_word_count_job(lines: DataFrame, output_dir: str, line: str = "line") -> DataFrame:
    """Count every token of every line and write the counts as a table, most frequent first."""
    path = f"{output_dir}/word_counts"
    txt.word_count(lines, line).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path).orderBy(F.col("count").desc(), F.col("word").asc())


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every token of the corpus, written as a table, most frequent first."""
    return run_word_count_job(read_table(spark, data_dir, "corpus_lines"), run_dir(spark, "word_count_job"))


def run_row_validation(text_rows: DataFrame, output_dir: str) -> tuple[str, str]:
    """Quarantine failing rows of the text export (with their problems) and write passing rows
    typed. Returns (valid_path, quarantine_path)."""
    valid, failing = cln.validate_film_rows(text_rows)
    valid.write.mode("errorifexists").parquet(f"{output_dir}/valid")
    failing.write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    return f"{output_dir}/valid", f"{output_dir}/quarantine"


def film_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows of the text export with their problems (valid rows are written typed)."""
    _, quarantine = run_row_validation(read_table(spark, data_dir, "film_text_rows"),
                                       run_dir(spark, "film_row_validation"))
    return spark.read.parquet(quarantine)


def write_log_by_day(log: DataFrame, path: str) -> None:
    """Write the telemetry log partitioned by UTC arrival day. Only the days present in ``log`` are
    replaced (dynamic partition overwrite), so rewriting a day never duplicates it and other days
    stay untouched."""
    (log.withColumn("day", utc_date("received_at"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def telemetry_log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day of the telemetry log, written partitioned by day: messages, devices, bytes."""
    path = f"{run_dir(spark, 'telemetry_log_by_day')}/log"
    log = tel.telemetry_log(read_table(spark, data_dir, "sensor_messages"))
    write_log_by_day(log, path)
    stored_schema = T.StructType(log.schema.fields + [T.StructField("day", T.DateType())])
    return tel.log_volume_by_day(read_or_empty(spark, path, stored_schema).drop("day"))


def latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest payload per device, upserted into the gateway's state table in one batch."""
    out = run_dir(spark, "latest_per_device")
    upsert_state(classify_batch(read_table(spark, data_dir, "sensor_messages")), 0, GatewayTables(out))
    return read_state(spark, out)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid subscribed messages, appended to the gateway's quarantine table in one batch."""
    out = run_dir(spark, "rejected_messages")
    append_rejected(classify_batch(read_table(spark, data_dir, "sensor_messages")), 0, GatewayTables(out))
    return read_rejected(spark, out)


def run_device_series(messages: DataFrame, output_dir: str) -> str:
    """Put the readings of all devices on one hourly grid over the time of arrivals. Returns the written table's path."""
    path = f"{output_dir}/device_series"
    arrived = messages.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
    series.hourly_series(tel.readings(messages), arrived.first, arrived.last).write.mode("errorifexists").parquet(path)
    return path


def device_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, humidity and voltage of every device at every whole hour, gaps interpolated."""
    return spark.read.parquet(run_device_series(read_table(spark, data_dir, "sensor_messages"), run_dir(spark, "device_series_job")))


FORECAST_START = datetime(2026, 3, 23, tzinfo=timezone.utc)


def run_traffic_forecast(requests: DataFrame, start: datetime, output_dir: str) -> str:
    """Write the requests expected in each hour of the week after ``start``. Returns the table's path."""
    path = f"{output_dir}/traffic_forecast"
    series.hourly_forecast(requests, start).write.mode("errorifexists").parquet(path)
    return path


def traffic_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual requests in each hour of the week from FORECAST_START on."""
    path = run_traffic_forecast(read_table(spark, data_dir, "api_requests"), FORECAST_START, run_dir(spark, "traffic_forecast_job"))
    return spark.read.parquet(path)


@dataclass
class BenchmarkResult:
    result_path: str
    elapsed_s: float


def run_top_rated_benchmark(spark: SparkSession, csv_path: str, output_dir: str, n: int = 15) -> BenchmarkResult:
    """Read the catalog from headed CSV files (quoted fields may span lines), run the top-rated query,
    write the result, and time read plus query end to end."""
    start = time.perf_counter()
    films = csv_scan_multiline(spark, csv_path, FILMS_SCHEMA)
    cat.top_rated(films, n).write.mode("errorifexists").parquet(f"{output_dir}/top_rated")
    elapsed = time.perf_counter() - start
    # The measurement itself is one row, kept next to the result it timed.
    (spark.range(1).select(F.lit(csv_path).alias("source"), F.lit(elapsed).alias("elapsed_s"),
                           F.current_timestamp().alias("measured_at"))
     .write.mode("errorifexists").parquet(f"{output_dir}/timing"))
    return BenchmarkResult(f"{output_dir}/top_rated", elapsed)


# Reference SQL (DuckDB dialect) over a view ``films``: the row count of each headline query's result,
# as the analysis job reports them.
FILM_ANALYSIS_JOB_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS query, count(*) AS result_rows FROM ({sql_text})"
    for name, sql_text in (("genre_stats", catalog_sql.GENRE_STATS_SQL), ("top_rated", catalog_sql.TOP_RATED_SQL),
                           ("decade_trend", catalog_sql.DECADE_TREND_SQL),
                           ("best_per_genre", catalog_sql.BEST_PER_GENRE_SQL),
                           ("above_decade_avg", catalog_sql.ABOVE_DECADE_AVG_SQL)))
