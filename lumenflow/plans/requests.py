"""Front-end request-log reports over ``<data_dir>/api_requests.parquet`` (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.operators import requests as ops
from lumenflow.sources.tables import read_table


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.visit_totals(requests(spark, data_dir))


def visit_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.visit_ordinal(requests(spark, data_dir))


def visits_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.visits_by_host(requests(spark, data_dir))


def counter_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.counter_hourly_totals(requests(spark, data_dir))


def route_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_error_rates(requests(spark, data_dir))


def route_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_latency_quantiles(requests(spark, data_dir))


def peak_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.peak_minutes(requests(spark, data_dir))


def replica_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.replica_hourly_load(requests(spark, data_dir))


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_traffic(ops.unique_requests(requests(spark, data_dir)))


# Reference SQL (DuckDB dialect) over a view ``api_requests``, used to test the queries above.
UNIQUE_REQUESTS_SQL = "SELECT DISTINCT request_id, ts, method, path, status, served_by, latency_ms FROM api_requests"
ROUTE = "split_part(path, '?', 1)"
HOUR = "to_timestamp(floor(epoch(ts) / 3600) * 3600)"
MINUTE = "to_timestamp(floor(epoch(ts) / 60) * 60)"
INCREMENTS_SQL = f"""
  SELECT request_id, ts, served_by,
         CASE {ROUTE} WHEN '/api/visits' THEN 'visits' WHEN '/api/count' THEN 'visit_count' END AS counter
  FROM ({UNIQUE_REQUESTS_SQL})
  WHERE status = 200 AND method IN ('GET', 'HEAD') AND {ROUTE} IN ('/api/visits', '/api/count')"""

VISIT_TOTALS_SQL = f"""
SELECT c.counter, count(i.request_id) AS visits
FROM (VALUES ('visits'), ('visit_count')) c(counter) LEFT JOIN ({INCREMENTS_SQL}) i ON i.counter = c.counter
GROUP BY c.counter
"""

VISIT_ORDINAL_SQL = f"""
SELECT request_id, counter, row_number() OVER (PARTITION BY counter ORDER BY ts, request_id) AS visit_number, served_by
FROM ({INCREMENTS_SQL})
"""

VISITS_BY_HOST_SQL = f"""
SELECT counter, served_by, count(*) AS n_visits,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY counter) AS share
FROM ({INCREMENTS_SQL}) GROUP BY counter, served_by
"""

COUNTER_HOURLY_TOTALS_SQL = f"""
SELECT counter, hour, increments,
       CAST(sum(increments) OVER (PARTITION BY counter ORDER BY hour) AS BIGINT) AS total
FROM (SELECT counter, {HOUR} AS hour, count(*) AS increments FROM ({INCREMENTS_SQL}) GROUP BY 1, 2)
"""

ROUTE_TRAFFIC_SQL = f"""
SELECT {MINUTE} AS minute, {ROUTE} AS route, count(*) AS n_requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server_errors
FROM ({UNIQUE_REQUESTS_SQL}) GROUP BY 1, 2
"""

ROUTE_ERROR_RATES_SQL = f"""
SELECT hour, route, n_requests, n_4xx, n_5xx, CAST(n_4xx + n_5xx AS DOUBLE) / n_requests AS error_share
FROM (SELECT {HOUR} AS hour, {ROUTE} AS route, count(*) AS n_requests,
             count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_4xx,
             count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx
      FROM ({UNIQUE_REQUESTS_SQL}) GROUP BY 1, 2)
"""

PEAK_MINUTES_SQL = f"""
SELECT {MINUTE} AS minute, count(*) AS n_requests, count(*) FILTER (WHERE {ROUTE} = '/api/compute') AS n_compute
FROM ({UNIQUE_REQUESTS_SQL}) GROUP BY 1 ORDER BY n_requests DESC, minute LIMIT 10
"""

REPLICA_HOURLY_LOAD_SQL = f"""
SELECT hour, served_by, n_requests, CAST(n_requests AS DOUBLE) / sum(n_requests) OVER (PARTITION BY hour) AS share,
       mean_latency_ms
FROM (SELECT {HOUR} AS hour, served_by, count(*) AS n_requests, avg(latency_ms) AS mean_latency_ms
      FROM ({UNIQUE_REQUESTS_SQL}) WHERE served_by IS NOT NULL GROUP BY 1, 2)
"""


def replica_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.replica_error_rates(requests(spark, data_dir))


def autoscaler_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replicas that the scaling rule would have had in every minute, and where the maximum was too few."""
    return ops.replay_autoscaler(requests(spark, data_dir))


AUTOSCALER_REPLAY_SQL = f"""
WITH m AS (SELECT {MINUTE} AS minute, round(sum(CASE WHEN latency_ms > 0 AND isfinite(latency_ms) THEN latency_ms ELSE 0 END), 3) AS busy_ms
           FROM ({UNIQUE_REQUESTS_SQL}) GROUP BY 1),
n AS (SELECT *, CAST(least(4, greatest(1, ceil(busy_ms / 1080))) AS INTEGER) AS needed FROM m)
SELECT minute, busy_ms, needed,
       max(needed) OVER (ORDER BY minute RANGE BETWEEN INTERVAL 4 MINUTES PRECEDING AND CURRENT ROW) AS replicas,
       busy_ms > 4320 AS overloaded
FROM n
"""
