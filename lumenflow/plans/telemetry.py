"""Telemetry reports over ``<data_dir>/sensor_messages.parquet`` (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.operators import telemetry as ops
from lumenflow.session import materialize
from lumenflow.sources.tables import read_table


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.topic_filter(messages(spark, data_dir))


def device_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.device_from_topic(messages(spark, data_dir))


def validate_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.validate_payload(messages(spark, data_dir))


def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decode_telemetry(messages(spark, data_dir))


def telemetry_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.telemetry_log(messages(spark, data_dir))


def device_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.device_hourly_stats(ops.readings(messages(spark, data_dir), per="content"))


def device_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.device_sliding_stats(ops.readings(messages(spark, data_dir), per="content"))


def range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.range_alerts(ops.readings(messages(spark, data_dir), per="message"))


def _decoded_readings(spark: SparkSession, data_dir: str, per: str) -> DataFrame:
    """Decoded readings, written once to the shared folder when a plan scans them several times."""
    return materialize(ops.readings(messages(spark, data_dir), per=per), "decoded_readings")


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sequence_gaps(_decoded_readings(spark, data_dir, "content"))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.device_sessions(_decoded_readings(spark, data_dir, "content"))


def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.delivery_lag_quantiles(ops.readings(messages(spark, data_dir), per="message"))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_readings(ops.readings(messages(spark, data_dir), per="message"))


def latest_by_device_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_by_device_time(ops.readings(messages(spark, data_dir), per="message"))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.temperature_outliers(_decoded_readings(spark, data_dir, "content"))


def topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.topic_volume(messages(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_deliveries(messages(spark, data_dir))


def device_message_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.device_message_quality(messages(spark, data_dir))


def device_id_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.device_id_mismatch(messages(spark, data_dir))


def hourly_active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: logged messages and an estimate of distinct devices."""
    return ops.hourly_active_devices(ops.telemetry_log(messages(spark, data_dir)))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields, value types and times seen in the devices' JSON messages."""
    return ops.payload_field_profile(messages(spark, data_dir))


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = messages(spark, data_dir)
    as_of = msgs.agg(F.max("received_at")).first()[0]
    return ops.silent_devices(ops.telemetry_log(msgs), as_of)


# Reference SQL (DuckDB dialect) over a view ``sensor_messages``, used to test the queries above that
# do not depend on JSON validation (DuckDB's JSON grammar differs from the gateway's on NaN,
# Infinity and repeated keys).
UNIQUE_MESSAGES_SQL = "SELECT DISTINCT msg_id, topic, payload, qos, received_at FROM sensor_messages"
SUBSCRIBED = "(topic = 'edge/sensors' OR starts_with(topic, 'edge/sensors/'))"

SUBSCRIBED_ROWS_SQL = f"SELECT msg_id, topic, payload, qos, received_at FROM sensor_messages WHERE {SUBSCRIBED}"

TOPIC_FILTER_SQL = f"SELECT msg_id, topic, {SUBSCRIBED} AS subscribed FROM ({UNIQUE_MESSAGES_SQL})"

DEVICE_FROM_TOPIC_SQL = f"""
SELECT msg_id, coalesce(string_split(topic, '/')[3], 'unknown') AS device_id
FROM ({UNIQUE_MESSAGES_SQL}) WHERE {SUBSCRIBED}
"""

TOPIC_VOLUME_SQL = f"""
SELECT topic, count(*) AS n_messages, CAST(sum(octet_length(payload)) AS BIGINT) AS n_bytes,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({UNIQUE_MESSAGES_SQL}) GROUP BY topic
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT min(msg_id) AS first_msg_id, topic, count(*) AS n_deliveries,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({UNIQUE_MESSAGES_SQL}) GROUP BY topic, payload HAVING count(*) >= 2
"""
