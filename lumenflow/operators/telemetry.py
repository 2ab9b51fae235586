"""Sensor telemetry: subscription filter, validation, the telemetry log and its quarantine, latest
state per device, decoded readings, and per-device statistics.

Landed rows that share a ``msg_id`` are copies of one message and are collapsed first. Queries over
*readings* instead treat deliveries with identical topic and payload bytes as one reading (broker
redeliveries), unless stated otherwise. The device id always comes from the topic.

Per-device ordered logic (sessions, sequence runs) uses the bucketed scans of ``operators.ordered`` so
that one very busy device never lands in a single task; per-device aggregates rely on map-side
partial aggregation for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.functions.messages import (
    INVALID_JSON,
    INVALID_UTF8,
    SENSOR_SUBSCRIPTION,
    canonical_reading_check,
    inspect_payload,
    is_canonical_reading,
    is_telemetry_topic,
    payload_fields,
    payload_text,
    topic_device,
    topic_matches,
)
from lumenflow.functions.time import seconds_between, utc_date, utc_hour
from lumenflow.operators.ordered import BUCKET_SECONDS, assign_segments, time_bucket
from lumenflow.session import materialize

READING_FIELDS = ["seq", "temperature", "humidity", "voltage"]
# Designed ranges of the sensors (inclusive), as published by the producer.
SENSOR_RANGES = {"temperature": (15.0, 35.0), "humidity": (40.0, 80.0), "voltage": (4.5, 5.5)}


def unique_messages(df: DataFrame) -> DataFrame:
    """One row per ``msg_id`` (landed copies are identical, so any copy will do)."""
    return df.dropDuplicates(["msg_id"])


def subscribed_messages(df: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """Subscribed messages, one row per ``msg_id``. Copies share their topic, so the subscription
    filter runs first and unsubscribed traffic never reaches the deduplication shuffle."""
    return unique_messages(df.filter(topic_matches("topic", pattern)))


def topic_filter(df: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """Every message with a flag telling whether its topic matches the subscription."""
    return unique_messages(df).select("msg_id", "topic", topic_matches("topic", pattern).alias("subscribed"))


def device_from_topic(df: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """Device id of each subscribed message: third topic piece, or 'unknown' if there is none."""
    return subscribed_messages(df, pattern).select("msg_id", topic_device("topic").alias("device_id"))


def with_payload_check(df: DataFrame) -> DataFrame:
    """Add the payload check struct ``check`` (see ``functions.messages``). Payloads in the producer's
    canonical form are decoded by built-in functions; the Python parser gets NULL for them, which it
    passes over: what it has parsed has a reason or is known to be an object or not. Works on batch and streaming input."""
    other = F.when(~is_canonical_reading("payload"), F.coalesce(F.col("payload"), F.lit(b"")))
    passed_over = F.col("_parsed.reason").isNull() & F.col("_parsed.is_object").isNull()
    return (df.withColumn("_parsed", inspect_payload(other))
            .withColumn("check", F.when(passed_over, canonical_reading_check("payload")).otherwise(F.col("_parsed")))
            .drop("_parsed"))


def classify_messages(df: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """Subscribed messages with ``device_id`` and the payload check struct ``check``. Works on batch
    and streaming input; it does not collapse copies."""
    return with_payload_check(df.filter(topic_matches("topic", pattern)).withColumn("device_id", topic_device("topic")))


def log_rows(classified: DataFrame) -> DataFrame:
    """Valid messages in the telemetry-log layout (payload as its decoded text)."""
    return (classified.filter(F.col("check.reason").isNull())
            .select("msg_id", "topic", "device_id", payload_text("payload").alias("payload"),
                    "received_at", "qos"))


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Invalid messages with the reason they were set aside."""
    return (classified.filter(F.col("check.reason").isNotNull())
            .select("msg_id", "topic", F.col("check.reason").alias("reason")))


def validate_payload(df: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """Per subscribed message: valid UTF-8 holding exactly one JSON value."""
    return (classify_messages(subscribed_messages(df, pattern), pattern)
            .select("msg_id", F.col("check.reason").isNull().alias("valid")))


def telemetry_log(df: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """The telemetry log: one row per valid subscribed message."""
    return log_rows(classify_messages(subscribed_messages(df, pattern), pattern))


def rejected_messages(df: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """The quarantine: one row per subscribed message that fails validation, with the reason."""
    return rejected_rows(classify_messages(subscribed_messages(df, pattern), pattern))


def latest_per_device(log: DataFrame) -> DataFrame:
    """Payload of the most recently arrived logged message of each device (ties by larger msg_id)."""
    latest = F.max_by(F.struct("payload", "msg_id", "received_at"), F.struct("received_at", "msg_id"))
    return (log.groupBy("device_id").agg(latest.alias("_l"))
            .select("device_id", "_l.payload", "_l.msg_id", "_l.received_at"))


def decode_telemetry(df: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """Reading fields of every valid subscribed message whose payload is a JSON object."""
    c = classify_messages(subscribed_messages(df, pattern), pattern)
    return (c.filter(F.col("check.reason").isNull() & F.col("check.is_object"))
            .select("msg_id", "check.device_id", "check.seq", "check.temperature", "check.humidity",
                    "check.voltage", F.timestamp_micros("check.reading_us").alias("reading_time")))


def readings(df: DataFrame, per: str = "content") -> DataFrame:
    """Decoded readings from telemetry topics ('edge/sensors/<device>/telemetry').

    ``per='content'`` counts deliveries with identical topic and payload once (keeping the smallest
    msg_id and earliest arrival); ``per='message'`` keeps every distinct msg_id."""
    t = df.filter(is_telemetry_topic("topic"))
    if per == "content":
        t = t.groupBy("topic", "payload").agg(F.min("msg_id").alias("msg_id"), F.min("received_at").alias("received_at"))
    else:
        t = unique_messages(t)
    c = with_payload_check(t)
    return (c.filter(F.col("check.reason").isNull() & F.col("check.is_object"))
            .select("msg_id", topic_device("topic").alias("device_id"),
                    *[F.col(f"check.{f}").alias(f) for f in READING_FIELDS],
                    F.timestamp_micros("check.reading_us").alias("reading_time"), "received_at"))


def device_hourly_stats(rd: DataFrame) -> DataFrame:
    """Per device and UTC hour of device time: readings and sensor statistics."""
    return (rd.filter(F.col("reading_time").isNotNull())
            .groupBy("device_id", utc_hour("reading_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.avg("temperature").alias("avg_temperature"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.avg("humidity").alias("avg_humidity"),
                 F.avg("voltage").alias("avg_voltage")))


def device_sliding_stats(rd: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Sliding windows of device time aligned to the epoch: readings and mean temperature."""
    w = F.window("reading_time", size, slide)
    return (rd.filter(F.col("reading_time").isNotNull())
            .groupBy("device_id", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("temperature").alias("avg_temperature"))
            .select("device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_readings", "avg_temperature"))


def range_alerts(rd: DataFrame, ranges: dict | None = None) -> DataFrame:
    """One row per reading field outside its designed range."""
    ranges = ranges or SENSOR_RANGES
    entries = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("value"),
                                 ((F.col(name) < lo) | (F.col(name) > hi)).alias("out"))
                        for name, (lo, hi) in ranges.items()])
    return (rd.select("msg_id", "device_id", "reading_time", F.inline(entries))
            .filter(F.col("out"))
            .select("msg_id", "field", "device_id", "reading_time", "value"))


def sequence_gaps(rd: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Runs of increasing sequence numbers per device (a run restarts where seq does not grow) and
    the numbers lost inside each run."""
    order = ["reading_time", "seq", "msg_id"]
    base = rd.filter(F.col("seq").isNotNull() & F.col("reading_time").isNotNull()).select(
        "device_id", "msg_id", "seq", "reading_time", time_bucket("reading_time", bucket_seconds).alias("_b"))
    runs = assign_segments(base, ["device_id"], order, "_b", ["seq"],
                           starts=lambda prev, cur: cur["seq"] <= prev["seq"], out="_run")
    return (runs.groupBy("device_id", "_run")
            .agg(F.max_by("seq", F.struct(*order)).alias("last_seq"),
                 F.count(F.lit(1)).alias("n_readings"))
            .select("device_id", F.col("_run.reading_time").alias("run_start"),
                    F.col("_run.seq").alias("first_seq"), "last_seq", "n_readings",
                    (F.col("last_seq") - F.col("_run.seq") + 1 - F.col("n_readings")).alias("missing")))


def device_sessions(rd: DataFrame, gap_seconds: int = 300, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Sessions of device time per device: a gap of ``gap_seconds`` or more starts a new one."""
    base = rd.filter(F.col("reading_time").isNotNull()).select(
        "device_id", "reading_time", time_bucket("reading_time", bucket_seconds).alias("_b"))
    sessions = assign_segments(
        base, ["device_id"], ["reading_time"], "_b", ["reading_time"],
        starts=lambda prev, cur: seconds_between(cur["reading_time"], prev["reading_time"]) >= gap_seconds,
        out="_session")
    return (sessions.groupBy("device_id", F.col("_session.reading_time").alias("session_start"))
            .agg(F.max("reading_time").alias("session_end"), F.count(F.lit(1)).alias("n_readings")))


def with_lag(rd: DataFrame) -> DataFrame:
    return (rd.filter(F.col("reading_time").isNotNull())
            .withColumn("lag_s", seconds_between("received_at", "reading_time")))


def delivery_lag_quantiles(rd: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device: readings and approximate median and 99th percentile of delivery lag."""
    q = F.percentile_approx("lag_s", [0.5, 0.99], accuracy)
    return (with_lag(rd).groupBy("device_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("device_id", "n", F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p99_lag_s")))


def late_readings(rd: DataFrame, threshold_s: float = 600.0) -> DataFrame:
    """Readings delivered more than ``threshold_s`` seconds after their device time."""
    return (with_lag(rd).filter(F.col("lag_s") > threshold_s)
            .select("msg_id", "device_id", "reading_time", "received_at", "lag_s"))


def latest_by_device_time(rd: DataFrame) -> DataFrame:
    """Most recent reading of each device by its own clock (ties by larger msg_id)."""
    cols = ["msg_id", "seq", "temperature", "humidity", "voltage", "reading_time", "received_at"]
    best = F.max_by(F.struct(*cols), F.struct("reading_time", "msg_id"))
    return (rd.filter(F.col("reading_time").isNotNull()).groupBy("device_id").agg(best.alias("_r"))
            .select("device_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def temperature_outliers(rd: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` population standard deviations from their device's mean temperature.
    The per-device statistics are one row per device, written once, so that Spark knows their size when it joins them back."""
    temps = rd.filter(F.col("temperature").isNotNull()).select("msg_id", "device_id", "temperature")
    stats = temps.groupBy("device_id").agg(F.avg("temperature").alias("_mean"),
                                          F.stddev_pop("temperature").alias("_sd"))
    joined = temps.join(materialize(stats, "device-temperatures"), "device_id", "inner")
    z = (F.col("temperature") - F.col("_mean")) / F.col("_sd")
    return (joined.filter((F.col("_sd") > 0) & (F.abs(F.col("temperature") - F.col("_mean")) > k * F.col("_sd")))
            .select("msg_id", "device_id", "temperature", z.alias("zscore")))


def topic_volume(df: DataFrame) -> DataFrame:
    """Per topic, subscribed or not: messages, payload bytes, first and last arrival."""
    sizes = df.select("msg_id", "topic", "received_at", F.octet_length("payload").cast("long").alias("_size"))
    return (unique_messages(sizes).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.sum("_size").alias("n_bytes"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received")))


def duplicate_deliveries(df: DataFrame) -> DataFrame:
    """Publications (identical topic and payload) delivered under two or more msg_ids."""
    return (unique_messages(df.select("msg_id", "topic", "payload", "received_at")).groupBy("topic", "payload")
            .agg(F.min("msg_id").alias("first_msg_id"), F.count(F.lit(1)).alias("n_deliveries"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
            .filter(F.col("n_deliveries") >= 2)
            .select("first_msg_id", "topic", "n_deliveries", "first_received", "last_received"))


def device_message_quality(df: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """Per topic device: subscribed messages, logged ones and rejections by reason."""
    c = classify_messages(subscribed_messages(df, pattern), pattern)
    reason = F.col("check.reason")
    agg = c.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(reason.isNull()).alias("n_logged"),
        F.count_if(reason == INVALID_UTF8).alias("n_invalid_utf8"),
        F.count_if(reason == INVALID_JSON).alias("n_invalid_json"))
    share = (F.col("n_invalid_utf8") + F.col("n_invalid_json")) / F.col("n_messages")
    return agg.withColumn("reject_share", share.cast("double"))


def device_id_mismatch(df: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """Valid messages whose payload names another device than their topic."""
    c = classify_messages(subscribed_messages(df, pattern), pattern)
    payload_device = F.col("check.device_id")
    return (c.filter(F.col("check.reason").isNull() & F.col("check.is_object") & payload_device.isNotNull()
                     & (payload_device != F.col("device_id")))
            .select("msg_id", F.col("device_id").alias("topic_device"),
                    payload_device.alias("payload_device"), "received_at"))


def hourly_active_devices(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival hour: logged messages and a HyperLogLog++ estimate of distinct devices."""
    return (log.groupBy(utc_hour("received_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.approx_count_distinct("device_id", rsd).alias("approx_devices")))


def silent_devices(log: DataFrame, as_of, min_silence_s: int = 3600) -> DataFrame:
    """Devices whose last logged arrival is at least ``min_silence_s`` before ``as_of``."""
    last = log.groupBy("device_id").agg(F.max("received_at").alias("last_seen"))
    silence_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_seen")
    return (last.withColumn("_us", silence_us)
            .filter(F.col("_us") >= min_silence_s * 1_000_000)
            .select("device_id", "last_seen", F.floor(F.col("_us") / 1_000_000).cast("long").alias("silent_seconds")))


def log_volume_by_day(log: DataFrame) -> DataFrame:
    """Per UTC arrival day: logged messages, distinct devices and payload bytes."""
    return (log.groupBy(utc_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.countDistinct("device_id").alias("n_devices"),
                 F.sum(F.octet_length("payload").cast("long")).alias("n_bytes")))


def payload_field_profile(df: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """The fields that the JSON objects of subscribed messages hold, by kind of message (the fourth topic piece) and type.

    A field within an object is named by all keys on the way, each after a '/'. ``share`` is the part of the kind's objects
    with the field. Every object also counts under an empty path, which gives the totals."""
    found = subscribed_messages(df, pattern).select(
        topic_device("topic", 3, "").alias("kind"), "received_at", F.explode(payload_fields("payload")).alias("_entry"))
    counts = materialize(found.groupBy("kind", "_entry").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received")), "payload-fields")
    totals = counts.filter(F.col("_entry") == "object").select("kind", F.col("n_messages").alias("_total"))
    value_type = F.substring_index("_entry", "/", 1)
    return (counts.filter(F.contains("_entry", F.lit("/"))).join(totals, "kind")
            .select("kind", F.expr("substring(_entry, instr(_entry, '/'))").alias("field"), value_type.alias("value_type"),
                    "n_messages", (F.col("n_messages") / F.col("_total")).alias("share"), "first_received", "last_received"))
