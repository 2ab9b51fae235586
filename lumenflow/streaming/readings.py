"""Hourly device statistics as a stream that never drops late readings.

Each micro-batch decodes the readings on telemetry topics, stores the ones whose (topic, payload) was
not stored before (a reading table partitioned by the UTC day of device time, so a redelivery meets
its original in the same partition), and appends one slice of partial sums per (device, hour). The
statistics are the merge of all slices: counts and sums add, minima and maxima combine, so a reading
that arrives hours late simply adds to its own hour and the final table equals the batch result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lumenflow.functions.messages import is_telemetry_topic, topic_device
from lumenflow.operators.telemetry import with_payload_check
from lumenflow.functions.time import utc_date, utc_hour
from lumenflow.sources.stream import message_stream
from lumenflow.streaming.sinks import idempotent_append, overwrite_batch, read_or_empty

FIELDS = ["temperature", "humidity", "voltage"]
SLICE_SCHEMA = T.StructType(
    [T.StructField("device_id", T.StringType()), T.StructField("hour", T.TimestampType()),
     T.StructField("n_readings", T.LongType())]
    + [T.StructField(f"{s}_{f}", T.DoubleType()) for f in FIELDS for s in ("sum", "min", "max")]
    + [T.StructField(f"n_{f}", T.LongType()) for f in FIELDS]
    + [T.StructField("batch_id", T.LongType())])


def batch_readings(batch: DataFrame) -> DataFrame:
    """Readings of a batch with a device time, one per distinct (topic, payload)."""
    t = batch.filter(is_telemetry_topic("topic")).select("topic", "payload").distinct()
    c = with_payload_check(t)
    return (c.filter(F.col("check.reason").isNull() & F.col("check.is_object")
                     & F.col("check.reading_us").isNotNull())
            .select("topic", "payload", topic_device("topic").alias("device_id"),
                    *[F.col(f"check.{f}").alias(f) for f in FIELDS],
                    F.timestamp_micros("check.reading_us").alias("reading_time"))
            .withColumn("day", utc_date("reading_time")))


def hourly_slice(readings: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_readings")]
    for f in FIELDS:
        aggs += [F.sum(f).alias(f"sum_{f}"), F.min(f).alias(f"min_{f}"), F.max(f).alias(f"max_{f}"),
                 F.count(f).alias(f"n_{f}")]
    return readings.groupBy("device_id", utc_hour("reading_time").alias("hour")).agg(*aggs)


def process_readings(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    rows = batch_readings(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new = idempotent_append(rows, f"{output_dir}/readings", ["topic", "payload"], batch_id)
        overwrite_batch(hourly_slice(new.drop("batch_id")), f"{output_dir}/hourly", batch_id)
    finally:
        rows.unpersist()


def start_device_hourly_stats(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                              glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    writer = (message_stream(spark, source_dir, glob).writeStream
              .foreachBatch(lambda df, bid: process_readings(df, bid, output_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_device_hourly_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Merge all slices into per (device, hour) statistics."""
    slices = read_or_empty(spark, f"{output_dir}/hourly", SLICE_SCHEMA)

    def mean(f: str) -> F.Column:
        return F.try_divide(F.sum(f"sum_{f}"), F.sum(f"n_{f}").cast("double"))
    return (slices.groupBy("device_id", "hour")
            .agg(F.sum("n_readings").cast("long").alias("n_readings"),
                 mean("temperature").alias("avg_temperature"),
                 F.min("min_temperature").alias("min_temperature"),
                 F.max("max_temperature").alias("max_temperature"),
                 mean("humidity").alias("avg_humidity"),
                 mean("voltage").alias("avg_voltage")))
