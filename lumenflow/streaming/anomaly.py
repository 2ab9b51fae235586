"""Streaming anomaly scoring: readings arriving on the telemetry topics are scored against a fitted
per-device model (a static table joined to the stream) and appended to a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumenflow.functions.messages import is_telemetry_topic, topic_device
from lumenflow.operators.telemetry import with_payload_check
from lumenflow.operators.anomaly import score_readings
from lumenflow.sources.stream import message_stream


def stream_readings(messages: DataFrame) -> DataFrame:
    """Stateless decoding of telemetry-topic messages (batch or stream)."""
    c = with_payload_check(messages.filter(is_telemetry_topic("topic")))
    return (c.filter(F.col("check.reason").isNull() & F.col("check.is_object"))
            .select("msg_id", topic_device("topic").alias("device_id"), "check.temperature", "check.humidity",
                    "check.voltage", F.timestamp_micros("check.reading_us").alias("reading_time"), "received_at"))


def start_anomaly_scoring(spark: SparkSession, source_dir: str, model_path: str, output_dir: str,
                          checkpoint_dir: str, glob: str | None = None, available_now: bool = True,
                          since=None) -> StreamingQuery:
    """Score readings landing in ``source_dir`` (only those received at or after ``since``, if given)
    against the model stored at ``model_path`` and append them to ``output_dir``."""
    model = spark.read.parquet(model_path)
    messages = message_stream(spark, source_dir, glob)
    if since is not None:
        messages = messages.filter(F.col("received_at") >= F.lit(since))
    scored = score_readings(stream_readings(messages), model)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
