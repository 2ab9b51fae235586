"""Telemetry gateway as a stream: subscription filter, UTF-8 and JSON validation, the append-only
telemetry log (partitioned by arrival day), the rejected-message quarantine, and per-device latest
state kept as an upsert table.

Tables under ``output_dir``:

* ``log/``        - one row per valid subscribed message (msg_id once, redeliveries kept);
* ``rejected/``   - one row per invalid subscribed message with its reason;
* ``state/``      - per micro-batch, the latest payload of each device seen in it; reading merges the
                    slices by arrival time, so the latest state is exact whatever the batch order;
* ``merged/``, ``merges/`` - what upkeep has merged (``streaming.upkeep``), read in place of the slices.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lumenflow.functions.messages import SENSOR_SUBSCRIPTION
from lumenflow.functions.time import utc_date
from lumenflow.operators.telemetry import classify_messages, latest_per_device, log_rows, subscribed_messages
from lumenflow.sources.stream import message_stream
from lumenflow.streaming.merges import newer_slices, read_merges
from lumenflow.streaming.sinks import (
    BATCH_COL,
    day_folders,
    first_batch,
    idempotent_append,
    key_range,
    overwrite_batch,
    partition_values,
    read_or_empty,
)

LOG_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("device_id", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("qos", T.IntegerType()),
    T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType()),
])
LOG_COLUMNS = ["msg_id", "topic", "device_id", "payload", "received_at", "qos"]
REJECTED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("msg_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


@dataclass(frozen=True)
class GatewayTables:
    output_dir: str

    @property
    def log(self) -> str:
        return f"{self.output_dir}/log"

    @property
    def rejected(self) -> str:
        return f"{self.output_dir}/rejected"

    @property
    def state(self) -> str:
        return f"{self.output_dir}/state"


def classify_batch(batch: DataFrame, pattern: str = SENSOR_SUBSCRIPTION) -> DataFrame:
    """Subscribed messages of a batch, once per msg_id, with device id, payload check and arrival day."""
    return classify_messages(subscribed_messages(batch, pattern), pattern).withColumn("day", utc_date("received_at"))


def append_log(classified: DataFrame, batch_id: int, tables: GatewayTables, days: list | None = None,
               bounds: tuple | None = None) -> None:
    """Append the valid messages to the telemetry log (partitioned by arrival day)."""
    valid = log_rows(classified).withColumn("day", utc_date("received_at"))
    days = partition_values(valid) if days is None else days
    stored = live_log(classified.sparkSession, tables.output_dir, days, F.col(BATCH_COL) != batch_id) if days else None
    idempotent_append(valid, tables.log, ["msg_id"], batch_id, parts=days, bounds=bounds, stored=stored)


def append_rejected(classified: DataFrame, batch_id: int, tables: GatewayTables, days: list | None = None,
                    bounds: tuple | None = None) -> None:
    """Append the invalid messages, with their reason, to the quarantine."""
    bad = (classified.filter(F.col("check.reason").isNotNull())
           .select("msg_id", "topic", F.col("check.reason").alias("reason"), "day"))
    idempotent_append(bad, tables.rejected, ["msg_id"], batch_id, parts=days, bounds=bounds)


def upsert_state(classified: DataFrame, batch_id: int, tables: GatewayTables) -> None:
    """Upsert the latest payload of every device seen in the batch into the state table."""
    overwrite_batch(latest_per_device(log_rows(classified)), tables.state, batch_id)


def process_messages(batch: DataFrame, batch_id: int, tables: GatewayTables,
                     pattern: str = SENSOR_SUBSCRIPTION) -> None:
    """Handle one micro-batch of landed messages (also callable on a batch DataFrame)."""
    classified = classify_batch(batch, pattern).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = partition_values(classified)
        bounds = key_range(classified, "msg_id")
        # The three sinks are independent: submit them as concurrent Spark jobs over the cached batch.
        with ThreadPoolExecutor(max_workers=3) as pool:
            steps = [pool.submit(append_log, classified, batch_id, tables, days, bounds),
                     pool.submit(append_rejected, classified, batch_id, tables, days, bounds),
                     pool.submit(upsert_state, classified, batch_id, tables)]
            for step in steps:
                step.result()
    finally:
        classified.unpersist()


def start_gateway(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                  glob: str | None = None, available_now: bool = True,
                  pattern: str = SENSOR_SUBSCRIPTION, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the gateway over Parquet files landing in ``source_dir``."""
    tables = GatewayTables(output_dir)
    stream = message_stream(spark, source_dir, glob=glob, max_files_per_trigger=max_files_per_trigger)
    first = first_batch(checkpoint_dir, read_or_empty(spark, tables.state, STATE_SCHEMA), read_merges(spark, output_dir).through)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_messages(df, first + bid, tables, pattern))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def live_log(spark: SparkSession, output_dir: str, days: list[str] | None = None, batches: Column | None = None) -> DataFrame:
    """The log's rows with their day and file: merged files, and the slices since. ``days`` restricts both, so that only their
    folders are opened; ``batches`` is a condition on the slices."""
    merges = read_merges(spark, output_dir)
    slices = read_or_empty(spark, GatewayTables(output_dir).log, LOG_SCHEMA, day_folders(days) if days else "")
    slices = newer_slices(slices, merges).where(F.lit(True) if batches is None else batches)
    columns = [*LOG_COLUMNS, "day", F.input_file_name().alias("file")]
    log = slices.select(*columns)
    merged = [folder for day, folder in merges.days.items() if days is None or str(day) in days]
    if merged:
        schema = T.StructType([f for f in LOG_SCHEMA.fields if f.name in LOG_COLUMNS])
        log = log.unionByName(spark.read.schema(schema).parquet(*merged).withColumn("day", utc_date("received_at")).select(*columns))
    return log


def live_state(spark: SparkSession, output_dir: str, batches: Column | None = None) -> DataFrame:
    """The merged state and the slices since; a device can be in each."""
    merges = read_merges(spark, output_dir)
    state = newer_slices(read_or_empty(spark, GatewayTables(output_dir).state, STATE_SCHEMA), merges)
    state = state.where(F.lit(True) if batches is None else batches).drop(BATCH_COL)
    if merges.state:
        state = state.unionByName(spark.read.schema(state.schema).parquet(merges.state))
    return state


def read_log(spark: SparkSession, output_dir: str) -> DataFrame:
    return live_log(spark, output_dir).select(*LOG_COLUMNS)


def read_rejected(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_or_empty(spark, GatewayTables(output_dir).rejected, REJECTED_SCHEMA).select("msg_id", "topic", "reason")


def read_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Latest payload per device, merging the slices since the last upkeep."""
    return latest_per_device(live_state(spark, output_dir))
