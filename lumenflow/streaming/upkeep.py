"""Upkeep of the gateway's tables: merges the many small files that its micro-batches leave."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.operators.telemetry import latest_per_device
from lumenflow.session import materialize
from lumenflow.streaming.gateway import LOG_SCHEMA, STATE_SCHEMA, GatewayTables, live_log, live_state
from lumenflow.streaming.merges import Merges, newer_slices, read_merges, record_merges
from lumenflow.streaming.sinks import BATCH_COL, read_or_empty

#: Merged files hold about so many payload bytes.
FILE_BYTES = 128 << 20


def log_files(log: DataFrame) -> DataFrame:
    """(day, n_messages, n_bytes, n_files) of a log that was read with ``live_log``."""
    return log.groupBy("day").agg(F.count("*").alias("n_messages"), F.sum(F.octet_length("payload")).alias("n_bytes"),
                                  F.count_distinct("file").alias("n_files"))


def merge_gateway_slices(spark: SparkSession, output_dir: str, through: int | None = None) -> None:
    """Merge the log's files within each day, and the state into one row per device.

    Only days with new slices are written anew. Nothing changes for readers until all is written; then a single record
    switches them over. A run that stops before that leaves files that nobody reads, and is simply repeated. Without new
    slices nothing is written. While the gateway runs, pass its last finished batch as ``through``; without it, all
    slices are taken to be complete."""
    tables, merges = GatewayTables(output_dir), read_merges(spark, output_dir)
    done = F.lit(True) if through is None else F.col(BATCH_COL) <= through
    # Every batch with a valid message writes a slice of the state.
    last = newer_slices(read_or_empty(spark, tables.state, STATE_SCHEMA), merges).where(done).agg(F.max(BATCH_COL)).first()[0]
    if last is None:
        return
    merged = F.col(BATCH_COL) <= last
    fresh = newer_slices(read_or_empty(spark, tables.log, LOG_SCHEMA), merges).where(merged)
    days = [str(r["day"]) for r in fresh.select("day").distinct().collect()]
    run = f"{output_dir}/merged/{last}-{uuid.uuid4().hex}"

    log = live_log(spark, output_dir, days, merged)
    sizes = log_files(log).select("day", F.least("n_files", F.floor(F.col("n_bytes") / FILE_BYTES) + 1).alias("parts"))
    parted = log.drop("file").join(materialize(sizes, "merged-file-counts"), "day")
    parted = parted.withColumn("part", F.pmod(F.xxhash64("msg_id"), F.col("parts"))).repartition("day", "part")
    parted.drop("part", "parts").write.mode("errorifexists").partitionBy("day").parquet(f"{run}/log")
    latest_per_device(live_state(spark, output_dir, merged)).write.mode("errorifexists").parquet(f"{run}/state")
    folders = {dt.date.fromisoformat(day): f"{run}/log/day={day}" for day in days}
    record_merges(spark, output_dir, Merges(last, folders, f"{run}/state"))


def upkeep_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Merge the slices and return (day, n_messages, files_before, files_after) for every day with log rows."""
    before = materialize(log_files(live_log(spark, output_dir)), "log-files-before")
    merge_gateway_slices(spark, output_dir)
    after = log_files(live_log(spark, output_dir)).select("day", F.col("n_files").alias("files_after"))
    return before.join(after, "day").select("day", "n_messages", F.col("n_files").alias("files_before"), "files_after")
