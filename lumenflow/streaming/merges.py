"""Which slices of a gateway's tables have been merged, and where to.

Upkeep writes merged files into a folder of their own. What counts is the record of merges: one small file per run, written last.
Spark makes it visible in one step, so readers see either all of a run's merges or none. Slices up to the merged batch are not
read any more and can be left to the storage's retention rules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.streaming.sinks import BATCH_COL, read_or_empty

MERGES_SCHEMA = "through long, day date, folder string"


@dataclass(frozen=True)
class Merges:
    """Everything up to batch ``through`` is merged: the log by day, and the state."""

    through: int = -1
    days: dict[dt.date, str] = field(default_factory=dict)
    state: str | None = None


def read_merges(spark: SparkSession, output_dir: str) -> Merges:
    """The newest merge of every day and of the state, which is the record without a day."""
    records = read_or_empty(spark, f"{output_dir}/merges", MERGES_SCHEMA)
    rows = records.groupBy("day").agg(F.max("through").alias("through"), F.max_by("folder", "through").alias("folder")).collect()
    folders = {r["day"]: f"{output_dir}/{r['folder']}" for r in rows}
    state = folders.pop(None, None)
    return Merges(max((r["through"] for r in rows), default=-1), folders, state)


def record_merges(spark: SparkSession, output_dir: str, merges: Merges) -> None:
    """Switch over to merged files. Folders are stored relative to ``output_dir``, so the tables can be moved."""
    folders = {**merges.days, None: merges.state}
    rows = [(merges.through, day, folder.removeprefix(f"{output_dir}/")) for day, folder in folders.items()]
    spark.createDataFrame(rows, MERGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{output_dir}/merges")


def newer_slices(slices: DataFrame, merges: Merges) -> DataFrame:
    """The slices that are not merged yet; the others' folders are not opened."""
    return slices.where(F.col(BATCH_COL) > merges.through)
