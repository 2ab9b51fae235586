"""Ordered scans per key that never send a whole key to one task.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task. When a single
device or counter holds a third of all rows, that task holds a third of the data. These helpers
split each key's rows into buckets of a fixed width in time:

* the window runs per ``(key, bucket)``, so no task holds more than one bucket of one key, and one row
  with a wrong clock changes no other bucket;
* a per-``(key, bucket)`` summary carries state across bucket boundaries (last row, latest segment
  start, running count) through a window over the summary;
* the summary is joined back on ``(key, bucket)``. The rows are already hash-partitioned on exactly
  those columns by the first window, so only the summary is shuffled for the join.

Buckets must be monotone in the order: every row of bucket b comes before every row of bucket b' > b.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 60


def time_bucket(time_col: str, seconds: int = BUCKET_SECONDS) -> Column:
    """Number of the ``seconds``-long span that a time falls in; NULL for a missing time."""
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(seconds * 1_000_000)).cast("long")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def assign_segments(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                    values: Sequence[str], starts: Callable[[Column, Column], Column],
                    out: str = "segment") -> DataFrame:
    """Split each key's ordered rows into segments and tag every row with its segment's first row.

    ``starts(prev, cur)`` gets structs of ``values`` for the previous row (NULL for a key's first row)
    and the current row and says whether the current row opens a new segment; a key's first row
    always does. ``out`` is the struct of ``order`` columns of the segment's first row.
    """
    keys, order, values = list(keys), list(order), list(values)
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    cur = F.struct(*_cols(values))
    pos = F.struct(*_cols(order))
    rows = df.select("*", F.lag(cur).over(w).alias("_prev_in"), F.row_number().over(w).alias("_rn"))
    inner_start = (F.col("_rn") > 1) & starts(F.col("_prev_in"), cur)
    summary = (rows.groupBy(*keys, bucket)
               .agg(F.max_by(cur, pos).alias("_last"),
                    F.min_by(F.struct(cur.alias("v"), pos.alias("p")), pos).alias("_first"),
                    F.max(F.when(inner_start, pos)).alias("_inner")))
    by_bucket = Window.partitionBy(*keys).orderBy(bucket)
    summary = summary.withColumn("_carry_prev", F.lag("_last").over(by_bucket))
    first_starts = F.col("_carry_prev").isNull() | starts(F.col("_carry_prev"), F.col("_first.v"))
    summary = summary.withColumn("_first_start", F.coalesce(first_starts, F.lit(False)))
    bucket_max = F.greatest(F.when(F.col("_first_start"), F.col("_first.p")), F.col("_inner"))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, bucket, "_first_start",
                             F.max(bucket_max).over(earlier).alias("_carry_seg"))
    joined = rows.join(summary, [*keys, bucket], "inner")
    is_start = F.when(F.col("_rn") == 1, F.col("_first_start")).otherwise(inner_start)
    running = F.max(F.when(is_start, pos)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (joined.withColumn(out, F.greatest(running, F.col("_carry_seg")))
            .drop("_prev_in", "_rn", "_first_start", "_carry_seg"))


def running_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                     out: str) -> DataFrame:
    """Add ``out`` = 1-based position of the row within its key under a total ``order``."""
    keys, order = list(keys), list(order)
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    rows = df.withColumn("_pos_in_bucket", F.row_number().over(w))
    summary = rows.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    carry_w = (Window.partitionBy(*keys).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, bucket,
                             F.coalesce(F.sum("_n").over(carry_w), F.lit(0)).alias("_offset"))
    joined = rows.join(summary, [*keys, bucket], "inner")
    return (joined.withColumn(out, (F.col("_offset") + F.col("_pos_in_bucket")).cast("long"))
            .drop("_pos_in_bucket", "_offset"))
