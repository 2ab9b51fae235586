"""Regular time series: irregular readings interpolated on an hourly grid, and a forecast of hourly counts.

Readings are first reduced to the first and last one of each hour, with partial aggregation, so a very busy device takes
no more rows than any other before its hours are put in order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.functions.time import MICROS_PER_SECOND, utc_hour

HOUR_US = 3600 * MICROS_PER_SECOND
SERIES = ("temperature", "humidity", "voltage")


def _floor_hour(us: Column) -> Column:
    return us - F.pmod(us, F.lit(HOUR_US))


def hourly_series(rd: DataFrame, first: datetime, last: datetime, fields: tuple[str, ...] = SERIES) -> DataFrame:
    """Each device's fields at every whole UTC hour from ``first`` to ``last``, on the line between the readings around it.

    A field is NULL before its first and after its last known value, and hours without any value have no row. Readings of
    a device at the same time count as one with their mean; missing values and readings without a time are passed over."""
    points = (rd.filter(F.col("reading_time").isNotNull())
              .groupBy("device_id", F.unix_micros("reading_time").alias("at")).agg(*[F.avg(f).alias(f) for f in fields]))
    known = {f: F.when(F.col(f).isNotNull(), F.col("at")) for f in fields}
    # The end of the hour in which a reading lies is the first grid time that it can't come after.
    hours = points.groupBy("device_id", (-_floor_hour(-F.col("at"))).alias("grid")).agg(*[c for f, at in known.items() for c in (
        F.min(at).alias(f"{f}_head_at"), F.min_by(f, at).alias(f"{f}_head"), F.max(at).alias(f"{f}_tail_at"), F.max_by(f, at).alias(f"{f}_tail"))])
    ahead, back = [Window.partitionBy("device_id").orderBy(order) for order in (F.asc("grid"), F.desc("grid"))]
    later = back.rowsBetween(Window.unboundedPreceding, -1)
    # Up to the next hour with readings, each field lies between its last value so far and its first one after that.
    spans = hours.select("device_id", "grid", F.lead("grid").over(ahead).alias("until"), *[c for f in fields for c in (
        *[F.last(f"{f}_{end}", ignorenulls=True).over(ahead.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{f}_{end}") for end in ("tail_at", "tail")],
        *[F.last(f"{f}_{end}", ignorenulls=True).over(later).alias(f"{f}_next{end[4:]}") for end in ("head_at", "head")])])
    low = -_floor_hour(-F.unix_micros(F.lit(first).cast("timestamp")))
    high = _floor_hour(F.unix_micros(F.lit(last).cast("timestamp")))
    begin, end = F.greatest("grid", low), F.least(F.coalesce(F.col("until") - HOUR_US, F.col("grid")), high)
    at_grid = F.explode(F.when(begin <= end, F.sequence(begin, end, F.lit(HOUR_US)))).alias("at")

    def value(f: str) -> Column:
        tail_at, tail, next_at, next_value = [F.col(f"{f}_{end}") for end in ("tail_at", "tail", "next_at", "next")]
        part = (F.col("at") - tail_at) / (next_at - tail_at)
        return F.when(F.col("at") == tail_at, tail).otherwise(tail + (next_value - tail) * part)

    return (spans.select("*", at_grid).select("device_id", F.timestamp_micros("at").alias("grid_time"), *[value(f).alias(f) for f in fields])
            .filter(F.coalesce(*fields).isNotNull()))


def hourly_forecast(requests: DataFrame, start: datetime, days: int = 7) -> DataFrame:
    """Requests expected in each hour of the ``days`` after ``start``, next to those that came.

    An hour's forecast is the median count at that time of day over all past days, times the level of its weekday: the median
    of the weekday's totals over the median of all days'. Medians leave out a load test that doesn't return. Hours without
    requests count as 0; without any past, all forecasts are 0. Requests with the same id count once."""
    spark = requests.sparkSession
    counts = requests.dropDuplicates(["request_id"]).groupBy(utc_hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    begin = F.unix_micros(F.lit(start).cast("timestamp"))
    hours_back = F.floor((begin - F.unix_micros("hour")) / HOUR_US)
    back = counts.select(F.max(hours_back).alias("hours")).first().hours or 0
    past_days = max(0, -(-back // 24))
    at = F.timestamp_micros(begin + F.col("id") * HOUR_US).alias("hour")
    grid = spark.range(-24 * past_days, 24 * days).select(
        at, F.pmod("id", F.lit(24)).alias("of_day"), F.floor(F.col("id") / 24).alias("day"))
    grid = grid.join(counts, "hour", "left").select(
        "hour", "of_day", "day", F.pmod("day", F.lit(7)).alias("weekday"), F.coalesce("n", F.lit(0)).alias("n_requests"))
    past = grid.filter(F.col("day") < 0)
    by_hour = past.groupBy("of_day").agg(F.median("n_requests").alias("usual"))
    totals = past.groupBy("day", "weekday").agg(F.sum("n_requests").alias("total"))
    by_weekday = totals.groupBy("weekday").agg(F.median("total").alias("weekday_total"))
    level = F.when(F.col("all_days") > 0, F.col("weekday_total") / F.col("all_days"))
    return (grid.filter(F.col("day") >= 0).join(by_hour, "of_day", "left").join(by_weekday, "weekday", "left")
            .withColumn("all_days", totals.agg(F.median("total")).scalar())
            .select("hour", "n_requests", F.coalesce(F.col("usual") * F.coalesce(level, F.lit(1.0)), F.lit(0.0)).alias("forecast")))
