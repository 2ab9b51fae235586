"""Bucketed ordered scans against brute-force pandas versions, with one very hot key."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenflow.operators.ordered import assign_segments, running_position, time_bucket
from lumenflow.operators.telemetry import device_sessions, sequence_gaps

READING_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("device_id", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("reading_time", T.TimestampType()),
])


def _readings(n=3000, seed=7):
    rng = np.random.default_rng(seed)
    # made-up readings: one device gets about a third of the rows; gaps span many hour buckets
    devices = rng.choice(["hot", "a", "b", "", "c"], size=n, p=[0.4, 0.2, 0.2, 0.1, 0.1])
    base = pd.Timestamp("2026-03-02T00:00:00Z")
    seconds = np.cumsum(rng.exponential(120.0, size=n)).round(3)
    times = [(base + pd.Timedelta(milliseconds=int(s * 1000))).tz_localize(None) for s in rng.permutation(seconds)]
    seqs = rng.integers(1, 40, size=n)
    seqs[rng.random(n) < 0.05] = seqs[0]  # repeated sequence numbers and equal times
    rows = [(int(i), str(d), int(s), t.to_pydatetime()) for i, (d, s, t) in enumerate(zip(devices, seqs, times))]
    rows.append((n, "hot", 5, rows[0][3]))  # a tie in time with another row
    return rows


def test_sessions_match_brute_force(spark):
    rows = _readings()
    df = spark.createDataFrame(rows, READING_SCHEMA)
    got = {(r.device_id, r.session_start.isoformat(), r.session_end.isoformat(), r.n_readings)
           for r in device_sessions(df).collect()}
    pdf = pd.DataFrame(rows, columns=["msg_id", "device_id", "seq", "reading_time"])
    want = set()
    for dev, g in pdf.groupby("device_id"):
        ts = sorted(g.reading_time)
        start, last, count = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() >= 300:
                want.add((dev, start.isoformat(), last.isoformat(), count))
                start, count = t, 0
            last, count = t, count + 1
        want.add((dev, start.isoformat(), last.isoformat(), count))
    assert got == want


def test_sequence_runs_match_brute_force(spark):
    rows = _readings(seed=11)
    df = spark.createDataFrame(rows, READING_SCHEMA)
    got = {(r.device_id, r.run_start.isoformat(), r.first_seq, r.last_seq, r.n_readings, r.missing)
           for r in sequence_gaps(df).collect()}
    pdf = pd.DataFrame(rows, columns=["msg_id", "device_id", "seq", "reading_time"])
    want = set()
    for dev, g in pdf.groupby("device_id"):
        g = g.sort_values(["reading_time", "seq", "msg_id"])
        runs, cur = [], []
        for r in g.itertuples():
            if cur and r.seq <= cur[-1].seq:
                runs.append(cur)
                cur = []
            cur.append(r)
        runs.append(cur)
        for run in runs:
            seqs = [r.seq for r in run]
            want.add((dev, run[0].reading_time.isoformat(), seqs[0], seqs[-1], len(run),
                      seqs[-1] - seqs[0] + 1 - len(set(seqs))))
    assert got == want


def test_running_position_matches_row_number(spark):
    rows = _readings(seed=3)
    df = spark.createDataFrame(rows, READING_SCHEMA).withColumn(
        "_b", F.date_trunc("hour", "reading_time"))
    got = {(r.msg_id, r.pos) for r in running_position(df, ["device_id"], ["reading_time", "msg_id"], "_b", "pos")
           .select("msg_id", "pos").collect()}
    pdf = pd.DataFrame(rows, columns=["msg_id", "device_id", "seq", "reading_time"])
    pdf = pdf.sort_values(["device_id", "reading_time", "msg_id"])
    pdf["pos"] = pdf.groupby("device_id").cumcount() + 1
    assert got == set(zip(pdf.msg_id, pdf.pos))


def test_segments_do_not_depend_on_bucket_width(spark):
    rows = _readings(seed=5)
    df = spark.createDataFrame(rows, READING_SCHEMA)

    def segments(seconds):
        b = F.timestamp_seconds(F.floor(F.unix_seconds("reading_time") / seconds) * seconds)
        out = assign_segments(df.withColumn("_b", b), ["device_id"], ["reading_time", "msg_id"], "_b",
                              ["reading_time"],
                              starts=lambda p, c: F.unix_seconds(c["reading_time"]) - F.unix_seconds(p["reading_time"]) >= 600)
        return {(r.msg_id, r.segment.msg_id) for r in out.select("msg_id", "segment").collect()}

    assert segments(60) == segments(3600) == segments(10 ** 9)


def test_results_do_not_depend_on_rows_per_bucket(spark):
    df = spark.createDataFrame(_readings(seed=13), READING_SCHEMA)
    for op in (device_sessions, sequence_gaps):
        tiny = sorted(tuple(r) for r in op(df, bucket_seconds=7).collect())
        big = sorted(tuple(r) for r in op(df, bucket_seconds=10 ** 9).collect())
        single = sorted(tuple(r) for r in op(df).collect())
        assert tiny == big == single


def test_one_wrong_clock_leaves_all_other_buckets_small(spark):
    # made-up readings: one a second from a hot device, and one whose clock runs in milliseconds
    rows = [("hot", 1_770_000_000 + i) for i in range(6000)] + [("hot", 1_770_000_000_000)]
    df = spark.createDataFrame(rows, "k string, s long").withColumn("t", F.timestamp_seconds("s"))
    sizes = [r["count"] for r in df.groupBy("k", time_bucket("t").alias("b")).count().collect()]
    assert max(sizes) <= 60 and sum(sizes) == 6001
