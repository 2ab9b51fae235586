"""Upkeep of the gateway's tables: nothing is lost or doubled, whatever happens between batches and merges."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lumenflow.operators.telemetry import latest_per_device, telemetry_log
from lumenflow.sources.tables import MESSAGES_SCHEMA, read_table
from lumenflow.streaming import upkeep
from lumenflow.streaming.gateway import GatewayTables, live_log, process_messages, read_log, read_state, start_gateway

START = dt.datetime(2026, 3, 2, 22, tzinfo=dt.timezone.utc)


def messages(spark, numbers):
    """Made-up messages of three devices, one every 20 minutes from two hours before midnight."""
    rows = [(i, f"edge/sensors/d{i % 3}/telemetry", f'{{"seq": {i}}}'.encode(), 0, START + dt.timedelta(minutes=20 * i)) for i in numbers]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def state(spark, out):
    return sorted((r.device_id, r.msg_id) for r in read_state(spark, out).collect())


def ids(spark, out):
    return sorted(r.msg_id for r in read_log(spark, out).collect())


def files(spark, out):
    return {r.file for r in live_log(spark, out).select("file").distinct().collect()}


def test_merging_between_batches_with_a_stop_halfway(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="upkeep-")
    tables = GatewayTables(out)
    for batch in range(4):
        process_messages(messages(spark, range(3 * batch, 3 * batch + 3)), batch, tables)
    assert ids(spark, out) == list(range(12))

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patched:
        patched.setattr(upkeep, "record_merges", stop)
        with pytest.raises(RuntimeError):
            upkeep.merge_gateway_slices(spark, out)
    assert ids(spark, out) == list(range(12)) and len(files(spark, out)) >= 4

    report = {str(r.day): tuple(r)[1:] for r in upkeep.upkeep_report(spark, out).collect()}
    assert {day: (n, after) for day, (n, _, after) in report.items()} == {"2026-03-02": (6, 1), "2026-03-03": (6, 1)}
    assert ids(spark, out) == list(range(12)) and state(spark, out) == [("d0", 9), ("d1", 10), ("d2", 11)]

    # A batch that is repeated after its merge, redelivered messages, and one that arrives late
    process_messages(messages(spark, range(9, 12)), 3, tables)
    process_messages(messages(spark, [2, 10, 12, 13]), 4, tables)
    assert ids(spark, out) == list(range(14)) and state(spark, out) == [("d0", 12), ("d1", 13), ("d2", 11)]
    sliced = files(spark, out)
    upkeep.merge_gateway_slices(spark, out, through=3)
    assert files(spark, out) == sliced
    upkeep.merge_gateway_slices(spark, out)
    merged = files(spark, out)
    upkeep.merge_gateway_slices(spark, out)
    assert len(merged) == 2 < len(sliced) and files(spark, out) == merged
    assert ids(spark, out) == list(range(14)) and state(spark, out) == [("d0", 12), ("d1", 13), ("d2", 11)]


def test_merging_no_tables(spark):
    assert upkeep.upkeep_report(spark, os.path.join(tempfile.mkdtemp(prefix="upkeep-"), "none")).count() == 0


def test_a_new_checkpoint_continues_the_tables(spark):
    root = tempfile.mkdtemp(prefix="gateway-")
    for run, numbers in enumerate([range(5), range(3, 9), range(9, 11)]):
        messages(spark, numbers).coalesce(1).write.parquet(f"{root}/landing{run}")
        start_gateway(spark, f"{root}/landing{run}", f"{root}/tables", f"{root}/checkpoint{run}").awaitTermination()
        if run == 1:
            upkeep.merge_gateway_slices(spark, f"{root}/tables")
    assert ids(spark, f"{root}/tables") == list(range(11))
    assert state(spark, f"{root}/tables") == [("d0", 9), ("d1", 10), ("d2", 8)]


def test_files_read_per_batch_do_not_grow(spark):
    out = tempfile.mkdtemp(prefix="upkeep-")
    read = []
    for batch in range(12):
        process_messages(messages(spark, [batch]), batch, GatewayTables(out))
        if batch % 4 == 3:
            upkeep.merge_gateway_slices(spark, out)
            read.append(live_log(spark, out, ["2026-03-02"]).select("file").distinct().count())
    assert read == [1, 1, 1] and ids(spark, out) == list(range(12))


def test_merged_tables_equal_the_batch_log(spark, odd_dir):
    source, out = read_table(spark, odd_dir, "sensor_messages").where("received_at < '2026-03-05'"), tempfile.mkdtemp(prefix="upkeep-")
    for batch, part in enumerate(source.randomSplit([1.0] * 3, seed=2)):
        process_messages(part, batch, GatewayTables(out))
    report = upkeep.upkeep_report(spark, out).collect()
    log = telemetry_log(source)
    assert {r.day: r.n_messages for r in report} == {r.day: r["count"] for r in log.groupBy(F.to_date("received_at").alias("day")).count().collect()}
    assert all(r.files_after == 1 <= r.files_before for r in report)
    assert sorted(read_log(spark, out).collect()) == sorted(log.collect())
    assert sorted(read_state(spark, out).collect()) == sorted(latest_per_device(log).collect())
