"""Gateway semantics: subscription, payload grammar, log, quarantine, latest state, decoding, and
the streaming gateway resuming from its checkpoint."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lumenflow.functions.messages import INVALID_JSON, INVALID_UTF8, inspect_payload_bytes
from lumenflow.operators import telemetry as tel
from lumenflow.sources.tables import MESSAGES_SCHEMA, read_table
from lumenflow.streaming.gateway import read_log, read_rejected, read_state, start_gateway
from tests.compare import spark_rows

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _msg(i, topic, payload):
    return (i, topic, payload, 0, T0 + dt.timedelta(seconds=i))


# made-up broker messages covering the gateway's edge cases, in arrival order
EDGE_MESSAGES = [
    _msg(1, "edge/sensors/a/telemetry", b'{"seq":2}'),
    _msg(2, "edge/sensors/a/telemetry", b'{"seq":1}'),
    _msg(3, "edge/sensors/a/telemetry", b"{bad"),
    _msg(4, "edge/sensors/b", b'{"device_id":"a"}'),
    _msg(5, "edge/sensors/b", b'{"device_id":"a"}'),
    _msg(6, "edge/sensors", b"42"),
    _msg(7, "edge/sensors/", b"null"),
    _msg(8, "edge/sensors/c/telemetry", b"\xffA"),
    _msg(9, "edge/sensors/c/telemetry", b'{"a":1} x'),
    _msg(10, "edge/sensorsX/c", b"{}"),
    _msg(10, "edge/sensorsX/c", b"{}"),
    _msg(11, "Edge/Sensors/d/telemetry", b"{}"),
    _msg(12, "edge/sensors/e/telemetry", b'{"t": NaN, "t": Infinity}'),
    _msg(13, "edge/sensors/e/telemetry", b'\xef\xbb\xbf{"a":1}'),
    _msg(14, "edge/sensors/e/telemetry", b""),
    _msg(15, "edge/sensors/e/telemetry", b"{'a':1}"),
    _msg(16, "edge/sensors/e/telemetry", b' \t\r\n[1, 2]\n'),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_MESSAGES, MESSAGES_SCHEMA)


@pytest.mark.parametrize("payload, reason", [
    (b'{"a":1}', None), (b"42", None), (b"null", None), (b"[1]", None), (b'"s"', None),
    (b'{"a":NaN}', None), (b"Infinity", None), (b"-Infinity", None), (b'{"a":1,"a":2}', None),
    (b" {}\n", None), (b"", INVALID_JSON), (b"{bad", INVALID_JSON), (b"{'a':1}", INVALID_JSON),
    (b'\xef\xbb\xbf{"a":1}', INVALID_JSON), (b'{"a":1} x', INVALID_JSON), (b'{"a":1}{"b":2}', INVALID_JSON),
    (b"\xffA", INVALID_UTF8), (b"\xed\xa0\x80", INVALID_UTF8), (b"nan", INVALID_JSON), (b"\x0c{}", INVALID_JSON),
])
def test_payload_grammar_follows_python_json(payload, reason):
    assert inspect_payload_bytes(payload)[0] == reason


def test_decoding_takes_only_well_typed_fields():
    # made-up payload: repeated key (last wins), quoted number, NaN, boolean and an exact timestamp
    text = b'{"device_id":"x","seq":3,"seq":4,"temperature":"57.0","humidity":NaN,"voltage":true,"timestamp":1772409736.6756005}'
    reason, is_object, device, seq, temp, hum, volt, us = inspect_payload_bytes(text)
    assert (reason, is_object, device, seq, temp, hum, volt) == (None, True, "x", 4, None, None, None)
    assert us == 1772409736675600
    assert inspect_payload_bytes(b'{"seq": 1.0, "timestamp": "1"}')[3::4] == (None, None)
    assert inspect_payload_bytes(b'[{"seq": 1}]')[1] is False


def test_gateway_outcomes_on_edge_messages(spark, edge):
    log = {r.msg_id: (r.device_id, r.payload) for r in tel.telemetry_log(edge).collect()}
    assert log == {1: ("a", '{"seq":2}'), 2: ("a", '{"seq":1}'), 4: ("b", '{"device_id":"a"}'),
                   5: ("b", '{"device_id":"a"}'), 6: ("unknown", "42"), 7: ("", "null"),
                   12: ("e", '{"t": NaN, "t": Infinity}'), 16: ("e", ' \t\r\n[1, 2]\n')}
    rejected = {r.msg_id: r.reason for r in tel.rejected_messages(edge).collect()}
    assert rejected == {3: INVALID_JSON, 8: INVALID_UTF8, 9: INVALID_JSON, 13: INVALID_JSON,
                        14: INVALID_JSON, 15: INVALID_JSON}
    latest = {r.device_id: r.msg_id for r in tel.latest_per_device(tel.telemetry_log(edge)).collect()}
    assert latest == {"a": 2, "b": 5, "unknown": 6, "": 7, "e": 16}
    subscribed = {r.msg_id for r in tel.topic_filter(edge).collect() if r.subscribed}
    assert subscribed == set(log) | set(rejected)


def test_accepted_plus_rejected_equals_subscribed(spark, sf_tiny):
    msgs = read_table(spark, sf_tiny, "sensor_messages")
    n_log = tel.telemetry_log(msgs).count()
    n_bad = tel.rejected_messages(msgs).count()
    n_sub = tel.device_from_topic(msgs).count()
    assert n_log + n_bad == n_sub
    quality = tel.device_message_quality(msgs).collect()
    assert sum(r.n_logged for r in quality) == n_log
    assert all(r.n_logged + r.n_invalid_utf8 + r.n_invalid_json == r.n_messages for r in quality)


def _land(rows, folder, name):
    table = pa.table({
        "msg_id": pa.array([r[0] for r in rows], pa.int64()),
        "topic": pa.array([r[1] for r in rows], pa.string()),
        "payload": pa.array([r[2] for r in rows], pa.binary()),
        "qos": pa.array([r[3] for r in rows], pa.int32()),
        "received_at": pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, name))


def test_stream_resumes_without_loss_or_duplicates(spark, sf_tiny):
    batch = read_table(spark, sf_tiny, "sensor_messages")
    rows = [tuple(r) for r in batch.collect()]
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="gateway-")
    third = len(rows) // 3
    # the first two files overlap by a few rows: landed copies must be logged once
    _land(rows[:third + 5], landing, "part-0.parquet")
    _land(rows[third:2 * third], landing, "part-1.parquet")
    q = start_gateway(spark, landing, f"{out}/tables", f"{out}/ckpt", glob="*.parquet")
    q.awaitTermination()
    _land(rows[2 * third:] + rows[:3], landing, "part-2.parquet")
    q = start_gateway(spark, landing, f"{out}/tables", f"{out}/ckpt", glob="*.parquet")
    q.awaitTermination()
    assert sorted(spark_rows(read_log(spark, f"{out}/tables"))) == sorted(spark_rows(tel.telemetry_log(batch)))
    assert sorted(spark_rows(read_rejected(spark, f"{out}/tables"))) == \
        sorted(spark_rows(tel.rejected_messages(batch)))
    assert sorted(spark_rows(read_state(spark, f"{out}/tables"))) == \
        sorted(spark_rows(tel.latest_per_device(tel.telemetry_log(batch))))


def test_python_json_is_the_grammar_for_real_payloads(spark, sf_tiny):
    payloads = [r.payload for r in read_table(spark, sf_tiny, "sensor_messages").select("payload").collect()]
    for p in payloads:
        try:
            json.loads(bytes(p).decode("utf-8"))
            expected = None
        except UnicodeDecodeError:
            expected = INVALID_UTF8
        except ValueError:
            expected = INVALID_JSON
        assert inspect_payload_bytes(p)[0] == expected


def test_hourly_stats_stream_equals_batch_with_late_files(spark, sf_tiny):
    from lumenflow.streaming.readings import read_device_hourly_stats, start_device_hourly_stats

    batch = read_table(spark, sf_tiny, "sensor_messages")
    rows = sorted((tuple(r) for r in batch.collect()), key=lambda r: r[4])
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="hourly-")
    # arrival order is shuffled across files: the second file holds the oldest readings
    _land(rows[len(rows) // 2:], landing, "part-0.parquet")
    start_device_hourly_stats(spark, landing, f"{out}/t", f"{out}/c", glob="*.parquet").awaitTermination()
    _land(rows[: len(rows) // 2 + 10], landing, "part-1.parquet")
    start_device_hourly_stats(spark, landing, f"{out}/t", f"{out}/c", glob="*.parquet").awaitTermination()
    got = {(r.device_id, r.hour): r for r in read_device_hourly_stats(spark, f"{out}/t").collect()}
    want = {(r.device_id, r.hour): r for r in tel.device_hourly_stats(tel.readings(batch)).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g.n_readings == w.n_readings
        for f in ("avg_temperature", "min_temperature", "max_temperature", "avg_humidity", "avg_voltage"):
            assert (g[f] is None and w[f] is None) or g[f] == pytest.approx(w[f], rel=1e-12)


@pytest.mark.parametrize("pattern, matching", [
    ("edge/sensors/#", {"edge/sensors", "edge/sensors/", "edge/sensors/a/telemetry", "edge/sensors//telemetry"}),
    ("edge/+/a/telemetry", {"edge/sensors/a/telemetry", "edge/x.y/a/telemetry"}),
    ("edge/sensors/+/telemetry", {"edge/sensors/a/telemetry", "edge/sensors//telemetry"}),
    ("+/sensors/#", {"edge/sensors", "edge/sensors/", "edge/sensors/a/telemetry", "edge/sensors//telemetry"}),
    ("#", {"edge/sensors", "edge/sensors/", "edge/sensors/a/telemetry", "edge/x.y/a/telemetry",
           "Edge/Sensors/a", "edge/sensorsX/a", "/edge/sensors/a", "edge/sensors//telemetry",
           "edgeXx.y/a/telemetry"}),
    ("edge/x.y/+/telemetry", {"edge/x.y/a/telemetry"}),
])
def test_subscription_wildcards(spark, pattern, matching):
    from lumenflow.functions.messages import topic_matches

    topics = ["edge/sensors", "edge/sensors/", "edge/sensors/a/telemetry", "edge/x.y/a/telemetry",
              "Edge/Sensors/a", "edge/sensorsX/a", "/edge/sensors/a", "edge/sensors//telemetry",
              "$SYS/broker", "edgeXx.y/a/telemetry"]
    df = spark.createDataFrame([(t,) for t in topics], "topic string")
    got = {r.topic for r in df.filter(topic_matches("topic", pattern)).collect()}
    assert got == matching


def test_rewriting_a_day_replaces_it(spark, sf_tiny):
    from lumenflow.operators.telemetry import log_volume_by_day
    from lumenflow.plans.jobs import write_log_by_day

    log = tel.telemetry_log(read_table(spark, sf_tiny, "sensor_messages"))
    path = tempfile.mkdtemp(prefix="log-") + "/log"
    write_log_by_day(log, path)
    first = sorted(spark_rows(log_volume_by_day(spark.read.parquet(path).drop("day"))))
    one_day = spark.read.parquet(path).agg({"day": "min"}).first()[0]
    write_log_by_day(log.filter(tel.utc_date("received_at") == one_day), path)
    again = sorted(spark_rows(log_volume_by_day(spark.read.parquet(path).drop("day"))))
    assert first == again


def test_canonical_payloads_decode_like_python(spark, sf_small, odd_dir):
    from lumenflow.functions.messages import canonical_reading_check, is_canonical_reading

    # made-up payloads in the producer's layout with extreme values
    crafted = [
        b'{"device_id": "x", "seq": 1, "temperature": 1e400, "humidity": -0, "voltage": 4.5E-3, "timestamp": 0}',
        b'{"device_id": "a b!#~", "seq": 99999999999999999999, "temperature": -0.0, "humidity": 1, "voltage": 2,'
        b' "timestamp": 1772409736.0000005}',
        b'{"device_id": "", "seq": -9223372036854775808, "temperature": 1.5, "humidity": 2.5, "voltage": 3.5,'
        b' "timestamp": 1772409736.0000015}',
        b'{"device_id": "d", "seq": 1, "temperature": 1.0, "humidity": 2.0, "voltage": 3.0, "timestamp": 9999999999999999999.123456789}',
    ]
    rows = [(p,) for p in crafted]
    for folder in (sf_small, odd_dir):
        rows += [(r.payload,) for r in read_table(spark, folder, "sensor_messages").select("payload").collect()]
    df = spark.createDataFrame(rows, "payload binary")
    got = df.select("payload", is_canonical_reading("payload").alias("fast"),
                    canonical_reading_check("payload").alias("c")).filter("fast").collect()
    assert len(got) > 0.8 * len(rows)
    for r in got:
        assert tuple(r.c) == inspect_payload_bytes(r.payload), bytes(r.payload)
