"""Payloads that no decoder may stop on, and tables that change within a session."""

import shutil

import pandas as pd
from pyspark.sql import functions as F

from lumenflow.operators import telemetry
from lumenflow.plans import catalog
from lumenflow.sources.tables import FILMS_SCHEMA

CANONICAL = b'{"device_id": "d", "seq": 1, "temperature": 20.0, "humidity": 50.0, "voltage": 5.0, "timestamp": 1772500000.5}'
# made-up payloads: whether each is one JSON value in UTF-8
PAYLOADS = [
    (CANONICAL, True), (CANONICAL + "\u0085".encode(), False), (CANONICAL + "\u2028".encode(), False),
    (CANONICAL + b"\n", True), (b'{"device_id": "\\ud800"}', True), (b'{"timestamp": 1e1000000}', True),
    (b'{"temperature": 1e99999999999999999999}', True), (b"", False), (b"\xff", False),
    (b'{"seq": ' + b"7" * 5000 + b', "temperature": -' + b"7" * 5000 + b', "humidity": 50}', True), (b"1" * 5000, True),
]


def _messages(spark):
    rows = [(i, "edge/sensors/d/telemetry", bytearray(p), 0) for i, (p, _) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "msg_id long, topic string, payload binary, qos int").withColumn(
        "received_at", F.lit("2026-03-03 00:00:00").cast("timestamp"))


def test_every_payload_is_logged_or_rejected(spark):
    df = _messages(spark)
    valid = {i for i, (_, ok) in enumerate(PAYLOADS) if ok}
    assert {r.msg_id for r in telemetry.telemetry_log(df).collect()} == valid
    assert {r.msg_id for r in telemetry.rejected_messages(df).collect()} == set(range(len(PAYLOADS))) - valid
    decoded = {r.msg_id: r for r in telemetry.decode_telemetry(df).collect()}
    assert decoded[4].device_id == "\ufffd" and decoded[5].reading_time is None and decoded[6].temperature is None
    assert decoded[9].seq is None and decoded[9].temperature is None and decoded[9].humidity == 50.0
    assert decoded[0].seq == 1 and decoded[0].temperature == 20.0


def test_a_replaced_catalog_gives_new_baselines(spark, tmp_path):
    def write(score):
        shutil.rmtree(tmp_path / "films.parquet", ignore_errors=True)
        # made-up films of one decade
        rows = [(i, "t", 1990, score + i, 10, "a", "b", "c") for i in range(2)]
        columns = [f.name for f in FILMS_SCHEMA.fields]
        frame = pd.DataFrame(rows, columns=columns).astype({"year": "int32", "rating_score": float})
        (tmp_path / "films.parquet").mkdir()
        frame.to_parquet(tmp_path / "films.parquet" / "part.parquet")

    for score in (3.0, 8.0):
        write(score)
        assert [r.decade_avg for r in catalog.above_decade_avg(spark, str(tmp_path)).collect()] == [score + 0.5]
