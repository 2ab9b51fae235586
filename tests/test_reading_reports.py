"""Reports over decoded readings, with values on the border of every condition. All messages are made up for the tests."""

import datetime as dt
import json

import pytest

from lumenflow.operators.telemetry import temperature_outliers
from lumenflow.plans import telemetry
from tests.test_telemetry import _land

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _at(seconds):
    return START + dt.timedelta(microseconds=round(seconds * 1e6))


def _message(msg_id, device, temperature, read_at, arrived, humidity=50.0, voltage=5.0, named=None):
    payload = {"device_id": named or device, "seq": msg_id, "temperature": temperature, "humidity": humidity,
               "voltage": voltage, "timestamp": START.timestamp() + read_at}
    return msg_id, f"edge/sensors/{device}/telemetry", json.dumps(payload).encode(), 0, _at(arrived)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("readings")
    _land([
        _message(1, "a", 35.0, 0, 600),
        _message(2, "a", 35.01, 10, 610.000001),
        _message(3, "a", 15.0, 300, 301),
        _message(4, "a", 14.99, 300, 302),
        _message(5, "b", 20.0, 0, 402, humidity=80.0, voltage=4.5),
        _message(6, "c", 20.0, 4000, 4002, humidity=80.1, voltage=5.51, named="x"),
    ], path, "sensor_messages.parquet")
    return str(path)


def test_late_readings_exceed_ten_minutes(spark, folder):
    assert {r.msg_id: r.lag_s for r in telemetry.late_readings(spark, folder).collect()} == {2: pytest.approx(600.000001)}


def test_range_alerts_leave_out_the_borders(spark, folder):
    found = {(r.msg_id, r.field, r.value) for r in telemetry.range_alerts(spark, folder).collect()}
    assert found == {(2, "temperature", 35.01), (4, "temperature", 14.99), (6, "humidity", 80.1), (6, "voltage", 5.51)}


def test_delivery_lag_quantiles(spark, folder):
    found = {r.device_id: (r.n, r.p50_lag_s, r.p99_lag_s) for r in telemetry.delivery_lag_quantiles(spark, folder).collect()}
    assert found == {"a": (4, 2.0, pytest.approx(600.000001)), "b": (1, 402.0, 402.0), "c": (1, 2.0, 2.0)}


def test_devices_are_silent_from_one_hour_on(spark, folder):
    assert {r.device_id: r.silent_seconds for r in telemetry.silent_devices(spark, folder).collect()} == {"b": 3600}


def test_latest_reading_by_device_time_breaks_ties_by_message(spark, folder):
    found = {r.device_id: r.msg_id for r in telemetry.latest_by_device_time(spark, folder).collect()}
    assert found == {"a": 4, "b": 5, "c": 6}


def test_hourly_active_devices(spark, folder):
    found = sorted((r.hour, r.n_messages, r.approx_devices) for r in
                   telemetry.hourly_active_devices_approx(spark, folder).collect())
    assert [row[1:] for row in found] == [(5, 2), (1, 1)]
    assert found[1][0] - found[0][0] == dt.timedelta(hours=1)


def test_device_named_in_the_payload_differs_from_the_topic(spark, folder):
    found = [(r.msg_id, r.topic_device, r.payload_device) for r in telemetry.device_id_mismatch(spark, folder).collect()]
    assert found == [(6, "c", "x")]


def test_sliding_windows_hold_their_start_and_not_their_end(spark, folder):
    rows = telemetry.device_sliding_stats(spark, folder).where("device_id = 'a'").selectExpr(
        "unix_seconds(window_start) AS start", "unix_seconds(window_end) AS end", "n_readings", "avg_temperature").collect()
    start = int(START.timestamp())
    assert {r.start - start: (r.end - r.start, r.n_readings, r.avg_temperature) for r in rows} == {
        -300: (600, 2, pytest.approx(35.005)), 0: (600, 4, pytest.approx(25.0)), 300: (600, 2, pytest.approx(14.995))}


def test_outliers_are_more_than_three_deviations_away(spark):
    # One odd value among n lies sqrt(n - 1) deviations from the mean: 3.2 for 11 readings, 2.8 for 9.
    rows = [(i, "many", 10.0 if i == 0 else 0.0) for i in range(11)]
    rows += [(20 + i, "few", 10.0 if i == 0 else 0.0) for i in range(9)] + [(40, "steady", 1.0), (41, "steady", 1.0)]
    found = temperature_outliers(spark.createDataFrame(rows, "msg_id long, device_id string, temperature double")).collect()
    assert [(r.msg_id, r.device_id, r.zscore) for r in found] == [(0, "many", pytest.approx(10 ** 0.5))]
