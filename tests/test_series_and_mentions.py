"""Hourly series, forecasts, title mentions and payload fields against plain Python. All rows are made up for the tests."""

import collections
import datetime as dt
import json
import pathlib
import random

import pytest
from pyspark.sql import functions as F

from lumenflow.operators import mentions, series, telemetry
from lumenflow.plans import jobs
from lumenflow.session import checkpoint_root

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _at(hours):
    return START + dt.timedelta(hours=hours)


def test_hourly_series_equals_interpolation(spark):
    rng = random.Random(4)
    rows = [(device, _at(rng.choice([rng.uniform(-5, 60), rng.randint(-5, 60)])), *(rng.choice([None, rng.uniform(0, 90)]) for _ in range(3)))
            for device in "abc" for _ in range(25)]
    rows += [(*rows[0][:2], 1.0, 2.0, None), ("d", None, 1.0, 1.0, 1.0), ("e", _at(2.5), 1.0, 1.0, 1.0), ("f", _at(3), None, 7.0, None)]
    readings = spark.createDataFrame(rows, "device_id string, reading_time timestamp, temperature double, humidity double, voltage double")
    expected = {}
    for place, field in enumerate(series.SERIES, start=2):
        for device in "abcdef":
            at_time = collections.defaultdict(list)
            for row in rows:
                if row[0] == device and row[1] and row[place] is not None:
                    at_time[row[1]].append(row[place])
            points = sorted((t, sum(v) / len(v)) for t, v in at_time.items())
            for hour in range(1, 51):
                before = [p for p in points if p[0] <= _at(hour)]
                after = [p for p in points if p[0] >= _at(hour)]
                if before and after:
                    (t0, v0), (t1, v1) = before[-1], after[0]
                    value = v0 if t0 == t1 else v0 + (v1 - v0) * ((_at(hour) - t0) / (t1 - t0))
                    expected.setdefault((device, _at(hour).timestamp()), {})[field] = value
    found = series.hourly_series(readings, _at(0.2), _at(50)).collect()
    assert {(r.device_id, r.grid_time.timestamp()) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        for field in series.SERIES:
            assert r[field] == pytest.approx(expected[r.device_id, r.grid_time.timestamp()].get(field))


def test_hourly_series_sorts_and_shuffles_only_hours(spark, capsys):
    readings = spark.createDataFrame([("a", _at(1), 1.0, 2.0, 3.0)], "device_id string, reading_time timestamp, temperature double, humidity double, voltage double")
    series.hourly_series(readings, _at(0), _at(5)).explain()
    plan = capsys.readouterr().out
    # Readings are dealt out by time and by hour, and their hours by device.
    assert "SortAggregate" not in plan and plan.count("Exchange hashpartitioning") == 3


def test_forecast_ignores_load_tests_and_later_requests(spark):
    # Ten requests an hour by day, two by night, twice as many on the weekday of day 3; a burst on day 9.
    count = lambda hour: (10 if hour % 24 > 7 else 2) * (2 if hour // 24 % 7 == 3 else 1) + (500 if hour == 9 * 24 + 15 else 0)
    times = [_at(hour + i / 1000) for hour in range(28 * 24) for i in range(count(hour))]
    requests = spark.createDataFrame(list(enumerate(times)), "request_id long, ts timestamp")
    start = _at(21 * 24)
    found = {r.hour.timestamp(): r for r in series.hourly_forecast(requests.union(requests), start).collect()}
    assert len(found) == 168
    assert all(r.forecast == r.n_requests == count((at - START.timestamp()) // 3600) for at, r in found.items())
    past = series.hourly_forecast(requests.where(F.col("ts") < F.lit(start)), start).collect()
    assert all(r.n_requests == 0 and r.forecast == found[r.hour.timestamp()].forecast for r in past)
    assert {r.forecast for r in series.hourly_forecast(requests.limit(0), start).collect()} == {0.0}


def test_forecast_beats_last_week(spark, sf_small):
    found = jobs.traffic_forecast_job(spark, sf_small).collect()
    requests = spark.read.parquet(f"{sf_small}/api_requests.parquet").dropDuplicates(["request_id"])
    hourly = collections.Counter(r.ts.timestamp() // 3600 for r in requests.select("ts").collect())
    last_week = sum(abs(hourly[r.hour.timestamp() // 3600 - 168] - r.n_requests) for r in found)
    assert len(found) == 168 and all(r.n_requests == hourly[r.hour.timestamp() // 3600] for r in found)
    assert sum(abs(r.forecast - r.n_requests) for r in found) <= last_week


def test_mentions_equal_brute_force(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["The", "the,", "sea", '"Sea"', "wolf!", "of", "...", "night"])
    titles = [None, "", " . ", "Sea", "sea.", "the sea the sea the sea"] + [" ".join(word() for _ in range(rng.randint(1, 7))) for _ in range(150)]
    lines = [(i, f"f{i % 5}", "  ".join(word() for _ in range(rng.randint(0, 40)))) for i in range(120)]
    plain = lambda text: [w for w in (t.lower().strip(',.!?;:"') for t in (text or "").split()) if w]
    films = collections.Counter(tuple(plain(t)) for t in titles if plain(t))
    expected = {}
    for title, n_films in films.items():
        places = [file for _, file, line in lines for words in [plain(line)]
                  for at in range(len(words)) if tuple(words[at:at + len(title)]) == title]
        if places:
            expected[" ".join(title)] = (n_films, len(places), len(set(places)))
    found = mentions.film_mentions(spark.createDataFrame([(t,) for t in titles], "title string"),
                                   spark.createDataFrame(lines, "line_id long, file_name string, line string")).collect()
    assert {r.title: (r.n_films, r.n_mentions, r.n_files) for r in found} == expected and len(found) == len(expected)
    assert any(len(title.split()) > mentions.GRAM_WORDS for title in expected)


def test_lines_without_titles_are_neither_stored_nor_compared(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=9))
    lines = spark.createDataFrame([(i, "f", " ".join(word() for _ in range(30))) for i in range(2000)] + [(2000, "f", "On the quiet sea at night, again")],
                                  "line_id long, file_name string, line string")
    titles = ["Quiet sea", "the quiet sea at night", "Sea of fog"] + [f"{word()} {word()}" for _ in range(500)]
    stored = lambda: set(pathlib.Path(checkpoint_root(spark)).rglob("*.parquet"))
    before = stored()
    found = mentions.film_mentions(spark.createDataFrame([(t,) for t in titles], "title string"), lines).collect()
    assert {(r.title, r.n_mentions) for r in found} == {("quiet sea", 1), ("the quiet sea at night", 1)}
    assert sum(f.stat().st_size for f in stored() - before if f.is_file()) < 100_000
    plain = spark.createDataFrame([(t.lower(),) for t in titles], "title string")
    assert 2 <= mentions.possible_mentions(plain, lines).count() < 1000


def test_payload_fields(spark):
    reading = {"device_id": "d", "seq": 1, "temperature": 20, "humidity": 5e1, "voltage": 5.0, "timestamp": 1772500000.5}
    payloads = [json.dumps(reading), json.dumps(reading, indent=1), '{"a": {"b/~": [{"x": 1}]}, "a": {"b/~": NaN}}', "{}", "[1]", "{", '{"seq": null, "on": true}']
    rows = [(i, "edge/sensors/d" + ("/telemetry" if i < 6 else ""), bytearray(p.encode()), _at(i)) for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows + rows[:1], "msg_id long, topic string, payload binary, received_at timestamp")
    found = {(r.kind, r.field, r.value_type): (r.n_messages, r.share, r.first_received.timestamp(), r.last_received.timestamp())
             for r in telemetry.payload_field_profile(messages).collect()}
    both, third, last = [(n, n / total, _at(a).timestamp(), _at(b).timestamp()) for n, total, a, b in [(2, 4, 0, 1), (1, 4, 2, 2), (1, 1, 6, 6)]]
    assert found == {
        **{("telemetry", f"/{name}", kind): both for name, kind in [
            ("device_id", "string"), ("seq", "integer"), ("temperature", "integer"), ("humidity", "number"), ("voltage", "number"), ("timestamp", "number")]},
        ("telemetry", "/a", "object"): third, ("telemetry", "/a/b~1~0", "number"): third,
        ("", "/seq", "null"): last, ("", "/on", "boolean"): last}
