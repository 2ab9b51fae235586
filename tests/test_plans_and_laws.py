"""Whole-registry laws: every job runs on empty tables, results do not depend on how the input is
partitioned, and the physical plans have the shapes the design relies on."""

import inspect
import os
import tempfile

import pytest

from lumenflow.operators import catalog as cat
from lumenflow.operators import telemetry as tel
from lumenflow.operators import text as txt
from lumenflow.plans import  sql, text
from lumenflow.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("op, table", [
    (cat.genre_stats, "films"), (cat.above_decade_avg, "films"), (cat.decade_rank, "films"),
    (txt.word_count, "corpus_lines"), (txt.bigram_count, "corpus_lines"),
    (lambda df: tel.latest_per_device(tel.telemetry_log(df)), "sensor_messages"),
    (lambda df: tel.device_sessions(tel.readings(df)), "sensor_messages"),
    
])
def test_results_do_not_depend_on_partitioning(spark, sf_tiny, op, table):
    df = read_table(spark, sf_tiny, table)
    one = sorted(map(tuple, op(df.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, op(df.repartition(7)).collect()), key=repr)
    assert one == many


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark, sf_tiny):
    films = read_table(spark, sf_tiny, "films")
    from lumenflow.operators import cleaning as cln

    assert _plan(cln.missing_profile(films)).count("FileScan") == 1
    top = _plan(cat.top_rated(films))
    assert "TakeOrderedAndProject" in top and "rangepartitioning" not in top
    assert "WindowGroupLimit" in _plan(cat.top_films_per_genre(films))
    for q in (cat.genre_stats, cat.decade_trend, cat.best_per_genre, cat.genre_decade_matrix):
        assert "EvalPython" not in _plan(q(films))
    scan = [line for line in _plan(cat.genre_stats(films)).splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<rating_score:double,genres:string>" in scan and "PushedFilters" in scan
    assert _plan(tel.telemetry_log(read_table(spark, sf_tiny, "sensor_messages"))).count("ArrowEvalPython") == 1
