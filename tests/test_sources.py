"""File round trips: headed CSV (single-line and multi-line records) and text files with line numbers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenflow.sources.csv import csv_scan, csv_scan_multiline, write_csv
from lumenflow.sources.tables import FILMS_SCHEMA, read_table
from lumenflow.sources.text import read_text_files, read_text_lines, write_text_files
from tests.compare import spark_rows

# made-up catalog rows: quotes, commas, padding, empty vs NULL, a NaN score, non-ASCII text
ODD_FILMS = [
    (1, 'He said "hi", then left', 1994, 9.7, 10, "剧情/ 喜剧", "", None),
    (2, "  padded  ", None, float("nan"), None, "", " ", "a , b"),
    (3, None, 0, 0.0, 0, None, None, ""),
    (4, "\\back\\slash#", -5, 10.0, 2 ** 40, "a//b/", "x", "y"),
]


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(ODD_FILMS, FILMS_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = csv_scan(spark, path, FILMS_SCHEMA)
    assert back.schema == FILMS_SCHEMA or [f.dataType for f in back.schema] == [f.dataType for f in FILMS_SCHEMA]
    assert sorted(spark_rows(back)) == sorted(spark_rows(df))


def test_multiline_csv_keeps_line_breaks_inside_quotes(spark):
    rows = ODD_FILMS + [(5, "line one\nline two\r\nthree", 2001, 8.5, 3, "x", "y", "z")]
    df = spark.createDataFrame(rows, FILMS_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df.repartition(3), path)
    assert sorted(spark_rows(csv_scan_multiline(spark, path, FILMS_SCHEMA))) == sorted(spark_rows(df))
    assert csv_scan(spark, path, T.StructType([T.StructField(f.name, T.StringType()) for f in FILMS_SCHEMA])).count() > len(rows)


def test_csv_round_trip_of_the_catalog(spark, sf_tiny):
    films = read_table(spark, sf_tiny, "films")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(films, path)
    assert sorted(spark_rows(csv_scan_multiline(spark, path, FILMS_SCHEMA))) == sorted(spark_rows(films))


def test_text_lines_are_numbered_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    # made-up files: a byte-order mark, CR inside a line, empty lines, and a long file
    files = {
        "a.txt": "﻿first\nsecond\r still second\n\n  \nlast",
        "b.txt": "".join(f"line {i} {'x' * (i % 17)}\n" for i in range(1, 2001)),
        "c.txt": "\n",
    }
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = {(os.path.basename(r.file_path), r.line_no, r.line) for r in read_text_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = set()
    for name, body in files.items():
        lines = body.removeprefix("﻿").split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        want |= {(name, i + 1, line) for i, line in enumerate(lines)}
    assert got == want


def test_text_files_round_trip_of_the_corpus(spark, sf_tiny):
    lines = read_table(spark, sf_tiny, "corpus_lines")
    folder = tempfile.mkdtemp(prefix="corpus-")
    write_text_files(lines, folder)
    got = sorted(spark_rows(read_text_files(spark, folder)))
    expected = lines.select("file_name", "line_no",
                            F.when(F.col("line_no") == 1, F.regexp_replace("line", "^﻿", ""))
                            .otherwise(F.col("line")).alias("line"))
    assert got == sorted(spark_rows(expected))


def test_csv_types_are_inferred_without_a_schema(spark):
    # made-up rows: numbers, a quoted comma, a multi-line title
    rows = [(1, "A, the film", 1994, 9.5), (2, "two\nlines", 2001, 7.0), (3, "", None, None)]
    df = spark.createDataFrame(rows, "movie_id long, title string, year int, rating_score double")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = csv_scan_multiline(spark, path)
    assert dict(back.dtypes) == {"movie_id": "int", "title": "string", "year": "int", "rating_score": "double"}
    assert sorted((r.movie_id, r.title, r.year, r.rating_score) for r in back.collect()) == sorted(rows)


def test_csv_header_must_match_the_declared_schema(spark):
    films = spark.createDataFrame(ODD_FILMS, FILMS_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(films.select("title", "movie_id", *[c for c in films.columns if c not in ("title", "movie_id")]), path)
    with pytest.raises(Exception):
        csv_scan(spark, path, FILMS_SCHEMA).collect()
