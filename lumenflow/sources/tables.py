"""Declared schemas of the input tables and a reader that applies them.

Declaring the schema skips inference, fixes the column types the operators rely on, and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FILMS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("rating_score", T.DoubleType()),
    T.StructField("rating_count", T.LongType()),
    T.StructField("genres", T.StringType()),
    T.StructField("countries", T.StringType()),
    T.StructField("directors", T.StringType()),
])

FILM_TEXT_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("rating_score", T.StringType()),
    T.StructField("rating_count", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("countries", T.StringType()),
    T.StructField("directors", T.StringType()),
])

CORPUS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("payload", T.BinaryType(), False),
    T.StructField("qos", T.IntegerType(), False),
    T.StructField("received_at", T.TimestampType(), False),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("method", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("status", T.IntegerType(), False),
    T.StructField("served_by", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
])

SCHEMAS = {
    "films": FILMS_SCHEMA,
    "film_text_rows": FILM_TEXT_SCHEMA,
    "corpus_lines": CORPUS_SCHEMA,
    "sensor_messages": MESSAGES_SCHEMA,
    "api_requests": REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema (nullable as declared)."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select([df[f.name] for f in schema.fields])
