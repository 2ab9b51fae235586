"""Headed CSV catalogs: writing and reading with standard quoting.

Fields holding a comma, quote or line break are quoted and inner quotes doubled; an empty string is
written as "" and NULL as an empty unquoted field, so the two stay distinct; padding is kept. Reading
takes a declared schema (no inference pass). ``multiline=True`` lets a quoted field span lines; a
multi-line file is then read by one task per file, so write many files for parallel reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed UTF-8 CSV files (one per partition) into a new folder."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Read headed CSV files. With ``schema`` the header's order must match it; without, types are
    inferred (one extra pass)."""
    # Spark turns a field equal to ``nullValue`` into NULL after unquoting. Reading with a NUL-character
    # ``nullValue`` keeps the two apart: an unquoted empty field still comes back as NULL, while a quoted
    # empty field ("") comes back as the empty string.
    reader = (spark.read.options(**CSV_OPTIONS).option("nullValue", "\u0000").option("emptyValue", "")
              .option("multiLine", str(multiline).lower()))
    reader = reader.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def csv_scan_multiline(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files whose quoted fields may contain line breaks."""
    return csv_scan(spark, path, schema, multiline=True)
