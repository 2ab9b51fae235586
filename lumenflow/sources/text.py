"""Plain-text files as a distributed table of lines with file name and 1-based line number.

Only LF ends a line (a CR is content). Files are read splittably: each split's lines are numbered by
their order inside the split, and each split is offset by the line counts of the earlier splits of
the same file, taken from a small per-split summary. No file is ever read whole by one task.
A byte-order mark opening a file is dropped from its first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


LINE_SEP = "\n"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, line_no, line) for every line of the text files under ``path``. Partition
    folders (``key=value``) of the layout become extra columns."""
    raw = spark.read.option("lineSep", LINE_SEP).text(path)
    extra = [c for c in raw.columns if c != "value"]
    # Row ids count up within a task, and a block is read by one task, so a line's place in its block
    # is its distance from the block's smallest id.
    rows = raw.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_row"), "value", *extra)
    blocks = rows.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = rows.join(blocks, ["file_path", "_block"], "inner")
    line_no = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int")
    line = F.col("value")
    return numbered.select("file_path", line_no.alias("line_no"), line.alias("line"), *extra)


def write_text_files(df: DataFrame, path: str, file_col: str = "file_name", order_col: str = "line_no",
                     line_col: str = "line") -> None:
    """Write one UTF-8 text file per distinct ``file_col``, lines in ``order_col`` order, each ended by
    LF. Files go to ``path/files/file_key=<hash>/``; ``path/manifest`` maps keys back to names."""
    keyed = df.withColumn("file_key", F.xxhash64(file_col))
    keyed.select("file_key", file_col).distinct().write.mode("errorifexists").parquet(f"{path}/manifest")
    (keyed.repartition("file_key").sortWithinPartitions("file_key", order_col)
     .select("file_key", line_col)
     .write.mode("errorifexists").option("lineSep", LINE_SEP).partitionBy("file_key").text(f"{path}/files"))


def read_text_files(spark: SparkSession, path: str, file_col: str = "file_name") -> DataFrame:
    """Read files written by ``write_text_files`` back as (file_name, line_no, line)."""
    lines = read_text_lines(spark, f"{path}/files")
    manifest = spark.read.parquet(f"{path}/manifest")
    return (lines.join(manifest, "file_key", "inner")
            .select(file_col, "line_no", "line"))
