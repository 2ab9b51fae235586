"""Text statistics over a table of lines: tokens, word counts, bigrams, repeated lines, file stats.

Tokens are maximal runs of non-whitespace characters (29 whitespace code points, see
``functions.text``), with case and punctuation kept and a leading U+FEFF dropped. Exact counts are a
``groupBy`` with map-side partial aggregation, so a very frequent token or line is pre-summed in every
task before the shuffle; the approximate top tokens come from sketches of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.functions.text import tokens
from lumenflow.session import materialize


def tokenize(df: DataFrame, line: str = "line", key: str = "line_id") -> DataFrame:
    """One row per token: ``key``, 1-based ``position`` within the line, ``token``."""
    return (df.select(key, F.posexplode(tokens(line)).alias("_pos", "token"))
            .select(key, (F.col("_pos") + 1).cast("int").alias("position"), "token"))


def words(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    return df.select(*(keep or []), F.explode(tokens(line)).alias("word"))


def word_count(df: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of every distinct token, most frequent first, ties by token."""
    return (words(df, line).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("word").asc()))


def word_count_by_file(df: DataFrame, line: str = "line", file_col: str = "file_name") -> DataFrame:
    """Occurrences of every token within each source file."""
    return words(df, line, [file_col]).groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("count"))


def bigram_count(df: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each adjacent token pair within a line (pairs never span lines). The line is
    split once, in its own projection, and lines with fewer than two tokens give no pairs."""
    t = F.col("_t")
    n = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n),
                       lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return (df.select(tokens(line).alias("_t")).select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("count")))


def repeated_lines(df: DataFrame, line: str = "line", file_col: str = "file_name") -> DataFrame:
    """Exact line values (holding at least one token) that occur in two or more rows."""
    return (df.filter(F.size(tokens(line)) > 0)
            .groupBy(line)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(file_col).alias("n_files"))
            .filter(F.col("n_rows") >= 2))


def text_file_stats(df: DataFrame, line: str = "line", file_col: str = "file_name") -> DataFrame:
    """Per file: lines, token-less lines, tokens, characters (code points) and the last line number."""
    n_tok = F.size(tokens(line))
    return (df.select(file_col, "line_no", n_tok.alias("_n"), F.length(line).alias("_chars"))
            .groupBy(file_col)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("_n") == 0).alias("n_blank_lines"),
                 F.sum(F.col("_n").cast("long")).alias("n_tokens"),
                 F.sum(F.col("_chars").cast("long")).alias("n_chars"),
                 F.max("line_no").alias("max_line_no")))


def frequent_words(df: DataFrame, k: int = 100, line: str = "line", max_error: float = 0.0005) -> DataFrame:
    """The ``k`` most frequent tokens with approximate counts and 1-based rank (ties by token).

    Every task keeps a sketch of a bounded number of tokens, and only the sketches are merged. Each count is within
    ``max_error`` of all tokens from the exact one, so every token that is more frequent than the k-th by twice that is
    listed."""
    # A sketch of n tokens is off by at most about 3.5 / n of all tokens; Spark allows a million.
    tracked = min(1_000_000, max(k, math.ceil(4 / max_error)))
    top = words(df, line).agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top")).select(F.inline("top"))
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("item").asc()))
    return top.select(F.col("item").alias("word"), F.col("count").alias("approx_count"), rank.cast("int").alias("rank"))


def vocabulary_size(df: DataFrame, line: str = "line", rsd: float = 0.005) -> DataFrame:
    """Lines, exact token total, and a HyperLogLog++ estimate of distinct tokens - one pass."""
    exploded = df.select(F.posexplode_outer(tokens(line)).alias("_pos", "_tok"))
    return exploded.agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("n_lines"),
        F.count("_tok").alias("n_tokens"),
        F.approx_count_distinct("_tok", rsd).alias("approx_distinct"))


def file_keywords(df: DataFrame, k: int = 10, line: str = "line", file_col: str = "file_name") -> DataFrame:
    """The ``k`` most characteristic tokens of every file: frequent in the file, rare in the others.

    A token scores (1 + ln count) * ln(files / files with it), rounded to 6 decimals; tokens of every file score 0 and are left
    out. Ties rank by token. Counts per file are stored once, since both the files per token and the scores need them."""
    n_files = df.select(file_col).distinct().count()
    counts = materialize(word_count_by_file(df, line, file_col), "file-word-counts")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")).filter(F.col("n_files") < n_files)
    score = F.round((1 + F.log("count")) * F.log(F.lit(float(n_files)) / F.col("n_files")), 6)
    scored = counts.join(materialize(spread, "files-per-word"), "word").withColumn("score", score).filter(F.col("score") > 0)
    rank = F.row_number().over(Window.partitionBy(file_col).orderBy(F.col("score").desc(), F.col("word").asc()))
    return (scored.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select(file_col, "rank", "word", "count", "n_files", "score"))
