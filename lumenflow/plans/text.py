"""Text statistics over ``<data_dir>/corpus_lines.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.operators import mentions
from lumenflow.operators import text as ops
from lumenflow.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tokenize(lines(spark, data_dir))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_count_by_file(lines(spark, data_dir))


def bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bigram_count(lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.repeated_lines(lines(spark, data_dir))


def text_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.text_file_stats(lines(spark, data_dir))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent tokens with counts of bounded error and their rank."""
    return ops.frequent_words(lines(spark, data_dir))


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, tokens and an estimate of distinct tokens in the corpus."""
    return ops.vocabulary_size(lines(spark, data_dir))


# Reference SQL (DuckDB dialect) over a view ``corpus_lines``, used to test the queries above.
WS = "[\\x{9}-\\x{D}\\x{1C}-\\x{1F}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
TOKENS_SQL = f"""
  SELECT line_id, file_name, line_no, line,
         list_filter(regexp_split_to_array(regexp_replace(line, '^\\x{{FEFF}}', ''), '{WS}+'), lambda x: x <> '') AS toks
  FROM corpus_lines"""

TOKENIZE_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token FROM t
"""

WORD_COUNT_SQL = f"""
WITH t AS ({TOKENS_SQL}), w AS (SELECT unnest(toks) AS word FROM t)
SELECT word, count(*) AS count FROM w GROUP BY word ORDER BY count DESC, word
"""

WORD_COUNT_BY_FILE_SQL = f"""
WITH t AS ({TOKENS_SQL}), w AS (SELECT file_name, unnest(toks) AS word FROM t)
SELECT file_name, word, count(*) AS count FROM w GROUP BY file_name, word
"""

BIGRAM_COUNT_SQL = f"""
WITH t AS ({TOKENS_SQL}),
p AS (SELECT unnest(list_transform(range(1, len(toks)), lambda i: {{'first': toks[i], 'second': toks[i + 1]}}),
                    recursive := true) FROM t WHERE len(toks) >= 2)
SELECT first, second, count(*) AS count FROM p GROUP BY first, second
"""

REPEATED_LINES_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT line, count(*) AS n_rows, count(DISTINCT file_name) AS n_files FROM t
WHERE len(toks) > 0 GROUP BY line HAVING count(*) >= 2
"""

TEXT_FILE_STATS_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE len(toks) = 0) AS n_blank_lines,
       CAST(sum(len(toks)) AS BIGINT) AS n_tokens, CAST(sum(length(line)) AS BIGINT) AS n_chars,
       max(line_no) AS max_line_no
FROM t GROUP BY file_name
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole corpus, most frequent first (no table written)."""
    return ops.word_count(lines(spark, data_dir))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most characteristic words of every text file."""
    return ops.file_keywords(lines(spark, data_dir))


def film_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of the catalog that the text files mention, with films, mentions and files."""
    return mentions.film_mentions(read_table(spark, data_dir, "films"), lines(spark, data_dir))


FILE_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}),
d AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM c),
s AS (SELECT *, round((1 + ln(count)) * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / n_files), 6) AS score FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank FROM s WHERE score > 0)
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, count, n_files, score FROM r WHERE rank <= 10
"""
