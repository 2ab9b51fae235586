"""Mentions of catalog titles in lines of text.

Nearly all runs of words in a text are no title. A table of bits, two set for the hash of each title, tells most of them apart where
the lines are read, so that only runs that may be a title are counted, shuffled and compared with the titles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenflow.functions.text import tokens
from lumenflow.session import materialize

#: Longer titles are only looked for where their first words are.
GRAM_WORDS = 4
OUTER_MARKS = ',.!?;:"'
#: The table of bits has 64 for each title, for up to so many titles (32 MB). With more titles, more runs are compared in vain.
MOST_BIT_GROUPS = 1 << 22


def plain_words(text: str | Column) -> Column:
    """Lower-cased tokens without the punctuation at their ends; NULL for a missing text."""
    bare = F.transform(tokens(text), lambda t: F.btrim(F.lower(t), F.lit(OUTER_MARKS)))
    return F.filter(bare, lambda t: t != F.lit(""))


def _bits(of: Column) -> Column:
    """Two of 64 bits, chosen by the upper half of a hash."""
    one = F.lit(1).cast("long")
    first, second = [F.call_function("shiftleft", one, F.shiftrightunsigned(of, by).cast("int")) for by in (34, 48)]
    return first.bitwiseOR(second)


def _bit_groups(hashes: DataFrame, n_groups: int) -> Column:
    """An array of ``n_groups`` numbers, as a scalar: each has the bits of those values of the column ``hash`` that it stands for."""
    known = hashes.groupBy(F.pmod("hash", F.lit(n_groups)).alias("id")).agg(F.bit_or(_bits(F.col("hash"))).alias("bits"))
    in_order = lambda key, value: F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda s: s[value])
    parts = (hashes.sparkSession.range(n_groups).join(known, "id", "left").withColumn("bits", F.coalesce("bits", F.lit(0)))
             .groupBy(F.shiftright("id", 10).alias("part")).agg(in_order("id", "bits").alias("groups")))
    return parts.agg(F.flatten(in_order("part", "groups"))).scalar()


def possible_mentions(titles: DataFrame, lines: DataFrame) -> DataFrame:
    """Runs of words in the lines that may be one of the titles, as ``file_name`` and ``title``: all that are, and few others.

    ``titles`` has distinct titles as plain words joined by a space."""
    words = F.split("title", " ")
    n_groups = min(MOST_BIT_GROUPS, 1 << max(10, titles.count().bit_length()))
    hashes = titles.select(F.explode(F.array(F.xxhash64(words), F.xxhash64(F.slice(words, 1, GRAM_WORDS)))).alias("hash"))
    groups = _bit_groups(hashes, n_groups)
    sizes = titles.agg(F.collect_set(F.size(words))).scalar()

    def known(size: Column) -> Column:
        of = F.xxhash64(F.slice("words", F.col("at") + 1, size))
        return F.get(groups, F.pmod(of, F.lit(n_groups)).cast("int")).bitwiseAND(_bits(of)) == _bits(of)

    shorter = F.array(*[F.lit(n) for n in range(1, GRAM_WORDS)])
    places = lines.select("file_name", plain_words("line").alias("words")).select("file_name", "words", F.posexplode("words").alias("at", "_word"))
    return (places.select("file_name", "words", "at", F.explode(F.when(known(F.lit(GRAM_WORDS)), sizes).otherwise(shorter)).alias("size"))
            .filter((F.col("at") + F.col("size") <= F.size("words")) & known(F.col("size")))
            .select("file_name", F.array_join(F.slice("words", F.col("at") + 1, F.col("size")), " ").alias("title")))


def film_mentions(films: DataFrame, lines: DataFrame) -> DataFrame:
    """Per title that the lines mention: ``n_films`` with it, ``n_mentions`` and ``n_files``.

    Case, spacing and the punctuation around words don't matter. Mentions lie within one line and may overlap. Titles
    without words are left out."""
    # Words hold no spaces, so equal texts are equal sequences of words.
    titles = materialize(films.groupBy(F.array_join(plain_words("title"), " ").alias("title")).agg(F.count(F.lit(1)).alias("n_films")),
                         "titles").filter(F.col("title") != "")
    per_file = possible_mentions(titles, lines).groupBy("title", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_file.join(titles, "title").groupBy("title", "n_films")
            .agg(F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_files")))
