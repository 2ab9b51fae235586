"""Groups words that differ by one letter under the most frequent spelling.

The vocabulary is compared as sorted lists. Next to each other stand words that begin alike, so the rows of the edit matrix of a
word against such a range are computed once for the common beginning, in a band of one edit to either side. Where a
row holds more than one edit everywhere, the whole range is skipped.

Two words that are one edit apart agree in their first or in their last half. So the lists are cut by halves: words of about
one length with the same first half form a list, and so do reversed words with the same last half.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.session import materialize

MIN_LENGTH = 6
MIN_COUNT = 5
#: A spelling is led back to one that is at least so many times as frequent.
DOMINANCE = 5
#: Longer lists are compared in blocks of about so many words, each with each.
LIST_WORDS = 50_000
#: So many list entries are sorted and compared at a time.
BUCKET_WORDS = 100_000
#: So many words look for near ones at a time.
QUERIES = 2048
#: A task counts up to so many distinct words before it passes them on.
COUNTED_WORDS = 300_000
_WORDS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series(counts.keys(), dtype=object), "n": pd.Series(counts.values(), dtype="int64")})

    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(_WORDS.findall(text) if text else ())
            if len(counts) >= COUNTED_WORDS:
                yield rows(counts)
                counts.clear()
    yield rows(counts)


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words of whole texts that are long and frequent enough. Words are runs of Latin letters, and only
    A-Z count as a-z."""
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = docs.select("text").mapInPandas(_counts, "word string, n long").where(F.length("word") >= min_length)
    return found.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class SortedLists:
    """Words in sorted lists that lie one after the other, with the length of what each shares with the word before it."""

    def __init__(self, words: list[str]):
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.length) - self.length
        self.letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        shared, alive, depth = np.zeros(len(words), np.int64), np.arange(1, len(words)), 0
        while len(alive):
            letter = self.letter(alive, depth)
            alive = alive[(letter > 0) & (letter == self.letter(alive - 1, depth))]
            depth += 1
            shared[alive] = depth
        self.borders = np.sort(shared * len(words) + np.arange(len(words)))

    def letter(self, word: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """The letter at a place of each word; 0 beyond its ends."""
        inside = (place >= 0) & (place < self.length[word])
        return np.where(inside, self.letters[np.where(inside, self.start[word] + place, 0)], 0)

    def cut(self, low: np.ndarray, high: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut ranges of words that share ``depth`` letters by the next one: (number of the range, low, high)."""
        size = len(self.length)
        first = np.searchsorted(self.borders, depth * size + low + 1)
        count = np.searchsorted(self.borders, depth * size + high) - first + 1
        parent, last = np.repeat(np.arange(len(low)), count), np.cumsum(count) - 1
        place = np.arange(len(parent)) - (last - count + 1)[parent]
        begin = np.where(place == 0, low[parent], self.borders[(first[parent] + place - 1) % max(1, size)] % size)
        end = np.r_[begin[1:], 0]
        end[last] = high
        return parent, begin, end


def one_edit_pairs(words: SortedLists, query: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
    """(query, near) for every word that is exactly one edit from a query, among the words low..high of its list.

    The query and these words share their first ``depth`` letters. ``row`` holds the edits between the first d letters of a
    range and the first d-1, d and d+1 letters of the query, where 2 stands for two or more.
    """
    found = [np.empty((0, 2), np.int64)]
    row = np.tile(np.array([1, 0, 1], np.int8), (len(query), 1))
    while len(query):
        ends = np.flatnonzero(words.length[low] == depth)  # a word that ends here is the first of its range
        rest = words.length[query[ends]] - depth + 1
        ends, rest = ends[(rest >= 0) & (rest <= 2)], rest[(rest >= 0) & (rest <= 2)]
        near = ends[row[ends, rest] == 1]
        found.append(np.stack([query[near], low[near]], axis=1))
        low = low + (words.length[low] == depth)
        useful = (low < high) & ~((high - low == 1) & (low == query))  # a word needn't meet itself
        query, low, high, row = query[useful], low[useful], high[useful], row[useful]
        parent, low, high = words.cut(low, high, depth)
        query, row, letter = query[parent], row[parent], words.letter(low, depth)
        before, here, after = row.T
        first = np.minimum(before + (letter != words.letter(query, depth - 1)), here + 1)
        second = np.minimum(np.minimum(here + (letter != words.letter(query, depth)), after + 1), first + 1)
        third = np.minimum(after + (letter != words.letter(query, depth + 1)), second + 1)
        depth += 1
        second = np.where(depth > words.length[query], 2, second)
        third = np.where(depth + 1 > words.length[query], 2, third)
        row = np.minimum(np.stack([first, second, third], axis=1), 2).astype(np.int8)
        alive = row.min(axis=1) <= 1
        query, low, high, row = query[alive], low[alive], high[alive], row[alive]
    return np.concatenate(found)


def _compare_lists(rows: pd.DataFrame) -> pd.DataFrame:
    """(word, near, near_n) for the words of each list that are one edit apart."""
    rows = rows.sort_values(["half", "list", "low", "high", "word"], ignore_index=True)
    words, half, block = rows["word"].to_numpy(), rows["half"].to_numpy(), rows["block"].to_numpy()
    new = (rows[["half", "list", "low", "high"]] != rows[["half", "list", "low", "high"]].shift()).any(axis=1).to_numpy()
    starts = np.flatnonzero(new)
    ends = np.r_[starts[1:], len(rows)]
    number = np.cumsum(new) - 1
    lists, pairs = SortedLists(words.tolist()), [np.empty((0, 2), np.int64)]
    for depth in np.unique(half):
        places = np.flatnonzero(half == depth)
        for i in range(0, len(places), QUERIES):
            query = places[i:i + QUERIES]
            pairs.append(one_edit_pairs(lists, query, starts[number[query]], ends[number[query]], int(depth)))
    query, near = np.concatenate(pairs).T
    # Pairs of the longest words of a list also share a longer half, and pairs within a block have their own list.
    longest = np.minimum(lists.length[query], lists.length[near]) == 2 * half[query] + 2
    within = (rows["low"] != rows["high"]).to_numpy()[query] & (block[query] == block[near])
    query, near = query[~longest & ~within], near[~longest & ~within]
    return pd.DataFrame({"reversed": rows["reversed"].to_numpy()[query], "half": half[query], "word": words[query],
                         "near": words[near], "near_n": rows["n"].to_numpy()[near]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of words that differ by one inserted, deleted or replaced letter, in both directions."""
    half = F.expr("explode(array_distinct(array((length(word) - 1) DIV 2, length(word) DIV 2)))")
    sides = F.explode(F.array(F.struct(F.lit(False).alias("reversed"), "word"),
                              F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("word"))))
    entries = vocabulary.select("word", "n", half.alias("half")).withColumn("half", F.col("half").cast("int")).select("n", "half", sides.alias("side")).select("n", "half", "side.*")
    entries = entries.withColumn("list", F.concat(F.col("reversed").cast("string"), F.expr("left(word, half)")))
    sizes = entries.groupBy("half", "list").agg(F.count("*").alias("size"))
    large = materialize(sizes.where(F.col("size") > LIST_WORDS), "long-word-lists")
    blocks = F.coalesce(F.ceil(F.col("size") / LIST_WORDS), F.lit(1))
    entries = entries.join(large, ["half", "list"], "left").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("word"), F.col("blocks"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    buckets = 3 * vocabulary.count() // BUCKET_WORDS + 1
    entries = entries.select("half", "list", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                             "block", "reversed", "word", "n")
    pairs = entries.groupBy(F.pmod(F.xxhash64("half", "list", "low", "high"), F.lit(buckets))).applyInPandas(
        _compare_lists, "reversed boolean, half int, word string, near string, near_n long")
    # Pairs that agree in both halves were found among the words themselves.
    new = "NOT reversed OR right(word, half) <> right(near, half)"
    original = [F.when(F.col("reversed"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return pairs.where(new).select(*original, "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form, form_n): the form that a chain of forms ends with.

    Each link of a chain is DOMINANCE times as frequent as the one before, which bounds its length. Every step doubles the
    number of links that are followed.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 1
    roots, followed = forms.select("word", F.col("form").alias("root")), 1
    while followed < math.log(most, DOMINANCE):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
        followed *= 2
    return roots


def spelling_variants(vocabulary: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a vocabulary of distinct words of at least two letters with counts n.

    Words are near if one inserted, deleted or replaced letter tells them apart. ``form`` is the most frequent near word, on ties the
    first in the order of code points, if it is DOMINANCE times as frequent as the word; ``root`` is where following
    the forms ends. An empty vocabulary gives no rows.
    """
    vocabulary = materialize(vocabulary.select("word", "n"), "vocabulary")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    words = vocabulary.join(near, "word", "left").withColumn("form_n", -F.col("first.less"))
    leads = F.col("form_n") >= DOMINANCE * F.col("n")
    words = materialize(words.select("word", F.when(leads, F.col("first.form")).alias("form"), "n",
                                     F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form_n")).alias("form_n")),
                        "word-forms")
    roots = _roots(words.where("form IS NOT NULL").select("word", "form", "form_n"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of whole texts. Missing and empty texts have no words, repeated rows count each, and
    further columns are ignored."""
    return spelling_variants(count_words(docs))
