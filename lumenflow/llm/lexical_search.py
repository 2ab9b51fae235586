"""Ranked lexical search of many texts for a table of items, scoring equal documents once.

A document is reduced to its bag: how often it holds each term of the items. Documents with equal bags and equal
length norms form a class, and all members of a class have the same score for every item. So each class is scored once, and
its members follow in the order of their doc_id. Only as many members as a result list is long can ever be in one.

All scores are whole numbers, so they don't depend on the order of any sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenflow.session import materialize
from lumenflow.sources.tables import table_path

RESULTS = 20
#: Items are searched in blocks of about so many characters, which bounds what each executor is sent.
BLOCK_CHARS = 2_000_000
#: Scores of so many pairs of a class and an item are held at a time.
SCORES = 2_000_000
#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_PART_BYTES = 1 << 20


def term_parts(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, a part of the text at a time."""
    data = text.encode("utf-8", "replace").translate(_TERM_BYTES) if text else b""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PART_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def term_weight(texts: int, texts_with_term: int) -> int:
    """The rarer a term, the more it counts."""
    return math.floor(1000 * math.log((2 * texts + 2) / (2 * texts_with_term + 1)))


class Items:
    """Items as postings: for each of their terms, the items that hold it and how often."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids, self.terms = ids, {}
        term, item = [], []
        for number, text in enumerate(texts):
            for part in term_parts(text):
                term += [self.terms.setdefault(word, len(self.terms)) for word in part]
                item += [number] * len(part)
        cells, self.times = np.unique(np.array(term, np.int64) * len(ids) + np.array(item, np.int64), return_counts=True)
        self.items = cells % max(1, len(ids))
        self.starts = np.searchsorted(cells, np.arange(len(self.terms) + 1) * len(ids))

    def bag(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of all terms of a text; the items' terms among them, and how often each occurs."""
        total, found = 0, [np.empty(0, np.int64)]
        for part in term_parts(text):
            total += len(part)
            numbers = np.fromiter(map(self.terms.get, part, repeat(-1)), np.int64, len(part))
            found.append(numbers[numbers >= 0])
        return (total, *np.unique(np.concatenate(found), return_counts=True))

    def scores(self, terms: list[np.ndarray], times: list[np.ndarray], norms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score of every class (row) for every item (column)."""
        row = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        term, tf = np.concatenate(terms), np.concatenate(times).astype(np.int64)
        worth = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norms[row]))
        count = self.starts[term + 1] - self.starts[term]
        posting = np.repeat(self.starts[term] - np.cumsum(count) + count, count) + np.arange(count.sum())
        out = np.zeros(len(terms) * len(self.ids), np.int64)
        np.add.at(out, np.repeat(row, count) * len(self.ids) + self.items[posting], np.repeat(worth, count) * self.times[posting])
        return out.reshape(len(terms), len(self.ids))


def best(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of each item."""
    rows = rows.sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
    return rows[rows.groupby("item").cumcount() < k]


def _classes(docs: DataFrame, items: Items, k: int) -> tuple[DataFrame, np.ndarray]:
    """(terms, times, norm, the k smallest doc_ids) of every class of equal documents, and the weights of the terms."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.bag(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], **dict(zip(("n", "terms", "times"), zip(*found)))})

    bag = materialize(docs.mapInPandas(bags, "doc_id long, n long, terms array<int>, times array<int>").where("n > 0"), "term-bags")
    texts, length = bag.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(items.terms), np.int64)
    for term, count in bag.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(texts, count)
    norm = F.expr(f"75 + CAST(25 * n AS DECIMAL(20, 0)) * CAST({texts} AS DECIMAL(18, 0)) DIV {max(1, length)}")
    # The hash finds equal bags; the bags beside it in the keys make sure that they are equal.
    bag = bag.where(F.size("terms") > 0).withColumn("norm", norm.cast("long"))
    keys = ["hash", "norm", "terms", "times"]
    order = F.row_number().over(Window.partitionBy(keys).orderBy("doc_id"))
    members = bag.withColumn("hash", F.xxhash64("norm", "terms", "times")).withColumn("place", order).where(F.col("place") <= k)
    return members.groupBy(keys).agg(F.collect_list("doc_id").alias("doc_ids")), weights


def _search_block(docs: DataFrame, items: Items, id_type: str, k: int) -> DataFrame:
    classes, weights = _classes(docs, items, k)
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, weights = shared.value
        found = pd.DataFrame({"item": [], "doc_id": [], "score": []}, dtype=np.int64)
        least = np.ones(len(items.ids), np.int64)
        size = max(1, SCORES // len(items.ids))
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.iloc[start:start + size]
                scores = items.scores(part["terms"].tolist(), part["times"].tolist(), part["norm"].to_numpy(), weights)
                if len(part) >= k:  # every class has a member, so nothing below the k-th best class is needed
                    least = np.maximum(least, np.partition(scores, len(part) - k, axis=0)[len(part) - k])
                row, item = np.nonzero(scores >= least)
                members = part["doc_ids"].iloc[row].tolist()
                count = [len(m) for m in members]
                hits = pd.DataFrame({"item": np.repeat(item, count), "doc_id": np.concatenate([np.empty(0, np.int64), *members]),
                                     "score": np.repeat(scores[row, item], count)})
                found = best(pd.concat([found, hits]), k)
        yield pd.DataFrame({"item_id": pd.Series([items.ids[i] for i in found["item"]], dtype=object), "doc_id": found["doc_id"].to_numpy(),
                            "score": found["score"].to_numpy()})

    rows = classes.mapInPandas(search, f"item_id {id_type}, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that match each item best; fewer if fewer share a term with it.

    Equal scores rank by doc_id. A missing or empty text, and an item without terms, matches nothing. Rows of ``docs``
    that share a doc_id count as documents of their own; those without one are left out. Of items that share an
    item_id, the first text in the order of its code points counts. Further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    items = items.groupBy("item_id").agg(F.min("text").alias("text")).where("text <> ''")
    id_type = items.schema["item_id"].dataType.simpleString()
    items = materialize(items, "search-items")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if rows:
            block_items = Items([r["item_id"] for r in rows], [r["text"] for r in rows])
            found.append(materialize(_search_block(docs, block_items, id_type, k), "search-results"))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame(
        [], f"item_id {id_type}, rank int, doc_id long, score long")


def documents_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the whole table that match each benchmark item best."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return search_documents(docs, items)
