"""Toxicity from the nearest labelled examples.

Texts are TF-IDF vectors over the words that tell toxic examples from others, plus one term that stands for
all other words, so that one coarse word weighs less in a long text. The examples nearest by exact
cosine vote with their similarity. They are found in an inverted index whose postings are cut into
blocks of examples: each term's largest weight in a block bounds the block's best similarity, and blocks
that can't reach the nearest examples found so far are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm.memory import tidy
from lumenflow.sources.tables import table_path

EXAMPLES_PER_CLASS = 3000
#: Up to so many word stems are compared, however many labels there are.
TERMS = 100
#: Their chi-squared statistic is at least this, which chance reaches for one word in ten thousand.
LEAST_STRENGTH = 15
#: And they are so many times as common in toxic examples. Everyday words differ a little too, and tell nothing.
LEAST_RATIO = 2
#: Words count by so many first letters, which brings the forms of a word together in most languages.
STEM = 5
NEIGHBOURS = 10
#: Cosines that differ by less are equal.
TIE = 1e-12
BLOCK = 256
#: So many blocks are searched before the others are weighed.
FIRST_BLOCKS = 2
VOTE_POWER = 4
OTHER = ""
SCORE_SCHEMA = ("doc_id long, score double, predicted int, "
                "evidence array<struct<example_id:long,toxic:int,similarity:double>>")
_WORDS = re.compile(r"[^\W\d_]+")


def word_counts(text: str | None) -> Counter:
    """Counts of the lower-cased runs of letters in a whole text, by their stems."""
    return Counter(word[:STEM] for word in _WORDS.findall(text.lower())) if text else Counter()


class ExampleIndex:
    """Labelled examples as postings in blocks, with each term's largest weight per block."""

    def __init__(self, idf: dict[str, float], examples: list[tuple[int, int, dict[str, int]]],
                 labelled: tuple[int, int] | None = None):
        """examples: (example_id, toxic, counts of the terms in ``idf``); labelled: how many clean and toxic documents they
        stand for, if they are a sample."""
        self.terms = {term: i for i, term in enumerate(idf)}
        self.idf = np.array(list(idf.values()))
        vectors = [self.vector(counts) for _, _, counts in examples]
        # Examples that share their strongest term stand together, which keeps the blocks' bounds tight.
        order = sorted(range(len(examples)), key=lambda i: (
            int(vectors[i][0][np.argmax(vectors[i][1])]) if len(vectors[i][0]) else -1, examples[i][0]))
        self.ids = np.array([examples[i][0] for i in order], np.int64)
        self.toxic = np.array([examples[i][1] for i in order], np.int64)
        sampled = np.bincount(self.toxic, minlength=2)
        share = np.array(labelled or sampled, float) / np.maximum(sampled, 1)
        self.stands_for = share[self.toxic]
        self.prior = float(self.stands_for @ self.toxic / (self.stands_for.sum() or 1))
        self.blocks = max(1, -(-len(order) // BLOCK))
        terms = np.concatenate([np.empty(0, np.int64), *(vectors[i][0] for i in order)])
        weights = np.concatenate([np.empty(0), *(vectors[i][1] for i in order)])
        places = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        # Postings lie by term, then block; starts[t * blocks + b] is where those of term t in block b begin.
        cell = terms * self.blocks + places // BLOCK
        by_cell = np.argsort(cell, kind="stable")
        self.places, self.weights = places[by_cell] % BLOCK, weights[by_cell]
        self.starts = np.searchsorted(cell[by_cell], np.arange(len(idf) * self.blocks + 1))
        self.most = np.zeros(len(idf) * self.blocks)
        np.maximum.at(self.most, cell, weights)
        self.most = self.most.reshape(len(idf), self.blocks)

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of length 1: (1 + ln count) * idf."""
        terms = np.array([self.terms[t] for t in counts], np.int64)
        weights = (1 + np.log(np.array(list(counts.values()), float))) * self.idf[terms]
        return terms, weights / (np.sqrt((weights ** 2).sum()) or 1)

    def features(self, words: Counter) -> dict[str, int]:
        """Counts of the index's terms in a text; all its other words count as one term."""
        counts = {word: words[word] for word in words.keys() & self.terms.keys()}
        if other := words.total() - sum(counts.values()):
            counts[OTHER] = other
        return counts

    def nearest(self, counts: dict[str, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples, nearest first, and of all that are as near as the k-th."""
        terms, weights = self.vector(counts)
        places, cosines, least = np.empty(0, np.int64), np.empty(0), 0.0
        bounds = weights @ self.most[terms]
        blocks = np.argsort(-bounds, kind="stable")
        # The most promising blocks first. Of the others, only those that can still matter, all at once.
        for part in (blocks[:FIRST_BLOCKS], blocks[FIRST_BLOCKS:]):
            part = part[(bounds[part] > 0) & (bounds[part] >= least - TIE)]
            cells = terms[:, None] * self.blocks + part
            first = self.starts[cells].ravel()
            lengths = self.starts[cells + 1].ravel() - first
            ends = np.cumsum(lengths)
            rows = np.repeat(first - ends + lengths, lengths) + np.arange(lengths.sum())
            at = np.repeat(np.tile(np.arange(len(part)) * BLOCK, len(terms)), lengths) + self.places[rows]
            found = np.bincount(at, np.repeat(np.repeat(weights, len(part)), lengths) * self.weights[rows], len(part) * BLOCK)
            hits = np.flatnonzero((found > 0) & (found >= least - TIE))
            places, cosines = np.r_[places, part[hits // BLOCK] * BLOCK + hits % BLOCK], np.r_[cosines, found[hits]]
            if len(places) > k:
                least = np.partition(cosines, -k)[-k]
                near = cosines >= least - TIE
                places, cosines = places[near], cosines[near]
        best = np.lexsort([self.ids[places], -cosines.round(9)])
        return places[best], cosines[best]

    def score(self, counts: dict[str, int]) -> tuple[float, list[dict]]:
        """Toxic share of the votes, with one vote for the share among all labelled documents, and the nearest examples."""
        places, cosines = self.nearest(counts)
        votes = cosines ** VOTE_POWER * self.stands_for[places]
        one = float(votes.mean()) if len(votes) else 1.0
        evidence = [{"example_id": int(self.ids[p]), "toxic": int(self.toxic[p]), "similarity": float(cosine)}
                    for p, cosine in zip(places[:3], cosines[:3], strict=True)]
        return (float(votes @ self.toxic[places]) + self.prior * one) / (float(votes.sum()) + one), evidence


def _term_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = [word_counts(text) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(c) for c in counts]),
                            "toxic": np.repeat(batch["toxic"].to_numpy(), [len(c) for c in counts]),
                            "term": [w for c in counts for w in c], "n": [n for c in counts for n in c.values()]})


def fit(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Build the index from labelled documents.

    It learns from at most EXAMPLES_PER_CLASS examples of each class, those with the smallest hashes of their
    doc_id, and weighs them by how many labelled documents they stand for. Terms are up to TERMS word stems, those that are more common
    in toxic examples by the largest chi-squared statistic; only their counts reach the driver.
    """
    labels = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picks = [labels.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_CLASS)
             for y in (0, 1)]
    examples = docs.select(F.col("doc_id").cast("long"), "text").join(picks[0].unionByName(picks[1]), "doc_id")
    rows = examples.mapInPandas(_term_rows, "doc_id long, toxic int, term string, n long").persist()
    sizes = examples.groupBy("doc_id", "toxic").count().select("doc_id", "toxic").collect()
    n = {y: sum(r["toxic"] == y for r in sizes) for y in (0, 1)}
    total = n[0] + n[1]
    seen = rows.groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    df, a = F.col("a") + F.col("b"), F.col("a")
    expected = df * n[1] / max(1, total)
    spread = expected * (n[0] / max(1, total)) * (1 - df / (total + 1))
    strength = (a - expected) * (a - expected) / spread
    telling = (strength >= LEAST_STRENGTH) & (a * n[0] >= LEAST_RATIO * F.col("b") * n[1])
    terms = seen.where(telling).orderBy(F.desc(strength), "term").limit(TERMS)
    frequency = {r["term"]: r["a"] + r["b"] for r in terms.collect()}
    idf = {term: float(np.log((1 + total) / (1 + f)) + 1) for term, f in frequency.items()} | {OTHER: 1.0}
    kept = F.when(F.col("term").isin(list(frequency)), F.col("term")).otherwise(OTHER)
    counts: dict[int, dict[str, int]] = {r["doc_id"]: {} for r in sizes}
    for r in rows.groupBy("doc_id", kept.alias("term")).agg(F.sum("n").alias("n")).collect():
        counts[r["doc_id"]][r["term"]] = r["n"]
    rows.unpersist()
    labelled = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    return ExampleIndex(idf, [(r["doc_id"], r["toxic"], counts[r["doc_id"]]) for r in sizes],
                        (labelled.get(0, 0), labelled.get(1, 0)))


def score_documents(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """(doc_id, score, predicted, evidence) of every whole text.

    A missing or empty text has no neighbours and gets the share of toxic labelled documents as its score. Equal
    texts get equal scores, all examples as near as the last neighbour vote as well, an index without
    examples scores 0, and further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, known = shared.value, {}
        for batch in batches:
            found = []
            for text in batch["text"]:
                counts = index.features(word_counts(text))
                # All texts without a telling word point the same way, whatever their length.
                key = frozenset(counts.items()) if counts.keys() - {OTHER} else frozenset(counts)
                if key not in known:
                    if len(known) > 20_000:
                        known.clear()
                    known[key] = index.score(counts)
                found.append(known[key])
            scores = np.array([s for s, _ in found], float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype(int),
                                "evidence": [e for _, e in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(tidy(score), SCORE_SCHEMA)


def held_out() -> Column:
    """Every fifth document, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure the scores."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
    scores = score_documents(docs, fit(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
