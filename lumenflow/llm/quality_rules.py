"""Quality verdicts from an isolation forest over rule statistics.

Every text is measured with the statistics that quality rules look at, such as repeated words, repeated lines
and symbols. Two plain rules turn away texts that are short or mostly repetition. For the others, trees of random splits
over the statistics of good examples tell how soon a text is alone: the shorter its mean path, the less it resembles
them. Labelled documents decide how short a path may be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.session import materialize
from lumenflow.sources.tables import table_path

#: At most so many documents of either quality are learned from, those with the smallest hashes of their doc_id.
EXAMPLES_PER_CLASS = 4000
TREES = 100
TREE_EXAMPLES = 256
MAX_DEPTH = 12
#: Mean path lengths are compared with the labels in steps of 1 / STEPS.
STEPS = 100
MIN_WORDS = 50
WINDOW = 3
_SPACE = b" \t\n\x0b\f\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


def _count(data: bytes, letters: bytes) -> int:
    return len(data) - len(data.translate(None, letters))


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in a run of ``window`` words that the text holds at least twice."""
    if len(words) <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(word, len(number)) for word in words), np.int64, len(words))
    places = len(ids) - window + 1
    runs = ids[:places]
    for step in range(1, window):
        if step > 1 and len(number) ** (step + 1) >= 2 ** 63:  # renumber the runs so far, or the next product is too large
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * len(number) + ids[step:step + places]
    order = np.argsort(runs, kind="stable")
    same = np.flatnonzero(runs[order][1:] == runs[order][:-1])
    covered = np.zeros(len(ids), bool)
    for start in (order[same], order[same + 1]):
        for step in range(window):
            covered[start + step] = True
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The statistics named in COUNTS. Words are runs of characters other than ASCII white space."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - _count(data, _SPACE), _count(data, _SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), _count(data, _CAPITALS), _count(data, _MARKS), len(lines))


def features(counts: pd.DataFrame) -> np.ndarray:
    """What the forest sees of each text: shares, which don't depend on its length, as logarithms, which set a few
    symbols apart from none."""
    words = np.maximum(counts["n_words"].to_numpy(float), 1)
    chars = np.maximum(counts["word_chars"].to_numpy(float), 1)
    shares = [chars / words, counts["n_symbols"] / words, counts["n_marks"] / words, counts["n_capitals"] / chars,
              counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1), counts["n_repeat_words"] / words]
    return np.log(0.001 + np.stack(shares, axis=1))


def _expected_depth(size: np.ndarray) -> np.ndarray:
    """Mean further depth at which random splits would separate ``size`` points."""
    size = np.maximum(size, 1).astype(float)
    return np.where(size > 1, 2 * (np.log(np.maximum(size - 1, 1)) + np.euler_gamma) - 2 * (size - 1) / size, 0.0)


class IsolationForest:
    """Trees of random splits. Each split is drawn over the whole range that its node covers, not only over the
    examples there, so a text beyond all of them is soon alone."""

    def __init__(self, usual: np.ndarray, span: np.ndarray, seed: int = 7):
        """usual: features of the examples to compare with; span: features whose range is split."""
        rng = np.random.default_rng(seed)
        self.trees = [self._grow(usual[rng.permutation(len(usual))[:TREE_EXAMPLES]], span.min(axis=0), span.max(axis=0), rng)
                      for _ in range(TREES)]

    @staticmethod
    def _grow(points: np.ndarray, low: np.ndarray, high: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        feature, split, child, length = [-1], [0.0], [0], [0.0]
        waiting = [(0, 0, points, low, high)]
        while waiting:
            node, depth, points, low, high = waiting.pop()
            length[node] = depth + float(_expected_depth(np.array(len(points))))
            if len(points) <= 1 or depth == MAX_DEPTH or not (high > low).any():
                continue
            f = int(rng.choice(np.flatnonzero(high > low)))
            feature[node], split[node], child[node] = f, rng.uniform(low[f], high[f]), len(feature)
            below = points[:, f] < split[node]
            for side in (below, ~below):
                inner_low, inner_high = low.copy(), high.copy()
                (inner_high if side is below else inner_low)[f] = split[node]
                waiting.append((len(feature), depth + 1, points[side], inner_low, inner_high))
                for values, empty in ((feature, -1), (split, 0.0), (child, 0), (length, 0.0)):
                    values.append(empty)
        return np.array(feature, np.int8), np.array(split), np.array(child, np.int32), np.array(length)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean depth at which each row is alone."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, child, length in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(MAX_DEPTH):
                inner = feature[node] >= 0
                above = rows[every, feature[node]] >= split[node]
                node = np.where(inner, child[node] + above, node)
            total += length[node]
        return total / TREES


def base_failed() -> Column:
    """Short texts, and texts of which more than half the words are repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def fit_forest(counted: DataFrame, labels: DataFrame) -> IsolationForest | None:
    """A forest over a sample of the good documents that pass the plain rules; None without any."""
    known = counted.where(~F.col("base_failed")).join(labels, "doc_id")
    good, bad = (features(known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id")
                          .limit(EXAMPLES_PER_CLASS).select(*COUNTS).toPandas()) for quality in (1, 0))
    return IsolationForest(good, np.concatenate([good, bad])) if len(good) else None


def shortest_good_path(scored: DataFrame, labels: DataFrame) -> float:
    """The path length that separates bad from good labelled documents with the fewest errors. Of equally good
    ones it is the middle. Only counts per step of the length reach the driver."""
    step = F.floor(F.col("path_length") * STEPS).cast("int")
    rows = (scored.where(~F.col("base_failed")).join(labels, "doc_id").groupBy(step.alias("step"))
            .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).orderBy("step").toPandas())
    if not rows["bad"].sum():
        return 0.0
    errors = np.r_[0, rows["good"].cumsum()] + rows["bad"].sum() - np.r_[0, rows["bad"].cumsum()]
    edges = np.r_[rows["step"], rows["step"].iloc[-1] + 1]
    best = int(np.argmin(errors))
    return float(edges[best] + (edges[best - 1] + 1 if best else edges[best])) / 2 / STEPS


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, the statistics in COUNTS, base_failed, path_length, kept) of every whole text.

    ``labels`` holds (doc_id, quality), 1 for good. A missing or empty text has no words and fails the plain rules.
    Equal texts get equal verdicts, repeated rows are judged each, and further columns are ignored. Without good
    examples there is no forest, and without bad ones no threshold: then the plain rules decide alone.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([count_text(text) for text in batch["text"]], columns=COUNTS, dtype="int64")
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), counts], axis=1)

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, f"doc_id long, {COUNTS_SCHEMA}")
    counted = materialize(counted.withColumn("base_failed", base_failed()), "text-statistics")
    labels = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    forest = fit_forest(counted, labels)
    if forest is None:
        return counted.withColumn("path_length", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(path_length=shared.value.path_lengths(features(batch)))

    scored = counted.mapInPandas(measure, f"doc_id long, {COUNTS_SCHEMA}, base_failed boolean, path_length double")
    scored = materialize(scored, "path-lengths")
    least = shortest_good_path(scored, labels)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("path_length") >= least))


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on the whole documents table."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return judge_documents(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length")
