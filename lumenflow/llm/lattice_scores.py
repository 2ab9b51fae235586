"""Probability of a text under a lattice of subwords and known words.

A word can be spelled by many sequences of vocabulary pieces. Its probability is the sum over all of them, which
a forward recursion over the word's characters gives in log space. The vocabulary's own scores weigh the pieces
before any text is seen; the words of the training documents then reweigh them. A word that was seen in
training is also one piece of its own, by its discounted count. What the discount frees goes to the lattice, so
every text has a probability above 0. Words that the text itself has used before become likelier.

Training documents can be told apart by kind, such as their language. Each kind then has word counts of its own, and a
text's probability is the sum over all kinds, weighed by their shares. The kind of the scored text is never looked at.

Words up to a bounded number, the most frequent ones, are scored where the text lies. Only the others are
shuffled to their counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenflow.llm.pieces import MARKER, default_model, load_model
from lumenflow.llm.words import mix, split_words, word_hashes
from lumenflow.session import materialize
from lumenflow.sources.tables import table_path

#: Kinds with word counts of their own, those with most training documents. All others share one.
KINDS = 8
#: Words in the table that goes to every executor: 24 bytes each, and 8 more for every kind.
COMMON_WORDS = 200_000
DISCOUNT = 0.5
#: Rounds in which training words reweigh the pieces.
REWEIGHINGS = 2
#: After how many words the text's own earlier words weigh as much as the model.
OWN_WORDS_HALF = 1000
#: What a kind's discount frees goes to the words of all kinds by this share, the rest to spellings.
SHARED = 0.2
PRIOR_PIECES = 10_000.0
_BASE = np.uint64(0x5851F42D4C957F2D)
_POWERS = _BASE ** np.arange(64, dtype=np.uint64)
#: Leading bits of a piece's hash that tell most other character runs from pieces.
_SCREEN = np.uint64(44)


class Lattice:
    """Natural log of words' probabilities, summed over all ways to spell them with pieces.

    Words of equal length go through the recursion together. A piece is looked up by a hash of its characters that
    follows from two prefix hashes of the word.
    """

    def __init__(self, model_file: str, seen: np.ndarray | None = None):
        """seen: how often each piece is expected in the training words."""
        model = load_model(model_file)
        size = model.get_piece_size()
        usable = np.array([not (model.is_control(i) or model.is_unknown(i)) for i in range(size)])
        # In merge order, a piece's score falls by 1 from one to the next, as its rank in a frequency list.
        scores = np.array([model.get_score(i) for i in range(size)])
        prior = np.where(usable, 1 / (10 + scores.max() - scores), 0)
        counts = prior / prior.sum() * PRIOR_PIECES + (0 if seen is None else seen)
        logs = np.log(np.maximum(counts, 1e-300) / counts.sum())
        texts = {int(i): model.id_to_piece(int(i)) for i in np.flatnonzero(usable)}
        self.bytes = [0.0] * 256
        for i in [i for i in texts if model.is_byte(i)]:
            self.bytes[int(texts.pop(i)[3:5], 16)] = float(logs[i])
        self.size, self.longest = size, max(map(len, texts.values()))
        keys = np.array([self._prefixes([text])[-1, 0] for text in texts.values()], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(list(texts), np.int64)[order]
        self.logs = logs[self.ids]
        self.screen = np.zeros(1 << 20, bool)
        self.screen[self.keys >> _SCREEN] = True

    @staticmethod
    def _prefixes(texts: list[str]) -> np.ndarray:
        """Hashes of all prefixes of texts of one length, a row per prefix."""
        letters = np.array(texts).view(np.uint32).reshape(len(texts), -1).T
        out = np.zeros((len(letters) + 1, len(texts)), np.uint64)
        for i, letter in enumerate(letters):
            out[i + 1] = out[i] * _BASE + mix(letter.astype(np.uint64) + np.uint64(1))
        return out

    def _forward(self, texts: list[str]) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]]:
        """Log of the summed weight of all ways to each place, and what lies between two places: (start, end, texts
        that have a piece there, the pieces, their weights). Characters outside the vocabulary are spelled by bytes, piece -1."""
        prefixes, length = self._prefixes(texts), len(texts[0])
        reach = np.full((length + 1, len(texts)), -np.inf)
        reach[0] = 0
        arcs = []
        for end in range(1, length + 1):
            for start in range(max(0, end - self.longest), end):
                key = prefixes[end] - prefixes[start] * _POWERS[end - start]
                rows = np.flatnonzero(self.screen[key >> _SCREEN])
                at = np.minimum(np.searchsorted(self.keys, key[rows]), len(self.keys) - 1)
                known = self.keys[at] == key[rows]
                rows, piece, weight = rows[known], self.ids[at[known]], self.logs[at[known]]
                if start == end - 1 and len(rows) < len(texts):
                    others = np.setdiff1d(np.arange(len(texts)), rows)
                    spelled = [sum(self.bytes[b] for b in texts[i][start].encode()) for i in others]
                    rows, piece = np.r_[rows, others], np.r_[piece, np.full(len(others), -1)]
                    weight = np.r_[weight, spelled]
                if len(rows):
                    arcs.append((start, end, rows, piece, weight))
                    reach[end, rows] = np.logaddexp(reach[end, rows], reach[start, rows] + weight)
        return reach, arcs

    @staticmethod
    def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, list[str]]]:
        texts = [MARKER + word.replace(b"\0", b"\x01").decode("utf-8", "replace") for word in words]
        lengths = np.array([len(text) for text in texts], np.int64)
        for length in np.unique(lengths):
            places = np.flatnonzero(lengths == length)
            for part in np.array_split(places, -(-len(places) * int(length) // 100_000)):
                yield part, [texts[i] for i in part]

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros(len(words))
        for places, texts in self._by_length(words):
            out[places] = self._forward(texts)[0][-1]
        return out

    def expected_pieces(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the words' spellings."""
        totals = np.zeros(self.size)
        for _, texts in self._by_length(words):
            reach, arcs = self._forward(texts)
            share = np.zeros(reach.shape)
            share[-1] = 1
            pieces, parts = [], []
            for start, end, rows, piece, weight in reversed(arcs):
                part = share[end, rows] * np.exp(reach[start, rows] + weight - reach[end, rows])
                share[start, rows] += part
                pieces.append(piece + 1)
                parts.append(part)
            totals += np.bincount(np.concatenate(pieces), np.concatenate(parts), self.size + 1)[1:]
        return totals


def training_kinds(docs: DataFrame, learn: Column, kind: Column, most: int = KINDS) -> tuple[Column, list[int]]:
    """The number of each document's kind, from 0, and the training documents of each number. The last number holds
    all kinds beyond the first ``most`` and documents without one."""
    found = docs.where(learn).groupBy(kind.cast("string").alias("kind")).count()
    large = found.where("kind IS NOT NULL").orderBy(F.desc("count"), "kind").limit(most).collect()
    total = found.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    number = F.lit(len(large))
    for i, row in enumerate(large):
        number = F.when(kind.cast("string") == row["kind"], i).otherwise(number)
    sizes = [row["count"] for row in large]
    rest = total - sum(sizes)
    return number, [*sizes, rest] if rest or not sizes else sizes


def word_counts(docs: DataFrame, learn: Column, number: Column, kinds: int) -> DataFrame:
    """(word, n, n_0, n_1, ..., word_key) for every distinct word of the texts; n counts it where ``learn`` holds,
    n_0 and so on in each kind of these documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[int, Counter] = {}
            other = set()
            for text, learned, kind in batch[["text", "learned", "kind"]].itertuples(index=False):
                (counts.setdefault(kind, Counter()) if learned else other).update(split_words(text))
            other.difference_update(*counts.values())
            for kind, found in counts.items():
                yield pd.DataFrame({"word": list(found), "kind": kind, "n": list(found.values())})
            yield pd.DataFrame({"word": list(other), "kind": -1, "n": 0})

    def add_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(word_key=word_hashes(b" ".join(batch["word"])).view(np.int64))

    counts = docs.select("text", learn.alias("learned"), number.alias("kind")).mapInPandas(
        count, "word binary, kind int, n long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"), *(
        F.sum(F.when(F.col("kind") == i, F.col("n")).otherwise(0)).alias(f"n_{i}") for i in range(kinds)))
    by_kind = "".join(f", n_{i} long" for i in range(kinds))
    return materialize(counts.mapInPandas(add_keys, f"word binary, n long{by_kind}, word_key long"), "word-counts")


def reweigh(words: DataFrame, model_file: str) -> Lattice:
    """The lattice whose pieces are weighed by their expected use in the distinct words."""
    lattice = Lattice(model_file)
    for _ in range(REWEIGHINGS):
        shared = words.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            totals = sum((shared.value.expected_pieces(batch["word"].tolist()) for batch in batches), np.zeros(1))
            used = np.flatnonzero(totals)
            yield pd.DataFrame({"piece": used, "n": totals[used]})

        seen = np.zeros(lattice.size)
        found = words.select("word").mapInPandas(expect, "piece long, n double")
        for row in found.groupBy("piece").agg(F.sum("n").alias("n")).collect():
            seen[row["piece"]] = row["n"]
        lattice = Lattice(model_file, seen)
    return lattice


def spell(words: DataFrame, lattice: Lattice) -> DataFrame:
    """Add to each word the log of its probability as a spelling."""
    shared = words.sparkSession.sparkContext.broadcast(lattice)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="word").assign(spelled=shared.value.log_probabilities(batch["word"].tolist()))

    schema = T.StructType([*words.drop("word").schema.fields, T.StructField("spelled", T.DoubleType())])
    return materialize(words.mapInPandas(add, schema), "spelled-words")


def common_words(words: DataFrame) -> pd.DataFrame:
    """All words above the lowest count that leaves at most COMMON_WORDS of them."""
    level = F.floor(F.log2("n") * 4)
    sizes = words.where("n > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, lowest = 0, math.inf
    for row in sizes:
        total += row["count"]
        if total > COMMON_WORDS:
            break
        lowest = row["level"]
    return words.where(F.col("n") > 0).where(level >= F.lit(float(lowest))).toPandas()


def own_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of the text's own earlier words at each word and at the end, and each word's share of those before it."""
    places = np.arange(len(words) + 1)
    order = np.argsort(words, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(words[order]) != 0]) if len(words) else order
    times = np.empty(len(words), np.int64)
    times[order] = np.arange(len(words)) - np.repeat(starts, np.diff(np.r_[starts, len(words)]))
    return places / (places + OWN_WORDS_HALF), times / np.maximum(places[:-1], 1)


def score_documents(docs: DataFrame, learn: Column, model_file: str, kind: Column | None = None,
                    most_kinds: int = KINDS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every whole text, learned from the
    documents for which ``learn`` holds, told apart by ``kind``. The ``most_kinds`` largest kinds have word counts of their own.

    Tokens are the text's words and one end; ``base_score`` is the log10 probability under single words with one
    added to each count, ``score`` that of the lattice. A missing or empty text is an end alone. Without
    training documents nothing is known and the lattice has only the vocabulary's own scores. Rows
    that share a doc_id are scored as one text; further columns are ignored.
    """
    number, sizes = training_kinds(docs, learn, F.lit(None) if kind is None else kind, most_kinds)
    kinds, ends = range(len(sizes)), sum(sizes)
    words = word_counts(docs, learn, number, len(sizes))
    row = words.agg(*(F.coalesce(f, F.lit(0)) for name in ("n", *(f"n_{i}" for i in kinds))
                      for f in (F.sum(name), F.count_if(F.col(name) > 0)))).first()
    tokens, distinct = row[0] + ends, row[1] + (ends > 0)
    of_kind = np.array([max(row[2 * i + 2] + sizes[i], 1) for i in kinds], float)
    free = np.array([DISCOUNT * (row[2 * i + 3] + 1) / of_kind[i] if ends else 1.0 for i in kinds])
    words = spell(words, reweigh(words.where("n > 0"), model_file))
    floor = math.log10(tokens + distinct + 1)

    common = common_words(words).sort_values("word_key")
    seen = common["n"].to_numpy(np.int64)
    any_kind = SHARED * seen / max(tokens, 1) + (1 - SHARED) * np.exp(common["spelled"].to_numpy(float))
    own_counts = common[[f"n_{i}" for i in kinds]].to_numpy(float)
    table = docs.sparkSession.sparkContext.broadcast((
        common["word_key"].to_numpy(np.int64), np.log10(seen + 1) - floor,
        np.maximum(own_counts - DISCOUNT, 0) / of_kind + free * any_kind[:, None]))
    end_base = math.log10(ends + 1) - floor
    # Each kind's share of the training documents, and how likely a text of it ends.
    end_scores = np.log10(np.array(sizes) / ends * (np.array(sizes) - DISCOUNT) / of_kind) if ends else np.zeros(1)
    scores = [f"score_{i}" for i in kinds]

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, base, chance = table.value
        for batch in batches:
            totals, rare = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                mine = word_hashes(text).view(np.int64)
                at = np.minimum(np.searchsorted(keys, mine), max(0, len(keys) - 1))
                here = keys[at] == mine if len(keys) else np.zeros(len(mine), bool)
                own, before = own_words(mine)
                at, repeated = at[here], own[:-1] * before
                likely = repeated[here, None] + (1 - own[:-1][here, None]) * chance[at]
                score = np.log10(likely).sum(axis=0) + math.log10(1 - own[-1]) + end_scores
                totals.append((doc_id, len(mine) + 1, len(at) + (ends > 0), base[at].sum() + end_base, *score))
                # Words outside the table get the model's share after the join.
                rare.append((np.full(np.count_nonzero(~here), doc_id), mine[~here], repeated[~here], 1 - own[:-1][~here]))
            yield pd.DataFrame(totals, columns=["doc_id", "n_tokens", "n_known", "base", *scores]).assign(
                word_key=None, repeated=None, fresh=None)
            if rare:
                frame = pd.DataFrame(dict(zip(("doc_id", "word_key", "repeated", "fresh"), map(np.concatenate, zip(*rare)), strict=True)))
                yield frame.assign(**dict.fromkeys(["n_tokens", "n_known", "base", *scores]))

    schema = "doc_id long, n_tokens long, n_known long, base double, " + "".join(
        f"{name} double, " for name in scores) + "word_key long, repeated double, fresh double"
    found = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(parts, schema), "text-parts")
    n = F.coalesce(F.col("n"), F.lit(0))
    spelled = SHARED * n / max(tokens, 1) + (1 - SHARED) * F.exp("spelled")

    def one_use(i: int) -> Column:
        share = F.greatest(F.col(f"n_{i}") - DISCOUNT, F.lit(0.0)) / float(of_kind[i]) + float(free[i]) * spelled
        # Very long unknown words are too unlikely for a double before the logarithm.
        tiny = math.log10(free[i] * (1 - SHARED)) + F.col("spelled") / math.log(10)
        return F.when((F.col("repeated") > 0) | (share > 1e-290), F.log10(F.col("repeated") + F.col("fresh") * share)).otherwise(
            F.log10("fresh") + tiny).alias(f"score_{i}")

    rare = found.where("word_key IS NOT NULL").select("doc_id", "word_key", "repeated", "fresh").join(words, "word_key", "left").select(
        "doc_id", F.lit(0).cast("long").alias("n_tokens"), (n > 0).cast("long").alias("n_known"),
        (F.log10(n + 1) - floor).alias("base"), *(one_use(i) for i in kinds))
    every = found.where("word_key IS NULL").select(rare.columns).unionByName(rare)
    sums = every.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in rare.columns[1:]))
    best = F.array_max(F.array(*scores))
    total = sum((F.pow(F.lit(10.0), F.col(name) - best) for name in scores), F.lit(0.0))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                       F.col("base").alias("base_score"), (best + F.log10(total)).alias("score"))


def held_out() -> Column:
    """One document in seven, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def documents_lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them, with word counts per language."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    scores = score_documents(docs, ~held_out(), default_model(), F.col("lang"))
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
