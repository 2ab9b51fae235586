"""Exact duplicates through a minimal perfect hash over the digests that are already known.

Texts are equal when they agree after deleting white space. The index holds every known digest that
has a winner to point to, split into shards of bounded size; each shard is one row with a minimal
perfect hash, so n digests fill n slots with no gaps, and a slot keeps the whole digest and its
winner. A lookup computes one slot and compares all 32 bytes: a document either repeats a known
text or is new, and new documents are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.session import materialize
from lumenflow.sources.tables import table_path

SHARD_DIGESTS = 100_000
LOOKUP_ROWS = 200_000
DIGEST_BYTES = 32
_TRIES = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INDEX_SCHEMA = "shard long, seeds binary, digests binary, keep_ids binary, sizes binary"
MATCH_SCHEMA = "doc_id long, digest binary, n_chars int, keep_id long, group_size long"


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, n_chars) of each document; a missing text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.translate(text, " \t\n\x0b\f\r", "")
    return docs.select("doc_id", F.unhex(F.sha2(plain.cast("binary"), 256)).alias("digest"),
                       F.char_length(text).alias("n_chars"))


def group_winners(rows: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size): the longest original text wins, then the smallest doc_id."""
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id"))
    return rows.groupBy("digest").agg(best.getField("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _slot(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    mixed = (keys ^ (seeds.astype(np.uint64) * _MULTIPLIER)) * _MULTIPLIER
    return ((mixed >> np.uint64(33)) % np.uint64(n)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> np.ndarray:
    """Seeds of a minimal perfect hash over distinct digests (n x 32 bytes).

    Digests fall into n / 2 groups by their first bytes. Groups are placed from the largest down: each
    tries seeds until its digests reach free slots. A group of one takes any free slot and stores
    it as a negative seed, so the last slots fill without a search.
    """
    n = len(digests)
    parts = digests.view(np.uint64).reshape(n, 4)
    group = (parts[:, 1] % np.uint64(max(1, n // 2))).astype(np.int64)
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0]) if n else np.empty(0, np.int64)
    members = np.split(parts[order, 2], starts[1:]) if n else []
    seeds, taken = np.zeros(max(1, n // 2), np.int64), np.zeros(n, bool)
    singles = []
    for i in sorted(range(len(members)), key=lambda i: -len(members[i])):
        keys, at = members[i], group[order[starts[i]]]
        if len(keys) == 1:
            singles.append(at)
            continue
        first = 0
        while True:
            trial = np.arange(first, first + _TRIES)
            slots = _slot(keys[None, :], trial[:, None], n)
            ordered = np.sort(slots, axis=1)
            good = ~taken[slots].any(axis=1) & (np.diff(ordered, axis=1) > 0).all(axis=1)
            if good.any():
                hit = int(np.argmax(good))
                seeds[at], taken[slots[hit]] = trial[hit], True
                break
            first += _TRIES
    seeds[singles] = -1 - np.flatnonzero(~taken)
    return seeds


def find_slots(digests: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each digest; a digest that was never indexed gets some slot as well."""
    parts = digests.view(np.uint64).reshape(len(digests), 4)
    seed = seeds[(parts[:, 1] % np.uint64(len(seeds))).astype(np.int64)]
    return np.where(seed < 0, -1 - seed, _slot(parts[:, 2], np.maximum(seed, 0), n))


def _as_bytes(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(len(digests), DIGEST_BYTES)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    digests = _as_bytes(rows["digest"])
    seeds = perfect_hash(digests)
    slots = find_slots(digests, seeds, len(digests))
    order = np.argsort(slots)
    keep, sizes = (rows[c].to_numpy(np.int64)[order].tobytes() for c in ("keep_id", "group_size"))
    return pd.DataFrame({"shard": [rows["shard"].iat[0]], "seeds": [seeds.tobytes()],
                         "digests": [digests[order].tobytes()], "keep_ids": [keep], "sizes": [sizes]})


def _shard_of(digest, n_shards: int):
    return F.pmod(F.xxhash64(digest), F.lit(n_shards))


def build_index(winners: DataFrame) -> tuple[DataFrame, int]:
    """Index (digest, keep_id, group_size) rows with distinct digests. Returns the stored index and its
    number of shards, which follows the number of digests."""
    winners = materialize(winners.where("keep_id IS NOT NULL"), "known-digests")
    n_shards = max(1, -(-winners.count() // SHARD_DIGESTS))
    shards = winners.withColumn("shard", _shard_of(F.col("digest"), n_shards))
    return materialize(shards.groupBy("shard").applyInPandas(_build_shard, INDEX_SCHEMA), "digest-index"), n_shards


def _look_up(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    out = rows[["doc_id", "digest", "n_chars"]].copy()
    out["keep_id"], out["group_size"] = pd.array([None] * len(out), "Int64"), pd.array([None] * len(out), "Int64")
    if len(rows) and len(index):
        shard = index.iloc[0]
        known = np.frombuffer(shard["digests"], np.uint8).reshape(-1, DIGEST_BYTES)
        digests = _as_bytes(rows["digest"])
        slots = find_slots(digests, np.frombuffer(shard["seeds"], np.int64), len(known))
        same = (known[slots] == digests).all(axis=1)
        for column, packed in (("keep_id", "keep_ids"), ("group_size", "sizes")):
            values = np.frombuffer(shard[packed], np.int64)[slots]
            out[column] = pd.arrays.IntegerArray(values.copy(), ~same)
    return out


def look_up(rows: DataFrame, index: DataFrame, n_shards: int) -> DataFrame:
    """Add keep_id and group_size of the known text that each row repeats, NULL for new texts.

    Rows meet their shard in tasks of about LOOKUP_ROWS rows: a shard that holds a very frequent text
    is copied to as many tasks as its rows need.
    """
    rows = rows.withColumn("shard", _shard_of(F.col("digest"), n_shards))
    parts = rows.groupBy("shard").agg(F.ceil(F.count("*") / LOOKUP_ROWS).alias("parts"))
    rows = rows.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).drop("parts")
    copies = index.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return rows.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInPandas(_look_up, MATCH_SCHEMA)


def resolve(rows: DataFrame, index: DataFrame, n_shards: int) -> DataFrame:
    """(doc_id, digest, keep_id, group_size) for every row: known texts keep the indexed winner and group
    size, new texts are grouped among themselves."""
    found = materialize(look_up(rows, index, n_shards), "digest-matches")
    new = found.where("keep_id IS NULL").drop("keep_id", "group_size")
    grouped = new.join(group_winners(new), "digest")
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    return found.where("keep_id IS NOT NULL").select(columns).unionByName(grouped.select(columns))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays for each text: (doc_id, keep_id, group_size, kept, text_sha256), a row per document.

    The index holds the texts that are known to occur more than once; all others are new to it. Missing
    texts count as empty, empty texts are equal to each other, ties go to the smallest doc_id, an
    empty table gives no rows and further columns are ignored. Rows that share a doc_id and a text
    are all kept or all dropped.
    """
    rows = materialize(fingerprints(docs), "fingerprints")
    index, n_shards = build_index(group_winners(rows).where("group_size > 1"))
    return resolve(rows, index, n_shards).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def documents_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates in the whole documents table."""
    return exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
