"""All texts whose word shingles overlap by a Jaccard similarity of at least 0.75, joined without comparing all pairs.

Two such sets of r and s shingles differ in at most (r + s) / 7 of them. The hashes' range, the universe, is cut into
segments, more of them for larger size bands. Each differing shingle spoils one segment at most, so similar sets agree in many whole
segments. Hashes of these segment subsets are the index entries:

* A set may leave out as many entries as agreements are guaranteed beyond the first, if all sets leave out by the same
  order. The order puts what costs most last: empty segments, then subsets of shingles that occur in many texts.
* Sets of up to TINY shingles differ in one shingle at most. They are one segment, and the larger set also enters
  every subset that lacks one shingle.

Texts that share an entry are candidates. A parity sketch of each set, whose distance never exceeds the true
difference, rules out most of them without their texts; the others are checked on their whole shingle sets. Candidates whose texts
are already connected need no check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm.components import components
from lumenflow.llm.id_sets import stored_ids
from lumenflow.llm.memory import tidy
from lumenflow.llm.words import distinct, mix, shingle_set, word_hashes
from lumenflow.session import materialize
from lumenflow.sources.tables import table_path

TINY = 6
#: Shingles of this many texts within one batch count as frequent; at most FREQUENT of them shape the order.
OFTEN = 8
FREQUENT = 100_000
#: Entries in one task at once, and rows of a group compared with each other at once.
RUN_ROWS = 1_000_000
BLOCK_ROWS = 2048
#: Pairs, and bytes of their sketches, in memory at once.
COMPARED_PAIRS = 250_000
COMPARED_BYTES = 8_000_000
SET_SCHEMA = "doc_id long, n_shingles long, set_key long, sketch binary, frequent long, texts long"
_EMPTY = np.uint64(0x5851F42D4C957F2D)
#: Index entries keep 48 bits, which shuffle in fewer bytes. Entries equal by chance only add candidates, which are checked.
_ENTRY = np.uint64((1 << 48) - 1)


def similar(shared: int, first: int, second: int) -> bool:
    """Whether two sets of these sizes with this intersection have a similarity of at least 0.75."""
    return 100 * shared >= 75 * (first + second - shared)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per place, set if an odd number of shingles fall there. At least two places per shingle, a power of two."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    places = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(places.astype(np.uint8)).tobytes()


def fold(sketch: bytes, length: int) -> bytes:
    """The sketch that the same set has with fewer places."""
    if len(sketch) == length:
        return sketch
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, length), axis=0).tobytes()


def sketch_distances(sketches: list[bytes], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each pair of sketches, given by their places, at most the number of shingles in which the sets differ."""
    lengths = np.array([len(sketch) for sketch in sketches], np.int64)
    common = np.minimum(lengths[first], lengths[second])
    out = np.zeros(len(first), np.int64)
    for length in np.unique(common):
        pairs = np.flatnonzero(common == length)
        used, rows = np.unique(np.r_[first[pairs], second[pairs]], return_inverse=True)
        table = np.frombuffer(b"".join(fold(sketches[i], length) for i in used), np.uint64).reshape(len(used), -1)
        step = max(1, COMPARED_BYTES // int(length))
        for at in range(0, len(pairs), step):
            part = pairs[at:at + step]
            other = rows[len(pairs) + at:len(pairs) + at + len(part)]
            out[part] = np.bitwise_count(table[rows[at:at + len(part)]] ^ table[other]).sum(axis=1, dtype=np.int64)
    return out


def set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def _entries(shingles: np.ndarray, rarity: np.ndarray, band: int) -> np.ndarray:
    """Index entries of a set in the segments of a size band, which holds sizes from 2^band to 2^(band+1) - 1."""
    n, most = len(shingles), (2 << band) - 1
    segments = most // 3 + most // 12 + 1
    needed = (n + min(4 * n // 3, most)) // 7 + 1
    place = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    label = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
    found = mix(np.add.reduceat(mix(shingles), starts) ^ label[place[starts]])
    if len(found) > needed:
        found = found[np.lexsort((found, np.minimum.reduceat(rarity, starts)))[:needed]]
    elif len(found) < needed:
        empty = np.delete(label, place[starts]) ^ _EMPTY
        found = np.r_[found, np.sort(empty)[:needed - len(found)]]
    return found & ~np.uint64(1)


def index_entries(shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """All index entries of a set. The last bit is 1 for subsets that lack a shingle: these meet whole sets only.

    ``rarity``: for each shingle, in how many texts it was seen, 0 for all but frequent ones.
    """
    n = len(shingles)
    out = []
    if 0 < n <= TINY:
        members = mix(shingles)
        whole = members.sum(dtype=np.uint64)
        out.append(mix(np.array([whole])) & ~np.uint64(1))
        if n >= 4:
            out.append(mix(whole - members) | np.uint64(1))
    if n >= TINY:
        band = n.bit_length() - 1
        out.append(_entries(shingles, rarity, band))
        if 4 * n >= 3 * (2 << band):
            out.append(_entries(shingles, rarity, band + 1))
    return np.concatenate(out) & _ENTRY if out else np.empty(0, np.uint64)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row per document with its set's size, key and sketch, and rows of the shingles frequent in a batch."""
    for batch in batches:
        rows, different = [], {}
        for text in batch["text"]:
            shingles = shingle_set(word_hashes(text))
            key = set_key(shingles)
            rows.append((len(shingles), key, parity_sketch(shingles)))
            different[key] = shingles
        sizes, keys, sketches = zip(*rows, strict=True) if rows else ((), (), ())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_key": np.array(keys, np.uint64).view(np.int64),
                            "sketch": sketches, "frequent": None, "texts": None})
        every = np.concatenate([np.empty(0, np.uint64), *different.values()])
        different.clear()
        every.sort()
        # In sorted order, a shingle of OFTEN texts is the same so many places on.
        often = distinct(every[OFTEN - 1:][every[OFTEN - 1:] == every[:1 - OFTEN]])
        texts = np.searchsorted(every, often, side="right") - np.searchsorted(every, often)
        yield pd.DataFrame({"doc_id": None, "n_shingles": None, "set_key": None, "sketch": None,
                            "frequent": often.view(np.int64), "texts": texts})


def _shared_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Groups of documents that share an entry, from rows sorted by entry. Groups with the same members count
    once. A run over RUN_ROWS is passed on in parts under its entry's own number, so it's never held whole."""
    entry, doc = np.empty(0, np.uint64), np.empty(0, np.int64)
    parted = None

    def groups(entry: np.ndarray, doc: np.ndarray) -> pd.DataFrame:
        base = entry >> np.uint64(1)
        starts = np.flatnonzero(np.r_[True, base[1:] != base[:-1]]) if len(base) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(base)])
        number = mix(np.add.reduceat(mix(doc.view(np.uint64)), starts)) if len(starts) else base
        number = np.where(base[starts] == parted, base[starts], number) if parted is not None else number
        # A run that starts with an incomplete subset has no whole set to meet.
        good = (sizes > 1) & (entry[starts] & np.uint64(1) == 0)
        _, first = np.unique(number, return_index=True)
        once = np.zeros(len(starts), bool)
        once[first] = True
        good &= once
        rows = np.repeat(good, sizes)
        return pd.DataFrame({"group": np.repeat(number, sizes)[rows].view(np.int64), "doc_id": doc[rows]})

    for batch in batches:
        entry = np.r_[entry, batch["entry"].to_numpy().view(np.uint64)]
        doc = np.r_[doc, batch["doc_id"].to_numpy()]
        last = np.searchsorted(entry >> np.uint64(1), entry[-1] >> np.uint64(1)) if len(entry) else 0
        yield groups(entry[:last], doc[:last])
        entry, doc = entry[last:], doc[last:]
        if len(entry) > RUN_ROWS:
            parted = entry[0] >> np.uint64(1)
            yield groups(entry, doc)
            entry, doc = entry[:1], doc[:1]
    yield groups(entry, doc)


def shared_entries(docs: DataFrame, frequent: pd.DataFrame) -> DataFrame:
    """(group, doc_id): documents that share an index entry. Of equal sets in a task, one stands for all."""
    frequent = frequent.sort_values("frequent", key=lambda c: c.to_numpy().view(np.uint64))
    table = docs.sparkSession.sparkContext.broadcast(
        (frequent["frequent"].to_numpy(np.int64).view(np.uint64), frequent["texts"].to_numpy(np.int64)))

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, texts = table.value
        seen = set()
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles = shingle_set(word_hashes(text))
                key = set_key(shingles)
                if not len(shingles) or key in seen:
                    continue
                if len(seen) > 200_000:
                    seen.clear()
                seen.add(key)
                rarity = np.zeros(len(shingles), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    rarity = np.where(known[at] == shingles, texts[at], 0)
                ids.append(doc_id)
                found.append(index_entries(shingles, rarity))
                if sum(map(len, found[-64:])) > 500_000 or len(found) >= 2000:
                    yield _entry_rows(ids, found)
                    ids, found = [], []
            yield _entry_rows(ids, found)

    rows = docs.mapInPandas(tidy(entries), "entry long, doc_id long")
    sorted_rows = rows.repartition(F.shiftright("entry", 1)).sortWithinPartitions("entry", "doc_id")
    return sorted_rows.mapInPandas(tidy(_shared_runs), "group long, doc_id long")


def _entry_rows(ids: list[int], found: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"entry": np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64),
                         "doc_id": np.repeat(np.array(ids, np.int64), [len(f) for f in found])})


def _possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        places = np.arange(len(batch))
        distance = sketch_distances([*batch["sketch_a"], *batch["sketch_b"]], places, len(batch) + places)
        yield batch.assign(distance=distance).loc[distance <= (batch["n_a"] + batch["n_b"]) // 7, ["a", "b", "distance"]]


def _checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        linked = []
        for x, y in zip(batch["text_a"], batch["text_b"], strict=True):
            first, second = (shingle_set(word_hashes(text)) for text in (x, y))
            shared = len(np.intersect1d(first, second, assume_unique=True))
            linked.append(similar(shared, len(first), len(second)))
        yield batch.loc[np.array(linked, bool), ["a", "b"]]


def _compare_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs from different components of one group that the sketches allow. Where a group is dealt out in blocks, rows
    of the two blocks are compared with each other. A pair that meets in many groups is compared about once."""
    rows = rows.sort_values(["group", "id"])
    group, ids, sizes, component, block = (rows[c].to_numpy() for c in ("group", "id", "n", "component", "block"))
    across = (rows["low"] != rows["high"]).to_numpy()
    distinct_ids, at, number = np.unique(ids, return_index=True, return_inverse=True)
    sketches, sizes_of = rows["sketch"].iloc[at].tolist(), sizes[at]
    later = np.searchsorted(group, group, side="right") - np.arange(len(rows)) - 1
    total = np.cumsum(later)
    out, start = [np.empty((0, 3), np.int64)], 0
    while start < len(rows):
        stop = max(start + 1, int(np.searchsorted(total, total[start] - later[start] + COMPARED_PAIRS, side="right")))
        count = later[start:stop]
        i = np.repeat(np.arange(start, stop), count)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count)
        start = stop
        good = (component[i] != component[j]) & (~across[i] | (block[i] != block[j])) & (
            4 * np.minimum(sizes[i], sizes[j]) >= 3 * np.maximum(sizes[i], sizes[j]))
        first, second = np.divmod(np.unique(number[i[good]] * len(distinct_ids) + number[j[good]]), len(distinct_ids))
        distance = sketch_distances(sketches, first, second)
        near = distance <= (sizes_of[first] + sizes_of[second]) // 7
        out.append(np.stack([distinct_ids[first[near]], distinct_ids[second[near]], distance[near]], axis=1))
    return pd.DataFrame(np.concatenate(out), columns=["a", "b", "distance"])


def _star_pairs(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each group, its smallest member with the smallest member of each other component, if the sketches allow."""
    leads = placed.groupBy("group", "component").agg(F.min("id").alias("b"))
    hubs = leads.groupBy("group").agg(F.min(F.struct("b", "component")).alias("hub"))
    pairs = leads.join(hubs, "group").where("component <> hub.component").select(F.col("hub.b").alias("a"), "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"),
                                        F.col("sketch").alias(f"sketch_{side}")), side)
    return pairs.mapInPandas(tidy(_possible), "a long, b long, distance long")


def _remaining_pairs(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """All pairs that share a group but no component, if the sketches allow."""
    sizes = placed.groupBy("group").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                        F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("least < most")
    mixed = materialize(placed.join(sizes.select("group", "blocks"), "group"), "mixed-groups")
    buckets = mixed.count() // (8 * BLOCK_ROWS) + 1
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    rows = mixed.join(nodes, "id").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("group", "id", "component", "n", "sketch", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"), F.pmod(F.xxhash64("group"), F.lit(buckets)).alias("bucket"))
    return rows.groupBy("bucket", "low", "high").applyInPandas(_compare_groups, "a long, b long, distance long").distinct()


def _check(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar."""
    pairs = materialize(pairs.select("a", "b"), "candidate-pairs")
    needed = stored_ids(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    texts = materialize(docs.join(needed, "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return materialize(pairs.mapInPandas(tidy(_checked), "a long, b long"), "links")


def shingle_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document: the size of its shingle set, and the smallest doc_id that it
    reaches over links between similar sets.

    Missing and blank texts have no shingles and are linked with nothing; a text of fewer words than a shingle is one
    shingle. Equal sets are linked, ties don't matter, an empty table gives no rows, documents without an id are left out
    and further columns are ignored. Rows that share a doc_id should share their text. Sets are told apart by a 64-bit hash.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    found = materialize(docs.mapInPandas(tidy(_sets), SET_SCHEMA), "shingle-sets")
    sets = found.where("set_key IS NOT NULL")
    often = found.where("frequent IS NOT NULL").groupBy("frequent").agg(F.sum("texts").alias("texts"))
    often = often.orderBy(F.desc("texts"), "frequent").limit(FREQUENT).toPandas()
    first = F.min(F.struct(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch"))
    nodes = materialize(sets.where("n_shingles > 0").groupBy("set_key").agg(first.alias("first")).select("set_key", "first.*"),
                        "distinct-sets")
    node_of = sets.select("doc_id", "set_key").join(nodes.select("set_key", "id"), "set_key").select("doc_id", "id")
    groups = materialize(shared_entries(docs, often), "shared-entries")
    members = materialize(groups.join(node_of, "doc_id").select("group", "id").distinct(), "group-members")

    # First each set with its nearest hub, which connects most copies; then components; then what is left.
    pairs = _star_pairs(members.withColumn("component", F.col("id")), nodes)
    nearest = pairs.groupBy("b").agg(F.min(F.struct("distance", "a")).alias("near")).select("near.a", "b")
    links = _check(nearest, docs)
    for candidates in (_star_pairs, _remaining_pairs):
        labels = components(links)
        placed = members.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        links = links.union(_check(candidates(placed, nodes), docs))
    labels = nodes.select("set_key", "id").join(components(links), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id"))
    return sets.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def documents_shingle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar texts in the whole documents table."""
    return shingle_components(spark.read.parquet(table_path(data_dir, "documents")))
