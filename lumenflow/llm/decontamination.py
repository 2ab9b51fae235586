"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over a window of words: the hash covers the words at its 1s and ignores those at its 0s, so
two windows still meet when words under the 0s were replaced. Every window of every document is looked up among the
benchmark's windows. Each hit lines the whole item up with the document, where words may have been put in or left out. The
item counts as leaked when enough of its words are there, or a long stretch of it. Short items are looked up
and compared as a whole. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.session import materialize
from lumenflow.sources.tables import table_path

MASKS = ("1111", "11011", "110101", "1100101")
#: Items of fewer words have to be there word for word: a question of six words shares four with many others.
LEAST_CHANGED = 10
MIN_OVERLAP = 0.6
#: Or so many of an item's words within so many places.
STRETCH, STRETCH_PLACES = 13, 15
#: Words put in or left out between a hit and the rest of the item.
DRIFT = 2
#: Rows of 24 bytes: about 50 MB, which every executor can hold.
BROADCAST_SEEDS = 2_000_000
_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """Lower-cased words of a text, split at white space."""
    return F.split(F.lower(F.btrim(text, F.lit(_SPACE))), f"[{_SPACE}]+")


def seeds(texts: DataFrame, masks: list[str], item: bool = False) -> DataFrame:
    """One row per window and mask: the columns of ``texts`` (which has ``words``), ``start`` from 0, and ``seed``, which
    is null where the mask doesn't fit. An item has either the seeds of MASKS or, if it is short, one of all its words."""
    size = F.size("words")
    windows = texts.select("*", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    hashes = []
    for mask in masks:
        fits = F.col("start") + len(mask) <= size
        if item:
            whole = (size == len(mask)) & F.lit("0" not in mask)
            fits &= whole | ((size >= LEAST_CHANGED) & F.lit(mask in MASKS))
        hashes.append(F.when(fits, F.xxhash64(F.lit(mask), *(F.get("words", F.col("start") + place)
                                                             for place, sign in enumerate(mask) if sign == "1"))))
    return windows.select("*", F.explode(F.array(*hashes)).alias("seed"))


def matched_places(item: Column, found: Column, offset: Column) -> Column:
    """Places of the item's words that the document has too, in order; ``found`` has the item's first word at ``offset``.

    A word that is shifted by up to DRIFT places counts if one beside it is shifted alike.
    """
    def same(place: Column, drift: int) -> Column:
        return F.coalesce(F.get(item, place) == F.get(found, place + offset + drift), F.lit(False))

    def there(place: Column) -> Column:
        out = same(place, 0)
        for drift in (d for d in range(-DRIFT, DRIFT + 1) if d):
            out |= same(place, drift) & (same(place - 1, drift) | same(place + 1, drift))
        return out

    return F.filter(F.sequence(F.lit(0), F.size(item) - 1), there)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, position, matched, item_words, overlap) for every benchmark item found in a document.

    ``position`` is the word at which the item starts, below 0 if the document starts within the item. Only the best
    place of an item in a document is returned, the earliest among equals. ``overlap`` is below MIN_OVERLAP if only a
    stretch of the item was found. Missing and empty texts match nothing; repeated rows count once; further columns
    are ignored. An item of a word or two is found wherever these words stand.
    """
    items = materialize(benchmark.where("item_id IS NOT NULL").select("item_id", words(F.col("text")).alias("item"))
                        .where("item[0] <> ''").distinct(), "benchmark-items")
    short = [row[0] for row in items.select(F.size("item")).where(F.size("item") < LEAST_CHANGED).distinct().collect()]
    masks = [*MASKS, *("1" * size for size in sorted(short) if "1" * size not in MASKS)]
    known = materialize(seeds(items.withColumnRenamed("item", "words"), masks, item=True).where("seed IS NOT NULL").select(
        "seed", "item_id", F.col("start").alias("item_start"), F.size("words").alias("item_words")), "benchmark-seeds")
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)
    tokens = docs.where("doc_id IS NOT NULL").select("doc_id", words(F.col("text")).alias("words")).where("words[0] <> ''")
    shift = F.col("start") - F.col("item_start")
    places = seeds(tokens, masks).join(known, "seed").select(
        "doc_id", "item_id", shift.alias("position"),
        F.slice("words", F.greatest(shift - DRIFT, F.lit(0)) + 1,
                F.col("item_words") + 2 * DRIFT + F.least(shift - DRIFT, F.lit(0))).alias("found"))
    places = places.groupBy("doc_id", "item_id", "position").agg(F.first("found").alias("found"))
    offset = F.least(F.col("position"), F.lit(DRIFT))
    straight = F.size(F.filter(F.sequence(F.lit(0), F.size("item") - 1),
                               lambda i: F.coalesce(F.get("item", i) == F.get("found", i + offset), F.lit(False))))
    def summary(there: Column) -> Column:
        stretch = F.exists(F.sequence(F.lit(0), F.size(there)), lambda i: F.coalesce(
            F.get(there, i + STRETCH - 1) - F.get(there, i) < STRETCH_PLACES, F.lit(False)))
        return F.struct(F.size(there).alias("matched"), stretch.alias("stretch"), straight.alias("straight"))

    # Exploded, since a filter would otherwise compute the places anew at each use.
    lined_up = places.join(items, "item_id").select(
        "doc_id", "item_id", "position", F.size("item").alias("item_words"),
        F.explode(F.transform(F.array(matched_places(F.col("item"), F.col("found"), offset)), summary)).alias("place"),
    ).select("doc_id", "item_id", "position", "item_words", "place.*")
    leaked = F.when(F.col("item_words") < LEAST_CHANGED, F.col("straight") == F.col("item_words")).otherwise(
        (F.col("matched") >= MIN_OVERLAP * F.col("item_words")) | F.col("stretch"))
    best = lined_up.where(leaked).groupBy("doc_id", "item_id").agg(F.max(F.struct(
        "matched", "straight", (-F.col("position")).alias("before"), "item_words")).alias("place"))
    return best.select("doc_id", "item_id", (-F.col("place.before")).alias("position"), "place.matched", "place.item_words",
                       (F.col("place.matched") / F.col("place.item_words")).alias("overlap"))


def documents_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return find_leaks(*(spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark")))
