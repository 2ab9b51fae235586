"""Films with similar genre tags, without comparing films with each other.

How similar two films are depends only on their tag sets: the tags they share, and how many each has. So the best films
are kept for every combination of tags and every size of the set that it comes from. A film's neighbours are then among the best
of the combinations within its own set. The work grows with the distinct tag sets, however many films share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.functions.catalog import is_rated, nonempty_tags
from lumenflow.session import materialize

#: Sets of more tags have too many combinations; they are compared with every set that shares a tag.
MAX_COMBINED = 8


def combinations(tags: str) -> Column:
    """All non-empty combinations of the tags of a sorted array, each sorted."""
    none = F.array(F.array().cast("array<string>"))
    grown = F.aggregate(tags, none, lambda found, tag: F.concat(found, F.transform(found, lambda c: F.concat(c, F.array(tag)))))
    return F.filter(grown, lambda c: F.size(c) > 0)


def _best_titles(listings: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The first n titles of each key by ``place``, a struct whose smallest value is best. A title counts once, at its best place."""
    best = listings.groupBy(*keys, "title").agg(F.min("place").alias("place"))
    order = F.row_number().over(Window.partitionBy(*keys).orderBy("place"))
    return best.withColumn("_n", order).where(F.col("_n") <= n).drop("_n")


def similar_films(films: DataFrame, k: int = 5) -> DataFrame:
    """(movie_id, rank, similar_id, similarity): for every film with a tag, the k rated films of other titles whose distinct
    tags have the largest Jaccard similarity with its own. Ties go to the better score, then to the smaller movie_id, and of films
    with one title only the first is listed. Rows that share a movie_id each get their own list."""
    tagged = films.select("movie_id", "title", "rating_score", F.array_sort(F.array_distinct(nonempty_tags("genres"))).alias("tags"))
    tagged = tagged.where(F.size("tags") > 0)
    # A film is never listed under its own title, so one title more than needed is kept everywhere.
    rated = tagged.where(is_rated("rating_score") & F.col("title").isNotNull())
    place = F.struct((-F.col("rating_score")).alias("worse"), F.col("movie_id").alias("similar_id"))
    best = materialize(_best_titles(rated.select("tags", "title", place.alias("place")), ["tags"], k + 1), "best-of-tag-sets")
    sets = materialize(tagged.select("tags").distinct(), "tag-sets")

    small = F.size("tags") <= MAX_COMBINED
    listed = best.where(small).select(F.explode(combinations("tags")).alias("shared"), F.size("tags").alias("size"), "title", "place")
    listed = _best_titles(listed, ["shared", "size"], k + 1)
    wanted = sets.where(small).select("tags", F.explode(combinations("tags")).alias("shared"))
    found = wanted.join(listed, "shared").select("tags", "title", "place", "size", F.size("shared").alias("n_shared"))
    if not sets.where(~small).isEmpty():
        found = found.unionByName(_large_sets(sets, best))
    similarity = F.col("n_shared") / (F.size("tags") + F.col("size") - F.col("n_shared"))
    place = F.struct((-similarity).alias("less"), F.col("place.worse"), F.col("place.similar_id"))
    nearest = _best_titles(found.select("tags", "title", place.alias("place")), ["tags"], k + 1)
    nearest = nearest.groupBy("tags").agg(F.array_sort(F.collect_list(F.struct("place", "title"))).alias("nearest"))

    others = F.filter("nearest", lambda film: ~film["title"].eqNullSafe(F.col("title")))
    lists = tagged.select("movie_id", "title", "tags").join(materialize(nearest, "nearest-of-tag-sets"), "tags")
    ranked = lists.select("movie_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "film"))
    return ranked.select("movie_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("film.place.similar_id").alias("similar_id"),
                         (-F.col("film.place.less")).alias("similarity"))


def _large_sets(sets: DataFrame, best: DataFrame) -> DataFrame:
    """The best films of all pairs of sets that share a tag and of which at least one is large."""
    theirs = best.select(F.col("tags").alias("other")).distinct()
    tags, other = (df.withColumn("tag", F.explode(c)) for df, c in ((sets, "tags"), (theirs, "other")))
    large = (F.size("tags") > MAX_COMBINED) | (F.size("other") > MAX_COMBINED)
    pairs = tags.join(other, "tag").where(large).groupBy("tags", "other").agg(F.count("*").cast("int").alias("n_shared"))
    return pairs.join(best.withColumnRenamed("tags", "other"), "other").select(
        "tags", "title", "place", F.size("other").alias("size"), "n_shared")
