"""Film-catalog analytics: the five headline queries (Q1 to Q5) and related breakdowns.

Conventions shared by every operator here:

* rated means ``rating_score > 0``; NULL and NaN are not rated;
* genre tags are the pieces of ``genres`` split at every '/', kept exactly as written, empty pieces
  dropped; a tag written twice in one film counts twice unless stated otherwise;
* decade is ``floor(year / 10) * 10``;
* means are computed exactly in decimal and rounded half away from zero where they are reported;
* rankings break ties deterministically (by ``movie_id`` or by tag in code-point order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.functions.catalog import (
    as_decimal,
    decade,
    exact_mean,
    is_known_year,
    is_rated,
    mean_of,
    nonempty_tags,
    round_half_away,
    tag_array,
)
from lumenflow.functions.text import strip_whitespace
from lumenflow.session import materialize

ANALYSIS_COLUMNS = ["movie_id", "title", "year", "rating_score", "rating_count", "genres"]


def filter_rated(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a positive score, projected to the columns the analyses use."""
    return df.filter(is_rated("rating_score")).select(*(columns or ANALYSIS_COLUMNS))


def explode_tags(df: DataFrame, col: str = "genres", key: str = "movie_id", out: str = "genre") -> DataFrame:
    """One row per non-empty tag: ``key``, 1-based ``position`` in the split (empty pieces counted),
    and the tag exactly as written."""
    pieces = df.select(key, F.posexplode(tag_array(col)).alias("_pos", out))
    return pieces.filter(F.col(out) != "").select(key, (F.col("_pos") + 1).cast("int").alias("position"), out)


def rated_tag_scores(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """(genre, rating_score, *extra) for every tag occurrence of every rated film."""
    return (df.filter(is_rated("rating_score"))
            .select(F.explode(nonempty_tags("genres")).alias("genre"), "rating_score", *(extra or [])))


def genre_stats(df: DataFrame, n: int = 10) -> DataFrame:
    """Q1: per tag, number of rated occurrences and their mean score; the ``n`` most frequent tags."""
    agg = (rated_tag_scores(df).groupBy("genre")
           .agg(F.count(F.lit(1)).alias("movie_count"), F.sum(as_decimal("rating_score")).alias("_sum")))
    return (agg.orderBy(F.col("movie_count").desc(), F.col("genre").asc()).limit(n)
            .select("genre", "movie_count",
                    round_half_away(exact_mean(F.col("_sum"), F.col("movie_count"))).alias("avg_rating")))


def top_rated(df: DataFrame, n: int = 15) -> DataFrame:
    """Q2: the ``n`` rated films with the highest score, ties by smaller movie_id."""
    return (df.filter(is_rated("rating_score"))
            .orderBy(F.col("rating_score").desc(), F.col("movie_id").asc())
            .limit(n)
            .select(*ANALYSIS_COLUMNS))


def _dated_rated(df: DataFrame) -> DataFrame:
    return df.filter(is_known_year("year") & is_rated("rating_score"))


def decade_trend(df: DataFrame, width: int = 10) -> DataFrame:
    """Q3: per decade, number of rated films with a known year and their mean score, oldest first."""
    agg = (_dated_rated(df).groupBy(decade("year", width).alias("decade"))
           .agg(F.count(F.lit(1)).alias("movie_count"), F.sum(as_decimal("rating_score")).alias("_sum")))
    return (agg.select("decade", "movie_count",
                       round_half_away(exact_mean(F.col("_sum"), F.col("movie_count"))).alias("avg_rating"))
            .orderBy("decade"))


def decade_sums(df: DataFrame, width: int = 10) -> DataFrame:
    """Per decade: exact score sum and count of rated films with a known year."""
    return (_dated_rated(df).groupBy(decade("year", width).alias("decade"))
            .agg(F.sum(as_decimal("rating_score")).alias("score_sum"), F.count(F.lit(1)).alias("n_films")))


def decade_baseline(df: DataFrame, width: int = 10) -> DataFrame:
    """Unrounded mean score per decade over rated films with a known year (the baseline of Q5)."""
    return decade_sums(df, width).select(
        "decade", exact_mean(F.col("score_sum"), F.col("n_films")).cast("double").alias("decade_avg"), "n_films")


def above_decade_avg(df: DataFrame, n: int = 15, width: int = 10) -> DataFrame:
    """Q5: rated films scoring strictly above their decade's mean, the ``n`` largest margins.

    The comparison is exact (score * n > sum). Films with year 0 or below keep their decade and meet
    a baseline only if one exists for it. The per-decade baseline is written once, so Spark knows its
    size and needn't shuffle the films."""
    baseline = materialize(decade_sums(df, width), "decade-sums")
    films = (df.filter(is_rated("rating_score") & F.col("year").isNotNull())
             .select("movie_id", "title", "year", "rating_score", decade("year", width).alias("decade")))
    joined = films.join(baseline, "decade", "inner")
    score = as_decimal("rating_score")
    above = joined.filter(score * F.col("n_films").cast("decimal(20,0)") > F.col("score_sum"))
    mean = exact_mean(F.col("score_sum"), F.col("n_films"))
    diff = score.cast("decimal(38,18)") - mean
    return (above.withColumn("_diff", diff).withColumn("_mean", mean)
            .orderBy(F.col("_diff").desc(), F.col("movie_id").asc())
            .limit(n)
            .select("movie_id", "title", "year",
                    round_half_away(score).alias("rating_score"),
                    round_half_away(F.col("_mean")).alias("decade_avg"),
                    round_half_away(F.col("_diff")).alias("diff")))


def best_per_genre(df: DataFrame, n: int = 10) -> DataFrame:
    """Q4: the best score reached in each tag, for the ``n`` tags whose best is highest."""
    best = rated_tag_scores(df).groupBy("genre").agg(F.max("rating_score").alias("rating_score"))
    return best.orderBy(F.col("rating_score").desc(), F.col("genre").asc()).limit(n)


def top_k_per_genre(df: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` best rated films of every tag (each film once per distinct tag), ranked by score,
    ties by smaller movie_id. Spark pushes ``rank <= k`` below the shuffle, so each task sends at most
    ``k`` rows per tag."""
    tagged = (df.filter(is_rated("rating_score"))
              .select(F.explode(F.array_distinct(nonempty_tags("genres"))).alias("genre"),
                      "movie_id", "title", "rating_score"))
    w = Window.partitionBy("genre").orderBy(F.col("rating_score").desc(), F.col("movie_id").asc())
    return (tagged.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("genre", "rank", "movie_id", "title", "rating_score"))


def top_films_per_genre(df: DataFrame, k: int = 3) -> DataFrame:
    """The three best-scored rated films of every tag, with titles."""
    return top_k_per_genre(df, k)


def decade_bucket(df: DataFrame, width: int = 10) -> DataFrame:
    """Decade of every film with a known (non-NULL) year."""
    return (df.filter(F.col("year").isNotNull())
            .select("movie_id", "year", decade("year", width).alias("decade")))


def genre_decade_matrix(df: DataFrame, width: int = 10) -> DataFrame:
    """Per (tag, decade): occurrences, mean score and the tag's share of that decade's occurrences."""
    tagged = (_dated_rated(df)
              .select(F.explode(nonempty_tags("genres")).alias("genre"),
                      decade("year", width).alias("decade"), "rating_score"))
    agg = (tagged.groupBy("genre", "decade")
           .agg(F.count(F.lit(1)).alias("movie_count"), F.sum(as_decimal("rating_score")).alias("_sum")))
    per_decade = Window.partitionBy("decade")
    return agg.select(
        "genre", "decade", "movie_count",
        round_half_away(exact_mean(F.col("_sum"), F.col("movie_count"))).alias("avg_rating"),
        (F.col("movie_count") / F.sum("movie_count").over(per_decade)).cast("double").alias("share"))


def decade_rank(df: DataFrame, width: int = 10) -> DataFrame:
    """Competition rank (1 + films strictly higher) of every rated, dated film within its decade.

    Ranks come from a (decade, score) histogram - far smaller than the films when scores repeat - so a
    crowded decade is never sorted in a single task; the histogram is joined back by (decade, score)."""
    films = _dated_rated(df).select("movie_id", decade("year", width).alias("decade"), "rating_score")
    hist = films.groupBy("decade", "rating_score").agg(F.count(F.lit(1)).alias("_n"))
    higher = (Window.partitionBy("decade").orderBy(F.col("rating_score").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.select("decade", "rating_score",
                       (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank"),
                       F.sum("_n").over(Window.partitionBy("decade")).cast("long").alias("n_in_decade"))
    return (films.join(materialize(hist, "score-ranks"), ["decade", "rating_score"], "inner")
            .select("movie_id", "decade", "rating_score", "rank", "n_in_decade"))


def duplicate_listings(df: DataFrame) -> DataFrame:
    """Films listed more than once: same exact title and same year (NULL years equal each other)."""
    listings = df.filter(F.col("title").isNotNull()).select("movie_id", "title", "year", "rating_count")
    return (listings.groupBy("title", "year")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
                 F.max("rating_count").alias("best_votes"))
            .filter(F.col("n_rows") >= 2)
            .select("title", "year", "n_rows", "movie_ids", "best_votes"))


def genre_cooccurrence(df: DataFrame) -> DataFrame:
    """How many films carry both tags of each unordered pair of distinct tags (tag_a < tag_b). Each
    film's sorted distinct tags are computed once, in their own projection, then paired."""
    tags = F.col("_tags")
    pairs = F.flatten(F.transform(
        tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.size(tags)),
                                       lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return (df.select(F.array_sort(F.array_distinct(nonempty_tags("genres"))).alias("_tags"))
            .select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("n_films")))


def score_histogram(df: DataFrame) -> DataFrame:
    """Rated films per half-point bucket of the one-decimal score (7.4 -> 7.0, 7.5 -> 7.5)."""
    bucket = (F.floor(F.round(as_decimal("rating_score"), 1) * 2) / 2).cast("double")
    return (df.filter(is_rated("rating_score")).groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("movie_count")))


def _entry_stats(df: DataFrame, col: str, count_name: str, with_best: bool) -> DataFrame:
    entries = df.filter(is_rated("rating_score") & F.col(col).isNotNull() & (strip_whitespace(col) != ""))
    aggs = [F.count(F.lit(1)).alias(count_name), round_half_away(mean_of("rating_score")).alias("avg_rating")]
    if with_best:
        aggs.append(F.max("rating_score").alias("best_score"))
    return entries.groupBy(col).agg(*aggs)


def director_stats(df: DataFrame) -> DataFrame:
    """Per directors value (never split): rated films, mean score and best score."""
    return _entry_stats(df, "directors", "n_films", with_best=True)


def country_stats(df: DataFrame) -> DataFrame:
    """Per countries value (never split): rated films and mean score."""
    return _entry_stats(df, "countries", "n_films", with_best=False)


def genre_score_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of rated scores per tag (mergeable sketches, so a
    crowded tag is summarised before the shuffle)."""
    q = F.percentile_approx("rating_score", [0.5, 0.9], accuracy)
    return (rated_tag_scores(df).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("genre", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def genre_tag_variants(df: DataFrame) -> DataFrame:
    """Tags written in more than one way (padding, letter case) that mean the same tag: per
    normalised tag (whitespace-trimmed, lower-cased), its distinct spellings and the films using it.
    The spellings of one tag are few, so they are returned as a sorted array."""
    tags = explode_tags(df).withColumn("tag", F.lower(strip_whitespace("genre"))).filter(F.col("tag") != "")
    return (tags.groupBy("tag")
            .agg(F.array_sort(F.collect_set("genre")).alias("spellings"),
                 F.countDistinct("movie_id").alias("n_films"))
            .filter(F.size("spellings") >= 2)
            .select("tag", F.size("spellings").cast("long").alias("n_spellings"), "spellings", "n_films"))


def implausible_years(df: DataFrame, first_year: int = 1888, last_year: int = 2030) -> DataFrame:
    """Films whose release year is set (non-zero) but outside ``first_year``..``last_year``, with
    the reason; year 0 is the catalog's placeholder for unknown and is not reported."""
    year = F.col("year")
    reason = (F.when(year < first_year, F.lit("before_first_year"))
              .when(year > last_year, F.lit("after_last_year")))
    return (df.filter(year.isNotNull() & (year != 0) & ((year < first_year) | (year > last_year)))
            .select("movie_id", "title", "year", reason.alias("reason")))
