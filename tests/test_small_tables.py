"""Similar films, merged catalogs, keywords and the replayed scaling rule on small made-up rows with odd cases."""

import datetime as dt
import math
import random

import pytest

from lumenflow.operators import cleaning, similar, text
from lumenflow.sources.tables import CORPUS_SCHEMA, FILM_TEXT_SCHEMA, FILMS_SCHEMA

INF, NAN = math.inf, math.nan


@pytest.mark.parametrize("max_combined", [8, 2, 0])
def test_similar_films_equal_comparing_all_films(spark, monkeypatch, max_combined):
    monkeypatch.setattr(similar, "MAX_COMBINED", max_combined)
    rng = random.Random(4)
    films = [(i, rng.choice(["a", "b", "c", None, f"t{i}", f"t{i}"]), 2000, rng.choice([None, NAN, 0.0, 7.0, 7.5, 8.0, 9.0]), 1,
              "/".join(rng.choices("ABCDEF ", k=rng.choice([0, 1, 1, 2, 3, 4]))), None, None) for i in range(150)]
    films += [(900, "many tags", 1, 9.5, 1, "/".join("ABCDEFGHIJKLMNOP"), None, None), (901, "none", 1, 9.9, 1, None, None, None),
              (902, "alone", 1, 9.9, 1, "//only/", None, None), (903, "many more", 1, 9.5, 1, "/".join("AJKLMNOPQRS"), None, None)]
    want = []
    for i, title, *_, genres, _, _ in films:
        tags, found = {t for t in (genres or "").split("/") if t}, {}
        for j, other, _, score, _, theirs, _, _ in films:
            theirs = {t for t in (theirs or "").split("/") if t}
            if j != i and other is not None and other != title and score and score > 0 and tags & theirs:
                place = (-len(tags & theirs) / len(tags | theirs), -score, j)
                found[other] = min(found.get(other, place), place)
        want += [(i, rank, j, -less) for rank, (less, _, j) in enumerate(sorted(found.values())[:5], 1)]
    got = similar.similar_films(spark.createDataFrame(films, FILMS_SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_similar_films_of_nothing(spark):
    assert similar.similar_films(spark.createDataFrame([], FILMS_SCHEMA)).count() == 0


def test_merged_catalog_takes_the_newest_known_values(spark):
    films = [(1, " Heat ", 1995, 8.0, 10, "crime", " ", None), (2, "HEAT", 1995, INF, 99, None, "US", None),
             (3, "heat", None, 0.0, 5, None, None, None), (4, None, 1995, 9.0, 1, "x", "x", "x"), (5, " \t", 1995, 9.0, 1, "x", "x", "x")]
    older = [(70, "Heat", "1995.0", "9.5", "7", "old", "old", "Mann"), (71, "heat　", "0", "7.5", "n/a", "drama", None, "Someone"),
             (72, "Ronin", "unknown", "NaN", "12", None, None, None)]
    merged = cleaning.merge_catalogs(spark.createDataFrame(films, FILMS_SCHEMA), spark.createDataFrame(older, FILM_TEXT_SCHEMA))
    assert sorted(map(tuple, merged.collect())) == sorted([
        ("HEAT", 1995, 8.0, 10, "crime", "US", "Mann", 3), ("heat", 0, 7.5, 0, "drama", "未知地区", "Someone", 2),
        ("Ronin", 0, None, 0, "未知类型", "未知地区", "未知导演", 1)])


def test_keywords_are_frequent_here_and_rare_elsewhere(spark):
    files = {"a": "the the cat cat cat sat", "b": "the dog sat", "c": "fox", "d": " "}
    rows = [(i, name, 1, line) for i, (name, line) in enumerate(files.items())]
    found = text.file_keywords(spark.createDataFrame([*rows, (9, "a", 2, "the cat")], CORPUS_SCHEMA), k=2).collect()
    score = lambda count, n: round((1 + math.log(count)) * math.log(4 / n), 6)
    assert sorted(map(tuple, found)) == [("a", 1, "cat", 4, 1, score(4, 1)), ("a", 2, "the", 3, 2, score(3, 2)),
                                         ("b", 1, "dog", 1, 1, score(1, 1)), ("b", 2, "sat", 1, 2, score(1, 2)),
                                         ("c", 1, "fox", 1, 1, score(1, 1))]
