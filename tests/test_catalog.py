"""Catalog queries on a small hand-made table whose answers are worked out by hand."""

import pytest

from lumenflow.operators import catalog as cat
from lumenflow.operators import cleaning as cln
from lumenflow.sources.tables import FILMS_SCHEMA, read_table

# made-up films: tied scores, NULL and zero placeholders, empty and padded tags
FILMS = [
    (1, "A", 1994, 9.0, 100, "x/y", "c1", "d1"),
    (2, "B", 1999, 7.0, None, "x//x", None, "d2"),
    (3, "C", 2000, 9.0, 50, " y/z", " ", None),
    (4, "D", 2005, 8.0, 10, None, "c2", "d3"),
    (5, "E", None, 6.0, 5, "z", "c1", "d1"),
    (6, "F", 2010, 0.0, 0, "x", "c3", "d4"),
    (7, "G", 2010, None, 7, "y", "c3", "d4"),
    (8, "H", 0, 9.5, 1, "", "c1", "d5"),
]


@pytest.fixture()
def films(spark):
    return spark.createDataFrame(FILMS, FILMS_SCHEMA)


def test_headline_queries(films):
    assert [tuple(r) for r in cat.genre_stats(films).collect()] == [
        ("x", 3, 7.67), ("z", 2, 7.5), (" y", 1, 9.0), ("y", 1, 9.0)]
    assert [r.title for r in cat.top_rated(films, 3).collect()] == ["H", "A", "C"]
    assert [tuple(r) for r in cat.decade_trend(films).collect()] == [(1990, 2, 8.0), (2000, 2, 8.5)]
    assert [tuple(r) for r in cat.best_per_genre(films).collect()] == [
        (" y", 9.0), ("x", 9.0), ("y", 9.0), ("z", 9.0)]
    assert [tuple(r)[2:] for r in cat.above_decade_avg(films).collect()] == [
        (1994, 9.0, 8.0, 1.0), (2000, 9.0, 8.5, 0.5)]


def test_year_zero_meets_decade_zero_only_if_it_exists(spark, films):
    more = spark.createDataFrame(FILMS + [(9, "I", 7, 5.0, 1, "x", "c", "d")], FILMS_SCHEMA)
    assert "H" not in {r.title for r in cat.above_decade_avg(films).collect()}
    above = {r.title: r.decade_avg for r in cat.above_decade_avg(more).collect()}
    assert above["H"] == 5.0 and "I" not in above


def test_cleaning_reports(films):
    profile = {r.column_name: r.missing_count for r in cln.missing_profile(films).collect()}
    assert profile == {"movie_id": 0, "title": 0, "year": 1, "rating_score": 1, "rating_count": 1,
                       "genres": 2, "countries": 2, "directors": 1}
    assert tuple(cln.clean_audit(films).first()) == (8, 7, 1)
    cleaned = cln.clean_catalog(films)
    assert cln.clean_catalog(cleaned).collect() == cleaned.collect()
    s = cln.numeric_summary(cleaned).first()
    assert (s.year_min, s.year_max, s.score_min, s.score_max, s.count_min, s.count_max) == (0, 2010, 0.0, 9.5, 0, 100)
    assert s.year_avg == pytest.approx(10008 / 7) and s.score_avg == pytest.approx(48.5 / 7)
    assert s.count_avg == pytest.approx(166 / 7)


def test_empty_catalog(spark):
    empty = spark.createDataFrame([], FILMS_SCHEMA)
    assert tuple(cln.clean_audit(empty).first()) == (0, 0, 0)
    assert all(r.missing_pct is None for r in cln.missing_profile(empty).collect())
    assert all(v is None for v in cln.numeric_summary(empty).first())
    assert cat.genre_stats(empty).count() == 0 and cat.above_decade_avg(empty).count() == 0


def test_rank_and_quantiles_match_exact_versions(spark, sf_small):
    films = read_table(spark, sf_small, "films")
    for r in cat.genre_score_quantiles(films).collect():
        scores = sorted(x.rating_score for x in cat.rated_tag_scores(films).filter(f"genre = '{r.genre}'")
                        .collect()) if r.n < 30 else None
        if scores:
            for q, v in ((0.5, r.p50), (0.9, r.p90)):
                ranks = [i + 1 for i, s in enumerate(scores) if s == v]
                assert any(abs(k - q * r.n) <= 0.01 * r.n + 1 for k in ranks)
    ranks = cat.decade_rank(films).collect()
    by_decade = {}
    for r in ranks:
        by_decade.setdefault(r.decade, []).append(r.rating_score)
    for r in ranks[:200]:
        assert r["rank"] == 1 + sum(s > r.rating_score for s in by_decade[r.decade])
        assert r.n_in_decade == len(by_decade[r.decade])


def test_row_validation_splits_every_row(spark, sf_small):
    rows = read_table(spark, sf_small, "film_text_rows")
    valid, failing = cln.validate_film_rows(rows)
    assert valid.count() + failing.count() == rows.count()
    assert valid.join(failing, "line_no").count() == 0
    assert dict(valid.dtypes)["year"] == "int" and dict(valid.dtypes)["rating_count"] == "bigint"
    assert valid.filter("rating_score < 0 OR rating_score > 10 OR year < 0 OR year > 9999").count() == 0


def test_top_one_per_tag_agrees_with_best_score(spark, sf_small):
    films = read_table(spark, sf_small, "films")
    best = {r.genre: r.rating_score for r in
            cat.rated_tag_scores(films).groupBy("genre").agg({"rating_score": "max"})
            .withColumnRenamed("max(rating_score)", "rating_score").collect()}
    top1 = {r.genre: r.rating_score for r in cat.top_k_per_genre(films, 1).collect()}
    assert top1 == best
    top10 = [tuple(r) for r in cat.best_per_genre(films).collect()]
    assert top10 == sorted(best.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]


def test_sql_over_registered_views_matches_the_dataframe_query(spark, sf_small):
    from lumenflow.plans.sql import ABOVE_DECADE_AVG_SPARK_SQL, sql_over_view

    films = read_table(spark, sf_small, "films")
    via_sql = [tuple(r) for r in sql_over_view(spark, ABOVE_DECADE_AVG_SPARK_SQL, films=films).collect()]
    assert via_sql == [tuple(r) for r in cat.above_decade_avg(films).collect()]
    cte = "WITH r AS (SELECT * FROM catalog WHERE rating_score > 9) SELECT count(*) AS n FROM r"
    assert sql_over_view(spark, cte, catalog=films).first().n == films.filter("rating_score > 9").count()


def test_preview_cuts_long_text_by_code_points(spark):
    # made-up rows: a long title of non-ASCII characters with a line break, and a short one
    long_title = "长" * 30 + "\n" + "a" * 30
    df = spark.createDataFrame([(2, long_title, None, None, None, "g", "c", "d"),
                                (1, "short", 2000, 7.5, 3, None, None, None)], FILMS_SCHEMA)
    rows = cln.preview(df, n=5, width=50).collect()
    assert [r.movie_id for r in rows] == [1, 2]
    assert rows[1].title == long_title[:47] + "..." and "\n" in rows[1].title
    assert rows[0].title == "short"
