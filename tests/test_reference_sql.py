"""Every query that has reference SQL must return the same rows as DuckDB running that SQL."""

import pytest

from lumenflow.plans import catalog, cleaning, jobs, requests, telemetry, text
from tests.compare import assert_same_rows

CASES = {
    "genre_stats": (catalog.genre_stats, catalog.GENRE_STATS_SQL, True),
    "top_rated": (catalog.top_rated, catalog.TOP_RATED_SQL, True),
    "decade_trend": (catalog.decade_trend, catalog.DECADE_TREND_SQL, True),
    "best_per_genre": (catalog.best_per_genre, catalog.BEST_PER_GENRE_SQL, True),
    "above_decade_avg": (catalog.above_decade_avg, catalog.ABOVE_DECADE_AVG_SQL, True),
    "decade_baseline": (catalog.decade_baseline, catalog.DECADE_BASELINE_SQL, False),
    "decade_bucket": (catalog.decade_bucket, catalog.DECADE_BUCKET_SQL, False),
    "filter_rated": (catalog.filter_rated, catalog.FILTER_RATED_SQL, False),
    "explode_tags": (catalog.explode_tags, catalog.EXPLODE_TAGS_SQL, False),
    "genre_decade_matrix": (catalog.genre_decade_matrix, catalog.GENRE_DECADE_MATRIX_SQL, False),
    "top_films_per_genre": (catalog.top_films_per_genre, catalog.TOP_FILMS_PER_GENRE_SQL, False),
    "decade_rank": (catalog.decade_rank, catalog.DECADE_RANK_SQL, False),
    "duplicate_listings": (catalog.duplicate_listings, catalog.DUPLICATE_LISTINGS_SQL, False),
    "genre_cooccurrence": (catalog.genre_cooccurrence, catalog.GENRE_COOCCURRENCE_SQL, False),
    "score_histogram": (catalog.score_histogram, catalog.SCORE_HISTOGRAM_SQL, False),
    "director_stats": (catalog.director_stats, catalog.DIRECTOR_STATS_SQL, False),
    "country_stats": (catalog.country_stats, catalog.COUNTRY_STATS_SQL, False),
    "genre_tag_variants": (catalog.genre_tag_variants, catalog.GENRE_TAG_VARIANTS_SQL, False),
    "implausible_years": (catalog.implausible_years, catalog.IMPLAUSIBLE_YEARS_SQL, False),
    "similar_films": (catalog.similar_films, catalog.SIMILAR_FILMS_SQL, False),
    "catalog_merge_job": (jobs.catalog_merge_job, cleaning.MERGED_CATALOG_SQL, False),
    "missing_profile": (cleaning.missing_profile, cleaning.MISSING_PROFILE_SQL, True),
    "clean_audit": (cleaning.clean_audit, cleaning.CLEAN_AUDIT_SQL, False),
    "numeric_summary": (cleaning.numeric_summary, cleaning.NUMERIC_SUMMARY_SQL, False),
    "table_overview": (cleaning.table_overview, cleaning.TABLE_OVERVIEW_SQL, True),
    "drop_missing": (cleaning.drop_missing, cleaning.DROP_MISSING_SQL, False),
    "fill_defaults": (cleaning.fill_defaults, cleaning.FILL_DEFAULTS_SQL, False),
    "preview": (cleaning.preview, cleaning.PREVIEW_SQL, True),
    "coerce_numeric": (cleaning.coerce_numeric, cleaning.COERCE_NUMERIC_SQL, False),
    "top_rated_coerced": (cleaning.top_rated_coerced, cleaning.TOP_RATED_COERCED_SQL, True),
    "film_row_validation": (jobs.film_row_validation, cleaning.FILM_ROW_VALIDATION_SQL, False),
    "film_cleaning_job": (jobs.film_cleaning_job, cleaning.CLEANED_SQL, False),
    "film_analysis_job": (jobs.film_analysis_job, jobs.FILM_ANALYSIS_JOB_SQL, False),
    "tokenize": (text.tokenize, text.TOKENIZE_SQL, False),
    "word_count_job": (jobs.word_count_job, text.WORD_COUNT_SQL, False),
    "word_count_by_file": (text.word_count_by_file, text.WORD_COUNT_BY_FILE_SQL, False),
    "bigram_count": (text.bigram_count, text.BIGRAM_COUNT_SQL, False),
    "repeated_lines": (text.repeated_lines, text.REPEATED_LINES_SQL, False),
    "text_file_stats": (text.text_file_stats, text.TEXT_FILE_STATS_SQL, False),
    "file_keywords": (text.file_keywords, text.FILE_KEYWORDS_SQL, False),
    "topic_filter": (telemetry.topic_filter, telemetry.TOPIC_FILTER_SQL, False),
    "device_from_topic": (telemetry.device_from_topic, telemetry.DEVICE_FROM_TOPIC_SQL, False),
    "topic_volume": (telemetry.topic_volume, telemetry.TOPIC_VOLUME_SQL, False),
    "duplicate_deliveries": (telemetry.duplicate_deliveries, telemetry.DUPLICATE_DELIVERIES_SQL, False),
    "visit_totals": (requests.visit_totals, requests.VISIT_TOTALS_SQL, False),
    "visit_ordinal": (requests.visit_ordinal, requests.VISIT_ORDINAL_SQL, False),
    "visits_by_host": (requests.visits_by_host, requests.VISITS_BY_HOST_SQL, False),
    "counter_hourly_totals": (requests.counter_hourly_totals, requests.COUNTER_HOURLY_TOTALS_SQL, False),
    "route_traffic": (requests.route_traffic, requests.ROUTE_TRAFFIC_SQL, False),
    "route_error_rates": (requests.route_error_rates, requests.ROUTE_ERROR_RATES_SQL, False),
    "peak_minutes": (requests.peak_minutes, requests.PEAK_MINUTES_SQL, True),
    "autoscaler_replay": (requests.autoscaler_replay, requests.AUTOSCALER_REPLAY_SQL, False),
    "replica_hourly_load": (requests.replica_hourly_load, requests.REPLICA_HOURLY_LOAD_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_small, name):
    query, sql, ordered = CASES[name]
    assert_same_rows(query(spark, sf_small), sf_small, sql, ordered=ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    query, sql, ordered = CASES[name]
    assert_same_rows(query(spark, odd_dir), odd_dir, sql, ordered=ordered)
