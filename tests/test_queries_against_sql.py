"""Every query that SQL can state must agree with DuckDB: on real-looking, awkward and empty tables."""

import pytest

from meterline.plans import (
    cleaning,
    features,
    models,
    profiles,
    quality,
    reports,
    serving,
    storage,
    streams,
)
from meterline.session import map_concurrently
from tests.support import assert_same_rows, connect_duckdb

QUERIES = [
    (storage.parquet_scan, storage.RAW_TRIPS_SQL),
    (storage.parquet_sink, storage.SILVER_SQL),
    (storage.archive_backfill, storage.UNIFIED_TRIPS_SQL),
    (storage.bronze_incremental, storage.LATEST_LOADS_SQL),
    (storage.load_audit, storage.LOAD_AUDIT_SQL),
    (storage.load_lateness, storage.ARRIVAL_DELAYS_SQL),
    (storage.silver_refresh, storage.LOADED_SILVER_SQL),
    (storage.silver_export, storage.SILVER_SQL),
    (storage.feature_table_load, storage.FEATURE_TABLE_SQL),
    (storage.jdbc_sink, reports.DURATION_CUBE_SQL),
    (storage.jdbc_scan, storage.PREDICTIONS_SQL),
    (storage.silver_upsert, storage.LATEST_TRIP_VERSIONS_SQL),
    (storage.silver_late_backfill, storage.BACKFILLED_DATES_SQL),
    (cleaning.drop_lineage, cleaning.WITHOUT_LINEAGE_SQL),
    (cleaning.drop_incomplete, cleaning.COMPLETE_TRIPS_SQL),
    (cleaning.filter_passengers, cleaning.OCCUPIED_TRIPS_SQL),
    (cleaning.filter_distance, cleaning.PLAUSIBLE_DISTANCES_SQL),
    (cleaning.filter_fare, cleaning.PLAUSIBLE_FARES_SQL),
    (cleaning.filter_rate_code, cleaning.KNOWN_RATE_CODES_SQL),
    (cleaning.trip_duration, cleaning.TIMED_TRIPS_SQL),
    (cleaning.filter_duration, cleaning.PLAUSIBLE_DURATIONS_SQL),
    (cleaning.calendar_features, cleaning.DATED_TRIPS_SQL),
    (cleaning.silver_clean, storage.SILVER_SQL),
    (profiles.table_shape, profiles.TABLE_SHAPES_SQL),
    (profiles.trip_preview, profiles.FIRST_TRIPS_SQL),
    (profiles.distinct_values, profiles.DISTINCT_VALUES_SQL),
    (profiles.null_profile, profiles.NULL_PROFILE_SQL),
    (profiles.null_counts, profiles.LOAD_NULL_COUNTS_SQL),
    (profiles.null_percentage, profiles.LOAD_NULL_PERCENTAGES_SQL),
    (profiles.null_patterns, profiles.NULL_PATTERNS_SQL),
    (profiles.describe_columns, profiles.COLUMN_DESCRIPTIONS_SQL),
    (profiles.quantile_summary, profiles.RAW_QUARTILES_SQL),
    (profiles.exploration_profile, profiles.STAGED_QUARTILES_SQL),
    (profiles.exact_quantiles, profiles.SILVER_PERCENTILES_SQL),
    (profiles.correlation_matrix, profiles.CORRELATIONS_SQL),
    (profiles.target_correlation, profiles.DURATION_CORRELATIONS_SQL),
    (profiles.median_by_category, profiles.CATEGORY_MEDIANS_SQL),
    (profiles.category_effects, profiles.CATEGORY_EFFECTS_SQL),
    (quality.cleaning_funnel, quality.CLEANING_FUNNEL_SQL),
    (quality.silver_quarantine, quality.REJECTED_LOADS_SQL),
    (quality.vendor_quality_daily, quality.VENDOR_QUALITY_SQL),
    (quality.null_drop_bias, quality.NULL_DROP_BIAS_SQL),
    (quality.duplicate_trips, quality.DUPLICATE_TRIPS_SQL),
    (quality.fare_reversals, quality.FARE_REVERSALS_SQL),
    (quality.silver_settled, quality.SETTLED_TRIPS_SQL),
    (quality.total_reconciliation, quality.TOTAL_DISCREPANCIES_SQL),
    (quality.column_histograms, quality.HISTOGRAMS_SQL),
    (quality.route_duration_outliers, quality.ROUTE_OUTLIERS_SQL),
    (reports.avg_duration_by_hour, reports.HOURLY_DURATION_SQL),
    (reports.payment_analysis, reports.PAYMENT_TOTALS_SQL),
    (reports.sort_by, reports.SORTED_PAYMENT_TOTALS_SQL),
    (reports.report_incremental, reports.CURRENT_TOTALS_SQL),
    (reports.duration_cube, reports.DURATION_CUBE_SQL),
    (reports.daily_trend, reports.DAILY_TREND_SQL),
    (reports.route_durations, reports.ROUTE_DURATIONS_SQL),
    (reports.quantile_rollup, reports.ZONE_PERCENTILES_SQL),
    (features.select_features, storage.FEATURE_TABLE_SQL),
    (features.string_index, features.CATEGORY_INDEXES_SQL),
    (features.one_hot_encode, features.CATEGORY_INDICATORS_SQL),
    (features.vector_assemble, features.FEATURE_VECTORS_SQL),
    (features.keyed_split, features.KEYED_SPLIT_SQL),
    (features.feature_drift, features.FEATURE_DRIFT_SQL),
    (models.regression_metrics, models.BASELINE_ACCURACY_SQL),
    (serving.request_validate, serving.PARSED_REQUESTS_SQL),
    (serving.request_field_errors, serving.FIELD_ERRORS_SQL),
    (serving.request_coverage, serving.REQUEST_COVERAGE_SQL),
    (serving.prediction_log_report, serving.PREDICTION_SUMMARY_SQL),
    (serving.served_accuracy, serving.SERVING_ACCURACY_SQL),
    (serving.request_trip_gaps, serving.FEATURE_SKEW_SQL),
    (streams.stream_silver_clean, storage.LOADED_SILVER_SQL),
    (streams.stream_trip_dedup, streams.DISTINCT_RECORDS_SQL),
    (streams.stream_reports, streams.RUNNING_REPORTS_SQL),
    (streams.stream_zone_windows, streams.ZONE_WINDOWS_SQL),
    (streams.stream_request_monitor, streams.REQUEST_WINDOWS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)
def test_query_agrees_with_sql(spark, query, sql, small_data, awkward_data, empty_data):
    def compare(data_dir: str) -> None:
        result = query(spark, data_dir)
        expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
        assert result.columns == expected.column_names
        assert_same_rows(result, expected)

    map_concurrently(spark, compare, [small_data, awkward_data, empty_data])
