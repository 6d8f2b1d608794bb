"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from tests.support.compare import assert_matches_sql
from tripflow.queries import (
    accuracy,
    accuracy_sql,
    deliveries,
    deliveries_sql,
    feeds,
    feeds_sql,
    predictions,
    predictions_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    deliveries.trip_file_scan: deliveries_sql.TRIP_FILE_ROWS,
    deliveries.fare_file_scan: deliveries_sql.FARE_FILE_ROWS,
    deliveries.joined_file_import: deliveries_sql.JOINED_FILE_ROWS,
    deliveries.file_header_check: deliveries_sql.HEADER_STATUS_BY_FILE,
    deliveries.malformed_line_report: deliveries_sql.MALFORMED_LINES,
    deliveries.prepare_raw_files_job: deliveries_sql.RIDES_JOINED_FROM_LINES,
    deliveries.copy_backfill_job: deliveries_sql.PENDING_FILES,
    feeds.sql_over_views: feeds_sql.TIPS_BY_VENDOR_PAYMENT_AND_HOUR,
    feeds.calendar_features: feeds_sql.PICKUP_CALENDAR,
    feeds.calendar_slices: feeds_sql.TRIPS_BY_SLICE,
    feeds.join_reconciliation: feeds_sql.JOIN_TOTALS_BY_MONTH,
    feeds.unmatched_records: feeds_sql.UNMATCHED_ROWS,
    feeds.repeated_ride_keys: feeds_sql.DUPLICATE_KEYS,
    feeds.slice_readiness: feeds_sql.READINESS_BY_DAY,
    feeds.delivery_delays: feeds_sql.ROWS_BY_ARRIVAL_DELAY,
    feeds.fare_total_check: feeds_sql.TOTAL_MISMATCHES_BY_VENDOR_AND_PAYMENT,
    feeds.prepare_backfill_job: feeds_sql.MONTHS_TO_REBUILD,
    feeds.incremental_prepare_job: feeds_sql.NEW_JOINED_ROWS_BY_MONTH,
    quality.clean_rides: quality_sql.CLEAN_TRAINING_RIDES,
    quality.cleaning_rejects: quality_sql.REJECTED_TRAINING_RIDES,
    quality.cleaning_rule_counts: quality_sql.ROWS_REMOVED_BY_RULE,
    quality.column_profile: quality_sql.NUMERIC_COLUMN_SUMMARIES,
    quality.factor_levels: quality_sql.FACTOR_LEVELS_BY_DATASET,
    quality.calendar_column_check: quality_sql.CALENDAR_MISMATCHES_BY_VENDOR,
    quality.predictor_correlations: quality_sql.PAIRWISE_CORRELATIONS,
    quality.predictor_drift: quality_sql.MEAN_DRIFT_BY_MONTH,
    quality.user_script_job: quality_sql.TIP_STATS_BY_MONTH,
    quality.scheduled_analysis_job: quality_sql.MEDIAN_TIPS_BY_SCHEDULE,
    predictions.monthly_scoring_job: predictions_sql.PREDICTIONS_BY_MONTH,
    predictions.prediction_upsert: predictions_sql.CURRENT_PREDICTION_BY_KEY,
    predictions.keyed_prediction_export: predictions_sql.KEYED_EXPORT_LINES,
    predictions.score_unseen_levels: predictions_sql.PREDICTIONS_UNDER_BOTH_POLICIES,
    predictions.score_untipped_rides: predictions_sql.PREDICTIONS_WITHOUT_TIP_RULE,
    predictions.asof_scoring: predictions_sql.PREDICTIONS_AS_OF_PICKUP,
    predictions.prediction_intervals: predictions_sql.PREDICTIONS_WITH_INTERVALS,
    accuracy.error_by_segment: accuracy_sql.ERRORS_BY_SEGMENT,
    accuracy.prediction_calibration: accuracy_sql.TIPS_BY_PREDICTION_BUCKET,
    accuracy.largest_errors: accuracy_sql.LARGEST_ERRORS_BY_MONTH,
    accuracy.model_version_comparison: accuracy_sql.ERRORS_BY_VERSION,
    accuracy.error_by_model_age: accuracy_sql.ERRORS_BY_MODEL_AGE,
    streams.stream_file_ingest: streams_sql.STAGED_LINES_BY_FILE,
    streams.stream_prepare: streams_sql.RIDES_JOINED_WITHIN_A_MONTH,
    streams.stream_hourly_slices: streams_sql.TOTALS_BY_PICKUP_HOUR,
    streams.stream_scoring: streams_sql.PREDICTIONS_WITH_ARRIVAL,
    streams.stream_error_monitor: streams_sql.ERRORS_BY_DAY_AND_VERSION,
    streams.stream_prediction_upsert: streams_sql.CURRENT_PREDICTION_AND_MODEL_BY_KEY,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
