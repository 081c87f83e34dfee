"""Tests that every query expressible in SQL matches its DuckDB reference results."""

from operator import attrgetter

import pytest

from fieldcast.plans import (
    categories,
    categories_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    linear_models,
    linear_models_sql,
    measures,
    measures_sql,
    preparation,
    preparation_sql,
)
from fieldcast.streaming import backfills, backfills_sql
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    ingest.job_header_schema: ingest_sql.JOB_HEADER_SCHEMA,
    ingest.job_lines_split: ingest_sql.JOB_LINES_SPLIT,
    ingest.job_lines_rejects: ingest_sql.JOB_LINES_REJECTS,
    ingest.job_lines_typed_load: ingest_sql.JOB_LINES_TYPED_LOAD,
    ingest.job_files_strict_load: ingest_sql.JOB_FILES_STRICT_LOAD,
    ingest.sensor_csv_load: ingest_sql.SENSOR_CSV_LOAD,
    ingest.sensor_csv_file_audit: ingest_sql.SENSOR_CSV_FILE_AUDIT,
    ingest.jobs_csv_round_trip: ingest_sql.JOBS_CSV_ROUND_TRIP,
    ingest.feature_csv_export: ingest_sql.FEATURE_CSV_EXPORT,
    preparation.pre_failure_readings: preparation_sql.PRE_FAILURE_READINGS,
    preparation.failure_horizon_labels: preparation_sql.FAILURE_HORIZON_LABELS,
    preparation.readings_null_fill: preparation_sql.READINGS_NULL_FILL,
    preparation.failure_training_table: preparation_sql.FAILURE_TRAINING_TABLE,
    preparation.failure_filter_funnel: preparation_sql.FAILURE_FILTER_FUNNEL,
    preparation.failure_class_balance: preparation_sql.FAILURE_CLASS_BALANCE,
    preparation.tool_days_labeled_points: preparation_sql.TOOL_DAYS_LABELED_POINTS,
    preparation.stable_key_split: preparation_sql.STABLE_KEY_SPLIT,
    categories.category_arity: categories_sql.CATEGORY_ARITY,
    categories.category_vocabulary: categories_sql.CATEGORY_VOCABULARY,
    categories.union_vocabulary: categories_sql.UNION_VOCABULARY,
    categories.vocabulary_extend: categories_sql.VOCABULARY_EXTEND,
    categories.unseen_category_report: categories_sql.UNSEEN_CATEGORY_REPORT,
    categories.index_keep_unseen: categories_sql.INDEX_KEEP_UNSEEN,
    categories.index_skip_unseen: categories_sql.INDEX_SKIP_UNSEEN,
    categories.prefit_index_transfer_job: categories_sql.PREFIT_INDEX_TRANSFER,
    categories.class_index_round_trip: categories_sql.CLASS_INDEX_ROUND_TRIP,
    features.indexed_feature_vectors: features_sql.INDEXED_FEATURE_VECTORS,
    features.one_hot_feature_vectors: features_sql.ONE_HOT_FEATURE_VECTORS,
    features.saved_encoder_reuse: features_sql.SAVED_ENCODER_REUSE,
    features.union_vocabulary_features_job: features_sql.UNION_VOCABULARY_FEATURES,
    features.failure_one_hot_features: features_sql.FAILURE_ONE_HOT_FEATURES,
    features.failure_one_hot_layout: features_sql.FAILURE_ONE_HOT_LAYOUT,
    features.failure_vector_index_features: features_sql.FAILURE_VECTOR_INDEX_FEATURES,
    features.vector_slot_categories: features_sql.VECTOR_SLOT_CATEGORIES,
    features.vector_index_unseen_values: features_sql.VECTOR_INDEX_UNSEEN_VALUES,
    measures.relative_error_by_label: measures_sql.RELATIVE_ERROR_BY_LABEL,
    measures.relative_error_by_prediction: measures_sql.RELATIVE_ERROR_BY_PREDICTION,
    measures.segment_percentage_error: measures_sql.SEGMENT_PERCENTAGE_ERROR,
    measures.call_accuracy: measures_sql.CALL_ACCURACY,
    measures.call_weighted_metrics: measures_sql.CALL_WEIGHTED_METRICS,
    measures.call_class_metrics: measures_sql.CALL_CLASS_METRICS,
    measures.call_confusion_matrix: measures_sql.CALL_CONFUSION_MATRIX,
    linear_models.linear_descent_weights: linear_models_sql.LINEAR_DESCENT_WEIGHTS,
    linear_models.linear_descent_step_curves: linear_models_sql.LINEAR_DESCENT_STEP_CURVES,
    backfills.stream_job_lines_load: backfills_sql.EXPORT_LINES_PER_FILE,
    backfills.stream_failure_class_counts: backfills_sql.DAILY_CLASS_COUNTS,
    backfills.stream_unseen_categories: backfills_sql.UNSEEN_LIVE_CATEGORIES,
    backfills.stream_daily_accuracy: backfills_sql.DAILY_ACCURACY,
}
LOOKUP_QUERIES = [
    ingest.job_files_strict_load,
    categories.union_vocabulary,
    categories.vocabulary_extend,
    categories.index_keep_unseen,
    features.saved_encoder_reuse,
    backfills.stream_unseen_categories,
]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=attrgetter("__name__"))
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


@pytest.mark.usefixtures("nothing_fits_in_memory")
@pytest.mark.parametrize("query", LOOKUP_QUERIES, ids=attrgetter("__name__"))
def test_query_matches_reference_sql_without_broadcasts(spark, awkward_dir, query):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(SQL_BY_QUERY[query], awkward_dir)
    )
