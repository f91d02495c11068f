"""Compare column names, types and rows of SQL-expressible queries against DuckDB."""

import pytest

from gapfit.queries import csv_files, errors, features, fills, profiles, streams, tables
from tests.helpers import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    csv_files.csv_infer_schema: csv_files.CSV_INFER_SCHEMA_SQL,
    csv_files.csv_non_null_counts: csv_files.CSV_NON_NULL_COUNTS_SQL,
    csv_files.csv_load_validated: csv_files.CSV_LOAD_VALIDATED_SQL,
    csv_files.csv_write: csv_files.CSV_WRITE_SQL,
    tables.join_on_key: tables.JOIN_ON_KEY_SQL,
    tables.join_audit: tables.JOIN_AUDIT_SQL,
    tables.replace_column_by_key: tables.REPLACE_COLUMN_BY_KEY_SQL,
    tables.select_model_columns: tables.SELECT_MODEL_COLUMNS_SQL,
    tables.select_by_pattern: tables.SELECT_BY_PATTERN_SQL,
    tables.derive_cast_rename: tables.DERIVE_CAST_RENAME_SQL,
    tables.preview: tables.PREVIEW_SQL,
    tables.split_by_null: tables.SPLIT_BY_NULL_SQL,
    tables.drop_incomplete_rows: tables.DROP_INCOMPLETE_ROWS_SQL,
    profiles.non_null_counts: profiles.NON_NULL_COUNTS_SQL,
    profiles.missingness_report: profiles.MISSINGNESS_REPORT_SQL,
    profiles.column_means: profiles.COLUMN_MEANS_SQL,
    profiles.describe_columns: profiles.DESCRIBE_COLUMNS_SQL,
    profiles.value_frequencies: profiles.VALUE_FREQUENCIES_SQL,
    profiles.cumulative_distribution: profiles.CUMULATIVE_DISTRIBUTION_SQL,
    profiles.missingness_patterns: profiles.MISSINGNESS_PATTERNS_SQL,
    profiles.complete_case_attrition: profiles.COMPLETE_CASE_ATTRITION_SQL,
    profiles.year_drift_report: profiles.YEAR_DRIFT_REPORT_SQL,
    profiles.unseen_categories: profiles.UNSEEN_CATEGORIES_SQL,
    profiles.regressor_correlations: profiles.REGRESSOR_CORRELATIONS_SQL,
    fills.drop_sparse_columns: fills.DROP_SPARSE_COLUMNS_SQL,
    fills.fill_defaults: fills.FILL_DEFAULTS_SQL,
    fills.fill_sentinel: fills.FILL_SENTINEL_SQL,
    fills.fill_mean: fills.FILL_MEAN_SQL,
    fills.fill_from_previous_year: fills.FILL_FROM_PREVIOUS_YEAR_SQL,
    fills.imputation_audit: fills.IMPUTATION_AUDIT_SQL,
    features.string_index: features.STRING_INDEX_SQL,
    features.one_hot_indexed: features.ONE_HOT_INDEXED_SQL,
    features.one_hot_codes: features.ONE_HOT_CODES_SQL,
    features.assemble_features: features.ASSEMBLE_FEATURES_SQL,
    errors.baseline_metrics: errors.BASELINE_METRICS_SQL,
    streams.stream_csv_ingest: streams.STREAM_CSV_INGEST_SQL,
    streams.stream_column_profile: streams.STREAM_COLUMN_PROFILE_SQL,
    streams.stream_code_frequencies: streams.STREAM_CODE_FREQUENCIES_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)
