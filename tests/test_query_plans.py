"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from gapfit.queries import errors, fills, profiles, sketches, tables
from tests.helpers import get_executed_plan


def count_scanned_columns(plan):
    return [scan.count("#") for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)]


@pytest.mark.parametrize(
    "query",
    [
        fills.fill_defaults,
        fills.fill_mean,
        fills.fill_weighted_distribution,
        tables.drop_incomplete_rows,
        tables.sample_fraction,
    ],
)
def test_fills_and_filters_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        profiles.describe_columns,
        profiles.missingness_patterns,
        profiles.value_frequencies,
        sketches.approx_distinct_values,
    ],
)
def test_profiling_queries_scan_table_once(spark, small_dir, query):
    assert len(count_scanned_columns(get_executed_plan(query(spark, small_dir)))) == 1


def test_join_audit_scans_only_join_keys_without_joining(spark, small_dir):
    plan = get_executed_plan(tables.join_audit(spark, small_dir))
    assert count_scanned_columns(plan) == [1, 1, 1, 1] and "Join" not in plan


def test_not_null_filters_are_pushed_down(spark, small_dir):
    assert "PushedFilters: [IsNotNull(" in get_executed_plan(
        tables.drop_incomplete_rows(spark, small_dir)
    )


def test_largest_residuals_avoids_global_sort(spark, small_dir):
    plan = get_executed_plan(errors.largest_residuals(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
