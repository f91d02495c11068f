"""Tests for exact and approximate profiling, value frequencies and running totals."""

from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gapfit.operators import frequencies, profiling, sketches
from gapfit.operators.summaries import correlations
from gapfit.operators.windows import running_total
from gapfit.session import configured
from tests.helpers import NAN, assert_rows_equal, rows, table


def test_statistics_for_all_null_single_value_constant_and_varying_columns(spark):
    records = [(None, NAN, 0.1, -1), (None, 4.0, 0.1, -2), (None, None, 0.1, None)]
    df = table(
        spark, "empty int, single double, `same.value` double, whole int", records
    )
    assert_rows_equal(
        profiling.summarize_numbers(df, df.columns),
        [
            ("empty", 3, 3, 0, None, None, None, None),
            ("single", 3, 1, 1, 4.0, None, 4.0, 4.0),
            ("same.value", 3, 0, 3, 0.1, 0.0, 0.1, 0.1),
            ("whole", 3, 1, 2, -1.5, 0.5**0.5, -2.0, -1.0),
        ],
        rel=0,
        absolute=0,
    )
    assert rows(profiling.column_means(df, ["whole"])) == [("whole", 2, -1.5, -1.0)]


def test_column_at_null_threshold_is_kept_and_nan_is_not_null(spark):
    records = [(1, 1, NAN, ""), (1, None, NAN, ""), *[(None, None, NAN, " ")] * 3]
    df = table(spark, "at_limit int, over int, nan double, blank string", records)
    assert profiling.drop_sparse_columns(df).columns == ["at_limit", "nan", "blank"]
    expected = [
        ("over", 4, 0.8, True, 1),
        ("at_limit", 3, 0.6, False, 2),
        ("blank", 0, 0.0, False, 3),
        ("nan", 0, 0.0, False, 4),
    ]
    assert_rows_equal(profiling.missingness_report(df), expected)


def test_reports_every_column_for_empty_input(spark):
    df = table(spark, "a int", [])
    assert rows(profiling.missingness_report(df)) == [("a", 0, None, False, 1)]
    assert rows(profiling.describe_columns(df, ["a"])) == [
        ("a", 0, None, None, None, None)
    ]
    assert rows(profiling.complete_case_attrition(df)) == [("a", 0, 0, 0)]
    assert rows(profiling.drift_report(df, df, ["a"])) == [
        ("a", None, None, False, None, None)
    ]
    assert rows(profiling.missingness_patterns(df, ["a"])) == []
    assert profiling.drop_sparse_columns(df).columns == ["a"]
    assert rows(sketches.approx_distinct_values(df)) == [("a", 0, 0)]
    assert rows(sketches.approx_quantiles(df, ["a"], [0.5])) == []
    assert rows(sketches.approx_frequent_values(df, ["a"])) == []


def test_missingness_patterns_and_complete_case_attrition(spark):
    records = [(1.0, "x"), (NAN, "x"), (None, "x"), (None, None)]
    df = table(spark, "b double, a string", records)
    expected_patterns = [("", 0, 1, 0.25), ("b", 1, 2, 0.5), ("a,b", 2, 1, 0.25)]
    assert_rows_equal(profiling.missingness_patterns(df, df.columns), expected_patterns)
    assert_rows_equal(
        profiling.complete_case_attrition(df), [("b", 3, 2, 3), ("a", 1, 0, 1)]
    )


def test_cumulative_distribution_orders_by_ascending_frequency_then_value(spark):
    df = table(
        spark, "code int, empty int", [(code, None) for code in (7, 7, 10, 2, None)]
    )
    counts_df = frequencies.value_counts(df, df.columns)
    expected_shares = [("code", 7, 2, 0.5), ("code", 10, 1, 0.25), ("code", 2, 1, 0.25)]
    assert_rows_equal(frequencies.with_shares(counts_df), expected_shares)
    assert_rows_equal(
        frequencies.cumulative_distribution(counts_df).drop("column_name"),
        [(2, 1, 1, 0.25, 0.0), (10, 1, 2, 0.5, 0.25), (7, 2, 4, 1.0, 0.5)],
    )


@pytest.mark.parametrize("single_task_bytes", [0, 1 << 30])
def test_running_total_with_range_partitioning_and_single_task(
    spark, single_task_bytes
):
    group_sizes = {"large": 3000, "small": 1}
    records = [
        (group, i, i % 7) for group, size in group_sizes.items() for i in range(size)
    ]
    df = table(spark, "name string, at int, amount int", records)
    expected = []
    for group in group_sizes:
        group_records = [record for record in reversed(records) if record[0] == group]
        totals = list(accumulate(amount for *_, amount in group_records))
        expected += [
            (*record, total, totals[-1]) for record, total in zip(group_records, totals)
        ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = running_total(
            df, "name", [F.desc("at")], F.col("amount"), single_task_bytes
        )
        assert_rows_equal(totals_df, expected)


def test_correlations_are_stable_with_offsets_outliers_and_locally_constant_columns(
    spark,
):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(300, 3)), columns=["far", "plain", "rare"])
    pdf["far"] += 1e9 + pdf.plain
    pdf["steps"] = np.where(pdf.index < 20, 0.1, pdf.plain)
    pdf.loc[20:, "rare"] = NAN
    pdf.loc[299, "plain"] = 1e13
    shifted_pdf = pdf.assign(far=pdf.far - 1e9)
    for col_a, col_b, pair_count, correlation in rows(
        correlations(spark.createDataFrame(pdf), list(pdf))
    ):
        complete_pdf = shifted_pdf[[col_a, col_b]].dropna()
        expected = (
            complete_pdf[col_a].corr(complete_pdf[col_b])
            if complete_pdf.nunique().min() > 1
            else None
        )
        assert (pair_count, correlation) == (
            len(complete_pdf),
            pytest.approx(expected, abs=1e-7),
        )


def test_sketches_stay_within_error_bounds_on_large_input(spark):
    num_rows = 400_000
    df = spark.range(num_rows, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 ELSE id END AS skewed",
    )
    assert rows(sketches.approx_distinct_values(df, ["id"])) == [
        ("id", num_rows, pytest.approx(num_rows, rel=0.05))
    ]
    ranks = [0.01, 0.5, 0.99]
    quantiles = [
        value
        for *_, value in sorted(rows(sketches.approx_quantiles(df, ["id"], ranks)))
    ]
    assert quantiles == pytest.approx(
        [rank * num_rows for rank in ranks], abs=0.002 * num_rows
    )
    frequent_counts = dict(
        rows(sketches.approx_frequent_values(df, df.columns).drop("column_name"))
    )
    assert frequent_counts == pytest.approx(
        {"-1": num_rows / 3, "-2": num_rows / 99}, abs=0.0025 * num_rows
    )
