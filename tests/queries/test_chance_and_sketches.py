"""Check that random and approximate query results stay within their documented bounds."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from gapfit.presets import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_CATEGORICAL_COLUMNS,
)
from gapfit.queries import fills, sketches, tables
from gapfit.queries.inputs import CODE_COLUMNS
from tests import brute_force as brute
from tests.helpers import (
    assert_binomial_count,
    assert_sampled_from,
    assert_matches_sql,
    to_pandas,
    rows,
)


def load_parcels(data_dir, year):
    return (
        pq.read_table(f"{data_dir}/properties_{year}.parquet")
        .sort_by("parcelid")
        .to_pydict()
    )


def assert_filled_by_sampling(df, source, train_data, columns):
    result = df.toArrow().sort_by("parcelid").to_pydict()
    assert result["parcelid"] == source["parcelid"]
    for name in columns:
        pairs = list(zip(source[name], result[name]))
        assert all(before == after for before, after in pairs if before is not None)
        observed = [value for value in train_data[name] if value is not None]
        assert_sampled_from(
            [after for before, after in pairs if before is None], observed or [None]
        )


def assert_near_rank(sorted_values, value, quantile, relative_error, slack=0.0):
    min_rank = np.searchsorted(sorted_values, value - slack, "left") + 1
    max_rank = np.searchsorted(sorted_values, value + slack, "right")
    rank_tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_row_id(spark, data_dir):
    result = tables.row_id(spark, data_dir)
    assert to_pandas(result).row_id.is_unique
    assert_matches_sql(
        result.drop("row_id"), "SELECT * FROM transactions_2016", data_dir
    )


def test_sample_fraction(spark, data_dir):
    parcels = brute.read(data_dir, "properties_2017")
    sample_df = tables.sample_fraction(spark, data_dir)
    sampled_ids = to_pandas(sample_df).parcelid
    is_sampled = parcels.parcelid.isin(sampled_ids)
    assert_binomial_count(is_sampled.sum(), len(is_sampled), 0.1)
    for _, city_mask in is_sampled.groupby(parcels.regionidcity):
        assert_binomial_count(city_mask.sum(), len(city_mask), 0.1)
    reference_sql = (
        f"SELECT * FROM properties_2017 WHERE parcelid IN {tuple(sampled_ids)}"
    )
    assert_matches_sql(sample_df, reference_sql, data_dir)


def test_fill_weighted_distribution(spark, data_dir):
    source = load_parcels(data_dir, 2017)
    assert_filled_by_sampling(
        fills.fill_weighted_distribution(spark, data_dir), source, source, CODE_COLUMNS
    )


def test_fill_weighted_large_domains(spark, data_dir):
    source = load_parcels(data_dir, 2017)
    columns = [*TEXT_CATEGORICAL_COLUMNS, "censustractandblock"]
    imputed_df = fills.fill_weighted_large_domains(spark, data_dir)
    assert_filled_by_sampling(imputed_df, source, source, columns)


def test_fill_from_training_statistics(spark, data_dir):
    imputed_df = fills.fill_from_training_statistics(spark, data_dir)
    source = load_parcels(data_dir, 2017)
    train_data = load_parcels(data_dir, 2016)
    assert_filled_by_sampling(imputed_df, source, train_data, CATEGORICAL_COLUMNS)
    means = brute.means(brute.read(data_dir, "properties_2016"), NUMERIC_COLUMNS)
    actual, expected = (
        pdf.sort_values("parcelid")[list(NUMERIC_COLUMNS)].to_numpy(float)
        for pdf in (
            to_pandas(imputed_df),
            brute.read(data_dir, "properties_2017").fillna(means),
        )
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-10)


def test_approx_distinct_values(spark, data_dir):
    source = load_parcels(data_dir, 2017)
    estimates = rows(sketches.approx_distinct_values(spark, data_dir))
    assert sorted(name for name, _, _ in estimates) == sorted(source)
    for name, non_null_count, estimate in estimates:
        values = [repr(value) for value in source[name] if value is not None]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(
            len(set(values)), rel=0.05, abs=2 if values else 0
        )


def test_approx_feature_quantiles(spark, data_dir):
    parcels = brute.read(data_dir, "properties_2017")
    edges = to_pandas(sketches.approx_feature_quantiles(spark, data_dir)).sort_values(
        "edge_no"
    )
    assert set(edges.column_name) == {
        name for name in NUMERIC_COLUMNS if parcels[name].count()
    }
    for name, column_edges in edges.groupby("column_name"):
        sorted_values = np.sort(parcels[name].dropna())
        assert list(column_edges.edge_no) == list(range(1, 32))
        assert set(column_edges.known_count) == {len(sorted_values)}
        assert column_edges.edge_value.is_monotonic_increasing
        for edge in column_edges.itertuples():
            assert_near_rank(sorted_values, edge.edge_value, edge.edge_no / 32, 0.005)


def test_approx_frequent_values(spark, data_dir):
    source = load_parcels(data_dir, 2017)
    result = rows(sketches.approx_frequent_values(spark, data_dir))
    for name in CATEGORICAL_COLUMNS + TEXT_CATEGORICAL_COLUMNS:
        counts = Counter(str(value) for value in source[name] if value is not None)
        total = counts.total()
        estimates = {
            category: estimate
            for column, category, estimate in result
            if column == name
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(estimates)
        for category, estimate in estimates.items():
            assert counts[category] >= 0.005 * total >= abs(estimate - counts[category])


def test_approx_residual_quantiles(spark, data_dir):
    residuals = np.sort(brute.score_2017_sales(data_dir).residual.dropna())
    result = to_pandas(sketches.approx_residual_quantiles(spark, data_dir)).sort_values(
        "percentile_no"
    )
    assert list(result.percentile_no) == [1, 5, 25, 50, 75, 95, 99]
    assert set(result.test_rows) == {len(residuals)}
    assert result.residual_value.is_monotonic_increasing
    for row in result.itertuples():
        assert_near_rank(
            residuals, row.residual_value, row.percentile_no / 100, 0.002, slack=1e-8
        )
