"""Tests for constant, mean and weighted random imputation."""

import datetime
from collections import Counter

import pytest

from gapfit.operators import fills
from gapfit.operators.draws import INLINE_BYTES, fill_weighted, learn_distributions
from tests.helpers import (
    NAN,
    assert_binomial_count,
    assert_sampled_from,
    assert_rows_equal,
    rows,
    table,
    without_broadcasts,
)

INLINE_AND_SORTED = pytest.mark.parametrize(
    "inline_bytes", [INLINE_BYTES, 0], ids=["inline", "sorted"]
)


def test_fill_constants_preserves_types_and_skips_absent_columns(spark):
    schema = "n smallint, x float, `the text` string, nested array<int>"
    df = table(spark, schema, [(None, NAN, None, None), (0, 0.0, "", [1])])
    text = "it's ${env:HOME} \\n"
    fill_values = {"n": 1, "x": 2, "the text": text, "absent": 0, "nested": None}
    filled_df = fills.fill_constants(df, fill_values)
    assert filled_df.dtypes == df.dtypes
    assert_rows_equal(filled_df, [(1, 2.0, text, None), (0, 0.0, "", [1])])


def test_fill_flags_converts_strings_only_when_true_values_is_set(spark):
    df = table(
        spark, "flag boolean, text string", [(True, "Y"), (None, None), (False, "y")]
    )
    assert_rows_equal(
        fills.fill_flags(df, df.columns), [(True, "Y"), (False, None), (False, "y")]
    )
    converted_df = fills.fill_flags(df, df.columns, true_values=["Y"])
    assert_rows_equal(converted_df, [(True, True), (False, False), (False, False)])


def test_fill_sentinel_handles_all_null_column(spark):
    df = table(spark, "a int, b int", [(None, 404), (None, 0)])
    assert_rows_equal(fills.fill_sentinel(df, ["a", "b"]), [(404, 404), (404, 0)])


def test_means_are_truncated_toward_zero_unless_widened(spark):
    records = [(1, -1, 1.0, NAN), (2, -2, 2.0, None), (None, None, NAN, None)]
    df = table(spark, "up int, down bigint, x double, unknown double", records)
    assert_rows_equal(
        fills.fill_mean(df, df.columns), [*records[:2], (1, -1, 1.5, None)]
    )
    widened_df = fills.fill_mean(df, ["up", "absent"], widen=True).select("up")
    assert_rows_equal(widened_df, [(1.0,), (2.0,), (1.5,)])


def test_imputation_audit_handles_sparse_and_all_null_columns(spark):
    df = table(spark, "a int, b int, c int", [(None, None, 4), (None, None, None)])
    expected = [
        ("a", "constant", 1.0, 2, None, 1.0, None, 0.0),
        ("b", "mean", None, 0, None, None, None, None),
        ("c", "constant", 0.0, 1, 4.0, 2.0, None, 8**0.5),
    ]
    assert_rows_equal(
        fills.imputation_audit(df, df.columns, {"a": 1, "c": 0}), expected
    )


@pytest.fixture(scope="module")
def gappy(spark):
    return spark.range(12_000).selectExpr(
        "id",
        "IF(id < 4000, INT(id % 4 = 0), NULL) AS a",
        "IF(id < 4000, INT(id % 4 = 0), NULL) AS b",
        "CASE WHEN id < 2000 THEN 'hot' WHEN id < 6000 THEN concat('rare ', id) END AS text",
        "CAST(NULL AS INT) AS empty",
    )


@INLINE_AND_SORTED
def test_fill_weighted_samples_each_column_distribution_independently(
    gappy, inline_bytes
):
    filled_df = fill_weighted(
        gappy, gappy.columns[1:], ["id"], inline_bytes=inline_bytes
    )
    assert filled_df.dtypes == gappy.dtypes
    ids, a, b, text, empty = zip(*sorted(rows(filled_df)))
    _, original_a, _, original_text, _ = zip(*sorted(rows(gappy)))
    assert ids == tuple(range(12_000)) and set(empty) == {None}
    assert a[:4000] == original_a[:4000] and text[:6000] == original_text[:6000]
    assert_sampled_from(a[4000:], a[:4000])
    assert_sampled_from(text[6000:], text[:6000])
    assert_binomial_count(Counter(zip(a[4000:], b[4000:]))[1, 1], 8000, 1 / 16)


def test_fill_weighted_depends_on_seed_but_not_partitioning_or_strategy(spark, gappy):
    def collect_filled_rows(df, **options):
        return sorted(rows(fill_weighted(df, ["a", "text"], ["id"], **options)))

    expected = collect_filled_rows(gappy, inline_bytes=1 << 30)
    assert collect_filled_rows(gappy.repartition(5), inline_bytes=1000) == expected
    with without_broadcasts(spark):
        assert collect_filled_rows(gappy, inline_bytes=0) == expected
    assert collect_filled_rows(gappy, inline_bytes=1 << 30, seed=1) != expected


@INLINE_AND_SORTED
def test_fill_weighted_preserves_exact_values_across_data_types(spark, inline_bytes):
    values = (
        2**62 + 1,
        0.1 + 0.2,
        " it's \\ ${x}\n\"\U0001f3e0",
        True,
        datetime.date(2016, 2, 29),
    )
    schema = "id int, big bigint, x double, `the.text` string, flag boolean, day date"
    all_missing_row = (None, None, NAN, None, None, None)
    df = table(spark, schema, [(0, *values), all_missing_row, all_missing_row])
    filled_df = fill_weighted(df, df.columns[1:], ["id"], inline_bytes=inline_bytes)
    assert_rows_equal(
        filled_df, [(0, *values), (None, *values), (None, *values)], rel=0, absolute=0
    )


@INLINE_AND_SORTED
def test_duplicate_rows_are_imputed_independently_without_keys(gappy, inline_bytes):
    counts = Counter(
        rows(fill_weighted(gappy.select("a"), ["a"], inline_bytes=inline_bytes))
    )
    assert set(counts) == {(0,), (1,)} and counts.total() == 12_000
    assert_binomial_count(counts[(1,)] - 1000, 8000, 0.25)


def test_fill_weighted_accepts_distributions_fitted_on_another_table(spark):
    schema = "id int, code int, empty int"
    distributions = learn_distributions(
        table(spark, schema, [(1, 5, None)]), ["code", "empty"]
    )
    new_df = table(spark, schema, [(1, 9, 3), (2, None, None)])
    assert_rows_equal(
        fill_weighted(new_df, ["code", "empty"], ["id"], distributions),
        [(1, 9, 3), (2, 5, None)],
    )
