"""Tests for column selection, row filtering, row IDs, sampling and splitting."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gapfit.operators import columns, sampling
from gapfit.operators.rows import (
    drop_incomplete_rows,
    number_duplicates,
    preview,
    split_by_null,
    with_row_id,
)
from gapfit.session import configured
from tests.helpers import NAN, assert_binomial_count, assert_rows_equal, rows, table


def test_select_match_and_drop_columns(spark):
    df = table(
        spark,
        "parcelid int, P1 int, pool int, `zip id` int, `a.b` int",
        [(1, 2, 3, 4, 5)],
    )
    assert rows(columns.select_existing(df, ["a.b", "absent", "zip id", "a.b"])) == [
        (5, 4)
    ]
    assert columns.matching_columns(df, prefix="P") == ["P1"]
    assert columns.matching_columns(df, contains="id", exclude=["parcelid"]) == [
        "zip id"
    ]
    pruned_df = columns.drop_columns(df, ["absent", "pool"], ["zip id", "a.b"])
    assert pruned_df.columns == ["parcelid", "P1"]


def test_derived_columns_can_be_cast_and_renamed(spark):
    df = table(spark, "y int, p int", [(3, 1), (None, 1)])
    renames = {"gap": "error", "p": "guess"}
    derived_df = columns.derive_columns(
        df, {"gap": "y - p"}, {"gap": "double"}, renames
    )
    assert derived_df.dtypes == [("y", "int"), ("guess", "int"), ("error", "double")]
    assert_rows_equal(derived_df, [(3, 1, 2.0), (None, 1, None)])


def test_null_split_keeps_every_row_once(spark):
    non_null_df, null_df = split_by_null(
        table(spark, "a int, b int", [(0, None), (None, 1)]), "a"
    )
    assert (rows(non_null_df), rows(null_df)) == ([(0, None)], [(None, 1)])


def test_drop_incomplete_rows_drops_nan_but_keeps_zero_and_non_null_strings(spark):
    records = [(0.0, "NaN"), (1.0, ""), (NAN, "a"), (None, "a"), (2.0, None)]
    df = table(spark, "x double, s string", records)
    assert_rows_equal(drop_incomplete_rows(df), records[:2])
    assert_rows_equal(drop_incomplete_rows(df, ["s"]), records[:4])
    assert_rows_equal(drop_incomplete_rows(df, []), records)


def test_row_ids_are_stable_for_nondeterministic_input(spark):
    random_uuid = F.expr("reflect('java.util.UUID', 'randomUUID')")
    numbered_df = with_row_id(spark.range(200, numPartitions=4).select(random_uuid))
    baseline = dict(rows(numbered_df))
    assert len(baseline) == 200
    assert dict(rows(numbered_df.repartition(3))) == baseline


def test_duplicates_are_numbered_without_partition_skew(spark):
    df = table(
        spark, "a int, b string", [(1, "hot")] * 1005 + [(None, None)] * 10 + [(2, "x")]
    )
    numbered_df = number_duplicates(df, chunk_rows=10)
    expected = [
        (*row, i) for row, count in Counter(rows(df)).items() for i in range(count)
    ]
    assert_rows_equal(numbered_df, expected)
    assert max(Counter(rows(numbered_df.select(F.spark_partition_id()))).values()) < 200


def test_preview_supports_optional_ordering(spark):
    assert rows(preview(spark.range(100).repartition(5), ["id"])) == [
        (i,) for i in range(20)
    ]
    assert preview(spark.range(100), rows=3).count() == 3


def test_keyed_sample_is_independent_of_partitioning_integer_width_and_other_rows(
    spark,
):
    def collect_sample(df, seed=1):
        return set(rows(sampling.sample_fraction(df, 0.1, ["id"], seed)))

    baseline = collect_sample(spark.range(20_000))
    assert_binomial_count(len(baseline), 20_000, 0.1)
    assert (
        collect_sample(spark.range(20_000).repartition(3).selectExpr("INT(id) AS id"))
        == baseline
    )
    assert {
        row for row in collect_sample(spark.range(30_000)) if row[0] < 20_000
    } == baseline
    assert_binomial_count(
        len(collect_sample(spark.range(20_000), seed=2) & baseline), 20_000, 0.01
    )


def test_duplicate_rows_are_sampled_independently_without_keys(spark):
    df = spark.range(9000).selectExpr("IF(id < 3000, NULL, id) AS value")
    sample_counts = Counter(rows(sampling.sample_fraction(df, 0.1)))
    assert_binomial_count(sample_counts[(None,)], 3000, 0.1)
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            Counter(rows(sampling.sample_fraction(df.repartition(5), 0.1)))
            == sample_counts
        )


def test_splits_are_disjoint_exhaustive_and_independent_of_sampling(spark):
    sample_df = sampling.sample_fraction(spark.range(30_000), 0.1, ["id"])
    train, test = (
        set(rows(split_df)) for split_df in sampling.train_test_split(sample_df, ["id"])
    )
    assert not train & test and train | test == set(rows(sample_df))
    assert_binomial_count(len(test), len(train | test), 0.1)


def test_split_weights_are_normalized(spark):
    weights = {"a": 1, "never": 0, "it's": 3}
    split_df = sampling.assign_splits(spark.range(8000), weights, ["id"])
    counts = dict(rows(split_df.groupBy("split_name").count()))
    assert set(counts) == {"a", "it's"}
    assert_binomial_count(counts["a"], 8000, 0.25)


def test_rejects_invalid_sampling_parameters(spark):
    with pytest.raises(ValueError, match="fraction"):
        sampling.sample_fraction(spark.range(1), 1.5, ["id"])
    with pytest.raises(ValueError, match="weights"):
        sampling.train_test_split(spark.range(1), ["id"], test_fraction=2)
    with pytest.raises(ValueError, match="folds"):
        sampling.assign_folds(spark.range(1), 1, ["id"])
