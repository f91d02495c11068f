"""Tests for joins with and without join key skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gapfit.operators import joins
from gapfit.session import configured
from tests.helpers import (
    NAN,
    assert_rows_equal,
    get_executed_plan,
    rows,
    table,
    without_broadcasts,
)


def add_feature_columns(df):
    return df.selectExpr("*", *(f"xxhash64(id, {i}) AS feature_{i}" for i in range(20)))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    sale_records = [*[("hot", 0)] * 500, (None, 1), ("a", 2), ("b", 3)]
    home_records = [("hot", 7), ("hot", 8), (None, 9), ("a", None)]
    sales_df = table(spark, "`the key` string, n int", sale_records)
    homes_df = table(spark, "`the key` string, m int", home_records)
    assert "hot" in joins.find_hot_keys(sales_df, "the key")
    with without_broadcasts(spark):
        joined_df = joins.join_on_key(sales_df, homes_df, "the key", how)
        assert joined_df.columns == ["the key", "n", "m"]
        assert_rows_equal(joined_df, rows(sales_df.join(homes_df, "the key", how)))
        assert joins.join_on_key(sales_df.limit(0), homes_df, "the key", how).isEmpty()


@pytest.mark.parametrize("hot_key, splits", [("7", 64), ("7", 1), ("NULL", 64)])
def test_hot_key_is_distributed_across_partitions(spark, hot_key, splits):
    ids_df = spark.range(60_000, numPartitions=splits)
    sales_df = ids_df.selectExpr(f"IF(id % 3 = 0, {hot_key}, id) AS id")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with without_broadcasts(spark), configured(spark, no_coalesce_conf):
        joined_df = joins.join_on_key(sales_df, spark.range(60_000), "id", "left")
        partition_sizes = Counter(rows(joined_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 60_000
    assert max(partition_sizes.values()) < 60_000 / 5


def test_unskewed_bucketed_join_avoids_shuffle(spark, tmp_path):
    for name in ("bucketed_sales", "bucketed_homes"):
        spark.range(50_000).write.bucketBy(4, "id").saveAsTable(
            name, path=f"{tmp_path}/{name}"
        )
    sales_df = spark.table("bucketed_sales")
    homes_df = spark.table("bucketed_homes")
    with without_broadcasts(spark):
        assert "Exchange" not in get_executed_plan(
            joins.join_on_key(sales_df, homes_df, "id")
        )


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="inner"):
        joins.join_on_key(spark.range(1), spark.range(1), "id", "full")


def test_replace_column_preserves_column_order_and_propagates_missing_values(spark):
    old_df = table(
        spark, "tax double, id int, city int", [(1.0, 1, 5), (2.0, 2, 6), (3.0, 3, 7)]
    )
    new_df = table(
        spark, "id int, tax double, city int", [(2, None, 0), (1, NAN, 0), (4, 4.0, 0)]
    )
    replaced_df = joins.replace_column_by_key(
        old_df.repartition(4), new_df.repartition(2), "tax", "id"
    )
    assert_rows_equal(replaced_df, [(NAN, 1, 5), (None, 2, 6)])


def test_replace_column_avoids_sorting_wide_rows(spark):
    taxes_df = spark.range(1000).selectExpr("id", "id / 2 AS tax")
    with without_broadcasts(spark):
        plan = get_executed_plan(
            joins.replace_column_by_key(
                add_feature_columns(taxes_df), taxes_df, "tax", "id"
            )
        )
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan


@pytest.mark.parametrize(
    "old_rows, new_rows, partitions, join",
    [
        (2_000_000, 1000, 8, "BroadcastHashJoin"),
        (2_000_000, 2_000_000, 8, "ShuffledHashJoin"),
        (2_000_000, 2_000_000, 2, "SortMergeJoin"),
        (200_000, 2_000_000, 8, "SortMergeJoin"),
    ],
)
def test_replace_column_uses_hash_join_only_for_small_build_side(
    spark, old_rows, new_rows, partitions, join
):
    old_df, new_df = (
        spark.range(n).selectExpr("id", "id / 2 AS tax") for n in (old_rows, new_rows)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        replaced_df = joins.replace_column_by_key(
            add_feature_columns(old_df), new_df, "tax", "id"
        )
        assert join in replaced_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("old_copies, new_copies", [(2, 2), (500, 2), (2, 500)])
def test_replace_column_fans_out_duplicate_keys_and_drops_null_keys(
    spark, old_copies, new_copies
):
    old_records = [*[(1, 1.0)] * old_copies, (2, 2.0), (3, 3.0), (4, 4.0), (None, 5.0)]
    new_records = [
        *[(1, 6.0)] * new_copies,
        (1, 7.0),
        (2, None),
        (3, NAN),
        (None, 8.0),
        (9, 9.0),
    ]
    old_df, new_df = (
        table(spark, "id int, tax double", records)
        for records in (old_records, new_records)
    )
    old_df = add_feature_columns(old_df)
    expected = rows(old_df.drop("tax").join(new_df, "id").select(old_df.columns))
    with without_broadcasts(spark):
        assert_rows_equal(
            joins.replace_column_by_key(old_df, new_df, "tax", "id"), expected
        )
        assert joins.replace_column_by_key(
            old_df.limit(0), new_df, "tax", "id"
        ).isEmpty()
        assert joins.replace_column_by_key(
            old_df, new_df.limit(0), "tax", "id"
        ).isEmpty()


def test_replace_column_uses_aqe_skew_join_for_build_side_hot_key(spark):
    taxes_df = spark.range(20_000, numPartitions=8).selectExpr("id", "id / 2 AS tax")
    new_df = taxes_df.selectExpr("IF(id % 5 = 0, 7, id) AS id", "tax")
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with without_broadcasts(spark), configured(spark, skew_join_conf):
        replaced_df = joins.replace_column_by_key(
            add_feature_columns(taxes_df), new_df, "tax", "id"
        )
        assert "ShuffledHashJoin(skew=true)" in get_executed_plan(replaced_df)
        assert_rows_equal(replaced_df.select("id", "tax"), rows(new_df))


def test_replace_column_supports_streaming_input(spark):
    new_df = spark.range(5).selectExpr(
        "id AS value", "timestamp_seconds(id) AS timestamp"
    )
    stream_df = spark.readStream.format("rate").load()
    assert joins.replace_column_by_key(
        stream_df, new_df, "timestamp", "value"
    ).isStreaming


def test_upsert_keeps_the_highest_version(spark):
    schema = "id int, year int, score double"
    current_df = table(
        spark, schema, [(1, 1, 0.1), (2, 1, 0.2), (3, 3, 0.3), (4, 2, 0.4)]
    )
    updates_df = table(
        spark, schema, [(2, 2, None), (3, 2, 9.0), (4, 2, 9.0), (5, 2, 9.0)]
    )
    expected = [(1, 1, 0.1), (2, 2, None), (3, 3, 0.3), (4, 2, 9.0), (5, 2, 9.0)]
    assert_rows_equal(joins.upsert(current_df, updates_df, "id", "year"), expected)


def test_join_audit_counts_fan_out_on_both_sides(spark):
    sales_df = table(spark, "id int", [(1,), (1,), (1,), (2,), (9,), (None,)])
    homes_df = table(spark, "id int", [(1,), (1,), (2,), (3,), (None,)])
    assert rows(joins.join_audit(sales_df, homes_df, "id")) == [
        (5, 6, 1, 1, 7, 2, 1, 6)
    ]
    assert rows(joins.join_audit(sales_df.limit(0), homes_df.limit(0), "id")) == [
        (0,) * 8
    ]
