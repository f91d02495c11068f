"""Running totals over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfit.sources.workspace import estimated_bytes, store

# Up to this materialized size, one task per group is faster than the two-level sum.
SINGLE_TASK_BYTES = 2 << 20


def running_total(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    amount: Column,
    single_task_bytes: int = SINGLE_TASK_BYTES,
) -> DataFrame:
    """Append ``running_total`` and ``group_total`` of `amount`, for a few large groups.

    `order_by` must be unique within a group. Inputs larger than `single_task_bytes` are range
    partitioned, and each partition's running sum is offset by the total of the preceding ones.
    Pass a materialized DataFrame so its size is known; inputs of unknown size are treated as large.
    """
    group_window = Window.partitionBy(group_col)
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    if estimated_bytes(df) <= single_task_bytes:
        running_sum = F.sum(amount).over(
            group_window.orderBy(*order_by).rowsBetween(*cumulative_frame)
        )
        group_total = F.sum(amount).over(group_window)
        return df.withColumns(
            {"running_total": running_sum, "group_total": group_total}
        )

    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned_df = df.repartitionByRange(group_col, *order_by)
    partitioned_df = store(partitioned_df.withColumn("_range", F.spark_partition_id()))
    offset_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(group_col, "_range")
        .agg(F.sum(amount).alias("_amount"))
        .select(
            group_col,
            "_range",
            F.coalesce(F.sum("_amount").over(offset_window), F.lit(0)).alias("_offset"),
            F.sum("_amount").over(group_window).alias("group_total"),
        )
    )
    partition_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order_by)
        .rowsBetween(*cumulative_frame)
    )
    return (
        partitioned_df.withColumn("_in_range", F.sum(amount).over(partition_window))
        .join(offsets_df, [group_col, "_range"])
        .select(
            *df.columns, F.expr("_offset + _in_range AS running_total"), "group_total"
        )
    )
