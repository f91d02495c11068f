"""Split pairwise comparisons within arbitrarily large buckets into tiles of bounded size.

Each bucket is hash-partitioned into *blocks*, and a *tile* is one block or a pair of blocks.
Members have a ``bucket``, an ``id`` and a ``load``, the fraction of a block's capacity they use.
Per-bucket aggregates are materialized before being joined back, so Spark can split skewed joins.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfit.sources.workspace import Store

_OUTPUT_ROWS = 10_000


def quantize_load(load: Column) -> Column:
    """Cap `load` at 1 and round up to a binary fraction, so sums are stable across task retries."""
    return F.ceil(F.least(load, F.lit(1.0)) * 2**20) / 2**20


def pair_blocks(
    members: DataFrame, store: Store, block_size_factor: int = 1
) -> DataFrame:
    """Assign members to tiles so each pair in a bucket is compared once, unless both are settled.

    Adds ``tile`` and ``side``. In a single-block tile the side is 0 and all pairs are compared;
    in a two-block tile, side -1 is compared with side 1. Members marked ``settled`` are already
    known to be in the same group, so the tile count grows linearly for large groups of duplicates.
    In buckets with many unsettled members, blocks grow by up to `block_size_factor`, which reduces
    replication across tiles by the same factor.
    """
    capacity_sql = (
        f"least(greatest(open_load / {block_size_factor}, 1), {block_size_factor})"
    )
    block_counts = (
        members.groupBy("bucket")
        .agg(
            F.expr("sum(if(settled, 0, load)) AS open_load"),
            F.expr("sum(if(settled, load, 0)) AS settled_load"),
            F.expr("count(*) AS n_members"),
        )
        .where("n_members > 1 AND open_load > 0")
        .selectExpr(
            "bucket",
            f"ceil(open_load / {capacity_sql}) AS open_blocks",
            f"ceil(settled_load / {capacity_sql}) AS settled_blocks",
        )
    )
    block_id_sql = """
        CASE WHEN settled THEN open_blocks + pmod(xxhash64(id), settled_blocks)
             ELSE pmod(xxhash64(id), open_blocks) END"""
    paired_blocks_sql = "sequence(0L, open_blocks + if(settled, 0, settled_blocks) - 1)"
    return (
        members.join(store(block_counts), "bucket")
        .selectExpr(
            *members.columns,
            f"{block_id_sql} AS block",
            f"explode({paired_blocks_sql}) AS partner",
        )
        .selectExpr(
            *members.columns,
            "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
            "int(sign(block - partner)) AS side",
        )
    )


def mark_largest_group(members: DataFrame, group_col: str, store: Store) -> DataFrame:
    """Mark members as ``settled`` if they have their bucket's most frequent non-null `group_col`."""
    largest_groups = store(
        members.where(F.isnotnull(group_col))
        .groupBy("bucket", group_col)
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", group_col))[group_col].alias("largest"))
    )
    in_largest_group = F.coalesce(F.col(group_col) == F.col("largest"), F.lit(False))
    return (
        members.join(largest_groups, "bucket", "left")
        .withColumn("settled", in_largest_group)
        .drop("largest")
    )


def join_tile_contents(tile_members: DataFrame, contents: DataFrame) -> DataFrame:
    """Join tile members to their contents on ``id`` using a sort-merge join.

    Near-duplicates compress so well that Spark could underestimate either side and broadcast it.
    """
    return tile_members.join(contents.hint("merge"), "id")


def map_tiles(
    tile_members: DataFrame,
    func: Callable[[pa.StructArray], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the members of each ``tile``, sorted by id, to produce rows of `schema`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for _, chunks in groupby(_split_batches_by_tile(batches), key=itemgetter(0)):
            buffer.append(
                pa.record_batch(func(pa.concat_arrays([chunk for _, chunk in chunks])))
            )
            buffered_rows += 1 + buffer[-1].num_rows
            if buffered_rows >= _OUTPUT_ROWS:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    # Unlike a grouped map UDF, this batches many small tiles; unlike collect_list, it can spill.
    return (
        tile_members.repartition("tile")
        .sortWithinPartitions("tile", "id")
        .mapInArrow(process_partition, schema)
    )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.StructArray]]:
    """Split each batch at tile boundaries, yielding the tile id and rows of each slice."""
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        members = batch.to_struct_array()
        boundaries = np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(tile_ids)]):
            yield tile_ids[start], members[start:end]
