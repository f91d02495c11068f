"""Verify the exact Jaccard similarity of the token sets that share a bucket.

Sets are rows of ``id`` (a hash), ``size`` and sorted ``tokens``. Members are rows of ``bucket``,
``id``, ``size``, ``reach`` (the maximum overlap that the bucket must detect for the set) and
``centrality`` (an estimate of its similarity to the other sets). A tile contains at most two
blocks, regardless of bucket size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfit.llm import signature_tree
from gapfit.llm.arrays import Ragged
from gapfit.llm.documents import join_annotations
from gapfit.llm.tiles import (
    quantize_load,
    join_tile_contents,
    map_tiles,
    pair_blocks,
    mark_largest_group,
)
from gapfit.llm.words import SHINGLE_WORDS
from gapfit.sources.workspace import Store

# About this many random members of a large bucket, plus the most central, are copied to each block.
_PROBES_PER_BUCKET = 8
_BLOCK_SIZE_FACTOR = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size, and how many sets and tokens a task compares at once."""

    percent: int = 80
    shingle_words: int = SHINGLE_WORDS
    block_sets: int = 256
    block_tokens: int = 1 << 18

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must be from 1 to 100, not {self.percent}")

    def load(self) -> Column:
        """Return the fraction of a block's capacity used by a set of ``size`` tokens."""
        return quantize_load(
            F.greatest(F.col("size") / self.block_tokens, F.lit(1 / self.block_sets))
        )


def prefix_buckets(sets: DataFrame, rule: SimilarityConfig, store: Store) -> DataFrame:
    """Bucket sets by prefix filtering, so that every similar pair shares at least one bucket.

    Tokens are ordered by document frequency, then by the smallest id of a set containing them,
    which is also their bucket key. In both sets of a pair, the rest of the overlap comes after
    the rarest shared token.
    """
    postings = sets.selectExpr("id", "size", "explode(tokens) AS token")
    shared_tokens = store(
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"), F.min("id").alias("bucket"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("id").orderBy(
        F.desc("holders"), F.desc("bucket")
    )
    return (
        join_annotations(postings, shared_tokens, "token")
        .groupBy("id", "size", "holders", "bucket")
        .count()
        .withColumn("reach", F.sum("count").over(frequency_window))
        .withColumn(
            "centrality", F.expr("sum(holders * count / size) OVER (PARTITION BY id)")
        )
        .where(f"100 * reach >= {rule.percent} * size")
        .groupBy("bucket", "id", "size")
        .agg(F.max("reach").alias("reach"), F.max("centrality").alias("centrality"))
    )


def find_all_edges(
    members: DataFrame, sets: DataFrame, rule: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the distinct similar pairs within buckets as ``id``, ``other`` and ``similarity``."""

    def find_tile_edges(tile: pa.StructArray) -> dict[str, np.ndarray]:
        tokens = Ragged.from_arrow(tile.field("tokens"))
        sides = tile.field("side").to_numpy()
        pairs, similarities = signature_tree.all_links(tokens, sides, rule.percent)
        ids = tile.field("id").to_numpy()[pairs]
        return {
            "id": ids.min(axis=1),
            "other": ids.max(axis=1),
            "similarity": similarities,
        }

    members = members.withColumns({"load": rule.load(), "settled": F.lit(False)})
    tile_members = pair_blocks(members, store, _BLOCK_SIZE_FACTOR)
    with_tokens = join_tile_contents(
        tile_members.select("tile", "side", "id"), sets.select("id", "tokens")
    )
    return map_tiles(
        with_tokens, find_tile_edges, "id long, other long, similarity double"
    ).distinct()


def find_spanning_edges(
    members: DataFrame, sets: DataFrame, rule: SimilarityConfig, store: Store
) -> DataFrame:
    """Return edges (``id``, ``other``) with the same connected components as `find_all_edges`.

    Components are first computed per block, with a few probes from the bucket replicated to every
    block. Near-duplicates match the same probes, so they are connected without a direct comparison.
    Only the members outside a bucket's largest component are then compared across blocks.
    """
    members = members.withColumn("load", rule.load())
    bucket_stats = members.groupBy("bucket").agg(
        F.expr("ceil(sum(load)) AS blocks"),
        F.expr("count(*) AS n_members"),
        F.expr("min(size) AS smallest"),
        F.expr(f"min(id) + {_PROBES_PER_BUCKET} * pow(2, 64) / count(*) AS last_scout"),
        F.expr("max(struct(centrality, id)).id AS centre"),
    )
    is_probe_sql = "id <= last_scout OR id = centre"
    block_ids_sql = f"if({is_probe_sql}, sequence(0L, blocks - 1), array(pmod(xxhash64(id), blocks)))"
    block_members = (
        members.join(store(bucket_stats.where("n_members > 1")), "bucket")
        .where(f"100 * reach >= {rule.percent} * (size + smallest - reach)")
        .selectExpr(
            "bucket",
            "id",
            "blocks > 1 AS divided",
            f"explode({block_ids_sql}) AS block",
        )
        .selectExpr(
            "xxhash64(bucket, block) AS tile", "0 AS side", "bucket", "id", "divided"
        )
    )
    block_edges = store(_label_tile_components(block_members, sets, rule))
    split_bucket_edges = block_edges.where("divided")
    if split_bucket_edges.isEmpty():
        return block_edges.select("id", "other")

    # Components in different blocks get the same label if they share a probe.
    components = split_bucket_edges.groupBy("bucket", "id", "size").agg(
        F.min("other").alias("other")
    )
    merged_labels = (
        split_bucket_edges.join(
            components.selectExpr("bucket", "id", "other AS group"), ["bucket", "id"]
        )
        .groupBy("bucket", "other")
        .agg(F.min("group").alias("group"))
    )
    components = components.join(store(merged_labels), ["bucket", "other"])
    marked_members = store(
        mark_largest_group(components.withColumn("load", rule.load()), "group", store)
    )
    tile_members = pair_blocks(marked_members, store, _BLOCK_SIZE_FACTOR)
    tile_members = tile_members.selectExpr(
        "tile", "side", "bucket", "id", "true AS divided"
    )
    return block_edges.union(_label_tile_components(tile_members, sets, rule)).select(
        "id", "other"
    )


def _label_tile_components(
    tile_members: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Set each member's ``other`` to the smallest id in its connected component within the tile."""

    def label_tile(tile: pa.StructArray) -> dict[str, np.ndarray]:
        tokens = Ragged.from_arrow(tile.field("tokens"))
        sides = tile.field("side").to_numpy()
        ids = tile.field("id").to_numpy()
        roots = signature_tree.label_components(tokens, sides, ids, rule.percent)
        passthrough = {name: tile.field(name) for name in ("bucket", "divided", "id")}
        return passthrough | {"size": tokens.sizes, "other": roots}

    with_tokens = join_tile_contents(tile_members, sets.select("id", "tokens"))
    return map_tiles(
        with_tokens,
        label_tile,
        "bucket long, divided boolean, id long, size long, other long",
    )
