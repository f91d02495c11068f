"""Near-duplicate detection for embeddings using a pivot-permutation index.

Each vector's signature is its nearest pivots, ordered by distance, and the vector is indexed in the
inverted lists of the first few. Two vectors in a list form a candidate pair if they share enough
pivots, and match if their exact cosine similarity reaches the threshold. There are no false
positives, and false negatives are rare.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.functions.batches import group_row_indices
from gapfit.llm.components import propagate_component_min, local_connected_components
from gapfit.llm.documents import dedup_priority
from gapfit.llm.tiles import (
    quantize_load,
    join_tile_contents,
    map_tiles,
    pair_blocks,
    mark_largest_group,
)
from gapfit.sources.workspace import scratch, store

# Maximum number of elements in a matrix of pivot scores or candidate pairs.
_CHUNK_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    For n distinct vectors, 4 * sqrt(n) are sampled as pivots, capped at `max_pivots`. A signature
    holds `signature_pivots` pivots, of which a candidate pair must share `min_shared`. Each vector
    is indexed in `lists` inverted lists. A task compares two blocks of `block_vectors` vectors.
    """

    threshold: float = 0.95
    max_pivots: int = 16_384
    signature_pivots: int = 12
    min_shared: int = 3
    lists: int = 4
    block_vectors: int = 512


def near_duplicate_vectors(
    embeddings: DataFrame, config: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster ``vec_id``, ``embedding`` rows by cosine similarity, returning one row per input row.

    The output columns are ``vec_id``, ``n_links`` (number of other rows matched directly),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the row has
    that id). Vectors that are null, empty or zero, or contain a null or non-finite value, never
    match, nor do vectors of different dimensions. Duplicate rows match each other. Null ids have
    the lowest priority. Other columns are ignored, and empty input returns no rows.
    """
    is_valid = """
        exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"""
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"if({is_valid}, xxhash64(embedding), NULL) AS id",
    )
    with scratch(embeddings.sparkSession) as materialize:
        nodes = materialize(
            rows.where("id IS NOT NULL")
            .groupBy("id")
            .agg(
                F.first("embedding").alias("embedding"),
                F.count("*").alias("copies"),
                F.min(
                    F.struct(dedup_priority("vec_id").alias("seniority"), "vec_id")
                ).alias("first"),
            ),
            wide=True,
        )
        num_vectors = nodes.count()
        pivots = _choose_pivots(nodes, num_vectors, config)
        indexed = materialize(_assign_pivots(nodes, pivots, config), wide=True)
        members = _build_inverted_lists(indexed, num_vectors, len(pivots), config)
        assignments = pair_blocks(
            mark_largest_group(members, "core", materialize), materialize
        )
        tiles = join_tile_contents(
            assignments.select("tile", "side", "pivot", "second", "id"), indexed
        )
        tile_edges = materialize(
            map_tiles(
                tiles,
                lambda t: _link_tile_vectors(t, config),
                "id long, other long, n long",
            )
        )

        core_members = indexed.where("core IS NOT NULL").select("id", "core", "copies")
        cores = core_members.groupBy("core").agg(
            F.min("id").alias("other"), F.sum("copies").alias("n")
        )
        core_edges = core_members.join(materialize(cores), "core").selectExpr(
            "id", "other", "n - copies AS n"
        )
        edges = tile_edges.union(core_edges)
        results = materialize(
            propagate_component_min(nodes.drop("embedding"), edges, materialize)
            .join(edges.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
            .selectExpr(
                "id", "copies - 1 + coalesce(n, 0) AS n_links", "first.vec_id AS least"
            )
        )
        # Give invalid vectors their own join keys to avoid skew when there are many of them.
        keyed = rows.selectExpr(
            "vec_id", "coalesce(id, xxhash64('unusable', vec_id)) AS id"
        )
        return store(
            keyed.join(results, "id", "left").selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(least, vec_id) AS component_id",
                "vec_id <=> component_id AS kept",
            )
        )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, rescaling first so squaring cannot overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _choose_pivots(
    nodes: DataFrame, num_vectors: int, config: PivotIndex
) -> np.ndarray:
    """Cluster a sample and return the normalized centroids. Most clusters are singletons.

    If a dense cluster contained many pivots, its members would rank them randomly and share few.
    Each selected vector therefore suppresses later ones within twice the threshold angle.
    """
    sample_size = min(config.max_pivots, math.ceil(4 * math.sqrt(num_vectors)))
    sampled_nodes = nodes.where(
        f"pmod(id, {max(1, num_vectors // (2 * sample_size + 1))}) = 0"
    ).orderBy("id")
    sample = sampled_nodes.select("embedding").limit(sample_size).toArrow()["embedding"]
    padded = np.zeros((len(sample), max(map(len, sample), default=1)))
    for row, vector in zip(padded, sample):
        row[: len(vector)] = vector.values.to_numpy()
    vectors, centroids = _l2_normalize(padded), []
    suppressed = np.zeros(len(vectors), bool)
    chunk_size = max(1, _CHUNK_ELEMENTS // max(1, len(vectors)))
    for start in range(0, len(vectors), chunk_size):
        for i, cosines in enumerate(
            vectors[start : start + chunk_size] @ vectors.T, start
        ):
            if not suppressed[i]:
                suppressed |= cosines > 2 * config.threshold**2 - 1
                centroids.append(
                    vectors[cosines >= min(config.threshold, cosines[i])].sum(axis=0)
                )
    return _l2_normalize(np.reshape(centroids, (-1, padded.shape[1])))


def _assign_pivots(
    nodes: DataFrame, pivots: np.ndarray, config: PivotIndex
) -> DataFrame:
    """Add each vector's dimension (``length``), ``nearest`` pivots and ``core``, if any.

    A core is the set of vectors within half the threshold angle of a pivot. By the triangle
    inequality they all match, so large groups of near-duplicates are counted without pairwise
    comparison.
    """
    signature_size = min(config.signature_pivots, len(pivots))
    core_cosine = math.sqrt((1 + config.threshold) / 2) + 1e-9
    chunk_size = max(1, _CHUNK_ELEMENTS // max(1, len(pivots)))

    def add_signatures(rows: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _l2_normalize(_to_matrix(rows["embedding"]))
        dim = vectors.shape[1]
        distances = -vectors[:, : pivots.shape[1]] @ pivots[:, :dim].T
        nearest = np.argpartition(distances, signature_size - 1)[:, :signature_size]
        order = np.argsort(np.take_along_axis(distances, nearest, 1))
        nearest = np.take_along_axis(nearest, order, 1)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * signature_size
        new_columns = {
            "length": np.full(len(rows), dim),
            "nearest": pa.ListArray.from_arrays(
                offsets, nearest.ravel().astype(np.int32)
            ),
            "core": pa.array(
                dim << 32 | nearest[:, 0], mask=-distances.min(1) < core_cosine
            ),
        }
        return pa.record_batch(dict(zip(rows.column_names, rows.columns)) | new_columns)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same_dim_indices in group_row_indices(
                batch["embedding"].value_lengths().to_numpy()
            ):
                for start in range(0, len(same_dim_indices), chunk_size):
                    yield add_signatures(
                        batch.take(same_dim_indices[start : start + chunk_size])
                    )

    vectors = nodes.select("id", "copies", "embedding")
    new_columns_ddl = "length long, nearest array<int>, core long"
    return vectors.mapInArrow(
        process_batches, f"{vectors.schema.toDDL()}, {new_columns_ddl}"
    )


def _build_inverted_lists(
    indexed: DataFrame, num_vectors: int, num_pivots: int, config: PivotIndex
) -> DataFrame:
    """Add each vector to the inverted lists of its nearest pivots, with one ``bucket`` per list.

    Pairwise comparison is quadratic in list length. Since candidate pairs share further pivots,
    long lists are subpartitioned by a ``second`` one, which cuts the cost without changing the
    candidates.
    """
    blocks_per_list = (
        num_vectors * config.lists / max(1, num_pivots) / config.block_vectors
    )
    can_split = config.min_shared > 1 and num_pivots > config.signature_pivots**2 > 1
    should_split = can_split and blocks_per_list > config.signature_pivots
    second_pivots = "array_remove(nearest, pivot)" if should_split else "array(-1)"
    return (
        indexed.selectExpr("*", f"explode(slice(nearest, 1, {config.lists})) AS pivot")
        .selectExpr(
            "id", "core", "length", "pivot", f"explode({second_pivots}) AS second"
        )
        .withColumn("bucket", F.xxhash64("pivot", "second", "length"))
        .withColumn("load", quantize_load(F.lit(1 / config.block_vectors)))
    )


def _find_candidate_pairs(
    tile: pa.StructArray, config: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's pairs that share enough pivots, unless a core or earlier list covers them."""
    sides = tile.field("side").to_numpy()
    nearest = _to_matrix(tile.field("nearest"))
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)

    def count_shared_pivots(signatures: np.ndarray, upper_bound: float) -> np.ndarray:
        pivots, columns = np.unique(signatures, return_inverse=True)
        incidence = np.zeros((len(tile), len(pivots)), np.float32)
        np.put_along_axis(
            incidence, columns.reshape(signatures.shape), signatures < upper_bound, 1
        )
        return incidence[left] @ incidence[right].T

    is_candidate = count_shared_pivots(nearest, math.inf) >= min(
        config.min_shared, nearest.shape[1]
    )
    pivot, second_pivot = (tile.field(name)[0].as_py() for name in ("pivot", "second"))
    is_candidate &= count_shared_pivots(nearest[:, : config.lists], pivot) == 0
    if second_pivot >= 0:
        is_candidate &= count_shared_pivots(nearest, second_pivot) == (
            pivot < second_pivot
        )
    core = tile.field("core").fill_null(-1).to_numpy()
    is_candidate &= (core[left, None] != core[right]) | (core[right] < 0)
    rows, columns = np.nonzero(
        is_candidate if sides.any() else np.triu(is_candidate, 1)
    )
    return left[rows], right[columns]


def _link_tile_vectors(
    tile: pa.StructArray, config: PivotIndex
) -> dict[str, np.ndarray]:
    """Return each matched vector's local component id (``other``) and matching row count (``n``)."""
    left, right = _find_candidate_pairs(tile, config)
    vectors = _l2_normalize(_to_matrix(tile.field("embedding")))
    cosines = np.empty(len(left))
    chunk_size = max(1, _CHUNK_ELEMENTS // vectors.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines[chunk] = np.einsum(
            "ij,ij->i", vectors[left[chunk]], vectors[right[chunk]]
        )
    left = left[cosines >= config.threshold]
    right = right[cosines >= config.threshold]

    ids = tile.field("id").to_numpy()
    copies = tile.field("copies").to_numpy()
    counts = np.bincount(
        np.r_[left, right], copies[np.r_[right, left]], len(ids)
    ).astype(np.int64)
    component_ids = ids[local_connected_components(len(ids), left, right)]
    return {
        "id": ids[counts > 0],
        "other": component_ids[counts > 0],
        "n": counts[counts > 0],
    }
