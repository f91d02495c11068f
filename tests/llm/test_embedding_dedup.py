"""Tests for pivot index deduplication against brute-force pairwise cosine similarity."""

import numpy as np

from gapfit.llm.embedding_dedup import PivotIndex, near_duplicate_vectors
from tests.helpers import NAN, assert_rows_equal, to_pandas, table, without_broadcasts
from tests.llm.corpus import groups_of

SCHEMA = "vec_id long, embedding array<float>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)


def adjacency_matrix(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def run(spark, vectors, index=PivotIndex()):
    embeddings_df = table(spark, SCHEMA, enumerate(vectors.tolist()))
    return to_pandas(near_duplicate_vectors(embeddings_df, index)).sort_values("vec_id")


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(4000, 64)))
    orthogonal = rng.normal(size=(4000, 64))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(4000) % 2, 0.9501, 0.9499)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    result = run(spark, vectors.astype(np.float32))
    assert (
        result.n_links[result.vec_id % 2 == 0].sum() == 0 and result.n_links.max() == 1
    )
    assert result.n_links.sum() / 4000 >= 0.97


def test_matches_brute_force_with_large_dense_cluster(spark):
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(30, 32)))
    noise_scale = rng.uniform(0.002, 0.045, (400, 1))
    dense_cluster = centroids[0] + noise_scale * rng.normal(size=(400, 32))
    small_clusters = np.repeat(centroids[1:], 5, axis=0) + 0.02 * rng.normal(
        size=(145, 32)
    )
    vectors = np.vstack(
        [
            dense_cluster,
            small_clusters,
            small_clusters[:20],
            2 * small_clusters[:5],
            rng.normal(size=(600, 32)),
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    with without_broadcasts(spark):
        result = run(spark, vectors, PivotIndex(block_vectors=64))
    adjacency = adjacency_matrix(vectors)
    assert list(result.n_links) == list(adjacency.sum(axis=1))
    assert list(result.component_id) == list(
        map(min, groups_of(len(adjacency), np.argwhere(adjacency)))
    )
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_results_are_independent_of_block_size(spark):
    rng = np.random.default_rng(2)
    originals = np.repeat(l2_normalize(rng.normal(size=(600, 32))), 3, axis=0)
    vectors = (originals + 0.04 * rng.normal(size=originals.shape)).astype(np.float32)
    unsplit, split = (
        run(spark, vectors, PivotIndex(block_vectors=size)) for size in (512, 3)
    )
    assert (
        unsplit.to_numpy().tolist() == split.to_numpy().tolist()
        and unsplit.n_links.sum() > 1000
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [float("inf"), 1.0],
    ]
    records = [(1, [1e200, 1e200]), *[(2, [1e-200, 1e-200])] * 2, (None, [3.0, 3.1])]
    records += [
        (3, [1.0, 1.0, 0.0]),
        (4, [-1.0, -1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = table(spark, "vec_id int, embedding array<double>", records)
    expected = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in records[4:]]
    conflicting_df = embeddings_df.selectExpr(
        "*", "'own' AS id", "'own' AS core", "'own' AS n_links"
    )
    assert_rows_equal(near_duplicate_vectors(conflicting_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, SCHEMA, [])).isEmpty()
