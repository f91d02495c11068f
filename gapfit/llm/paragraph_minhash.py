"""Find near-duplicate paragraphs across documents using MinHash LSH banding."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.llm.arrays import Ragged, map_texts
from gapfit.llm.components import propagate_component_min
from gapfit.llm.documents import join_annotations
from gapfit.llm.set_links import SimilarityConfig, prefix_buckets, find_spanning_edges
from gapfit.llm.words import TokenizedTexts, mix64
from gapfit.sources.workspace import Store

MAX_HASHES = 40


def tune_bands(threshold_percent: int, recall: float) -> tuple[int, int]:
    """Choose bands and rows per band so a pair at the threshold collides with probability `recall`.

    More rows per band means fewer false positives, so use as many as `MAX_HASHES` allows.
    """
    if not 0 < recall < 1:
        raise ValueError(f"recall must lie between 0 and 1, not {recall}")
    for rows_per_band in range(MAX_HASHES, 0, -1):
        miss_probability = max(1 - (threshold_percent / 100) ** rows_per_band, 1e-12)
        num_bands = math.ceil(math.log(1 - recall) / math.log(miss_probability))
        if num_bands * rows_per_band <= MAX_HASHES:
            break
    return num_bands, rows_per_band


def band_keys(shingles: Ragged, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Hash each band's MinHash values into one key, for each non-empty row of shingles."""
    multipliers = (
        mix64(np.arange(1, num_bands * rows_per_band + 1)).astype(np.uint32) | 1
    )
    tokens = shingles.values.astype(np.uint32)
    keys = np.repeat(np.arange(num_bands)[:, None] << 32, len(shingles), axis=1)
    for i, multiplier in enumerate(multipliers):
        minhashes = np.minimum.reduceat(tokens * multiplier, shingles.offsets[:-1])
        keys[i // rows_per_band] = mix64(keys[i // rows_per_band] ^ minhashes)
    return keys.T


def find_duplicate_paragraphs(
    texts: DataFrame,
    min_words: int,
    config: SimilarityConfig,
    recall: float,
    materialize: Store,
) -> DataFrame:
    """Return ``row_key``, ``start`` and ``end`` for paragraphs duplicated from earlier documents.

    `texts` has ``row_key``, ``seniority`` and ``text``. A paragraph is a line of at least
    `min_words` words. Exact duplicates are collapsed first, and band collisions are verified by
    exact Jaccard similarity. Each connected component is kept only in its highest-priority document
    (lowest ``seniority``).
    """
    num_bands, rows_per_band = tune_bands(config.percent, recall)

    def compute_signatures(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = TokenizedTexts(batch["text"])
        starts, ends = words.lines()
        starts, ends = (
            starts[ends - starts >= min_words],
            ends[ends - starts >= min_words],
        )
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        keys = band_keys(
            words.shingles(config.shingle_words, (starts, ends)),
            num_bands,
            rows_per_band,
        )
        return {
            "row_key": batch["row_key"].take(doc_indices),
            "seniority": batch["seniority"].take(doc_indices),
            "start": starts - words.bounds[doc_indices],
            "end": ends - words.bounds[doc_indices],
            "id": words.run_hashes(starts, ends),
            "keys": Ragged(
                keys.ravel(), np.arange(len(keys) + 1) * num_bands
            ).to_arrow(),
        }

    schema = (
        "row_key long, seniority long, start long, end long, id long, keys array<long>"
    )
    paragraphs = materialize(map_texts(texts, compute_signatures, schema), wide=True)
    first_occurrence = F.min(F.struct("seniority", "row_key", "start", "end"))
    nodes = materialize(paragraphs.groupBy("id").agg(first_occurrence.alias("first")))

    # Key each bucket by its smallest id so paragraphs sharing several bands are compared only once.
    postings = paragraphs.selectExpr("id", "explode(keys) AS key")
    collisions = postings.groupBy("key").agg(
        F.min("id").alias("bucket"), F.max("id").alias("last")
    )
    collisions = materialize(collisions.where("bucket != last").select("key", "bucket"))
    grouped_postings = join_annotations(postings, collisions, "key").groupBy(
        "bucket", "id"
    )
    members = materialize(grouped_postings.agg(F.count("*").alias("centrality")))

    sets = materialize(
        _build_shingle_sets(texts, nodes.join(members, "id", "semi"), config), wide=True
    )
    edges = find_spanning_edges(
        materialize(_split_oversized_buckets(members, sets, config, materialize)),
        sets,
        config,
        materialize,
    )
    representatives = materialize(propagate_component_min(nodes, edges, materialize))
    duplicates = paragraphs.join(representatives, "id").where(
        "seniority > first.seniority"
    )
    return duplicates.select("row_key", "start", "end")


def _split_oversized_buckets(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig, materialize: Store
) -> DataFrame:
    """Return the bucket members to verify, splitting buckets larger than a block by rare shingles.

    A passage shared by many otherwise dissimilar paragraphs makes them collide, and verifying them
    would take quadratic time. `prefix_buckets` separates them without losing any match.
    """
    bucket_sizes = materialize(members.groupBy("bucket").count())
    members = members.join(bucket_sizes, "bucket")
    oversized_buckets = members.where(f"count > {config.block_sets}")
    small_buckets = members.where(f"count <= {config.block_sets}").join(
        sets.select("id", "size"), "id"
    )
    small_buckets = small_buckets.selectExpr(
        "bucket", "id", "size", "size AS reach", "centrality"
    )
    if bucket_sizes.where(f"count > {config.block_sets}").isEmpty():
        return small_buckets
    rebucketed = prefix_buckets(
        materialize(sets.join(oversized_buckets, "id", "semi"), wide=True),
        config,
        materialize,
    )
    return small_buckets.unionByName(
        rebucketed.withColumn("bucket", F.xxhash64("bucket"))
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the shingle ``tokens`` of each distinct paragraph from its ``first`` occurrence."""

    def compute_shingles(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = TokenizedTexts(batch["text"])
        spans = batch["places"].flatten()
        doc_offsets = np.repeat(words.bounds[:-1], batch["places"].value_lengths())
        word_ranges = tuple(
            doc_offsets + spans.field(bound).to_numpy() for bound in ("start", "end")
        )
        tokens = words.shingles(config.shingle_words, word_ranges).distinct()
        return {
            "id": spans.field("id"),
            "size": tokens.sizes,
            "tokens": tokens.to_arrow(),
        }

    spans = F.collect_list(F.struct("id", "first.start", "first.end")).alias("places")
    spans_by_doc = nodes.groupBy(F.col("first.row_key").alias("row_key")).agg(spans)
    texts_with_spans = join_annotations(texts, spans_by_doc, "row_key").dropDuplicates(
        ["row_key"]
    )
    return map_texts(
        texts_with_spans, compute_shingles, "id long, size long, tokens array<long>"
    )
