"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Matches are found with signature trees (see `signature_tree`). A single tree over the whole corpus
would saturate its upper-level bitmaps, so Spark first buckets the sets without losing any match:

1. Deduplicate identical shingle sets.
2. Prune sets with too many shingles that occur in no other set. Checking a fixed hash range is
   enough to rule out most unique documents.
3. Reduce the remaining sets to their rarest shingles, of which matching sets must share at least
   one (prefix filtering). Each shingle maps to the bucket of the first set that contains it, so a
   set is assigned to few buckets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.llm.arrays import Ragged, map_texts
from gapfit.llm.components import propagate_component_min
from gapfit.llm.documents import (
    join_annotations,
    row_key,
    dedup_priority,
    unique_column_name,
)
from gapfit.llm.set_links import (
    SimilarityConfig,
    find_all_edges,
    prefix_buckets,
    find_spanning_edges,
)
from gapfit.llm.words import TokenizedTexts, in_lowest_fraction, mix64
from gapfit.sources.workspace import Store, scratch, store

# The prefilter samples this multiple of the maximum fraction of unshared shingles in a matching set.
_PREFILTER_MARGIN = 1.4


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components, returning one row per input row.

    The output columns are ``doc_id``, ``n_shingles`` (distinct count), ``component_id`` (the
    smallest id in the component), ``kept`` (whether this is that document) and ``row_key``.

    A text shorter than a shingle counts as one shingle. A null text or one without words has none
    and never matches. Texts are never truncated. Rows with the same id but different texts are
    separate documents, duplicate rows get identical results, and null ids have the lowest priority.
    Other columns are ignored, and empty input returns no rows.
    """
    with scratch(docs.sparkSession) as materialize:
        rows, nodes, sets, members = _build_candidate_buckets(docs, config, materialize)
        nodes = materialize(
            propagate_component_min(
                nodes,
                find_spanning_edges(members, sets, config, materialize),
                materialize,
            )
        )
        groups = rows.join(nodes.select("id", "first"), "id").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "row_key = first.row_key AS kept",
            "row_key",
        )
        return store(groups, wide=False)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, preserving all columns."""
    key_col = unique_column_name(docs, "row_key")
    kept_keys = (
        near_duplicate_groups(docs, config)
        .where("kept")
        .select(F.col("row_key").alias(key_col))
    )
    rows = join_annotations(
        docs.withColumn(key_col, row_key()), kept_keys, key_col, "semi"
    )
    return rows.dropDuplicates([key_col]).drop(key_col)


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from documents to sets.

    Each set is identified by its smallest document id. The first DataFrame has ``left_id``,
    ``right_id`` (the larger id) and ``similarity``; the second has ``doc_id`` and
    ``representative_id`` for each input row. Edge cases are handled as in `near_duplicate_groups`,
    which is much cheaper when there are many near-duplicates.
    """
    with scratch(docs.sparkSession) as materialize:
        rows, nodes, sets, members = _build_candidate_buckets(docs, config, materialize)
        representatives = nodes.selectExpr("id", "first")
        pairs = (
            find_all_edges(members, sets, config, materialize)
            .join(representatives, "id")
            .join(representatives.toDF("other", "second"), "other")
            .selectExpr(
                "least(first, second).doc_id AS left_id",
                "greatest(first, second).doc_id AS right_id",
                "similarity",
            )
        )
        doc_mapping = rows.join(representatives, "id").selectExpr(
            "doc_id", "first.doc_id AS representative_id"
        )
        return store(pairs), store(doc_mapping)


def _build_candidate_buckets(
    docs: DataFrame, config: SimilarityConfig, materialize: Store
) -> tuple[DataFrame, ...]:
    """Return the row-to-set mapping, distinct sets, candidate set tokens and bucket assignments."""
    texts = docs.select(
        row_key().alias("row_key"), F.col("doc_id").cast("long"), "text"
    )
    rows = materialize(_summarize_sets(texts, config))
    representative = F.min(
        F.struct(dedup_priority().alias("seniority"), "row_key", "doc_id")
    )
    nodes = materialize(rows.groupBy("id", "size").agg(representative.alias("first")))

    def compute_shingles(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids, tokens = _build_shingle_sets(batch, config)
        return {"id": ids, "size": tokens.sizes, "tokens": tokens.to_arrow()}

    candidates = join_annotations(
        texts, materialize(_prefilter_sets(texts, nodes, config)), "row_key", "semi"
    )
    sets = materialize(
        map_texts(
            candidates, compute_shingles, "id long, size long, tokens array<long>"
        ),
        wide=True,
    )
    return rows, nodes, sets, materialize(prefix_buckets(sets, config, materialize))


def _build_shingle_sets(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> tuple[np.ndarray, Ragged]:
    """Return the set ids and shingle sets for a batch of texts."""
    tokens = TokenizedTexts(batch["text"]).shingles(config.shingle_words).distinct()
    return mix64(tokens.sums()), tokens


def _summarize_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's set ``id`` and ``size``. Empty sets use the row key to stay distinct."""

    def summarize_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids, tokens = _build_shingle_sets(batch, config)
        passthrough = {"row_key": batch["row_key"], "doc_id": batch["doc_id"]}
        return passthrough | {"id": ids, "size": tokens.sizes}

    rows = map_texts(
        texts, summarize_batch, "row_key long, doc_id long, id long, size long"
    )
    return rows.withColumn("id", F.expr("if(size > 0, id, row_key)"))


def _prefilter_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the representative row key of each set that could reach the similarity threshold.

    Any shingle not known to be unique to the set is assumed to be shared. Shingles are recomputed
    because that is cheaper than storing them on disk.
    """
    sample_fraction = min(1.0, _PREFILTER_MARGIN * max(1, 100 - config.percent) / 100)

    def sample_shingles(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        ids, tokens = _build_shingle_sets(batch, config)
        return {
            "id": ids,
            "tokens": tokens.where(
                in_lowest_fraction(tokens.values, sample_fraction)
            ).to_arrow(),
        }

    unshared_counts = (
        map_texts(texts.select("text"), sample_shingles, "id long, tokens array<long>")
        .selectExpr("id", "explode(tokens) AS token")
        .groupBy("token")
        .agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .where("id = last")
        .groupBy("id")
        .agg(F.count("*").alias("alone"))
    )
    may_reach_threshold = (
        f"size > 0 AND 100 * (size - coalesce(alone, 0)) >= {config.percent} * size"
    )
    return (
        nodes.join(unshared_counts, "id", "left")
        .where(may_reach_threshold)
        .select("first.row_key")
    )
