"""Find passages, at any word offset, that are duplicated verbatim from an earlier document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.llm.arrays import Ragged, map_texts, sizes_to_offsets, concat_ranges
from gapfit.llm.documents import join_annotations
from gapfit.llm.words import TokenizedTexts
from gapfit.sources.workspace import Store


def _hash_windows(words: TokenizedTexts, window_size: int) -> tuple[Ragged, np.ndarray]:
    """Return the start word index and a single MinHash for every sliding window of each text."""
    counts = np.maximum(np.diff(words.bounds) - window_size + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    covered_words = max(1, window_size // 3)
    ngram_starts = np.arange(len(words.hashes) - covered_words + 1)
    minhashes = words.run_hashes(ngram_starts, ngram_starts + covered_words)
    ngram_count = 1
    while covered_words < window_size:
        step = min(ngram_count, window_size - covered_words)
        minhashes = np.minimum(minhashes[:-step], minhashes[step:])
        ngram_count = ngram_count + step
        covered_words = covered_words + step
    return Ragged(starts, sizes_to_offsets(counts)), minhashes[starts]


def _find_shared_keys(postings: DataFrame) -> DataFrame:
    """Return each ``key`` in multiple documents, with its minimum ``seniority`` as ``first``."""
    return (
        postings.groupBy("key")
        .agg(F.min("seniority").alias("first"), F.max("seniority").alias("last"))
        .where("first != last")
        .drop("last")
    )


def find_duplicate_passages(
    texts: DataFrame, window_size: int, store: Store
) -> DataFrame:
    """Return spans (``row_key``, ``start``, ``end``) covering windows seen in earlier documents.

    `texts` has ``row_key``, ``seniority`` (the dedup priority) and ``text``. A window is
    `window_size` consecutive words. Identical windows share a MinHash, as do most adjacent ones,
    so a text emits only about one key per `window_size` / 3 words. Only windows with a colliding
    key are then compared in full. There are no false negatives.
    """

    def compute_signatures(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        windows, minhashes = _hash_windows(TokenizedTexts(batch["text"]), window_size)
        keys = Ragged(minhashes, windows.offsets).distinct().to_arrow()
        return {
            "row_key": batch["row_key"],
            "seniority": batch["seniority"],
            "keys": keys,
        }

    def hash_candidate_windows(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        words = TokenizedTexts(batch["text"])
        windows, minhashes = _hash_windows(words, window_size)
        keys = np.sort(batch["keys"].flatten().to_numpy())
        windows = windows.where(
            keys.take(keys.searchsorted(minhashes), mode="clip") == minhashes
        )
        hashes = words.run_hashes(windows.values, windows.values + window_size)
        starts = (windows.values - words.bounds[windows.owners]).astype(np.int32)
        return {
            "row_key": batch["row_key"],
            "seniority": batch["seniority"],
            "key": Ragged(hashes, windows.offsets).to_arrow(),
            "start": Ragged(starts, windows.offsets).to_arrow(),
        }

    base_schema = "row_key long, seniority long"
    signatures_df = store(
        map_texts(texts, compute_signatures, f"{base_schema}, keys array<long>"),
        wide=True,
    )
    postings_df = signatures_df.selectExpr(
        "row_key", "seniority", "explode(keys) AS key"
    )
    collisions_df = join_annotations(
        postings_df, store(_find_shared_keys(postings_df)), "key", "semi"
    )
    candidates_df = collisions_df.groupBy("row_key").agg(
        F.collect_set("key").alias("keys")
    )

    schema = f"{base_schema}, key array<long>, start array<int>"
    hashed_df = store(
        map_texts(
            join_annotations(texts, candidates_df, "row_key"),
            hash_candidate_windows,
            schema,
        ),
        wide=True,
    )
    windows_df = hashed_df.selectExpr(
        "row_key", "seniority", "inline(arrays_zip(key, start))"
    )
    # Windows that start in the same bucket of `window_size` words overlap, so merge them.
    return (
        join_annotations(windows_df, store(_find_shared_keys(windows_df)), "key")
        .where("seniority > first")
        .groupBy("row_key", F.expr(f"start div {window_size}"))
        .agg(
            F.expr("bigint(min(start)) AS start"),
            F.expr(f"max(start) + {window_size}L AS end"),
        )
        .select("row_key", "start", "end")
    )
