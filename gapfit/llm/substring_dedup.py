"""Deduplicate substrings by removing long passages that appear in an earlier document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.llm.arrays import text_slices
from gapfit.llm.documents import (
    join_annotations,
    row_key,
    dedup_priority,
    unique_column_name,
    replace_text,
)
from gapfit.llm.paragraph_minhash import find_duplicate_paragraphs
from gapfit.llm.set_links import SimilarityConfig
from gapfit.llm.verbatim_passages import find_duplicate_passages
from gapfit.llm.words import TokenizedTexts
from gapfit.sources.workspace import scratch, store

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REPORT_FIELDS = {
    "removed_words": pa.int64(),
    "removed_paragraphs": pa.int64(),
    "removed_spans": pa.list_(_SPAN_TYPE),
}
_RESULT_SCHEMA = """
    text string, removed_words long, removed_paragraphs long,
    removed_spans array<struct<start: long, end: long>>"""


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    rule: SimilarityConfig = SimilarityConfig(),
    recall: float = 0.99,
    report: bool = True,
) -> DataFrame:
    """Remove spans of at least `min_words` words that also appear in a document with a smaller id.

    Paragraphs are removed if they are near-duplicates under `rule`; `paragraph_minhash` finds a
    pair at the threshold with probability `recall`, and more similar pairs with higher probability.
    Paragraph matching misses a passage copied into the middle of a paragraph, so
    `verbatim_passages` adds exact duplicates at any position. Matching ignores ASCII case and
    whitespace type.

    With `report`, every row is returned with ``removed_words``, ``removed_paragraphs`` and
    ``removed_spans`` (word offsets in the original text, end exclusive). Without it, no columns are
    added and rows with all their words removed are dropped. Null and empty texts are unchanged.
    Duplicates within a document, or between rows with the same id, are kept; null ids sort last.
    Texts of any length are searched in full, other columns pass through unless a report column
    overwrites them, and empty input returns no rows.
    """
    texts = docs.select(
        row_key().alias("row_key"), dedup_priority().alias("seniority"), "text"
    )
    with scratch(docs.sparkSession) as store_temp:
        paragraphs = store(
            find_duplicate_paragraphs(texts, min_words, rule, recall, store_temp),
            wide=False,
        )
    with scratch(docs.sparkSession) as store_temp:
        passages = store(
            find_duplicate_passages(texts, min_words, store_temp), wide=False
        )

    join_key = unique_column_name(docs, "row_key")
    temp_col = unique_column_name(docs, "cuts")
    duplicate_spans = (
        paragraphs.withColumn("is_paragraph", F.lit(True))
        .union(passages.withColumn("is_paragraph", F.lit(False)))
        .groupBy(F.col("row_key").alias(join_key))
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "is_paragraph"))).alias(
                temp_col
            )
        )
    )
    # Only texts with spans to remove are sent to Python. The UDF is marked nondeterministic so
    # that Spark does not evaluate it a second time for a filter on its result.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_texts, _RESULT_SCHEMA
    ).asNondeterministic()
    deduplicated = remove_spans_udf(
        F.when(F.isnotnull(temp_col), F.col("text")), temp_col
    )
    result = join_annotations(
        docs.withColumn(join_key, row_key()), duplicate_spans, join_key, "left"
    ).withColumn(temp_col, deduplicated)
    result = replace_text(result, F.coalesce(F.col(temp_col)["text"], F.col("text")))
    if report:
        return result.withColumns(
            {field: F.col(temp_col)[field] for field in _REPORT_FIELDS}
        ).drop(join_key, temp_col)
    return result.where(~F.col(temp_col)["text"].eqNullSafe("")).drop(
        join_key, temp_col
    )


def _remove_spans_from_texts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    chunks = []
    for row_slice in text_slices(texts):
        words = TokenizedTexts(texts[row_slice])
        results = []
        raw_texts = texts[row_slice].cast(pa.binary()).to_pylist()
        for row, (text_bytes, row_spans) in enumerate(
            zip(raw_texts, cuts[row_slice].to_pylist())
        ):
            if text_bytes is None:
                results.append((None, 0, 0, []))
                continue
            word_slice = slice(*words.bounds[row : row + 2])
            offset = words.origins[row]
            spans = _merge_spans([(span["start"], span["end"]) for span in row_spans])
            text = _remove_word_spans(
                text_bytes,
                words.starts[word_slice] - offset,
                words.ends[word_slice] - offset,
                spans,
            )
            removed_words = sum(end - start for start, end in spans)
            removed_paragraphs = sum(span["is_paragraph"] for span in row_spans)
            results.append(
                (
                    text.decode(errors="replace"),
                    removed_words,
                    removed_paragraphs,
                    spans,
                )
            )
        chunks.append(
            pa.array(results, pa.struct({"text": pa.string()} | _REPORT_FIELDS))
        )
    return pa.concat_arrays(chunks)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted."""
    merged = spans[:1]
    for start, end in spans[1:]:
        if start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_word_spans(
    text_bytes: bytes,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
    spans: list[tuple[int, int]],
) -> bytes:
    """Remove word spans. Interior spans leave one separator, preferably one with a line break."""
    segments, cursor = [], 0
    for start, end in spans:
        gap_start = word_ends[start - 1] if start else 0
        gap_end = word_starts[end] if end < len(word_starts) else len(text_bytes)
        segments.append(text_bytes[cursor:gap_start])
        if start and end < len(word_starts):
            before = text_bytes[gap_start : word_starts[start]]
            after = text_bytes[word_ends[end - 1] : gap_end]
            segments.append(before if b"\n" in before else after)
        cursor = gap_end
    return b"".join([*segments, text_bytes[cursor:]])
