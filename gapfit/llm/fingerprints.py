"""Scaled (FracMinHash) sketches: a text's shingle hashes in a fixed fraction of the hash range.

All texts are sampled from the same part of the range. Sketch size therefore grows with text length,
the union of sketches is the sketch of the union, and containment of a short text in a very long one
can be detected.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfit.llm.arrays import make_text_udf
from gapfit.llm.documents import row_key
from gapfit.llm.words import SHINGLE_WORDS, TokenizedTexts, in_lowest_fraction

DEFAULT_SKETCH_FRACTION = 1 / 8


def build_sketch(
    text: Column | str,
    fraction: float = DEFAULT_SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Build a sketch of the full text: sorted sampled ``hashes`` and a ``digest`` of all hashes.

    A text shorter than a shingle counts as one shingle; a null text or one without words has none.
    The digest distinguishes texts too short to have a sampled hash. Identical texts have identical
    sketches. Only the text is read, so other columns, duplicate rows and empty input need no
    special handling.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = TokenizedTexts(texts).shingles(shingle_words).distinct()
        sampled_hashes = shingles.where(
            in_lowest_fraction(shingles.values, fraction)
        ).to_arrow()
        return pa.StructArray.from_arrays(
            [shingles.sums(), sampled_hashes], ["digest", "hashes"]
        )

    return make_text_udf(compute_sketches, "struct<digest: long, hashes: array<long>>")(
        text
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Serialize a sketch as its digest followed by its hashes, using 16 hex digits for each."""
    values = F.array_prepend(sketch["hashes"], sketch["digest"])
    return F.lower(
        F.array_join(F.transform(values, lambda n: F.lpad(F.hex(n), 16, "0")), "")
    )


def _count_shared_hashes(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left["hashes"], right["hashes"]))


def _with_digest_fallback(estimate: Column, left: Column, right: Column) -> Column:
    return F.coalesce(estimate, (left["digest"] == right["digest"]).cast("double"))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity. With no sampled hashes, return 1 for equal digests, else 0."""
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return _with_digest_fallback(
        F.try_divide(_count_shared_hashes(left, right), union_size), left, right
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query`'s shingles that occur in `reference`.

    If `query` has no sampled hashes, compare digests as in `estimate_jaccard`.
    """
    return _with_digest_fallback(
        F.try_divide(_count_shared_hashes(query, reference), F.size(query["hashes"])),
        query,
        reference,
    )


def merge_sketches(docs: DataFrame, sketch: Column) -> DataFrame:
    """Return the union of all sketches, with one ``hash`` per row because its size is unbounded."""
    return docs.select(F.explode(sketch["hashes"]).alias("hash")).distinct()


def estimate_corpus_containment(
    docs: DataFrame, sketch: Column, corpus: DataFrame
) -> DataFrame:
    """Estimate the fraction of each document that occurs anywhere in the corpus.

    `corpus` must come from `merge_sketches` with the same sketch settings. Returns ``doc_id``,
    ``n_hashes`` and ``containment``, which is null if the document has no sampled hashes.
    Duplicate rows produce a single row.
    """
    hashes = docs.select(
        row_key().alias("row_key"),
        "doc_id",
        F.explode_outer(sketch["hashes"]).alias("hash"),
    )
    return (
        hashes.distinct()
        .join(corpus.withColumn("found", F.lit(True)), "hash", "left")
        .groupBy("row_key", "doc_id")
        .agg(
            F.count("hash").alias("n_hashes"),
            F.try_divide(F.count("found"), F.count("hash")).alias("containment"),
        )
        .drop("row_key")
    )
