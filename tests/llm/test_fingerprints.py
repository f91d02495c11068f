"""Tests for sketch merging and sketch-based Jaccard similarity and containment estimates."""

import pytest
from pyspark.sql import functions as F

from gapfit.llm import fingerprints
from gapfit.llm.fingerprints import estimate_containment, estimate_jaccard, build_sketch
from tests.helpers import assert_rows_equal, rows, table
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    shingles_of,
)


def compare_fingerprints(spark, pairs, **options):
    pairs_df = table(spark, "a string, b string", pairs)
    sketches_df = pairs_df.select(
        build_sketch("a", **options).alias("a"), build_sketch("b", **options).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    is_identical = fingerprints.sketch_to_hex(a) == fingerprints.sketch_to_hex(b)
    return rows(
        sketches_df.select(
            estimate_jaccard(a, b), estimate_containment(a, b), is_identical
        )
    )


@pytest.mark.parametrize("fraction, error", [(1, 1e-12), (1 / 8, 0.08)])
def test_estimates_are_accurate_for_equal_and_skewed_sizes(spark, fraction, error):
    long_text = generate_text("huge", 200_000)
    pairs = [
        (generate_text(0, 3000), apply_random_edits(generate_text(0, 3000), 1, n_edits))
        for n_edits in (0, 30, 300, 3000)
    ]
    pairs += [
        (long_text[7000:20_000], long_text),
        (f"{long_text[:10_000]} {generate_text(1, 1500)}", long_text),
    ]
    for pair, (jaccard, containment, _) in zip(
        pairs, compare_fingerprints(spark, pairs, fraction=fraction)
    ):
        a, b = map(shingles_of, pair)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=error)
        assert containment == pytest.approx(len(a & b) / len(a), abs=error)


def test_texts_too_short_to_sketch_fall_back_to_exact_match(spark):
    pairs = [
        (None, " "),
        ("One two", "one\ntwo"),
        ("one two", "two one"),
        (None, generate_text(0, 500)),
    ]
    expected = [(1, 1, True), (1, 1, True), (0, 0, False), (0, 0, False)]
    assert compare_fingerprints(spark, pairs, fraction=0.01) == expected


def test_text_is_contained_in_merged_sketches_of_its_parts(spark):
    parts_df = create_documents_df(
        spark, [(i, generate_text(i % 3, 2000)) for i in range(5)]
    )
    merged_df = fingerprints.merge_sketches(parts_df, build_sketch("text"))
    full_text = " ".join(generate_text(i, 2000) for i in range(3))
    query_df = create_documents_df(
        spark,
        [
            (1, full_text),
            (1, full_text),
            (None, generate_text(9, 900, "bb")),
            (3, None),
        ],
    )
    result_df = fingerprints.estimate_corpus_containment(
        query_df, build_sketch("text"), merged_df
    )
    assert_rows_equal(
        result_df.drop("n_hashes"), [(1, 1.0), (None, 0.0), (3, None)], absolute=0.01
    )
    assert merged_df.count() == pytest.approx(6000 / 8, rel=0.15)


def test_merging_empty_input_returns_no_rows(spark):
    assert fingerprints.merge_sketches(
        create_documents_df(spark, []), build_sketch("text")
    ).isEmpty()
