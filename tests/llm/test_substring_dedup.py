"""Tests for paragraph and substring deduplication against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest

from gapfit.llm.arrays import Ragged
from gapfit.llm.paragraph_minhash import band_keys, tune_bands
from gapfit.llm.set_links import SimilarityConfig
from gapfit.llm.substring_dedup import remove_duplicate_spans
from tests.helpers import assert_rows_equal, rows, without_broadcasts
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    lowercase_words,
    generate_text,
    split_words,
)

WINDOW_SIZE = 50


def words_to_remove(records):
    """Return each record's word positions that fall in duplicate paragraphs or windows."""
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in records]
    paragraphs, windows = [], defaultdict(list)
    for row_idx, (_, text) in enumerate(records):
        start, words = 0, lowercase_words(text)
        for line in (text or "").split("\n"):
            if (size := len(split_words(line))) >= WINDOW_SIZE:
                paragraphs.append(
                    (row_idx, range(start, start + size), corpus.shingles_of(line))
                )
            start += size
        for i in range(len(words) - WINDOW_SIZE + 1):
            windows[tuple(words[i : i + WINDOW_SIZE])].append(
                (row_idx, range(i, i + WINDOW_SIZE))
            )

    similar_pairs = corpus.find_similar_pairs(
        [shingles for _, _, shingles in paragraphs]
    )
    clusters = corpus.groups_of(len(paragraphs), similar_pairs)
    removed_positions = [set() for _ in records]
    for occurrences in [
        *windows.values(),
        *([paragraphs[i][:2] for i in cluster] for cluster in clusters),
    ]:
        min_rank = min(ranks[row_idx] for row_idx, _ in occurrences)
        for row_idx, positions in occurrences:
            if ranks[row_idx] > min_rank:
                removed_positions[row_idx].update(positions)
    return removed_positions


def test_lsh_bands_reach_target_recall_at_threshold():
    tokens = np.random.default_rng(0).integers(-(2**63), 2**63, (5000, 100))
    left, right = (
        band_keys(
            Ragged(token_slice.ravel(), np.arange(5001) * 90), *tune_bands(80, 0.99)
        )
        for token_slice in (tokens[:, :90], tokens[:, 10:])
    )
    assert (left == right).any(axis=1).mean() > 0.985
    assert not (left[1:] == right[:-1]).any()


def test_removed_spans_match_brute_force_reference(spark):
    long_text = generate_text("long", 40_000)
    texts = [
        f"{generate_text(n, 5 + n)} {generate_text(str(size), size)} end{n} {generate_text(-n, 40)}"
        for n, size in enumerate([48, 49, 50, 51, 120] * 3, start=1)
    ]
    texts += [
        f"i{n}\n{apply_random_edits(generate_text('hot', 200), n, 1)}\n{generate_text(n + 99, 60)}"
        for n in range(40)
    ]
    texts += [
        generate_text("far", 90),
        apply_random_edits(generate_text("far", 90), 0, 12),
        generate_text("far", 90).upper(),
    ]
    texts += [
        generate_text("wrap", 80),
        generate_text("wrap", 80).replace(" ", "\n"),
        "la " * 300,
        "la " * 70,
    ]
    texts += [
        f"{generate_text('self', 70)}\n" * 3,
        None,
        "",
        " ",
        long_text,
        f"before {long_text[9:]} after",
    ]
    records = [*enumerate(texts), (20, texts[20]), (0, texts[4]), (None, texts[2])]

    expected = []
    for (doc_id, text), removed in zip(records, words_to_remove(records)):
        remaining_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        expected.append(
            (
                doc_id,
                " ".join(remaining_words) if removed else text,
                len(removed),
                sorted(removed),
            )
        )
    with without_broadcasts(spark):
        deduped_rows = remove_duplicate_spans(
            create_documents_df(spark, records), rule=SimilarityConfig(block_sets=8)
        ).collect()
    actual = [
        (
            row.doc_id,
            " ".join(split_words(row.text)) if row.removed_words else row.text,
            row.removed_words,
            [i for start, end in row.removed_spans for i in range(start, end)],
        )
        for row in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        row.n_chars == len(row.text or "") and row.cuts == "own" for row in deduped_rows
    )


def test_removes_near_duplicates_without_exact_window_match_and_preserves_newlines(
    spark,
):
    words = generate_text(0, 97).split()
    original = " ".join(words)
    near_duplicate = " ".join([*words[:48], "changed", *words[49:]])
    records = [
        (1, original),
        (2, f"Head\n{near_duplicate}\nTail"),
        (3, near_duplicate),
        (4, ""),
        (5, f"a {original}\nb"),
    ]
    docs = create_documents_df(spark, records)
    deduped_df = remove_duplicate_spans(docs, report=False)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, original), (2, "Head\nTail"), (4, ""), (5, "b")],
    )


@pytest.mark.parametrize("records", [[], [(1, "short"), (2, "short"), (3, None)]])
def test_input_without_long_texts_is_unchanged(spark, records):
    docs = create_documents_df(spark, records)
    assert_rows_equal(remove_duplicate_spans(docs, report=False), rows(docs))
