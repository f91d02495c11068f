"""Tests for vectorized tokenization and shingling against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gapfit.llm.arrays import SLICE_BYTES, text_slices
from gapfit.llm.words import TokenizedTexts
from tests.llm.corpus import shingles_of, split_words

PIECES = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    "\x1c",
    "\xa0",
    "x" * 8,
    "y" * 70,
    *" \t\n\v\f\r",
]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(PIECES)).map("".join), min_size=1)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_hash_overlap_matches_shingle_overlap(texts, width):
    hashes = (
        TokenizedTexts(pa.array(["unseen", *texts], pa.string())[1:])
        .shingles(width)
        .distinct()
    )
    shingles = [shingles_of(text, width) for text in texts]
    for i, j in np.ndindex(len(texts), len(texts)):
        assert len(np.intersect1d(hashes[i], hashes[j])) == len(
            shingles[i] & shingles[j]
        )
    assert list(hashes.sizes) == list(map(len, shingles))


@given(TEXTS)
@settings(deadline=None)
def test_lines_split_at_newlines_and_text_boundaries(texts):
    starts, ends = TokenizedTexts(pa.array(texts, pa.string())).lines()
    lengths = [
        len(split_words(line)) for text in texts for line in (text or "").split("\n")
    ]
    assert list(ends - starts) == [length for length in lengths if length]


def test_slices_cover_every_text_once():
    texts = pa.array([None, "a", "b" * 3 * SLICE_BYTES, "", "c"])
    assert [(row_slice.start, row_slice.stop) for row_slice in text_slices(texts)] == [
        (0, 3),
        (3, 5),
    ]
    assert not list(text_slices(texts[:0]))
