"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import sys
import unicodedata

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gapfit.llm import bpe, queries
from gapfit.llm.perfect_hash import PerfectHash
from tests import brute_force as brute
from tests.helpers import assert_rows_equal, rows, table
from tests.llm.corpus import create_documents_df, generate_text


@pytest.fixture(scope="module")
def tokenizer():
    return queries.multilingual_tokenizer()


@pytest.fixture(scope="module")
def library_encode(tokenizer):
    ranks = dict(zip(tokenizer.vocabulary.keys, tokenizer.vocabulary.values))
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("own", **options).encode_ordinary


def encode_by_piece(tokenizer, text):
    pieces = regex.findall(tokenizer.pattern, text)
    return [
        token for piece in pieces for token in tokenizer.encode_piece(piece.encode())
    ]


@given(st.dictionaries(st.binary(max_size=3), st.integers(0)), st.binary(max_size=3))
def test_perfect_hash_is_minimal_and_matches_dict_lookup(entries, lookup_key):
    perfect_hash = PerfectHash(entries)
    assert len(perfect_hash.keys) == max(1, len(entries))
    assert all(
        perfect_hash.get(key) == entries.get(key) for key in [*entries, lookup_key]
    )


@given(text=st.text() | st.text(" \n\t\x1c\x85\xa0'sreaaé1٣!的"))
@settings(deadline=None, max_examples=500)
def test_encoding_matches_tiktoken(tokenizer, library_encode, text):
    assert encode_by_piece(tokenizer, text) == library_encode(text)


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(
    tokenizer, library_encode
):
    """A contraction is split into its own piece after a letter or digit, but not after a symbol.

    The two libraries may use different Unicode versions, so only test characters known to Python.
    """
    characters = map(chr, range(sys.maxunicode))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    mismatches = [
        c
        for c in assigned
        if encode_by_piece(tokenizer, f"{c}'s") != library_encode(f"{c}'s")
    ]
    assert not mismatches


def test_edge_case_rows_round_trip(spark, tokenizer, library_encode):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "\0 a\r\n\n  b ",
        "ab" * 50_000,
        generate_text(0, 100_000, "bb"),
    ]
    records = [*enumerate(texts), (2, texts[2]), (None, "it's 🙂")]
    encoded_df = bpe.encode(
        create_documents_df(spark, records), tokenizer, with_decoded=True
    )
    expected = [
        (
            doc_id,
            library_encode(text or ""),
            (text or "").encode(),
            (text or "").encode(),
        )
        for doc_id, text in records
    ]
    assert_rows_equal(
        encoded_df.withColumn("again", bpe.decode("ids", tokenizer)), expected
    )
    assert bpe.encode(create_documents_df(spark, []), tokenizer).isEmpty()


def test_invalid_utf8_is_encoded_as_replacement_character(spark, tokenizer):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert rows(bpe.encode(docs_df, tokenizer, True).select("decoded")) == [
        ("a�".encode(),)
    ]


def test_unknown_ids_decode_to_null(spark, tokenizer):
    token_ids_df = table(
        spark, "ids array<int>", [([],), (None,), ([0, -1],), ([10**6],), ([0, None],)]
    )
    assert (
        rows(token_ids_df.select(bpe.decode("ids", tokenizer)))
        == [(b"",)] + [(None,)] * 4
    )


def test_token_digests_query_matches_reference(spark, small_dir, library_encode):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc.doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(doc.text),
        )
        for doc in brute.read(small_dir, "documents").itertuples()
        for ids in [library_encode(doc.text)]
    ]
    assert_rows_equal(queries.token_digests(spark, small_dir), expected)
