"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from string import ascii_lowercase

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapfit.llm import queries, set_links, signature_tree
from gapfit.llm.arrays import Ragged, sizes_to_offsets
from gapfit.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from gapfit.llm.set_links import SimilarityConfig
from gapfit.llm.tiles import pair_blocks
from gapfit.llm.words import mix64
from gapfit.sources.workspace import store
from tests.helpers import assert_rows_equal, rows, table, without_broadcasts
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    shingles_of,
    find_similar_pairs,
)


def to_ragged(sets):
    return Ragged(
        np.concatenate([sorted(s) for s in sets]),
        sizes_to_offsets(list(map(len, sets))),
    )


@pytest.fixture(scope="module")
def records():
    """Return near-duplicate clusters around the threshold, a chain, a hot group and edge cases."""
    boilerplate = generate_text("shared", 30)
    long_text = generate_text("long", 60_000)
    texts = [
        apply_random_edits(generate_text(n % 8, 40 + 25 * (n % 8)), n, n % 5)
        for n in range(80)
    ]
    texts += [
        apply_random_edits(generate_text("hot", 120), n, n % 4) for n in range(90)
    ]
    texts += [
        " ".join(generate_text("chain", 300).split()[n : n + 100])
        for n in range(0, 200, 8)
    ]
    texts += [f"{boilerplate}\n{generate_text(-n, n)}" for n in range(1, 25)]
    texts += [
        "a b c d e f g h",
        "A b\tc d e f g h i",
        "a b c d e f g",
        "É",
        "é",
        "x y",
        " X\ny ",
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        long_text,
        apply_random_edits(long_text, 0, 900),
        apply_random_edits(long_text, 1, 2500),
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "same id"),
        (None, texts[0]),
        (None, "no id"),
    ]


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40),
    st.sampled_from([1, 50, 80, 100]),
    st.booleans(),
)
@settings(deadline=None)
def test_signature_tree_matches_brute_force(sets, threshold_pct, is_bipartite):
    sides = (
        (np.arange(len(sets)) % 3 > 0) * 2 - 1
        if is_bipartite
        else np.zeros(len(sets), int)
    )
    expected = [
        (a, b)
        for a, b in find_similar_pairs(sets, threshold_pct)
        if sides[a] + sides[b] == 0
    ]
    pairs, _ = signature_tree.all_links(to_ragged(sets), sides, threshold_pct)
    assert sorted(tuple(sorted(pair)) for pair in pairs.tolist()) == expected
    labels = signature_tree.label_components(
        to_ragged(sets), sides, np.arange(len(sets)), threshold_pct
    )
    assert list(labels) == list(map(min, corpus.groups_of(len(sets), expected)))


def test_candidate_search_tolerates_bit_collisions_and_prunes_dissimilar_sets():
    rng = np.random.default_rng(0)
    token_pools = [rng.choice(10**9, 100, replace=False).tolist() for _ in range(150)]
    sets = to_ragged(
        [set(subset) for tokens in token_pools for subset in (tokens[:90], tokens[10:])]
    )
    assert signature_tree.build_leaves(sets).hidden.any()
    candidates = np.concatenate(
        list(signature_tree.find_candidate_pairs(sets, np.zeros(300, int), 80))
    )
    assert sorted(np.sort(candidates).tolist()) == [
        [i, i + 1] for i in range(0, 300, 2)
    ]


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(), SimilarityConfig(percent=70, block_sets=8)]
)
def test_near_duplicate_groups_match_brute_force(spark, records, rule):
    sets = [shingles_of(text) for _, text in records]
    groups = corpus.groups_of(len(sets), find_similar_pairs(sets, rule.percent))
    expected = [
        (doc_id, len(shingles), corpus.min_id(records[i][0] for i in group))
        for (doc_id, _), shingles, group in zip(records, sets, groups)
    ]
    with without_broadcasts(spark):
        result_df = near_duplicate_groups(create_documents_df(spark, records), rule)
    assert_rows_equal(
        result_df.select("doc_id", "n_shingles", "component_id"), expected
    )


def test_similar_pairs_and_membership_match_brute_force(spark, records):
    records = records[:-4]
    sets = [frozenset(shingles_of(text)) for _, text in records]
    canonical_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    pairs_df, membership_df = similar_pairs(
        create_documents_df(spark, records), SimilarityConfig(block_sets=16)
    )
    edges = [
        (a, b)
        for a, b in find_similar_pairs(sets)
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert_rows_equal(
        pairs_df,
        [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in edges],
    )
    assert_rows_equal(membership_df, enumerate(canonical_ids))


def test_finds_edges_across_blocks_of_same_bucket(spark):
    clique = [{*range(20), 100 + n} for n in range(60)]
    chain = [set(range(2 * n, 2 * n + 20)) for n in range(30)]
    isolated_pairs = [
        set(range(1000 * (n // 2), 1000 * (n // 2) + 9 + n % 2)) for n in range(2, 62)
    ]
    token_sets = clique + chain + isolated_pairs
    ids = mix64(np.arange(len(token_sets))).tolist()
    records = [
        (set_id, len(tokens), sorted(tokens)) for set_id, tokens in zip(ids, token_sets)
    ]
    sets_df = table(spark, "id long, size long, tokens array<long>", records)
    members_df = sets_df.selectExpr(
        "0L AS bucket", "id", "size", "size AS reach", "0 AS centrality"
    )
    edges = rows(
        set_links.find_spanning_edges(
            members_df, sets_df, SimilarityConfig(block_sets=6), store
        )
    )
    components = corpus.groups_of(
        len(token_sets), [map(ids.index, edge) for edge in edges]
    )
    assert components == corpus.groups_of(
        len(token_sets), find_similar_pairs(token_sets)
    )


def test_matches_brute_force_with_varied_lengths_and_small_vocabulary(spark):
    rng = random.Random(0)
    config = SimilarityConfig(percent=65, shingle_words=1, block_sets=8)
    texts = [
        " ".join(rng.sample(ascii_lowercase, rng.randint(3, 14))) for _ in range(400)
    ]
    edges = find_similar_pairs([shingles_of(text, 1) for text in texts], config.percent)
    result_df = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), config
    )
    expected = list(enumerate(map(min, corpus.groups_of(len(texts), edges))))
    assert 20 < len(edges) < 300
    assert_rows_equal(result_df.select("doc_id", "component_id"), expected)


def test_skips_pairwise_comparison_when_duplicates_match_only_the_original(
    spark, monkeypatch
):
    original = generate_text(0, 150).split()
    unsettled_counts = []
    texts = [original] + [
        [
            f"x{n}" if i in (10 + n % 30, 50 + n % 31, 100 + n % 29) else word
            for i, word in words
        ]
        for n in range(600)
        for words in [enumerate(original)]
    ]

    def pair_blocks_spy(members_df, *args):
        unsettled_counts.append(members_df.where("NOT settled").count())
        return pair_blocks(members_df, *args)

    monkeypatch.setattr(set_links, "pair_blocks", pair_blocks_spy)
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    result_df = near_duplicate_groups(docs_df, SimilarityConfig(block_sets=16))
    assert set(rows(result_df.select("component_id"))) == {
        (0,)
    } and unsettled_counts == [0]


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(0, 200)
    docs_df = create_documents_df(
        spark, [(5, text), *[(2, apply_random_edits(text, 0, 1))] * 2, (7, None)]
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), [rows(docs_df)[1], rows(docs_df)[3]]
    )


def test_empty_input_returns_no_groups_or_pairs(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
    assert all(df.isEmpty() for df in similar_pairs(create_documents_df(spark, [])))


def test_near_duplicate_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").to_view("documents")
        expected = conn.sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert_rows_equal(queries.near_duplicate_documents(spark, small_dir), expected)
