"""Tests that source mixing meets exact word budgets regardless of partitioning."""

import re
from collections import Counter

import pytest

from gapfit.llm.mixing import round_robin_weights, mix_sources, named_weights, plan_mix
from gapfit.session import configured
from tests.helpers import assert_rows_equal, get_executed_plan, rows
from tests.llm.corpus import create_documents_df, generate_text, split_words


@pytest.fixture(scope="module")
def docs(spark):
    sources = (
        ["hot"] * 300 + ["B"] * 5 + ["a"] * 60 + [""] * 30 + ["é"] * 90 + [None] * 20
    )
    records = [
        (i, generate_text(i, i % 40), None, source) for i, source in enumerate(sources)
    ]
    records += [
        (600, None, None, "mute"),
        (601, " \n", None, "mute"),
        records[7],
        records[7],
    ]
    records += [
        (None, "no\tid\xa0here", None, "a"),
        (602, generate_text(0, 30_000), None, "one long"),
    ]
    return create_documents_df(spark, records)


def redistribute_targets(sizes, weights):
    targets, remaining = {}, dict(weights)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(remaining.values())
        capped_sources = [
            name for name in remaining if scale * remaining[name] > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: scale * weight for name, weight in remaining.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del remaining[name]


def test_each_source_meets_target_with_at_most_one_truncated_document(spark, docs):
    plan_df = plan_mix(docs, round_robin_weights(5, 2, 1))
    plan_rows, sizes = plan_df.collect(), Counter()
    for row in plan_rows:
        assert row.size == len(split_words(row.text)) and row.key == "own"
        sizes[row.source] += row.size
    sorted_sources = [*sorted(name for name in sizes if name is not None), None]
    targets = redistribute_targets(sizes, dict(zip(sorted_sources, [5, 2, 1] * 3)))
    assert len(plan_rows) == docs.count() and targets["B"] == 3 * sizes["B"]
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert all(
            0 <= count - target // sizes[source] <= 1 and count <= 3 for count in epochs
        )
        assert sum(count % 1 > 0 for count in epochs) <= 1
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(plan_df)
    )


def test_mix_plan_depends_on_seed_but_not_partitioning(spark, docs):
    def collect_allocations(df, **options):
        plan_df = plan_mix(df, round_robin_weights(1), **options)
        return Counter(rows(plan_df.select("doc_id", "taken")))

    baseline = collect_allocations(docs)
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            collect_allocations(docs.repartition(5))
            == baseline
            != collect_allocations(docs, seed=1)
        )


def test_mixed_word_counts_match_plan(spark, docs):
    mixed_df = mix_sources(docs, round_robin_weights(5, 2, 1))
    planned_counts = Counter()
    actual_counts = Counter()
    original_texts = dict(rows(docs.select("doc_id", "text")))
    for doc_id, word_count in rows(
        plan_mix(docs, round_robin_weights(5, 2, 1)).select("doc_id", "taken")
    ):
        planned_counts[doc_id] += word_count
    for row in mixed_df.collect():
        assert original_texts[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
        actual_counts[row.doc_id] += len(split_words(row.text))
    assert actual_counts == planned_counts and mixed_df.columns == docs.columns


def test_mix_applies_named_weights_and_fractional_share(spark):
    docs = create_documents_df(
        spark, [(1, "a  b\nc d", None, "wanted"), (2, "e f", None, "other")]
    )
    mixed_df = mix_sources(docs, named_weights({"wanted": 1}), share=0.5)
    assert_rows_equal(mixed_df.select("doc_id", "text"), [(1, "a  b\nc")])


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(create_documents_df(spark, []), round_robin_weights(1)).isEmpty()
