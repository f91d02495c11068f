"""Tests that each pipeline stage takes effect and that clean documents pass through unchanged."""

import os
import subprocess
import sys
from collections import Counter

import corpus_pipeline
from gapfit.llm import bpe, queries
from gapfit.sources.workspace import store
from tests.helpers import rows
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)


def test_stages_remove_injected_defects(spark):
    languages = list(SYLLABLES) * 30
    passage = generate_text("passage", 60)
    clean = [
        (i, generate_text(i, 150, lang), lang, f"s{i % 2}")
        for i, lang in enumerate(languages)
    ]
    overlapping = [
        (i, f"{generate_text(i, 90)} a{i} {passage} z{i}", "aa", "s0") for i in (90, 91)
    ]
    edge_cases = [(None, generate_text("long", 15_000), None, None)]
    duplicates = [
        clean[0],
        (100, *clean[1][1:]),
        (101, apply_random_edits(clean[2][1], 0, 1), *clean[2][2:]),
    ]
    no_language = [
        (110, None, "aa", "s0"),
        (111, "", None, None),
        (112, "1 2 3", "bb", "s1"),
    ]
    docs_df = create_documents_df(
        spark, clean + overlapping + edge_cases + duplicates + no_language
    )

    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    filtered, doc_deduped, passage_deduped, mixed = (
        Counter(rows(df.select("doc_id", "text"))) for df in stage_dfs[1:-1]
    )

    def count_records(records):
        return Counter(record[:2] for record in records)

    assert filtered == count_records(clean + overlapping + edge_cases + duplicates)
    assert doc_deduped == count_records(clean + overlapping + edge_cases)
    assert passage_deduped == count_records(
        [*clean, *edge_cases, overlapping[0], (91, f"{generate_text(91, 90)} a91 z91")]
    )
    word_counts = Counter()
    for source, text in rows(stage_dfs[4].select("source", "text")):
        word_counts[source] += len(split_words(text))
    total_words = sum(len(split_words(text)) for _, text in passage_deduped)
    assert all(
        abs(word_counts[s] - total_words * w / 8) <= 0.5
        for s, w in [("s0", 5), ("s1", 2), (None, 1)]
    )
    decoded = bpe.decode("ids", queries.multilingual_tokenizer()).cast("string")
    assert Counter(rows(stage_dfs[5].select("doc_id", decoded))) == mixed


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_script_runs_without_package_on_worker_pythonpath(spark, small_dir, tmp_path):
    command = [sys.executable, corpus_pipeline.__file__, small_dir, "tokens"]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr
    assert not spark.read.parquet(f"{tmp_path}/tokens").where("n_tokens > 0").isEmpty()
