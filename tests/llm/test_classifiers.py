"""Held-out accuracy and edge-case tests for the language, toxicity and quality classifiers."""

import random
import zlib
from pathlib import Path

import pytest

from gapfit.llm import queries
from gapfit.llm.language_id import fit_language_model
from gapfit.llm.quality import page_metadata, score_quality
from gapfit.llm.toxicity import fit_toxicity
from gapfit.llm.training import binary_labels, sample_by_label
from tests import brute_force as brute
from tests.helpers import assert_rows_equal, to_pandas, rows, table
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text

# Made-up words used as placeholders for insults.
INSULTS = ["blorgwit", "snarfhead", "grubnix", "vexmug"]


@pytest.fixture(scope="module")
def large_dir(small_dir):
    return str(Path(small_dir).with_name("sf0.1"))


def held_out_rows(df, data_dir, label_table, fold, n_folds):
    predictions = to_pandas(df)
    assert sorted(predictions.doc_id) == sorted(
        brute.read(data_dir, "documents").doc_id
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % doc_id) % n_folds == fold for doc_id in predictions.doc_id
    ]
    assert predictions.score.between(0, 1).all()
    return predictions[predictions.held_out].merge(
        brute.read(data_dir, label_table), on="doc_id"
    )


def generate_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for i in range(0, n_words, 30):
        words[i] = rng.choice(INSULTS) + rng.choice(["", "!", "s"])
    return " ".join(words)


def test_stratified_sample_is_bounded_and_keeps_rare_labels(spark):
    examples_df = spark.range(20_000).selectExpr("id", "int(id < 30) AS label")
    sample = to_pandas(sample_by_label(examples_df, 400, "id"))
    assert len(sample) <= 400 and sample.label.sum() == 30
    assert sample.weight.sum() == pytest.approx(20_000, rel=0.25)
    assert list(
        to_pandas(sample_by_label(examples_df.repartition(7), 400, "id")).id
    ) == list(sample.id)


def test_binary_labels_use_majority_vote(spark):
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (3, 0),
        (4, 7),
        (None, 1),
    ]
    labels_df = binary_labels(table(spark, "doc_id long, toxic int", votes), "toxic")
    assert_rows_equal(labels_df, [(1, 1), (3, 0)])


def test_language_accuracy_on_held_out_documents(spark, large_dir):
    predictions_df = queries.predicted_languages(spark, large_dir)
    result = held_out_rows(predictions_df, large_dir, "documents", 1, 3)
    assert (
        result.lang_pred == result.lang
    ).mean() > 0.99 and result.rejected.mean() < 0.01


def test_language_model_handles_edge_cases(spark):
    train_rows = [
        (i, generate_text(i, 60, lang), lang) for i in range(40) for lang in SYLLABLES
    ]
    ignored_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, generate_text(0, 50), None),
        train_rows[0],
    ]
    model = fit_language_model(
        create_documents_df(spark, train_rows + ignored_rows), steps_per_language=1000
    )
    mixed_language_text = (
        f"{generate_text(0, 3000, 'aa')} {generate_text(0, 90_000, 'cc')}"
    )
    texts = [
        None,
        "",
        "12 – 34 ½!",
        generate_text(-1, 9, "bb").upper(),
        mixed_language_text,
        "Другой язык",
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (None, texts[3]), (None, texts[3])]
    )
    result = rows(
        model.transform(docs_df).select("lang_pred", "rejected", "score", "language")
    )
    assert result[:3] == [("und", True, 0.0, "own")] * 3
    assert [row[:2] for row in result[3:5]] == [("bb", False), ("cc", False)]
    assert (
        result[5][0] in SYLLABLES
        and result[5][1]
        and result[6] == result[7] == result[3]
    )
    assert rows(model.drop_rejected(docs_df)) == [
        rows(docs_df)[i] for i in (3, 4, 6, 7)
    ]
    assert model.transform(create_documents_df(spark, [])).isEmpty()


def test_untrained_language_model_rejects_only_texts_without_letters(spark):
    docs_df = create_documents_df(spark, [(1, "word"), (2, "42")])
    result_df = (
        fit_language_model(docs_df)
        .transform(docs_df)
        .select("lang_pred", "score", "rejected")
    )
    assert rows(result_df) == [("und", 0.0, False), ("und", 0.0, True)]


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    result = held_out_rows(
        queries.toxicity_scores(spark, large_dir), large_dir, "labels", 0, 5
    )
    assert (result.predicted == (result.score >= 0.5)).all()
    assert result.predicted[result.toxic == 1].mean() > 0.92
    assert result.toxic[result.predicted == 1].mean() > 0.97
    assert result.score.mean() == pytest.approx(result.toxic.mean(), abs=0.03)


def test_toxicity_model_handles_edge_cases(spark):
    train_rows = [
        (i, generate_toxic_text(i, 100) if i < 40 else generate_text(i, 100))
        for i in range(200)
    ]
    votes = [(i, int(i < 40)) for i in range(202)] + [(0, 1), (None, 1), (50, None)]
    labels_df = table(spark, "doc_id long, toxic int", votes).selectExpr(
        "*", "'own' AS text"
    )
    model = fit_toxicity(
        create_documents_df(
            spark, [*train_rows, train_rows[0], (200, None), (201, "")]
        ),
        labels_df,
    )
    clean_texts = [None, "", "?!", "x" * 100_000, generate_text(-1, 50_000)]
    toxic_texts = [
        generate_toxic_text(-2, 40).upper(),
        f"{generate_text(-3, 2000)} {generate_toxic_text(-4, 50_000)}",
    ]
    docs_df = create_documents_df(
        spark, [(None, text) for text in clean_texts + toxic_texts * 2]
    )
    result = to_pandas(model.transform(docs_df))
    assert (
        list(result.predicted) == [0] * 5 + [1] * 4 and result.score.between(0, 1).all()
    )
    assert model.transform(create_documents_df(spark, [])).isEmpty()
    untrained_model = fit_toxicity(create_documents_df(spark, []), labels_df.limit(0))
    assert set(to_pandas(untrained_model.transform(docs_df)).score) == {0}


def test_detects_toxic_passage_anywhere_in_long_clean_text(spark):
    train_rows = [
        (i, generate_toxic_text(i, 100) if i < 40 else generate_text(i, 100))
        for i in range(200)
    ]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "int(id < 40) AS toxic")
    model = fit_toxicity(create_documents_df(spark, train_rows), labels_df)
    clean_words = generate_text(-1, 30_000).split()
    passage = generate_toxic_text(-2, 400)
    texts = [
        " ".join([*clean_words[:i], passage, *clean_words[i:]])
        for i in (0, 800, 15_000, 30_000)
    ]
    docs_df = create_documents_df(spark, enumerate([" ".join(clean_words), *texts]))
    assert list(to_pandas(model.transform(docs_df)).predicted) == [0, 1, 1, 1, 1]


def test_dictionary_training_retains_insult_repeated_across_many_examples(spark):
    train_df = spark.range(5000).selectExpr(
        "id AS doc_id",
        "id % 2 AS toxic",
        f"id || if(toxic = 1, ' {INSULTS[0]}', ' kari') AS text",
    )
    docs_df = create_documents_df(spark, [(1, f"so {INSULTS[0]}"), (2, "so kari")])
    assert list(
        to_pandas(fit_toxicity(train_df, train_df).transform(docs_df)).predicted
    ) == [1, 0]


def test_quality_accuracy_on_held_out_documents(spark, large_dir):
    result = held_out_rows(
        queries.quality_scores(spark, large_dir), large_dir, "labels", 0, 5
    )
    assert result.keep[result.quality == 1].mean() > 0.98
    assert result.keep[result.quality == 0].mean() < 0.05


def test_co_training_learns_unlabelled_spam_pattern_from_metadata(spark):
    """Labelled spam contains pipes and unlabelled spam contains digits; they share only a source."""
    good_rows = [(i, generate_text(i, 80), None, "press") for i in range(400)]
    pipe_spam = [
        (i, generate_text(i, 80).replace("a", "a|"), None, "farm")
        for i in range(400, 600)
    ]
    digit_spam = [
        (i, generate_text(i, 80).replace("a", "a7"), None, "farm")
        for i in range(600, 800)
    ]
    docs_df = create_documents_df(spark, good_rows + pipe_spam + digit_spam)
    votes = [(i, int(i < 400)) for i in range(200, 600)]
    labels_df = table(spark, "doc_id long, quality int", votes)
    metadata_df = docs_df.selectExpr("doc_id", "source AS fact")
    baseline, co_trained = (
        to_pandas(score_quality(docs_df, metadata_df, labels_df, exchanges=n))
        for n in (0, 1)
    )
    assert baseline.text_score[baseline.doc_id >= 600].mean() > 0.5
    assert co_trained.text_score[co_trained.doc_id >= 600].max() < 0.5
    assert co_trained.keep[co_trained.doc_id < 400].all()


def test_quality_scoring_handles_edge_cases(spark):
    base_rows = [
        (i, generate_text(i, 50) if i % 2 else "$$$ " * (i + 1), "aa", "s")
        for i in range(80)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (None, generate_text(0, 60_000)),
        base_rows[1],
        (3, "$$$ $$$"),
    ]
    docs_df = create_documents_df(spark, base_rows + edge_cases)
    pages = [
        (1, "no url", None),
        (1, None, "<p>"),
        (None, "http://a.example/", ""),
        (2, "", ""),
    ]
    metadata_df = page_metadata(
        docs_df, table(spark, "doc_id long, url string, html string", pages)
    )
    labels_df = table(
        spark, "doc_id long, quality int", [(i, i % 2) for i in range(4, 70)]
    )
    result = to_pandas(score_quality(docs_df, metadata_df, labels_df, exchanges=1))
    assert len(result) == 85 and result.score.between(0, 1).all()
    assert result.score[result.doc_id == 1].nunique() == 1
    assert sorted(result.keep[result.doc_id == 3]) == [False, True]
    assert result.text_score[result.doc_id >= 100].nunique() == 1
    assert set(
        to_pandas(score_quality(docs_df, metadata_df, labels_df.limit(0))).score
    ) == {0.5}
    assert score_quality(docs_df.limit(0), metadata_df, labels_df).isEmpty()
