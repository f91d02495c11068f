"""Language identification from averaged, hashed subword embeddings and a linear softmax."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.functions.randomness import DEFAULT_SEED
from gapfit.llm.arrays import as_strings, make_text_udf
from gapfit.llm.documents import unique_column_name
from gapfit.llm.training import random_excerpt, sample_by_label

UNDETERMINED = "und"
BUCKET_BITS = 17
DIMENSIONS = 16
LONGEST_SUBWORD = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARS = 1 << 14
_RESULT_FIELDS = {
    "lang_pred": pa.string(),
    "score": pa.float64(),
    "rejected": pa.bool_(),
}


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with learned embeddings, softmax weights and calibration parameters.

    Averaging discards text length, so logits are scaled by ``sharpness * n / (n + half_length)``
    for n subwords. A text is rejected if its score is below `min_score`, or if the fraction of its
    subwords `seen` in training is below `min_coverage`.
    """

    languages: Sequence[str]
    is_letter: np.ndarray
    embeddings: np.ndarray
    seen: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_score: float = 0.5
    min_coverage: float = 0.0

    def subwords(self, text: str) -> np.ndarray:
        """Return the hash bucket of each character n-gram. Non-letters mark word boundaries."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        letter_mask = self.is_letter.take(code_points)
        code_points = code_points * letter_mask + np.uint32(1)
        hashes = code_points * _HASH_MULTIPLIER
        within_word = letter_mask
        ngram_hashes = [hashes[within_word]]
        for size in range(2, LONGEST_SUBWORD + 1):
            hashes = (hashes[:-1] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
            if size == 2:
                within_word = letter_mask[:-1] | letter_mask[1:]
            else:
                within_word = within_word[:-1] & letter_mask[size - 2 : -1]
            ngram_hashes.append(hashes[within_word])
        return np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS)

    def read(self, text: str) -> tuple[np.ndarray, int, float]:
        """Compute the full text's raw logits, subword count and coverage in fixed-size chunks."""
        embedding_sum = np.zeros(DIMENSIONS)
        count = 0
        seen_count = 0
        for start in range(0, len(text), _CHUNK_CHARS):
            buckets = self.subwords(text[start : start + _CHUNK_CHARS]).astype(np.intp)
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
            seen_count += np.count_nonzero(self.seen.take(buckets))
        return (
            embedding_sum @ self.weights / max(count, 1),
            count,
            seen_count / max(count, 1),
        )

    def identify(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its calibrated probability and a rejection flag."""
        logits, count, coverage = self.read(text)
        if not count or not self.languages:
            return UNDETERMINED, 0.0, not count
        probabilities = _softmax(
            logits * self.sharpness * count / (count + self.half_length)
        )
        score = float(probabilities.max())
        rejected = score < self.min_score or coverage < self.min_coverage
        return self.languages[probabilities.argmax()], score, bool(rejected)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Append ``lang_pred``, ``score`` and ``rejected``, computed from each full text.

        Texts that are null or have no letters are labeled ``und`` with score 0 and rejected. Other
        rejected texts keep their top prediction, with ties broken by language name. If the model
        has no languages, all texts are ``und``, but those with letters are not rejected. Null ids,
        duplicate rows and empty input pass through; existing columns with these names are replaced.
        """
        result_col = unique_column_name(docs, "language")
        predictions = docs.withColumn(result_col, self._column())
        return predictions.withColumns(
            {field: F.col(result_col)[field] for field in _RESULT_FIELDS}
        ).drop(result_col)

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that `transform` would reject, leaving the rest unchanged."""
        return docs.where(~self._column()["rejected"])

    def _column(self):
        def identify_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(self.identify, as_strings(texts)), pa.struct(_RESULT_FIELDS)
            )

        return_type = "struct<lang_pred: string, score: double, rejected: boolean>"
        return make_text_udf(identify_batch, return_type)("text")


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 20_000,
    example_chars: int = 1000,
    steps_per_language: int = 4000,
    target_precision: float = 0.99,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train a ``lang`` classifier on at most `max_examples` excerpts of `example_chars` characters.

    One fifth are held out to calibrate scores and tune the rejection threshold so that accepted
    predictions reach `target_precision`. Rows with no language label or no letters are ignored,
    and examples are deduplicated.
    """
    labeled = docs.where("lang IS NOT NULL").select(
        F.col("lang").alias("label"),
        "doc_id",
        random_excerpt(example_chars).alias("text"),
    )
    sample = sample_by_label(labeled, max_examples, "doc_id", "text")
    texts: dict[str, list[str]] = {}
    for label, text in dict.fromkeys((row.label, row.text) for row in sample.collect()):
        if text and any(map(str.isalpha, text)):
            texts.setdefault(label, []).append(text)

    languages = sorted(texts)
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages,
        is_letter=np.strings.isalpha(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        ),
        embeddings=np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32),
        seen=np.zeros(1 << BUCKET_BITS, bool),
        weights=rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))),
    )
    train_texts = [
        [text for i, text in enumerate(texts[lang]) if i % 5 < 4] for lang in languages
    ]
    _train_sgd(model, train_texts, steps_per_language * len(languages), rng)
    return _calibrate_model(
        model, [texts[lang][4::5] for lang in languages], target_precision, rng
    )


def _sample_snippet(text: str, rng: np.random.Generator) -> str:
    """Sample a substring with a log-uniform length between 16 and 512 characters."""
    length = int(2 ** rng.uniform(4, 9))
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]


def _train_sgd(
    model: LanguageModel, texts: list[list[str]], steps: int, rng: np.random.Generator
) -> None:
    """Minimize cross-entropy with SGD, using one snippet per step and cycling through languages."""
    for step in range(steps):
        label = step % len(texts)
        learning_rate = 1 - step / steps
        snippet = _sample_snippet(texts[label][rng.integers(len(texts[label]))], rng)
        buckets, counts = np.unique(model.subwords(snippet), return_counts=True)
        frequencies = counts / counts.sum()
        mean_embedding = frequencies @ model.embeddings[buckets]
        error = _softmax(mean_embedding @ model.weights)
        error[label] -= 1
        # Each subword contributes little to the mean, so embeddings use a much higher learning rate.
        model.embeddings[buckets] -= (
            10 * learning_rate * np.outer(frequencies, model.weights @ error)
        )
        model.weights[:] -= 0.02 * learning_rate * np.outer(mean_embedding, error)
        model.seen[buckets] = True


def _calibrate_model(
    model: LanguageModel,
    texts: list[list[str]],
    target_precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Tune logit scaling to minimize log loss on held-out snippets, then set rejection thresholds."""
    outputs = [
        (label, *model.read(_sample_snippet(text, rng)))
        for label, language_texts in enumerate(texts)
        for text in language_texts * (1 + 500 // max(len(language_texts), 1))
    ]
    outputs = [output for output in outputs if output[2]]
    if not outputs:
        return model
    labels, logits, counts, coverage = map(np.array, zip(*outputs))

    def predict_proba(sharpness: float, half_length: float) -> np.ndarray:
        return _softmax(logits * (sharpness * counts / (counts + half_length))[:, None])

    def log_loss(params: tuple[float, float]) -> float:
        return -np.log(
            predict_proba(*params)[np.arange(len(labels)), labels] + 1e-6
        ).sum()

    param_grid = [
        (2 ** (step / 2), length)
        for step in range(-4, 7)
        for length in (0, 16, 64, 256)
    ]
    sharpness, half_length = min(param_grid, key=log_loss)
    scores = predict_proba(sharpness, half_length).max(axis=1)
    is_correct = logits.argmax(axis=1) == labels
    thresholds = np.arange(0.5, 0.96, 0.01)
    valid_thresholds = [
        t for t in thresholds if (is_correct - target_precision)[scores >= t].sum() > 0
    ]
    return replace(
        model,
        sharpness=sharpness,
        half_length=half_length,
        # If no threshold meets the target, the labels are noisy and a stricter one would not help.
        min_score=float(min(valid_thresholds, default=thresholds[0])),
        min_coverage=float(np.quantile(coverage, 0.01) / 2),
    )
