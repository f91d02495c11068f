"""Shared classifier utilities: holdout splits, stratified sampling and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gapfit.functions.randomness import DEFAULT_SEED, uniform

# Maximum number of classes to learn. Beyond this limit, the rarest are dropped.
MAX_CLASSES = 1000


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def random_excerpt(max_chars: int) -> Column:
    """Return the text, or a substring at a hash-based offset if it exceeds `max_chars`."""
    max_offset = F.greatest(F.length("text") - max_chars, F.lit(0))
    return F.substring("text", 1 + F.pmod(F.hash("text"), max_offset + 1), max_chars)


def sample_by_label(examples: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most `max_rows` examples by key hash, with an equal quota for each ``label``.

    Adds ``draw``, a random sort key, and ``weight``, the row's inverse sampling probability.
    """
    counts = (
        examples.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(MAX_CLASSES)
    )
    weights = F.map_from_arrays(
        F.lit([label for label, _ in counts]).cast(
            f"array<{dict(examples.dtypes)['label']}>"
        ),
        F.lit([max(1.0, n * len(counts) / max_rows) for _, n in counts]).cast(
            "array<double>"
        ),
    )
    draw = F.expr(uniform(f"xxhash64({', '.join(keys)})", DEFAULT_SEED, "training"))
    return (
        examples.withColumn("weight", F.try_element_at(weights, "label"))
        .withColumn("draw", draw * F.col("weight"))
        .where("draw < 1")
        .orderBy("draw")
        .limit(max_rows)
    )


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id`` by majority vote, dropping ties."""
    value = F.col(column).cast("int")
    return (
        labels.where(F.isnotnull("doc_id") & value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(value).alias("share"))
        .where("share != 0.5")
        .selectExpr("doc_id", "int(share > 0.5) AS label")
    )


def collect_labelled(df: DataFrame, labels: DataFrame, max_rows: int) -> list[Row]:
    """Collect at most `max_rows` rows joined to their `binary_labels`, without shuffling `df`."""
    sampled_labels = F.broadcast(sample_by_label(labels, max_rows, "doc_id"))
    return df.join(sampled_labels, "doc_id").orderBy("draw", *df.columns).take(max_rows)


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with a small ridge penalty. Predicts 0.5 if fitted on no examples."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray,
        ridge: float = 0.1,
    ) -> "Logistic":
        """Fit by Newton's method. `sample_weight` is normalized, so only its ratios matter."""
        design = np.column_stack([features, np.ones(len(features))])
        sample_weight = (
            sample_weight / sample_weight.mean()
            if len(sample_weight)
            else sample_weight
        )
        weights = np.zeros(design.shape[1])
        for _ in range(30):
            probs = sigmoid(design @ weights)
            gradient = design.T @ (sample_weight * (probs - labels)) + ridge * weights
            scaled = design * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
            )
            weights -= step
            if step @ gradient < 1e-3:
                break
        return cls(weights[:-1], float(weights[-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row of features."""
        return (features * self.weights).sum(axis=1) + self.intercept

    def chance(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of features."""
        return sigmoid(self.log_odds(features))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
