"""Hash-based samples and splits that are stable under reordering, repartitioning and appends."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from gapfit.functions.randomness import DEFAULT_SEED, key_hash, uniform
from gapfit.functions.sql import literal, with_expressions
from gapfit.operators.rows import number_duplicates

_DRAW_COLUMN = "_draw"


def sample_fraction(
    df: DataFrame,
    fraction: float,
    keys: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each key with probability `fraction`, using a filter that needs no shuffle.

    Without `keys`, each row is sampled independently, including duplicates. This costs one shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    draws_df = _with_uniform_draw(df, keys, seed, "sample")
    return draws_df.where(f"{_DRAW_COLUMN} < {literal(fraction)}").drop(_DRAW_COLUMN)


def assign_splits(
    df: DataFrame,
    weights: Mapping[str, float],
    keys: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
    name: str = "split_name",
) -> DataFrame:
    """Append each row's split name, assigned with probability proportional to `weights`."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must be non-negative with a positive sum, not {dict(weights)}"
        )
    when_clauses = " ".join(
        f"WHEN {_DRAW_COLUMN} < {literal(upper_bound / total)} THEN {literal(split)}"
        for split, upper_bound in zip(weights, accumulate(weights.values()))
    )
    split_expr = (
        f"CASE {when_clauses} ELSE {literal(max(weights, key=weights.get))} END"
    )
    return with_expressions(
        _with_uniform_draw(df, keys, seed, "split"), {name: split_expr}
    ).drop(_DRAW_COLUMN)


def mark_holdout(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
    name: str = "is_test",
) -> DataFrame:
    """Append a holdout flag that is true for about `fraction` of the rows."""
    split_df = assign_splits(
        df, {"train": 1 - fraction, "test": fraction}, keys, seed, "_split"
    )
    return with_expressions(split_df, {name: "_split = 'test'"}).drop("_split")


def train_test_split(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    test_fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into disjoint training and test sets that together contain every row."""
    flagged_df = mark_holdout(df, keys, test_fraction, seed, "_is_test")
    return flagged_df.where("NOT _is_test").drop("_is_test"), flagged_df.where(
        "_is_test"
    ).drop("_is_test")


def assign_folds(
    df: DataFrame,
    num_folds: int,
    keys: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
    name: str = "fold_no",
) -> DataFrame:
    """Append a uniformly distributed fold number from 0 to ``num_folds - 1``."""
    if num_folds < 2:
        raise ValueError(f"at least two folds are needed, not {num_folds}")
    draws_df = _with_uniform_draw(df, keys, seed, "fold")
    return with_expressions(
        draws_df, {name: f"INT({_DRAW_COLUMN} * {num_folds})"}
    ).drop(_DRAW_COLUMN)


def _with_uniform_draw(
    df: DataFrame, keys: Sequence[str] | None, seed: int, salt: str
) -> DataFrame:
    if keys is None:
        numbered_df = number_duplicates(df, "_copy_no")
        return _with_uniform_draw(numbered_df, numbered_df.columns, seed, salt).drop(
            "_copy_no"
        )
    return df.selectExpr(
        "*", f"{uniform(key_hash(df, keys), seed, salt)} AS {_DRAW_COLUMN}"
    )
