"""Out-of-sample validation, feature selection and comparison of linear models.

Models for all folds, months or numeric feature subsets are fitted from a single pass over the data.
"""

import datetime
import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame

from gapfit.functions.randomness import DEFAULT_SEED
from gapfit.functions.sql import array_literal, quote, with_expressions
from gapfit.operators.columns import resolve_column_names, fill_missing_positions
from gapfit.operators.group_models import model_table, predict_by_group
from gapfit.operators.metrics import regression_metrics, with_rmse
from gapfit.operators.regression import (
    LinearModel,
    fit_linear,
    summarize_regression,
    summarize_regression_parts,
)
from gapfit.operators.rows import drop_incomplete_rows
from gapfit.operators.sampling import assign_folds, mark_holdout
from gapfit.session import run_concurrently
from gapfit.sources.workspace import create_local_dataframe, store

# Relative tolerance within which squared errors are treated as tied.
_TIE_TOLERANCE = 1e-9


def holdout_regression(
    df: DataFrame,
    label: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    keys: Sequence[str] | None = None,
    test_fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
    predict_training: bool = False,
) -> DataFrame:
    """Fit on a training split and append ``is_test``, ``prediction`` and ``test_rmse``.

    Label and feature names are case-insensitive. Only test rows get a prediction unless
    `predict_training` is set.
    """
    (label,), numeric_cols, categorical_cols = (
        resolve_column_names(df, c) for c in ([label], numeric_cols, categorical_cols)
    )
    split_df = _with_test_flag(df, keys, test_fraction, seed)
    model = fit_linear(
        split_df.where("NOT is_test"), label, numeric_cols, categorical_cols
    )
    scored_df = with_expressions(
        split_df, {"prediction": _test_prediction_sql(split_df, model)}
    )
    scored_df = with_rmse(scored_df, label, {"test_rmse": "prediction"})
    return model.transform(scored_df) if predict_training else scored_df


def compare_feature_sets(
    df: DataFrame,
    label: str,
    feature_sets: Mapping[str, tuple[Sequence[str], Sequence[str]]],
    keys: Sequence[str] | None = None,
    test_fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a model per named (numeric, categorical) feature set, using the same holdout split.

    Appends ``is_test``, and for each set ``<name>_prediction`` and ``<name>_rmse``.
    """
    split_df = _with_test_flag(df, keys, test_fraction, seed)
    train = split_df.where("NOT is_test")
    fit_tasks = [
        partial(fit_linear, train, label, *features)
        for features in feature_sets.values()
    ]
    models = dict(zip(feature_sets, run_concurrently(df.sparkSession, *fit_tasks)))
    prediction_exprs = {
        f"{name}_prediction": _test_prediction_sql(split_df, models[name])
        for name in models
    }
    rmse_cols = {f"{name}_rmse": f"{name}_prediction" for name in models}
    return with_rmse(with_expressions(split_df, prediction_exprs), label, rmse_cols)


def cross_validate(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    keys: Sequence[str] | None = None,
    folds: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append ``fold_no``, the out-of-fold ``prediction`` and ``fold_rmse``."""
    folds_df = assign_folds(df, folds, keys, seed)
    summaries = summarize_regression_parts(
        folds_df, label, features, "fold_no", range(folds)
    )
    models = {
        fold: reduce(
            add,
            (
                summary
                for other_fold, summary in summaries.items()
                if other_fold != fold
            ),
        ).fit()
        for fold in summaries
    }
    rmse_array_sql = array_literal(
        [summaries[fold].rmse(model) for fold, model in models.items()], "double"
    )
    models_df = model_table(df.sparkSession, models, "fold_no")
    scored_df = predict_by_group(folds_df, models_df, features, "fold_no")
    return scored_df.selectExpr("*", f"{rmse_array_sql}[fold_no] AS fold_rmse")


def rolling_backtest(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    date_col: str,
    first_month: datetime.date,
    num_months: int,
) -> DataFrame:
    """Score each ``month`` using a model and fill values fitted on all earlier rows.

    Returns ``train_rows`` and the metrics of every month that has training and test rows. Rows
    without a label or a date are ignored.
    """
    start_sql = f"DATE '{first_month:%Y-%m}-01'"
    # Period 0 is everything before the first month.
    period_sql = f"greatest(INT(months_between(trunc({quote(date_col)}, 'MM'), {start_sql})) + 1, 0)"
    periods_df = drop_incomplete_rows(df, [label, date_col]).selectExpr(
        "*", f"{period_sql} AS _period"
    )
    summaries = summarize_regression_parts(
        periods_df, label, features, "_period", range(num_months)
    )
    cumulative_summaries = enumerate(accumulate(summaries.values()), start=1)
    models = {
        period: summary.fit()
        for period, summary in cumulative_summaries
        if summary.labelled.rows
    }

    test = periods_df.where(
        f"_period BETWEEN {min(models, default=num_months + 1)} AND {num_months}"
    )
    models_df = model_table(df.sparkSession, models, "_period")
    scored_df = predict_by_group(test, models_df, features, "_period")
    train_counts = [
        models[period].train_rows if period in models else 0
        for period in range(num_months + 1)
    ]
    return regression_metrics(scored_df, label, by=["_period"]).selectExpr(
        f"add_months({start_sql}, _period - 1) AS month",
        f"{array_literal(train_counts, 'bigint')}[_period] AS train_rows",
        "* EXCEPT (_period)",
    )


def compare_models(
    test: DataFrame, label: str, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return metrics for each named numeric ``model``, using a single scan of the test set."""
    features = list(
        dict.fromkeys(name for model in models.values() for name in model.weights)
    )
    models_df = model_table(
        test.sparkSession, dict(enumerate(models.values())), "_model"
    )
    exploded_df = test.selectExpr(
        "*", f"explode(sequence(0, {len(models) - 1})) AS _model"
    )
    scored_df = predict_by_group(exploded_df, models_df, features, "_model")
    metrics_df = regression_metrics(scored_df, label, by=["_model"]).withColumnRenamed(
        "_model", "position"
    )
    return fill_missing_positions(metrics_df, len(models), ["test_rows"]).selectExpr(
        f"{array_literal(models, 'string')}[position] AS model", "* EXCEPT (position)"
    )


def feature_ablation(
    train: DataFrame, test: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Return ``train_rmse`` and ``test_rmse`` per ``left_out`` feature, plus a 'none' baseline."""
    spark = train.sparkSession
    train_summary, test_summary = run_concurrently(
        spark,
        *(partial(summarize_regression, df, label, features) for df in (train, test)),
    )
    models = [("none", train_summary.fit())]
    for left_out in features:
        models.append(
            (
                left_out,
                train_summary.fit(use=[name for name in features if name != left_out]),
            )
        )
    rows = [
        (left_out, model.train_rmse, test_summary.rmse(model))
        for left_out, model in models
    ]
    return create_local_dataframe(
        spark, rows, "left_out string, train_rmse double, test_rmse double"
    )


def lasso_path(
    train: DataFrame,
    test: DataFrame,
    label: str,
    features: Sequence[str],
    penalties: Sequence[float],
) -> DataFrame:
    """Compute the lasso regularization path: one ``weight`` per L1 ``penalty`` and ``term``.

    Each row also has its model's ``objective``, ``train_rmse`` and ``test_rmse``. Each input is
    scanned once, regardless of the number of penalties.
    """
    spark = train.sparkSession
    train_summary, test_summary = run_concurrently(
        spark,
        *(partial(summarize_regression, df, label, features) for df in (train, test)),
    )
    rows = []
    for step_no, (model, objective) in enumerate(train_summary.lasso_path(penalties)):
        metrics = objective, model.train_rmse, test_summary.rmse(model)
        for term, weight in [("intercept", model.intercept), *model.weights.items()]:
            rows.append((step_no, term, penalties[step_no], weight, *metrics))
    schema = "step_no int, term string, penalty double, weight double, objective double"
    return create_local_dataframe(
        spark, rows, f"{schema}, train_rmse double, test_rmse double"
    )


def forward_selection(
    df: DataFrame, label: str, candidates: Sequence[str], steps: int
) -> DataFrame:
    """Greedily select the ``feature`` that minimizes the training ``rmse`` at each step.

    Ties are broken by the order of `candidates`.
    """
    summary = summarize_regression(df, label, candidates)
    selected: dict[str, float | None] = {}
    for _ in range(min(steps, len(candidates))):
        remaining = [name for name in candidates if name not in selected]
        if not summary.labelled.rows:
            selected[remaining[0]] = None
            continue
        rmse_by_feature = {
            name: summary.fit(use=[*selected, name]).train_rmse for name in remaining
        }
        tie_threshold = min(rmse_by_feature.values()) * math.sqrt(1 + _TIE_TOLERANCE)
        best_feature = next(
            name for name in remaining if rmse_by_feature[name] <= tie_threshold
        )
        selected[best_feature] = min(
            [rmse_by_feature[best_feature], *selected.values()]
        )
    rows = [
        (step_no, *selection)
        for step_no, selection in enumerate(selected.items(), start=1)
    ]
    return create_local_dataframe(
        df.sparkSession, rows, "step_no int, feature string, rmse double"
    )


def _with_test_flag(
    df: DataFrame, keys: Sequence[str] | None, fraction: float, seed: int
) -> DataFrame:
    """Append ``is_test``. Without keys, materialize the result to avoid a shuffle on every pass."""
    split_df = mark_holdout(df, keys, fraction, seed)
    return split_df if keys else store(split_df)


def _test_prediction_sql(split_df: DataFrame, model: LinearModel) -> str:
    return f"IF(is_test, {model.expression(split_df)}, NULL)"
