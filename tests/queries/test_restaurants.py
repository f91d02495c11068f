"""Compare the revenue queries against NumPy least squares fitted on row-level data."""

import pytest

from gapfit.presets import RESTAURANT_CATEGORICAL_COLUMNS, SITE_SCORE_COLUMNS
from gapfit.queries import restaurants, tables
from tests import brute_force as brute
from tests.helpers import assert_binomial_count, assert_rows_equal, to_pandas


def join_with_input(df, data_dir):
    source = brute.read(data_dir, "restaurants")
    result = to_pandas(df)
    merged = source.merge(
        result, on=["restaurant_id", "revenue"], validate="one_to_one"
    )
    assert len(merged) == len(source) == len(result)
    return merged


def assert_holdout(pdf, categorical_cols, prediction_col, rmse_col):
    assert_binomial_count(pdf.is_test.sum(), len(pdf), 0.1)
    train = pdf[~pdf.is_test].dropna(subset=list(categorical_cols))
    design, indicators = brute.one_hot_encode(pdf, train, categorical_cols)
    model = brute.fit(
        design.loc[train.index], [*SITE_SCORE_COLUMNS, *indicators], "revenue"
    )
    expected = model.predict(design).where(pdf.is_test)
    for name in categorical_cols:
        expected = expected.where(pdf[name].isin(train[name]))
    assert list(pdf[prediction_col]) == pytest.approx(
        list(expected), rel=1e-8, nan_ok=True
    )
    assert list(pdf[rmse_col].unique()) == pytest.approx(
        [brute.rmse(pdf.revenue - expected)]
    )


def test_linear_regression_mixed(spark, data_dir):
    pdf = brute.read(data_dir, "restaurants").dropna(
        subset=list(RESTAURANT_CATEGORICAL_COLUMNS)
    )
    design, indicators = brute.one_hot_encode(pdf, pdf, RESTAURANT_CATEGORICAL_COLUMNS)
    model = brute.fit(design, [*SITE_SCORE_COLUMNS, *indicators], "revenue")
    assert_rows_equal(
        restaurants.linear_regression_mixed(spark, data_dir), model.terms(), rel=1e-7
    )


def test_holdout_regression(spark, data_dir):
    pdf = join_with_input(restaurants.holdout_regression(spark, data_dir), data_dir)
    assert_holdout(pdf, RESTAURANT_CATEGORICAL_COLUMNS, "prediction", "test_rmse")


def test_compare_feature_sets_uses_shared_train_test_split(spark, data_dir):
    pdf = join_with_input(restaurants.compare_feature_sets(spark, data_dir), data_dir)
    assert_holdout(pdf, (), "numeric_prediction", "numeric_rmse")
    assert_holdout(
        pdf, RESTAURANT_CATEGORICAL_COLUMNS, "mixed_prediction", "mixed_rmse"
    )
    split = join_with_input(tables.train_test_split(spark, data_dir), data_dir)
    assert list(split.split_name) == [
        "test" if is_test else "train" for is_test in pdf.is_test
    ]


def test_cross_validated_regression(spark, data_dir):
    pdf = join_with_input(
        restaurants.cross_validated_regression(spark, data_dir), data_dir
    )
    assert set(pdf.fold_no) == set(range(10))
    for fold, holdout in pdf.groupby("fold_no"):
        assert_binomial_count(len(holdout), len(pdf), 0.1)
        expected = brute.fit(
            pdf[pdf.fold_no != fold], SITE_SCORE_COLUMNS, "revenue"
        ).predict(holdout)
        assert list(holdout.prediction) == pytest.approx(list(expected), rel=1e-8)
        rmse = brute.rmse(holdout.revenue - expected)
        assert list(holdout.fold_rmse.unique()) == pytest.approx([rmse], rel=1e-8)


def test_forward_feature_selection(spark, data_dir):
    pdf = brute.read(data_dir, "restaurants")
    selected = []
    expected = []
    for step in range(1, 11):
        candidates = [name for name in SITE_SCORE_COLUMNS if name not in selected]
        models = {
            name: brute.fit(pdf, [*selected, name], "revenue") for name in candidates
        }
        rmses = {
            name: brute.rmse(pdf.revenue - model.predict(pdf))
            for name, model in models.items()
        }
        min_rmse = min(rmses.values())
        selected.append(
            next(
                name for name in candidates if (rmses[name] / min_rmse) ** 2 <= 1 + 1e-9
            )
        )
        expected.append((step, selected[-1], min_rmse))
    assert_rows_equal(
        restaurants.forward_feature_selection(spark, data_dir), expected, rel=1e-8
    )
