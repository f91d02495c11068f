"""Tests for linear regression, metrics and validation on small edge-case datasets."""

import datetime
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from gapfit.functions.moments import Moments
from gapfit.operators import group_models, metrics, validation
from gapfit.operators.indicators import solve_min_norm
from gapfit.operators.regression import LinearModel, fit_linear
from tests import brute_force as brute
from tests.helpers import NAN, assert_rows_equal, to_pandas, rows, table


@pytest.fixture(scope="module")
def line(spark):
    points_df = table(spark, "x int, y int", zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))
    redundant_exprs = [
        "x AS copy",
        "x * 10 AS tenfold",
        "0.1D AS same",
        "INT(NULL) AS empty",
    ]
    return points_df.selectExpr("*", *redundant_exprs)


@pytest.fixture(scope="module")
def noisy():
    rng = np.random.default_rng(1)
    data = pd.DataFrame(rng.normal(size=(600, 3)), columns=["a", "b", "c"])
    return data.assign(y=data @ [1, -2, 0.5] + rng.normal(size=600))


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(*[st.sampled_from([NAN, -3.0, 0.1, 2.0, 1e4])] * 3), min_size=1),
    st.tuples(*[st.sampled_from([0.0, 0.1, -7.0])] * 3),
    st.integers(1, 6),
)
def test_merged_moments_match_imputed_scatter_matrix(
    records, fill_values, num_partitions
):
    data = np.array(records)
    serialized = [
        Moments.of(part).to_bytes() for part in np.array_split(data, num_partitions)
    ]
    scatter = reduce(add, (Moments.from_bytes(part, 3) for part in serialized)).filled(
        fill_values
    )
    imputed = np.where(np.isnan(data), fill_values, data)
    centred = imputed - imputed.mean(axis=0)
    np.testing.assert_allclose(scatter.means, imputed.mean(axis=0), atol=1e-9)
    np.testing.assert_allclose(scatter.matrix, centred.T @ centred, atol=1e-5)
    assert list(np.diag(scatter.matrix) > 0) == list(np.ptp(imputed, axis=0) > 0)


@pytest.mark.parametrize(
    "weights",
    [
        {"x": 0.6},
        {"x": 0.6, "same": 0, "empty": 0},
        {"x": 0.3, "copy": 0.3},
        {"x": 0.3, "tenfold": 0.03},
    ],
    ids=["plain", "constant", "duplicate", "rescaled"],
)
def test_redundant_features_get_zero_or_shared_weights(line, weights):
    model = fit_linear(line, "y", list(weights))
    assert (model.intercept, model.weights) == (
        pytest.approx(2.2),
        pytest.approx(weights),
    )


def test_fit_and_metrics_match_pyspark_ml(spark, noisy):
    df = spark.createDataFrame(noisy)
    assembled_df = VectorAssembler(
        inputCols=["a", "b", "c"], outputCol="features"
    ).transform(df)
    expected = LinearRegression(labelCol="y").fit(assembled_df)
    model = fit_linear(df, "y", "abc")
    assert model.intercept == pytest.approx(expected.intercept)
    assert list(model.weights.values()) == pytest.approx(list(expected.coefficients))

    scored_df = model.transform(df.where("y > 0"))
    metric_names = dict(zip(metrics.ERROR_METRICS, ["rmse", "mae", "mse", "var", "r2"]))
    actual = metrics.regression_metrics(scored_df, "y").first()
    for metric, spark_metric in metric_names.items():
        evaluator = RegressionEvaluator(labelCol="y", metricName=spark_metric)
        assert actual[metric] == pytest.approx(evaluator.evaluate(scored_df))


def test_fit_is_numerically_stable_with_large_offset(spark, noisy):
    shifted = noisy.assign(a=noisy.a + 1e9, b=noisy.b * 1e-9)
    model = fit_linear(spark.createDataFrame(shifted), "y", ["a", "b", "c"])
    assert model.weights == pytest.approx(
        dict(brute.fit(shifted, "abc", "y").weights), rel=1e-6
    )


def test_unlabelled_rows_only_affect_imputation_means(spark, tmp_path):
    records = [(1, 1.0), (2, 2.0), (None, 4.0), (10, NAN), (None, None)]
    df = table(spark, "`room count` int, y double", records)
    model = fit_linear(df, "y", ["room count"])
    assert (model.train_rows, model.fill_values, model.train_rmse) == (
        3,
        {"room count": 4.0},
        0,
    )

    model.save(spark, f"{tmp_path}/model.json")
    loaded = LinearModel.load(spark, f"{tmp_path}/model.json")
    assert loaded == model
    assert_rows_equal(
        loaded.transform(df).select("prediction"), zip([1.0, 2.0, 4.0, 10.0, 4.0])
    )


def test_model_fitted_on_empty_input_predicts_null(line):
    model = fit_linear(line.where("x > 9"), "y", ["x"], ["copy"])
    assert (model.intercept, model.weights, model.train_rows) == (None, {"x": 0.0}, 0)
    assert rows(metrics.regression_metrics(model.transform(line), "y")) == [
        (5, *[None] * 6)
    ]


def test_fit_rejects_infinite_values_and_high_cardinality(spark):
    ids_df = spark.range(101)
    df = ids_df.selectExpr("id", "IF(id = 3, DOUBLE('Infinity'), id) AS area")
    with pytest.raises(ValueError, match="area: it holds infinite"):
        fit_linear(df, "id", ["area"])
    with pytest.raises(ValueError, match="too many for one model"):
        fit_linear(df, "id", [], ["area"], max_groups=100)


def test_unseen_and_null_categories_predict_null(spark):
    records = [("a", 1.0), ("a", 3.0), ("A", 7.0), (None, 9.0), ("unlabelled", None)]
    df = table(spark, "`City Group` string, y double", records)
    model = fit_linear(df, "y", [], ["City Group"])
    expected_terms = [("intercept", 7.0), ("City Group=a", -5.0)]
    assert_rows_equal(model.terms(spark).select("term", "weight"), expected_terms)
    predictions = [2.0, 2.0, 7.0, None, None]
    assert_rows_equal(
        model.transform(df), [(*row, p) for row, p in zip(records, predictions)]
    )


@pytest.mark.parametrize("count", [257, 2000])
def test_nested_categories_get_min_norm_weights(spark, noisy, count):
    data = pd.concat([noisy] * 6, ignore_index=True)
    towns = np.random.default_rng(0).permutation(np.arange(len(data)) % count)
    data = data.assign(
        town=[f"\u00e9 {town}" for town in towns], lone="x", y=data.y + towns % 7
    )
    data = data.assign(county=(towns // 10).astype(str), altitude=1e6 + towns // 10)
    data.loc[::9, "a"] = NAN
    numeric_cols = ["a", "b", "altitude"]
    categorical_cols = ["lone", "town", "county"]
    model = fit_linear(spark.createDataFrame(data), "y", numeric_cols, categorical_cols)

    design, indicators = brute.one_hot_encode(data, data, categorical_cols)
    expected = brute.fit(design, [*numeric_cols, *indicators], "y")
    assert_rows_equal(
        model.terms(spark).select("term", "weight"), expected.terms(), 1e-7, 1e-9
    )
    assert model.train_rmse == pytest.approx(
        brute.rmse(data.y - expected.predict(design))
    )


@given(st.integers(0, 10**6), st.integers(1, 40), st.integers(1, 60))
@settings(deadline=None, max_examples=300)
def test_conjugate_gradient_returns_min_norm_solution(seed, rank, num_features):
    rng = np.random.default_rng(seed)
    design = rng.normal(size=(200, rank))[:, rng.integers(rank, size=num_features)]
    labels = rng.normal(size=200)
    gram_matrix = design.T @ design
    expected = np.linalg.lstsq(design, labels, rcond=1e-9)[0]
    solution = solve_min_norm(lambda x: gram_matrix @ x / 200, design.T @ labels / 200)
    assert solution == pytest.approx(expected, abs=1e-12)


def test_rare_category_weights_are_unaffected_by_rounding_in_large_sums(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id IN (0, 6), 'rare ' || id, STRING(id % 3)) AS kind",
        "id % 2 AS side",
        "IF(id = 0, 10, 0) + 3000001 * (id % 3) + 700001 * side AS y",
    )
    model = fit_linear(df, "y", [], ["kind", "side"])
    assert model.level_weights["kind"]["rare 0"] == pytest.approx(10, abs=1e-3)


def test_fit_by_group_handles_skewed_small_and_null_groups(spark, noisy):
    data = noisy.assign(
        town=["hot"] * 400 + ["flat"] * 100 + ["small"] * 29 + [None] * 71
    )
    data.loc[data.town == "flat", "y"] = 0.1
    data.loc[::7, "a"] = NAN
    df = spark.createDataFrame(data.sample(frac=1, random_state=0))
    models_df = group_models.fit_by_group(df, "y", ["a", "b", "c"], "town")

    hot_rows = data[data.town == "hot"]
    errors = hot_rows.y - brute.fit(
        hot_rows, "abc", "y", brute.means(data, "abc")
    ).predict(hot_rows)
    assert_rows_equal(
        models_df.select("town", "train_rows", "rmse", "r2"),
        [
            ("hot", 400, brute.rmse(errors), 1 - errors.var() / hot_rows.y.var()),
            ("flat", 100, 0.0, None),
            ("small", 29, None, None),
        ],
    )
    scored = to_pandas(
        group_models.predict_by_group(df, models_df, ["a", "b", "c"], "town")
    )
    assert (len(scored), scored.prediction.count()) == (600, 500)
    assert ((scored.y - scored.prediction) ** 2).sum() == pytest.approx(
        (errors**2).sum()
    )


def test_metrics_and_residuals_match_known_values(spark):
    records = [(2.5, 3.0), (0.0, -0.5), (2.0, 2.0), (8.0, 7.0), (1.0, NAN), (1.0, None)]
    df = table(spark, "prediction double, y double", records)
    expected = (4, -0.25, 0.612372, 0.5, 0.375, 8.859375, 0.948608)
    assert_rows_equal(metrics.regression_metrics(df, "y"), [expected], rel=1e-6)
    summary_df = metrics.residual_summary(df, "y").where("column_name = 'residual'")
    assert_rows_equal(
        summary_df, [("residual", 4, -0.25, 0.645497, -1.0, 0.5)], rel=1e-6
    )
    top_residuals_df = metrics.largest_residuals(
        metrics.with_residual(df, "y"), 3, ["y"]
    )
    assert rows(top_residuals_df.select("rank_no", "y")) == [
        (1, 7.0),
        (2, -0.5),
        (3, 3.0),
    ]


def test_group_means_fall_back_to_global_mean(spark):
    train_df = table(
        spark, "town int, y double", [(1, 1.0), (1, 2.0), (None, 9.0), (2, NAN)]
    )
    test_df = table(spark, "town int", [(1,), (2,), (3,), (None,)])
    expected = [(1, 1.5), (2, 4.0), (3, 4.0), (None, 4.0)]
    assert_rows_equal(
        metrics.predict_group_means(train_df, test_df, "y", "town"), expected
    )


def test_forward_selection_breaks_ties_by_input_order(line):
    df = line.selectExpr("*", "x * 0.3D + 1 AS exact")
    result = validation.forward_selection(
        df, "exact", ["same", "tenfold", "x", "y"], steps=9
    )
    assert_rows_equal(
        result, [(1, "tenfold", 0.0), (2, "same", 0.0), (3, "x", 0.0), (4, "y", 0.0)]
    )


def test_rolling_backtest_skips_months_without_train_or_test_rows(spark):
    days = [
        datetime.date(2017, 2, 28),
        datetime.date(2017, 4, 1),
        datetime.date(2018, 1, 1),
        None,
    ]
    df = table(
        spark,
        "day date, x int, y double",
        zip(days, [1, 2, 3, 4], [1.0, 3.0, 9.0, 9.0]),
    )
    start_date = datetime.date(2017, 1, 1)
    result = validation.rolling_backtest(df, "y", ["x"], "day", start_date, 12)
    assert rows(result.select("month", "train_rows", "test_rows", "rmse")) == [
        (days[1], 1, 1, 2.0)
    ]
    assert validation.rolling_backtest(
        df.limit(0), "y", ["x"], "day", start_date, 12
    ).isEmpty()


def test_cross_validate_predicts_null_for_single_row(line):
    scored_df = validation.cross_validate(line.where("x = 1"), "y", ["x"], ["x"])
    assert rows(scored_df.select("prediction", "fold_rmse")) == [(None, None)]
