"""Check tree query statistics against the data and accuracy against an exact greedy tree."""

from pathlib import Path

import pandas as pd
import pytest

from gapfit.plans import imputation
from gapfit.presets import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, BUILDING_QUALITY
from gapfit.queries import trees
from tests import brute_force as brute
from tests.helpers import assert_binomial_count, assert_sampled_from, to_pandas


def join_with_parcels(df, parcels):
    result = to_pandas(df)
    merged = result.merge(
        parcels, on="parcelid", suffixes=("_returned", ""), validate="m:1"
    )
    assert len(merged) == len(result)
    assert (
        merged[f"{BUILDING_QUALITY}_returned"]
        .astype(float)
        .equals(merged[BUILDING_QUALITY].astype(float))
    )
    return merged


def assert_tree_accuracy(train, predictions, fill_values, slack=0.05):
    labels = train[BUILDING_QUALITY]
    accuracy = (predictions == labels).mean()
    assert accuracy >= labels.value_counts(normalize=True).max()
    if len(train) >= 1000:
        categorical, numeric = brute.tree_features(train, BUILDING_QUALITY, fill_values)
        assert (
            accuracy >= brute.greedy_tree_accuracy(categorical, numeric, labels) - slack
        )


def test_decision_tree_classify(spark, data_dir):
    train = brute.read(data_dir, "properties_2016").dropna(subset=BUILDING_QUALITY)
    fill_values = brute.means(train, NUMERIC_COLUMNS)
    categorical, numeric = brute.tree_features(train, BUILDING_QUALITY, fill_values)
    nodes = {
        node.node_no: node
        for node in trees.decision_tree_classify(spark, data_dir).collect()
    }
    assert max(nodes) < 64

    rows_by_node = {1: train.index}
    predictions = train[BUILDING_QUALITY].copy()
    for node_no, node in sorted(nodes.items()):
        node_rows = rows_by_node.pop(node_no)
        class_proportions = train[BUILDING_QUALITY][node_rows].value_counts(
            normalize=True
        )
        assert node.row_count == len(node_rows) > 0
        assert class_proportions[node.predicted] == class_proportions.max()
        assert node.gini == pytest.approx(1 - (class_proportions**2).sum())
        predictions[node_rows] = node.predicted
        if node.feature is None:
            assert node.threshold is None and node.code is None
            continue
        if node.code is None:
            left_mask = numeric[node.feature][node_rows] <= node.threshold
        else:
            left_mask = categorical[node.feature][node_rows] != node.code
        rows_by_node |= {
            2 * node_no: node_rows[left_mask],
            2 * node_no + 1: node_rows[~left_mask],
        }
        children = nodes[2 * node_no], nodes[2 * node_no + 1]
        assert (
            sum(child.gini * child.row_count for child in children)
            < node.gini * node.row_count
        )
    assert not rows_by_node
    assert_tree_accuracy(train, predictions, fill_values)


def test_fill_decision_tree(spark, data_dir):
    parcels = brute.read(data_dir, "properties_2017")
    result = join_with_parcels(trees.fill_decision_tree(spark, data_dir), parcels)
    train = result.dropna(subset=BUILDING_QUALITY)
    assert len(result) == len(parcels)
    assert result.predicted.isin(train[BUILDING_QUALITY]).all()
    assert (result.filled == result[BUILDING_QUALITY].fillna(result.predicted)).all()
    assert_tree_accuracy(train, train.predicted, brute.means(train, NUMERIC_COLUMNS))


def test_fill_category_changes_only_target_column(spark, small_dir, tmp_path):
    path = f"{small_dir}/properties_2017.parquet"
    target_col = "heatingorsystemtypeid"
    result = to_pandas(
        imputation.fill_category(spark, path, f"{tmp_path}/out.parquet", target_col)
    )
    parcels = (
        brute.read(small_dir, "properties_2017").set_index("parcelid").sort_index()
    )
    exported = brute.read(tmp_path, "out").set_index("parcelid").sort_index()
    expected = parcels.assign(**{target_col: result.set_index("parcelid").filled})
    assert parcels[target_col].isna().any() and exported[target_col].notna().all()
    pd.testing.assert_frame_equal(exported, expected)


def test_evaluate_saved_tree(spark, data_dir):
    confusion_matrices = to_pandas(trees.evaluate_saved_tree(spark, data_dir))
    train = brute.read(data_dir, "properties_2016").dropna(subset=BUILDING_QUALITY)
    test = brute.read(data_dir, "properties_2017").dropna(subset=BUILDING_QUALITY)
    is_returning = test.parcelid.isin(train.parcelid)
    cohorts = {
        "training": train,
        "returning": test[is_returning],
        "new": test[~is_returning],
    }
    for name, parcels in cohorts.items():
        matrix = confusion_matrices[confusion_matrices.cohort == name]
        class_counts = matrix.groupby("actual_class").row_count.sum()
        assert dict(class_counts) == dict(parcels[BUILDING_QUALITY].value_counts())
        for axis in ("actual", "predicted"):
            totals = matrix.groupby(f"{axis}_class").row_count.transform("sum")
            assert list(matrix[f"{axis}_share"]) == pytest.approx(
                list(matrix.row_count / totals)
            )
        accuracy = matrix.row_count[
            matrix.actual_class == matrix.predicted_class
        ].sum() / len(parcels)
        assert list(matrix.accuracy.unique()) == pytest.approx([accuracy])
        assert (
            name == "new"
            or accuracy > parcels[BUILDING_QUALITY].value_counts(normalize=True).max()
        )


def test_fill_categories_sequentially(spark, data_dir):
    parcels = brute.read(data_dir, "properties_2017").set_index("parcelid").sort_index()
    imputed = to_pandas(trees.fill_categories_sequentially(spark, data_dir))
    imputed = imputed.set_index("parcelid").sort_index()
    assert imputed.index.equals(parcels.index)
    for name in CATEGORICAL_COLUMNS:
        observed = parcels[name].dropna()
        assert (imputed[name][observed.index] == observed).all()
        assert imputed[name].isin(observed).all()
    baseline = (
        to_pandas(trees.fill_decision_tree(spark, data_dir))
        .set_index("parcelid")
        .sort_index()
    )
    assert list(imputed[BUILDING_QUALITY]) == list(baseline.filled)
    assert (
        sum(
            imputed[name][parcels[name].isna()].nunique() > 1
            for name in CATEGORICAL_COLUMNS
        )
        >= 2
    )


@pytest.mark.parametrize(
    "job, slack",
    [
        (imputation.sampled_tree_training, 0.08),
        (imputation.sampled_tree_imputation, 0.05),
    ],
)
def test_large_sample_accuracy_is_close_to_reference_tree(spark, small_dir, job, slack):
    data_dir = Path(small_dir).with_name("sf0.1")
    parcels = brute.read(data_dir, "properties_2016")
    result = join_with_parcels(
        job(spark, f"{data_dir}/properties_2016.parquet", fraction=0.04), parcels
    )
    train = result.dropna(subset=BUILDING_QUALITY)
    assert len(train) >= 1000
    assert_tree_accuracy(
        train, train.predicted, brute.means(parcels, NUMERIC_COLUMNS), slack
    )


def test_sampled_tree_training(spark, data_dir):
    parcels = brute.read(data_dir, "properties_2016")
    result = join_with_parcels(trees.sampled_tree_training(spark, data_dir), parcels)
    assert_binomial_count(len(result), parcels[BUILDING_QUALITY].count(), 0.01)
    assert result.parcelid.is_unique and result[BUILDING_QUALITY].notna().all()
    assert result.predicted.isin(result[BUILDING_QUALITY]).all()
    assert_tree_accuracy(
        result, result.predicted, brute.means(parcels, NUMERIC_COLUMNS), slack=0.08
    )


def test_sampled_tree_imputation(spark, data_dir):
    sales = brute.load_sales(data_dir, 2017)
    parcels = brute.read(data_dir, "properties_2017")
    result = join_with_parcels(trees.sampled_tree_imputation(spark, data_dir), parcels)
    assert_binomial_count(len(result), len(sales), 0.1)
    sale_counts = sales.parcelid.value_counts()
    sample_counts = result.parcelid.value_counts()
    assert (sample_counts <= sale_counts[sample_counts.index]).all()
    assert_binomial_count(
        sample_counts.get(sale_counts.idxmax(), 0), sale_counts.max(), 0.1
    )
    train = result.dropna(subset=BUILDING_QUALITY)
    assert result.predicted.isin(train[BUILDING_QUALITY]).all()
    assert_tree_accuracy(train, train.predicted, brute.means(sales, NUMERIC_COLUMNS))


def test_compare_category_fills(spark, data_dir):
    parcels = brute.read(data_dir, "properties_2017").dropna(subset=BUILDING_QUALITY)
    result = join_with_parcels(trees.compare_category_fills(spark, data_dir), parcels)
    holdout = result[result.is_hidden]
    train = result[~result.is_hidden]
    assert len(result) == len(parcels)
    assert_binomial_count(len(holdout), len(result), 0.1)
    assert train.drawn_value.isna().all()
    assert_sampled_from(holdout.drawn_value, train[BUILDING_QUALITY])
    for imputed_col, accuracy_col in (
        ("tree_value", "tree_accuracy"),
        ("drawn_value", "draw_accuracy"),
    ):
        expected_accuracy = (holdout[imputed_col] == holdout[BUILDING_QUALITY]).mean()
        assert list(result[accuracy_col].unique()) == pytest.approx([expected_accuracy])
    assert result.tree_accuracy[0] > result.draw_accuracy[0]
    assert_tree_accuracy(train, train.tree_value, brute.means(train, NUMERIC_COLUMNS))
