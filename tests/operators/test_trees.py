"""Tests for decision trees on small datasets and the pyspark.ml imputer and model stages."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression

from gapfit.operators import trees
from gapfit.operators.stages import LeastSquares, MeanFiller, TreeFiller
from gapfit.operators.trees import DecisionTree, fill_with_trees, fit_tree
from gapfit.session import configured
from tests.helpers import NAN, assert_rows_equal, rows, table


def test_tree_imputes_separable_classes_and_preserves_other_values(spark, tmp_path):
    records = [(1.0, "it's"), (2.0, "it's"), (3.0, "it's"), (10.0, "b"), (11.0, "b")]
    df = table(
        spark,
        "`living area` double, kind string",
        [*records, (2.5, None), (12.0, None)],
    )
    tree = fit_tree(df, "kind", [], ["living area"])
    assert [(node.node_no, node.row_count) for node in tree.nodes] == [
        (1, 5),
        (2, 3),
        (3, 2),
    ]
    assert [node.gini for node in tree.nodes] == pytest.approx([0.48, 0, 0])

    tree.save(spark, f"{tmp_path}/tree.json")
    loaded = DecisionTree.load(spark, f"{tmp_path}/tree.json")
    assert loaded == tree
    assert_rows_equal(loaded.fill(df, "kind"), [*records, (2.5, "it's"), (12.0, "b")])


def test_null_is_a_category_and_unseen_category_sets_no_indicator(spark):
    records = [
        (1, NAN, 4),
        (2, None, 4),
        (3, None, 4),
        (None, None, 7),
        (None, None, 7),
    ]
    schema = "code int, unknown double, kind int"
    tree = fit_tree(
        table(spark, schema, records), "kind", ["code", "kind"], ["unknown"]
    )
    test_df = table(
        spark, schema, [(None, 1.0, None), (404, 1.0, None), (-99, 1.0, None)]
    )
    assert_rows_equal(
        tree.transform(test_df).select("code", "predicted"),
        [(None, 7), (404, 7), (-99, 4)],
    )


def test_uninformative_features_yield_leaf_and_empty_input_yields_empty_tree(spark):
    df = table(
        spark, "x int, kind int", [(0, 1), (0, 2), (0, 2), (1, 1), (1, 2), (1, 2)]
    )
    assert rows(
        fit_tree(df, "kind", ["x"], ["x"]).table(spark).select("predicted")
    ) == [(2,)]
    empty_tree = fit_tree(df.where("x > 1"), "kind", [], ["x"])
    assert empty_tree.table(spark).isEmpty()
    assert set(rows(empty_tree.transform(df).select("predicted"))) == {(None,)}


def test_predictions_match_pyspark_ml_with_one_hot_encoding(spark):
    rng = np.random.default_rng(5)
    data = pd.DataFrame(rng.integers(0, 12, size=(4000, 3)), columns=["code", "x", "z"])
    signal = (
        data.x + data.z / 2 + 6 * data.code.isin([3, 8]) + rng.normal(0, 2, size=4000)
    )
    df = spark.createDataFrame(data.assign(label=np.digitize(signal, [6, 10, 14])))
    stages = [
        OneHotEncoder(inputCol="code", outputCol="indicators", dropLast=False),
        VectorAssembler(inputCols=["indicators", "x", "z"], outputCol="features"),
        DecisionTreeClassifier(maxDepth=4),
    ]
    tree = fit_tree(df, "label", ["code"], ["x", "z"], max_depth=4)
    scored_df = Pipeline(stages=stages).fit(df).transform(tree.transform(df))
    assert any(node.code is not None for node in tree.nodes)
    assert scored_df.where("predicted != prediction").isEmpty()


def test_tree_is_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "INT(pmod(hash(id), 100000)) AS x",
        "INT(pmod(hash(id), 100000) + id > 60000) AS kind",
    )
    first, second = (
        fit_tree(df.repartition(n), "kind", [], ["x"], max_depth=2) for n in (1, 7)
    )
    assert first == second


def test_splits_on_rare_categories_regardless_of_shuffle_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS code",
        "id % 2 AS side",
        "INT(code IN (77, 400)) + INT(pmod(hash(id), 10) < 2 + side) AS kind",
    )
    tree = fit_tree(df, "kind", ["code", "side"], [], max_depth=3)
    with configured(spark, {"spark.sql.shuffle.partitions": "600"}):
        assert fit_tree(df, "kind", ["code", "side"], [], max_depth=3) == tree
    assert {77, 400} <= {node.code for node in tree.nodes}


@pytest.fixture
def fits(monkeypatch):
    """Record the row count and feature count of each call to the tree learner."""
    input_shapes, original_grow = [], trees._grow

    def grow_spy(train_df, features, *args):
        input_shapes.append((train_df.count(), len(features)))
        return original_grow(train_df, features, *args)

    monkeypatch.setattr(trees, "_grow", grow_spy)
    return input_shapes


def test_unused_indicators_are_pruned_for_large_input(spark, fits):
    df = spark.range(60_000).selectExpr(
        "id % 1000 AS code", "INT(code IN (77, 400)) AS kind"
    )
    tree = fit_tree(df, "kind", ["code"], [])
    assert tree.nodes[0].row_count == 60_000
    assert {node.code for node in tree.nodes} == {77, 400, None}
    assert (
        max(feature_count for row_count, feature_count in fits if row_count == 60_000)
        < 10
    )


def test_indicator_pruning_yields_same_tree_after_poor_initial_fit(
    spark, monkeypatch, fits
):
    df = spark.range(6000).selectExpr(
        "nullif(id % 150, 9) AS code",
        "pmod(hash(id, 1), 4) AS side",
        "pmod(hash(id, 2), 1000) AS x",
        "IF(code IS NULL OR code = 77, 3, INT(x > 700) + INT(pmod(hash(id), 10) < side)) AS kind",
    )
    with_all_indicators = fit_tree(df, "kind", ["code", "side"], ["x"], max_depth=4)
    monkeypatch.setattr(trees, "_FEW_CELLS", 3000)
    monkeypatch.setattr(trees, "_DRAFT_CELLS", 3000)
    fits.clear()
    assert (
        fit_tree(df, "kind", ["code", "side"], ["x"], max_depth=4)
        == with_all_indicators
    )
    assert sum(row_count == 6000 for row_count, _ in fits) > 1


def test_single_row_yields_leaf_and_infinite_value_raises(spark):
    df = table(
        spark, "code int, x double, kind int", [(1, 1.0, 4), (2, float("inf"), 7)]
    )
    (leaf,) = fit_tree(df.where("code = 1"), "kind", ["code"], ["x"]).nodes
    assert leaf.predicted == 4
    with pytest.raises(Exception, match="finite numbers"):
        fit_tree(df, "kind", ["code"], ["x"])


def test_sequential_imputation_uses_previously_imputed_columns(spark):
    records = [
        (1, 10, None),
        (2, 20, None),
        (0, 10, 100),
        (0, 20, 200),
        (2, None, None),
    ]
    df = table(spark, "x int, first int, second int", records)
    imputed_df = fill_with_trees(df, ["first", "second"], ["first"], ["x"], max_depth=2)
    assert_rows_equal(imputed_df.where("x = 2"), [(2, 20, 200), (2, 20, 200)])


def test_pipeline_with_custom_and_builtin_stages_saves_and_loads(spark, tmp_path):
    schema = "x double, kind int, y double"
    records = [(1.0, 0, 1.0), (2.0, 0, 2.0), (8.0, 1, 18.0), (9.0, 1, 19.0)]
    stages = [
        MeanFiller(inputCols=["x"]),
        TreeFiller(labelCol="kind", inputCols=["x"]),
        LeastSquares(
            labelCol="y", inputCols=["x"], categoricalCols=["kind"], predictionCol="own"
        ),
        VectorAssembler(inputCols=["x", "kind"], outputCol="features"),
        LinearRegression(labelCol="y"),
    ]
    Pipeline(stages=stages).fit(table(spark, schema, records)).save(
        f"{tmp_path}/stages"
    )
    test_df = table(spark, schema, [(None, 0, None), (20.0, None, None)])
    scored_df = PipelineModel.load(f"{tmp_path}/stages").transform(test_df)
    expected = [(5.0, 0, 5.0, 5.0), (20.0, 1, 30.0, 30.0)]
    assert_rows_equal(scored_df.select("x", "kind", "own", "prediction"), expected)
