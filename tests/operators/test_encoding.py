"""Tests for label indexing, one-hot encoding and vector assembly against pyspark.ml."""

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

from gapfit.operators import encoding
from gapfit.session import configured
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    rows,
    table,
    without_broadcasts,
)


def test_label_indexes_and_one_hot_vectors_match_pyspark_ml(spark):
    df = table(spark, "code int", [(code,) for code in (2, 2, 10, 10, 7, 7, 7)])
    dictionary_df = encoding.learn_labels(df, ["code"])
    assert_rows_equal(
        dictionary_df.select("label", "label_index"), [("7", 0), ("10", 1), ("2", 2)]
    )

    indexed_df = StringIndexer(inputCol="code", outputCol="index").fit(df).transform(df)
    encoded_df = (
        OneHotEncoder(inputCol="index", outputCol="vector")
        .fit(indexed_df)
        .transform(indexed_df)
    )
    expected = [
        (code, int(index), list(vector)) for code, index, vector in encoded_df.collect()
    ]
    assert_rows_equal(
        encoding.one_hot_labels(df, dictionary_df, "code", "index", "vector"), expected
    )


def test_ties_break_by_code_point_and_labels_are_not_normalized(spark):
    labels = sorted(["a", "A", "a ", "", "\u00e9", "e\u0301", "\uff5e", "\U0001f3e0"])
    dictionary_df = encoding.learn_labels(
        table(spark, "s string", [(s,) for s in labels]), ["s"]
    )
    assert_rows_equal(dictionary_df.select("label_index", "label"), enumerate(labels))


def test_single_label_encodes_to_empty_vector_and_null_is_preserved(spark):
    df = table(spark, "s string", [("only",), (None,)])
    encoded_df = encoding.one_hot_labels(
        df, encoding.learn_labels(df, ["s"]), "s", "index", "vector"
    )
    assert_rows_equal(encoded_df, [("only", 0, []), (None, None, None)])


def test_policies_for_unseen_labels(spark):
    dictionary_df = encoding.learn_labels(table(spark, "s string", [("old",)]), ["s"])
    new_df = table(spark, "s string", [("old",), ("new",), (None,)])

    def index_with_policy(policy):
        return encoding.index_labels(new_df, dictionary_df, "s", "index", policy)

    assert_rows_equal(
        index_with_policy("null"), [("old", 0), ("new", None), (None, None)]
    )
    assert_rows_equal(index_with_policy("keep"), [("old", 0), ("new", 1), (None, None)])
    assert_rows_equal(index_with_policy("skip"), [("old", 0), (None, None)])
    with pytest.raises(PySparkException, match="unseen label in s: new"):
        index_with_policy("error").collect()
    with pytest.raises(ValueError, match="unseen"):
        index_with_policy("guess")


def test_index_and_decode_round_trip_without_broadcast(spark):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS code"
    )
    with without_broadcasts(spark):
        dictionary_df = encoding.learn_labels(df, ["code"])
        indexed_df = encoding.index_labels(df, dictionary_df, "code", "index")
        decoded_rows = rows(
            encoding.decode_labels(
                indexed_df, dictionary_df, "code", "index", {"to": "long"}
            )
        )
    assert len(decoded_rows) == 3000
    assert all(code == decoded for code, _, decoded in decoded_rows)


def test_one_hot_codes_uses_raw_codes_as_indexes(spark):
    widths = encoding.learn_code_widths(
        table(spark, "c int", [(2,), (7,), (404,)]), ["c"]
    )
    new_df = table(spark, "id int, c int", enumerate([3, 404, 405, -1, None]))
    assert_rows_equal(
        encoding.one_hot_codes(new_df, widths, ["id"]).drop("id", "column_name"),
        [
            (3, 404, 3, True),
            (404, 404, None, True),
            (405, 404, None, False),
            (-1, 404, None, False),
            (None, 404, None, False),
        ],
    )


def test_assembled_vectors_match_pyspark_ml(spark):
    records = [(0, 40, 1.5, 0), (30, 2, -0.0, -3), (30, 40, 0.0, 0)]
    df = table(spark, "a int, b int, x double, n int", records)
    encoded_df = (
        OneHotEncoder(inputCols=["a", "b"], outputCols=["va", "vb"])
        .fit(df)
        .transform(df)
    )
    assembled_df = VectorAssembler(
        inputCols=["va", "vb", "x", "n"], outputCol="v"
    ).transform(encoded_df)
    expected = [
        (*row[:4], row.v.size, row.v.indices.tolist(), row.v.values.tolist())
        for row in assembled_df.collect()
    ]
    widths = encoding.learn_code_widths(df, ["a", "b"])
    actual_df = encoding.assemble_features(df, widths, ["x", "n"])
    assert_rows_equal(actual_df, expected)


def test_small_dictionary_is_broadcast_when_fitted_with_high_cardinality_column(spark):
    df = spark.range(200_000).selectExpr(
        "sha1(string(id)) AS zoning", "id % 400 AS zip"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        dictionary_df = encoding.learn_labels(df, ["zoning", "zip"])
        indexed_df = encoding.index_labels(df, dictionary_df, "zip", "index")
        plan = get_executed_plan(indexed_df.groupBy("index").count())
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
