"""End-to-end tests for the jobs, covering CSV/Parquet parity and exported outputs."""

import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import duckdb
import pytest

import gapfit
from gapfit import cli
from gapfit.plans import backtests, imputation, restaurants, scoring, training
from gapfit.plans.ingestion import load_transactions
from gapfit.presets import NUMERIC_COLUMNS, SITE_SCORE_COLUMNS, SPARSE_COLUMNS
from gapfit.queries import restaurants as restaurant_queries
from gapfit.queries.inputs import CODE_COLUMNS, PROPERTY_TYPES
from gapfit.sources.csv import read_csv, write_csv
from gapfit.sources.tables import LINES_SCHEMA
from tests import brute_force as brute
from tests.helpers import (
    assert_binomial_count,
    assert_rows_equal,
    to_pandas,
    rows,
    table,
)

RAW_FILES = (
    "properties_2017",
    "transactions_2017",
    "properties_2016",
    "transactions_2016",
)


@pytest.fixture(scope="module")
def csv_dir(small_dir, tmp_path_factory):
    """Write the smallest dataset as one CSV per table, using DuckDB as an external producer."""
    output_dir = tmp_path_factory.mktemp("csv")
    for name in RAW_FILES:
        duckdb.read_parquet(f"{small_dir}/{name}.parquet").write_csv(
            f"{output_dir}/{name}.csv"
        )
    select_exprs = [
        'restaurant_id AS Id, city_group AS "City Group", restaurant_type AS Type, revenue',
        *(f"{name} AS {name.upper()}" for name in SITE_SCORE_COLUMNS),
    ]
    source = duckdb.read_parquet(f"{small_dir}/restaurants.parquet")
    renamed = source.select(", ".join(select_exprs))
    renamed.write_csv(f"{output_dir}/restaurants.csv")
    return str(output_dir)


@pytest.fixture(scope="module")
def prepared(spark, csv_dir, tmp_path_factory):
    """Run the main job and return the directory of prepared tables and the metrics."""
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    paths = [f"{csv_dir}/{name}.csv" for name in RAW_FILES]
    return output_dir, rows(training.prepare_train_evaluate(spark, *paths, output_dir))


def test_main_job_metrics_match_for_csv_and_parquet(
    spark, small_dir, prepared, tmp_path
):
    paths = [f"{small_dir}/{name}.parquet" for name in RAW_FILES]
    assert_rows_equal(
        training.prepare_train_evaluate(spark, *paths, str(tmp_path)), prepared[1]
    )


def test_exported_tables_are_complete_and_imputed(spark, small_dir, prepared):
    for split, year in (("train", 2017), ("test", 2016)):
        exported = to_pandas(read_csv(spark, f"{prepared[0]}/{split}"))
        sales = brute.load_sales(small_dir, year)
        assert exported.shape == sales.shape
        imputable_cols = [column for column in CODE_COLUMNS if sales[column].count()]
        assert (
            exported[["fireplaceflag", *NUMERIC_COLUMNS, *imputable_cols]]
            .notna()
            .all(axis=None)
        )


def test_exported_tables_reproduce_metrics(spark, prepared):
    output_dir, expected = prepared
    actual = training.train_evaluate_prepared(
        spark, f"{output_dir}/train", f"{output_dir}/test"
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("reuse_statistics, filled", [(False, 9), (True, 2)])
def test_reuse_statistics_selects_train_or_test_means(
    spark, tmp_path, reuse_statistics, filled
):
    files = {
        "train_parcels": "parcelid,roomcnt\n1,1\n2,3\n",
        "train_sales": "parcelid,logerror\n1,0.1\n2,0.3\n",
        "test_parcels": "parcelid,roomcnt\n1,9\n2,\n",
        "test_sales": "parcelid,logerror\n1,0.9\n2,0.5\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    paths = [f"{tmp_path}/{name}" for name in (*files, "out")]
    training.prepare_train_evaluate(spark, *paths, reuse_statistics)
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/out/test"), [(1, 0.9, 9), (2, 0.5, filled)]
    )


def test_duplicate_sales_are_imputed_independently(spark):
    complete_rows = [(i, 0.1, 7 if i % 4 else 1) for i in range(100)]
    schema = "parcelid bigint, logerror double, buildingqualitytypeid int"
    sales_df = table(spark, schema, complete_rows + [(100, 0.2, None)] * 2000)
    prepared_df, _ = training.prepare(sales_df)
    assert_binomial_count(
        prepared_df.where("parcelid = 100 AND buildingqualitytypeid = 1").count(),
        2000,
        0.25,
    )
    assert_rows_equal(training.prepare(sales_df.repartition(5))[0], rows(prepared_df))


def test_prepared_files_allow_missing_feature_columns(spark, tmp_path):
    (tmp_path / "train.csv").write_text("logerror,roomcnt,poolcnt\n1,1,\n2,2,\n3,3,\n")
    (tmp_path / "test.csv").write_text(
        "logerror,roomcnt,poolcnt,taxamount\n5,4,1,7\n3,,1,8\n"
    )
    paths = f"{tmp_path}/train.csv", f"{tmp_path}/test.csv"
    result = training.train_evaluate_prepared(spark, *paths)
    assert_rows_equal(result, [(3, 2, 1.0, 1.0, 1.0, 2.0, 0.0)])


def test_backtests_match_for_csv_and_parquet(spark, small_dir, csv_dir, tmp_path):
    expected = rows(backtests.complete_case_backtest(spark, small_dir))
    assert_rows_equal(backtests.complete_case_backtest(spark, csv_dir), expected)

    expected = rows(backtests.profiled_backtest(spark, small_dir, f"{tmp_path}/first"))
    assert_rows_equal(
        backtests.profiled_backtest(spark, csv_dir, f"{tmp_path}/second"), expected
    )
    report = to_pandas(spark.read.parquet(f"{tmp_path}/second"))
    assert set(report.column_name) == set(PROPERTY_TYPES)
    assert sorted(report.column_name[report.excluded]) == expected[0][0]


def test_residual_export_includes_all_non_sparse_columns(csv_dir, spark, tmp_path):
    cli.main(
        [
            "export-residuals",
            csv_dir,
            f"{tmp_path}/out",
            "--year",
            "2017",
            "--single-file",
        ]
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    header = part_file.read_text().partition("\n")[0].split(",")
    assert set(PROPERTY_TYPES) - set(header) == set(SPARSE_COLUMNS)
    assert header[-2:] == ["prediction", "residual"]


def test_revenue_models_handle_spaces_in_csv_column_names(spark, small_dir, csv_dir):
    result = restaurants.compare_revenue_models(spark, f"{csv_dir}/restaurants.csv")
    assert_rows_equal(
        result, rows(restaurant_queries.compare_feature_sets(spark, small_dir))
    )


def test_revenue_models_allow_missing_id_and_case_insensitive_columns(spark, tmp_path):
    path = f"{tmp_path}/in"
    columns = ("id % 5 AS P1", "id % 2 AS TYPE", "P1 + TYPE AS Revenue")
    write_csv(spark.range(300).selectExpr(*columns), path)
    result = to_pandas(
        restaurants.compare_revenue_models(spark, path, categorical=["Type"])
    )
    assert_binomial_count(result.is_test.sum(), 300, 0.1)
    assert len(result) == 300 and result.mixed_rmse[0] < 1e-9 < result.numeric_rmse[0]


def test_sampled_imputation_joins_parcels_once(spark, small_dir, monkeypatch):
    join_spy = Mock(wraps=imputation.join_sales)
    monkeypatch.setattr(imputation, "join_sales", join_spy)
    imputation.sampled_tree_imputation(
        spark, *(f"{small_dir}/{n}.parquet" for n in RAW_FILES[:2])
    )
    assert join_spy.call_count == 1


def test_sales_of_same_parcel_are_sampled_independently(spark, tmp_path):
    columns = (
        "1 AS parcelid",
        "4 AS buildingqualitytypeid",
        "0.1D AS logerror",
        "2 AS roomcnt",
    )
    spark.range(2000).selectExpr(*columns).write.parquet(f"{tmp_path}/sales.parquet")
    sample_df = imputation.sampled_tree_training(
        spark, f"{tmp_path}/sales.parquet", fraction=0.1
    )
    assert_binomial_count(sample_df.count(), 2000, 0.1)


def test_sampled_trees_on_joined_csv_avoid_target_leakage(spark, tmp_path):
    """The label is determined by logerror, so a tree that excludes it predicts a constant."""
    sales_df = spark.range(4000).selectExpr(
        "id AS parcelid",
        "IF(id % 4 = 0, 7, 4) AS buildingqualitytypeid",
        "id % 4 AS logerror",
        "date_add(DATE '2016-01-01', INT(id % 4)) AS transactiondate",
        "1 AS regionidcity",
        "2 AS roomcnt",
    )
    write_csv(sales_df, f"{tmp_path}/sales")
    for job in (imputation.sampled_tree_training, imputation.sampled_tree_imputation):
        sample = to_pandas(job(spark, f"{tmp_path}/sales", fraction=0.1))
        assert_binomial_count(len(sample), 4000, 0.1)
        assert set(sample.predicted) == {4}


def test_score_refresh_is_idempotent_and_order_independent(
    spark, small_dir, csv_dir, tmp_path
):
    model_path = f"{tmp_path}/model.json"
    scoring.train_model(
        spark, *(f"{csv_dir}/{name}.csv" for name in RAW_FILES[2:]), model_path
    )

    def run_refreshes(name, years):
        for year in years:
            path = f"{small_dir}/properties_{year}.parquet"
            scores_df = scoring.refresh_scores(
                spark, model_path, path, year, f"{tmp_path}/{name}"
            )
        return sorted(rows(scores_df))

    assert run_refreshes("in order", [2016, 2017]) == run_refreshes(
        "muddled", [2017, 2017, 2016]
    )


def test_load_transactions_is_idempotent(spark, tmp_path):
    # The second line is intentionally malformed.
    lines = table(
        spark,
        LINES_SCHEMA,
        [("f", 2, "1,0.5,"), ("f", 3, "2,n/a,"), ("f", 3, "2,n/a,")],
    )
    for _ in range(2):
        loaded = load_transactions(lines, str(tmp_path))
        assert rows(loaded.accepted()) == [("f", 2, 1, 0.5, None)]
        assert rows(loaded.quarantined()) == [("f", 3, "bad_logerror", "2,n/a,")]


def test_cli_runs_without_package_on_executor_pythonpath(spark, small_dir, tmp_path):
    package_parent = str(Path(gapfit.__file__).parent.parent)
    script = f"import sys; sys.path.append({package_parent!r}); from gapfit.cli import main; main()"
    command = [sys.executable, "-c", script, "complete-case-backtest", small_dir]
    command += ["--save", "result"]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert "|joined_rows" in result.stdout, result.stderr
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()
