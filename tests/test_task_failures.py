"""Tests that results are unchanged when every task reading the input fails once and is retried."""

import pytest
from pyspark import TaskContext

from gapfit.operators.draws import fill_weighted
from gapfit.operators.joins import salted_join
from gapfit.operators.regression import fit_linear
from gapfit.operators.rows import with_row_id
from gapfit.operators.sampling import sample_fraction
from gapfit.operators.trees import fit_tree
from tests.helpers import assert_rows_equal, rows

OPERATORS = {
    "draws": lambda df: fill_weighted(df, ["code"], ["id"], inline_bytes=0),
    "fit": lambda df: fit_linear(df, "id", ["code"]).terms(df.sparkSession),
    "join": lambda df: salted_join(df, df.selectExpr("id AS code"), "code", hot=[0]),
    "row ids": lambda df: with_row_id(df).selectExpr(
        "count(DISTINCT row_id)", "sum(id)"
    ),
    "sample": lambda df: sample_fraction(df.select("code"), 0.5),
    "tree": lambda df: fit_tree(df, "code", [], ["id"], max_depth=1).table(
        df.sparkSession
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("this failure is made up for the test")

    baseline_df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "nullif(id DIV 1000, 2) AS code"
    )
    flaky_df = baseline_df.mapInArrow(fail_first_attempt, baseline_df.schema)
    assert_rows_equal(OPERATORS[name](flaky_df), rows(OPERATORS[name](baseline_df)))
