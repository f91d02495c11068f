"""Helpers to build small DataFrames and check results against rows, SQL and distributions."""

import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from gapfit.session import configured, session_builder
from gapfit.sources.tables import SCHEMAS

NAN = float("nan")


def local_session(work_dir):
    settings = {
        "spark.checkpoint.dir": str(work_dir),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Fail on codegen compilation errors instead of falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.leafNodeDefaultParallelism": "3",
        # Tests run many short queries, which do not benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
    }
    builder_with_retry = session_builder("gapfit-tests").master("local[*,2]")
    return builder_with_retry.config(map=settings).getOrCreate()


def without_broadcasts(spark):
    """Disable automatic broadcast joins so small tables are joined the same way as large ones."""
    return configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def table(spark, schema, records):
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def rows(df):
    return _to_tuples(df.toArrow())


def to_pandas(df):
    return df.toArrow().to_pandas()


def get_executed_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^(.*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


def assert_rows_equal(df, expected, rel=1e-9, absolute=1e-12):
    """Assert that rows match in any order, within a float tolerance. Null and NaN are distinct."""
    actual = sorted(rows(df), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, rel, absolute
        ), f"\n     got {actual_row}\nexpected {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the schema and rows match DuckDB's result for `sql` on the `data_dir` tables."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        expected = pa.table(conn.sql(sql).arrow())
    assert df.dtypes == [
        (f.name, from_arrow_type(f.type).simpleString()) for f in expected.schema
    ]
    assert_rows_equal(df, _to_tuples(expected), rel=1e-8, absolute=1e-10)


def assert_binomial_count(count, trials, probability):
    """Assert that a binomial count is within five standard deviations, plus 3, of its mean."""
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 3
    )


def assert_sampled_from(sample, population):
    """Assert that the sample follows the population's distribution.

    Counts are checked per value and per group of values with the same population frequency.
    """
    sample = Counter(sample)
    population = Counter(population)
    assert set(sample) <= set(population)
    sample_by_frequency = Counter()
    population_by_frequency = Counter()
    sample_size = sample.total()
    population_size = population.total()
    for value, count in population.items():
        assert_binomial_count(sample[value], sample_size, count / population_size)
        sample_by_frequency[count] += sample[value]
        population_by_frequency[count] += count
    for frequency, count in population_by_frequency.items():
        assert_binomial_count(
            sample_by_frequency[frequency], sample_size, count / population_size
        )


def _to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _row_sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    float_values = [
        math.inf if value != value else value
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, float_values


def _values_match(actual, expected, rel, absolute):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, rel, absolute) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=rel, abs_tol=absolute)
    return actual == expected
