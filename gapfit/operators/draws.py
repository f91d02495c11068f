"""Impute missing values with random draws that preserve each column's distribution.

Uses inverse CDF sampling: each missing value gets a uniform number derived from its row key and
column, and takes the first value whose cumulative probability reaches that number. Low-cardinality
columns look it up in an array literal, avoiding a shuffle. High-cardinality columns sort the
uniform numbers together with the CDF. Both strategies produce identical draws.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapfit.functions.missing import is_missing, known, type_of
from gapfit.functions.randomness import DEFAULT_SEED, key_hash, uniform
from gapfit.functions.sql import array_literal, count_below, literal, quote
from gapfit.operators.columns import unpivot_expressions, name_at_position
from gapfit.operators.frequencies import cumulative_distribution, value_counts
from gapfit.operators.joins import join_on_key
from gapfit.operators.rows import number_duplicates
from gapfit.session import shuffle_partitions
from gapfit.sources.workspace import store

# Maximum size of a column's distribution that is inlined into the query plan.
INLINE_BYTES = 128 << 10
_BYTES_PER_SHARE = 24


def learn_distributions(
    df: DataFrame, columns: Sequence[str], path: str | None = None
) -> DataFrame:
    """Count the non-missing values of `columns` and materialize the counts, at `path` if given."""
    return store(value_counts(df, columns), path)


def fill_weighted(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] | None = None,
    distributions: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
    inline_bytes: int = INLINE_BYTES,
) -> DataFrame:
    """Impute missing values by sampling each column's observed values, weighted by frequency.

    The values come from `distributions` (see `learn_distributions`), or from `df` if omitted.
    Draws are deterministic and independent across keys and columns; rows with equal `keys` get the
    same draw. Without `keys`, every row is sampled independently, including exact duplicates, at
    the cost of one shuffle. A column with no observed values stays null.
    """
    if not columns:
        return df
    if distributions is None:
        distributions = learn_distributions(df, columns)
    if keys is None:
        numbered_df = number_duplicates(df, "_copy_no")
        filled_df = fill_weighted(
            numbered_df, columns, numbered_df.columns, distributions, seed, inline_bytes
        )
        return filled_df.drop("_copy_no")

    size_expr = F.expr(f"sum(octet_length(STRING(value)) + {_BYTES_PER_SHARE})")
    sizes = dict(
        _filter_distributions(distributions, columns)
        .groupBy("column_name")
        .agg(size_expr)
        .collect()
    )
    inline_columns = [
        name for name in columns if 0 < sizes.get(name, 0) <= inline_bytes
    ]
    large_columns = [name for name in columns if sizes.get(name, 0) > inline_bytes]

    keyed, draw_exprs = df.selectExpr("*", f"{key_hash(df, keys)} AS _key"), {}
    if large_columns:
        draws_df = _sorted_draws(
            keyed,
            large_columns,
            _filter_distributions(distributions, large_columns),
            seed,
        )
        # Join only the rows with missing values, so the others skip the shuffle.
        has_missing = " OR ".join(is_missing(df, name) for name in large_columns)
        joined_df = join_on_key(keyed.where(has_missing), draws_df, "_key", "left")
        keyed = joined_df.unionByName(
            keyed.where(f"NOT ({has_missing})"), allowMissingColumns=True
        )
        draw_exprs = {
            name: f"_drawn_{position}" for position, name in enumerate(large_columns)
        }
    if inline_columns:
        uniform_columns = {
            name: f"_point_{position}" for position, name in enumerate(inline_columns)
        }
        keyed = keyed.selectExpr(
            "*",
            *(
                f"{_uniform_draw_sql(df, c, seed)} AS {uniform_columns[c]}"
                for c in inline_columns
            ),
        )
        draw_exprs |= _inline_draws(
            _filter_distributions(distributions, inline_columns), uniform_columns
        )
    fill_exprs = {
        name: f"coalesce({known(df, name)}, CAST({draw} AS {type_of(df, name)})) AS {quote(name)}"
        for name, draw in draw_exprs.items()
    }
    return keyed.selectExpr(*(fill_exprs.get(name, quote(name)) for name in df.columns))


def _filter_distributions(
    distributions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return distributions.where(f"column_name IN ({', '.join(map(literal, columns))})")


def _uniform_draw_sql(df: DataFrame, column: str, seed: int) -> str:
    """Return SQL for a uniform random number where `column` is missing, and null elsewhere."""
    return (
        f"IF({is_missing(df, column)}, {uniform('_key', seed, f'fill {column}')}, NULL)"
    )


def _inline_draws(
    distributions: DataFrame, uniform_columns: Mapping[str, str]
) -> dict[str, str]:
    """Return inverse CDF lookup SQL per column. `distributions` must be small enough to collect."""
    entries_df = distributions.selectExpr(
        "row_count", "value", "STRING(value) AS text", "column_name"
    )
    values = defaultdict(list)
    counts = defaultdict(list)
    for row in sorted(entries_df.collect()):
        values[row.column_name].append(row.text)
        counts[row.column_name].append(row.row_count)

    draw_exprs = {}
    for name, uniform_column in uniform_columns.items():
        *cumulative_counts, total = accumulate(counts[name])
        position = count_below(
            [count / total for count in cumulative_counts], uniform_column
        )
        string_array = array_literal(values[name], "string")
        typed_array = f"CAST({string_array} AS array<{type_of(entries_df, 'value')}>)"
        draw_exprs[name] = (
            f"IF({uniform_column} IS NULL, NULL, {typed_array}[{position}])"
        )
    return draw_exprs


def _sorted_draws(
    keyed: DataFrame, columns: Sequence[str], distributions: DataFrame, seed: int
) -> DataFrame:
    """Return one row per ``_key`` that has missing values, with a ``_drawn_<position>`` per column.

    The unit interval is split into equal-width buckets, so missing values are spread evenly even
    if the distribution is skewed; a frequent value is replicated to every bucket it covers.
    """
    num_buckets = 16 * shuffle_partitions(keyed.sparkSession)
    uniform_exprs = [_uniform_draw_sql(keyed, name, seed) for name in columns]
    missing_df = (
        unpivot_expressions(keyed, uniform_exprs, "_key")
        .where("value IS NOT NULL")
        .distinct()
        .selectExpr(
            name_at_position(columns),
            f"INT(value * {num_buckets}) AS slice",
            "value AS point",
            "_key",
        )
    )
    bucket_range = f"sequence(INT(preceding_share * {num_buckets}), INT(cumulative_share * {num_buckets}))"
    cdf_df = cumulative_distribution(distributions).selectExpr(
        "column_name",
        f"explode({bucket_range}) AS slice",
        "cumulative_share AS point",
        "value",
    )
    descending_window = (
        Window.partitionBy("column_name", "slice")
        .orderBy(F.desc("point"), F.isnull("value"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pivot_exprs = [
        F.expr(
            f"max(IF(column_name = {literal(name)}, drawn, NULL)) AS _drawn_{position}"
        )
        for position, name in enumerate(columns)
    ]
    return (
        missing_df.unionByName(cdf_df, allowMissingColumns=True)
        .withColumn("drawn", F.last("value", ignorenulls=True).over(descending_window))
        .where("_key IS NOT NULL")
        .groupBy("_key")
        .agg(*pivot_exprs)
    )
