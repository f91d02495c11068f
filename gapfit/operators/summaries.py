"""Aggregate a DataFrame into mergeable moments in a single pass.

Each task aggregates its partition with matrix products, so only partial summaries are shuffled and
skewed groups add no extra cost. A second stage merges these into at most `MERGE_GROUPS` summaries
per group, regardless of the number of input partitions.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from gapfit.functions.batches import (
    as_matrix,
    coalesce_batches,
    group_row_indices,
    register_pickle_by_value,
)
from gapfit.functions.moments import Moments, PairMoments
from gapfit.functions.sql import array_of, quote
from gapfit.sources.workspace import create_local_dataframe

register_pickle_by_value(__name__)

Summary = Moments | PairMoments

MERGE_GROUPS = 128

# With high-cardinality keys, a task flushes its buffered summaries once they use this much memory.
_PENDING_BYTES = 64 << 20


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    kind: type[Summary] = Moments,
) -> DataFrame:
    """Return the `by` columns and a serialized partial ``summary``, to be merged per group."""
    # One array converts to Arrow faster than many columns and allows a zero-copy matrix view.
    array_expr = array_of(
        f"coalesce(DOUBLE({quote(name)}), DOUBLE('NaN'))" for name in columns
    )
    selected_df = df.selectExpr(*map(quote, by), f"{array_expr} AS _numbers")
    schema = StructType(
        [*selected_df.schema.fields[: len(by)], StructField("summary", BinaryType())]
    )
    arrow_schema = to_arrow_schema(schema)
    keys = list(by)
    num_columns = len(columns)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            (key, kind.of(block))
            for table in coalesce_batches(batches)
            for key, block in _blocks_by_key(table, keys)
        )
        return _merge_by_key(partials, arrow_schema, num_columns)

    return merge_summaries(
        selected_df.mapInArrow(summarize_partition, schema), num_columns, kind
    )


def merge_summaries(
    summaries_df: DataFrame, num_columns: int, kind: type[Summary] = Moments
) -> DataFrame:
    """Merge partial summaries into at most `MERGE_GROUPS` rows per group."""
    arrow_schema = to_arrow_schema(summaries_df.schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        partials = ((row[:-1], kind.from_bytes(row[-1], num_columns)) for row in rows)
        return _merge_by_key(partials, arrow_schema, num_columns)

    keys = map(quote, summaries_df.columns[:-1])
    repartitioned_df = summaries_df.repartition(
        F.spark_partition_id() % MERGE_GROUPS, *keys
    )
    return repartitioned_df.mapInArrow(merge_partition, summaries_df.schema)


def collect_summaries(
    summaries_df: DataFrame, num_columns: int, kind: type[Summary] = Moments
) -> dict[tuple, Summary]:
    """Collect one summary per group to the driver. Only for bounded keys, like folds or months."""
    partials: dict[tuple, list[Summary]] = {}
    for *key, serialized in summaries_df.collect():
        partials.setdefault(tuple(key), []).append(
            kind.from_bytes(serialized, num_columns)
        )
    return {key: reduce(add, group) for key, group in partials.items()}


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over pairwise-complete rows."""
    names = sorted(columns)
    summaries = collect_summaries(
        summarize(df, names, kind=PairMoments), len(names), PairMoments
    )
    moments = summaries.get(()) or PairMoments.of(np.empty((0, len(names))))
    return create_local_dataframe(
        df.sparkSession,
        [
            (names[i], names[j], int(moments.rows[i, j]), moments.correlation(i, j))
            for i, j in combinations(range(len(names)), 2)
        ],
        "column_a string, column_b string, pair_rows bigint, correlation double",
    )


def _blocks_by_key(
    table: pa.Table, keys: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each group key in the table with the matrix of that group's numeric values."""
    matrix = as_matrix(table["_numbers"])
    group_ids = np.zeros(table.num_rows, np.int64)
    for key in keys:
        encoded = table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        group_ids = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    for row_indices in group_row_indices(group_ids):
        yield tuple(table[key][row_indices[0]].as_py() for key in keys), matrix[
            row_indices
        ]


def _merge_by_key(
    partials: Iterable[tuple[tuple, Summary]], schema: pa.Schema, num_columns: int
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(groups: dict[tuple, Summary]) -> pa.RecordBatch:
        rows = [
            dict(zip(schema.names, (*key, summary.to_bytes())))
            for key, summary in groups.items()
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    max_groups = max(32, _PENDING_BYTES // (24 * num_columns * num_columns))
    groups: dict[tuple, Summary] = {}
    for key, summary in partials:
        groups[key] = groups[key] + summary if key in groups else summary
        if len(groups) > max_groups:
            yield to_record_batch(groups)
            groups = {}
    if groups:
        yield to_record_batch(groups)
