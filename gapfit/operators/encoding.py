"""Encode categorical columns as indexes and vectors, and decode indexes back into labels.

The results match ``StringIndexer``, ``OneHotEncoder``, ``VectorAssembler`` and ``IndexToString``.
However, the label dictionary is a lookup table rather than an in-memory list, so column
cardinality is unlimited, and nulls pass through instead of failing the job.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.functions.sql import (
    array_literal,
    array_of,
    literal,
    quote,
    with_expressions,
)
from gapfit.operators.columns import unpivot_expressions, name_at_position
from gapfit.operators.frequencies import value_counts
from gapfit.operators.joins import HOT_KEY_SHARE, join_on_key
from gapfit.operators.windows import running_total
from gapfit.sources.workspace import store

UNSEEN_POLICIES = ("null", "keep", "skip", "error")


def learn_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null values from 0 by descending frequency, then by string value.

    The dictionary has ``column_name``, ``label``, ``label_index`` and the column's ``label_count``.
    """
    counts_df = store(value_counts(df, columns, as_text=True))
    sort_order = [F.desc("row_count"), F.asc("value")]
    return running_total(counts_df, "column_name", sort_order, F.lit(1)).selectExpr(
        "column_name",
        "value AS label",
        "INT(running_total - 1) AS label_index",
        "INT(group_total) AS label_count",
    )


def index_labels(
    df: DataFrame,
    dictionary: DataFrame,
    column: str,
    output_column: str,
    unseen: str = "null",
) -> DataFrame:
    """Append the label index of `column` as `output_column`; a null value gets a null index.

    `unseen` sets the policy for values not in the dictionary: assign a ``null`` index, ``keep``
    them under the first unused index, ``skip`` their rows, or raise an ``error``.
    """
    if unseen not in UNSEEN_POLICIES:
        raise ValueError(f"unseen must be one of {UNSEEN_POLICIES}, not {unseen!r}")
    joined_df = _join_label_index(df, dictionary, column)
    is_unseen = "_index IS NULL AND _label IS NOT NULL"
    fallback = "NULL"
    if unseen == "skip":
        joined_df = joined_df.where(f"NOT ({is_unseen})")
    elif unseen == "keep":
        fallback = literal(_column_dictionary(dictionary, column).count())
    elif unseen == "error":
        fallback = (
            f"raise_error(concat({literal(f'unseen label in {column}: ')}, _label))"
        )
    indexed_df = with_expressions(
        joined_df, {output_column: f"IF({is_unseen}, {fallback}, _index)"}
    )
    return indexed_df.drop("_label", "_index", "_count")


def one_hot_labels(
    df: DataFrame,
    dictionary: DataFrame,
    column: str,
    index_column: str,
    vector_column: str,
) -> DataFrame:
    """Append a column's label index and one-hot vector; the last label encodes as all zeros."""
    padded = (
        "concat(array_repeat(0D, _index), array(1D), array_repeat(0D, _count - _index))"
    )
    output_exprs = {
        index_column: "_index",
        vector_column: f"slice({padded}, 1, _count - 1)",
    }
    encoded_df = with_expressions(
        _join_label_index(df, dictionary, column), output_exprs
    )
    return encoded_df.drop("_label", "_index", "_count")


def decode_labels(
    df: DataFrame,
    dictionary: DataFrame,
    column: str,
    index_column: str,
    output_types: Mapping[str, str],
) -> DataFrame:
    """Decode `index_column` into the labels of `column`; unknown indexes decode to null.

    `output_types` maps the name of each appended column to the SQL type its label is cast to.
    """
    label_exprs = [
        f"CAST(_label AS {dtype}) AS {quote(name)}"
        for name, dtype in output_types.items()
    ]
    lookup_df = _column_dictionary(dictionary, column).selectExpr(
        "_index", *label_exprs
    )
    keyed_df = df.selectExpr("*", f"INT({quote(index_column)}) AS _index")
    return join_on_key(keyed_df, lookup_df, "_index", "left").drop("_index")


def learn_code_widths(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the vector width of each integer column: its maximum code, floored at 0."""
    max_codes = df.selectExpr(
        *(f"greatest(max({quote(name)}), 0)" for name in columns)
    ).first()
    return dict(zip(columns, max_codes))


def one_hot_codes(
    df: DataFrame, widths: Mapping[str, int], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key and column with the ``hot_position`` of its sparse one-hot vector.

    The position equals the code, and a code equal to the width encodes as all zeros. Negative
    and larger codes have a null position and ``is_valid`` set to false.
    """
    key_columns = [quote(key) for key in keys]
    codes_df = unpivot_expressions(df, map(quote, widths), *key_columns).selectExpr(
        *key_columns,
        name_at_position(list(widths)),
        "value AS code",
        f"{array_literal(list(widths.values()), 'int')}[position] AS width",
    )
    return codes_df.selectExpr(
        "*",
        "IF(code >= 0 AND code < width, code, NULL) AS hot_position",
        "coalesce(code >= 0 AND code <= width, FALSE) AS is_valid",
    )


def assemble_features(
    df: DataFrame, widths: Mapping[str, int], numeric_columns: Sequence[str]
) -> DataFrame:
    """Append a sparse vector with a one-hot block per code column, then the numeric features.

    The vector is stored as ``vector_size`` and the ascending ``positions`` of its non-zero
    ``entries``. Impute missing values first: any that remain are treated as zero.
    """
    *offsets, numeric_offset = accumulate(widths.values(), initial=0)
    vector_size = numeric_offset + len(numeric_columns)
    positions = [
        f"{offset} + INT({quote(name)})" for offset, name in zip(offsets, widths)
    ]
    positions += map(str, range(numeric_offset, vector_size))
    indicators = [
        f"{quote(name)} BETWEEN 0 AND {width - 1}" for name, width in widths.items()
    ]
    entries = array_of(
        f"DOUBLE({value})" for value in [*indicators, *map(quote, numeric_columns)]
    )
    is_nonzero = "(_item, _at) -> nanvl(_entries[_at], 0) != 0"
    return df.selectExpr("*", f"{entries} AS _entries").selectExpr(
        "* EXCEPT (_entries)",
        f"INT({vector_size}) AS vector_size",
        f"filter({array_of(positions)}, {is_nonzero}) AS positions",
        f"filter(_entries, {is_nonzero}) AS entries",
    )


def _column_dictionary(dictionary: DataFrame, column: str) -> DataFrame:
    """Materialize one column's dictionary entries so that joins are planned on their actual size."""
    filtered_df = dictionary.where(f"column_name = {literal(column)}")
    lookup_df = filtered_df.selectExpr(
        "label AS _label", "label_index AS _index", "label_count AS _count"
    )
    return store(lookup_df)


def _join_label_index(df: DataFrame, dictionary: DataFrame, column: str) -> DataFrame:
    labelled_df = df.selectExpr("*", f"STRING({quote(column)}) AS _label")
    lookup_df = _column_dictionary(dictionary, column)

    def get_hot_keys() -> list[str]:
        return [
            row._label
            for row in lookup_df.where(f"_index < {1 / HOT_KEY_SHARE}").collect()
        ]

    return join_on_key(labelled_df, lookup_df, "_label", "left", get_hot_keys)
