"""Helpers for keying, ordering, joining and updating the rows of a document table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ID = 2**63 - 1


def row_key() -> Column:
    """Return a non-null hash key that identifies a row by its id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text", F.isnull("text"))


def dedup_priority(id_column: str = "doc_id") -> Column:
    """Return the sort key that selects which duplicate to keep: ascending id, nulls last."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_annotations(
    df: DataFrame, annotations: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow annotation table, with one row per key, to documents or their shingles.

    Uses a shuffle hash join regardless of data size. Annotations grow with the corpus, so they are
    not broadcast, and a hash join avoids sorting.
    """
    return df.join(annotations.hint("shuffle_hash"), join_key, how)


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` and, if the ``n_chars`` column exists, recompute it for changed rows."""
    updates = {"text": new_text}
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        unchanged = new_text.eqNullSafe(F.col("text"))
        updates["n_chars"] = F.when(unchanged, F.col("n_chars")).otherwise(length)
    return docs.withColumns(updates)
