"""Helpers for intermediate results: work paths, materialization, caching and local DataFrames."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapfit.functions.sql import array_literal
from gapfit.session import ARROW_BATCH_CONFIG, configured, shuffle_partitions
from gapfit.sources import filesystem

# Once a table is materialized, its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Shuffle partitions are sized for full rows, so this many key-only partitions fit in one file.
_PARTITIONS_PER_NARROW_FILE = 32


class Store(Protocol):
    """Materializes and returns an intermediate table. A `wide` table has more than keys and counts."""

    def __call__(self, df: DataFrame, wide: bool = False) -> DataFrame: ...


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="gapfit-")


def work_path(spark: SparkSession, name: str) -> str:
    """A new path ending in `name`, in this application's part of ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name a folder,
    because no other place is known to be visible to every executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_root()
    return (
        f"{root.rstrip('/')}/gapfit-{sc.applicationId}/{uuid.uuid4().hex[:12]}-{name}"
    )


def store(df: DataFrame, path: str | None = None, wide: bool = True) -> DataFrame:
    """Materialize `df` as a new Parquet table, by default in the work directory, and read it back.

    The result is computed once, gives the optimizer size statistics, and survives executor loss.
    Unless the table is `wide`, it is repartitioned first to avoid writing many small files.
    """
    spark = df.sparkSession
    path = path or work_path(spark, "table.parquet")
    if not wide:
        df = df.repartition(
            2 + shuffle_partitions(spark) // _PARTITIONS_PER_NARROW_FILE
        )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a `store` function for temporary tables, limiting disk usage in long-running jobs.

    Tables are written to a new directory that is deleted on exit. Inside the context, the session
    cleans up shuffle files after each query instead of at the next garbage collection, and sends
    rows to Python in small Arrow batches.
    """
    scratch_dir = work_path(spark, "scratch")
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        with configured(spark, _SHUFFLE_CLEANUP_CONFIG | ARROW_BATCH_CONFIG):
            yield lambda df, wide=False: store(
                df, f"{scratch_dir}/{uuid.uuid4().hex[:12]}", wide
            )
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse within the context. Lost partitions are recomputed from lineage."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate the optimizer uses to plan broadcast joins, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model weights, inlined in the query plan."""
    column_names = StructType.fromDDL(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.sql(f"SELECT inline({array_literal(records, f'struct<{schema}>')})")
