"""Exactly-once streaming sinks that keep a table up to date.

The checkpoint is stored inside the table directory, so the two cannot get out of sync, and a job
recreated on the same directory resumes where it stopped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gapfit.session import configured
from gapfit.sources.versioned import VersionedTable

# Use RocksDB for state that grows with the stream and must therefore stay off the JVM heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming write that has not started yet, with a `read` function for its output table.

    `settings` apply only to this job, because a query copies the session config when it starts.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query with an optional trigger, such as ``processingTime="1 minute"``."""
        with configured(self.spark, self.settings):
            return (self.writer.trigger(**trigger) if trigger else self.writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def append_rows(
    stream_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append to a Parquet table whose metadata log exposes each batch to readers exactly once."""
    spark = stream_df.sparkSession
    writer = (
        _checkpointed_writer(stream_df, path)
        .format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    return StreamJob(
        spark, writer, lambda: spark.read.schema(stream_df.schema).parquet(path)
    )


def publish_aggregate(aggregate_df: DataFrame, path: str) -> StreamJob:
    """Publish a streaming aggregate as a new version of a `VersionedTable` after each batch."""
    table = VersionedTable(aggregate_df.sparkSession, path)
    # Republish replayed batches, because the state store only commits when the output is consumed.
    writer = _checkpointed_writer(aggregate_df, path).foreachBatch(
        lambda batch_df, _: table.publish(batch_df)
    )
    read = _make_table_reader(table, lambda: _empty_dataframe_like(aggregate_df))
    return StreamJob(table.spark, writer.outputMode("complete"), read)


def fold_batches(
    stream_df: DataFrame,
    path: str,
    update: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> StreamJob:
    """Merge each micro-batch into a `VersionedTable` with ``update(current_df, batch_df)``.

    `current_df` is None for the first batch. `update` runs as a batch job, so its joins can handle
    skewed keys, unlike a join upstream of a streaming aggregation. The batch ID is used as the
    table version, so replayed batches are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch_df.sparkSession, path)
        version = table.version()
        if version < batch_id:
            table.publish(
                update(table.read() if version >= 0 else None, batch_df), batch_id
            )

    spark = stream_df.sparkSession
    read = _make_table_reader(
        VersionedTable(spark, path),
        lambda: update(None, _empty_dataframe_like(stream_df)),
    )
    return StreamJob(
        spark, _checkpointed_writer(stream_df, path).foreachBatch(process_batch), read
    )


def _make_table_reader(
    table: VersionedTable, default_factory: Callable[[], DataFrame]
) -> Callable[[], DataFrame]:
    """Return a table reader that falls back to the empty-input result until a version exists."""
    return lambda: table.read() if table.version() >= 0 else default_factory()


def _empty_dataframe_like(stream_df: DataFrame) -> DataFrame:
    null_columns = (
        F.lit(None).cast(column.dataType).alias(column.name)
        for column in stream_df.schema
    )
    return stream_df.sparkSession.range(0).select(*null_columns)


def _checkpointed_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
