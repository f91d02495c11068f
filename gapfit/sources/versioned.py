"""A Parquet table that is replaced atomically by publishing a new version of it."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapfit.sources import filesystem


@dataclass(frozen=True)
class VersionedTable:
    """A table with one directory per version under `path`, committed by a ``_published`` marker.

    A job can read the current version while writing the next, and an interrupted write leaves the
    previous version active. Nothing is overwritten or deleted. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the current version number, or -1 if no version has been published."""
        version_dir = self._current_folder()
        return int(version_dir.partition("-")[0]) if version_dir else -1

    def read(self) -> DataFrame:
        """Read the current version."""
        version_dir = self._current_folder()
        if not version_dir:
            raise FileNotFoundError(f"no version has been published at {self.path}")
        schema = filesystem.read_text(self.spark, f"{self.path}/{version_dir}/_schema")
        return self.spark.read.schema(StructType.fromDDL(schema)).parquet(
            f"{self.path}/{version_dir}"
        )

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write and commit `df` as the new version of the table.

        A `version` at or below the current one is skipped, which makes replays idempotent.
        """
        current_version = self.version()
        if version is None:
            version = current_version + 1
        if version <= current_version:
            return
        version_dir = f"{version:012d}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{version_dir}")
        schema = df.schema.toNullable().toDDL()
        filesystem.create_text_file(
            self.spark, f"{self.path}/{version_dir}/_schema", schema
        )
        filesystem.create_text_file(self.spark, f"{self.path}/_published/{version_dir}")

    def _current_folder(self) -> str | None:
        return filesystem.get_last_entry_name(self.spark, f"{self.path}/_published")
