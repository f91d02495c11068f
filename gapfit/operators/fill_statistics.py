"""Imputation statistics that are fitted on one DataFrame and can be applied to any other."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapfit.operators.columns import existing_columns
from gapfit.operators.draws import fill_weighted, learn_distributions
from gapfit.operators.fills import fill_constants, learn_means
from gapfit.session import run_concurrently
from gapfit.sources import filesystem
from gapfit.sources.workspace import work_path


@dataclass(frozen=True)
class FillStatistics:
    """Means and distributions from a training period, for imputing test data without leakage."""

    means: dict[str, float | None]
    categorical: list[str]
    distributions: DataFrame

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric_columns: Sequence[str],
        categorical_columns: Sequence[str],
        path: str | None = None,
    ) -> FillStatistics:
        """Compute the statistics and save them to a new directory, by default in the workspace."""
        spark = df.sparkSession
        path = path or work_path(spark, "statistics")
        means, distributions = run_concurrently(
            spark,
            partial(learn_means, df, numeric_columns),
            partial(
                learn_distributions,
                df,
                categorical_columns,
                f"{path}/distributions.parquet",
            ),
        )
        metadata = {"means": means, "categorical": list(categorical_columns)}
        filesystem.create_text_file(
            spark, f"{path}/columns.json", json.dumps(metadata, indent=2)
        )
        return cls(**metadata, distributions=distributions)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FillStatistics:
        """Load the statistics saved by `learn`."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/columns.json"))
        return cls(
            **metadata,
            distributions=spark.read.parquet(f"{path}/distributions.parquet"),
        )

    def fill(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Impute categorical columns with draws seeded by `keys`, and numeric ones with means."""
        filled_df = fill_weighted(
            df, existing_columns(df, self.categorical), keys, self.distributions
        )
        return fill_constants(filled_df, self.means)
