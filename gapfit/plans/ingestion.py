"""Load transaction CSV lines as typed rows and quarantine invalid lines with a reason."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gapfit.presets import SALE_DATE
from gapfit.sources.lines import LINE_KEY, validate_lines
from gapfit.sources.tables import TRANSACTIONS_SCHEMA
from gapfit.sources.versioned import VersionedTable

OUTCOME_COLUMN = "outcome"


@dataclass(frozen=True)
class LoadedLines:
    """Ingested lines, partitioned by outcome so that reading one partition prunes the other."""

    lines: DataFrame

    def accepted(self) -> DataFrame:
        """Return the typed transactions with their source file and line."""
        accepted_df = self.lines.where(f"{OUTCOME_COLUMN} = 'accepted'")
        return accepted_df.drop(OUTCOME_COLUMN, "status", "line_text")

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection reason."""
        quarantined_df = self.lines.where(f"{OUTCOME_COLUMN} = 'quarantined'")
        return quarantined_df.select(*LINE_KEY, "status", "line_text")


def validate_transaction_lines(lines: DataFrame) -> DataFrame:
    """Validate a batch or stream of lines, retaining the raw text only for rejected lines."""
    return validate_lines(
        lines, TRANSACTIONS_SCHEMA, {SALE_DATE: "bad_date"}
    ).selectExpr(
        "* EXCEPT (line_text)",
        "IF(status = 'ok', NULL, line_text) AS line_text",
        f"IF(status = 'ok', 'accepted', 'quarantined') AS {OUTCOME_COLUMN}",
    )


def load_transactions(lines: DataFrame, path: str) -> LoadedLines:
    """Publish accepted and quarantined lines together. Reruns overwrite both idempotently."""
    table = VersionedTable(lines.sparkSession, path)
    table.publish(validate_transaction_lines(lines), partition_by=[OUTCOME_COLUMN])
    return LoadedLines(table.read())
