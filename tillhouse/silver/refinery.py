"""Full and incremental loads from a Bronze table into its Silver table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.operators.upsert import upsert
from tillhouse.session import run_concurrently
from tillhouse.storage.progress import PendingChanges, get_pending_changes
from tillhouse.storage.table import Table

PROCESSING_METADATA_COLUMNS = ("_processed_at", "_silver_batch_id")

# Numbers of the run that first inserted a row's key and the run that wrote its current values.
RUN_COLUMNS = ("first_run", "last_run")


def add_processing_metadata(df: DataFrame, batch_id: str) -> DataFrame:
    """Add the processing timestamp and batch ID columns."""
    return df.withColumns(
        dict(zip(PROCESSING_METADATA_COLUMNS, (F.current_timestamp(), F.lit(batch_id))))
    )


@dataclass(frozen=True)
class Refinery:
    """A Bronze-to-Silver load. Full and incremental runs can be mixed freely.

    ``refine`` transforms any set of Bronze rows into one Silver row per ``key``. On upsert, the
    row with the greater ``precedence`` wins, which must be the row ``refine`` would choose. Set
    ``lays_out`` if ``refine`` already partitions its output like Silver, to skip a repartition.
    """

    bronze: Table
    silver: Table
    refine: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    precedence: Sequence[str]
    lays_out: bool = False

    def rebuild(self, batch_id: str) -> Report:
        """Overwrite Silver with a full refresh from Bronze."""
        pending = get_pending_changes(self.bronze, self.silver)
        bronze_df = pending.source.read()
        commit_metadata = self._notes(pending, batch_id)
        silver_df = self._silver_rows(bronze_df, batch_id, commit_metadata["runs"])
        rows_read, rows_written = run_concurrently(
            bronze_df.sparkSession,
            bronze_df.count,
            lambda: self.silver.replace(
                silver_df, commit_metadata, gather=not self.lays_out
            ),
        )
        return report(
            self.silver.name,
            rows_read=rows_read,
            rows_written=rows_written,
            rows_dropped=rows_read - rows_written,
        )

    def catch_up(self, batch_id: str, before: date | None = None) -> Report:
        """Upsert unprocessed Bronze rows, with ``before`` as an optional ingestion date cutoff.

        Only those rows are read. The run is a no-op if nothing is pending.
        """
        pending = get_pending_changes(self.bronze, self.silver, before)
        if not pending:
            return report(self.silver.name, inserted=0, updated=0)
        commit_metadata = self._notes(pending, batch_id)
        updates_df = self._silver_rows(
            pending.added.read(), batch_id, commit_metadata["runs"]
        )
        counts = upsert(
            self.silver,
            updates_df,
            self.key,
            self.precedence,
            keep_stored=["first_run"],
            notes=commit_metadata,
            versions=updates_df if self.lays_out else None,
        )
        return report(self.silver.name, **counts)

    def _notes(self, pending: PendingChanges, batch_id: str) -> dict[str, Any]:
        """Build the commit metadata. A batch retried on the same input keeps its run number."""
        last_metadata = self.silver.snapshot().notes
        is_retry = not pending and last_metadata.get("batch_id") == batch_id
        run_number = last_metadata.get("runs", 0) + (0 if is_retry else 1)
        return {**pending.notes, "runs": run_number, "batch_id": batch_id}

    def _silver_rows(
        self, bronze_df: DataFrame, batch_id: str, run_number: int
    ) -> DataFrame:
        df = self.refine(bronze_df).withColumns(
            dict.fromkeys(RUN_COLUMNS, F.lit(run_number))
        )
        return add_processing_metadata(df, batch_id)
