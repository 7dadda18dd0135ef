"""Track source table changes that a target table has not yet processed."""

from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.table import Partition, Snapshot, Table

INITIAL_PROGRESS = {"version": 0, "before": None}


@dataclass(frozen=True)
class PendingChanges:
    """The changes to a source table since the target table's last load.

    The target commits ``notes`` with its rows, so data and progress are updated atomically.
    An instance is falsy if the target has already processed these changes.
    """

    source: Snapshot
    added: Snapshot
    dropped: Snapshot
    notes: dict[str, Any]
    is_new: bool

    def __bool__(self) -> bool:
        return self.is_new

    def new_rows(self) -> DataFrame:
        """Return the added rows, excluding those only rewritten by compaction."""
        added_df = self.added.read()
        return (
            added_df.exceptAll(self.dropped.read())
            if self.dropped.folders
            else added_df
        )

    def signed_rows(self) -> DataFrame:
        """Return added rows with ``sign`` 1 and removed rows with ``sign`` -1.

        A row rewritten unchanged appears with both signs, so it cancels out in sums.
        """
        added_df = self.added.read()
        removed_df = self.dropped.read() if self.dropped.folders else None
        signed_df = added_df.withColumn("sign", F.lit(1))
        return (
            signed_df
            if removed_df is None
            else signed_df.unionByName(removed_df.withColumn("sign", F.lit(-1)))
        )

    def changed_partitions(self) -> set[Partition]:
        """Return the source partitions with added or removed rows."""
        return self.added.partitions() | self.dropped.partitions()


def get_pending_changes(
    source: Table, target: Table, before: date | None = None
) -> PendingChanges:
    """Diff the source against the version the target last processed, using metadata only.

    For a date-partitioned source, ``before`` is an exclusive cutoff that defers the remaining
    dates to another run. Late-arriving rows in already processed partitions are still included.
    """
    progress = target.snapshot().notes.get(source.name, INITIAL_PROGRESS)
    processed = source.snapshot(progress["version"]).where(
        lambda p: _is_before_cutoff(p, progress["before"])
    )

    cutoff = before and str(before)
    if not all(
        _is_before_cutoff(partition, cutoff) for partition in processed.partitions()
    ):
        # An earlier run is being replayed. Keep the stored cutoff so progress is not rolled back.
        cutoff = progress["before"]
    current = source.snapshot().where(
        lambda partition: _is_before_cutoff(partition, cutoff)
    )
    new_progress = {"version": current.version, "before": cutoff}
    return PendingChanges(
        current,
        current.without(processed),
        processed.without(current),
        {source.name: new_progress},
        new_progress != progress,
    )


def _is_before_cutoff(partition: Partition, cutoff: str | None) -> bool:
    return cutoff is None or partition[0] < cutoff
