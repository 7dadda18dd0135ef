"""Shared Bronze ingestion helpers: audit columns and idempotent appends."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import rows_digest
from tillhouse.operators.lookup import lookup
from tillhouse.operators.placement import repartition_for_write
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Snapshot, Table

AUDIT_COLUMNS = ("_ingested_at", "_source_system", "_batch_id")

# Transforms source records into rows for a target table.
RowTransform = Callable[[DataFrame], DataFrame]


def audit_columns(arrived_at: Column, source_system: str) -> dict[str, Column]:
    """Return the ingestion audit columns. The batch ID is derived from the arrival time."""
    return {
        "_ingested_at": arrived_at,
        "_source_system": F.lit(source_system),
        "_batch_id": F.date_format(arrived_at, "yyyyMMdd_HHmmss"),
        "_ingestion_date": F.to_date(arrived_at),
    }


def find_missing_rows(
    existing_df: DataFrame, incoming_df: DataFrame, delivery_keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows missing from ``existing_df``, with ``EXCEPT ALL`` semantics.

    Deliveries, identified by ``delivery_keys``, are compared by digest first so that only those
    that differ are shuffled.
    """
    key = F.struct(*delivery_keys).alias("_delivery")
    existing_df = existing_df.select(*incoming_df.columns, key)
    incoming_df = incoming_df.select("*", key)

    def compute_digests(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("_delivery").agg(
            rows_digest(incoming_df.columns).alias(alias)
        )

    matched_df = materialize(
        compute_digests(incoming_df, "ours").join(
            compute_digests(existing_df, "theirs"), "_delivery"
        )
    )
    changed_df = matched_df.where(F.col("ours") != F.col("theirs"))

    def filter_deliveries(
        df: DataFrame, deliveries_df: DataFrame, how: str
    ) -> DataFrame:
        return lookup(
            df,
            {"_delivery": deliveries_df.select("_delivery")},
            incoming_df.columns,
            how,
        )

    new_df = filter_deliveries(incoming_df, matched_df, "left_anti")
    if not changed_df.isEmpty():
        source_df, target_df = (
            filter_deliveries(df, changed_df, "left_semi")
            for df in (incoming_df, existing_df)
        )
        new_df = new_df.union(source_df.exceptAll(target_df))
    return new_df.drop("_delivery")


@dataclass(frozen=True)
class Deliveries:
    """Source records that can be appended to a table idempotently.

    A delivery is identified by its ``arrived_at`` timestamp and the stored columns in ``marks``.
    It may arrive in parts: rows are compared by content and occurrence count, so duplicates within
    a part are preserved. Rows moved to the ``withdrawn`` table are not re-ingested.
    """

    records: DataFrame
    arrived_at: str
    marks: Sequence[str] = ()

    def land(
        self, table: Table, transform: RowTransform, withdrawn: Table | None = None
    ) -> int:
        """Append new rows to a Bronze table and return the number written."""
        snapshot = table.snapshot()
        existing_df = self._seen_in(
            snapshot, *([withdrawn.snapshot()] if withdrawn else [])
        )
        if existing_df is not None:
            return table.publish(self._new(existing_df, transform), keep=snapshot)
        # Repartition before adding hashes and audit columns to keep any shuffle small.
        partitioned_df = repartition_for_write(self.records, F.to_date(self.arrived_at))
        return table.publish(transform(partitioned_df), keep=snapshot, gather=False)

    def quarantine(self, table: Table, transform: RowTransform) -> int:
        """Append new bad records to a dead-letter table, skipping the write if there are none."""
        snapshot = table.snapshot()
        existing_df = self._seen_in(snapshot)
        new_df = (
            transform(self.records)
            if existing_df is None
            else self._new(existing_df, transform)
        )
        return 0 if new_df.isEmpty() else table.publish(new_df, keep=snapshot)

    def _new(self, existing_df: DataFrame, transform: RowTransform) -> DataFrame:
        return find_missing_rows(
            existing_df, transform(self.records), ["_ingested_at", *self.marks]
        )

    def _seen_in(self, *snapshots: Snapshot) -> DataFrame | None:
        """Read the partitions for these records' ingestion dates, or return None if none exist."""
        if not any(snapshot.folders for snapshot in snapshots):
            return None
        dates_df = self.records.select(
            F.to_date(self.arrived_at).alias("_ingestion_date")
        )
        partitions = snapshots[0].table.partitions_of(dates_df)
        dfs = [
            pruned.read()
            for snapshot in snapshots
            if (pruned := snapshot.only(partitions)).folders
        ]
        return reduce(DataFrame.unionByName, dfs) if dfs else None
