"""Row-level inserts, updates and deletes that rewrite only the affected partitions."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.in_place import filter_in_place
from tillhouse.operators.placement import repartition_for_write
from tillhouse.operators.skew import is_broadcastable
from tillhouse.storage.scratch import materialize, materialize_with_metrics
from tillhouse.storage.table import Partition, Snapshot, Table


def upsert(
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    *,
    ties_replace: bool = False,
    keep_stored: Sequence[str] = (),
    notes: Mapping[str, Any] | None = None,
    versions: DataFrame | None = None,
) -> dict[str, int]:
    """Insert new keys, and replace existing rows with incoming rows of greater ``precedence``.

    Both sides must have unique, non-null keys. An updated row keeps its ``keep_stored`` columns,
    and moves if its partition value changes. Only partitions with updated rows are rewritten; the
    others are read only for the columns named here. Returns the inserted and updated row
    counts.

    If ``incoming`` is already clustered by partition, pass ``versions``: a DataFrame that yields
    exactly its keys and precedence on every read. Only that is shuffled for the comparison, and
    ``incoming`` avoids a shuffle as long as the matching existing versions can be broadcast.
    """
    snapshot = table.snapshot()
    gather = versions is None
    if not snapshot.folders:
        return {
            "inserted": table.publish(incoming, snapshot, notes, gather=gather),
            "updated": 0,
        }

    version = F.struct(*precedence)
    stored_version = F.col("_stored.precedence")
    stored_struct = F.struct(
        version.alias("precedence"), table.partition().alias("partition"), *keep_stored
    )
    candidates = incoming if versions is None else versions.select(*keys, *precedence)
    existing = prefilter_by_keys(
        snapshot.read().select(*keys, stored_struct.alias("_stored")),
        candidates.select(*keys),
    )

    is_new = F.col("_stored").isNull()
    is_update = ~is_new & (
        version >= stored_version if ties_replace else version > stored_version
    )
    joined, metrics = materialize_with_metrics(
        candidates.join(existing, list(keys), "left"),
        keep=is_new | is_update if versions is None else ~is_new,
        inserted=F.count_if(is_new),
        updated=F.count_if(is_update),
        outdated=F.collect_set(F.when(is_update, F.col("_stored.partition"))),
    )
    changes = joined
    if versions is not None:
        matched = joined.select(*keys, "_stored")
        changes = incoming.join(matched, list(keys), "left").where(is_new | is_update)
        gather = not is_broadcastable(matched)
    preserved_cols = {
        name: F.when(is_new, F.col(name)).otherwise(F.col("_stored")[name])
        for name in keep_stored
    }
    affected_partitions = set(map(tuple, metrics.pop("outdated")))
    updated_keys = joined.where(is_update).select(*keys)
    if affected_partitions and not is_broadcastable(updated_keys):
        # Spark's size estimate includes the filtered-out rows. The updated keys are often few.
        updated_keys = materialize(updated_keys)
    insert_rows = changes.withColumns(preserved_cols).drop("_stored")
    delete_and_insert(
        snapshot, affected_partitions, updated_keys, insert_rows, notes, gather=gather
    )
    return metrics


def update_rows(snapshot: Snapshot, updates: DataFrame, keys: Sequence[str]) -> None:
    """Replace existing rows with ``updates``, which must not change partition."""
    if affected_partitions := snapshot.table.partitions_of(updates):
        delete_and_insert(snapshot, affected_partitions, updates.select(*keys), updates)


def insert_missing_rows(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    notes: Mapping[str, Any] | None = None,
) -> int:
    """Append the rows whose key is not in the table, and return the number inserted."""
    snapshot = table.snapshot()
    if snapshot.folders:
        existing_keys = prefilter_by_keys(
            snapshot.read().select(*keys), df.select(*keys)
        )
        new_rows = df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
        return table.publish(new_rows, keep=snapshot, notes=notes)
    if table.partition_by:
        df = repartition_for_write(df, F.hash(*table.partition_by))
    return table.publish(df, keep=snapshot, notes=notes, gather=False)


def prefilter_by_keys(existing: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to ``keys`` if they can be broadcast, to avoid shuffling all of it."""
    if is_broadcastable(keys) and not is_broadcastable(existing):
        return existing.join(keys, keys.columns, "left_semi")
    return existing


def delete_and_insert(
    snapshot: Snapshot,
    partitions: set[Partition],
    delete_keys: DataFrame,
    insert_rows: DataFrame,
    notes: Mapping[str, Any] | None = None,
    *,
    gather: bool = True,
) -> None:
    """Delete ``delete_keys`` from the given partitions and insert ``insert_rows``.

    Retained rows are copied from file to file. ``gather`` rebalances inserted rows by partition.
    """

    def exclude_deleted(df: DataFrame) -> DataFrame:
        return df.join(delete_keys, delete_keys.columns, "left_anti")

    table = snapshot.table
    affected = snapshot.only(partitions)
    existing = affected.read()
    retained = (
        exclude_deleted(existing)
        if is_broadcastable(delete_keys)
        else filter_in_place(existing, exclude_deleted)
    )
    if gather and table.partition_by:
        insert_rows = insert_rows.hint("rebalance", *table.partition_by)
    merged = retained.unionByName(insert_rows).select(*snapshot.schema.names)
    table.publish(merged, keep=snapshot.without(affected), notes=notes, gather=False)
