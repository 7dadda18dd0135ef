"""Downstream task for the CRM stream.

Each micro-batch appends a new history revision for only the customers it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.gold.customer_history import build_versions_by_event_time
from tillhouse.operators.lookup import lookup
from tillhouse.silver.customers import RECORD_ORDER
from tillhouse.storage.lake import Lake
from tillhouse.storage.progress import get_pending_changes
from tillhouse.storage.scratch import materialize

# Number of hash buckets. All of a customer's records are stored in the same bucket.
CUSTOMER_BUCKETS = 64


def update_customer_history(lake: Lake) -> None:
    """Recompute the version history of customers with new records.

    A late record can split a version or turn a no-op edit into a real change, so the history is
    rebuilt from all of these customers' records rather than from their stored versions.
    """
    _bucket_by_customer(lake)
    table = lake.customer_revisions
    pending = get_pending_changes(lake.customer_edits, table)
    if not pending:
        return
    snapshot = table.snapshot()
    records_df = pending.source.only(pending.changed_partitions()).read()
    if snapshot.version:
        changed_ids = {
            "customer_id": materialize(
                pending.added.read().select("customer_id").distinct()
            )
        }
        records_df = lookup(records_df, changed_ids, RECORD_ORDER, "left_semi")
    revised_df = build_versions_by_event_time(records_df).withColumn(
        "revision", F.lit(snapshot.version)
    )
    table.publish(revised_df, keep=snapshot, notes=pending.notes)


def read_customer_history(lake: Lake) -> DataFrame:
    """Return the latest revision of each customer's version history."""
    revisions_df = lake.customer_revisions.read()
    revision = F.col("revision")
    latest_df = (
        revisions_df.where(revision > 0)
        .groupBy("customer_id")
        .agg(F.max(revision).alias("last"))
    )
    joined_df = lookup(
        revisions_df, {"customer_id": materialize(latest_df)}, ["version", "revision"]
    )
    return joined_df.where(revision == F.zeroifnull("last")).drop("revision", "last")


def compact_customer_history(lake: Lake) -> int:
    """Rewrite the history without superseded revisions and return the number of rows written."""
    snapshot = lake.customer_revisions.snapshot()
    if len(snapshot.folders) < 2:
        return 0
    history_df = read_customer_history(lake).withColumn("revision", F.lit(0))
    return snapshot.table.publish(history_df, keep=snapshot.only(()))


def _bucket_by_customer(lake: Lake) -> None:
    """Copy new records into customer buckets for lookup, as Bronze is partitioned by arrival date."""
    if pending := get_pending_changes(lake.bronze_customers, lake.customer_edits):
        bucket = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).alias(
            "customer_bucket"
        )
        records_df = pending.new_rows().select("customer_id", *RECORD_ORDER, bucket)
        lake.customer_edits.append(records_df, pending.notes)
