"""Downstream task for the website clickstream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.lake import Lake
from tillhouse.storage.progress import get_pending_changes

# Deduplication key: rows that match on these columns are the same event.
EVENT_KEY_COLUMNS = ("event_id", "ts", "user_id", "event_type")


def aggregate_hourly_activity(events_df: DataFrame) -> DataFrame:
    """Count deduplicated events and distinct visitors by hour and event type."""
    event_type = F.coalesce("event_type", F.lit("unknown")).alias("event_type")
    return (
        events_df.select(*EVENT_KEY_COLUMNS)
        .distinct()
        .groupBy(_hour_start(), event_type)
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("visitors"),
        )
    )


def publish_site_activity(lake: Lake) -> None:
    """Recompute the hours that have new events, reading only their date partitions from Bronze."""
    pending = get_pending_changes(lake.bronze_events, lake.site_activity)
    if not pending:
        return
    snapshot = lake.site_activity.snapshot()
    events_df = pending.source.only(pending.changed_partitions()).read()
    if snapshot.version:
        # Safe to broadcast: at most 24 rows per date partition written by the batch.
        hours_df = F.broadcast(pending.added.read().select(_hour_start()).distinct())
        affected_df = events_df.select("*", _hour_start()).join(
            hours_df, "hour_start", "left_semi"
        )
        unchanged_df = snapshot.read().join(hours_df, "hour_start", "left_anti")
        counts_df = unchanged_df.unionByName(aggregate_hourly_activity(affected_df))
    else:
        counts_df = aggregate_hourly_activity(events_df)
    lake.site_activity.publish(counts_df, keep=snapshot.only(()), notes=pending.notes)


def _hour_start() -> Column:
    return F.date_trunc("hour", "ts").alias("hour_start")
