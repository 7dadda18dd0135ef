"""Streaming feed definitions and their target tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.bronze.customers import parsed_customers
from tillhouse.bronze.landing import RowTransform, audit_columns
from tillhouse.bronze.orders import invalid_orders, valid_orders
from tillhouse.functions.parsing import read_timestamp
from tillhouse.storage.lake import Lake
from tillhouse.storage.table import Table


@dataclass(frozen=True)
class Feed:
    """Configuration for transforming a stream's records into table rows.

    Attributes:
        layout: the name of the source schema.
        time: the timestamp column whose date partitions the Bronze table.
        tables: returns a lake's Bronze table and dead-letter table for this feed.
        good_rows: builds the rows for the Bronze table.
        bad_rows: builds the rows for the dead-letter table.
        stamp: adds processing-time columns to both Bronze and dead-letter rows.
    """

    layout: str
    time: str
    tables: Callable[[Lake], tuple[Table, Table]]
    good_rows: RowTransform
    bad_rows: RowTransform
    stamp: RowTransform = lambda df: df


def undated_edits(records: DataFrame) -> DataFrame:
    """Return CRM records with no valid edit time for the history. Bronze still retains them."""
    return records.where(read_timestamp("last_updated", separator="T").isNull())


def timed_events(events: DataFrame) -> DataFrame:
    """Return the Bronze rows for click events that have a timestamp."""
    return events.where(F.col("ts").isNotNull()).withColumn(
        "event_date", F.to_date("ts")
    )


def untimed_events(events: DataFrame) -> DataFrame:
    """Return the dead-letter rows for click events that have no timestamp."""
    return events.where(F.col("ts").isNull())


def _add_audit_columns(events: DataFrame) -> DataFrame:
    return events.withColumns(audit_columns(F.current_timestamp(), "clickstream"))


ORDERS_FEED = Feed(
    layout="order_feed",
    time="delivered_at",
    tables=lambda lake: (lake.bronze_orders, lake.rejected_orders),
    good_rows=valid_orders,
    bad_rows=invalid_orders,
)
CUSTOMERS_FEED = Feed(
    layout="crm_customers",
    time="fetched_at",
    tables=lambda lake: (lake.bronze_customers, lake.undated_customer_edits),
    good_rows=parsed_customers,
    bad_rows=undated_edits,
)
EVENTS_FEED = Feed(
    layout="events",
    time="ts",
    tables=lambda lake: (lake.bronze_events, lake.rejected_events),
    good_rows=timed_events,
    bad_rows=untimed_events,
    stamp=_add_audit_columns,
)
