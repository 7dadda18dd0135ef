"""Validate order records, load valid ones into Bronze and quarantine the rest with a reason.

``records`` holds the order fields as strings, plus the ``file_name`` and ``delivered_at`` of each
record's delivery.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.bronze.landing import AUDIT_COLUMNS, Deliveries, audit_columns
from tillhouse.functions.hashing import fingerprint, rows_digest
from tillhouse.functions.parsing import read_integer, read_price, read_timestamp
from tillhouse.operators.lookup import lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import read_extract
from tillhouse.sources.schemas import ORDER_FIELDS
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize

SOURCE_SYSTEM = "orders_csv"
REQUIRED_FIELDS = ("order_id", "order_date", "product_id", "quantity", "unit_price")


def order_validation_rules() -> dict[str, Column]:
    """Return the conditions a record must meet, in evaluation order, keyed by reject reason."""
    return {
        **{f"missing_{name}": F.col(name).isNotNull() for name in REQUIRED_FIELDS},
        "bad_quantity": read_integer("quantity") > 0,
        "bad_unit_price": read_price("unit_price") >= 0,
        "bad_order_date": read_timestamp("order_date").isNotNull(),
    }


def reject_reason(waive: Collection[str] = ()) -> Column:
    """Return the name of the first failed rule, or null. Rules listed in ``waive`` are skipped."""
    rules = order_validation_rules()
    if unknown := set(waive) - set(rules):
        raise ValueError(f"there are no such rules to waive: {sorted(unknown)}")
    failures = [
        F.when(~condition.eqNullSafe(True), name)
        for name, condition in rules.items()
        if name not in waive
    ]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def valid_orders(records: DataFrame, waive: Collection[str] = ()) -> DataFrame:
    """Return Bronze rows for the records that pass validation."""
    return _with_audit_columns(records.where(reject_reason(waive).isNull())).select(
        *ORDER_FIELDS,
        *AUDIT_COLUMNS,
        "_file_name",
        fingerprint(ORDER_FIELDS).alias("_row_hash"),
        "_ingestion_date",
    )


def invalid_orders(records: DataFrame, waive: Collection[str] = ()) -> DataFrame:
    """Return dead-letter rows for the records that fail validation, including duplicates."""
    flagged_df = records.withColumn("_reject_reason", reject_reason(waive))
    return _with_audit_columns(
        flagged_df.where(F.col("_reject_reason").isNotNull())
    ).select(
        *ORDER_FIELDS, "_reject_reason", *AUDIT_COLUMNS, "_file_name", "_ingestion_date"
    )


def corrupt_orders(records: DataFrame) -> DataFrame:
    """Return dead-letter rows holding the raw text of CSV records with the wrong field count."""
    return _with_audit_columns(records.where(F.col("corrupt_text").isNotNull())).select(
        "corrupt_text", *AUDIT_COLUMNS, "_file_name", "_ingestion_date"
    )


def filter_by_delivery_date(records: DataFrame, day: date) -> DataFrame:
    """Return records delivered on ``day``, using a timestamp range for predicate pushdown."""
    start = datetime.combine(day, time(tzinfo=UTC))
    delivered_at = F.col("delivered_at")
    return records.where(
        (delivered_at >= start) & (delivered_at < start + timedelta(days=1))
    )


def order_deliveries(records: DataFrame) -> Deliveries:
    """Wrap order records as deliveries keyed by delivery time and file name."""
    return Deliveries(records, "delivered_at", ["_file_name"])


def load_orders(lake: Lake, records: DataFrame, waive: Collection[str] = ()) -> Report:
    """Append records to Bronze orders or a dead-letter table, skipping already loaded deliveries.

    CSV input has a ``corrupt_text`` column; records where it is set are quarantined as raw text.
    """
    corrupt_count, well_formed_df = 0, records
    if "corrupt_text" in records.columns:
        # Materialize because parsing is expensive and the result feeds three tables.
        records = _with_first_delivery_time(lake, materialize(records))
        corrupt_count = order_deliveries(records).quarantine(
            lake.corrupt_orders, corrupt_orders
        )
        well_formed_df = records.where(F.col("corrupt_text").isNull())
    deliveries = order_deliveries(well_formed_df)
    select_valid = partial(valid_orders, waive=waive)
    read_count, valid_count, invalid_count = run_concurrently(
        lake.spark,
        records.count,
        lambda: deliveries.land(
            lake.bronze_orders, select_valid, lake.withdrawn_orders
        ),
        lambda: deliveries.quarantine(
            lake.rejected_orders, partial(invalid_orders, waive=waive)
        ),
    )
    return report(
        "bronze orders",
        records_read=read_count,
        records_valid=valid_count,
        records_invalid=invalid_count,
        records_corrupt=corrupt_count,
        records_loaded_before=read_count - valid_count - invalid_count - corrupt_count,
    )


def load_order_extract(
    lake: Lake,
    input_path: str,
    execution_date: date | None = None,
    waive: Collection[str] = (),
) -> Report:
    """Load a Parquet extract of order records, optionally filtered to one delivery date."""
    records = read_extract(lake.spark, input_path, "order_feed")
    if execution_date:
        records = filter_by_delivery_date(records, execution_date)
    return load_orders(lake, records, waive)


def _with_first_delivery_time(lake: Lake, records: DataFrame) -> DataFrame:
    """Set ``delivered_at`` to when a file with the same name and content was first seen.

    This prevents a file left in, or copied again to, the landing folder from counting as a new
    delivery and overriding later corrections. New files are recorded in ``lake.order_files``.
    """
    file_keys = ["file_name", "digest"]
    digest = rows_digest([*ORDER_FIELDS, "corrupt_text"]).alias("digest")
    incoming_df = records.groupBy("file_name", "delivered_at").agg(digest)
    if not lake.order_files.exists():
        lake.order_files.append(incoming_df)
        return records

    seen_df = (
        lake.order_files.read()
        .groupBy(*file_keys)
        .agg(F.min("delivered_at").alias("first_seen"))
    )
    files_df = materialize(incoming_df.join(seen_df, file_keys, "left"))
    lake.order_files.append(
        files_df.where(F.col("first_seen").isNull()).select(*incoming_df.columns)
    )
    joined_df = lookup(records, {("file_name", "delivered_at"): files_df}, ["order_id"])
    first_seen = F.coalesce("first_seen", "delivered_at")
    return joined_df.withColumn("delivered_at", first_seen).select(*records.columns)


def _with_audit_columns(records: DataFrame) -> DataFrame:
    columns = audit_columns(F.col("delivered_at"), SOURCE_SYSTEM)
    return records.withColumns({**columns, "_file_name": F.col("file_name")})
