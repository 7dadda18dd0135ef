"""Ingest CRM customer records into Bronze from tabular extracts or paginated JSON responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Batch, Report, report
from tillhouse.bronze.landing import AUDIT_COLUMNS, Deliveries, audit_columns
from tillhouse.functions.hashing import fingerprint
from tillhouse.functions.parsing import read_date, read_timestamp
from tillhouse.session import run_concurrently
from tillhouse.sources.crm_pages import page_records
from tillhouse.sources.schemas import CUSTOMER_FIELDS
from tillhouse.storage.lake import Lake

SOURCE_SYSTEM = "customers_api"
HASHED_FIELDS = ("customer_id", "email", "segment", "city", "country")

# A record's position in the paginated API responses; null for records from tabular extracts.
PAGE_COLUMNS = {"page_id": "bigint", "record_index": "int"}


def parsed_customers(records: DataFrame) -> DataFrame:
    """Convert CRM records with ``fetched_at`` to Bronze rows. Unparseable dates become null."""
    missing_page_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in PAGE_COLUMNS.items()
        if name not in records.columns
    }
    return (
        _with_audit_columns(records)
        .withColumns(
            {
                **missing_page_columns,
                "registration_date": read_date("registration_date"),
                "last_updated": read_timestamp("last_updated", separator="T"),
                "_row_hash": fingerprint(HASHED_FIELDS, skip_nulls=True),
            }
        )
        .select(
            *PAGE_COLUMNS,
            *CUSTOMER_FIELDS,
            *AUDIT_COLUMNS,
            "_row_hash",
            "_ingestion_date"
        )
    )


def load_customers(lake: Lake, records: DataFrame, batch: Batch) -> Report:
    """Append CRM records to Bronze customers, skipping those already loaded."""
    deliveries = Deliveries(records, "fetched_at")
    total, loaded = run_concurrently(
        lake.spark,
        records.count,
        lambda: deliveries.land(lake.bronze_customers, parsed_customers),
    )
    return report(
        "bronze customers",
        batch_id=batch.id,
        rows_loaded=loaded,
        rows_loaded_before=total - loaded,
    )


def parse_page_records(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, with its ``page_id`` and ``record_index``."""
    exploded_records = F.posexplode(page_records("payload")).alias(
        "record_index", "record"
    )
    return pages.select("page_id", "fetched_at", exploded_records).select(
        *PAGE_COLUMNS, "record.*", "fetched_at"
    )


def broken_pages(pages: DataFrame) -> DataFrame:
    """Return dead-letter rows for responses that are truncated, not JSON or not a record page."""
    return _with_audit_columns(pages.where(page_records("payload").isNull()))


def nameless_records(pages: DataFrame) -> DataFrame:
    """Return dead-letter rows for records in valid pages whose ``customer_id`` is null."""
    return _with_audit_columns(
        parse_page_records(pages).where(F.col("customer_id").isNull())
    )


def customers_in_pages(pages: DataFrame) -> DataFrame:
    """Return Bronze rows for records in valid pages whose ``customer_id`` is not null."""
    return parsed_customers(
        parse_page_records(pages).where(F.col("customer_id").isNotNull())
    )


def page_deliveries(pages: DataFrame) -> Deliveries:
    """Treat each API response as a separate delivery."""
    return Deliveries(pages, "fetched_at", ["page_id"])


def load_customer_pages(lake: Lake, pages: DataFrame, batch: Batch) -> Report:
    """Append records from API responses to Bronze customers, skipping pages already loaded.

    Malformed responses and records without a customer ID go to separate dead-letter tables.
    """
    deliveries = page_deliveries(pages)
    loaded, records_rejected, pages_rejected = run_concurrently(
        lake.spark,
        lambda: deliveries.land(lake.bronze_customers, customers_in_pages),
        lambda: deliveries.quarantine(lake.rejected_customers, nameless_records),
        lambda: deliveries.quarantine(lake.rejected_pages, broken_pages),
    )
    return report(
        "bronze customer pages",
        batch_id=batch.id,
        rows_loaded=loaded,
        records_rejected=records_rejected,
        pages_rejected=pages_rejected,
    )


def _with_audit_columns(records: DataFrame) -> DataFrame:
    return records.withColumns(audit_columns(F.col("fetched_at"), SOURCE_SYSTEM))
