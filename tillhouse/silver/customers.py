"""Silver customers: the latest record for each customer, with standardized text fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.bronze.customers import parsed_customers
from tillhouse.bronze.landing import AUDIT_COLUMNS
from tillhouse.functions.text import normalize_text, proper_name, standard_segment
from tillhouse.operators.best import greatest_per_key
from tillhouse.operators.in_place import filter_in_place
from tillhouse.operators.skew import is_broadcastable
from tillhouse.silver.refinery import Refinery
from tillhouse.storage.lake import Lake

# Update time takes precedence over ingestion time because old records can arrive late.
PRECEDENCE = ("last_updated", "_ingested_at")

# Break ties within an extract on the raw field values to keep deduplication deterministic.
RECORD_ORDER = (
    *PRECEDENCE,
    "first_name",
    "last_name",
    "email",
    "segment",
    "street",
    "city",
    "country",
    "registration_date",
)

COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "segment",
    "street",
    "city",
    "country",
    "full_address",
    "registration_date",
    "last_updated",
    *AUDIT_COLUMNS,
    "_row_hash",
)


def full_name() -> Column:
    """Concatenate first and last name with a space, skipping nulls."""
    return F.concat_ws(" ", "first_name", "last_name")


def standardize_customers(records: DataFrame) -> DataFrame:
    """Standardize CRM text fields and add full name and address, preserving other columns."""
    standardized = records.withColumns(
        {
            **{
                name: proper_name(name)
                for name in ("first_name", "last_name", "city", "country")
            },
            "email": normalize_text("email"),
            "segment": standard_segment("segment"),
        }
    )
    return standardized.withColumns(
        {
            "full_name": full_name(),
            "full_address": F.concat_ws(", ", "street", "city", "country"),
        }
    )


def surviving_records(bronze: DataFrame) -> DataFrame:
    """Return the latest Bronze record for each customer, unmodified."""
    return greatest_per_key(bronze, ["customer_id"], RECORD_ORDER)


def get_latest_customers(bronze: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per customer and standardize it."""
    return standardize_customers(surviving_records(bronze)).select(*COLUMNS)


def latest_stored_customers(bronze: DataFrame) -> DataFrame:
    """Like ``get_latest_customers``, for stored Bronze rows. Shuffles only the ranking columns."""
    if is_broadcastable(bronze):
        return get_latest_customers(bronze)
    return standardize_customers(filter_in_place(bronze, surviving_records)).select(
        *COLUMNS
    )


def customers_from_crm(records: DataFrame) -> DataFrame:
    """Transform raw CRM records into Silver rows without writing intermediate tables."""
    return get_latest_customers(parsed_customers(records))


def build_silver_customers_job(lake: Lake) -> Refinery:
    """Build the job that maintains the Silver customers table."""
    tables = lake.bronze_customers, lake.silver_customers
    return Refinery(*tables, latest_stored_customers, ["customer_id"], PRECEDENCE)
