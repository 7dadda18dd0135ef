"""Data quality checks and reports over a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.customers import parsed_customers
from tillhouse.bronze.orders import order_deliveries, valid_orders
from tillhouse.quality import customers, gates, order_feed, order_flow, star
from tillhouse.silver.orders import get_latest_orders
from tillhouse.sources.extracts import DEFAULT_RUN_DAY, extract, extracts
from tillhouse.sources.order_files import list_archived_order_files, restore_order_files
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import new_scratch_path

_STAR_EXTRACTS = ("order_history", "prior_dim_customer", "prior_dim_product")


def bronze_quality_gate(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Evaluate the quality gate on the raw order feed and on the orders written to Bronze.

    With ``enforce``, raise an error if the Bronze orders fail the gate, as the nightly run does.
    """
    records = extract(spark, data_dir, "order_feed")
    bronze = Lake.scratch(spark).bronze_orders
    order_deliveries(records).land(bronze, valid_orders)
    if enforce:
        gates.enforce_order_gate(bronze.read())
    return gates.evaluate_order_gate(records, "landed").union(
        gates.evaluate_order_gate(bronze.read(), "bronze")
    )


def duplicate_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in sources and current customers. Logs pass/fail per table."""
    tables = ("order_feed", "crm_customers", "product_catalog", "prior_dim_customer")
    keys = gates.select_business_keys(*extracts(spark, data_dir, *tables))
    return gates.report_check_results(
        "duplicate keys", gates.find_duplicate_keys(keys), "table_name", keys
    )[0]


def distinct_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated invalid order records, so the source team only fixes each once."""
    return order_feed.distinct_invalid_records(extract(spark, data_dir, "order_feed"))


def ingest_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and invalid order records per night."""
    return order_feed.nightly_counts(extract(spark, data_dir, "order_feed"))


def delivery_alerts(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the nights with no order delivery, an unusual volume or a high invalid rate."""
    nightly_stats = order_feed.nightly_counts(
        extract(spark, data_dir, "order_feed"), until=run_day
    )
    return order_feed.detect_anomalous_nights(nightly_stats)


def order_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrupt, invalid and valid records in each archived order file."""
    archive = extract(spark, data_dir, "order_csv")
    records = restore_order_files(archive, new_scratch_path(spark, "landing"))
    return order_feed.file_counts(records, list_archived_order_files(archive))


def order_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw order field by month to expose data drift."""
    return order_feed.profile_fields(extract(spark, data_dir, "order_feed"))


def order_value_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw statuses and discounts with their cleaned values to expose unhandled variants."""
    return order_feed.value_mappings(extract(spark, data_dir, "order_feed"))


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivery of each order, distinguishing corrections from unchanged resends."""
    return order_flow.build_change_log(_bronze_orders(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each day's orders that were ingested by the following day."""
    return order_flow.summarize_late_arrivals(_bronze_orders(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly row counts and revenue in Bronze, in Silver and after rounding to cents."""
    bronze = _bronze_orders(spark, data_dir)
    return order_flow.reconcile_bronze_and_silver(bronze, get_latest_orders(bronze))


def customer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality issues in each customer's latest CRM record."""
    return customers.find_record_issues(
        parsed_customers(extract(spark, data_dir, "crm_customers"))
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each CRM account to a group of accounts that likely belong to the same person."""
    return customers.resolve_identities(extract(spark, data_dir, "crm_customers"))


def dim_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored customer versions, per customer and in total."""
    return star.version_counts(extract(spark, data_dir, "prior_dim_customer"))


def dim_customer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit customer history for overlaps, gaps, missing versions and incorrect current flags."""
    return star.find_history_violations(extract(spark, data_dir, "prior_dim_customer"))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the stored facts. Logs pass/fail per dimension."""
    orphans = star.find_orphan_keys(*extracts(spark, data_dir, *_STAR_EXTRACTS))
    dimensions = ("date", "customer", "product")
    return gates.report_check_results(
        "foreign keys", orphans, "dimension_name", dimensions
    )[0]


def unknown_member_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of stored sales that have a known customer and product."""
    return star.member_coverage(*extracts(spark, data_dir, *_STAR_EXTRACTS))


def _bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_orders(extract(spark, data_dir, "order_feed"))
