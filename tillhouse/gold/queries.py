"""Entry points that run Gold jobs on a directory of extracts in a scratch lake and return results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.batch import Batch, report
from tillhouse.bronze.customers import parsed_customers
from tillhouse.functions.dates import date_key
from tillhouse.gold import (
    customer_history,
    daily_summary,
    dim_customer,
    dim_date,
    dim_product,
)
from tillhouse.gold import fact_sales as facts
from tillhouse.gold.dim_customer import HistoryPolicy
from tillhouse.gold.rekey import rekey_facts
from tillhouse.gold.repair import repair_dim_customer
from tillhouse.operators.changes import label_counts
from tillhouse.session import run_concurrently
from tillhouse.silver.customers import customers_from_crm
from tillhouse.silver.orders import orders_from_feed
from tillhouse.silver.products import get_latest_products
from tillhouse.sources.extracts import DEFAULT_RUN_DAY, extract, extracts
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize, materialize_with_metrics


def dim_customer_initial(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the customer dimension after its initial load."""
    lake = Lake.scratch(spark)
    dim_customer.update_dim_customer(lake, _read_customers(spark, data_dir), run_day)
    return lake.dim_customer.read().select(*dim_customer.COLUMNS, "_tracking_hash")


def dim_customer_merge(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the customer dimension after an SCD Type 2 merge of the latest customer records."""
    dimension = _update_customers(
        Lake.scratch(spark), data_dir, run_day, HistoryPolicy()
    )
    return dimension.select(*dim_customer.COLUMNS, "_tracking_hash")


def dim_customer_name_overwrite(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return the names in the customer dimension after an SCD Type 1 overwrite."""
    policy = HistoryPolicy(open_versions=False, overwrite_names=True)
    name_cols = ("first_name", "last_name", "full_name")
    return _update_customers(Lake.scratch(spark), data_dir, run_day, policy).select(
        "customer_key", "customer_id", *name_cols, "is_current", "version", "renamed"
    )


def dim_customer_expire_deleted(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each version's validity columns after expiring customers deleted from the CRM."""
    policy = HistoryPolicy(open_versions=False, expire_deleted=True)
    return _update_customers(Lake.scratch(spark), data_dir, run_day, policy).select(
        "customer_key", "customer_id", *dim_customer.VALIDITY_COLUMNS, "expired_now"
    )


def dim_customer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity columns after repairing overlaps, gaps, version numbers and flags."""
    lake = Lake.scratch(spark)
    lake.dim_customer.replace(extract(spark, data_dir, "prior_dim_customer"))
    repair_dim_customer(lake, _read_customers(spark, data_dir))
    columns = (
        "customer_key",
        "customer_id",
        *dim_customer.VALIDITY_COLUMNS,
        "repaired",
    )
    return lake.dim_customer.read().select(*columns)


def dim_customer_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer dimension as if a merge had run after every CRM pull."""
    lake = Lake.scratch(spark)
    bronze_customers = parsed_customers(extract(spark, data_dir, "crm_customers"))
    customer_history.replay_dimension(lake, bronze_customers)
    return lake.dim_customer_replay.read()


def customer_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next merge by returning each customer's change type."""
    dimension = extract(spark, data_dir, "prior_dim_customer")
    changes, counts = materialize_with_metrics(
        dim_customer.detect_changes(dimension, _read_customers(spark, data_dir)),
        **label_counts("change_type", ["new", "changed", "unchanged", "absent"]),
    )
    report("customer changes", **counts)
    return changes


def dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after merging in the catalog."""
    return _update_products(Lake.scratch(spark), data_dir)


def product_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next catalog refresh by returning added, removed and changed products."""
    dimension, catalog = extracts(
        spark, data_dir, "prior_dim_product", "product_catalog"
    )
    return dim_product.detect_catalog_changes(dimension, get_latest_products(catalog))


def dim_date_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension extended with order dates outside the standard calendar."""
    lake = Lake.scratch(spark)
    dim_date.build_dim_date(lake)
    history = extract(spark, data_dir, "order_history").select("order_date")
    dim_date.add_missing_order_dates(
        lake, history.union(_read_orders(spark, data_dir).select("order_date"))
    )
    is_added = ~dim_date.in_standard_calendar(F.col("full_date"))
    return lake.dim_date.read().withColumn("added", is_added)


def fact_sales(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Build the sales fact table from Silver orders and the merged dimensions."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: lake.silver_orders.replace(_read_orders(spark, data_dir)),
        lambda: _update_customers(lake, data_dir, run_day, HistoryPolicy()),
        lambda: _update_products(lake, data_dir),
    )
    facts.rebuild_fact_sales(lake, Batch.nightly(run_day).id)
    return lake.fact_sales.read().select(*facts.COLUMNS)


def fact_sales_upsert(
    spark: SparkSession, data_dir: str, run_day: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Upsert new and corrected orders and return every fact row with its merge action."""
    lake = Lake.scratch(spark)
    batch = Batch.nightly(run_day)
    silver_orders, customers, products, _ = run_concurrently(
        spark,
        lambda: materialize(_read_orders(spark, data_dir).select(*facts.ORDER_COLUMNS)),
        lambda: _update_customers(lake, data_dir, run_day, HistoryPolicy()),
        lambda: _update_products(lake, data_dir),
        lambda: facts.import_history(lake, extract(spark, data_dir, "order_history")),
    )
    facts.upsert_fact_sales(
        lake, facts.build_sales_facts(silver_orders, customers, products), batch.id
    )
    return lake.fact_sales.read().select(
        "order_id",
        "customer_key",
        "product_key",
        "date_key",
        "order_date",
        "quantity",
        "unit_price",
        "discount_pct",
        "net_amount",
        "status",
        "delivered_at",
        facts.merge_action(batch.id).alias("merge_action"),
    )


def fact_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical orders with the customer's segment and location as of the order date."""
    history, dimension = extracts(
        spark, data_dir, "order_history", "prior_dim_customer"
    )
    attributes = ("segment", "city", "country")
    return facts.with_customer_as_of_order(history, dimension, attributes).select(
        "order_id",
        "customer_id",
        date_key("order_date").alias("date_key"),
        "customer_key",
        "match_type",
        *attributes,
    )


def late_dimension_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose unknown or orphan keys were repaired, with their old and new keys."""
    lake = Lake.scratch(spark)
    facts.import_history(lake, extract(spark, data_dir, "order_history"))
    dimensions = extracts(spark, data_dir, "prior_dim_customer", "prior_dim_product")
    repairs, _ = rekey_facts(lake, *dimensions)
    return repairs


def daily_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from history, then apply new, late-arriving and corrected orders."""
    lake = Lake.scratch(spark)
    history = extract(spark, data_dir, "order_history")
    orders = lake.table("silver/order_sales")
    run_concurrently(
        spark,
        lambda: daily_summary.rebuild_summary(lake, history),
        lambda: orders.replace(
            _read_orders(spark, data_dir).select(*daily_summary.ORDER_COLUMNS)
        ),
    )
    daily_summary.refresh_summary(lake, history, orders)
    return lake.daily_sales.read()


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_from_feed(extract(spark, data_dir, "order_feed"))


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_from_crm(extract(spark, data_dir, "crm_customers"))


def _update_customers(
    lake: Lake, data_dir: str, run_day: date, policy: HistoryPolicy
) -> DataFrame:
    lake.dim_customer.replace(extract(lake.spark, data_dir, "prior_dim_customer"))
    dim_customer.update_dim_customer(
        lake, _read_customers(lake.spark, data_dir), run_day, policy
    )
    return lake.dim_customer.read()


def _update_products(lake: Lake, data_dir: str) -> DataFrame:
    prior_dimension, catalog, categories = extracts(
        lake.spark,
        data_dir,
        "prior_dim_product",
        "product_catalog",
        "product_categories",
    )
    lake.dim_product.replace(prior_dimension)
    dim_product.update_dim_product(lake, get_latest_products(catalog), categories)
    return lake.dim_product.read()
