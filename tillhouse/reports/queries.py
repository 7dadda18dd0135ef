"""Business reports built from a directory of source extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.orders import valid_orders
from tillhouse.reports import customers, estimates, history, products, retention, sales
from tillhouse.silver.customers import customers_from_crm
from tillhouse.silver.orders import orders_from_feed, clean_orders
from tillhouse.sources.extracts import DEFAULT_RUN_DAY, HISTORY_END, extract, extracts
from tillhouse.storage.lake import Lake


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales totals with trailing seven-day revenue."""
    return sales.aggregate_by_day(extract(spark, data_dir, "order_history"))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals and distinct buyers per ISO week."""
    return sales.aggregate_by_week(extract(spark, data_dir, "order_history"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and tax, with month-over-month and year-over-year growth."""
    return sales.aggregate_by_month(extract(spark, data_dir, "order_history"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with yearly subtotals and a grand total."""
    return sales.rollup_sales(extract(spark, data_dir, "order_history"))


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly executive KPI scorecard."""
    return sales.build_monthly_scorecard(extract(spark, data_dir, "order_history"))


def aov_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per customer segment."""
    return sales.order_value_by_segment(*_orders_and_customers(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold sales cube used by dashboards to a scratch lake and read it back."""
    table = Lake.scratch(spark).sales_cube
    dim_product = extract(spark, data_dir, "prior_dim_product")
    table.replace(
        sales.build_sales_cube(*_orders_and_customers(spark, data_dir), dim_product)
    )
    return table.read()


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products ranked by revenue, with units, cost and margin."""
    return products.rank_products_by_net(
        *extracts(spark, data_dir, "order_history", "prior_dim_product")
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per month and top-level category."""
    orders, dim_product = extracts(
        spark, data_dir, "order_history", "prior_dim_product"
    )
    return products.best_by_category(orders, dim_product)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products purchased in the same basket."""
    return products.find_copurchased_products(extract(spark, data_dir, "order_history"))


def inventory_cover(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DAY
) -> DataFrame:
    """Return each product's stock on hand and days of cover at the recent sales rate."""
    stock_counts, feed = extracts(spark, data_dir, "stock_counts", "order_feed")
    return products.stock_cover(stock_counts, orders_from_feed(feed), run_date)


def category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rolled up through the category hierarchy."""
    tables = ("product_categories", "product_catalog", "order_history")
    return products.sales_by_category_tree(*extracts(spark, data_dir, *tables))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by net sales."""
    return customers.best_customers(*_orders_and_customers(spark, data_dir))


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = HISTORY_END
) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer."""
    return customers.rfm_scores(extract(spark, data_dir, "order_history"), as_of)


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold customer overview to a scratch lake and read it back.

    The overview combines CRM records with historical and incoming orders.
    """
    order_history, feed, crm = extracts(
        spark, data_dir, "order_history", "order_feed", "crm_customers"
    )
    orders = customers.get_latest_order_versions(
        order_history, clean_orders(valid_orders(feed))
    )
    table = Lake.scratch(spark).customer_overview
    table.replace(customers.build_customer_overview(orders, customers_from_crm(crm)))
    return table.read()


def retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's buyers who buy again the following month."""
    return retention.monthly_retention(extract(spark, data_dir, "order_history"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and value for each first-purchase cohort."""
    return retention.summarize_cohorts(extract(spark, data_dir, "order_history"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value by month."""
    return retention.lifetime_value(extract(spark, data_dir, "order_history"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customer counts over the trailing 1, 7, 30 and 90 days for each sales day."""
    return retention.active_customers(extract(spark, data_dir, "order_history"))


def sales_by_address_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by customer location at order time and by current location."""
    return history.sales_by_location(*_orders_and_customers(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of customer transitions between segments."""
    return history.segment_transitions(extract(spark, data_dir, "prior_dim_customer"))


def month_end_customer_base(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2023, 12, 1),
) -> DataFrame:
    """Return month-end customer counts by segment and country."""
    dim_customer = extract(spark, data_dir, "prior_dim_customer")
    return history.month_end_customer_counts(dim_customer, first_month, last_month)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, month and year from daily sketches in a scratch lake."""
    table = Lake.scratch(spark).buyer_sketches
    table.replace(
        estimates.daily_buyer_sketches(extract(spark, data_dir, "order_history"))
    )
    return estimates.buyers_by_period(table.read())


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per year and segment."""
    return estimates.order_value_percentiles(*_orders_and_customers(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's most frequently ordered products, with approximate order counts."""
    return estimates.best_sellers(extract(spark, data_dir, "order_history"))


def _orders_and_customers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return extracts(spark, data_dir, "order_history", "prior_dim_customer")
