"""Customer retention and lifetime value reports. Guests are not counted as customers.

Orders are pre-aggregated to one row per customer and month (or day). Window size is therefore
bounded by the number of periods, even for a skewed customer key with a third of all orders.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import count_and_net, safe_divide, summed

ACTIVITY_WINDOWS = (1, 7, 30, 90)


def monthly_retention(orders: DataFrame) -> DataFrame:
    """Return the share of each month's buyers who also buy in the next calendar month."""
    is_retained = F.lead("month_start").over(_customer_month_window()) == F.add_months(
        "month_start", 1
    )
    return (
        _customer_months(orders)
        .withColumn("returns", is_retained)
        .groupBy("month_start")
        .agg(F.count("*").alias("buyers"), F.count_if("returns").alias("retained"))
        .withColumn("retention_rate", safe_divide("retained", "buyers"))
    )


def summarize_cohorts(orders: DataFrame) -> DataFrame:
    """Return monthly retention and cumulative net sales per customer by first-purchase cohort."""
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    cohort_age = (
        F.months_between("month_start", "cohort_month")
        .cast("int")
        .alias("months_since")
    )
    cohort_activity = (
        _customer_months(orders)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", cohort_age)
        .agg(F.count("*").alias("active_customers"), *summed("net_amount"))
    )
    running_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(running_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention_rate"),
        "net_amount",
        safe_divide(F.sum("net_amount").over(running_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def lifetime_value(orders: DataFrame) -> DataFrame:
    """Return each customer's order count and net sales per active month, with running totals."""
    return _customer_months(orders).withColumns(
        {
            "lifetime_orders": F.sum("order_count").over(_customer_month_window()),
            "lifetime_value": F.sum("net_amount").over(_customer_month_window()),
        }
    )


def active_customers(
    orders: DataFrame, windows: Sequence[int] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Return exact active customer counts over each trailing window, for every day with orders.

    Each customer is attributed to their most recent order date until they order again. Grouping by
    order date and the length of that span bounds the intermediate table by the date range,
    regardless of the number of customers.
    """
    max_window = max(windows)
    customer_days = orders.select(
        "customer_id", F.to_date("order_date").alias("day")
    ).distinct()
    next_order_date = F.lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    spans = (
        customer_days.withColumn(
            "span", F.least(F.datediff(next_order_date, "day"), F.lit(max_window))
        )
        .groupBy("day", "span")
        .agg(F.count("customer_id").alias("customers"))
    )
    exploded = spans.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    active_counts = [
        F.sum(F.when(F.col("age") < days, F.col("customers"))).alias(f"active_{days}")
        for days in windows
    ]
    by_sales_date = exploded.groupBy(F.date_add("day", "age").alias("sales_date"))
    daily_counts = by_sales_date.agg(
        *active_counts, (F.min("age") == 0).alias("has_orders")
    )
    return daily_counts.where("has_orders").drop("has_orders")


def _customer_months(orders: DataFrame) -> DataFrame:
    non_guest_orders = orders.where(F.col("customer_id").isNotNull())
    grouped = non_guest_orders.groupBy(
        "customer_id", month_start("order_date").alias("month_start")
    )
    return grouped.agg(*count_and_net())


def _customer_month_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("month_start")
