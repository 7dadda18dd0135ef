"""Bronze-to-Silver order reports: change log, late arrivals and reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.functions.money import safe_divide, summed
from tillhouse.operators.best import greatest_per_key
from tillhouse.operators.ordering import (
    previous_row,
    count_preceding_rows,
    with_running,
)
from tillhouse.silver.orders import PRECEDENCE, clean_orders

# An order is on time if it is ingested by the day after it was placed.
MAX_DELIVERY_DELAY_DAYS = 1


def build_change_log(bronze: DataFrame) -> DataFrame:
    """Classify each order delivery as new, resent or changed, with its status and net changes."""
    tracked_columns = ("_row_hash", "status", "net_amount")
    versions = clean_orders(bronze).select("order_id", "_ingested_at", *tracked_columns)
    deliveries = with_running(
        greatest_per_key(versions, ["order_id", "_ingested_at"], ["_row_hash"]),
        ["order_id"],
        ["_ingested_at"],
        sized_like=versions,
        earlier=count_preceding_rows(),
        before=previous_row(["_ingested_at"], *tracked_columns),
    )
    change_type = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("before._row_hash") == F.col("_row_hash"), "resent")
        .otherwise("changed")
    )
    net_change = F.col("net_amount") - F.zeroifnull("before.net_amount")
    return deliveries.select(
        "order_id",
        (F.zeroifnull("earlier") + 1).cast("int").alias("delivery_no"),
        "_ingested_at",
        change_type.alias("change_type"),
        "status",
        F.col("before.status").alias("previous_status"),
        "net_amount",
        net_change.cast("decimal(28,6)").alias("net_change"),
    )


def summarize_late_arrivals(bronze: DataFrame) -> DataFrame:
    """Summarize late-arriving orders per order date. Only the first delivery sets the delay."""
    orders = (
        clean_orders(bronze)
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*PRECEDENCE, "order_date", "net_amount")).alias("latest"),
            F.min("_ingested_at").alias("first_seen"),
        )
    )
    delay_days = F.datediff("first_seen", "latest.order_date")
    is_late = delay_days > MAX_DELIVERY_DELAY_DAYS
    return orders.groupBy(date_key("latest.order_date").alias("date_key")).agg(
        F.count("*").alias("order_count"),
        F.count_if(is_late).alias("late_orders"),
        F.sum(F.when(is_late, F.col("latest.net_amount")).otherwise(0)).alias(
            "late_net_amount"
        ),
        F.max(delay_days).alias("max_delay_days"),
        safe_divide(F.count_if(~is_late), F.count("*")).alias("on_time_share"),
    )


def reconcile_bronze_and_silver(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare Bronze and Silver row counts and net amounts per order month.

    Also reports the effect of rounding each Silver net amount to cents.
    """
    month_columns = ("order_year", "order_month")
    bronze_totals = (
        clean_orders(bronze)
        .groupBy(*month_columns)
        .agg(F.count("*").alias("bronze_rows"), F.sum("net_amount").alias("bronze_net"))
    )
    silver_totals = silver.groupBy(*month_columns).agg(
        F.count("*").alias("silver_rows"),
        F.sum("net_amount").alias("silver_net"),
        F.sum(F.round("net_amount", 2)).alias("rounded_net"),
    )
    combined = bronze_totals.unionByName(silver_totals, allowMissingColumns=True)
    return (
        combined.groupBy(*month_columns)
        .agg(*summed(*combined.drop(*month_columns).columns))
        .select(
            *month_columns,
            "bronze_rows",
            "silver_rows",
            (F.col("bronze_rows") - F.col("silver_rows")).alias("dropped_rows"),
            "bronze_net",
            "silver_net",
            (F.col("bronze_net") - F.col("silver_net")).alias("dropped_net"),
            "rounded_net",
            (F.col("rounded_net") - F.col("silver_net")).alias("rounding_difference"),
        )
    )
