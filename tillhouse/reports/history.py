"""Reports based on the SCD Type 2 history of the customer dimension."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import count_and_net
from tillhouse.functions.text import or_unknown
from tillhouse.gold.dim_customer import get_current_versions
from tillhouse.gold.fact_sales import with_customer_as_of_order
from tillhouse.operators.best import first_per_key
from tillhouse.operators.ordering import previous_row, with_running

_LOCATION_COLUMNS = ("country", "city")


def sales_by_location(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return order counts and net sales by customer location, both at order time and current."""
    location = F.struct(*map(or_unknown, _LOCATION_COLUMNS))
    customer_location_sales = (
        with_customer_as_of_order(orders, dim_customer, _LOCATION_COLUMNS)
        .groupBy("customer_id", *_LOCATION_COLUMNS)
        .agg(*count_and_net())
        .select("customer_id", location.alias("then"), "order_count", "net_amount")
    )
    unpivoted = (
        customer_location_sales.join(
            get_current_versions(dim_customer), "customer_id", "left"
        )
        .withColumn("now", location)
        .unpivot(["order_count", "net_amount"], ["then", "now"], "view", "place")
    )
    totals = [
        F.sum(F.when(F.col("view") == view, F.col(measure)).otherwise(0)).alias(
            f"{prefix}_{view}"
        )
        for view in ("then", "now")
        for prefix, measure in (("orders", "order_count"), ("net", "net_amount"))
    ]
    return unpivoted.groupBy(
        *(F.col("place")[name].alias(name) for name in _LOCATION_COLUMNS)
    ).agg(*totals)


def segment_transitions(dim_customer: DataFrame) -> DataFrame:
    """Count transitions and distinct customers by month, previous segment and new segment."""
    order_by = ["effective_date", "version", "customer_key"]
    versions = dim_customer.select("customer_id", *order_by, or_unknown("segment"))
    lagged = with_running(
        versions, ["customer_id"], order_by, before=previous_row(order_by, "segment")
    )
    return (
        lagged.where(F.col("segment") != F.col("before.segment"))
        .groupBy(
            month_start("effective_date").alias("month_start"),
            F.col("before.segment").alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def month_end_customer_counts(
    dim_customer: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count customers by segment and country on the last day of each month in a range.

    When versions overlap, the latest one covering a month end takes precedence. Overlaps are
    resolved before exploding versions by month, so the exploded rows are never shuffled.
    """
    months = F.sequence(
        F.lit(first_month), F.lit(last_month), F.expr("interval 1 month")
    )
    covered_month_ends = F.filter(
        F.transform(months, lambda month: F.last_day(month)),
        lambda day: (F.col("effective_date") <= day) & (day < F.col("expiry_date")),
    )
    latest_first = [F.desc("effective_date"), F.desc("customer_key")]
    # Keep one version per customer and set of month ends to bound the size of the window below.
    deduplicated = first_per_key(
        dim_customer.withColumn("days", covered_month_ends),
        ["customer_id", "days"],
        latest_first,
    )
    window = Window.partitionBy("customer_id").orderBy(*latest_first)
    superseded_dates = F.flatten(
        F.collect_list("days").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    non_overlapping = deduplicated.withColumn(
        "days", F.array_except("days", superseded_dates)
    )
    snapshots = non_overlapping.select(
        F.explode("days").alias("snapshot_date"),
        or_unknown("segment"),
        or_unknown("country"),
    )
    return snapshots.groupBy(*snapshots.columns).agg(F.count("*").alias("customers"))
