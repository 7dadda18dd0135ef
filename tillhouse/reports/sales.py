"""Sales aggregations by time period and dimension attribute."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import date_key, month_start, order_month_columns
from tillhouse.functions.money import (
    SALES_TOTAL_COLUMNS,
    count_and_net,
    safe_divide,
    sales_totals,
    summed,
)
from tillhouse.functions.text import UNKNOWN, or_unknown
from tillhouse.operators.lookup import lookup
from tillhouse.operators.skew import is_broadcastable
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

CUBE_ATTRIBUTES = ("order_year", "segment", "country", "category_l1")
_SUBSETS = 2 ** len(CUBE_ATTRIBUTES)


def aggregate_by_day(orders: DataFrame) -> DataFrame:
    """Return totals for each day with orders, plus net sales over the trailing 7 calendar days."""
    daily_totals = orders.groupBy(F.to_date("order_date").alias("day")).agg(
        *sales_totals()
    )
    exploded = _explode_period_offsets(daily_totals, range(7))
    return (
        exploded.groupBy(date_key(F.date_add("day", "ahead")).alias("date_key"))
        .agg(F.max("own").alias("own"), F.sum("net_amount").alias("net_7_days"))
        .where(F.col("own").isNotNull())
        .select("date_key", "own.*", "net_7_days")
    )


def aggregate_by_week(orders: DataFrame) -> DataFrame:
    """Return totals and distinct buyers for each ISO week with orders."""
    week_start = F.trunc(F.to_date("order_date"), "week").alias("week_start")
    weekly_totals = orders.groupBy(week_start).agg(
        *sales_totals(), F.count_distinct("customer_id").alias("buyers")
    )
    thursday = F.date_add("week_start", 3)
    return weekly_totals.select(
        "week_start",
        F.year(thursday).alias("iso_year"),
        F.weekofyear(thursday).alias("iso_week"),
        *SALES_TOTAL_COLUMNS,
        "buyers",
    )


def aggregate_by_month(orders: DataFrame) -> DataFrame:
    """Return totals for each month with orders, plus MoM and YoY net sales ratios."""
    monthly_totals = orders.groupBy(month_start("order_date").alias("month")).agg(
        *sales_totals()
    )
    offsets = {"month_ratio": 1, "year_ratio": 12}
    prior_period_net = [
        F.max(F.when(F.col("ahead") == offset, F.col("net_amount"))).alias(name)
        for name, offset in offsets.items()
    ]
    return (
        _explode_period_offsets(monthly_totals, [0, *offsets.values()])
        .groupBy(F.add_months("month", "ahead").alias("month"))
        .agg(F.max("own").alias("own"), *prior_period_net)
        .where(F.col("own").isNotNull())
        .select(
            F.year("month").alias("order_year"),
            F.month("month").alias("order_month"),
            "own.*",
            *(safe_divide("own.net_amount", name).alias(name) for name in offsets),
        )
    )


def rollup_sales(orders: DataFrame) -> DataFrame:
    """Return monthly totals (``grouping_level`` 0), yearly subtotals (1) and a grand total (3)."""
    month_columns = order_month_columns()
    monthly_totals = (
        orders.withColumns(month_columns).groupBy(*month_columns).agg(*sales_totals())
    )
    level = F.grouping_id().cast("int").alias("grouping_level")
    totals = monthly_totals.rollup(*month_columns).agg(
        level, *summed(*SALES_TOTAL_COLUMNS)
    )
    return totals.select("grouping_level", *month_columns, *SALES_TOTAL_COLUMNS)


def build_monthly_scorecard(orders: DataFrame) -> DataFrame:
    """Compute revenue, order value, buyer, discount and cancellation KPIs per month with orders."""
    customer_months = orders.groupBy(
        "customer_id", month_start("order_date").alias("month_start")
    )
    activity = customer_months.agg(
        F.count("*").alias("orders"),
        F.sum(money.gross()).alias("gross"),
        F.sum(money.discount()).alias("discount"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
    )
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    new_customer_id = F.when(F.col("month_start") == first_month, F.col("customer_id"))
    net_amount = F.sum(F.col("gross") - F.col("discount"))
    return (
        activity.withColumn("newcomer", new_customer_id)
        .groupBy("month_start")
        .agg(
            F.sum("orders").alias("order_count"),
            net_amount.alias("net_amount"),
            safe_divide(net_amount, F.sum("orders")).alias("average_order_value"),
            F.count("customer_id").alias("buyers"),
            F.count("newcomer").alias("new_buyers"),
            safe_divide(F.sum("discount"), F.sum("gross")).alias("discount_rate"),
            safe_divide(F.sum("cancelled"), F.sum("orders")).alias("cancelled_share"),
        )
    )


def order_value_by_segment(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return average net order value by segment, joining customer versions on ``customer_key``."""
    sales_by_version = orders.groupBy("customer_key").agg(*count_and_net())
    return (
        sales_by_version.join(
            dim_customer.select("customer_key", "segment"), "customer_key", "left"
        )
        .groupBy(or_unknown("segment"))
        .agg(*summed("order_count", "net_amount"))
        .withColumn("average_order_value", safe_divide("net_amount", "order_count"))
    )


def build_sales_cube(
    orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build a cube of sales and distinct buyers by year, segment, country and top-level category.

    Orders are pre-aggregated per buyer at the finest grain, and additive measures are rolled up
    from that grain. For distinct counts, rows are repartitioned by buyer before the grouping sets
    are expanded, so the expanded rows are deduplicated locally and never shuffled.
    """
    dimensions = {
        "customer_key": dim_customer.select("customer_key", "segment", "country"),
        "product_key": dim_product.select("product_key", "category_l1"),
    }
    enriched = lookup(orders, dimensions, ["order_id"]).fillna(
        UNKNOWN, list(CUBE_ATTRIBUTES[1:])
    )
    buyer_totals = materialize(
        enriched.withColumn("order_year", F.year("order_date"))
        .groupBy(*CUBE_ATTRIBUTES, "customer_id")
        .agg(*count_and_net(), F.sum("quantity").alias("units"))
    )
    group_keys = ("grouping_level", *CUBE_ATTRIBUTES)
    measures = ("order_count", "units", "net_amount")
    sales = _expand_grouping_sets(
        buyer_totals.groupBy(*CUBE_ATTRIBUTES).agg(*summed(*measures))
    )
    # Spark sizes partitions by shuffle input and does not account for the explode that follows.
    num_partitions = get_shuffle_partitions(orders.sparkSession) * (
        1 if is_broadcastable(orders) else _SUBSETS
    )
    by_buyer = buyer_totals.where(F.col("customer_id").isNotNull()).repartition(
        num_partitions, "customer_id"
    )
    distinct_buyers = (
        _expand_grouping_sets(by_buyer).select(*group_keys, "customer_id").distinct()
    )
    buyer_counts = distinct_buyers.groupBy(*group_keys).agg(
        F.count("*").alias("buyers")
    )
    combined = sales.unionByName(buyer_counts, allowMissingColumns=True)
    return combined.groupBy(*group_keys).agg(*summed(*measures, "buyers"))


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row per ``grouping_level`` bitmask, nulling attributes whose bit is set."""
    level = F.explode(F.sequence(F.lit(0), F.lit(_SUBSETS - 1)))
    masked_attributes = {
        name: F.when(F.getbit("grouping_level", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(CUBE_ATTRIBUTES))
    }
    return df.withColumn("grouping_level", level).withColumns(masked_attributes)


def _explode_period_offsets(
    period_totals: DataFrame, offsets: Iterable[int]
) -> DataFrame:
    """Replicate each period's row per offset (``ahead``) so later periods can reference it.

    Only the row at offset 0 holds the period's totals in the ``own`` struct. Unlike ``lag``, this
    uses calendar offsets, so it stays correct when some periods have no orders.
    """
    exploded = period_totals.withColumn("ahead", F.explode(F.lit(list(offsets))))
    return exploded.withColumn(
        "own", F.when(F.col("ahead") == 0, F.struct(*SALES_TOTAL_COLUMNS))
    )
