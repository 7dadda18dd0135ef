"""Sketch-based approximations of metrics that are expensive to compute exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import net, summed
from tillhouse.functions.text import or_unknown
from tillhouse.operators.lookup import lookup
from tillhouse.session import get_shuffle_partitions

# 2**14 registers take about 8 KB and give a standard error of 0.8%.
BUYER_SKETCH_BITS = 14

# This sketch size keeps the rank error below 0.03% with 99% confidence.
PERCENTILE_SKETCH_SIZE = 12_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many products keeps the count error below 0.04% of the year's orders. The best
# seller threshold allows for that error, so no product with a true share of 0.5% is missed.
TRACKED_PRODUCTS = 10_000
BEST_SELLER_SHARE = 0.0045


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer IDs for each day."""
    # Hash the ID first because the sketch ignores empty strings.
    customer_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    return orders.groupBy(F.to_date("order_date").alias("day")).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg(customer_hash, BUYER_SKETCH_BITS).alias("buyers"),
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, month and year by merging the daily sketches."""
    period_starts = sketches.withColumns(
        {unit: F.trunc("day", unit) for unit in ("month", "year")}
    )
    periods = period_starts.unpivot(
        ["order_count", "buyers"], ["day", "month", "year"], "period", "period_start"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate")
    return periods.groupBy("period", "period_start").agg(
        *summed("order_count"), estimate
    )


def order_value_percentiles(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of net order value by year and customer segment."""
    segment_lookup = {"customer_key": dim_customer.select("customer_key", "segment")}
    partial_sketches = (
        lookup(orders, segment_lookup, ["order_id"])
        .withColumn("share", _sketch_merge_bucket(orders))
        .groupBy(
            F.year("order_date").alias("order_year"), or_unknown("segment"), "share"
        )
        .agg(
            F.count("*").alias("order_count"),
            F.min(net()).alias("least"),
            F.max(net()).alias("most"),
            F.kll_sketch_agg_double(net().cast("double"), PERCENTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    sketch = F.kll_merge_agg_double("sketch", PERCENTILE_SKETCH_SIZE)
    min_net = F.min("least")

    def estimate_percentile(rank: float) -> Column:
        estimate = F.kll_sketch_get_quantile_double(sketch, F.lit(rank))
        # Clamp to the exact min and max, as rounding to double can push large amounts out of range.
        amount = estimate.cast(partial_sketches.schema["least"].dataType)
        return F.least(F.greatest(amount, min_net), F.max("most"))

    percentiles = [
        estimate_percentile(rank).alias(name) for name, rank in PERCENTILES.items()
    ]
    return partial_sketches.groupBy("order_year", "segment").agg(
        *summed("order_count"), *percentiles
    )


def best_sellers(orders: DataFrame) -> DataFrame:
    """Return the products that account for roughly 0.5% or more of each year's orders."""
    max_candidates = int(1 / BEST_SELLER_SHARE) * 2
    partial_sketches = (
        orders.withColumn("share", _sketch_merge_bucket(orders))
        .groupBy(F.year("order_date").alias("order_year"), "share")
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS})").alias(
                "sketch"
            ),
            F.count("*").alias("year_orders"),
        )
    )
    yearly_sketches = partial_sketches.groupBy("order_year").agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_PRODUCTS})").alias("sketch"),
        *summed("year_orders"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {max_candidates})")
    candidates = yearly_sketches.select(
        "order_year",
        F.inline(top_k).alias("product_id", "orders_estimate"),
        "year_orders",
    )
    return candidates.where(
        F.col("orders_estimate") >= F.col("year_orders") * BEST_SELLER_SHARE
    )


def _sketch_merge_bucket(df: DataFrame) -> Column:
    """Bucket rows by input partition so that no single task has to merge every partial sketch."""
    return F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
