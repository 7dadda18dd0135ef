"""Product reports: sales performance, market basket analysis and inventory cover."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import count_and_net, net, safe_divide, summed
from tillhouse.functions.text import UNKNOWN
from tillhouse.gold.categories import flatten_category_hierarchy
from tillhouse.operators.best import first_per_key, top_n_per_key
from tillhouse.operators.cooccurrence import count_frequent_pairs
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import count_smaller
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize

COVER_DAYS = 28


def rank_products_by_net(orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return every product, sold or not, with its margin and net sales rank. Ties share a rank."""
    sales = orders.groupBy("product_id").agg(
        *count_and_net(), F.sum("quantity").alias("units")
    )
    attributes = dim_product.select(
        "product_id", "product_name", "category_l1", "cost_price"
    )
    measures = ("order_count", "units", "net_amount")
    products = materialize(
        sales.join(attributes, "product_id", "full")
        .withColumns({name: F.zeroifnull(name) for name in measures})
        .withColumn("shortfall", -F.col("net_amount"))
    )
    ranked = lookup(
        products, {"shortfall": count_smaller(products, "shortfall")}, ["product_id"]
    )
    cost = F.col("units") * F.col("cost_price")
    return ranked.select(
        "product_id",
        "product_name",
        "category_l1",
        *measures,
        cost.cast("decimal(38,2)").alias("cost_amount"),
        (F.col("net_amount") - cost).alias("margin_amount"),
        (F.col("smaller") + 1).alias("net_rank"),
    )


def best_by_category(
    orders: DataFrame, dim_product: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by net sales per month and top-level category, with their share."""
    monthly_sales = orders.groupBy(
        month_start("order_date").alias("month_start"), "product_id"
    ).agg(F.sum("quantity").alias("units"), F.sum(net()).alias("net_amount"))
    categories = dim_product.select("product_id", "category_l1")
    categorized = monthly_sales.join(categories, "product_id", "left")
    products = materialize(categorized.fillna(UNKNOWN, ["category_l1"]))

    group_keys = ["month_start", "category_l1"]
    top_products = top_n_per_key(
        products, group_keys, [F.desc("net_amount"), "product_id"], top_n, "place"
    )
    category_totals = products.groupBy(*group_keys).agg(
        F.sum("net_amount").alias("category_net")
    )
    share = safe_divide("net_amount", "category_net").alias("category_share")
    return top_products.join(category_totals, group_keys).select(
        *group_keys, "place", "product_id", "units", "net_amount", share
    )


def find_copurchased_products(orders: DataFrame) -> DataFrame:
    """Return product pairs that occur in at least two baskets, with their lift.

    A basket consists of the orders with the same non-null customer ID and order timestamp.
    """
    basket_items = orders.where(F.col("customer_id").isNotNull()).select(
        F.struct("customer_id", "order_date").alias("basket"),
        F.col("product_id").alias("item"),
    )
    distinct_basket_items = materialize(basket_items.distinct())
    (frequent_pairs, basket_count), item_counts = run_concurrently(
        orders.sparkSession,
        lambda: count_frequent_pairs(distinct_basket_items),
        lambda: materialize(distinct_basket_items.groupBy("item").count()),
    )
    pairs = materialize(frequent_pairs.toDF("product_a", "product_b", "pair_baskets"))
    count_lookups = {
        f"product_{s}": item_counts.toDF(f"product_{s}", f"baskets_{s}") for s in "ab"
    }
    lift = safe_divide(
        F.col("pair_baskets") * float(basket_count),
        F.col("baskets_a").cast("double") * F.col("baskets_b"),
    )
    return lookup(pairs, count_lookups, list(count_lookups), "inner").select(
        *pairs.columns, "baskets_a", "baskets_b", lift.alias("lift")
    )


def stock_cover(
    stock_counts: DataFrame, orders: DataFrame, run_date: date
) -> DataFrame:
    """Return each product's latest stock and days of cover, based on the last four weeks of sales.

    Stock counts with null fields are dropped. If two counts share a timestamp, the lower is used.
    """
    counts = stock_counts.dropna().withColumn("product_id", F.trim("product_id"))
    latest = first_per_key(
        counts, ["product_id", "depot"], [F.desc("counted_at"), "on_hand"]
    )
    stock = latest.groupBy("product_id").agg(
        F.count("*").alias("depots"), *summed("on_hand")
    )

    day = F.to_date("order_date")
    recent_orders = orders.where(
        (day >= run_date - timedelta(COVER_DAYS)) & (day < run_date)
    )
    sales = recent_orders.groupBy("product_id").agg(
        F.sum("quantity").alias("units_28_days")
    )
    days_of_cover = safe_divide(F.col("on_hand") * COVER_DAYS, "units_28_days")
    return (
        stock.join(sales, "product_id", "left")
        .fillna(0)
        .withColumn("days_of_cover", days_of_cover)
    )


def sales_by_category_tree(
    categories: DataFrame, catalog: DataFrame, orders: DataFrame
) -> DataFrame:
    """Roll up product counts and sales for each category, including all of its descendants."""
    measures = ("product_count", "order_count", "net_amount")
    product_sales = orders.groupBy("product_id").agg(*count_and_net())
    direct_totals = (
        catalog.join(product_sales, "product_id", "left")
        .groupBy("category_id")
        .agg(F.count("*").alias("product_count"), *summed("order_count", "net_amount"))
    )
    hierarchy = flatten_category_hierarchy(categories)
    subtree_totals = (
        hierarchy.join(direct_totals, "category_id", "left")
        .withColumn("category_id", F.explode("lineage"))
        .groupBy("category_id")
        .agg(*summed(*measures))
    )
    return hierarchy.join(subtree_totals, "category_id").select(
        "category_id", "category_name", "top_category_id", "depth", *measures
    )
