"""Customer reports: top customers, RFM scores and a per-customer overview."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import count_and_net, summed
from tillhouse.gold.dim_customer import get_current_versions
from tillhouse.operators.best import greatest_per_key
from tillhouse.operators.ordering import count_smaller
from tillhouse.storage.scratch import materialize

SCORE_LEVELS = 5


def best_customers(
    orders: DataFrame, dim_customer: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top customers by net amount across all versions, with their current names."""
    sort_keys = [(-F.col("net_amount")).alias("shortfall"), "customer_id"]
    customer_orders = orders.where(F.col("customer_id").isNotNull())
    top_customers = (
        customer_orders.groupBy("customer_id")
        .agg(*count_and_net())
        .orderBy(*sort_keys)
        .limit(places)
    )
    ranking = F.sort_array(
        F.collect_list(F.struct(*sort_keys, "order_count", "net_amount"))
    )
    entries = top_customers.agg(ranking.alias("ranking")).select(
        F.posexplode("ranking").alias("n", "entry")
    )
    ranked = materialize(entries.select((F.col("n") + 1).alias("place"), "entry.*"))
    # Semi-join first so that only the top customers' dimension rows are shuffled.
    current_versions = get_current_versions(
        dim_customer.join(ranked, "customer_id", "left_semi")
    )
    return ranked.join(current_versions, "customer_id", "left").select(
        "place", "customer_id", "full_name", "segment", "order_count", "net_amount"
    )


def compute_rfm(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's days from last order to ``as_of``, order count and net amount."""
    recency = F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days")
    customer_orders = orders.where(F.col("customer_id").isNotNull())
    return customer_orders.groupBy("customer_id").agg(recency, *count_and_net())


def rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Assign RFM scores from 1 to 5 based on the share of customers who rank strictly lower.

    Ties get the same score. The exact ranking is only used to find each score's minimum threshold.
    Customers are then scored against those few thresholds, which avoids a join.
    """
    customers = materialize(compute_rfm(orders, as_of))
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("net_amount"),
    }
    unpivoted = customers.withColumns(measures).unpivot(
        [], list(measures), "measure", "merit"
    )
    bucket = F.expr(f"{SCORE_LEVELS} * smaller div {max(customers.count(), 1)}").alias(
        "level"
    )
    ranked = count_smaller(unpivoted, "merit", ["measure"])
    thresholds = (
        ranked.groupBy("measure", bucket).agg(F.min("merit").alias("lowest")).collect()
    )

    scores = dict.fromkeys(measures, F.lit(1))
    for measure, bucket, threshold in sorted(thresholds):
        scores[measure] = F.when(measures[measure] >= threshold, bucket + 1).otherwise(
            scores[measure]
        )
    return customers.withColumns(scores)


def get_latest_order_versions(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest version of each order across both inputs, preferring ``incoming`` on ties.

    ``incoming`` has the Silver schema and may contain multiple versions of an order.
    """
    renamed = incoming.withColumnRenamed("_ingested_at", "delivered_at")
    common_columns = [name for name in history.columns if name in renamed.columns]
    combined = renamed.select(*common_columns, "_row_hash").union(
        history.select(*common_columns, F.lit(None))
    )
    return greatest_per_key(combined, ["order_id"], ["delivered_at", "_row_hash"]).drop(
        "_row_hash"
    )


def build_customer_overview(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row of CRM attributes and order metrics per customer in Silver or ``orders``."""
    product_totals = orders.groupBy("customer_id", "product_id").agg(
        *count_and_net(),
        F.sum("quantity").alias("units"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )
    customer_totals = product_totals.groupBy("customer_id").agg(
        *summed("order_count", "net_amount"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
        F.min(F.struct(-F.col("units"), "product_id"))["product_id"].alias(
            "top_product_id"
        ),
    )
    profiles = customers.withColumn("in_crm", F.lit(True))
    all_customers = profiles.join(customer_totals, "customer_id", "full").where(
        F.col("customer_id") != ""
    )
    return all_customers.select(
        "customer_id",
        F.col("in_crm").isNotNull().alias("in_crm"),
        "full_name",
        "segment",
        "country",
        F.zeroifnull("order_count").alias("order_count"),
        F.zeroifnull("net_amount").alias("net_amount"),
        "first_order_at",
        "last_order_at",
        "top_product_id",
    )
