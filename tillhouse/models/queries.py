"""Queries that train a model on extracts and return its results. Models go to a scratch lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import category_suggestions as suggestions
from tillhouse.models.category_forecast import forecast_categories
from tillhouse.models.clusters import train_and_assign_clusters
from tillhouse.models.next_quarter import (
    QUARTER,
    predict_customer_value,
    predict_repeat_purchase,
)
from tillhouse.reports.customers import compute_rfm
from tillhouse.sources.extracts import HISTORY_END, extract, extracts
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize

# Hold out the last quarter of the history for evaluation.
CUTOFF = HISTORY_END - QUARTER


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = HISTORY_END
) -> DataFrame:
    """Compute each customer's RFM metrics and assign them to one of five segments."""
    customers = compute_rfm(extract(spark, data_dir, "order_history"), as_of)
    return train_and_assign_clusters(Lake.scratch(spark), customers)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's purchase probability and outcome for the quarter after the cut-off."""
    orders = extract(spark, data_dir, "order_history")
    return predict_repeat_purchase(Lake.scratch(spark), orders, cutoff)[0]


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each customer's predicted and actual net spend for the quarter after the cut-off."""
    orders = extract(spark, data_dir, "order_history")
    return predict_customer_value(Lake.scratch(spark), orders, cutoff)[0]


def category_sales_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HISTORY_END
) -> DataFrame:
    """Forecast four weeks of daily revenue per top-level category from the previous two years."""
    orders, dim_product = extracts(
        spark, data_dir, "order_history", "prior_dim_product"
    )
    return forecast_categories(orders, dim_product, first_day)


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current (if any) and suggested top-level category, and log accuracy."""
    catalog, categories = extracts(
        spark, data_dir, "product_catalog", "product_categories"
    )
    products = suggestions.label_products(catalog, categories)
    predictions = materialize(suggestions.suggest_categories(products))
    suggestions.held_out_accuracy(predictions)
    return predictions
