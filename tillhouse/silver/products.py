"""Silver products: one row per product, including uncategorized and discontinued products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.batch import Report, report
from tillhouse.operators.best import first_per_key
from tillhouse.silver.refinery import add_processing_metadata
from tillhouse.storage.lake import Lake

COLUMNS = (
    "product_id",
    "product_name",
    "category_id",
    "brand",
    "list_price",
    "cost_price",
    "is_active",
    "created_at",
    "updated_at",
)


def get_latest_products(catalog: DataFrame) -> DataFrame:
    """Trim text columns and deduplicate to the most recently updated record per product."""
    trimmed = catalog.withColumn("_id_as_written", F.col("product_id")).withColumns(
        {name: F.trim(name) for name in ("product_id", "product_name", "brand")}
    )
    order_by = [F.desc_nulls_last("updated_at"), "_id_as_written"]
    return first_per_key(trimmed, ["product_id"], order_by).select(*COLUMNS)


def rebuild_products(lake: Lake, batch_id: str) -> Report:
    """Run a full refresh of Silver products, since Bronze holds one complete catalog snapshot."""
    products = get_latest_products(lake.bronze_products.read())
    rows_written = lake.silver_products.replace(
        add_processing_metadata(products, batch_id)
    )
    return report(lake.silver_products.name, rows_written=rows_written)
