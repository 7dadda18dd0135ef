"""Product dimension (SCD Type 1): attributes are overwritten and surrogate keys never change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.batch import Report, report
from tillhouse.gold.categories import LEVEL_COLUMNS, flatten_category_hierarchy
from tillhouse.gold.keys import get_max_key
from tillhouse.operators.changes import compare_states
from tillhouse.operators.constraints import require_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import number_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.storage.lake import Lake
from tillhouse.storage.table import create_empty_df

COMPARED_COLUMNS = ("product_name", "brand", "list_price", "cost_price", "is_active")


def merge_products(
    dimension: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Upsert Silver products into the dimension, leaving delisted products unchanged.

    New products get surrogate keys in ID order, continuing from the existing maximum.
    """
    existing_keys = dimension.select("product_id", "product_key")
    new_ids = products.select("product_id").join(
        existing_keys, "product_id", "left_anti"
    )
    numbered_ids, max_key, category_levels = run_concurrently(
        dimension.sparkSession,
        lambda: number_rows(new_ids, ["product_id"], "number"),
        lambda: get_max_key(dimension, "product_key"),
        lambda: flatten_category_hierarchy(categories).select(
            "category_id", *LEVEL_COLUMNS
        ),
    )
    all_keys = existing_keys.union(
        numbered_ids.select("product_id", F.col("number") + max_key)
    )
    enriched = lookup(products, {"category_id": category_levels}, ["product_id"])
    listed = enriched.withColumn("launch_date", F.to_date("created_at"))
    delisted = dimension.join(products, "product_id", "left_anti")
    return (
        listed.join(all_keys, "product_id")
        .select(*dimension.columns)
        .unionByName(delisted)
    )


def update_dim_product(
    lake: Lake, products: DataFrame, categories: DataFrame
) -> Report:
    """Merge Silver products into the dimension table, creating it if it does not exist.

    The result is published only if ``product_id`` is unique.
    """
    table = lake.dim_product
    snapshot = table.snapshot()
    if snapshot.version:
        dimension = snapshot.read()
    else:
        dimension = create_empty_df(
            lake.spark, StructType.fromDDL(SCHEMAS["prior_dim_product"])
        )
    rows_written = table.publish(
        merge_products(dimension, products, categories),
        keep=snapshot.only(()),
        audit=lambda merged: require_key(merged, "product_id", table.name),
    )
    return report(table.name, rows_written=rows_written)


def detect_catalog_changes(dimension: DataFrame, products: DataFrame) -> DataFrame:
    """Return products added, removed or changed in Silver, with their old and new list prices."""
    diff = compare_states(dimension, products, "product_id", COMPARED_COLUMNS)
    return diff.where(F.col("change_type") != "unchanged").select(
        "product_id",
        "change_type",
        "changed_columns",
        F.col("old.list_price").alias("old_list_price"),
        F.col("new.list_price").alias("new_list_price"),
    )
