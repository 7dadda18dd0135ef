"""Export the stored state from an extract directory and return the resulting warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.batch import Batch
from tillhouse.gold.dim_date import build_standard_calendar
from tillhouse.gold.fact_sales import with_measures
from tillhouse.gold.star import StarSchema
from tillhouse.sources.extracts import DEFAULT_RUN_DAY, extract, extracts
from tillhouse.storage.lake import Lake
from tillhouse.warehouse.export import (
    export_dimension,
    export_star_schema,
    validate_sales,
)
from tillhouse.warehouse.layout import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from tillhouse.warehouse.targets import FolderWarehouse, Warehouse


def warehouse_export_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_day: date = DEFAULT_RUN_DAY,
) -> DataFrame:
    """Export the stored sales and return the accepted rows, cast to the warehouse's types.

    The target defaults to a ``FolderWarehouse``.
    """
    lake = Lake.scratch(spark)
    warehouse = warehouse or FolderWarehouse(lake)
    export_star_schema(
        lake, warehouse, _load_star_schema(spark, data_dir), Batch.nightly(run_day).id
    )
    return warehouse.read(FACT_SALES).drop("created_at", "batch_id")


def warehouse_refused_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored sales that the next export would reject, with the rejection reason."""
    return validate_sales(_load_star_schema(spark, data_dir)).dropna(subset=["refusal"])


def warehouse_export_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the stored customer dimension and read it back, including the unknown member."""
    warehouse = warehouse or FolderWarehouse(Lake.scratch(spark))
    export_dimension(
        warehouse, DIM_CUSTOMER, extract(spark, data_dir, "prior_dim_customer")
    )
    return warehouse.read(DIM_CUSTOMER).drop("created_at", "updated_at")


def warehouse_export_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the stored product dimension and read it back, including the unknown member."""
    warehouse = warehouse or FolderWarehouse(Lake.scratch(spark))
    export_dimension(
        warehouse, DIM_PRODUCT, extract(spark, data_dir, "prior_dim_product")
    )
    return warehouse.read(DIM_PRODUCT).drop("created_at", "updated_at")


def _load_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    history, customers, products = extracts(
        spark, data_dir, "order_history", "prior_dim_customer", "prior_dim_product"
    )
    return StarSchema(
        with_measures(history), build_standard_calendar(spark), customers, products
    )
