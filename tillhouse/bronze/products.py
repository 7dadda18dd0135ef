"""Full-refresh ingestion of the product catalog into Bronze."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.batch import Batch, Report, report
from tillhouse.bronze.landing import audit_columns
from tillhouse.sources.database import ColumnMapping, Database, read_source_table
from tillhouse.sources.extracts import read_extract
from tillhouse.storage.lake import INGESTION_DATE_PARTITION_COLUMNS, Lake

SOURCE_SYSTEM = "products_db"


def read_catalog(
    spark: SparkSession,
    source: str,
    database: Database | None = None,
    column_mapping: ColumnMapping | None = None,
) -> DataFrame:
    """Read the catalog with its declared schema from ``database`` if given, or from an extract."""
    if database:
        return read_source_table(
            database, source, "product_catalog", "created_at", column_mapping
        )
    return read_extract(spark, source, "product_catalog")


def build_bronze_products(catalog_df: DataFrame, batch: Batch) -> DataFrame:
    """Add the Bronze audit columns to the catalog."""
    audit = audit_columns(F.lit(batch.started_at), SOURCE_SYSTEM)
    return catalog_df.withColumns({**audit, "_batch_id": F.lit(batch.id)})


def load_products(
    lake: Lake,
    catalog_df: DataFrame,
    batch: Batch,
    partition_by: Sequence[str] = INGESTION_DATE_PARTITION_COLUMNS,
) -> Report:
    """Overwrite Bronze products, including partitions from earlier ingestion dates."""
    table = lake.table(lake.bronze_products.name, partition_by)
    rows_loaded = table.replace(build_bronze_products(catalog_df, batch))
    return report("bronze products", batch_id=batch.id, rows_loaded=rows_loaded)
