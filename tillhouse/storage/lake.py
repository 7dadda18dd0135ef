"""Data lake table definitions, grouped by layer."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import SparkSession

from tillhouse.session import configure_session
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.table import Table, WriteListener

INGESTION_DATE_PARTITION_COLUMNS = ("_ingestion_date",)
ORDER_MONTH_PARTITION_COLUMNS = ("order_year", "order_month")

# Subpartition each month by day, so an order correction rewrites only that day's partition.
ORDER_DAY_PARTITION_COLUMNS = (*ORDER_MONTH_PARTITION_COLUMNS, "date_key")


class Lake:
    """A catalog of the tables under one root directory, on any file system Spark supports.

    ``listener`` is notified of every write, for monitoring and failure recovery testing.
    """

    def __init__(
        self, spark: SparkSession, root: str, listener: WriteListener | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self._listener = listener

        self.bronze_orders = self.table(
            "bronze/orders", INGESTION_DATE_PARTITION_COLUMNS
        )
        self.bronze_customers = self.table(
            "bronze/customers", INGESTION_DATE_PARTITION_COLUMNS
        )
        self.bronze_products = self.table(
            "bronze/products", INGESTION_DATE_PARTITION_COLUMNS
        )
        self.bronze_events = self.table("bronze/events", ["event_date"])
        self.bronze_stock = self.table(
            "bronze/stock_counts", INGESTION_DATE_PARTITION_COLUMNS
        )
        self.order_files = self.table("bronze/order_files")
        self.withdrawn_orders = self.table(
            "bronze/orders_withdrawn", INGESTION_DATE_PARTITION_COLUMNS
        )

        self.rejected_orders = self.table(
            "bronze/orders_rejected", INGESTION_DATE_PARTITION_COLUMNS
        )
        self.recovered_orders = self.table("bronze/orders_recovered")
        self.rejected_stock = self.table(
            "bronze/stock_counts_rejected", INGESTION_DATE_PARTITION_COLUMNS
        )
        self.corrupt_orders = self.table(
            "bronze/orders_corrupt", INGESTION_DATE_PARTITION_COLUMNS
        )
        self.rejected_legacy_orders = self.table(
            "bronze/legacy_orders_rejected", INGESTION_DATE_PARTITION_COLUMNS
        )
        self.rejected_customers = self.table(
            "bronze/customers_rejected", INGESTION_DATE_PARTITION_COLUMNS
        )
        self.rejected_pages = self.table(
            "bronze/customer_pages_rejected", INGESTION_DATE_PARTITION_COLUMNS
        )
        self.rejected_events = self.table(
            "bronze/events_rejected", INGESTION_DATE_PARTITION_COLUMNS
        )

        self.silver_orders = self.table(
            "silver/orders", (*ORDER_MONTH_PARTITION_COLUMNS, "order_date_key")
        )
        self.silver_customers = self.table("silver/customers")
        self.silver_products = self.table("silver/products")
        self.silver_stock = self.table("silver/stock_counts", ["week_start"])
        self.all_orders = self.table("silver/all_orders", ORDER_MONTH_PARTITION_COLUMNS)
        self.customer_edits = self.table("silver/customer_edits", ["customer_bucket"])
        self.undated_customer_edits = self.table("silver/undated_customer_edits")

        self.dim_customer = self.table("gold/dim_customer")
        self.dim_customer_replay = self.table("gold/dim_customer_replay")
        self.dim_product = self.table("gold/dim_product")
        self.dim_date = self.table("gold/dim_date")
        self.fact_sales = self.table("gold/fact_sales", ORDER_DAY_PARTITION_COLUMNS)
        self.fact_inventory = self.table("gold/fact_inventory", ["week_start"])
        self.refused_sales = self.table("gold/fact_sales_refused")
        self.daily_sales = self.table("gold/daily_sales")
        self.sales_cube = self.table("gold/sales_cube")
        self.customer_overview = self.table("gold/customer_overview")
        self.buyer_sketches = self.table("gold/buyer_sketches")

        self.live_sales = self.table("gold/live_sales", ORDER_MONTH_PARTITION_COLUMNS)
        self.order_versions = self.table("gold/order_versions", ["version_month"])
        self.customer_revisions = self.table("gold/customer_revisions")
        self.site_activity = self.table("gold/site_activity")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the shared scratch directory, isolated from production."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """The table with a name such as ``gold/fact_sales``."""
        return Table(self.spark, self.path(name), partition_by, self._listener)

    def standard_tables(self) -> list[Table]:
        """Return all predefined tables, including those not yet written."""
        return [table for table in vars(self).values() if isinstance(table, Table)]

    def path(self, name: str) -> str:
        """Resolve a path relative to the lake root."""
        return f"{self.root}/{name}"
