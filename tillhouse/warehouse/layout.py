"""Warehouse table schemas, using SQL types supported by both Spark and common databases."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NOT_NULL_SUFFIX = " NOT NULL"

# Database defaults for other clients that insert rows without these columns.
COLUMN_DEFAULTS = {
    "is_holiday": "FALSE",
    "expiry_date": "'2099-12-31'",
    "is_current": "TRUE",
    "version": "1",
    "is_active": "TRUE",
    "discount_amount": "0",
    "created_at": "CURRENT_TIMESTAMP",
    "updated_at": "CURRENT_TIMESTAMP",
}


@dataclass(frozen=True)
class Layout:
    """A table schema with SQL column types. The first column is the primary key.

    ``foreign_keys`` maps a column to the referenced table, whose primary key has the same name.
    """

    name: str
    columns: Mapping[str, str]
    foreign_keys: Mapping[str, "Layout"] = field(default_factory=dict)
    is_dimension: bool = False
    unique: Sequence[str] = ()
    indexed: Sequence[str] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def required(self) -> list[str]:
        return [
            name for name, ddl in self.columns.items() if ddl.endswith(_NOT_NULL_SUFFIX)
        ]

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each VARCHAR column."""
        matches = {
            name: re.match(r"VARCHAR\((\d+)\)", ddl)
            for name, ddl in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    def sql_type(self, column: str) -> str:
        """Return a column's SQL type without its NOT NULL constraint."""
        return self.columns[column].removesuffix(_NOT_NULL_SUFFIX)

    def fitted(self, column: str) -> Column:
        """Coerce a column to its SQL type: truncate strings, round numbers, null on overflow."""
        if column in self.widths:
            return F.substring(column, 1, self.widths[column]).alias(column)
        return F.col(column).try_cast(self.sql_type(column)).alias(column)

    def too_long(self) -> Column:
        """Return a boolean column that is true if any string exceeds its maximum length."""
        exceeds_width = [F.length(name) > width for name, width in self.widths.items()]
        return F.greatest(F.lit(False), *exceeds_width)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly this table's columns, coerced to their declared types."""
        return df.select(*map(self.fitted, self.columns))


_AUDIT_COLUMN_TYPES = {
    "was_cut": "BOOLEAN",
    "created_at": "TIMESTAMP",
    "updated_at": "TIMESTAMP",
}

DIM_DATE = Layout(
    "dim_date",
    {
        "date_key": "INT NOT NULL",
        "full_date": "DATE NOT NULL",
        "day_of_week": "INT NOT NULL",
        "day_name": "VARCHAR(20) NOT NULL",
        "day_of_month": "INT NOT NULL",
        "day_of_year": "INT NOT NULL",
        "week_of_year": "INT NOT NULL",
        "month_number": "INT NOT NULL",
        "month_name": "VARCHAR(20) NOT NULL",
        "quarter": "INT NOT NULL",
        "year": "INT NOT NULL",
        "is_weekend": "BOOLEAN NOT NULL",
        "is_holiday": "BOOLEAN",
        "fiscal_quarter": "INT NOT NULL",
        "fiscal_year": "INT NOT NULL",
    },
    is_dimension=True,
)

DIM_CUSTOMER = Layout(
    "dim_customer",
    {
        "customer_key": "BIGINT NOT NULL",
        "customer_id": "VARCHAR(50) NOT NULL",
        "first_name": "VARCHAR(100)",
        "last_name": "VARCHAR(100)",
        "email": "VARCHAR(255)",
        "segment": "VARCHAR(50)",
        "city": "VARCHAR(100)",
        "country": "VARCHAR(100)",
        "registration_date": "DATE",
        "effective_date": "DATE NOT NULL",
        "expiry_date": "DATE NOT NULL",
        "is_current": "BOOLEAN NOT NULL",
        "version": "INT NOT NULL",
        **_AUDIT_COLUMN_TYPES,
    },
    is_dimension=True,
    indexed=("customer_id", "is_current"),
)

DIM_PRODUCT = Layout(
    "dim_product",
    {
        "product_key": "BIGINT NOT NULL",
        "product_id": "VARCHAR(50) NOT NULL",
        "product_name": "VARCHAR(255) NOT NULL",
        "brand": "VARCHAR(100)",
        "category_l1": "VARCHAR(100)",
        "category_l2": "VARCHAR(100)",
        "category_l3": "VARCHAR(100)",
        "list_price": "DECIMAL(10,2)",
        "cost_price": "DECIMAL(10,2)",
        "is_active": "BOOLEAN",
        "launch_date": "DATE",
        **_AUDIT_COLUMN_TYPES,
    },
    is_dimension=True,
    unique=("product_id",),
)

FACT_SALES = Layout(
    "fact_sales",
    {
        "sale_key": "BIGINT NOT NULL",
        "date_key": "INT NOT NULL",
        "customer_key": "BIGINT NOT NULL",
        "product_key": "BIGINT NOT NULL",
        "order_id": "VARCHAR(50) NOT NULL",
        "quantity": "INT NOT NULL",
        "unit_price": "DECIMAL(10,2) NOT NULL",
        "discount_amount": "DECIMAL(10,2)",
        "gross_amount": "DECIMAL(12,2) NOT NULL",
        "net_amount": "DECIMAL(12,2) NOT NULL",
        "created_at": "TIMESTAMP",
        "batch_id": "VARCHAR(50)",
    },
    foreign_keys={
        "date_key": DIM_DATE,
        "customer_key": DIM_CUSTOMER,
        "product_key": DIM_PRODUCT,
    },
    indexed=("date_key", "customer_key", "product_key"),
)

DAILY_SALES = Layout(
    "mv_daily_sales",
    {
        "date_key": "INT NOT NULL",
        "order_count": "BIGINT NOT NULL",
        "units": "BIGINT NOT NULL",
        "gross_amount": "DECIMAL(28,2) NOT NULL",
        "discount_amount": "DECIMAL(28,2) NOT NULL",
        "net_amount": "DECIMAL(28,2) NOT NULL",
    },
)
