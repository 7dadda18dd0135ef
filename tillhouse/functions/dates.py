"""Date column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(column: str | Column) -> Column:
    """Return the date dimension key as a ``yyyyMMdd`` integer."""
    return F.year(column) * 10000 + F.month(column) * 100 + F.dayofmonth(column)


def month_start(column: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(column), "month")


def order_month_columns() -> dict[str, Column]:
    """Derive the year and month partition columns for order tables from ``order_date``."""
    return {"order_year": F.year("order_date"), "order_month": F.month("order_date")}


def date_key_month_columns() -> dict[str, Column]:
    """Derive the year and month partition columns for rows that only have a ``date_key``."""
    return {
        "order_year": F.expr("int(date_key div 10000)"),
        "order_month": F.expr("int(date_key div 100 % 100)"),
    }
