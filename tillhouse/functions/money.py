"""Canonical order amount calculations, using exact decimal arithmetic.

The expressions read the typed columns ``quantity``, ``unit_price`` and ``discount_pct``. Their
types are wide enough to hold the largest valid order without overflow or precision loss.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_RATE = Decimal("0.08")

SALES_TOTAL_COLUMNS = (
    "order_count",
    "units",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "tax_amount",
)


def gross() -> Column:
    """Return the gross amount: quantity times unit price."""
    return F.col("quantity") * F.col("unit_price")


def discount() -> Column:
    """Return the discount amount, treating a null discount as 0."""
    return gross() * F.coalesce("discount_pct", F.lit(0).cast("decimal(5,4)"))


def net() -> Column:
    """Return the net amount: gross minus discount."""
    return gross() - discount()


def tax(net_amount: Column) -> Column:
    """Return the tax on a single or aggregated net amount."""
    # Cast first: Spark reduces the scale of a product whose precision would exceed 38 digits.
    return net_amount.cast("decimal(35,6)") * F.lit(TAX_RATE)


def order_amounts() -> dict[str, Column]:
    """Return the amount columns stored with every order."""
    return {
        "discount_amount": discount().cast("decimal(28,6)"),
        "gross_amount": gross(),
        "net_amount": net(),
    }


def count_and_net() -> list[Column]:
    """Return aggregate expressions for the order count and total net amount."""
    return [F.count("*").alias("order_count"), F.sum(net()).alias("net_amount")]


def sales_totals(order_count: Column | None = None) -> list[Column]:
    """Return aggregate expressions for ``SALES_TOTAL_COLUMNS`` over a group of orders.

    Net and tax are linear in the gross and discount sums, so they are computed once per group.
    """
    net_amount = F.sum(gross()) - F.sum(discount())
    return [
        (F.count("*") if order_count is None else order_count).alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum(gross()).cast("decimal(38,2)").alias("gross_amount"),
        F.sum(discount()).cast("decimal(38,6)").alias("discount_amount"),
        net_amount.alias("net_amount"),
        tax(net_amount).alias("tax_amount"),
    ]


def summed(*columns: str) -> list[Column]:
    """Return a sum for each column, aliased to the same name, with null sums replaced by 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns]


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide as doubles, returning null when the denominator is null or 0."""
    dividend, divisor = (
        F.col(x) if isinstance(x, str) else x for x in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
