"""Container for the star schema's fact and dimension tables."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from tillhouse.storage.lake import Lake


class StarSchema(NamedTuple):
    """The sales fact table and its three dimensions."""

    facts: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame

    @classmethod
    def published_in(cls, lake: Lake) -> Self:
        """Read the currently published star schema tables from the lake."""
        tables = (lake.fact_sales, lake.dim_date, lake.dim_customer, lake.dim_product)
        return cls(*(table.read() for table in tables))
