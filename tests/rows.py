"""Small frames in the source layouts. A test states only the fields that matter to it.

The people and addresses are made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import SCHEMAS

_DEFAULT_CUSTOMER = {
    "customer_id": "C1",
    "first_name": "Ann",
    "last_name": "Lee",
    "email": "ann@shop.example",
    "segment": "Gold",
    "city": "Oldtown",
    "country": "Norland",
}
_ROW_DEFAULTS = {
    "order_feed": {
        "order_id": "O1",
        "customer_id": "C1",
        "order_date": "2024-01-15 10:00:00",
        "product_id": "P1",
        "quantity": "1",
        "unit_price": "10.00",
        "status": "completed",
        "file_name": "orders_1.csv",
        "delivered_at": datetime(2024, 3, 1),
    },
    "crm_customers": {
        **_DEFAULT_CUSTOMER,
        "street": "1 Lane",
        "registration_date": "2020-01-01",
        "last_updated": "2024-01-01T00:00:00",
        "fetched_at": datetime(2024, 3, 1),
    },
    "crm_pages": {"fetched_at": datetime(2024, 3, 1)},
    "product_catalog": {"product_id": "P1", "product_name": "Lamp"},
    "order_history": {
        "order_id": "O1",
        "customer_id": "C1",
        "product_id": "P1",
        "customer_key": 1,
        "product_key": 1,
        "order_date": datetime(2023, 1, 15),
        "quantity": 1,
        "unit_price": Decimal("10.00"),
        "delivered_at": datetime(2023, 1, 16),
    },
    "prior_dim_customer": {
        **_DEFAULT_CUSTOMER,
        "customer_key": 1,
        "full_name": "Ann Lee",
        "effective_date": date(2022, 1, 1),
        "expiry_date": date(2099, 12, 31),
        "is_current": True,
        "version": 1,
    },
    "prior_dim_product": {"product_key": 1, "product_id": "P1", "product_name": "Lamp"},
}


def source(layout: str, *rows: dict) -> DataFrame:
    """Rows in a declared layout. Fields left out have usual values, or are null."""
    return _create_df(
        SCHEMAS[layout], [{**_ROW_DEFAULTS.get(layout, {}), **row} for row in rows]
    )


def make_df(schema: str, rows) -> DataFrame:
    """Tuples as a frame."""
    names = StructType.fromDDL(schema).names
    return _create_df(schema, [dict(zip(names, row, strict=True)) for row in rows])


def values(rows: DataFrame, *columns: str) -> list:
    """The sorted rows as tuples, or as plain values if there is one column. Nulls come last."""
    found = [tuple(row) for row in rows.select(*columns or rows.columns).collect()]
    found.sort(key=lambda row: [(value is None, value) for value in row])
    return [row if len(row) > 1 else row[0] for row in found]


def _create_df(schema: str, rows: list[dict]) -> DataFrame:
    declared = StructType.fromDDL(schema)
    assert all(set(row) <= set(declared.names) for row in rows)
    table = pa.Table.from_pylist(rows, to_arrow_schema(declared))
    return SparkSession.active().createDataFrame(table, declared)
