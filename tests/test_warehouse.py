from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.comparison import assert_matches_specification
from tests.hostile_shop import EdgeCaseDataGenerator, write_extracts
from tests.rows import make_df, source, values
from tillhouse.bronze.products import read_catalog
from tillhouse.gold.dim_date import (
    add_missing_order_dates,
    build_dim_date,
    build_calendar_rows,
)
from tillhouse.gold.fact_sales import import_history, upsert_fact_sales, with_measures
from tillhouse.gold.star import StarSchema
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans.nightly import import_dimensions
from tillhouse.sources.database import Database, read_source_table
from tillhouse.warehouse.export import (
    refresh_stale_daily_sales,
    export_dimension,
    export_gold,
    export_star_schema,
)
from tillhouse.warehouse.layout import (
    DAILY_SALES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
)
from tillhouse.warehouse.queries import warehouse_export_sales
from tillhouse.warehouse.targets import FolderWarehouse, JdbcWarehouse


@pytest.fixture(params=["folders", "database"])
def warehouse(request, lake):
    if request.param == "folders":
        return FolderWarehouse(lake)
    return JdbcWarehouse(request.getfixturevalue("database"))


def make_star_schema(*orders, customer=None):
    return StarSchema(
        with_measures(source("order_history", *orders)),
        build_calendar_rows(make_df("full_date date", [(date(2023, 1, 15),)])),
        source("prior_dim_customer", customer or {}),
        source("prior_dim_product", {}),
    )


def test_export_quarantines_rows_that_violate_constraints(lake, warehouse):
    star_schema = make_star_schema(
        {"unit_price": Decimal("0.05"), "discount_pct": Decimal("0.1")},
        {"order_id": "guest", "customer_key": -1, "product_key": -1},
        {"order_id": "A", "order_date": datetime(2000, 1, 1)},
        {"order_id": "B", "customer_key": 9},
        {"order_id": "C", "product_key": 9},
        {"order_id": "D" * 51},
        {"order_id": "E", "quantity": 10**9},
    )
    metrics = export_star_schema(lake, warehouse, star_schema, "b")
    assert list(metrics.values()) == [1, 2, 2, 2, 5]
    assert [
        reason for _, reason in values(lake.refused_sales.read(), "order_id", "refusal")
    ] == [
        "unknown_day",
        "lost_customer",
        "lost_product",
        "order_id_too_long",
        "amount_too_large",
    ]
    assert values(
        warehouse.read(FACT_SALES), "order_id", "discount_amount", "net_amount"
    ) == [
        ("O1", Decimal("0.01"), Decimal("0.05")),
        ("guest", Decimal(0), Decimal(10)),
    ]
    refresh_stale_daily_sales(lake, warehouse)
    assert values(
        warehouse.read(DAILY_SALES), "date_key", "order_count", "net_amount"
    ) == [(20230115, 2, Decimal("10.05"))]


def test_second_export_updates_in_place_without_duplicates(lake, warehouse):
    export_star_schema(lake, warehouse, make_star_schema({}, {"order_id": "O2"}), "one")
    updates = {"is_current": False, "first_name": "é" * 101}
    export_star_schema(
        lake,
        warehouse,
        make_star_schema({}, {"order_id": "O3"}, customer=updates),
        "two",
    )
    assert values(warehouse.read(FACT_SALES), "order_id") == ["O1", "O3"]
    customers_df = warehouse.read(DIM_CUSTOMER)
    assert values(
        customers_df, "customer_key", "first_name", "is_current", "was_cut"
    ) == [
        (-1, None, True, False),
        (1, "é" * 100, False, True),
    ]


def test_incremental_export_loads_only_changed_days(lake, warehouse):
    def order(order_id, year, month):
        return {"order_id": order_id, "order_date": datetime(year, month, 15)}

    refreshed_days = []

    def export():
        metrics = export_gold(lake, warehouse, "b", incremental=True)
        refreshed_days.append(refresh_stale_daily_sales(lake, warehouse)["days"])
        return metrics["sales_exported"], metrics["sales_refused"]

    import_dimensions(
        lake, source("prior_dim_customer", {}), source("prior_dim_product", {})
    )
    build_dim_date(lake)
    existing_orders = [
        order("moves", 2023, 1),
        order("stays", 2023, 2),
        order("early", 2000, 1),
    ]
    import_history(lake, source("order_history", *existing_orders))
    assert export() == (2, 1)

    upsert_fact_sales(
        lake, with_measures(source("order_history", order("moves", 2023, 3))), "b"
    )
    assert export() == (1, 0)
    assert values(lake.refused_sales.read(), "order_id") == ["early"]

    add_missing_order_dates(lake, lake.fact_sales.read())
    assert [export(), export()] == [(1, 0), (0, 0)]
    assert lake.refused_sales.read().isEmpty()
    sales_df = warehouse.read(FACT_SALES)
    assert values(sales_df, "date_key") == [20000115, 20230215, 20230315]
    assert len(set(values(sales_df, "sale_key"))) == 3
    assert refreshed_days == ["all", 2, 1, 0]
    assert values(warehouse.read(DAILY_SALES), "date_key") == values(
        sales_df, "date_key"
    )


def test_dimension_export_upserts_only_changed_rows_and_preserves_created_at(warehouse):
    def export(*customers):
        count = export_dimension(
            warehouse, DIM_CUSTOMER, source("prior_dim_customer", *customers)
        )
        target_df = warehouse.read(DIM_CUSTOMER)
        return count, values(target_df, "customer_key", "created_at", "updated_at")

    _, initial = export({}, {"customer_key": 2})
    assert export({}, {"customer_key": 2}) == (0, initial)
    count, (*unchanged, (_, created_at, updated_at)) = export(
        {}, {"customer_key": 2, "city": None}
    )
    assert (count, unchanged, created_at) == (
        1,
        initial[:2],
        initial[2][1],
    ) and updated_at > created_at


def test_export_raises_with_product_id_that_collides_after_truncation(warehouse):
    colliding_products = [
        {"product_key": key, "product_id": "x" * 50 + str(key)} for key in (1, 2)
    ]
    with pytest.raises(ConstraintViolation, match=f"product_id '{'x' * 50}' 2 times"):
        export_dimension(
            warehouse, DIM_PRODUCT, source("prior_dim_product", *colliding_products)
        )
    assert not warehouse.has(DIM_PRODUCT)


def test_created_tables_have_indexes_unique_constraint_and_defaults(lake, database):
    warehouse = JdbcWarehouse(database)
    export_star_schema(lake, warehouse, make_star_schema({}), "b")
    indexes_df = database.query(
        "SELECT tablename FROM sys.sysconglomerates JOIN sys.systables USING (tableid)"
        " WHERE isindex"
    )
    tables = ["DIM_CUSTOMER", "DIM_PRODUCT", "FACT_SALES"]
    assert [values(indexes_df).count(table) for table in tables] == [3, 2, 4]

    insert_sql = 'INSERT INTO gold.dim_product ("product_key", "product_id", "product_name") VALUES '
    database.execute(insert_sql + "(2, 'P2', 'Desk')")
    assert values(
        warehouse.read(DIM_PRODUCT).where("product_key = 2"), "is_active"
    ) == [True]
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute(insert_sql + "(3, 'P1', 'Desk')")


def test_incremental_export_to_new_warehouse_performs_full_load(lake, database):
    import_dimensions(
        lake, source("prior_dim_customer", {}), source("prior_dim_product", {})
    )
    import_history(lake, source("order_history", {}))
    add_missing_order_dates(lake, lake.fact_sales.read())
    for target in (FolderWarehouse(lake), JdbcWarehouse(database)):
        assert export_gold(lake, target, "b", incremental=True)["sales_exported"] == 1


def test_dimension_export_rejects_duplicate_keys(lake):
    with pytest.raises(ConstraintViolation, match="repeated customer_key"):
        export_dimension(
            FolderWarehouse(lake), DIM_CUSTOMER, source("prior_dim_customer", {}, {})
        )


def test_rows_staged_twice_by_task_retry_are_deduplicated(lake, database, monkeypatch):
    append = Database.append
    monkeypatch.setattr(
        Database, "append", lambda *args: (append(*args), append(*args))
    )
    warehouse = JdbcWarehouse(database)
    export_star_schema(lake, warehouse, make_star_schema({}), "b")
    assert (
        warehouse.read(FACT_SALES).count(),
        warehouse.read(DIM_PRODUCT).count(),
    ) == (1, 2)


def test_failed_database_load_preserves_existing_rows(lake, database):
    warehouse = JdbcWarehouse(database)
    export_star_schema(lake, warehouse, make_star_schema({}), "b")
    with pytest.raises(Py4JJavaError, match="foreign key"):
        warehouse.load(
            FACT_SALES, warehouse.read(FACT_SALES).withColumn("date_key", F.lit(0))
        )
    assert values(warehouse.read(FACT_SALES), "date_key") == [20230115]


def test_columns_missing_from_target_must_be_mapped_or_excluded(database):
    def export(**column_mapping):
        warehouse = JdbcWarehouse(
            database, column_names={"dim_product": column_mapping}
        )
        products_df = source("prior_dim_product", {"category_l1": "Home"})
        export_dimension(warehouse, DIM_PRODUCT, products_df)

    export(category_l1="top_category", was_cut=None, created_at=None)
    export(category_l1="top_category", was_cut=None, created_at=None)
    assert values(database.read("gold.dim_product", None), "top_category") == [
        "Home",
        None,
    ]
    with pytest.raises(
        ConstraintViolation, match="lacks category_l1, was_cut, created_at"
    ):
        export()
    with pytest.raises(ValueError, match="product_name"):
        export(product_name=None)


def test_read_catalog_applies_column_mapping(database):
    catalog_df = source("product_catalog", {})
    source_df = catalog_df.withColumnRenamed("product_name", "name").drop("updated_at")
    database.append("gold.products", source_df)
    mapping = {"product_name": "name", "updated_at": None}
    assert values(
        read_catalog(database.spark, "gold.products", database, mapping)
    ) == values(catalog_df)


def test_catalog_is_read_from_database_in_parallel(database):
    times = [None, *(datetime(2020 + n, 1, 1, 8) for n in range(5))]
    catalog_df = source(
        "product_catalog",
        *(
            {"product_id": f"P{n}", "created_at": ts, "list_price": n}
            for n, ts in enumerate(times)
        ),
    )
    database.append("gold.catalog", catalog_df)
    result_df = read_source_table(
        database, "gold.catalog", "product_catalog", split_by="created_at"
    )
    assert result_df.dtypes == catalog_df.dtypes and values(result_df) == values(
        catalog_df
    )
    assert (
        result_df.select(F.spark_partition_id()).distinct().count()
        == database.connections
    )


@pytest.mark.parametrize("data", ["sample", "hostile"])
def test_exported_sales_match_specification(spark, extracts_at, tmp_path, data):
    use_edge_cases = data == "hostile"
    data_dir = (
        write_extracts(tmp_path, EdgeCaseDataGenerator(1).tables())
        if use_edge_cases
        else extracts_at(0.001)
    )
    sales_df = warehouse_export_sales(spark, data_dir)
    assert_matches_specification(sales_df.drop("sale_key"), "accepted_sales", data_dir)
    keys = values(sales_df, "sale_key")
    assert keys[0] > 0 and len(set(keys)) == len(keys)
