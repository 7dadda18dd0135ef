import csv
import json
from datetime import UTC, date, datetime
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import source, values
from tests.settings import settings
from tillhouse.batch import Batch
from tillhouse.bronze.customers import load_customer_pages, load_customers
from tillhouse.bronze.orders import (
    invalid_orders,
    load_order_extract,
    load_orders,
    valid_orders,
)
from tillhouse.bronze.products import load_products
from tillhouse.sources.order_files import read_order_files, restore_order_files
from tillhouse.sources.schemas import ORDER_FIELDS

BATCH = Batch.nightly(date(2024, 3, 1))
HEADER = ",".join(ORDER_FIELDS)


def counts(read=0, valid=0, invalid=0, corrupt=0, loaded_before=0):
    return {f"records_{name}": count for name, count in locals().items()}


def record(order_id, address="1 Lane", quantity="1"):
    return f"{order_id},,2024-01-15 10:00:00,P1,{quantity},10.00,,{address},done"


@pytest.mark.usefixtures("spark")
def test_reject_reason_is_first_failed_validation_rule():
    records = source(
        "order_feed",
        {"order_id": "A", "quantity": "0", "unit_price": None},
        {"order_id": "B", "quantity": "2.5", "unit_price": "-1"},
        {"order_id": "C", "unit_price": "-0.01", "order_date": "soon"},
        {"order_id": "D", "order_date": "2024-13-01 00:00:00"},
        {"order_id": " ", "customer_id": None, "unit_price": "0"},
    )
    assert dict(values(invalid_orders(records), "order_id", "_reject_reason")) == {
        "A": "missing_unit_price",
        "B": "bad_quantity",
        "C": "bad_unit_price",
        "D": "bad_order_date",
    }
    assert values(valid_orders(records, waive=["bad_order_date"]), "order_id") == [
        " ",
        "D",
    ]
    with pytest.raises(ValueError, match="bad_mood"):
        valid_orders(records, waive=["bad_mood"])


@pytest.mark.usefixtures("spark")
def test_bronze_order_has_batch_metadata_and_row_hash():
    row = valid_orders(source("order_feed", {})).first()
    assert (row["_batch_id"], row["_ingestion_date"]) == (
        "20240301_000000",
        date(2024, 3, 1),
    )
    fields = b"O1|C1|2024-01-15 10:00:00|P1|1|10.00|||completed"
    assert row["_row_hash"] == sha256(fields).hexdigest()


def test_retry_appends_only_new_deliveries_and_preserves_source_duplicates(lake):
    initial_rows = [{}, {}, {"quantity": "0"}, {"quantity": "0"}]
    assert load_orders(lake, source("order_feed", *initial_rows)) == counts(
        4, valid=2, invalid=2
    )
    retry_df = source("order_feed", *initial_rows, {"file_name": "orders_2.csv"})
    assert load_orders(lake, retry_df) == counts(5, valid=1, loaded_before=4)
    assert (lake.bronze_orders.read().count(), lake.rejected_orders.read().count()) == (
        3,
        2,
    )


def test_retry_completes_load_that_failed_between_table_writes(lake):
    records = source("order_feed", {}, {"quantity": "0"})
    lake.bronze_orders.append(valid_orders(records))
    assert load_orders(lake, records) == counts(2, invalid=1, loaded_before=1)


def test_dead_letter_table_is_not_created_without_rejects(lake, tmp_path):
    assert load_orders(lake, source("order_feed")) == counts()
    assert load_orders(lake, source("order_feed", {})) == counts(1, valid=1)
    assert [path.name for path in (tmp_path / "lake/bronze").iterdir()] == ["orders"]


def test_filters_deliveries_by_execution_date(lake, tmp_path):
    path = str(tmp_path / "feed")
    source("order_feed", {}, {"delivered_at": datetime(2024, 3, 2, 23)}).write.parquet(
        path
    )
    assert load_order_extract(lake, path, date(2024, 3, 2)) == counts(1, valid=1)
    assert lake.bronze_orders.snapshot().partitions() == {("2024-03-02",)}


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_landed_files_are_split_into_valid_invalid_and_corrupt(
    lake, tmp_path, line_break
):
    # The malformed records are synthetic.
    lines = [
        HEADER,
        record("A", '"5 ""x"" ,y\nz\\"'),
        "",
        record("B", quantity="0"),
        "C,short",
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "orders 1+1.csv").write_bytes(
        line_break.join([*lines, record("D", ",")]).encode()
    )
    (landing / "orders_2.csv").write_text(HEADER)
    (landing / "orders_3.csv.tmp").write_text(f"{HEADER}\n{record('E')}\n")

    records = read_order_files(
        lake.spark, str(landing), datetime(2024, 3, 1, tzinfo=UTC)
    )
    assert load_orders(lake, records) == counts(4, valid=1, invalid=1, corrupt=2)
    assert values(
        lake.bronze_orders.read(), "shipping_address", "status", "_file_name"
    ) == [('5 "x" ,y\nz\\', "done", "orders 1+1.csv")]
    assert values(lake.corrupt_orders.read(), "corrupt_text") == [
        "C,short",
        record("D", ","),
    ]
    assert load_orders(lake, records) == counts(4, loaded_before=4)


@pytest.mark.parametrize("archived", [False, True])
@pytest.mark.parametrize(
    "piece", ["," * 1_100, '"a\nb"' + "," * 1_100], ids=["line", "lines"]
)
def test_quarantines_oversized_record_and_loads_adjacent_records(
    lake, tmp_path, piece, archived
):
    # The malformed records are synthetic; the oversized one has over a million fields.
    oversized = piece * 1_000
    landing = tmp_path / "landing"
    before = record("A", '5" nail')
    after = record("B", '"x\n\ny"')
    exports = {
        "orders 1.csv": ["", HEADER, before, oversized, after, "C,short"],
        "orders_2.csv": [HEADER, record("D")],
    }
    if archived:
        delivered_at = BATCH.started_at
        rows = [
            {
                "file_name": name,
                "record_no": n,
                "record_text": text,
                "delivered_at": delivered_at,
            }
            for name, texts in exports.items()
            for n, text in enumerate(texts)
        ]
        records = restore_order_files(source("order_csv", *rows), str(landing))
    else:
        landing.mkdir()
        for name, texts in exports.items():
            (landing / name).write_bytes("\r\n".join(texts).encode())
        records = read_order_files(lake.spark, str(landing))
    assert load_orders(lake, records) == counts(5, valid=3, corrupt=2)
    assert values(lake.bronze_orders.read(), "shipping_address") == [
        "1 Lane",
        '5" nail',
        "x\n\ny",
    ]
    assert set(values(lake.corrupt_orders.read(), "corrupt_text")) == {
        oversized,
        "C,short",
    }


def test_multipart_customer_extract_is_fully_loaded_exactly_once(lake, as_on_a_cluster):
    first, second = [{}, {}], [{"customer_id": "C2"}]
    for part, loaded in [
        (first, 2),
        (second, 1),
        (first + second, 0),
        ([{}] * 3, 1),
        (second, 0),
    ]:
        metrics = load_customers(lake, source("crm_customers", *part), BATCH)
        assert (
            metrics["rows_loaded"]
            == loaded
            == len(part) - metrics["rows_loaded_before"]
        )
    assert values(lake.bronze_customers.read(), "customer_id") == [
        "C1",
        "C1",
        "C1",
        "C2",
    ]


@pytest.mark.parametrize(
    "beside", [[], [[""] * 1_100_000]], ids=["alone", "beside a huge record"]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, beside):
    # Fuzz the fields with random special characters.
    rng, characters = Random(1), "a ,\"'\\\n\t#\0\ufeffé😀"
    expected = [
        [
            "".join(rng.choices(characters, k=rng.randrange(5))) or None
            for _ in ORDER_FIELDS
        ]
        for _ in range(500)
    ]
    with open(tmp_path / "orders.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [ORDER_FIELDS, *beside, *expected]
        )
    actual = read_order_files(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[: len(ORDER_FIELDS)] for row in actual if not row.corrupt_text], expected
    )


def test_single_line_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("\n".join([HEADER, *map(record, range(200))]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        records = read_order_files(spark, str(tmp_path), single_line=True)
        ids, partition_ids = zip(
            *records.select("order_id", F.spark_partition_id()).collect()
        )
    assert sorted(map(int, ids)) == list(range(200)) and len(set(partition_ids)) > 3


def test_empty_landing_folder_loads_nothing_and_missing_folder_raises(lake, tmp_path):
    assert load_orders(lake, read_order_files(lake.spark, str(tmp_path))) == counts()
    with pytest.raises(FileNotFoundError):
        read_order_files(lake.spark, str(tmp_path / "elsewhere"))


@pytest.mark.usefixtures("spark")
def test_restores_large_export_as_part_files_without_data_loss(tmp_path):
    texts = ["", "", "", "own,header", *(record(n, '"a\nb"') for n in range(8))]
    archive = source(
        "order_csv",
        *(
            {
                "file_name": "orders.csv",
                "record_no": record_no,
                "record_text": text,
                "delivered_at": datetime(2024, 3, 20 - record_no),
            }
            for record_no, text in enumerate(texts)
        ),
    )
    records = restore_order_files(
        archive, str(tmp_path / "landing"), records_per_part=3
    )
    assert len(list(tmp_path.glob("landing/*/*/*.txt"))) == 4
    assert values(records, "order_id", "corrupt_text", "delivered_at") == [
        (str(n), None, datetime(2024, 3, 20)) for n in range(8)
    ]


def test_customer_load_is_idempotent(lake):
    customers_df = source("crm_customers", {}, {}, {"last_updated": "yesterday"})
    assert load_customers(lake, customers_df, BATCH) == {
        "batch_id": "20240301_020000",
        "rows_loaded": 3,
        "rows_loaded_before": 0,
    }
    assert load_customers(lake, customers_df, BATCH)["rows_loaded"] == 0
    assert values(lake.bronze_customers.read(), "last_updated")[1:] == [
        datetime(2024, 1, 1),
        None,
    ]


def test_quarantines_malformed_pages_and_records_without_customer_id(lake):
    # Synthetic API responses, both valid and malformed.
    valid = json.dumps(
        {"data": [{"city": "Oldtown"}, {"customer_id": "C7", "city": "Été"}]}
    )
    payloads = [valid, valid[:-1], valid + "}", valid.replace("u00e9", "u00"), None]
    pages = source(
        "crm_pages", *({"page_id": n, "payload": p} for n, p in enumerate(payloads))
    )
    load_customers(lake, source("crm_customers", {}), BATCH)
    for _ in range(2):
        load_customer_pages(lake, pages, BATCH)
    assert values(lake.bronze_customers.read(), "page_id", "record_index", "city") == [
        (0, 1, "Été"),
        (None, None, "Oldtown"),
    ]
    assert values(lake.rejected_customers.read(), "page_id", "record_index") == [(0, 0)]
    assert (
        values(lake.rejected_pages.read(), "page_id", "payload")
        == [*enumerate(payloads)][1:]
    )


def test_product_load_overwrites_all_previous_catalogs(lake):
    load_products(lake, source("product_catalog", {}), Batch.nightly(date(2024, 2, 1)))
    active = {"product_id": "P2", "is_active": True}
    catalog = source("product_catalog", active, {"product_id": "P3"})
    for partition_by, folder_count in [
        (["_ingestion_date"], 1),
        (["is_active"], 2),
        ([], 1),
    ]:
        assert load_products(lake, catalog, BATCH, partition_by)["rows_loaded"] == 2
        assert len(lake.bronze_products.snapshot().folders) == folder_count
        assert values(lake.bronze_products.read(), *catalog.columns) == values(catalog)
