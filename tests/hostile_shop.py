"""Small test extracts full of edge cases. All people, addresses and malformed text are synthetic.

Ids and timestamps have low cardinality, so duplicates, ties and overlaps are common. Keys are skewed:
one order, one customer and one product each account for about a third of their table.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import CUSTOMER_FIELDS, ORDER_FIELDS, SCHEMAS

DELIVERY_TIMES = [
    datetime(2024, 1, 1, 0, 30),
    datetime(2024, 3, 13, 0, 30),
    datetime(2024, 3, 13, 23, 59, 59, 999999),
    datetime(2024, 5, 31, 23, 59, 59),
    datetime(2024, 6, 1),
    datetime(2024, 7, 1, 0, 30),
    datetime(2024, 7, 9, 12),
]
ORDER_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2019, 12, 31, 23, 59, 59),
    datetime(2020, 1, 1),
    datetime(2021, 1, 3, 8),
    datetime(2022, 2, 28, 8),
    datetime(2022, 3, 1),
    datetime(2022, 3, 7, 8),
    datetime(2022, 12, 31, 23),
    datetime(2023, 1, 1, 8),
    datetime(2023, 3, 31, 8),
    datetime(2023, 9, 30, 23, 59, 59),
    datetime(2023, 10, 1),
    datetime(2024, 2, 29, 8),
    datetime(2024, 6, 2, 23, 59, 59),
    datetime(2024, 6, 3),
    datetime(2024, 6, 30, 23, 59, 59),
    datetime(2024, 7, 1),
    datetime(2030, 12, 31, 23),
    datetime(2031, 1, 1),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "2024-1-01 10:00:00",
    "2024-01-01",
    " 2024-01-01 10:00:00",
    "2024-01-01 10:00:00\n",
    "2024-01-01 10:00:00.5",
    "1500-03-01 10:00:00",
    "9999-12-31 23:59:59",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "+",
    "1e2",
    "0x1",
    "٣",
    "1 2",
    "\t1",
    "1\n",
    "1,5",
    "NaN",
    "1d",
]
QUANTITIES = ["0", "-0", "-2", "+3", " 007 ", "1.0", "1.", "2147483647", "2147483648"]
PRICES = [
    "0",
    "-0.004",
    "-0.005",
    ".5",
    "5.",
    "+1.005",
    " 2.50 ",
    "99999999.994",
    "99999999.995",
]
PERCENTAGES = ["10%", "-5%", "%", ".5%", "12.345 %", "999.994%", "999.995%"]
DISCOUNTS = [*PERCENTAGES, "9.99995", "-0.33335", "1.5"]
EMPTY_VALUES = [None, ""]
STATUSES = [
    *EMPTY_VALUES,
    " Done ",
    "SHIP",
    "in  transit",
    "In Transit",
    "pending\t",
    "ANNULÉ",
]
ADDRESSES = [None, "", " 1 Lane ", "a|b", 'c/o "Mill",\nrear', "back\\", "x" * 300]
NAMES = [
    None,
    "",
    " ",
    "o'neil mc-donald",
    " ÉVA  mária ",
    "a\tb",
    "ОРВЭН",
    "ミル",
    "😀",
    "Ａ",
]
EDGE_CASE_EMAILS = [
    "@x.y",
    "a@b",
    "a@.b",
    "a@..b",
    "a@b.",
    "a@b@c.d",
    "a b@c.d",
    "no@x.INVALID ",
]
EMAILS = [*EMPTY_VALUES, " ", *EDGE_CASE_EMAILS]
SEGMENTS = ["Gold", "Silver", "Bronze", "New"]
PLACES = [None, "", "Unknown", "a|b", " north  END "]


class EdgeCaseDataGenerator:
    """Generates all extracts from a single random seed."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        return {name: getattr(self, name)() for name in SCHEMAS}

    def order_feed(self) -> list[tuple]:
        rows = [
            (
                *self._order(),
                f"orders_{self._any(1, 2)}.csv",
                self._any(*DELIVERY_TIMES),
            )
            for _ in range(700)
        ]
        max_order = (
            "big",
            "C1",
            "2024-06-05 10:00:00",
            "P1",
            "2147483647",
            "99999999.99",
            "-9.9999",
        )
        return [
            *rows,
            *rows[:60],
            (*max_order, None, None, "orders_1.csv", DELIVERY_TIMES[1]),
        ]

    def legacy_orders(self) -> list[tuple]:
        return [(*self._order()[:8], self._any(*DELIVERY_TIMES)) for _ in range(200)]

    def order_csv(self) -> list[tuple]:
        header = ",".join(ORDER_FIELDS)
        names = ["orders.csv", "orders a+b=%20.csv", "Orders_2.csv", "orders_3.csv.tmp"]
        files = {
            name: ["", header, *(self._csv_record() for _ in range(80))]
            for name in names
        }
        files |= {"orders_header.csv": [header], "orders_blank.csv": ["", ""]}
        return [
            (name, index * self._spacing(name), record, self._any(*DELIVERY_TIMES[:4]))
            for name, records in files.items()
            for index, record in enumerate(records)
        ]

    def crm_customers(self) -> list[tuple]:
        rows = [(*self._customer(), self._any(*DELIVERY_TIMES)) for _ in range(300)]
        return rows + rows[:20]

    def crm_pages(self) -> list[tuple]:
        valid = [self._page() for _ in range(12)]
        invalid = [
            None,
            "",
            "null",
            "[]",
            "<html>",
            '{"error": 1}',
            '{"data": {}}',
            '{"data": [1]}',
        ]
        corrupted = [
            valid[0][:-1],
            valid[1] + " x",
            valid[2] * 2,
            f"[{valid[3]}]",
            valid[4] + "]",
        ]
        with_null = '{"data": [{"customer_id": "C1"}, null]}'
        payloads = [*valid, valid[0], '{"data": []}', *invalid, *corrupted, with_null]
        return [
            (n, self._any(*DELIVERY_TIMES), payload)
            for n, payload in enumerate(payloads)
        ]

    def product_categories(self) -> list[tuple]:
        chain = [(n, n - 1) for n in range(11, 30)]
        cycles_and_orphans = [
            (40, 41),
            (41, 42),
            (42, 40),
            (43, 42),
            (44, 44),
            (45, 99),
            (46, 45),
        ]
        edges = [
            (1, None),
            (2, None),
            (3, 1),
            (4, 1),
            (5, 3),
            (10, None),
            *chain,
            *cycles_and_orphans,
        ]
        return [
            (node, parent, self._mostly(f"K{node % 7}", [None]))
            for node, parent in edges
        ]

    def product_catalog(self) -> list[tuple]:
        ids = {self._padded(f"P{self.random.randrange(30)}") for _ in range(90)}
        categories = [None, 98, *(row[0] for row in self.product_categories())]
        return [
            (
                product_id,
                self._any("Lamp", " Lamp ", "Desk", "", "n" * 300),
                self._any(*categories),
                *self._product_details(),
                self._any(None, *ORDER_TIMES),
                self._any(None, *DELIVERY_TIMES[:2]),
            )
            for product_id in sorted(ids)
        ]

    def prior_dim_product(self) -> list[tuple]:
        rows = []
        for number in self.random.sample(range(36), 24):
            brand, *prices_and_status = self._product_details()
            levels = [self._any(None, "Unknown", "K1", "K2") for _ in range(3)]
            surrogate_key = 2**33 + number
            rows.append(
                (
                    surrogate_key,
                    f"P{number}",
                    "Lamp",
                    brand,
                    *levels,
                    *prices_and_status,
                    None,
                )
            )
        return rows

    def prior_dim_customer(self) -> list[tuple]:
        dates = [timestamp.date() for timestamp in ORDER_TIMES[2:13]]
        surrogate_keys = [
            self._any(-1, 0),
            *(2**32 + n for n in self.random.sample(range(150), 110)),
        ]
        return [
            (
                surrogate_key,
                self._hot_or_any("C", 45),
                *(self._mostly("Ann", [*NAMES, "é" * 101]) for _ in range(3)),
                self._mostly("ann@shop.example", EMAILS),
                self._mostly("Gold", [None, *SEGMENTS]),
                *(self._mostly("Town", PLACES) for _ in range(3)),
                self._any(None, date(2020, 1, 1)),
                self._any(*dates),
                self._any(date(2099, 12, 31), *dates),
                self._any(True, False),
                self._any(1, 1, 2, 3, 7),
            )
            for surrogate_key in surrogate_keys
        ]

    def order_history(self) -> list[tuple]:
        return [
            (
                self._mostly(f"O{number}", [f"{number}{'é' * 50}"], odds=0.02),
                self._mostly(self._hot_or_any("C", 60), [None, None, "", " C1"]),
                self._padded(self._hot_or_any("P", 40)),
                self._mostly(2**32 + self.random.randrange(150), [-1]),
                self._mostly(2**33 + self.random.randrange(36), [-1]),
                self._any(*ORDER_TIMES),
                self._mostly(self._any(1, 2, 3), [0, -1, 2**31 - 1]),
                Decimal(
                    self._mostly(
                        self._any("0.05", "19.99"), ["0", "-1.00", "99999999.99"]
                    )
                ),
                self._any(
                    None, *map(Decimal, ["0", "0.1", "0.3333", "1", "-0.5", "9.9999"])
                ),
                self._any(None, "completed", "cancelled", "Cancelled"),
                self._any(*DELIVERY_TIMES),
            )
            for number in range(100, 600)
        ]

    def stock_counts(self) -> list[tuple]:
        return [
            (
                self._mostly(self._padded(self._hot_or_any("P", 30)), [None]),
                self._any(None, "North", "north", "South"),
                self._any(None, *DELIVERY_TIMES[:3]),
                self._any(None, -4, 0, 7, 2**31 - 1),
            )
            for _ in range(200)
        ]

    def events(self) -> list[tuple]:
        timestamps = [
            None,
            *(DELIVERY_TIMES[4] + timedelta(minutes=20 * n) for n in range(-4, 5)),
        ]
        return [
            (
                self.random.randrange(8),
                self._any(*timestamps),
                self._any(None, 1, 2, 3),
                self._any(None, "unknown", "view", "View"),
                self.random.random(),
                None,
            )
            for _ in range(400)
        ]

    def _order(self) -> tuple:
        return (
            self._mostly(self._padded(self._hot_or_any("O", 250)), [None], odds=0.03),
            self._mostly(self._padded(self._hot_or_any("C", 60)), [None]),
            self._mostly(str(self._any(*ORDER_TIMES)), EDGE_CASE_TIMESTAMPS, odds=0.1),
            self._mostly(self._padded(self._hot_or_any("P", 40)), [None], odds=0.03),
            self._mostly("2", QUANTITIES + EDGE_CASE_NUMBERS),
            self._mostly("19.99", PRICES + EDGE_CASE_NUMBERS),
            self._any("0.10", *DISCOUNTS, *EDGE_CASE_NUMBERS),
            self._mostly(f"{self.random.randrange(10**6)} Lane", ADDRESSES),
            self._any("completed", *STATUSES, "unknown"),
        )

    def _csv_record(self) -> str:
        fields = self._order()
        fields = self._mostly(fields, [fields[:8], (*fields, ""), fields[:1]])
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self._any(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        ).writerow(fields)
        return self._mostly(
            buffer.getvalue().removesuffix("\r\n"), ["", " ", ",,,,,,,,"], odds=0.06
        )

    def _customer(self) -> tuple:
        updated_at = self._any(*ORDER_TIMES[8:14]).isoformat()
        edge_case_timestamps = [
            text and text.replace(" 1", "T1") for text in EDGE_CASE_TIMESTAMPS
        ]
        return (
            self._padded(self._hot_or_any("C", 50)),
            *(self._mostly("Ann", NAMES) for _ in range(2)),
            self._any(
                " Ann@shop.example",
                f"{self.random.randrange(200)}@shop.example",
                *EMAILS,
            ),
            self._mostly("Gold", [None, "gold", "Gold ", *SEGMENTS]),
            self._mostly(f"{self.random.randrange(200)} Lane", ADDRESSES),
            *(self._mostly("town", PLACES) for _ in range(2)),
            self._mostly(
                "2020-01-01", [None, "2020-02-30", "2020-1-1", "2020-01-01T00:00:00"]
            ),
            self._mostly(updated_at, [*edge_case_timestamps, "2024-01-01 10:00:00"]),
        )

    def _page(self) -> str:
        records = []
        for _ in range(self.random.randrange(1, 5)):
            extra_fields = [("Email", "x"), ("tags", {"a": [1]})]
            fields = [*zip(CUSTOMER_FIELDS, self._customer()), *extra_fields]
            records.append(dict(self.random.sample(fields, 10)))
        return json.dumps({"page": 1, "data": records}, indent=self._any(None, 1))

    def _product_details(self) -> tuple:
        prices = (
            self._mostly(Decimal("9.99"), [None, Decimal("99999999.99")])
            for _ in range(2)
        )
        return (
            self._mostly("Acme", [None, " ACME "]),
            *prices,
            self._mostly(True, [None, False]),
        )

    def _spacing(self, file_name: str) -> int:
        """Return the record number stride, large for one file so it is restored in several parts."""
        return 200_000 if file_name == "orders.csv" else 1

    def _hot_or_any(self, prefix: str, n_keys: int) -> str:
        return f"{prefix}{1 if self.random.random() < 1 / 3 else self.random.randrange(n_keys)}"

    def _padded(self, text: str) -> str:
        return self._mostly(
            text, [f" {text}", f"{text}  ", f"{text}\t", text.lower(), "", " "]
        )

    def _mostly(self, default, edge_cases: list, odds: float = 0.2):
        return (
            self.random.choice(edge_cases) if self.random.random() < odds else default
        )

    def _any(self, *values):
        return self.random.choice(values)


def write_extracts(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all extracts as Parquet with timezone-naive timestamps. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(
            StructType.fromDDL(ddl.replace(" timestamp", " timestamp_ntz"))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
