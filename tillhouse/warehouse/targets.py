"""Where an export goes. A load that failed or was cut short can simply be given again."""

from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby
from threading import RLock
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_month_columns
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.sources.database import ColumnMapping, Database, quoted
from tillhouse.storage.lake import (
    ORDER_DAY_PARTITION_COLUMNS,
    ORDER_MONTH_PARTITION_COLUMNS,
    Lake,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Partition, Table
from tillhouse.warehouse.layout import DAILY_SALES, COLUMN_DEFAULTS, FACT_SALES, Layout

# Order days, as date keys. None stands for all there are.
DateKeys = Collection[int] | None

AMOUNT_COLUMNS = ("gross_amount", "discount_amount", "net_amount")

# The daily summary's sums, with the fact's columns that they add up.
_SUM_COLUMNS = {"units": "quantity", **{name: name for name in AMOUNT_COLUMNS}}


class Warehouse(Protocol):
    """A place for the exported tables."""

    @property
    def identity(self) -> str:
        """Tells this target from others, and gives away no credentials."""

    def has(self, layout: Layout) -> bool:
        """Whether the table exists."""

    def load(self, layout: Layout, rows: DataFrame, days: DateKeys = None) -> int:
        """Merge rows into a dimension, or make them all of another table's days; count them.

        Facts point at a dimension's rows, so none of those is ever taken out.
        """

    def read(self, layout: Layout) -> DataFrame:
        """The table's rows."""

    def last_sale_key(self) -> int:
        """A key after which none is in use."""

    def sum_sales(self, days: DateKeys = None) -> None:
        """Bring those days of the daily summary into line with the fact."""


@dataclass(frozen=True)
class FolderWarehouse:
    """Tables in the lake's ``warehouse`` folder, for bulk loaders and tools that read Parquet.

    The fact has a folder for each day, and is written as the export has laid it out.
    """

    lake: Lake
    identity = "folders"

    def has(self, layout: Layout) -> bool:
        return self._table(layout).exists()

    def load(self, layout: Layout, rows: DataFrame, days: DateKeys = None) -> int:
        table = self._table(layout)
        if table.partition_by:
            rows = rows.withColumns(date_key_month_columns())
            return table.replace(
                rows, partitions=_days_to_partitions(days), gather=False
            )
        if not table.exists() or (days is None and not layout.is_dimension):
            return table.replace(rows)
        rows = materialize(rows)
        count = rows.count()
        if not layout.is_dimension:
            table.replace(
                table.read().where(~F.col("date_key").isin([*days])).unionByName(rows)
            )
        elif count:
            table.replace(
                table.read().join(rows, layout.key, "left_anti").unionByName(rows)
            )
        return count

    def read(self, layout: Layout) -> DataFrame:
        return self._table(layout).read().drop(*ORDER_MONTH_PARTITION_COLUMNS)

    def last_sale_key(self) -> int:
        """Each load continues the keys, so the newest one that is still in use has the highest."""
        newest = self._table(FACT_SALES).snapshot().newest_load()
        return newest.read().agg(F.max("sale_key")).first()[0] if newest.folders else 0

    def sum_sales(self, days: DateKeys = None) -> None:
        stored = self._table(FACT_SALES).snapshot()
        sales = (
            stored if days is None else stored.only(_days_to_partitions(days))
        ).read()
        sums = [F.sum(added).alias(name) for name, added in _SUM_COLUMNS.items()]
        totals = sales.groupBy("date_key").agg(F.count("*").alias("order_count"), *sums)
        self.load(DAILY_SALES, DAILY_SALES.conform(totals), days)

    def _table(self, layout: Layout) -> Table:
        partition_by = ORDER_DAY_PARTITION_COLUMNS if layout is FACT_SALES else ()
        return self.lake.table(f"warehouse/{layout.name}", partition_by)


@dataclass(frozen=True)
class JdbcWarehouse:
    """Tables in an existing schema of a database. Missing tables are created.

    Executors fill a staging table in parallel, and the database then moves its rows over: a
    dimension in one transaction, and the fact in one for each month. A table must have all columns
    of its layout, unless ``column_names`` renames or waives them under the layout's name.
    """

    database: Database
    schema: str = "gold"
    column_names: Mapping[str, ColumnMapping] = field(default_factory=dict)

    # Loads create and drop tables, and side by side they could deadlock in the database's catalog.
    _one_load: RLock = field(
        default_factory=RLock, init=False, repr=False, compare=False
    )

    @property
    def identity(self) -> str:
        return f"{sha256(self.database.url.encode()).hexdigest()[:8]}/{self.schema}"

    def has(self, layout: Layout) -> bool:
        return bool(self._present(layout))

    def load(self, layout: Layout, rows: DataFrame, days: DateKeys = None) -> int:
        # A task that is run again must send the very same rows, for DISTINCT to remove them.
        fixed = materialize(rows.select(*self._their_names(layout)))
        with self._one_load, self._staging_name() as staged:
            columns = self._prepare(layout)
            self.database.append(staged, fixed)
            typed = [
                f"CAST({quoted(name)} AS {layout.sql_type(name)})" for name in columns
            ]
            arrivals = f"SELECT DISTINCT {', '.join(typed)} FROM {staged}"
            if layout.is_dimension:
                self._merge(layout, columns, arrivals)
            else:
                self._move_by_month(layout, columns, staged, arrivals, days)
        return fixed.count()

    def read(self, layout: Layout) -> DataFrame:
        columns = self._columns(layout)
        rows = self.database.read(self._name(layout), split_by=columns[layout.key])
        return (
            rows.select(*columns.values())
            .toDF(*columns)
            .select(*map(layout.fitted, columns))
        )

    def last_sale_key(self) -> int:
        if not self.has(FACT_SALES):
            return 0
        key = quoted(self._columns(FACT_SALES)["sale_key"])
        highest = self.database.query(
            f"SELECT MAX({key}) AS highest FROM {self._name(FACT_SALES)}"
        )
        return highest.first()[0] or 0

    def sum_sales(self, days: DateKeys = None) -> None:
        """The database sums its own rows, and none leaves it."""
        summary = self._prepare(DAILY_SALES)
        fact = {
            ours: quoted(theirs) for ours, theirs in self._columns(FACT_SALES).items()
        }
        values = {"date_key": fact["date_key"], "order_count": "COUNT(*)"} | {
            name: f"SUM(CAST({fact.get(added, 0)} AS {DAILY_SALES.sql_type(name)}))"
            for name, added in _SUM_COLUMNS.items()
        }
        for month in [None] if days is None else _group_days_by_month(days):
            self.database.execute(
                f"DELETE FROM {self._name(DAILY_SALES)}{_build_date_filter(quoted(summary['date_key']), month)}",
                f"INSERT INTO {self._name(DAILY_SALES)} ({_format_column_list(summary.values())})"
                f" SELECT {', '.join(values[name] for name in summary)}"
                f" FROM {self._name(FACT_SALES)}{_build_date_filter(fact['date_key'], month)}"
                f" GROUP BY {fact['date_key']}",
            )

    def _merge(self, layout: Layout, columns: Mapping[str, str], arrivals: str) -> None:
        """Update and insert by key, in statements that need no ``MERGE`` of the database."""
        table, (key, *attributes) = self._name(layout), map(quoted, columns.values())
        declared = ", ".join(
            f"{quoted(columns[name])} {layout.columns[name]}" for name in columns
        )
        with self._staging_name() as distinct:
            arrival = f"FROM {distinct} s WHERE s.{key} = t.{key}"
            updates = ", ".join(
                f"{name} = (SELECT s.{name} {arrival})" for name in attributes
            )
            self.database.execute(
                f"CREATE TABLE {distinct} ({declared}, PRIMARY KEY ({key}))",
                f"INSERT INTO {distinct} {arrivals}",
                f"UPDATE {table} t SET {updates} WHERE t.{key} IN (SELECT {key} FROM {distinct})",
                f"INSERT INTO {table} ({_format_column_list(columns.values())}) SELECT * FROM {distinct} s"
                f" WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key})",
            )

    def _move_by_month(
        self,
        layout: Layout,
        columns: Mapping[str, str],
        staged: str,
        arrivals: str,
        days: DateKeys,
    ) -> None:
        """Days that get no rows are emptied last, so that a refused load loses none of theirs."""
        table = self._name(layout)
        day = quoted(columns["date_key"])
        staged_day = quoted("date_key")
        self.database.execute(_build_index_ddl(staged, "date_key"))
        arriving = self._days(staged, staged_day)
        emptied = (self._days(table, day) if days is None else set(days)) - arriving
        for month in _group_days_by_month(arriving) + _group_days_by_month(emptied):
            self.database.execute(
                f"DELETE FROM {table}{_build_date_filter(day, month)}",
                f"INSERT INTO {table} ({_format_column_list(columns.values())})"
                f" {arrivals}{_build_date_filter(staged_day, month)}",
            )

    def _days(self, table: str, column: str) -> set[int]:
        found = self.database.query(f"SELECT DISTINCT {column} FROM {table}")
        return {day for (day,) in found.collect()}

    @contextmanager
    def _staging_name(self) -> Iterator[str]:
        """A new table name. A table that is made under it is dropped afterwards."""
        table = f"{self.schema}.staged_{uuid4().hex[:16]}"
        try:
            yield table
        finally:
            if self.database.columns(table):
                self.database.execute(f"DROP TABLE {table}")

    def _prepare(self, layout: Layout) -> dict[str, str]:
        """Create the table, with its constraints and indexes, if need be, and give its columns."""
        if not self.has(layout):
            table = self._name(layout)
            names = self._their_names(layout)
            parts = [
                f"{quoted(theirs)} {layout.columns[ours]}"
                + (
                    f" DEFAULT {COLUMN_DEFAULTS[ours]}"
                    if ours in COLUMN_DEFAULTS
                    else ""
                )
                for ours, theirs in names.items()
            ]
            parts.append(f"PRIMARY KEY ({quoted(names[layout.key])})")
            parts += [f"UNIQUE ({quoted(names[column])})" for column in layout.unique]
            for column, target in layout.foreign_keys.items():
                referring = quoted(names[column])
                parts.append(
                    f"FOREIGN KEY ({referring}) REFERENCES {self._name(target)}"
                )
            indexes = [
                _build_index_ddl(table, names[column]) for column in layout.indexed
            ]
            self.database.execute(
                f"CREATE TABLE {table} ({', '.join(parts)})", *indexes
            )
        return self._columns(layout)

    def _columns(self, layout: Layout) -> dict[str, str]:
        """The table's name for each column that it is to take. It must have them all."""
        names = self._their_names(layout)
        present = self._present(layout)
        if missing := [theirs for theirs in names.values() if theirs not in present]:
            raise ConstraintViolation(
                f"{self._name(layout)} lacks {', '.join(missing)}; map or waive these columns"
            )
        return names

    def _present(self, layout: Layout) -> list[str]:
        with self._one_load:
            return self.database.columns(self._name(layout))

    def _their_names(self, layout: Layout) -> dict[str, str]:
        names = {name: name for name in layout.columns} | {
            **self.column_names.get(layout.name, {})
        }
        unknown = [name for name in names if name not in layout.columns]
        if refused := unknown + [name for name in layout.required if not names[name]]:
            raise ValueError(
                f"{', '.join(refused)} of {layout.name} cannot be mapped like that"
            )
        return {ours: theirs for ours, theirs in names.items() if theirs}

    def _name(self, layout: Layout) -> str:
        return f"{self.schema}.{layout.name}"


def _days_to_partitions(days: DateKeys) -> set[Partition] | None:
    if days is None:
        return None
    return {(str(day // 10_000), str(day // 100 % 100), str(day)) for day in days}


def _group_days_by_month(days: Iterable[int]) -> list[list[int]]:
    return [list(month) for _, month in groupby(sorted(days), lambda day: day // 100)]


def _build_date_filter(column: str, days: DateKeys) -> str:
    return "" if days is None else f" WHERE {column} IN ({', '.join(map(str, days))})"


def _format_column_list(columns: Iterable[str]) -> str:
    return ", ".join(map(quoted, columns))


def _build_index_ddl(table: str, column: str) -> str:
    name = quoted(f"{table.rpartition('.')[2]}_by_{column}")
    return f"CREATE INDEX {name} ON {table} ({quoted(column)})"
