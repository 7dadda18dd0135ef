"""JDBC access to relational databases."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.sources.schemas import SCHEMAS

_JDBC_FETCH_SIZE = 10_000

# Maps schema column names to source names where they differ. None means the source has no such column.
ColumnMapping = Mapping[str, str | None]


def quoted(column: str) -> str:
    """Quote a column name as an ANSI SQL identifier."""
    return '"' + column.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A JDBC client with a URL, connection properties and a limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str, split_by: str | None) -> DataFrame:
        """Read a table in parallel, with predicate pushdown.

        ``split_by`` is the numeric, date or timestamp column used to range-partition the read.
        Rows where it is null are included. If omitted, the read uses a single connection.
        """
        reader = self._reader().option("dbtable", table)
        if split_by is None:
            return reader.load()
        column = quoted(split_by)
        bounds_df = self.query(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        )
        lower, upper = bounds_df.select(
            *(F.col(name).cast("string") for name in bounds_df.columns)
        ).first()
        if lower is None:
            return reader.load()
        partitioned_reader = reader.options(
            partitionColumn=split_by, lowerBound=lower, upperBound=upper
        )
        return partitioned_reader.load(numPartitions=self.connections)

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database. Intended for small result sets."""
        return self._reader().option("query", statement).load()

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows over parallel connections. Task retries may insert duplicates."""
        df.write.format("jdbc").options(url=self.url, **self.properties).save(
            mode="append",
            dbtable=table,
            batchsize=_JDBC_FETCH_SIZE,
            numPartitions=self.connections,
        )

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def columns(self, table: str) -> list[str]:
        """Return the column names of ``schema.table``, or an empty list if it does not exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            identifier = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            result_set = metadata.getColumns(None, *identifier.split("."), None)
            names = []
            while result_set.next():
                names.append(result_set.getString("COLUMN_NAME"))
            return names

    def _reader(self) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": _JDBC_FETCH_SIZE, **self.properties}
        return self.spark.read.format("jdbc").options(**options)

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        jvm = self.spark._jvm
        if driver_class := self.properties.get("driver"):
            # DriverManager cannot find a driver from --jars or --packages until Spark registers it.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def read_source_table(
    database: Database,
    table: str,
    schema_name: str,
    split_by: str,
    column_mapping: ColumnMapping | None = None,
) -> DataFrame:
    """Read a source table, renaming and casting its columns to match the named schema."""
    column_mapping = column_mapping or {}

    def conform_column(column: StructField) -> Column:
        source_name = column_mapping.get(column.name, column.name)
        return (
            (F.col(source_name) if source_name else F.lit(None))
            .cast(column.dataType)
            .alias(column.name)
        )

    source_df = database.read(table, column_mapping.get(split_by, split_by))
    return source_df.select(
        *map(conform_column, StructType.fromDDL(SCHEMAS[schema_name]))
    )
