"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from collections.abc import Iterable, Sequence
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.sources.schemas import SCHEMAS
from tillhouse.specification import build_sql_query

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each extract in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def assert_matches_specification(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result has the same schema and rows as the named reference query."""
    with create_duckdb_connection(data_dir) as connection:
        expected = connection.sql(build_sql_query(query_name))
        types = [str(column_type).lower() for column_type in expected.types]
        types = [
            _SPARK_TYPE_NAMES.get(column_type, column_type) for column_type in types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
