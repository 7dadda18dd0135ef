"""Read Parquet extracts of source systems and persisted state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import configure_session
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.storage.table import create_empty_df

# Default dates for queries over a directory of extracts: the run date, and the exclusive end date
# of the stored order history.
DEFAULT_RUN_DAY = date(2024, 7, 1)
HISTORY_END = date(2024, 1, 1)


def read_extract(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read a Parquet file or directory with the named schema, treating timestamps as UTC."""
    return configure_session(spark).read.schema(SCHEMAS[schema_name]).parquet(path)


def empty_extract(spark: SparkSession, schema_name: str) -> DataFrame:
    """Return an empty DataFrame with the named schema."""
    return create_empty_df(spark, StructType.fromDDL(SCHEMAS[schema_name]))


def extract_path(folder: str, name: str) -> str:
    """Return the path of the named extract in ``folder``."""
    return f"{folder}/{name}.parquet"


def extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the extract at ``<folder>/<name>.parquet``."""
    return read_extract(spark, extract_path(folder, name), name)


def extracts(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named extracts from ``folder``."""
    return [extract(spark, folder, name) for name in names]
