"""Read source system files from landing directories."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.storage import files
from tillhouse.storage.table import create_empty_df


def read_landing_files(
    spark: SparkSession,
    landing: str,
    pattern: str,
    schema: str,
    read_fn: Callable[[str], DataFrame],
) -> DataFrame:
    """Read the files matching a glob pattern using ``read_fn``.

    Returns an empty DataFrame with ``schema`` if none match. Raises if the directory is missing.
    """
    if not files.exists(spark, landing):
        raise FileNotFoundError(f"there is no landing folder {landing}")
    if not files.glob_exists(spark, f"{landing}/{pattern}"):
        return create_empty_df(spark, StructType.fromDDL(schema))
    return read_fn(f"{landing}/{pattern}")
