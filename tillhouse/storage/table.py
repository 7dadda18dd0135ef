"""A versioned Parquet table with atomic commits.

Every write goes to a new folder, ``data/load=<id>``, and is then committed by a small manifest under
``_versions`` that lists the table's current partition folders. Readers use the latest manifest. As
a result, a job can overwrite the table it is reading, failed writes are never visible, and
unchanged partitions are reused without being copied. Nothing is ever deleted.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.storage import files

# Partition column values as strings; empty for an unpartitioned table.
Partition = tuple[str | None, ...]

# Called with the table name and an event: "written" after the write, "published" after the commit.
WriteListener = Callable[[str, str], None]

# Disable dictionary encoding for these columns, since their values are almost all unique.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": False for name in ("order_id", "_row_hash")
}

# Snappy barely compresses hashes, IDs and amounts. Zstandard roughly halves their size.
_TABLE_WRITE_OPTIONS = {**PARQUET_OPTIONS, "compression": "zstd"}

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableNotFoundError(LookupError):
    """Raised when reading a table that has never been published."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def partition_of(folder: str) -> Partition:
    """Parse the partition values from a snapshot folder path."""
    values = (segment.split("=", 1)[1] for segment in folder.split("/")[1:])
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


@dataclass(frozen=True)
class Snapshot:
    """A table, or a subset of it, at one version. Version 0 means the table does not exist yet.

    ``notes`` is metadata committed atomically with the data, so jobs can track progress in it.
    """

    table: "Table"
    version: int = 0
    schema: StructType | None = None
    folders: tuple[str, ...] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the snapshot's folders into a DataFrame."""
        if self.schema is None:
            raise TableNotFoundError(f"{self.table.path} has not been written yet")
        if not self.folders:
            return create_empty_df(self.table.spark, self.schema)
        base_path = f"{self.table.path}/data"
        reader = self.table.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*self.paths()).selectExpr(
            *(f"`{c}`" for c in self.schema.names)
        )

    def paths(self) -> list[str]:
        """Return the Parquet folder paths, for tools that read the table without this library."""
        return [f"{self.table.path}/data/{folder}" for folder in self.folders]

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {partition_of(folder) for folder in self.folders}

    def where(self, predicate: Callable[[Partition], bool]) -> Self:
        """Filter the snapshot to partitions that match the predicate."""
        return replace(
            self, folders=tuple(f for f in self.folders if predicate(partition_of(f)))
        )

    def only(self, partitions: Collection[Partition]) -> Self:
        """Filter the snapshot to the given partitions. A prefix matches all its subpartitions."""
        prefixes = set(partitions)
        return self.where(lambda p: any(p[:n] in prefixes for n in range(len(p) + 1)))

    def newest_load(self) -> Self:
        """Filter the snapshot to its most recent load."""
        load = self.folders[-1].split("/")[0] if self.folders else ""
        return replace(
            self, folders=tuple(f for f in self.folders if f.split("/")[0] == load)
        )

    def not_written_by(self, writer: str) -> Self:
        """Exclude folders published by the given writer."""
        loads = {folder: folder.split("/")[0] for folder in self.folders}
        return replace(
            self, folders=tuple(f for f in loads if not loads[f].endswith(writer))
        )

    def without(self, other: Self) -> Self:
        """Exclude folders that appear in another snapshot of the same table."""
        excluded = set(other.folders)
        return replace(
            self, folders=tuple(f for f in self.folders if f not in excluded)
        )


class Table:
    """A versioned table stored at a path. Write methods return the number of rows written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        listener: WriteListener | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.name = "/".join(path.split("/")[-2:])
        self.partition_by = tuple(partition_by)
        self._notify = listener or (lambda table_name, event: None)
        self._versions = files.Journal(spark, f"{path}/_versions")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.snapshot().version > 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, defaulting to the latest."""
        version = self._versions.last_number() if version is None else version
        if version == 0:
            self._refuse_foreign_files()
            return Snapshot(self)
        manifest = self._versions.read(version)
        schema = StructType.fromJson(manifest["schema"])
        return Snapshot(
            self, version, schema, tuple(manifest["folders"]), manifest["notes"]
        )

    def read(self) -> DataFrame:
        """Read the latest version. Later writes do not affect the returned DataFrame."""
        return self.snapshot().read()

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        return {
            tuple(values)
            for (values,) in df.select(self.partition()).distinct().collect()
        }

    def partition(self) -> Column:
        """Return an array column of partition values. The folder count bounds its cardinality."""
        values = [F.col(name).cast("string") for name in self.partition_by]
        return F.array(*values).cast("array<string>")

    def replace(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        partitions: Collection[Partition] | None = None,
        *,
        gather: bool = True,
    ) -> int:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        current = self.snapshot()
        overwritten = current if partitions is None else current.only(partitions)
        return self.publish(
            df, keep=current.without(overwritten), notes=notes, gather=gather
        )

    def append(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> int:
        """Append ``df`` to the table."""
        return self.publish(df, keep=self.snapshot(), notes=notes)

    def publish(
        self,
        df: DataFrame,
        keep: Snapshot,
        notes: Mapping[str, Any] | None = None,
        *,
        gather: bool = True,
        audit: Callable[[DataFrame], object] | None = None,
        writer: str = "",
    ) -> int:
        """Commit ``df`` and the folders of ``keep`` as the next version, merging in ``notes``.

        ``gather`` rebalances each partition into few files and splits large ones across tasks.
        ``audit`` receives the version before it is visible and can abort the commit by raising.
        Raises ``FileExistsError`` if another writer has committed since ``keep`` was taken.
        """
        if keep.folders and _get_column_types(df.schema) != _get_column_types(
            keep.schema
        ):
            raise ValueError(
                f"{self.path} holds {keep.schema.simpleString()}, not {df.schema.simpleString()}"
            )
        if any(
            len(partition) != len(self.partition_by) for partition in keep.partitions()
        ):
            raise ValueError(
                f"{self.path} is not laid out by {self.partition_by}; compact it"
            )
        if gather and self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        version = keep.version + 1
        row_count, folders = self._write(
            df, f"load=v{version}-{uuid4().hex[:12]}{writer}"
        )
        staged = Snapshot(self, version, df.schema, (*keep.folders, *folders))
        self._notify(self.name, "written")
        if audit:
            audit(staged.read())
        manifest = {
            "schema": df.schema.jsonValue(),
            "folders": staged.folders,
            "notes": {**keep.notes, **(notes or {})},
        }
        self._versions.write(version, manifest)
        self._notify(self.name, "published")
        return row_count

    def _write(self, df: DataFrame, load: str) -> tuple[int, list[str]]:
        observation = Observation()
        target = f"{self.path}/data/{load}"
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.options(**_TABLE_WRITE_OPTIONS).partitionBy(
            *self.partition_by
        ).parquet(target)
        row_count = observation.get["rows"]
        paths = (
            files.glob(self.spark, target + "/*=*" * len(self.partition_by))
            if row_count
            else []
        )
        if row_count and not paths:
            raise ValueError(
                f"{target} cannot be listed; a table's path must not hold wildcards"
            )
        return row_count, [path[path.index(load) :] for path in paths]

    def _refuse_foreign_files(self) -> None:
        """Raise on unmanaged files, so that existing data is not mistaken for a missing table."""
        names = {
            path.rsplit("/", 1)[1] for path in files.glob(self.spark, f"{self.path}/*")
        }
        if names - {"data", "_versions"}:
            raise ValueError(
                f"{self.path} holds files that were not written as a lake table"
            )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
