"""Table discovery, SQL views and storage maintenance for a lake."""

import re
from collections import Counter
from collections.abc import Iterable

from tillhouse.storage import files
from tillhouse.storage.lake import Lake
from tillhouse.storage.table import Table, partition_of


def list_published_tables(lake: Lake) -> list[Table]:
    """Return every table that has a published version, for read access."""
    folders = files.glob(lake.spark, lake.path("*/*/data"))
    tables = [lake.table("/".join(folder.split("/")[-3:-1])) for folder in folders]
    return [table for table in tables if table.exists()]


def create_views(lake: Lake) -> list[str]:
    """Register each table's current snapshot as a temp view, such as ``gold_fact_sales``."""
    views = {
        table.name.replace("/", "_"): table for table in list_published_tables(lake)
    }
    for name, table in views.items():
        table.read().createOrReplaceTempView(name)
    return list(views)


def compact(table: Table, most_folders: int = 10) -> int:
    """Compact partitions fragmented by many small loads and return the number of rows rewritten.

    Folders written under an earlier, coarser partitioning scheme are also rewritten.
    Downstream jobs reprocess these rows, which does not change their results.
    """
    snapshot = table.snapshot()
    folder_counts = Counter(map(partition_of, snapshot.folders))
    to_compact = snapshot.where(
        lambda p: folder_counts[p] > most_folders or len(p) != len(table.partition_by)
    )
    if not to_compact.folders:
        return 0
    df = to_compact.read().hint("rebalance", *table.partition_by)
    return table.publish(df, keep=snapshot.without(to_compact), gather=False)


def find_obsolete_paths(
    table: Table, versions_to_keep: int = 2, downstream_tables: Iterable[Table] = ()
) -> list[str]:
    """Return the folders that no recent version references, which an operator can safely delete.

    Includes orphans from failed writes. Excludes writes that may still be committed, and the version
    each of the ``downstream_tables`` last processed, which it needs to detect the next changes.
    """
    if versions_to_keep < 1:
        raise ValueError("the newest version must be kept")
    snapshot = table.snapshot()
    latest_version = snapshot.version
    retained = {*range(latest_version, max(latest_version - versions_to_keep, 0), -1)}
    retained |= {
        t.snapshot().notes.get(table.name, {}).get("version", 0)
        for t in downstream_tables
    }
    referenced = {
        folder for version in retained for folder in table.snapshot(version).folders
    }
    partition_depths = {
        folder.split("/")[0]: folder.count("/") for folder in referenced
    }

    obsolete_paths = []
    for load_path in files.glob(table.spark, f"{table.path}/data/load=v*"):
        load = load_path.rsplit("/", 1)[1]
        if int(re.match(r"load=v(\d+)", load)[1]) <= latest_version:
            paths = files.glob(
                table.spark, load_path + "/*=*" * partition_depths.get(load, 0)
            )
            obsolete_paths += [
                path for path in paths if path[path.index(load) :] not in referenced
            ]
    return obsolete_paths
