import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.rows import make_df, values
from tillhouse.operators.upsert import insert_missing_rows, upsert
from tillhouse.session import run_concurrently
from tillhouse.storage.files import Journal
from tillhouse.storage.lock import LakeLockedError, exclusive_run
from tillhouse.storage.progress import get_pending_changes
from tillhouse.storage.scratch import materialize, get_shared_folder, workspace
from tillhouse.storage.table import TableNotFoundError, Table
from tillhouse.storage.upkeep import compact, create_views, find_obsolete_paths


def things(*rows):
    return make_df("id int, month int, at int", rows)


@pytest.fixture
def table(lake):
    return lake.table("test/things", ["month"])


def test_replace_accepts_rows_read_from_same_table(table):
    assert table.replace(things((1, 1, 0), (2, 2, 0))) == 2
    original_df = table.read()
    table.replace(original_df.where("id = 2").withColumn("at", F.lit(9)))
    assert values(table.read()) == [(2, 2, 9)]
    assert (
        values(original_df)
        == values(table.snapshot(1).read())
        == [(1, 1, 0), (2, 2, 0)]
    )


def test_failed_write_leaves_table_unchanged(table):
    table.replace(things((1, 1, 0)))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(table.read().withColumn("at", F.raise_error("lost").cast("int")))
    assert values(table.read()) == [(1, 1, 0)]


def test_distinguishes_empty_table_from_missing_table(table):
    with pytest.raises(TableNotFoundError):
        table.read()
    assert table.replace(things()) == 0
    assert table.exists() and table.read().dtypes == things().dtypes


def test_exists_raises_on_unmanaged_files(table):
    things((1, 1, 0)).write.parquet(table.path)
    with pytest.raises(ValueError, match="not written as a lake table"):
        table.exists()


def test_replace_rejects_path_with_wildcards(lake):
    with pytest.raises(ValueError, match="wildcards"):
        lake.table("test/things[1]").replace(things((1, 1, 0)))


def test_append_rejects_schema_mismatch(table):
    table.append(things((1, 1, 0)))
    with pytest.raises(ValueError, match="at:string"):
        table.append(things((2, 1, 0)).withColumn("at", F.lit("noon")))


def test_publish_rejects_stale_snapshot(table):
    stale_snapshot = table.snapshot()
    table.append(things((1, 1, 0)))
    with pytest.raises(FileExistsError):
        table.publish(things((2, 1, 0)), keep=stale_snapshot)
    assert values(table.read(), "id") == [1]


def test_only_one_concurrent_writer_commits_each_version(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for version in range(1, 7):
        with ThreadPoolExecutor(8) as pool:
            futures = [
                pool.submit(journal.write, version, {"writer": n}) for n in range(8)
            ]
        successful_writers = [
            n for n, future in enumerate(futures) if future.exception() is None
        ]
        assert successful_writers == [journal.read(version)["writer"]]
        assert journal.last_number() == version


@pytest.mark.parametrize(
    "remains", [{}, {"entry.json": ""}, {"entry.json": '{"schema": {"ty'}]
)
def test_partial_commit_does_not_affect_reads_or_later_writes(table, remains):
    table.replace(things((1, 1, 0)))
    partial_commit_dir = Path(table.path, "_versions", "00000002")
    partial_commit_dir.mkdir()
    for name, content in {**remains, "entry.json.draft-1": "{}"}.items():
        (partial_commit_dir / name).write_text(content)
    assert values(table.read(), "id") == [1]
    for row_id in (2, 3):
        table.append(things((row_id, 1, 0)))
    assert (table.snapshot().version, values(table.read(), "id")) == (3, [1, 2, 3])


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(table):
    table.replace(things((1, 1, 5), (2, 2, 5), (3, 3, 5), (4, 3, 5)))
    unaffected_folders = table.snapshot().only({("3",)}).folders
    updates_df = things((1, 2, 6), (3, 3, 5), (4, 4, 4), (5, 2, 1))
    assert upsert(table, updates_df, ["id"], ["at"]) == {"inserted": 1, "updated": 1}
    assert values(table.read()) == [
        (1, 2, 6),
        (2, 2, 5),
        (3, 3, 5),
        (4, 3, 5),
        (5, 2, 1),
    ]
    assert table.snapshot().partitions() == {("2",), ("3",)}
    assert table.snapshot().only({("3",)}).folders == unaffected_folders

    folders = table.snapshot().folders
    assert upsert(table, updates_df, ["id"], ["at"]) == {"inserted": 0, "updated": 0}
    assert table.snapshot().folders == folders


def test_compaction_applies_new_partition_columns(spark, table):
    table.replace(things((1, 1, 5), (2, 1, 6)))
    evolved = Table(spark, table.path, ["month", "at"])
    with pytest.raises(ValueError, match="compact"):
        evolved.append(things((3, 1, 5)))
    assert compact(evolved) == 2 and evolved.snapshot().partitions() == {
        ("1", "5"),
        ("1", "6"),
    }
    assert values(evolved.read()) == [(1, 1, 5), (2, 1, 6)]


def test_insert_missing_rows_skips_existing_keys(table):
    assert insert_missing_rows(table, things((1, 1, 0)), ["id"]) == 1
    assert insert_missing_rows(table, things((1, 2, 9), (2, 2, 9)), ["id"]) == 1
    assert values(table.read()) == [(1, 1, 0), (2, 2, 9)]


def test_pending_changes_return_each_row_once_including_late_arrivals(lake):
    upstream = lake.table("test/days", ["day"])
    downstream = lake.table("test/follower")

    def append_rows(*rows):
        upstream.append(
            make_df("id int, day date", [(n, date(2024, 1, day)) for n, day in rows])
        )

    def consume_pending(before=None):
        pending = get_pending_changes(
            upstream, downstream, before and date(2024, 1, before)
        )
        downstream.append(pending.added.read(), pending.notes)
        return values(pending.added.read(), "id")

    append_rows((1, 1), (2, 2), (3, 3))
    assert consume_pending(before=3) == [1, 2]
    append_rows((4, 1))
    assert consume_pending(before=2) == [4]
    assert consume_pending() == [3]
    assert not get_pending_changes(upstream, downstream)


def test_lake_lock_allows_one_run_at_a_time(lake):
    with pytest.raises(ZeroDivisionError), exclusive_run(lake, "first"):
        with pytest.raises(LakeLockedError, match="first"), exclusive_run(
            lake, "second"
        ):
            pass
        raise ZeroDivisionError
    with exclusive_run(lake, "killed"), exclusive_run(lake, "rescue", take_over=True):
        with pytest.raises(LakeLockedError, match="rescue"), exclusive_run(
            lake, "third"
        ):
            pass


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(things((1, 1, 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_workspace_cleans_up_only_its_own_files(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_df = materialize(things((1, 1, 1)))
    with workspace(spark):
        inner_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
        assert all(get_data_dir(df).exists() for df in inner_dfs)
    assert not any(get_data_dir(df).exists() for df in inner_dfs)
    assert values(outer_df) == [(1, 1, 1)]


def test_obsolete_paths_exclude_retained_versions_and_in_progress_writes(table):
    def list_obsolete(retention):
        paths = [
            path.split("load=")[1] for path in find_obsolete_paths(table, retention)
        ]
        return sorted(re.sub(r"-\w+", "", path) for path in paths)

    table.replace(things((1, 1, 0)))
    table.replace(things((1, 1, 1), (2, 2, 1)))
    upsert(table, things((1, 1, 2)), ["id"], ["at"])
    with pytest.raises(ZeroDivisionError):
        table.publish(things((3, 3, 3)), table.snapshot(), audit=lambda df: 1 / 0)
    assert (list_obsolete(1), list_obsolete(2), list_obsolete(3)) == (
        ["v1", "v2/month=1"],
        ["v1"],
        [],
    )

    table.append(things())
    assert list_obsolete(3) == ["v1", "v4", "v4"]


def test_published_tables_can_be_queried_in_sql(spark, lake, table):
    table.replace(things((1, 1, 0), (2, 2, 0)))
    assert create_views(lake) == ["test_things"]
    assert values(spark.sql("SELECT id FROM test_things WHERE month = 2")) == [2]


def make_stub_session(master):
    state = {}
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: state.get("folder"),
        setCheckpointDir=lambda folder: state.update(folder=folder),
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn"))
