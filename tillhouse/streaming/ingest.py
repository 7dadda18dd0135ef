"""Ingest files from a landing folder with Structured Streaming."""

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.placement import repartition_for_write
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.storage import files
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import workspace
from tillhouse.storage.table import Snapshot
from tillhouse.streaming.feeds import Feed

# Updates a table after a micro-batch. Must be a no-op when called again with no new data.
DownstreamTask = Callable[[Lake], object]

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1_000


class StreamPaused(Exception):
    """Raised to stop a stream between micro-batches."""


def get_landing_folder(lake: Lake, feed: Feed) -> str:
    """Return the default landing folder for a feed's Parquet files."""
    return lake.path(f"landing/{feed.layout}")


def get_checkpoint_folder(lake: Lake, feed: Feed) -> str:
    """Return the default checkpoint folder, where a feed's stream tracks processed files."""
    return lake.path(f"_streams/{feed.layout}")


def start_stream(
    lake: Lake,
    feed: Feed,
    followers: Sequence[DownstreamTask] = (),
    *,
    landing: str | None = None,
    checkpoint: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    pause_before: int | None = None,
) -> StreamingQuery:
    """Start or resume streaming a feed into the lake.

    With a trigger ``interval`` such as ``"5 minutes"``, the stream runs indefinitely. Otherwise it
    processes the available files and stops, at the latest before batch ID ``pause_before``. With a
    new checkpoint it rereads all files but writes only the rows missing from the tables.
    """
    checkpoint = checkpoint or get_checkpoint_folder(lake, feed)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == pause_before:
            raise StreamPaused
        stream_id = files.read_json(lake.spark, f"{checkpoint}/metadata")["id"]
        process_batch(lake, feed, followers, batch_df, batch_id, stream_id)

    reader = lake.spark.readStream.schema(SCHEMAS[feed.layout]).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        # By default, Spark skips files last modified more than a week before the newest one.
        maxFileAge="36500d",
    )
    return (
        reader.parquet(landing or get_landing_folder(lake, feed))
        .writeStream.option("checkpointLocation", checkpoint)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(handle_batch)
        .start()
    )


def await_termination(query: StreamingQuery) -> None:
    """Wait until a streaming query has finished or paused."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if StreamPaused.__name__ not in str(error):
            raise


def process_batch(
    lake: Lake,
    feed: Feed,
    followers: Sequence[DownstreamTask],
    batch_df: DataFrame,
    batch_id: int,
    stream_id: str,
) -> None:
    """Write one micro-batch and run the downstream tasks. Spark replays an interrupted batch.

    A stream detects its own replays by batch ID. Rows already written by a batch job or another
    stream are deduplicated by content and number of occurrences.
    """
    bronze, dead_letters = (table.snapshot() for table in feed.tables(lake))
    writer = stream_id.replace("-", "")
    progress_key = f"stream_{writer}"

    def publish(snapshot: Snapshot, df: DataFrame, gather: bool) -> None:
        output_df = feed.stamp(df)
        snapshot.table.publish(
            output_df, snapshot, {progress_key: batch_id}, gather=gather, writer=writer
        )

    def write_bronze() -> None:
        other_writes = bronze.not_written_by(writer)
        if other_writes.folders:
            other_writes = other_writes.only(
                bronze.table.partitions_of(feed.good_rows(batch_df))
            )
        if other_writes.folders:
            publish(
                bronze,
                _exclude_stored_rows(feed.good_rows(batch_df), other_writes),
                gather=True,
            )
        else:
            repartitioned_df = repartition_for_write(batch_df, F.to_date(feed.time))
            publish(bronze, feed.good_rows(repartitioned_df), gather=False)

    def write_dead_letters() -> None:
        invalid_df = _exclude_stored_rows(
            feed.bad_rows(batch_df), dead_letters.not_written_by(writer)
        )
        if not invalid_df.isEmpty():
            publish(dead_letters, invalid_df, gather=True)

    steps = [(bronze, write_bronze), (dead_letters, write_dead_letters)]
    pending = [
        step
        for snapshot, step in steps
        if snapshot.notes.get(progress_key, -1) < batch_id
    ]
    run_concurrently(lake.spark, *pending)
    for task in followers:
        with workspace(lake.spark):
            task(lake)


def _exclude_stored_rows(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    return df.exceptAll(snapshot.read().select(*df.columns)) if snapshot.folders else df
