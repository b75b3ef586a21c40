"""Read file streams and process their micro-batches with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from threading import Lock
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from lendflow.session import ROCKSDB_STATE_SETTINGS, session_settings
from lendflow.sources.catalog import Table
from lendflow.sources.delimited import Feed
from lendflow.sources.files import with_file_metadata, number_lines
from lendflow.sources.storage import Folder, materialize, scratch_space
from lendflow.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, str], object]

# Start queries one at a time, because each copies the session configuration at startup.
_stream_start_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a stream.

    Without an ``interval``, such as ``"1 minute"``, the stream processes all available data and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None

    def clock(self, run_time: datetime) -> Callable[[], datetime]:
        """Return a batch timestamp clock that advances from ``run_time`` only if ``interval`` is set."""
        start_time = monotonic()
        if not self.interval:
            return lambda: run_time
        return lambda: run_time + timedelta(seconds=round(monotonic() - start_time))


AVAILABLE_NOW = TriggerConfig()


def create_stream_reader(source: Folder, pace: TriggerConfig) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of modification time."""
    return source.spark.readStream.options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(source: Folder, table: Table, pace: TriggerConfig) -> DataFrame:
    """Read the Parquet files at ``<source>/<name>.parquet`` as a stream."""
    # Use a glob so that the path can be either a single file or a directory.
    location = source / f"{{{table.file_name}}}"
    return create_stream_reader(source, pace).schema(table.ddl).parquet(location.path)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    pace: TriggerConfig,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Call ``handler(batch_df, load_id)`` with the new or updated rows of each micro-batch.

    On restart, Spark replays the uncommitted batch with the same ``load_id``. A handler that
    appends under that ID, or upserts, therefore takes effect exactly once. ``prepare`` is applied
    to the batch first.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so stateful operators run once, regardless of what the handler reads.
        with scratch_space():
            handler(
                materialize(prepare(batch_df), warehouse.spark), f"{name}-{batch_id}"
            )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option(
            "checkpointLocation", (warehouse.target / "stream_progress" / name).path
        )
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    conf = warehouse.spark.conf
    missing_settings = {
        name: value
        for name, value in ROCKSDB_STATE_SETTINGS.items()
        if conf.get(name, None) is None
    }
    with _stream_start_lock, session_settings(warehouse.spark, missing_settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_feed_stream(
    warehouse: Warehouse,
    name: str,
    feed: Feed,
    handler: BatchHandler,
    pace: TriggerConfig,
) -> None:
    """Call :func:`run_stream` on a feed's numbered lines, read from its lines table or raw files."""
    source = warehouse.source
    if (source / feed.lines.file_name).exists():
        run_stream(
            warehouse, name, read_table_stream(source, feed.lines, pace), handler, pace
        )
    else:
        folder = source / feed.name
        raw_lines = create_stream_reader(source, pace).text(
            folder.path, recursiveFileLookup=True
        )
        lines_with_metadata = with_file_metadata(raw_lines, folder, feed.encoding)
        run_stream(
            warehouse, name, lines_with_metadata, handler, pace, prepare=number_lines
        )
