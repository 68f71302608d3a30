"""Read a directory of incoming files as a stream and run a function on each micro-batch."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starwake.runtime.files import Folder
from starwake.schemas import BROKER_RECORDS, CHANGE_FEED, Table
from starwake.sources.tables import FEED_OPTIONS
from starwake.sources.warehouse import Snapshot, Warehouse

_MARKER_POLL_SECONDS = 0.2


def stream_feed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream existing and new feed files under `path`. Files must be published atomically.

    Each batch includes all available files, because file age does not reflect seq order.
    """
    return _read_stream(spark, CHANGE_FEED, path, file_format)


def stream_records(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Like `stream_feed`, but for files of broker records."""
    return _read_stream(spark, BROKER_RECORDS, path, file_format)


@dataclass(frozen=True)
class MarkedDeliveries:
    """A feed delivered as multi-file directories, each complete once its `marker` file exists."""

    marker: str = "_SUCCESS"
    file_format: str = "parquet"
    patience_seconds: float = 600

    def folders(self, feed: DataFrame) -> DataFrame:
        """Return the source directory of each `stream_feed` row."""
        return feed.selectExpr(
            "regexp_replace(_metadata.file_path, '/[^/]*$', '') as folder"
        )

    def whole(self, folders: DataFrame) -> DataFrame:
        """Wait for each directory's marker, then read all its files, including those not listed in the batch."""
        spark = folders.sparkSession
        deadline = time.monotonic() + self.patience_seconds
        paths = [unquote(row.folder) for row in folders.distinct().collect()]
        for path in paths:
            while not Folder(spark, path).exists(self.marker):
                if time.monotonic() > deadline:
                    raise TimeoutError(f"{path} still has no {self.marker}")
                time.sleep(_MARKER_POLL_SECONDS)
        reader = spark.read.schema(CHANGE_FEED.schema).options(**FEED_OPTIONS)
        return (
            reader.load(paths, self.file_format).select(CHANGE_FEED.columns)
            if paths
            else CHANGE_FEED.empty(spark)
        )


def start(
    stream: DataFrame,
    checkpoint_name: str,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, Snapshot], Snapshot],
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and the latest committed snapshot.

    The query triggers every `interval_seconds` or, if that is None, processes the available input and stops.
    Spark commits a batch only after `process_batch` returns, so a batch may be replayed after a crash. The
    checkpoint is scoped to one warehouse generation, so all input is replayed after a rebuild.
    """
    snapshot = warehouse.latest()
    generation = snapshot.progress.generation

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal snapshot
        snapshot = warehouse.caught_up(snapshot)
        if snapshot.progress.generation != generation:
            raise RuntimeError("the warehouse has been rebuilt; start the stream again")
        snapshot = process_batch(batch_df, snapshot)

    checkpoint = warehouse.folder / f"_stream/{generation}/{checkpoint_name}"
    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint
    )
    if interval_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{round(interval_seconds * 1000)} milliseconds"
    ).start()


def _read_stream(
    spark: SparkSession, table: Table, path: str, file_format: str
) -> DataFrame:
    reader = spark.readStream.schema(table.schema).options(
        recursiveFileLookup=True, **FEED_OPTIONS
    )
    # In a data directory the table may be a single file, which a streaming source only accepts as a glob pattern.
    file_name = f"{table.name}.{file_format}"
    return reader.load(
        f"{path}/{{{file_name}}}" if Folder(spark, path).exists(file_name) else path,
        file_format,
    )
