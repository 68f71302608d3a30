"""Read the input tables in a data directory, always using their declared schemas.

    change_feed.parquet        the change feed
    broker_records.parquet     records fetched from the broker
    src_<table>.parquet        a snapshot of a source table
    wh_<table>.parquet         an export of a warehouse table
    report_requests.parquet    report requests

Each may be a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starwake.functions.calendar import DEFAULT_CALENDAR, Calendar
from starwake.functions.status import build_status_dimension
from starwake.runtime.files import Folder
from starwake.schemas import (
    BROKER_RECORDS,
    CHANGE_FEED,
    DIM_DATE,
    DIM_ORDER_STATUS,
    ENTITIES,
    REPORT_REQUESTS,
    STAR_TABLES,
    Table,
)
from starwake.sources.warehouse import Warehouse

FEED_FORMATS = ("parquet", "json", "orc")
# Invalid messages are quarantined by seq, but a corrupt line in a feed file has no seq, so the read must fail.
FEED_OPTIONS = {"mode": "FAILFAST"}


class Star(Protocol):
    """Interface for reading the six tables of the star schema."""

    calendar: Calendar

    def table(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class ExportedStarSchema:
    """A star schema backed by four exported tables, with the two static dimensions generated on demand."""

    spark: SparkSession
    data_dir: str
    calendar: Calendar = DEFAULT_CALENDAR

    def table(self, table: Table) -> DataFrame:
        if table == DIM_DATE:
            return self.calendar.dimension(self.spark)
        if table == DIM_ORDER_STATUS:
            return build_status_dimension(self.spark)
        return table.conform(
            _read(self.spark, table, f"{self.data_dir}/wh_{table.name}.parquet")
        )


def open_star(spark: SparkSession, path: str) -> Star:
    """Open the latest warehouse snapshot at `path`, falling back to the exported tables there."""
    snapshot = Warehouse(spark, path).latest()
    return snapshot if snapshot.version else ExportedStarSchema(spark, path)


def register_views(star: Star) -> None:
    """Register the six star schema tables as temporary views, all from the same snapshot."""
    for table in STAR_TABLES:
        star.table(table).createOrReplaceTempView(table.name)


def read_feed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the change feed. `path` is either a data directory or the location of the feed files."""
    return _read_messages(spark, CHANGE_FEED, path, file_format)


def read_records(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read records fetched from the broker, resolving `path` as in `read_feed`."""
    return _read_messages(spark, BROKER_RECORDS, path, file_format)


def read_source(spark: SparkSession, data_dir: str, entity: Table) -> DataFrame:
    return _read(spark, entity, f"{data_dir}/src_{entity.name}.parquet")


def read_sources(
    spark: SparkSession, data_dir: str, entities: Sequence[Table] = ENTITIES
) -> dict[Table, DataFrame]:
    return {entity: read_source(spark, data_dir, entity) for entity in entities}


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, REPORT_REQUESTS, f"{data_dir}/{REPORT_REQUESTS.name}.parquet")


def write_table(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a new directory, partitioned by `split_by`, and read it back."""
    _rebalance(df, split_by).write.partitionBy(*split_by).parquet(path)
    return _read_back(df, path)


def append_new(
    df: DataFrame, path: str, key: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose key is not yet in the table at `path`, so reruns are idempotent. Return the full table."""
    new_rows = df
    if Folder(df.sparkSession, path).exists():
        new_rows = df.join(_read_back(df, path).select(key), key, "left_anti")
    _rebalance(new_rows, split_by).write.mode("append").partitionBy(*split_by).parquet(
        path
    )
    return _read_back(df, path)


def _read(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return spark.read.schema(table.schema).parquet(path)


def _read_messages(
    spark: SparkSession, table: Table, path: str, file_format: str
) -> DataFrame:
    folder = Folder(spark, path)
    name = f"{table.name}.{file_format}"
    if folder.exists(name):
        return spark.read.load(folder / name, file_format, table.schema, **FEED_OPTIONS)
    # Subdirectories hold delivered batches and are read recursively, unless they are Hive-style partitions.
    options = {
        **FEED_OPTIONS,
        "recursiveFileLookup": not folder.has_match(f"{{{','.join(table.columns)}}}=*"),
    }
    # Validate the columns: an unrelated table would read as an empty feed, and a backfill would wipe the warehouse.
    if file_format != "json" and not set(table.columns) <= set(
        spark.read.load(path, file_format, **options).columns
    ):
        raise ValueError(f"{path} holds no {table.name}")
    return spark.read.load(path, file_format, table.schema, **options)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _rebalance(df: DataFrame, split_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files, while splitting skewed partitions across tasks."""
    return df.hint("rebalance", *split_by) if split_by else df
