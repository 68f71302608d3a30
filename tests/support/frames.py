"""Test helpers for loading, collecting and comparing rows in Spark and DuckDB."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starwake.operators.joins import BROADCAST_KEYS_CONF
from starwake.operators.slicing import SLICE_ROWS_CONF
from starwake.runtime.sizing import SMALL_INPUT_BYTES_CONF
from starwake.schemas import MONEY, TIME
from starwake.sources.warehouse import SINGLE_FILE_BYTES_CONF

# Force the large-input code paths, even for a few rows.
LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_BYTES_CONF: "0",
    SINGLE_FILE_BYTES_CONF: "0",
    SLICE_ROWS_CONF: "7",
    BROADCAST_KEYS_CONF: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(27, 10),
}


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_file(
    directory: Path, schema: str, rows: Iterable[tuple], name: str | None = None
) -> None:
    """Write a Parquet file to `directory` atomically, so a running stream never reads a partial file."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_path = directory / f".{uuid.uuid4().hex}"
    pq.write_table(arrow_table(schema, rows), temp_path)
    temp_path.rename(directory / f"{name or uuid.uuid4().hex}.parquet")


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual_counts = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
