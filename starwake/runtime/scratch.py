"""Stage intermediate results in the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starwake.runtime.files import Folder, ManagedFolder
from starwake.runtime.sizing import is_small

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
# A row group cannot be split across tasks, so small row groups let the next step read a file on all cores.
SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 2**20)}

_COMPRESSED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    **SMALL_ROW_GROUPS,
}

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)
_options: ContextVar[Mapping[str, str]] = ContextVar("scratch_options")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@functools.cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="starwake-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root, for jobs that have no output path."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession, compact: bool = False) -> Iterator[None]:
    """Delete all data staged within this context on exit. `compact` enables stronger compression."""
    folder = ManagedFolder(spark, get_scratch_root(spark), "scratch")
    scope_token = _scope.set(folder)
    options_token = _options.set(_COMPRESSED_WRITE_OPTIONS if compact else {})
    try:
        yield
    finally:
        _options.reset(options_token)
        _scope.reset(scope_token)
        folder.remove()


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` as Parquet and read it back, using `spark` if given.

    This truncates the lineage and gives downstream queries column pruning and accurate sizes for join planning.
    """
    spark = spark or df.sparkSession
    path = _new_staging_path(spark)
    df.write.options(**_options.get({})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_partitioned(
    df: DataFrame, column: str, values: Sequence[str], spark: SparkSession | None = None
) -> dict[str, DataFrame]:
    """Stage `df` partitioned by `column` in a single pass, and return a DataFrame for each of `values`."""
    spark = spark or df.sparkSession
    folder = Folder(spark, _new_staging_path(spark))
    df.write.options(**_options.get({})).partitionBy(column).parquet(folder.path)
    reader = spark.read.schema(df.schema).option("basePath", folder.path)

    def read_partition(name: str) -> DataFrame:
        return (
            reader.parquet(folder / name)
            if folder.exists(name)
            else reader.parquet(folder.path).limit(0)
        )

    return {value: read_partition(f"{column}={value}") for value in values}


def _new_staging_path(spark: SparkSession) -> str:
    scope = _scope.get()
    return scope / uuid.uuid4().hex if scope else new_scratch_path(spark, "staged")


def stage_if_expensive(df: DataFrame) -> DataFrame:
    """Stage `df` for reuse, unless its input is small enough that recomputing it is cheaper."""
    return df if is_small(df) else stage(df)
