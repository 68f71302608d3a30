"""Atomic partition overwrites that never delete or modify existing files.

    <column>=<value>/.../run=<run>/    data written by one run for one partition
    _runs/<run>                        commit marker, written last

Each partition is read from the latest committed run that wrote it. A run therefore updates all its partitions
atomically, a partial failure has no effect, and files that a reader has already listed remain available.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.runtime.files import Folder

_RUN_COLUMN = "run"
_COMPLETED_RUNS_DIR = "_runs"


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions present in `df`, leaving all other partitions unchanged."""
    folder = Folder(df.sparkSession, path)
    last_run_number = max(
        (int(run_id.partition("_")[0]) for run_id in folder.names(_COMPLETED_RUNS_DIR)),
        default=0,
    )
    run_id = f"{last_run_number + 1:010d}_{uuid.uuid4().hex}"
    df.withColumn(_RUN_COLUMN, F.lit(run_id)).write.mode("append").partitionBy(
        *partition_by, _RUN_COLUMN
    ).parquet(path)
    folder.publish_text(f"{_COMPLETED_RUNS_DIR}/{run_id}", "")


def read_partitions(
    spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
) -> DataFrame:
    """Read the latest committed run of each partition.

    Runs are selected from partition values alone, and filters on those columns still get partition pruning.
    """
    all_runs = spark.read.schema(f"{schema}, {_RUN_COLUMN} string").parquet(path)
    committed = all_runs.where(
        F.col(_RUN_COLUMN).isin(Folder(spark, path).names(_COMPLETED_RUNS_DIR))
    )
    join_key = F.struct(*partition_by, _RUN_COLUMN)
    latest = (
        committed.groupBy(*partition_by)
        .agg(F.max(_RUN_COLUMN).alias(_RUN_COLUMN))
        .select(join_key.alias("latest"))
    )
    return all_runs.join(latest, join_key == latest["latest"], "left_semi").drop(
        _RUN_COLUMN
    )
