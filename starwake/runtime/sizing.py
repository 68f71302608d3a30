"""Estimate input sizes so that small batches avoid the overhead of plans meant for large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_BYTES_CONF = "spark.starwake.smallInputBytes"

_DEFAULT_SMALL_INPUT_BYTES = 32 * 2**20
_MIN_BYTES_PER_TASK = 2**19


def get_small_input_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_INPUT_BYTES_CONF, str(_DEFAULT_SMALL_INPUT_BYTES)))


def is_small(rows: DataFrame) -> bool:
    """Return whether the total input size of `rows` is within the small-input threshold. Triggers no Spark job.

    A source of unknown size counts as large. Used only to choose between equivalent plans; never affects results.
    """
    return estimate_input_bytes(rows) <= get_small_input_bytes(rows.sparkSession)


def repartition_if_small(rows: DataFrame, column: str) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work. Large inputs already have enough splits."""
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    size = estimate_input_bytes(rows)
    num_tasks = min(size // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    return (
        rows.repartition(num_tasks, column)
        if num_tasks > 1 and size <= get_small_input_bytes(spark)
        else rows
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of `rows` from plan statistics. Triggers no Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    # Deduplicate the sizes so that a table scanned several times in the plan is counted once.
    return sum(
        {
            int(str(leaves.apply(index).stats().sizeInBytes()))
            for index in range(leaves.size())
        }
    )
