"""Assign consecutive row numbers across a table without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.runtime.scratch import stage


def add_row_numbers(
    df: DataFrame, order: Sequence[str | Column], groups: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a 1-based row number by `order` within `groups`, which must have a small, fixed cardinality.

    Rows are range-partitioned, sorted and numbered per partition, then offset by the row counts of the
    preceding partitions. The sorted rows are staged because a second sort might pick different range boundaries.
    """
    sorted_df = stage(
        df.orderBy(*groups, *order).selectExpr(
            "*",
            "spark_partition_id() as _part",
            "monotonically_increasing_id() as _place",
        )
    )
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per partition and group, so this is small enough for the window and the broadcast.
    offsets = (
        sorted_df.groupBy("_part", *groups)
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            "_part",
            *groups,
            "_first",
            F.zeroifnull(F.sum("_rows").over(preceding_window)).alias("_earlier"),
        )
    )
    return sorted_df.join(F.broadcast(offsets), ["_part", *groups]).selectExpr(
        *df.columns, "_earlier + (_place - _first) + 1 as position"
    )
