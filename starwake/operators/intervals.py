"""Resolve overlapping intervals into a timeline of the highest-priority interval at each point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.operators.joins import latest_by_key, lookup_join
from starwake.operators.numbering import add_row_numbers
from starwake.runtime.scratch import stage


def build_priority_timeline(intervals: DataFrame, key: str, rank: str) -> DataFrame:
    """Return (key, since, winner), where `winner` is the highest valid `rank` from `since` until the key's next row.

    An interval is valid over [`valid_from`, `valid_to`), and is open-ended if `valid_to` is null.
    `rank` must be unique. `winner` is null where no interval is valid.

    Comparing each timestamp with each interval of its key would be quadratic. Instead the endpoints are
    numbered in order and used as the leaves of a segment tree: an interval marks at most two aligned
    blocks per level, and a point query reads the one block per level that contains the point.
    """
    endpoints = intervals.where("valid_to is null or valid_from < valid_to").selectExpr(
        key, f"{rank} as rank", "explode(array(valid_from, valid_to)) as since"
    )
    leaves = add_row_numbers(endpoints, [key, F.asc_nulls_last("since"), "rank"])
    spans = stage(
        leaves.groupBy(key, "rank")
        .agg(F.min("position").alias("start"), F.max("position").alias("stop"))
        .selectExpr("*", "length(bin(stop - start)) - 1 as top_level")
    )
    # The first and last blocks of 2 ** level leaves that are fully contained in [start, stop).
    first_block = "shiftright(start - 1, level) + 1"
    last_block = "shiftright(stop, level) - 1"
    blocks = (
        spans.selectExpr("*", "explode(sequence(0, top_level)) as level")
        .where(f"{first_block} <= {last_block}")
        .selectExpr(
            "rank", "level", f"explode(array({first_block}, {last_block})) as block"
        )
        .groupBy("level", "block")
        .agg(F.max("rank").alias("winner"))
    )
    # When endpoints share a timestamp, the last one reflects every interval that opens or closes at that time.
    query_points = latest_by_key(
        leaves.where("since is not null").select(key, "since", "position"),
        [key, "since"],
        "position",
    )
    block_lookups = (
        lookup_join(
            query_points,
            spans.groupBy(key).agg(F.max("top_level").alias("top_level")),
            key,
            "inner",
        )
        .selectExpr("*", "explode(sequence(0, top_level)) as level")
        .selectExpr(key, "since", "level", "shiftright(position, level) as block")
    )
    return (
        lookup_join(block_lookups, blocks, ["level", "block"])
        .groupBy(key, "since")
        .agg(F.max("winner").alias("winner"))
    )
