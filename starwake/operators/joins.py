"""Join helpers for very large tables and skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.operators.history import History
from starwake.runtime.scratch import stage
from starwake.runtime.sizing import is_small

BROADCAST_KEYS_CONF = "spark.starwake.broadcastKeys"

_DEFAULT_BROADCAST_KEYS = 2_000_000


def asof_join(
    probes: DataFrame,
    timeline: DataFrame,
    key: str,
    probe_time: str,
    entry_time: str,
    name: str,
    ahead: bool = False,
    probe_id: str | None = None,
) -> DataFrame:
    """Join each probe row to the latest `timeline` row with the same key at or before `probe_time`.

    With `ahead`, match the earliest row at or after it. The match is added as the struct column `name`,
    which is null if there is none. `probe_time` and `entry_time` are SQL expressions, and `timeline`
    must be unique on key and `entry_time`.

    Both sides are unioned and sorted per key, so cost scales with the sum of their sizes, not the product.
    If `probe_id` names a column that identifies each probe, their other values are not read to slice a hot key.
    """
    entry_fields = ", ".join(column for column in timeline.columns if column != key)
    entries = timeline.selectExpr(
        key,
        f"{entry_time} as _at",
        f"{ahead} as _sorts_last",
        f"struct({entry_fields}) as _entry",
    )
    combined = probes.selectExpr(
        "*", f"{probe_time} as _at", f"{not ahead} as _sorts_last"
    ).unionByName(entries, allowMissingColumns=True)
    tiebreaker = f"xxhash64({probe_id or ', '.join(probes.columns)})"
    history = History.of(combined, [key], ["_at", "_sorts_last"], tiebreaker)
    matched = history.nearest(name, "_entry", ahead).rows
    return matched.where(f"_sorts_last = {not ahead}").select(*probes.columns, name)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose join key may be skewed, to a computed `lookup` with one row per key."""
    return df.join(prepare_for_skew_join(lookup, df), on, how)


def prepare_for_skew_join(lookup: DataFrame, other: DataFrame) -> DataFrame:
    """Prepare `lookup` so that adaptive query execution (AQE) can split skewed partitions in a join with `other`.

    AQE only does so if both sides come directly from a shuffle, which an aggregate does not. The lookup
    is therefore staged first, unless both sides are small.
    """
    return lookup if is_small(lookup) and is_small(other) else stage(lookup)


class KeyStats(NamedTuple):
    """The key count, including duplicates, and the min and max of the first key column."""

    rows: int
    low: Any
    high: Any

    @staticmethod
    def of(keys: DataFrame) -> Column:
        """Return the aggregate expression that computes these statistics for `keys`."""
        return F.struct(F.count("*"), F.min(keys.columns[0]), F.max(keys.columns[0]))


def semi_join(
    table: DataFrame, keys: DataFrame, key_stats: KeyStats | None = None
) -> DataFrame:
    """Return the rows of a large `table` that match a batch's `keys`, joining on all columns of `keys`.

    `key_stats` is computed if omitted, unless the table is small. The range of the first key column is pushed
    down to the scan. Keys within the broadcast limit are broadcast to avoid shuffling the table; larger key
    sets use a shuffle join.
    """
    if key_stats is None and not is_small(table):
        key_stats = KeyStats(*keys.agg(KeyStats.of(keys)).first()[0])
    if key_stats:
        table = table.where(
            F.col(keys.columns[0]).between(key_stats.low, key_stats.high)
        )
    if key_stats and key_stats.rows <= _get_broadcast_limit(table):
        keys = F.broadcast(keys)
    elif not is_small(keys):
        keys = prepare_for_skew_join(keys.distinct(), table)
    return table.join(keys, keys.columns, "left_semi")


def find_unmatched_keys(
    table: DataFrame, keys: DataFrame, key_stats: KeyStats | None = None
) -> DataFrame:
    """Return the `keys` that have no match in `table`.

    Small key sets prefilter the table with `semi_join`; larger ones use a single anti join.
    """
    if key_stats is None and not is_small(table):
        key_stats = KeyStats(*keys.agg(KeyStats.of(keys)).first()[0])
    existing_keys = table.select(*keys.columns)
    if key_stats and key_stats.rows <= _get_broadcast_limit(table):
        existing_keys = semi_join(existing_keys, keys, key_stats)
    elif key_stats:
        existing_keys = existing_keys.where(
            F.col(keys.columns[0]).between(key_stats.low, key_stats.high)
        )
    return keys.join(existing_keys, keys.columns, "left_anti")


def anti_join(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `table` with no match in `keys`. Small key sets are broadcast to avoid shuffling a large table."""
    if not is_small(table) and keys.count() <= _get_broadcast_limit(table):
        keys = F.broadcast(keys)
    return table.join(keys, keys.columns, "left_anti")


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_KEYS_CONF, str(_DEFAULT_BROADCAST_KEYS))
    )


def latest_by_key(df: DataFrame, key: Sequence[str], rank: str) -> DataFrame:
    """Return the row with the highest `rank` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_fields = ", ".join(column for column in df.columns if column not in key)
    return (
        df.groupBy(*key)
        .agg(F.expr(f"max_by(struct({value_fields}), {rank}) as _latest"))
        .select(*key, "_latest.*")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
