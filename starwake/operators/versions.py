"""Build and look up versions of type 2 slowly changing dimensions (SCD2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.money import normalize_for_comparison
from starwake.functions.times import time_literal
from starwake.operators.history import History
from starwake.operators.joins import (
    asof_join,
    latest_by_key,
    lookup_join,
    union_by_name,
)
from starwake.schemas import AFTER_FEED, BEFORE_FEED, Dimension

# Matches the open version, which is the starting state for the next load.
IS_OPEN = "is_current and closed_seq is null"


def get_current_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the current version per natural key, breaking ties by highest surrogate key."""
    return latest_by_key(
        versions.where("is_current"), [dimension.natural_key], dimension.surrogate_key
    )


def with_open_version_flag(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Set `closed_seq` on externally produced versions so that at most one per natural key satisfies `IS_OPEN`.

    Where several are flagged current, the older ones keep their flag but count as closed before the feed.
    Otherwise one of them would become active again once the newest is deleted.
    """
    key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    current_by_key = versions.where("is_current").groupBy(key)
    current_stats = current_by_key.agg(
        F.max(surrogate_key).alias("newest"), F.count("*").alias("flags")
    )
    closed_seq = F.expr(
        f"if(is_current and {surrogate_key} < newest, {BEFORE_FEED}, closed_seq)"
    )
    updated = lookup_join(versions, current_stats.where("flags > 1"), key).withColumn(
        "closed_seq", closed_seq
    )
    return updated.select(*versions.columns)


def get_versions_as_of(
    versions: DataFrame, dimension: Dimension, as_of: datetime
) -> DataFrame:
    """Return the newest version valid at `as_of` per natural key, with the number of versions valid at that time."""
    as_of_ts = time_literal(as_of)
    version_struct = F.struct(
        dimension.surrogate_key, *dimension.tracked, "valid_from", "valid_to"
    )
    return (
        versions.where(
            (F.col("valid_from") <= as_of_ts)
            & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts))
        )
        .groupBy(dimension.natural_key)
        .agg(
            F.max_by(version_struct, dimension.surrogate_key).alias("version"),
            F.count("*").alias("valid_version_count"),
        )
        .select(dimension.natural_key, "version.*", "valid_version_count")
    )


def build_versions(
    changes: DataFrame, current: DataFrame, dimension: Dimension, key_offset: int = 0
) -> DataFrame:
    """Apply `changes` in seq order and return the resulting state of both the `current` and the new versions.

    A delete closes the current version. Any other change opens one unless the current one has the same
    tracked values. Change times populate valid_from and valid_to but never determine the order.

    A new version's surrogate key is its opening seq plus `key_offset`, so it is unique, increases in arrival
    order, is stable across retries and needs no shared counter. `since` is the seq at which a version becomes
    current, and `file` is passed through from `current` if present.
    """
    key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    tracked = dimension.tracked
    events = union_by_name(
        [
            changes.selectExpr(
                key,
                *tracked,
                f"seq + {key_offset} as {surrogate_key}",
                "change_time as valid_from",
                "seq as opened_seq",
                "seq as since",
                "op != 'd' as is_live",
                "string(null) as file",
            ),
            current.selectExpr("*", f"{BEFORE_FEED} as since", "true as is_live"),
        ]
    )
    state = f"if(is_live, struct({', '.join(f'{normalize_for_comparison(column)} as {column}' for column in tracked)}), null)"
    return (
        History.of(events, [key], ["since"])
        .previous("previous", f"{state} as state")
        .where(f"previous.state is distinct from {state}")
        .following("closing", "since", "valid_from")
        .rows.where("is_live")
        .selectExpr(
            surrogate_key,
            key,
            *tracked,
            "valid_from",
            "coalesce(closing.valid_from, valid_to) as valid_to",
            "closing is null as is_current",
            "opened_seq",
            "closing.since as closed_seq",
            "since",
            "file",
        )
    )


def filter_new_versions(versions: DataFrame) -> DataFrame:
    """Filter the output of `build_versions` to new versions."""
    return versions.where(f"since > {BEFORE_FEED}")


def filter_superseded_versions(versions: DataFrame) -> DataFrame:
    """Filter the output of `build_versions` to stored versions that are no longer current."""
    return versions.where(f"since = {BEFORE_FEED} and not is_current")


def filter_changed_versions(versions: DataFrame) -> DataFrame:
    """Filter the output of `build_versions` to the new and superseded versions, which need to be written."""
    return versions.where(f"since > {BEFORE_FEED} or not is_current")


def with_version(
    df: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    as_of_seq: str,
    *columns: str,
    row_id: str | None = None,
) -> DataFrame:
    """Add `version`: the first `build_versions` row for the natural key that has not closed by `as_of_seq`.

    It is current at that seq if `version.since <= as_of_seq`; otherwise it is the next version to open.
    """
    key = dimension.natural_key
    timeline = versions.select(
        key, dimension.surrogate_key, "since", "closed_seq", *columns
    )
    end_seq = f"coalesce(closed_seq, {AFTER_FEED})"
    return asof_join(
        df, timeline, key, as_of_seq, end_seq, "version", ahead=True, probe_id=row_id
    )
