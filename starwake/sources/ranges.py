"""Per-file min/max statistics on sort columns, used to skip files that cannot contain a set of keys."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.search import count_bounds_at_or_below
from starwake.operators.joins import KeyStats, union_by_name
from starwake.schemas import Table

_RANGED_TYPES = ("bigint", "int", "boolean")


@dataclass(frozen=True)
class DataFile:
    """A file's size in bytes and the min/max values of its sort columns. Booleans are stored as 0 and 1."""

    size: int
    ranges: Mapping[str, Sequence[int]]


def file_name(table: Table) -> Column:
    """Return the path of each row's source file, relative to the warehouse directory."""
    return F.substring_index(
        "_metadata.file_path", "/", -4 if table.split_by else -3
    ).alias("file")


def collect_file_stats(table_dfs: Mapping[Table, DataFrame]) -> dict[str, DataFile]:
    """Collect statistics for every non-empty file of the given tables, in a single pass over their sort columns."""
    columns = {table.name: _ranged_columns(table) for table in table_dfs}
    keys = union_by_name(
        df.select(
            file_name(table),
            "_metadata.file_size",
            *(
                F.col(name).cast("bigint").alias(f"key_{index}")
                for index, name in enumerate(columns[table.name])
            ),
        )
        for table, df in table_dfs.items()
    )
    stats = keys.groupBy("file").agg(
        F.max("file_size"),
        *(F.array(F.min(key), F.max(key)) for key in keys.columns[2:]),
    )
    data_files = {}
    for file, size, *ranges in stats.collect():
        column_ranges = zip(columns[file.partition("/")[0]], ranges)
        data_files[file] = DataFile(
            size, {name: bounds for name, bounds in column_ranges if None not in bounds}
        )
    return data_files


def find_candidate_files(
    files: Mapping[str, DataFile], keys: DataFrame
) -> tuple[set[str], KeyStats]:
    """Return the files that may contain `keys`, along with key statistics, in a single pass over the keys.

    Each column's values are bucketed by the files' range boundaries, and only non-empty buckets are collected.
    A file is skipped if, for any column, no key falls within its range.
    """
    ranges = {
        column: {
            name: file.ranges[column]
            for name, file in files.items()
            if column in file.ranges
        }
        for column in keys.columns
    }
    bounds = {
        column: sorted(
            {
                start
                for low, high in file_ranges.values()
                for start in (low, high + 1)
                if start < 2**63
            }
        )
        for column, file_ranges in ranges.items()
        if file_ranges
    }
    buckets = (
        count_bounds_at_or_below(
            F.col(column).cast("bigint"), [*map(str, bounds[column])], "bigint"
        )
        for column in bounds
    )
    key_stats, *matched_buckets = keys.agg(
        KeyStats.of(keys), *map(F.collect_set, buckets)
    ).first()

    candidates = set(files)
    for column, bucket_ids in zip(bounds, matched_buckets):
        starts = sorted(
            bounds[column][bucket_id - 1] for bucket_id in bucket_ids if bucket_id
        )
        candidates -= {
            name
            for name, (low, high) in ranges[column].items()
            if bisect_left(starts, low) == bisect_left(starts, high + 1)
        }
    return candidates, KeyStats(*key_stats)


def _ranged_columns(table: Table) -> list[str]:
    return [
        field.name
        for field in table.fields
        if field.name in table.cluster_by and field.type in _RANGED_TYPES
    ]
