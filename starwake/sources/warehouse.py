"""A directory of Parquet tables with atomic multi-table commits.

    <table>/<write>/**.parquet     sorted, immutable data files
    <table>/<write>/_files.json    manifest of file sizes and sort column ranges
    _commits/<version>.json        each table's writes, their removed files, and the load progress

Readers only see committed files, so a partially failed load is never visible. A merge reads only the files
that may contain its keys and rewrites only those that do, so its cost scales with the batch size rather than
the table size.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import lru_cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.calendar import DEFAULT_CALENDAR, Calendar
from starwake.operators.joins import KeyStats, semi_join, find_unmatched_keys, anti_join
from starwake.runtime.files import Folder, ManagedFolder
from starwake.runtime.session import run_concurrently
from starwake.runtime.sizing import estimate_input_bytes, get_small_input_bytes
from starwake.schemas import Table
from starwake.sources.ranges import (
    DataFile,
    find_candidate_files,
    collect_file_stats,
    file_name,
)

SINGLE_FILE_BYTES_CONF = "spark.starwake.singleFileBytes"

_DEFAULT_SINGLE_FILE_BYTES = 32 * 2**20
# Once a table has this many writes below this size, the next write compacts them.
_MAX_SMALL_WRITES = 8
_SMALL_WRITE_BYTES = 4 * 2**20
_MANIFEST_CACHE_SIZE = 16_384
_MANIFEST_FILE = "_files.json"


@dataclass(frozen=True)
class FeedProgress:
    """The current position in the feed, committed atomically with the tables so that they stay consistent.

    Every rebuild starts a new `generation`. `earliest_late` is the lowest seq that arrived too late to be applied
    and awaits recovery; seqs up to `repaired_seq` are excluded because a repair has already covered them.
    `broker_positions` is None until the warehouse consumes from the broker.
    """

    generation: str = "first"
    is_taken_over: bool = False
    entities: Sequence[str] | None = None
    last_seq: int | None = None
    last_arrival_ms: int | None = None
    key_offset: int | None = None
    earliest_late: int | None = None
    repaired_seq: int | None = None
    broker_positions: Mapping[str, Mapping[str, int | None]] | None = None


@dataclass(frozen=True)
class Upsert:
    """Insert `rows` into a table, replacing the existing rows that match `replaces` on all its columns.

    If the existing rows were already fetched with `Snapshot.located`, pass them as `found` to avoid a second lookup.
    """

    table: Table
    rows: DataFrame
    replaces: DataFrame | None = None
    found: DataFrame | None = None


class _WriteResult(NamedTuple):
    table: Table
    folder: ManagedFolder
    replaced: set[str]


class Warehouse:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.files_of = lru_cache(_MANIFEST_CACHE_SIZE)(self._read_file_list)

    def versions(self) -> range:
        """Return the committed versions. They are contiguous from 1, so a binary search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return range(
            1,
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing),
        )

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty snapshot at version 0 if there are no commits."""
        versions = self.versions()
        return self.at(versions[-1]) if versions else Snapshot(self)

    def caught_up(self, snapshot: Snapshot) -> Snapshot:
        """Like `latest`, but needs only one existence check if `snapshot` is still current."""
        return (
            self.latest()
            if self.folder.exists(_commit_path(snapshot.version + 1))
            else snapshot
        )

    def at(self, version: int) -> Snapshot:
        commit = self._read_commit(version)
        calendar = Calendar(*map(date.fromisoformat, commit["calendar"]))
        return Snapshot(
            self,
            version,
            version,
            commit["writes"],
            FeedProgress(**commit["progress"]),
            calendar,
        )

    def ancestors(self, version: int) -> Iterator[Snapshot]:
        """Yield the ancestor snapshots of `version`, from its parent back to the last rebuild."""
        while version := self._read_commit(version)["basis"]:
            yield self.at(version)

    def commit(self, snapshot: Snapshot) -> Snapshot:
        """Publish `snapshot` to readers. Raises FileExistsError if a concurrent writer committed first."""
        calendar = [
            snapshot.calendar.first.isoformat(),
            snapshot.calendar.last.isoformat(),
        ]
        version = snapshot.version + 1
        commit = {
            "basis": snapshot.basis,
            "progress": snapshot.progress,
            "calendar": calendar,
            "writes": snapshot.writes,
        }
        self.folder.publish_text(
            _commit_path(version), json.dumps(commit, default=asdict)
        )
        return replace(snapshot, version=version, basis=version)

    def retired_files(self, keep: int) -> list[str]:
        """Return the paths of files referenced by older versions but not by the last `keep` versions."""
        if keep < 1:
            raise ValueError(f"at least one version must be kept, not {keep}")

        def get_referenced_files(versions: Sequence[int]) -> set[str]:
            return {
                name
                for version in versions
                for files in self.at(version).files.values()
                for name in files
            }

        versions = self.versions()
        expired_files = get_referenced_files(versions[:-keep]) - get_referenced_files(
            versions[-keep:]
        )
        return [self.folder / name for name in sorted(expired_files)]

    def _read_commit(self, version: int) -> dict:
        return json.loads(self.folder.read_text(_commit_path(version)))

    def _read_file_list(self, write_dir: str) -> dict[str, DataFile]:
        manifest = json.loads(self.folder.read_text(f"{write_dir}/{_MANIFEST_FILE}"))
        return {name: DataFile(**file) for name, file in manifest.items()}


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of all tables.

    `basis` is the version this snapshot builds on, or 0 if there is none. `writes` maps each table to its writes,
    and each write to its logically removed files. `inherited` holds the rows of tables being migrated from
    elsewhere, which are copied in on each table's first upsert.
    """

    warehouse: Warehouse
    version: int = 0
    basis: int = 0
    writes: Mapping[str, Mapping[str, Sequence[str]]] = field(default_factory=dict)
    progress: FeedProgress = field(default_factory=FeedProgress)
    calendar: Calendar = DEFAULT_CALENDAR
    inherited: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def files(self) -> dict[str, dict[str, DataFile]]:
        """The active data files, keyed by table name."""
        return {name: self._files(name) for name in self.writes}

    def has(self, table: Table) -> bool:
        return table.name in self.writes or table.name in self.inherited

    def may_have_rows(self, table: Table) -> bool:
        return bool(self.writes.get(table.name)) or table.name in self.inherited

    def table(self, table: Table) -> DataFrame:
        if table.name in self.inherited:
            return self.inherited[table.name]
        return self._read(table, self._files(table.name))

    def rows_with(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows that match `keys` on all its columns, skipping files that cannot contain a match."""
        return self.located(table, keys).drop("file")

    def located(
        self, table: Table, keys: DataFrame, flag: str | None = None
    ) -> DataFrame:
        """Like `rows_with`, but adds a `file` column and optionally filters on the boolean sort column `flag`."""
        df, key_stats = self._candidates(table, keys, flag)
        return semi_join(df.where(flag or "true"), keys, key_stats)

    def unknown(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the `keys` with no matching row, skipping files that cannot contain a match."""
        df, key_stats = self._candidates(table, keys)
        return find_unmatched_keys(df, keys, key_stats)

    def _candidates(
        self, table: Table, keys: DataFrame, flag: str | None = None
    ) -> tuple[DataFrame, KeyStats | None]:
        files = self._files(table.name)
        if flag:
            files = {
                name: file
                for name, file in files.items()
                if 1 in file.ranges.get(flag, ())
            }
        file_names, key_stats = files, None
        if sum(file.size for file in files.values()) > get_small_input_bytes(
            self.spark
        ):
            file_names, key_stats = find_candidate_files(files, keys)
        if file_names:
            df = self._read(table, file_names).select("*", file_name(table))
        else:
            df = self.inherited.get(table.name, table.empty(self.spark)).selectExpr(
                "*", "string(null) as file"
            )
        return df, key_stats

    def rows_beyond(self, other: Snapshot, table: Table) -> DataFrame:
        """Return the rows of the files that are in this snapshot but not in `other`."""
        return self._read(
            table, self._files(table.name).keys() - other._files(table.name).keys()
        )

    def blank(self, calendar: Calendar = DEFAULT_CALENDAR) -> Snapshot:
        """Start a new generation with no tables or progress. Once populated and committed, it replaces all state."""
        return Snapshot(
            self.warehouse,
            self.version,
            progress=FeedProgress(uuid.uuid4().hex),
            calendar=calendar,
        )

    def advanced(self, **progress) -> Snapshot:
        return replace(self, progress=replace(self.progress, **progress))

    def edited(self, upserts: Iterable[Upsert]) -> Snapshot:
        """Apply the upserts concurrently, one per table, and return the resulting uncommitted snapshot."""
        results = run_concurrently(
            self.spark, (partial(self._apply, upsert) for upsert in upserts)
        )
        file_stats = results and collect_file_stats(
            {table: self._read_folder(table, folder) for table, folder, _ in results}
        )
        writes = {
            **self.writes,
            **{
                result.table.name: self._writes_after(result, file_stats)
                for result in results
            },
        }
        inherited = {
            name: df for name, df in self.inherited.items() if name not in writes
        }
        return replace(self, writes=writes, inherited=inherited)

    def overwritten(self, contents: Mapping[Table, DataFrame]) -> Snapshot:
        """Like `edited`, but fully overwrites the given tables."""
        truncated = replace(
            self, writes={**self.writes, **{table.name: {} for table in contents}}
        )
        return truncated.edited(Upsert(table, df) for table, df in contents.items())

    def _files_by_write(self, table_name: str) -> dict[str, dict[str, DataFile]]:
        def get_active_files(write_dir: str, removed: set[str]) -> dict[str, DataFile]:
            return {
                name: file
                for name, file in self.warehouse.files_of(write_dir).items()
                if name not in removed
            }

        return {
            write_dir: get_active_files(write_dir, set(removed))
            for write_dir, removed in self.writes.get(table_name, {}).items()
        }

    def _files(self, table_name: str) -> dict[str, DataFile]:
        return {
            name: file
            for files in self._files_by_write(table_name).values()
            for name, file in files.items()
        }

    def _read(self, table: Table, file_names: Iterable[str]) -> DataFrame:
        paths = [self.warehouse.folder / name for name in sorted(file_names)]
        return (
            self.spark.read.schema(table.stored_schema).parquet(*paths)
            if paths
            else table.empty(self.spark)
        )

    def _read_folder(self, table: Table, folder: Folder) -> DataFrame:
        return self.spark.read.schema(table.stored_schema).parquet(
            folder.path, recursiveFileLookup=True
        )

    def _apply(self, upsert: Upsert) -> _WriteResult:
        table = upsert.table
        df = upsert.table.conform(upsert.rows)
        files_to_rewrite = self._files_with_replaced_rows(upsert)
        files_to_compact = self._piled_up_files(table)
        if files_to_compact and (files_to_rewrite or not df.isEmpty()):
            files_to_rewrite |= files_to_compact
        if files_to_rewrite or table.name in self.inherited:
            existing_df = (
                self._read(table, files_to_rewrite)
                if files_to_rewrite
                else self.inherited[table.name]
            )
            if upsert.replaces is not None:
                existing_df = anti_join(existing_df, upsert.replaces)
            df = df.unionByName(existing_df)
        return _WriteResult(table, self._write(table, df), files_to_rewrite)

    def _files_with_replaced_rows(self, upsert: Upsert) -> set[str]:
        if upsert.replaces is None or not self.writes.get(upsert.table.name):
            return set()
        matched_df = (
            self.located(upsert.table, upsert.replaces)
            if upsert.found is None
            else upsert.found
        )
        return {row.file for row in matched_df.select("file").distinct().collect()}

    def _piled_up_files(self, table: Table) -> set[str]:
        writes = self._files_by_write(table.name).values()
        small_writes = [
            files
            for files in writes
            if sum(file.size for file in files.values()) < _SMALL_WRITE_BYTES
        ]
        return (
            set().union(*small_writes)
            if len(small_writes) >= _MAX_SMALL_WRITES
            else set()
        )

    def _write(self, table: Table, df: DataFrame) -> ManagedFolder:
        """Write sorted, range-partitioned files. Input that fits in one file skips range sampling and the shuffle."""
        folder = ManagedFolder(self.spark, self.warehouse.folder / table.name, "write")
        if estimate_input_bytes(df) <= int(
            self.spark.conf.get(SINGLE_FILE_BYTES_CONF, str(_DEFAULT_SINGLE_FILE_BYTES))
        ):
            df = df.coalesce(1)
        elif table.cluster_by:
            df = df.repartitionByRange(*table.cluster_by)
        partition_cols = (
            {f"only_{table.split_by}": F.col(table.split_by)} if table.split_by else {}
        )
        sorted_df = df.withColumns(partition_cols).sortWithinPartitions(
            *partition_cols, *table.cluster_by or [table.key]
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(folder.path)
        return folder

    def _writes_after(
        self, result: _WriteResult, file_stats: Mapping[str, DataFile]
    ) -> dict[str, list[str]]:
        """Publish the new write's manifest, or delete the write if empty, and return the writes with active files."""
        table, folder, replaced = result
        writes = {
            write_dir: sorted(
                {*self.writes[table.name][write_dir], *files.keys() & replaced}
            )
            for write_dir, files in self._files_by_write(table.name).items()
            if files.keys() - replaced
        }
        write_dir = f"{table.name}/{folder.name}"
        files = {
            name: asdict(file)
            for name, file in file_stats.items()
            if name.startswith(write_dir)
        }
        if not files:
            folder.remove()
            return writes
        folder.publish_text(_MANIFEST_FILE, json.dumps(files))
        return {**writes, write_dir: []}


def _commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"
