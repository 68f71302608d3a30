"""Tests for warehouse commits, file pruning in merges, and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from starwake.runtime.scratch import (
    CHECKPOINT_DIR_CONF,
    scratch_scope,
    get_scratch_root,
    stage,
)
from starwake.runtime.sizing import is_small
from starwake.schemas import Field, Table, primary_key
from starwake.sources.warehouse import Upsert, Warehouse
from tests.support.frames import assert_same_rows, frame

STOCK = Table(
    "stock", (primary_key("id"), Field("label", "string")), cluster_by=("id",)
)
NOTES_TABLE = Table("notes", STOCK.fields)


def create_labeled_df(spark, start: int, end: int, label: str):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"'{label}' as label"
    )


def test_multi_table_writes_are_invisible_until_commit(spark, warehouse):
    uncommitted = warehouse.latest().edited(
        [
            Upsert(table, create_labeled_df(spark, 0, 3, "a"))
            for table in (STOCK, NOTES_TABLE)
        ]
    )
    assert [
        warehouse.latest().table(table).count() for table in (STOCK, NOTES_TABLE)
    ] == [0, 0]
    warehouse.commit(uncommitted)
    assert [
        warehouse.latest().table(table).count() for table in (STOCK, NOTES_TABLE)
    ] == [3, 3]


def test_earlier_snapshot_remains_readable(spark, any_scale, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a folder=with odd%20signs"))
    first_state = warehouse.commit(
        warehouse.latest().edited(
            [Upsert(STOCK, create_labeled_df(spark, 0, 2, "old"))]
        )
    )
    updates_df = create_labeled_df(spark, 1, 3, "new")
    second_state = warehouse.commit(
        first_state.edited([Upsert(STOCK, updates_df, updates_df.select("id"))])
    )
    assert_same_rows(warehouse.at(1).table(STOCK), [(0, "old"), (1, "old")])
    assert_same_rows(second_state.table(STOCK), [(0, "old"), (1, "new"), (2, "new")])
    assert warehouse.caught_up(first_state) == second_state


def test_rejects_conflicting_concurrent_commit(spark, warehouse):
    uncommitted = [
        warehouse.latest().edited(
            [Upsert(STOCK, create_labeled_df(spark, 0, 1, label))]
        )
        for label in ("fast", "slow")
    ]
    warehouse.commit(uncommitted[0])
    with pytest.raises(FileExistsError):
        warehouse.commit(uncommitted[1])
    assert_same_rows(warehouse.latest().table(STOCK), [(0, "fast")])


def test_merge_rewrites_only_affected_file(spark, at_scale, warehouse):
    before = warehouse.latest().edited(
        [Upsert(STOCK, create_labeled_df(spark, 0, 20_000, "old"))]
    )
    updates_df = create_labeled_df(spark, 5, 6, "new")
    after = before.edited([Upsert(STOCK, updates_df, updates_df.select("id"))])
    assert len(before.files["stock"]) > 4
    assert len(before.files["stock"].keys() - after.files["stock"].keys()) == 1
    assert_same_rows(
        after.table(STOCK).groupBy("label").count(), [("old", 19_999), ("new", 1)]
    )


@pytest.mark.parametrize(
    ("keys", "files"),
    [([0, 19_999, 19_999], 2), ([-1, 20_000, None], 0), (range(20_000), 8)],
)
def test_lookup_prunes_files_by_key_range(spark, at_scale, warehouse, keys, files):
    warehouse.commit(
        warehouse.latest().edited(
            [Upsert(STOCK, create_labeled_df(spark, 0, 20_000, "old"))]
        )
    )
    matched_df = warehouse.latest().rows_with(
        STOCK, frame(spark, "id bigint", [(key,) for key in keys])
    )
    assert (
        sum(warehouse.folder.path in path for path in matched_df.inputFiles()) == files
    )
    assert_same_rows(
        matched_df, ((key, "old") for key in set(keys) & set(range(20_000)))
    )


def test_small_files_are_compacted(spark, warehouse):
    state = warehouse.latest()
    for start in range(20):
        state = state.edited(
            [Upsert(STOCK, create_labeled_df(spark, start, start + 1, "a"))]
        )
    assert len(state.files["stock"]) <= 10
    assert state.table(STOCK).count() == 20


def test_small_write_is_sorted_and_records_min_max_stats(spark, warehouse):
    state = warehouse.latest().edited(
        [Upsert(STOCK, frame(spark, STOCK.schema, [(7, "a"), (-2, "b"), (3, "c")]))]
    )
    assert [file.ranges for file in state.files["stock"].values()] == [{"id": [-2, 7]}]
    assert [row.id for row in state.table(STOCK).collect()] == [-2, 3, 7]


def test_noop_upsert_writes_no_files(spark, any_scale, warehouse):
    before = warehouse.latest().edited(
        [Upsert(STOCK, create_labeled_df(spark, 0, 100, "old").where("id != 50"))]
    )
    paths_before = set(Path(warehouse.folder.path).rglob("*"))
    assert (
        before.edited(
            [Upsert(STOCK, create_labeled_df(spark, 0, 0, "new"), spark.range(50, 51))]
        )
        == before
    )
    assert set(Path(warehouse.folder.path).rglob("*")) == paths_before


def test_commit_log_lists_only_replaced_files(spark, at_scale, warehouse):
    updates_df = create_labeled_df(spark, 5, 6, "new")
    first_state = warehouse.commit(
        warehouse.latest().edited(
            [Upsert(STOCK, create_labeled_df(spark, 0, 20_000, "old"))]
        )
    )
    warehouse.commit(
        first_state.edited([Upsert(STOCK, updates_df, updates_df.select("id"))])
    )
    commits = sorted(Path(warehouse.folder.path).glob("_commits/*.json"))
    assert [commit.read_text().count(".parquet") for commit in commits] == [0, 1]


def test_finds_latest_version_without_directory_listing(warehouse):
    for commit_count in range(10):
        assert list(warehouse.versions()) == list(range(1, commit_count + 1))
        warehouse.commit(warehouse.latest())


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    outer_df = stage(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert str(checkpoint_dir) in stage(spark.range(5)).inputFiles()[0]
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_scratch_root(cluster_session)


def test_is_small_uses_input_size_not_result_size(spark):
    assert is_small(spark.range(1000))
    assert not is_small(spark.range(10**12).where("id < 5"))
