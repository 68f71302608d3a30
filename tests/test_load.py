"""Compare loads with the message-by-message reference model and test each load rule individually."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import chain, pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from starwake.functions.calendar import Calendar
from starwake.jobs.sql import load_statements
from starwake.plans.first_load import load_snapshot
from starwake.plans.listing import list_order_lines, warehouse_listing
from starwake.plans.load import (
    backfill,
    compact,
    load,
    load_in_batches,
    migrate_warehouse,
)
from starwake.plans.quality import find_foreign_key_violations
from starwake.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SKIPPED_ORDERS,
    STAR_TABLES,
    WAITING_LINES,
)
from starwake.sources.tables import ExportedStarSchema, read_feed
from tests.support.awkward import random_feed
from tests.support.frames import (
    assert_same_rows,
    connect_duckdb,
    frame,
    collect_rows,
    write_file,
)
from tests.support.messages import (
    FeedBuilder,
    Message,
    days,
    make_feed_df,
    to_epoch_millis,
)
from tests.support.model import ReferenceModel


def test_backfill_of_sample_feed_matches_reference_model(spark, data_root, warehouse):
    sample_dir = data_root / "sf0.001"
    loaded = backfill(read_feed(spark, str(sample_dir)), warehouse)
    ReferenceModel(
        Message(**row)
        for row in pq.read_table(sample_dir / "change_feed.parquet").to_pylist()
    ).assert_matches(loaded)
    assert all(loaded.has(table) for table in STAR_TABLES)
    assert find_foreign_key_violations(loaded).isEmpty()


@pytest.mark.parametrize("seed", [1, 2])
def test_tables_match_reference_model_after_each_overlapping_load(
    spark, any_scale, warehouse, seed
):
    feed = random_feed(seed, length=500)
    rng = Random(seed)
    for start, end in pairwise(
        [0, 25, *sorted(rng.sample(range(30, 300), 2)), len(feed)]
    ):
        batch = feed[start:end] + rng.sample(feed[:start], start // 4)
        ReferenceModel(feed[:end]).assert_matches(
            load(make_feed_df(spark, batch), warehouse.latest())
        )


def test_load_in_batches_commits_one_version_per_batch(spark, warehouse):
    feed = random_feed(seed=10, length=200)
    loaded = load_in_batches(make_feed_df(spark, feed), warehouse.latest(), steps=3)
    assert list(warehouse.versions()) == [1, 2, 3]
    ReferenceModel(feed).assert_matches(loaded)


def test_scd2_versions_follow_arrival_order_and_ignore_noop_changes(spark, warehouse):
    feed = FeedBuilder()
    early = datetime(2024, 1, 1)
    late = datetime(2024, 6, 1)
    first_seq = feed.product(1, "2.25", op="r", updated_at=to_epoch_millis(late))
    feed.product(1, "2.2500000001", is_active=True)
    backdated_seq = feed.product(1, "2.250002", updated_at=to_epoch_millis(early))
    feed.product(1, op="d", updated_at=to_epoch_millis(early))
    feed.product(1, op="d")
    reinserted_seq = feed.product(1, "2.250002", is_active=None)
    versions = backfill(make_feed_df(spark, feed), warehouse, [PRODUCTS]).table(
        DIM_PRODUCT
    )
    assert_same_rows(
        versions.select(
            "opened_seq",
            "unity_price",
            "is_active",
            "valid_from",
            "valid_to",
            "is_current",
        ),
        [
            (first_seq, Decimal("2.25"), True, late, early, False),
            (backdated_seq, Decimal("2.250002"), True, early, early, False),
            (reinserted_seq, Decimal("2.250002"), None, feed[-1].ingest_ts, None, True),
        ],
    )


def test_skipped_order_change_preserves_previous_state(spark, warehouse):
    feed = FeedBuilder()
    no_customer_seq = feed.order(2)
    customer_seq = feed.customer(1)
    feed.order(1, status="PROCESSING")
    unknown_status_seq = feed.order(1, status="completed")
    out_of_range_seq = feed.order(1, delivery_date=days("2031-01-01"))
    feed.order(1, op="d")
    feed.customer(1, customer_address="2 Dock")
    loaded = backfill(make_feed_df(spark, feed), warehouse, [CUSTOMERS, ORDERS])
    assert_same_rows(
        loaded.table(FACT_ORDERS).select("order_id", "customer_sk", "status_sk"),
        [(1, customer_seq, 2)],
    )
    assert_same_rows(
        loaded.table(SKIPPED_ORDERS).select("seq", "reason"),
        [
            (no_customer_seq, "no_customer"),
            (unknown_status_seq, "unknown_status"),
            (out_of_range_seq, "date_out_of_range"),
        ],
    )


def test_lines_wait_for_parents_keep_original_order_and_inherit_its_status(
    spark, warehouse
):
    feed = FeedBuilder()
    feed.customer(1)
    feed.product(1, "1")
    feed.line(10, order_id=1, product_id=1)
    feed.product(1, op="d")
    feed.order(1)
    split_index = len(feed)
    feed.product(1, "3")
    feed.order(2, status="PROCESSING", delivery_date=days("2025-04-01"))
    feed.line(11, order_id=1, product_id=2, quantity=5)
    feed.line(11, order_id=1, product_id=1, quantity=None)
    feed.product(2, "9")
    feed.line(12, order_id=1)
    feed.line(12, order_id=2)
    feed.line(13, order_id=None)
    feed.product(1, "4")
    feed.order(1, status="COMPLETED", delivery_date=None)
    for batch in (feed[:split_index], feed[split_index:]):
        loaded = load(make_feed_df(spark, batch), warehouse.latest())
    assert_same_rows(
        list_order_lines(loaded).select(
            "order_item_id",
            "order_id",
            "product_id",
            "delivery_date_sk",
            "status_sk",
            "line_value",
        ),
        [
            (10, 1, 1, 20250318, 4, 6),
            (11, 1, 1, 20250318, 4, None),
            (12, 1, 1, 20250401, 4, 6),
        ],
    )
    assert_same_rows(
        loaded.table(WAITING_LINES).select("order_item_id", "missing_parent"),
        [(13, "orders")],
    )


def test_second_backfill_overwrites_and_repeated_load_is_noop(spark, warehouse):
    feed = random_feed(seed=3, length=200)
    backfill(make_feed_df(spark, random_feed(seed=4, length=200)), warehouse)
    rebuilt = backfill(make_feed_df(spark, feed), warehouse)
    load(make_feed_df(spark, feed), warehouse.latest())
    assert warehouse.latest() == rebuilt
    ReferenceModel(feed).assert_matches(rebuilt)


def test_merge_skips_files_of_closed_versions(spark, any_scale, warehouse):
    feed = FeedBuilder()
    for price in range(40):
        feed.product(1 + price % 2, str(price))
    before = backfill(make_feed_df(spark, feed[:-1]), warehouse, [PRODUCTS])
    closed_version_files = {
        name
        for name, file in before.files[DIM_PRODUCT.name].items()
        if file.ranges["is_current"][0] == 0
    }
    for name in closed_version_files:
        # Corrupt the file so that any attempt to read it fails.
        Path(warehouse.folder / name).write_bytes(b"not Parquet")
    after = load(make_feed_df(spark, feed), before, [PRODUCTS])
    assert (
        closed_version_files
        and closed_version_files < after.files[DIM_PRODUCT.name].keys()
    )
    current = after.located(
        DIM_PRODUCT, frame(spark, "product_id bigint", [(1,), (2,)]), flag="is_current"
    )
    assert_same_rows(current.select("product_id", "unity_price"), [(1, 38), (2, 39)])


def test_merge_does_not_rewrite_unaffected_tables(spark, warehouse):
    feed = FeedBuilder()
    feed.customer(1)
    feed.product(1)
    feed.order(1)
    feed.line(1)
    feed.line(2, product_id=9)
    feed.line(3)
    before = backfill(make_feed_df(spark, feed[:-1]), warehouse)
    after = load(make_feed_df(spark, feed[-1:]), before)
    changed_tables = {
        name for name, files in after.files.items() if files != before.files[name]
    }
    assert changed_tables == {"fact_order_items", "taken_messages"}


def test_migration_preserves_existing_keys_and_does_not_reuse_dangling_keys(
    spark, awkward_dir, warehouse
):
    exported = ExportedStarSchema(spark, awkward_dir)
    merged = migrate_warehouse(read_feed(spark, awkward_dir), exported, warehouse)
    for dimension in DIMENSIONS:
        key = dimension.surrogate_key
        versions = merged.table(dimension.table)
        existing_keys = collect_rows(exported.table(dimension.table).select(key))
        new_keys = collect_rows(versions.where("opened_seq is not null").select(key))
        assert_same_rows(
            versions.where("opened_seq is null").select(key), existing_keys
        )
        assert len(set(new_keys)) == len(new_keys)
        assert min(new_keys) > max(
            existing_keys + collect_rows(exported.table(FACT_ORDER_ITEMS).select(key))
        )


def test_later_load_ignores_duplicate_current_version(spark, tmp_path, warehouse):
    valid_from = datetime(2024, 1, 1)
    feed = FeedBuilder()
    versions = [
        (customer_sk, 1, "Ann", None, True, valid_from, None, True)
        for customer_sk in (1, 2)
    ]
    write_file(tmp_path, DIM_CUSTOMER.schema, versions, "wh_dim_customer")
    feed.customer(1, op="d")
    reinserted_seq = feed.customer(1)
    migrated = migrate_warehouse(
        make_feed_df(spark, feed[:1]),
        ExportedStarSchema(spark, str(tmp_path)),
        warehouse,
        [CUSTOMERS],
    )
    loaded = load(make_feed_df(spark, feed[1:]), migrated, [CUSTOMERS])
    flags = loaded.table(DIM_CUSTOMER).select("customer_sk", "is_current")
    assert_same_rows(flags, [(1, True), (2, False), (reinserted_seq + 3, True)])


def test_incremental_loads_after_migration_match_single_merge(
    spark, any_scale, awkward_dir, warehouse
):
    feed = read_feed(spark, awkward_dir)
    (cutoff_seq,) = feed.approxQuantile("seq", [0.05], 0)
    migrated = migrate_warehouse(
        feed.where(feed.seq <= cutoff_seq),
        ExportedStarSchema(spark, awkward_dir),
        warehouse,
    )
    expected = (
        connect_duckdb(awkward_dir)
        .execute(load_statements()["ingest_into_stored_warehouse"])
        .fetchall()
    )
    assert_same_rows(
        warehouse_listing(load_in_batches(feed, migrated, steps=2)), expected
    )


def test_incremental_load_continues_from_initial_snapshot(spark, warehouse):
    rows = {
        CUSTOMERS: [(20, "Ann", True)],
        PRODUCTS: [(10, "Rope", "007", Decimal(2), True)],
        ORDERS: [(1, None, None, 20, "PENDING"), (2, None, None, 21, "PENDING")],
        ORDER_ITEMS: [(1, 1, 10, 1), (2, 1, 11, 1), (3, 2, 10, 1), (4, 3, 10, 1)],
    }
    sources = {
        entity: frame(spark, entity.schema, values) for entity, values in rows.items()
    }
    initial = load_snapshot(sources, warehouse, datetime(2025, 1, 1))
    assert_same_rows(
        initial.table(SKIPPED_ORDERS).select("order_id", "reason"), [(2, "no_customer")]
    )
    assert_same_rows(
        initial.table(WAITING_LINES).select("order_item_id"), [(2,), (3,), (4,)]
    )

    feed = FeedBuilder()
    feed.product(11, "5")
    feed.customer(21)
    feed.order(2, customer_id=21, status="COMPLETED")
    updated = load(make_feed_df(spark, feed), initial)
    assert_same_rows(
        list_order_lines(updated).select(
            "order_item_id", "product_id", "customer_id", "status_sk", "unity_price"
        ),
        [(1, 10, 20, 1, 2), (2, 11, 20, 1, 5), (3, 10, 21, 4, 2)],
    )
    assert_same_rows(updated.table(WAITING_LINES).select("order_item_id"), [(4,)])


def test_calendar_is_persisted_with_warehouse(spark, warehouse):
    feed = FeedBuilder()
    entities = [CUSTOMERS, ORDERS]
    feed.customer(1)
    feed.order(1, delivery_date=days("2040-02-29"))
    feed.order(2)
    backfill(
        make_feed_df(spark, feed[:1]),
        warehouse,
        entities,
        Calendar(date(2040, 1, 1), date(2040, 12, 31)),
    )
    loaded = load(make_feed_df(spark, feed), warehouse.latest(), entities)
    assert loaded.table(DIM_DATE).count() == 366
    assert_same_rows(
        loaded.table(FACT_ORDERS).select("order_id", "delivery_date_sk"),
        [(1, 20400229)],
    )


def test_compaction_preserves_rows_and_retires_old_files(spark, at_scale, warehouse):
    feed = random_feed(seed=9, length=150)
    loaded = backfill(make_feed_df(spark, feed), warehouse)
    ReferenceModel(feed).assert_matches(compact(loaded))
    assert warehouse.latest().progress == loaded.progress
    assert set(warehouse.retired_files(keep=1)) == {
        warehouse.folder / name for name in chain(*loaded.files.values())
    }
    assert warehouse.retired_files(keep=2) == []


def test_load_rejects_entities_that_differ_from_initial_load(spark, warehouse):
    loaded = backfill(make_feed_df(spark, []), warehouse, [CUSTOMERS])
    with pytest.raises(ValueError, match="backfill to change"):
        load(make_feed_df(spark, []), loaded)


def test_backfill_rejects_child_entities_without_parents(spark, warehouse):
    with pytest.raises(ValueError, match="customers"):
        backfill(make_feed_df(spark, []), warehouse, [ORDERS])
