"""Tests for late-arriving message recovery and warehouse repair from source tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from starwake.plans.first_load import load_snapshot
from starwake.plans.listing import diff_listings, list_order_lines
from starwake.plans.live_reports import run_materialized_report
from starwake.plans.load import load, migrate_warehouse
from starwake.plans.recovery import recover
from starwake.plans.repair import repair
from starwake.plans.reports import ITEMS_BY_PRODUCT, TOP_CUSTOMERS
from starwake.schemas import (
    BROKER_RECORDS,
    CHANGE_FEED,
    CUSTOMERS,
    DIM_CUSTOMER,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REJECTED_MESSAGES,
    SKIPPED_ORDERS,
    WAITING_LINES,
)
from starwake.sources.tables import ExportedStarSchema
from starwake.streaming.ingest import load_records, start_ingest
from starwake.streaming.runner import stream_feed
from tests.support.awkward import random_feed
from tests.support.frames import assert_same_rows, frame, collect_rows, write_file
from tests.support.messages import FeedBuilder, make_feed_df
from tests.support.model import ReferenceModel

LOAD_TIME = datetime(2025, 1, 1)


def make_three_customer_feed() -> FeedBuilder:
    feed = FeedBuilder()
    for customer_id in (1, 2, 3):
        feed.customer(customer_id)
    return feed


def make_sources(spark, rows_by_entity) -> dict:
    return {
        entity: frame(spark, entity.schema, rows_by_entity.get(entity, []))
        for entity in ENTITIES
    }


def names(state) -> list[tuple]:
    return collect_rows(
        state.table(DIM_CUSTOMER)
        .orderBy("customer_sk")
        .select("customer_id", "customer_name")
    )


def test_late_message_is_quarantined_once_then_recovered(spark, warehouse):
    feed = make_three_customer_feed()
    for batch in (feed[::2], feed, feed):
        loaded = load(make_feed_df(spark, batch), warehouse.latest(), [CUSTOMERS])
    assert_same_rows(
        loaded.table(REJECTED_MESSAGES).select("seq", "reason"),
        [(feed[1].seq, "arrived_late")],
    )
    assert_same_rows(loaded.table(DIM_CUSTOMER).select("customer_id"), [(1,), (3,)])
    with pytest.raises(ValueError, match="such as seq 30"):
        recover(make_feed_df(spark, feed[:2]), loaded)

    recovered = recover(make_feed_df(spark, feed[::2]), loaded)
    ReferenceModel(feed).assert_matches(recovered)
    assert_same_rows(
        diff_listings(loaded, recovered).select("entity_id", "effect"),
        [(1, "kept"), (2, "added"), (3, "kept")],
    )
    assert (
        recover(
            make_feed_df(spark, feed),
            load(make_feed_df(spark, feed), recovered, [CUSTOMERS]),
        )
        == recovered
    )


def test_recovery_rolls_back_only_as_needed_and_loading_resumes(spark, warehouse):
    feed = sorted(set(random_feed(seed=15, length=330)))
    first_batch_late = feed[20:90:9]
    second_batch_late = feed[120:190:7]

    def load_batch(messages):
        return load(
            make_feed_df(spark, messages),
            warehouse.latest(),
            reports=[ITEMS_BY_PRODUCT],
        )

    for batch in (feed[:100], feed[100:200]):
        load_batch(
            [
                message
                for message in batch
                if message not in first_batch_late + second_batch_late
            ]
        )
    recover(make_feed_df(spark, feed[100:]), load_batch(second_batch_late))
    ReferenceModel(
        message for message in feed[:200] if message not in first_batch_late
    ).assert_matches(warehouse.latest())

    recovered = recover(
        make_feed_df(spark, feed), load_batch(first_batch_late + feed[200:])
    )
    ReferenceModel(feed).assert_matches(recovered)
    assert collect_rows(
        run_materialized_report(recovered, ITEMS_BY_PRODUCT)
    ) == collect_rows(ITEMS_BY_PRODUCT.run(recovered))


def test_recovery_preserves_snapshot_rows(spark, warehouse):
    feed = make_three_customer_feed()
    load_snapshot(
        make_sources(spark, {CUSTOMERS: [(15, "Ann", True)]}), warehouse, LOAD_TIME
    )
    for batch in (feed[::2], feed):
        loaded = load(make_feed_df(spark, batch), warehouse.latest(), [CUSTOMERS])
    versions_df = recover(make_feed_df(spark, feed), loaded).table(DIM_CUSTOMER)
    assert_same_rows(
        versions_df.select("customer_id", "customer_sk"),
        [(15, 15), (1, 26), (2, 36), (3, 46)],
    )


def test_recovers_first_message_after_snapshot(spark, warehouse):
    feed = make_three_customer_feed()
    load_snapshot(
        make_sources(spark, {CUSTOMERS: [(15, "Ann", True)]}), warehouse, LOAD_TIME
    )
    for batch in (feed[1:], feed):
        loaded = load(make_feed_df(spark, batch), warehouse.latest(), [CUSTOMERS])
    recovered = recover(make_feed_df(spark, feed), loaded)
    assert names(recovered) == [(15, "Ann"), (1, "Ann"), (2, "Ann"), (3, "Ann")]
    assert set(collect_rows(loaded.table(DIM_CUSTOMER))) < set(
        collect_rows(recovered.table(DIM_CUSTOMER))
    )


def test_recovery_raises_instead_of_discarding_migrated_rows(
    spark, awkward_dir, warehouse
):
    feed = make_three_customer_feed()
    migrated = migrate_warehouse(
        make_feed_df(spark, feed[::2]),
        ExportedStarSchema(spark, awkward_dir),
        warehouse,
        [CUSTOMERS],
    )
    with pytest.raises(ValueError, match="repeat that load"):
        recover(
            make_feed_df(spark, feed),
            load(make_feed_df(spark, feed), migrated, [CUSTOMERS]),
        )


def test_repair_updates_only_drifted_rows_and_loading_resumes(spark, warehouse):
    feed = FeedBuilder()
    delivery_date = datetime(2025, 3, 18).date()
    feed.customer(1)
    feed.customer(2)
    feed.product(1, "2")
    feed.order(1)
    for line_id in (1, 2, 3):
        feed.line(line_id)
    drifted = load(make_feed_df(spark, feed), warehouse.latest())
    source_rows = {
        CUSTOMERS: [(1, "Ann", True)],
        PRODUCTS: [(1, "Rope", "007", Decimal(5), True)],
        ORDERS: [
            (1, None, delivery_date, 1, "COMPLETED"),
            (2, None, delivery_date, 2, "PENDING"),
        ],
        ORDER_ITEMS: [(1, 1, 1, 2), (2, 1, 1, 9), (4, 1, 7, 1)],
    }
    repaired = repair(make_sources(spark, source_rows), drifted, warehouse, LOAD_TIME)
    assert_same_rows(
        repaired.table(DIM_CUSTOMER).select("customer_sk", "valid_to"),
        [(10, None), (20, LOAD_TIME)],
    )
    assert_same_rows(
        repaired.table(SKIPPED_ORDERS).select("order_id", "reason"),
        [(2, "no_customer")],
    )
    assert_same_rows(repaired.table(WAITING_LINES).select("order_item_id"), [(4,)])

    feed.product(7, "3")
    lines_df = list_order_lines(load(make_feed_df(spark, feed[-1:]), repaired))
    assert_same_rows(
        lines_df.select("order_item_id", "status_sk", "quantity", "unity_price"),
        [(1, 4, 2, 2), (2, 4, 9, 5), (3, 4, 2, 2), (4, 4, 1, 3)],
    )


def test_stream_resumes_without_reverting_repair(spark, tmp_path, warehouse):
    feed = FeedBuilder()
    input_dir = tmp_path / "inbox"
    for name in ("Ann", "Lost"):
        feed.customer(1, customer_name=name)
    malformed_seq = feed.raw("customers", "{")
    for customer_id in (2, 3):
        feed.customer(customer_id)

    def ingest_messages(*messages):
        write_file(input_dir, CHANGE_FEED.schema, messages)
        stream_df = stream_feed(spark, str(input_dir))
        start_ingest(
            stream_df,
            warehouse,
            [CUSTOMERS],
            read_archive=lambda: make_feed_df(spark, feed),
        ).awaitTermination()
        return warehouse.latest()

    repair(
        make_sources(spark, {CUSTOMERS: [(1, "Lost", True)]}),
        ingest_messages(feed[0], feed[2]),
        warehouse,
        LOAD_TIME,
    )
    assert names(ingest_messages(feed[4])) == [(1, "Ann"), (1, "Lost"), (3, "Ann")]

    final_state = ingest_messages(feed[1], feed[3])
    assert names(final_state) == [(1, "Ann"), (1, "Lost"), (2, "Ann"), (3, "Ann")]
    assert final_state.progress.earliest_late is None
    expected_rejections = [(feed[1].seq, "arrived_late"), (malformed_seq, "bad_json")]
    assert_same_rows(
        final_state.table(REJECTED_MESSAGES).select("seq", "reason"),
        expected_rejections,
    )


def test_repeated_repair_preserves_broker_offsets_without_duplicating_skipped_orders(
    spark, warehouse
):
    feed = FeedBuilder()
    feed.customer(1)
    feed.order(1, customer_id=9)
    rows = [
        (
            message.seq,
            message.topic,
            0,
            message.msg_key,
            message.msg_value,
            message.ingest_ts,
        )
        for message in feed
    ]
    records_df = frame(spark, BROKER_RECORDS.schema, rows)
    state = load_records(records_df, warehouse.latest())
    sources = make_sources(
        spark, {CUSTOMERS: [(1, "Bea", True)], ORDERS: [(2, None, None, 9, "PENDING")]}
    )
    for _ in range(2):
        state = repair(sources, state, warehouse, LOAD_TIME)
    assert load_records(records_df, state) == state
    assert names(state) == [(1, "Ann"), (1, "Bea")]
    assert_same_rows(state.table(SKIPPED_ORDERS).select("order_id"), [(1,), (2,)])


def test_materialized_reports_are_maintained_across_all_rebuild_types(spark, warehouse):
    def make_sources_with_orders(count: int) -> dict:
        orders = [(order_id, None, None, 1, "PENDING") for order_id in range(count)]
        return make_sources(spark, {CUSTOMERS: [(1, "Ann", True)], ORDERS: orders})

    def get_materialized_counts(state) -> list[int]:
        return [
            row.order_count
            for row in run_materialized_report(state, TOP_CUSTOMERS).collect()
        ]

    feed = FeedBuilder()
    feed.order(7)
    load(make_feed_df(spark, []), warehouse.latest(), [CUSTOMERS], [TOP_CUSTOMERS])
    assert get_materialized_counts(
        load_snapshot(make_sources_with_orders(1), warehouse, LOAD_TIME)
    ) == [1]
    assert get_materialized_counts(
        repair(make_sources_with_orders(2), warehouse.latest(), warehouse, LOAD_TIME)
    ) == [2]
    assert get_materialized_counts(
        migrate_warehouse(make_feed_df(spark, feed), warehouse.latest(), warehouse)
    ) == [3]
