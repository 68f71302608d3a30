"""Test each check, audit and history rule on a few rows against hand-computed expected results.

All rows are synthetic. `FeedBuilder` assigns its messages the sequence numbers 10, 20, ... and the timestamps
`at_minute(0)`, `at_minute(1)`, ...
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starwake import schemas
from starwake.cli import JOBS
from tests.support.awkward import write_empty_tables
from tests.support.frames import assert_same_rows, write_file
from tests.support.messages import START, FeedBuilder, days, to_epoch_millis

TABLES = {
    "change_feed": schemas.CHANGE_FEED,
    **{f"src_{table.name}": table for table in schemas.ENTITIES},
    **{f"wh_{table.name}": table for table in schemas.LOADED_TABLES},
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, **tables):
        write_empty_tables(tmp_path)
        for table, rows in tables.items():
            write_file(
                tmp_path,
                TABLES[table].schema,
                rows * 2 if table == "change_feed" else rows,
                table,
            )
        return JOBS[name](spark, str(tmp_path))

    return run_job


def at_minute(offset: int | None) -> datetime | None:
    return None if offset is None else START + timedelta(minutes=offset)


def customer(
    key, customer_id, name="Ann", address=None, start=0, end=None, is_current=True
) -> tuple:
    return (
        key,
        customer_id,
        name,
        address,
        True,
        at_minute(start),
        at_minute(end),
        is_current,
    )


def product(key, product_id, price="2", is_active=True, is_current=True) -> tuple:
    return (
        key,
        product_id,
        "Rope",
        "007",
        Decimal(price),
        is_active,
        at_minute(key),
        None,
        is_current,
    )


def order(order_id, customer_sk=1, placed=None, due=None, status=1) -> tuple:
    return order_id, customer_sk, placed, due, status, START


def line(
    line_id,
    order_id=1,
    product_sk=1,
    customer_sk=1,
    due=None,
    status=1,
    quantity=1,
    price="2",
) -> tuple:
    return (
        line_id,
        order_id,
        product_sk,
        customer_sk,
        due,
        status,
        quantity,
        price and Decimal(price),
        START,
    )


def amend_last_message(
    feed: FeedBuilder,
    ingest_ts: datetime | None = None,
    before: dict | None = None,
    **source,
) -> None:
    """Set the last message's source and, optionally, its ingest time and before image (after image plus `before`)."""
    envelope = json.loads(feed[-1].msg_value) | {"source": source}
    envelope |= {} if before is None else {"before": envelope["after"] | before}
    feed[-1] = feed[-1]._replace(
        msg_value=json.dumps(envelope), ingest_ts=ingest_ts or feed[-1].ingest_ts
    )


def test_reports_foreign_key_violations(run):
    result = run(
        "check_foreign_keys",
        wh_dim_customer=[customer(1, 1, is_current=False)],
        wh_dim_product=[product(1, 1)],
        wh_fact_orders=[
            order(1, placed=20200101, due=20301231),
            order(2, 9, 20230229, 20310101, 5),
        ],
        wh_fact_order_items=[
            line(1, order_id=404),
            line(2, product_sk=8, customer_sk=9, due=20191231, status=0),
        ],
    )
    bad_order_keys = {
        "customer_sk": 9,
        "order_date_sk": 20230229,
        "delivery_date_sk": 20310101,
        "status_sk": 5,
    }
    bad_line_keys = {
        "product_sk": 8,
        "customer_sk": 9,
        "delivery_date_sk": 20191231,
        "status_sk": 0,
    }
    violations = {"fact_orders": bad_order_keys, "fact_order_items": bad_line_keys}
    assert_same_rows(
        result,
        [
            (table, 2, *key)
            for table, keys in violations.items()
            for key in keys.items()
        ],
    )


def test_reports_version_integrity_violations(run):
    valid = [
        customer(1, 1, end=0, is_current=False),
        customer(2, 1, start=5, end=6, is_current=False),
    ]
    duplicate_current = [customer(3, 2), customer(4, 2, start=1)]
    inconsistent = [
        customer(5, 3, start=9, end=8, is_current=False),
        customer(6, 3, start=7, end=9),
    ]
    result = run(
        "check_version_integrity",
        wh_dim_customer=valid + duplicate_current + inconsistent,
        wh_dim_product=[product(1, 1, is_current=False)],
    )
    expected = [
        ("customer", 2, 2, 2, 0, 0, 1),
        ("customer", 3, 2, 1, 1, 1, 1),
        ("product", 1, 1, 0, 0, 1, 0),
    ]
    assert_same_rows(result, expected)


def test_reports_drift_between_lines_and_orders(run):
    drifted_lines = [
        line(2, 2, due=20250101),
        line(3, 2, customer_sk=2),
        line(4, 2, due=20250102, status=4),
    ]
    result = run(
        "check_line_order_drift",
        wh_fact_orders=[order(1), order(2, due=20250101), order(3)],
        wh_fact_order_items=[line(1), *drifted_lines, line(5, order_id=9, status=4)],
    )
    assert_same_rows(result, [(2, False, 3, 1, 2, 1), (9, True, 1, 0, 0, 0)])


def test_reports_orphaned_source_rows(run):
    result = run(
        "check_source_orphans",
        src_customers=[(1, "Ann", False)],
        src_products=[(1, "Rope", "007", Decimal(1))],
        src_orders=[(1, None, None, 1), (2, None, None, 5)],
        src_order_items=[(1, 2, 1), (2, None, 6)],
    )
    expected = [
        ("orders", 2, "customer_id", 5, "not_found"),
        ("order_items", 2, "order_id", None, "null_key"),
        ("order_items", 2, "product_id", 6, "not_found"),
    ]
    assert_same_rows(result, expected)


def test_evaluates_feed_expectations(run):
    feed = FeedBuilder()
    feed.customer(1, op="d")
    for price in range(100):
        feed.product(1, str(price))
    feed.order(1, op="c")
    feed.order(1, op="c", status="pending")
    feed.order(2, op="c", status=None)
    feed.order(2, customer_id=None)
    feed.line(1, quantity=0, op="c")
    feed.line(1, order_id=None, quantity=-1)
    expected = [
        ("customers", "customer_address", "not_null", 0, 0, None, True),
        ("products", "unity_price", "between", 100, 1, 0.01, True),
        ("orders", "customer_id", "not_null", 4, 1, 0.25, False),
        ("orders", "delivery_date", "not_null", 4, 0, 0, True),
        ("orders", "order_id", "unique", 3, 2, 2 / 3, False),
        ("orders", "status", "in_set", 4, 1, 1 / 3, False),
        ("order_items", "order_id", "not_null", 2, 1, 0.5, False),
        ("order_items", "product_id", "not_null", 2, 0, 0, True),
        ("order_items", "order_item_id", "unique", 1, 0, 0, True),
        ("order_items", "quanity", "between", 2, 1, 0.5, False),
    ]
    assert_same_rows(run("check_feed_expectations", change_feed=feed), expected)


def test_reconciles_orders(run):
    day = date(2025, 1, 2)
    source = [
        (1, None, day, 7, "PENDING"),
        (2, day, day, 7, "pending"),
        (3, None, None, None, "PENDING"),
        (4,),
    ]
    target = [
        order(1, due=20250102),
        order(2, due=20250102),
        order(3, customer_sk=9, due=20250102),
        order(5),
    ]
    result = run(
        "reconcile_orders",
        src_orders=source,
        wh_fact_orders=target,
        wh_dim_customer=[customer(1, 7)],
    )
    expected = [
        (2, "differs", False, True, True, False),
        (3, "differs", True, False, False, True),
        (4, "only_source", None, None, None, None),
        (5, "only_warehouse", None, None, None, None),
    ]
    assert_same_rows(result, expected)


def test_reconciles_order_lines(run):
    result = run(
        "reconcile_order_lines",
        src_order_items=[
            (1, 1, 7, None),
            (2, 1, 7, None),
            (3, None, None, 1),
            (4, 1, 7, 6),
        ],
        wh_fact_order_items=[
            line(1, quantity=None),
            line(2, quantity=0),
            line(3, product_sk=9),
            line(5, quantity=4),
        ],
        wh_dim_product=[product(1, 7)],
    )
    expected = [
        (2, "differs", False, False, True, 0),
        (3, "differs", True, True, False, 0),
        (4, "only_source", None, None, None, 6),
        (5, "only_warehouse", None, None, None, -4),
    ]
    assert_same_rows(result, expected)


def test_reconciles_dimensions(run):
    closed_versions = [
        customer(4, 3, is_current=False),
        customer(5, 4, is_current=False),
    ]
    result = run(
        "reconcile_dimensions",
        src_customers=[(1, "Ann", True), (2, "ann", True, ""), (3, "Ann", True)],
        wh_dim_customer=[
            customer(1, 1, "Old"),
            customer(2, 1),
            customer(3, 2),
            *closed_versions,
        ],
        src_products=[
            (1, "Rope", "007", Decimal("2.0000004"), True),
            (2, "Rope", "007", Decimal("2.0000005")),
        ],
        wh_dim_product=[product(1, 1), product(2, 2), product(3, 3)],
    )
    expected = [
        ("customer", 2, "differs", "customer_name,customer_address"),
        ("customer", 3, "only_source", None),
        ("product", 2, "differs", "unity_price,is_active"),
        ("product", 3, "only_warehouse", None),
    ]
    assert_same_rows(result, expected)


def test_reports_deleted_facts_still_loaded(run):
    feed = FeedBuilder()
    feed.order(1, op="d")
    feed.raw("orders", None)
    feed.order(2, op="d")
    feed.order(2)
    feed.line(1, op="d")
    amend_last_message(feed, ts_ms=to_epoch_millis(at_minute(-9)))
    feed.order(404, op="d")
    result = run(
        "deleted_facts_still_loaded",
        change_feed=feed,
        wh_fact_orders=[order(1), order(2)],
        wh_fact_order_items=[line(1, status=4), line(2, status=7), line(3, order_id=2)],
    )
    expected = [
        ("fact_orders", 1, "own_delete", 10, at_minute(0), True),
        ("fact_order_items", 1, "own_delete", 50, at_minute(-9), False),
        ("fact_order_items", 2, "order_delete", 10, at_minute(0), False),
    ]
    assert_same_rows(result, expected)


def test_sorts_parents_before_children_within_each_hour(run):
    feed = FeedBuilder()
    feed.customer(1)
    amend_last_message(feed, at_minute(60))
    feed.line(1)
    feed.raw("orders", "{")
    feed.order(1, op="d")
    feed.product(1)
    feed.order(2)
    first_hour = [
        (50, "products", START, 1),
        (40, "orders", START, 2),
        (60, "orders", START, 3),
        (20, "order_items", START, 4),
    ]
    assert_same_rows(
        run("feed_parent_first_order", change_feed=feed),
        [*first_hour, (10, "customers", at_minute(60), 5)],
    )


def test_replica_applies_changes_in_lsn_order(run):
    feed = FeedBuilder()
    delivery_date = date(2025, 3, 18)
    for order_id, status, op, lsn in (
        (1, "new", "u", 9),
        (1, "resent", "u", 3),
        (1, "unplaced", "u", None),
        (2, "gone", "d", None),
        (4, "first", "c", 5),
        (4, "tied", "u", 5),
    ):
        feed.order(order_id, status=status, op=op)
        amend_last_message(feed, lsn=lsn)
    result = run(
        "source_replica_orders",
        change_feed=feed,
        src_orders=[(1,), (2,), (3, None, None, 8, "as is", START)],
    )
    expected = [
        (1, None, delivery_date, 1, "new", None, 10),
        (3, None, None, 8, "as is", START, None),
        (4, None, delivery_date, 1, "tied", None, 60),
    ]
    assert_same_rows(result, expected)


def test_reports_resent_changes(run):
    feed = FeedBuilder()
    for order_id, lsn in (
        (1, 5),
        (1, 6),
        (1, 5),
        (2, 5),
        (2, 5),
        (2, 7),
        (3, None),
        (3, None),
    ):
        feed.order(order_id)
        amend_last_message(feed, lsn=lsn)
    expected = [("orders", 1, 5, 2, 10, 30, True), ("orders", 2, 5, 2, 40, 50, False)]
    assert_same_rows(run("feed_resent_changes", change_feed=feed), expected)


def test_reports_out_of_order_changes(run):
    feed = FeedBuilder()
    feed.customer(1, updated_at=to_epoch_millis(at_minute(5)))
    feed.customer(1, op="d", updated_at=to_epoch_millis(at_minute(99)))
    feed.customer(1, updated_at=to_epoch_millis(at_minute(5)))
    feed.customer(1)
    feed.customer(1)
    feed.order(1, updated_at=to_epoch_millis(at_minute(0)))
    expected = [
        (40, "customers", 1, at_minute(3), at_minute(5), 120_000),
        (50, "customers", 1, at_minute(4), at_minute(5), 60_000),
    ]
    assert_same_rows(run("feed_out_of_order_changes", change_feed=feed), expected)


def test_reports_continuity_gaps(run):
    feed = FeedBuilder()
    for op, lsn, before in (
        ("u", 2, {"updated_at": 5}),
        ("c", 1, None),
        ("u", 3, {"customer_name": "Bo"}),
        ("c", 3, None),
        ("c", 4, None),
        ("d", 5, None),
        ("u", 6, {}),
        ("u", 7, {"customer_name": None}),
        ("c", None, None),
    ):
        feed.customer(1, op=op)
        amend_last_message(feed, before=before, lsn=lsn)
    gaps = [
        (30, 10, "before_mismatch"),
        (50, 30, "missing_delete"),
        (70, 60, "missing_create"),
    ]
    assert_same_rows(
        run("feed_continuity_gaps", change_feed=feed),
        [(seq, "customers", 1, *gap) for seq, *gap in gaps],
    )


def test_aggregates_product_prices_by_month(run):
    feed = FeedBuilder()
    for price, month, op in (
        ("3", 1, "r"),
        ("3.0000004", 2, "u"),
        ("-1", 1, "u"),
        ("99", 1, "d"),
        ("2", 1, "c"),
    ):
        feed.product(1, price, op)
        amend_last_message(feed, ts_ms=to_epoch_millis(datetime(2025, month, 28)))
    expected = [
        (1, date(2025, 1, 1), 3, 2, -1, 3, 3, 2),
        (1, date(2025, 2, 1), *[Decimal("3.0000004")] * 4, 1, 0),
    ]
    assert_same_rows(run("product_price_by_month", change_feed=feed), expected)


def test_summarizes_order_status_transitions(run):
    feed = FeedBuilder()
    for status in (
        "PENDING",
        "pending",
        "PENDING",
        "COMPLETED",
        "PENDING",
        "COMPLETED",
    ):
        feed.order(1, status=status)
    feed.order(1, status="PROCESSING", op="d")
    feed.order(2)
    feed.order(2, status="COMPLETED")
    amend_last_message(feed, ts_ms=to_epoch_millis(at_minute(7)) - 5)
    expected = [
        ("PENDING", "COMPLETED", 3, 2, 239_995, 180_000),
        ("COMPLETED", "PENDING", 1, 1, 60_000, 60_000),
    ]
    assert_same_rows(run("order_status_transitions", change_feed=feed), expected)


def test_computes_order_completion_times(run):
    feed = FeedBuilder()
    feed.order(1, status="REPROCESSING", delivery_date=None)
    feed.order(1, op="c")
    feed.order(1, status="COMPLETED", delivery_date=days("2025-03-01"))
    feed.order(1, op="c", delivery_date=None)
    feed.order(1, status="COMPLETED", delivery_date=None)
    feed.order(2, op="c", status="REPROCESSING", delivery_date=None)
    feed.order(3, status="COMPLETED")
    expected = [
        (1, at_minute(1), date(2025, 3, 18), at_minute(2), -10, 2, False),
        (2, at_minute(5), None, None, None, 0, True),
    ]
    assert_same_rows(run("order_completion_times", change_feed=feed), expected)


def test_daily_counts_extend_to_date_of_superseded_change(run, any_scale):
    feed = FeedBuilder()
    feed.customer(1)
    for status, day in (("PENDING", 10), ("PROCESSING", 8), ("unknown", 12)):
        feed.order(1, status=status)
        amend_last_message(feed, datetime(2025, 3, day))
    expected = [(date(2025, 3, day), 0, 1, 0, 0, 1) for day in (8, 9, 10)]
    assert_same_rows(run("daily_open_orders", change_feed=feed), expected)


def test_rolls_up_order_value_by_calendar_period(run):
    saturday = 20250104
    monday = 20250203
    april = 20250401
    included_lines = [
        line(1, due=saturday, quantity=3),
        line(2, due=monday, status=4, quantity=-1),
        line(3, 2, due=april, quantity=None),
    ]
    excluded_lines = [line(4, due=20250230), line(5, due=april, status=5)]
    result = run(
        "order_value_by_calendar", wh_fact_order_items=included_lines + excluded_lines
    )
    expected = [
        ("month", 2025, 1, 1, 1, 1, 3, 6, 0, 6),
        ("month", 2025, 1, 2, 1, 1, -1, 0, -2, 0),
        ("month", 2025, 2, 4, 1, 1, 0, 0, 0, 0),
        ("quarter", 2025, 1, None, 2, 1, 2, 6, -2, 6),
        ("quarter", 2025, 2, None, 1, 1, 0, 0, 0, 0),
        ("year", 2025, None, None, 3, 2, 2, 6, -2, 6),
        ("total", None, None, None, 3, 2, 2, 6, -2, 6),
    ]
    assert_same_rows(result, expected)


def test_builds_current_price_list(run):
    history = [
        product(key, 1, price, is_current=key in (2, 4))
        for key, price in enumerate("23229", 1)
    ]
    other_products = [product(6, 2, "5", False), product(7, 3, is_current=False)]
    expected = [
        (1, 4, "Rope", "007", 2, True, 3, at_minute(3)),
        (2, 6, "Rope", "007", 5, False, None, at_minute(6)),
    ]
    assert_same_rows(
        run("current_price_list", wh_dim_product=history + other_products), expected
    )


def test_reprices_open_backlog(run):
    versions = [
        product(1, 1),
        product(2, 1, "5", None),
        product(3, 2, is_current=False),
        product(4, 3, "0", False),
    ]
    included_lines = [
        line(1, quantity=3),
        line(2, product_sk=2, quantity=-1, price="4"),
        line(3, product_sk=3),
        line(4, product_sk=4),
    ]
    excluded_lines = [
        line(5, status=4),
        line(6, quantity=None),
        line(7, price=None),
        line(8, product_sk=9),
    ]
    expected = [
        (1, "unknown", 2, 2, 2, 5, 10, 8),
        (2, "deleted", 1, 1, 2, None, None, None),
        (3, "inactive", 1, 1, 2, 0, 0, -2),
    ]
    result = run(
        "open_backlog_repriced",
        wh_dim_product=versions,
        wh_fact_order_items=included_lines + excluded_lines,
    )
    assert_same_rows(result, expected)


def test_assigns_serial_surrogate_keys(run):
    feed = FeedBuilder()
    feed.customer(1)
    feed.customer(2)
    feed.product(5)
    feed.customer(1, op="d")
    feed.customer(1)
    result = run(
        "serial_surrogate_keys", change_feed=feed, wh_dim_customer=[customer(41, 1)]
    )
    assert_same_rows(
        result,
        [("customer", 20, 2, 42), ("customer", 50, 1, 43), ("product", 30, 5, 1)],
    )


def test_summarizes_missing_parents(run):
    feed = FeedBuilder()
    feed.line(1, order_id=1, product_id=7)
    feed.line(1, order_id=1, product_id=7)
    feed.line(2, order_id=8)
    feed.line(3)
    feed.customer(1)
    feed.order(1)
    feed.product(1)
    expected = [
        ("products", 7, 2, 1, 10, at_minute(0)),
        ("orders", 8, 1, 1, 30, at_minute(2)),
    ]
    assert_same_rows(run("awaited_parents", change_feed=feed), expected)


def test_builds_delivery_calendar(run):
    orders = [order(status, due=20210103, status=status) for status in range(1, 6)] + [
        order(6, due=20310101)
    ]
    result = run("delivery_calendar", wh_fact_orders=orders)
    assert result.count() == 4_018
    sunday = (
        20210103,
        date(2021, 1, 3),
        2021,
        1,
        1,
        "January",
        53,
        3,
        0,
        "Sunday",
        True,
        3,
        1,
    )
    assert_same_rows(result.where("open_count + closed_count > 0"), [sunday])
