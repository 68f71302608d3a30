"""Tests that streaming produces the same tables as a backfill, regardless of batching, restarts and crashes."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, timedelta
from itertools import chain
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from starwake.functions.status import STATUS_FILTERS
from starwake.plans.live_reports import (
    read_materialized_aggregates,
    run_materialized_report,
)
from starwake.plans.load import backfill, load, load_in_batches
from starwake.plans.reports import (
    ORDERS_BY_DATE_STATUS,
    REPORTS,
    TOP_CUSTOMERS,
    TOP_DELIVERY_DATES,
)
from starwake.schemas import (
    BROKER_RECORDS,
    CHANGE_FEED,
    CUSTOMERS,
    DIM_CUSTOMER,
    FACT_ORDER_ITEMS,
    FEED_HEALTH,
    ORDERS,
    TOPIC_PREFIX,
    WAREHOUSE_TABLES,
)
from starwake.sources import broker
from starwake.sources.feed import changes
from starwake.sources.warehouse import SINGLE_FILE_BYTES_CONF, Snapshot, Warehouse
from starwake.streaming.health import record_health, start_monitor
from starwake.streaming.ingest import (
    cut_over_to_broker,
    load_records,
    start_broker_ingest,
    start_ingest,
)
from starwake.streaming.runner import MarkedDeliveries, stream_feed, stream_records
from tests.support.awkward import random_feed, random_records
from tests.support.frames import (
    assert_same_rows,
    frame,
    collect_rows,
    settings,
    write_file,
)
from tests.support.messages import START, FeedBuilder, make_feed_df
from tests.support.model import ReferenceModel, decode

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
RECORD_SCHEMA = BROKER_RECORDS.schema


class CrashingWarehouse(Warehouse):
    """Warehouse that simulates a crash immediately before or after its first commit."""

    def __init__(self, warehouse: Warehouse, after_commit: bool):
        super().__init__(warehouse.spark, warehouse.folder.path)
        self.after_commit = after_commit

    def commit(self, snapshot):
        if self.after_commit:
            super().commit(snapshot)
        raise RuntimeError("power cut")


def feed_to_records(feed, seconds) -> list[tuple]:
    offsets, records = Counter(), []
    for message, second in zip(feed, seconds):
        sent_at = START + timedelta(seconds=second)
        records.append(
            (
                offsets[message.topic],
                message.topic,
                0,
                message.msg_key,
                message.msg_value,
                sent_at,
            )
        )
        offsets[message.topic] += 1
    return records


def test_running_stream_updates_tables_and_materialized_reports(
    spark, tmp_path, warehouse
):
    feed = random_feed(seed=5, length=450)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = start_ingest(
        stream_feed(spark, str(input_dir)),
        warehouse,
        reports=list(REPORTS.values()),
        interval_seconds=0.05,
    )
    try:
        for version, (start, end) in enumerate(
            ((0, 90), (90, 200), (200, len(feed))), 1
        ):
            write_file(input_dir, CHANGE_FEED.schema, feed[start:end] + feed[:start:7])
            while warehouse.latest().version < version:
                query.processAllAvailable()
            state = warehouse.latest()
            ReferenceModel(feed[:end]).assert_matches(state)
            for report in REPORTS.values():
                assert collect_rows(
                    run_materialized_report(state, report)
                ) == collect_rows(report.run(state))
    finally:
        query.stop()


@pytest.mark.parametrize("after_commit", [False, True])
def test_restart_after_crash_applies_messages_exactly_once(
    spark, tmp_path, warehouse, after_commit
):
    feed = random_feed(seed=6, length=300)
    input_dir = tmp_path / "inbox"

    def run_ingest(target: Warehouse) -> int:
        query = start_ingest(
            stream_feed(spark, str(input_dir)), target, reports=[TOP_CUSTOMERS]
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    write_file(input_dir, CHANGE_FEED.schema, feed[:60])
    run_ingest(warehouse)
    write_file(input_dir, CHANGE_FEED.schema, feed[60:])
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_ingest(CrashingWarehouse(warehouse, after_commit))
    ReferenceModel(feed if after_commit else feed[:60]).assert_matches(
        warehouse.latest()
    )

    run_ingest(warehouse)
    assert run_ingest(warehouse) == 0
    assert list(warehouse.versions()) == [1, 2]
    ReferenceModel(feed).assert_matches(warehouse.latest())
    assert collect_rows(
        run_materialized_report(warehouse.latest(), TOP_CUSTOMERS)
    ) == collect_rows(TOP_CUSTOMERS.run(warehouse.latest()))


def test_report_materialized_later_is_maintained_by_subsequent_loads(
    spark, at_scale, warehouse
):
    feed = random_feed(seed=7, length=400)
    report = REPORTS["orders"]
    entities = [CUSTOMERS, ORDERS]
    state = load(make_feed_df(spark, feed[:200]), warehouse.latest(), entities)
    with pytest.raises(ValueError, match="does not keep"):
        run_materialized_report(state, report)
    for end, requested_reports in ((200, [report]), (215, []), (400, [])):
        state = load(
            make_feed_df(spark, feed[:end]), state, entities, requested_reports
        )
        assert (
            collect_rows(run_materialized_report(state, report))
            == collect_rows(report.run(state))
            != []
        )


def test_monitor_counts_each_message_once_regardless_of_arrival_order(
    spark, any_scale, tmp_path, warehouse
):
    feed = random_feed(seed=8, length=400)
    input_dir = tmp_path / "inbox"
    shuffled = Random(8).sample(feed, len(feed))
    for batch in (shuffled[:150], shuffled[100:], shuffled[:20]):
        write_file(input_dir, CHANGE_FEED.schema, batch)
        start_monitor(stream_feed(spark, str(input_dir)), warehouse).awaitTermination()

    commit_times = dict(changes(make_feed_df(spark, feed), ["commit_time"]).collect())
    hourly_messages = defaultdict(list)
    for message in set(feed):
        if message.topic.startswith(TOPIC_PREFIX):
            hour = message.ingest_ts.replace(minute=0, second=0, microsecond=0)
            hourly_messages[message.topic.removeprefix(TOPIC_PREFIX), hour].append(
                message
            )

    def compute_metrics(messages):
        outcomes = Counter(decode(message)[0] for message in messages)
        valid_messages = [
            message for message in messages if message.seq in commit_times
        ]
        lags_ms = [
            (message.ingest_ts - commit_times[message.seq]) // timedelta(milliseconds=1)
            for message in valid_messages
        ]
        delete_count = sum(decode(message)[1].op == "d" for message in valid_messages)
        rejected_count = (
            outcomes["bad_json"] + outcomes["missing_field"] + outcomes["bad_value"]
        )
        return (
            len(messages),
            outcomes["change"],
            delete_count,
            outcomes["tombstone"],
            rejected_count,
            max(lags_ms, default=None),
        )

    assert_same_rows(
        warehouse.latest().table(FEED_HEALTH),
        ((*key, *compute_metrics(group)) for key, group in hourly_messages.items()),
    )
    assert list(warehouse.versions()) == [1, 2]


def test_monitor_rejects_loaded_warehouse(spark, warehouse):
    with pytest.raises(ValueError, match="folder of its own"):
        record_health(make_feed_df(spark, []), warehouse.latest().advanced(last_seq=1))


def test_broker_sequencing_preserves_partition_order_and_sorts_parents_first(
    spark, any_scale
):
    feed = FeedBuilder()
    feed.line(1)
    feed.order(1)
    feed.customer(1)
    feed.order(1, status="COMPLETED")
    feed.product(1)
    seconds = [5, 5, 5, 2, 9]
    records_df = frame(spark, RECORD_SCHEMA, feed_to_records(feed, seconds))
    expected = [
        (101 + position, *feed[index][1:4], START + timedelta(seconds=seconds[index]))
        for position, index in enumerate([2, 1, 3, 0, 4])
    ]
    assert_same_rows(
        broker.records_to_feed(records_df, after_seq=100).select(CHANGE_FEED.columns),
        expected,
    )


def test_broker_ingest_resumes_from_offsets_stored_in_warehouse(
    spark, tmp_path, warehouse
):
    feed = FeedBuilder()
    input_dir = tmp_path / "inbox"
    feed.line(1)
    feed.customer(1)
    feed.order(1)
    feed.order(1, status="COMPLETED")
    feed.product(1)
    records = feed_to_records(feed, seconds=range(5))
    for batch in (records[:4], records[:3] + records[4:]):
        write_file(input_dir, RECORD_SCHEMA, batch)
        start_broker_ingest(
            stream_records(spark, str(input_dir)), warehouse
        ).awaitTermination()
    state = warehouse.latest()
    assert_same_rows(
        state.table(FACT_ORDER_ITEMS).select("order_item_id", "status_sk"), [(1, 4)]
    )
    assert (
        state.progress.last_seq,
        state.progress.broker_positions[f"{TOPIC_PREFIX}orders/0"]["offset"],
    ) == (5, 1)
    assert load_records(frame(spark, RECORD_SCHEMA, records), state) == state


def test_kafka_options_subscribe_to_entity_topics_from_earliest_offsets():
    # The broker address is a placeholder.
    options = broker.kafka_options("broker.invalid:9092")
    assert [
        topic.removeprefix(TOPIC_PREFIX) for topic in options["subscribe"].split(",")
    ] == [
        "customers",
        "products",
        "orders",
        "order_items",
    ]
    assert options["startingOffsets"] == "earliest"
    with pytest.raises(ValueError, match="different times"):
        broker.kafka_options(
            "broker.invalid:9092", overrides={"maxOffsetsPerTrigger": "500"}
        )


def test_converts_kafka_rows_to_broker_records(spark):
    records_df = broker.from_kafka(
        frame(spark, KAFKA_SCHEMA, [(b"k", None, "t", 2, 7, START.replace(tzinfo=UTC))])
    )
    assert records_df.dtypes == frame(spark, RECORD_SCHEMA, []).dtypes
    assert_same_rows(records_df, [(7, "t", 2, "k", None, START)])


@pytest.mark.parametrize(("step_messages", "commits"), [(None, 1), (100, 3)])
def test_interleaved_files_match_single_batch_result_at_any_batch_size(
    spark, tmp_path, warehouse, step_messages, commits
):
    feed = random_feed(seed=12)[:280]
    for file_index in reversed(range(4)):
        write_file(tmp_path / "inbox", CHANGE_FEED.schema, feed[file_index::4])
    start_ingest(
        stream_feed(spark, str(tmp_path / "inbox")),
        warehouse,
        step_messages=step_messages,
    ).awaitTermination()
    assert len(warehouse.versions()) == commits
    ReferenceModel(feed).assert_matches(warehouse.latest())


def test_batched_load_of_skewed_broker_backlog_matches_single_batch_after_crash(
    spark, tmp_path, warehouse
):
    records_df = frame(spark, RECORD_SCHEMA, random_records(seed=13, length=200))
    single_batch_state = load_records(
        records_df, Warehouse(spark, str(tmp_path / "uncut")).latest()
    )
    with pytest.raises(RuntimeError, match="power cut"):
        load_records(
            records_df,
            CrashingWarehouse(warehouse, after_commit=True).latest(),
            step_messages=70,
        )
    multi_batch_state = load_records(records_df, warehouse.latest(), step_messages=120)
    assert (
        multi_batch_state.version >= 3
        and multi_batch_state.progress == single_batch_state.progress
    )
    for table in WAREHOUSE_TABLES:
        assert_same_rows(
            multi_batch_state.table(table),
            collect_rows(single_batch_state.table(table)),
        )


def test_stream_reprocesses_files_after_rebuild(spark, tmp_path, warehouse):
    feed = FeedBuilder()
    input_dir = tmp_path / "inbox"
    for customer_id in range(1, 5):
        feed.customer(customer_id)

    def ingest_messages(messages) -> None:
        write_file(input_dir, CHANGE_FEED.schema, messages)
        start_ingest(
            stream_feed(spark, str(input_dir)), warehouse, [CUSTOMERS]
        ).awaitTermination()

    ingest_messages(feed[:3])
    backfill(make_feed_df(spark, feed[:1]), warehouse, [CUSTOMERS])
    ingest_messages(feed[3:])
    assert_same_rows(
        warehouse.latest().table(DIM_CUSTOMER).select("customer_id"),
        [(1,), (2,), (3,), (4,)],
    )


def test_partially_listed_delivery_is_fully_read_once_success_marker_exists(
    spark, tmp_path, warehouse
):
    feed = FeedBuilder()
    delivery_dir = tmp_path / "in box" / "first"
    feed.customer(1)
    feed.customer(2)

    def run_ingest() -> None:
        stream_df = stream_feed(spark, str(delivery_dir.parent))
        deliveries = MarkedDeliveries(patience_seconds=0)
        start_ingest(
            stream_df, warehouse, [CUSTOMERS], deliveries=deliveries
        ).awaitTermination()

    write_file(delivery_dir, CHANGE_FEED.schema, feed[1:])
    with pytest.raises(StreamingQueryException, match="still has no _SUCCESS"):
        run_ingest()
    write_file(delivery_dir, CHANGE_FEED.schema, feed[:1])
    (delivery_dir / "_SUCCESS").touch()
    run_ingest()
    assert len(warehouse.versions()) == 1
    ReferenceModel(feed).assert_matches(warehouse.latest())


def test_backfilled_warehouse_requires_cutover_before_broker_ingest(spark, warehouse):
    feed = FeedBuilder()
    for name in ("first", "archived", "new", "new but stamped early"):
        feed.customer(1, customer_name=name)
    records_df = frame(
        spark, RECORD_SCHEMA, feed_to_records(feed, seconds=[0, 60, 61, 5])
    )
    backfilled = backfill(make_feed_df(spark, feed[:2]), warehouse, [CUSTOMERS])
    with pytest.raises(ValueError, match="no starting offsets"):
        load_records(records_df, backfilled, [CUSTOMERS])

    cut_over_to_broker(records_df, backfilled)
    loaded = load_records(records_df, warehouse.latest(), [CUSTOMERS])
    assert_same_rows(
        loaded.table(DIM_CUSTOMER).select("customer_sk", "customer_name"),
        [(10, "first"), (20, "archived"), (21, "new"), (22, "new but stamped early")],
    )
    assert (
        load_records(records_df, cut_over_to_broker(records_df, loaded), [CUSTOMERS])
        == loaded
    )
    with pytest.raises(ValueError, match="follows the broker"):
        load(make_feed_df(spark, feed), loaded, [CUSTOMERS])


def test_materialized_reports_support_all_filters_and_limits_without_scanning_facts(
    spark, warehouse
):
    state = load_in_batches(
        make_feed_df(spark, random_feed(14, 500)),
        warehouse.latest(),
        3,
        reports=[*REPORTS.values()],
    )
    for report in REPORTS.values():
        for limit, status in enumerate(STATUS_FILTERS, 1):
            materialized_df = run_materialized_report(state, report, status, limit)
            assert collect_rows(materialized_df) == collect_rows(
                report.run(state, status, limit)
            )
            assert all("/kept_" in path for path in materialized_df.inputFiles())


def test_single_message_rewrites_only_one_materialized_report_file(spark, warehouse):
    feed = FeedBuilder()
    for key in range(1_500):
        feed.customer(key)
        feed.order(key, customer_id=key)
    feed.customer(700, customer_name="renamed")
    with settings(
        spark,
        {
            SINGLE_FILE_BYTES_CONF: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        before = load(
            make_feed_df(spark, feed[:-1]),
            warehouse.latest(),
            [CUSTOMERS, ORDERS],
            [*REPORTS.values()],
        )
    after = load(make_feed_df(spark, feed[-1:]), before, [CUSTOMERS, ORDERS])
    old_files, new_files = (
        {name for name in chain(*state.files.values()) if "kept_" in name}
        for state in (before, after)
    )
    assert len(before.files["kept_customers"]) == 8
    assert [name.split("/")[0] for name in old_files ^ new_files] == [
        "kept_customers"
    ] * 2
    assert read_materialized_aggregates(TOP_CUSTOMERS, after).count() == 1_499


def test_reports_with_same_aggregation_share_one_fact_scan(
    spark, warehouse, monkeypatch
):
    feed = FeedBuilder()
    entities = [CUSTOMERS, ORDERS]
    reports = [ORDERS_BY_DATE_STATUS, TOP_DELIVERY_DATES]
    feed.customer(1)
    feed.order(1)
    feed.order(2)
    first_state = load(
        make_feed_df(spark, feed[:2]), warehouse.latest(), entities, reports
    )
    scanned_tables = []
    original_rows_beyond = Snapshot.rows_beyond

    def spy_rows_beyond(state, other, table):
        scanned_tables.append(table.name)
        return original_rows_beyond(state, other, table)

    monkeypatch.setattr(Snapshot, "rows_beyond", spy_rows_beyond)
    second_state = load(make_feed_df(spark, feed[2:]), first_state, entities)
    assert scanned_tables == ["fact_orders", "fact_orders"]
    assert collect_rows(
        run_materialized_report(second_state, ORDERS_BY_DATE_STATUS)
    ) == [("2025-03-18", "PENDING", 2)]
    assert collect_rows(run_materialized_report(second_state, TOP_DELIVERY_DATES)) == [
        ("2025-03-18", 2)
    ]


def test_sequenced_records_are_not_restaged(spark, at_scale, warehouse, monkeypatch):
    feed = FeedBuilder()
    written_column_sets = []
    original_parquet = DataFrameWriter.parquet
    feed.customer(1)
    feed.customer(2)

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        written_column_sets.append(set(spark.read.parquet(path).columns))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    loaded = load_records(
        frame(spark, RECORD_SCHEMA, feed_to_records(feed, [1, 2])),
        warehouse.latest(),
        [CUSTOMERS],
    )
    assert (
        sum({"msg_offset", "msg_value"} <= columns for columns in written_column_sets)
        == 2
    )
    assert_same_rows(
        loaded.table(DIM_CUSTOMER).select("customer_id", "opened_seq"), [(1, 1), (2, 2)]
    )
