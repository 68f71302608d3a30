"""Incrementally update a warehouse and its reports from the streaming feed.

Each micro-batch runs as a regular load. The feed position is committed with the data, so replaying a batch
after a crash is idempotent, and after every batch the tables match a backfill up to that point. A large
backlog is committed in batches of about `step_messages`, split by seq so that the result is unaffected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwake.plans.load import load, load_in_batches
from starwake.plans.recovery import recover, require_no_late_messages
from starwake.plans.reports import Report
from starwake.runtime.scratch import scratch_scope, stage
from starwake.schemas import CHANGE_FEED, DIM_DATE, ENTITIES, LOADED_TABLES, Table
from starwake.sources import broker
from starwake.sources.feed import filter_by_topics
from starwake.sources.warehouse import Snapshot, Warehouse
from starwake.streaming.runner import MarkedDeliveries, start


def start_ingest(
    feed: DataFrame,
    warehouse: Warehouse,
    entities: Sequence[Table] = ENTITIES,
    reports: Sequence[Report] = (),
    interval_seconds: float | None = None,
    step_messages: int | None = None,
    deliveries: MarkedDeliveries | None = None,
    read_archive: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Load a stream of feed rows. Deliveries should arrive in seq order, but duplicates may arrive at any time.

    If a message arrives after higher seqs were loaded, its batch is committed without applying it. If
    `read_archive` is provided, the stream recovers the message and continues. Otherwise it fails with
    `LateMessages` and can be restarted after running `recover`.
    """
    _check_batch_size(step_messages)

    def process_batch(batch_df: DataFrame, stored: Snapshot) -> Snapshot:
        messages = deliveries.whole(batch_df) if deliveries else batch_df
        num_batches = (
            max(1, -(-messages.count() // step_messages)) if step_messages else 1
        )
        loaded = load_in_batches(messages, stored, num_batches, entities, reports)
        if read_archive and loaded.progress.earliest_late is not None:
            return recover(read_archive(), loaded)
        return require_no_late_messages(loaded)

    return start(
        deliveries.folders(feed) if deliveries else feed,
        "feed",
        warehouse,
        process_batch,
        interval_seconds,
    )


def start_broker_ingest(
    records: DataFrame,
    warehouse: Warehouse,
    entities: Sequence[Table] = ENTITIES,
    reports: Sequence[Report] = (),
    interval_seconds: float | None = None,
    step_messages: int | None = None,
    source_name: str = "broker",
) -> StreamingQuery:
    """Load a stream of broker records. Each source feeding a warehouse needs a unique `source_name`."""
    _check_batch_size(step_messages)
    _get_saved_positions(warehouse.latest())
    process_batch = partial(
        load_records, entities=entities, reports=reports, step_messages=step_messages
    )
    return start(records, source_name, warehouse, process_batch, interval_seconds)


def cut_over_to_broker(
    records: DataFrame, stored: Snapshot, after_ms: int | None = None
) -> Snapshot:
    """Commit the starting offsets for switching a warehouse from file ingestion to the broker's `records`.

    Each partition starts at its first record with a timestamp after `after_ms`, which defaults to the arrival time
    of the last loaded message. Existing offsets are left unchanged.
    """
    if stored.progress.broker_positions is not None:
        return stored
    after_ms = stored.progress.last_arrival_ms if after_ms is None else after_ms
    if after_ms is None and any(map(stored.may_have_rows, LOADED_TABLES)):
        raise ValueError(
            "this warehouse was not loaded from the feed; say up to which time it is complete"
        )
    positions = broker.get_positions_at(filter_by_topics(records), after_ms)
    return stored.warehouse.commit(
        require_no_late_messages(stored).advanced(broker_positions=positions)
    )


def load_records(
    records: DataFrame,
    stored: Snapshot,
    entities: Sequence[Table] = ENTITIES,
    reports: Sequence[Report] = (),
    step_messages: int | None = None,
) -> Snapshot:
    """Load the broker records after the warehouse's saved offsets. Each commit includes its end offsets."""
    positions = _get_saved_positions(stored)
    last_seq = stored.progress.last_seq or 0
    with scratch_scope(stored.spark):
        new_records = stage(
            broker.filter_new_records(filter_by_topics(records, entities), positions),
            spark=stored.spark,
        )
        count = new_records.count()
        if not count:
            return stored
        feed = broker.records_to_feed(new_records, last_seq, positions)
        batch_size = step_messages or count
        for prev_seq in range(last_seq, last_seq + count, batch_size):
            batch_df = feed.where(
                F.col("seq").between(prev_seq + 1, prev_seq + batch_size)
            )
            positions = {**positions, **broker.get_end_positions(batch_df)}
            stored = load(
                batch_df.select(CHANGE_FEED.columns),
                stored,
                entities,
                reports,
                positions,
            )
    return stored


def _get_saved_positions(stored: Snapshot) -> broker.Positions:
    if stored.progress.broker_positions is None and stored.has(DIM_DATE):
        raise ValueError(
            "this warehouse was loaded from files and has no starting offsets; hand it over first"
        )
    return stored.progress.broker_positions or {}


def _check_batch_size(step_messages: int | None) -> None:
    if step_messages is not None and step_messages < 1:
        raise ValueError(f"a step must have at least one message, not {step_messages}")
