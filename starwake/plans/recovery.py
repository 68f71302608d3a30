"""Recover late-arriving messages by replaying them into the warehouse in sequence order.

The warehouse is rolled back to the latest snapshot before the earliest late message, and all messages received
since are replayed in seq order in a single commit. The cost therefore scales with how late the message was, not
with table size. Surrogate keys are derived from seq, so surviving versions keep their keys.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.plans.live_reports import get_materialized_reports
from starwake.plans.load import ARRIVED_LATE, get_key_offset, load
from starwake.schemas import (
    BEFORE_FEED,
    CHANGE_FEED,
    ENTITIES,
    REJECTED_MESSAGES,
    PROCESSED_MESSAGES,
)
from starwake.sources.feed import filter_by_topics
from starwake.sources.warehouse import Snapshot


class LateMessages(Exception):
    """Raised when the warehouse has unapplied late messages and is incomplete until they are recovered."""


def require_no_late_messages(snapshot: Snapshot) -> Snapshot:
    if snapshot.progress.earliest_late is not None:
        raise LateMessages(
            f"messages from seq {snapshot.progress.earliest_late} on arrived late; recover them"
        )
    return snapshot


def recover(archive: DataFrame, snapshot: Snapshot) -> Snapshot:
    """Apply quarantined late messages as if they had arrived in order. This is a no-op if there are none.

    `archive` must contain the feed from the rollback snapshot onward, but may omit the late messages
    themselves. The rollback snapshot's files must still exist.
    """
    progress = snapshot.progress
    if progress.earliest_late is None:
        return snapshot
    entities = [entity for entity in ENTITIES if entity.name in progress.entities]
    base = _rewind_snapshot(snapshot)
    watermark = base.progress.last_seq
    in_replay_range = F.col("seq").between(
        BEFORE_FEED if watermark is None else watermark + 1, progress.last_seq
    )

    late_df = (
        snapshot.table(REJECTED_MESSAGES)
        .where(F.col("reason") == ARRIVED_LATE)
        .select(CHANGE_FEED.columns)
    )
    messages = (
        filter_by_topics(archive, entities)
        .where(in_replay_range)
        .select(CHANGE_FEED.columns)
        .union(late_df)
    )
    expected_df = snapshot.table(PROCESSED_MESSAGES).where(in_replay_range)
    if missing_row := expected_df.join(
        messages.select("seq").distinct(), "seq", "left_anti"
    ).first():
        raise ValueError(
            f"the feed lacks messages that have to be applied again, such as seq {missing_row.seq}"
        )
    return load(messages, base, entities, get_materialized_reports(snapshot))


def _rewind_snapshot(snapshot: Snapshot) -> Snapshot:
    """Return the latest ancestor that precedes all late messages, prepared to be committed after `snapshot`."""
    progress = snapshot.progress
    late_seq = snapshot.progress.earliest_late
    ancestors = snapshot.warehouse.ancestors(snapshot.version)
    base = next(
        (
            old
            for old in ancestors
            if old.progress.last_seq is None or old.progress.last_seq < late_seq
        ),
        None,
    )
    if base is None and not progress.is_taken_over:
        base = snapshot.blank(snapshot.calendar).advanced(
            generation=progress.generation
        )
    if base is None or get_key_offset(base, late_seq) > progress.key_offset:
        raise ValueError(
            f"seq {late_seq} belongs to the load that filled this warehouse; repeat that load instead"
        )
    return replace(base, version=snapshot.version).advanced(
        key_offset=progress.key_offset, last_arrival_ms=progress.last_arrival_ms
    )
