"""Load operations that move a warehouse from one committed snapshot to the next."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.calendar import DEFAULT_CALENDAR, Calendar
from starwake.functions.status import build_status_dimension
from starwake.functions.times import epoch_millis
from starwake.operators.joins import semi_join, union_by_name
from starwake.operators.versions import with_open_version_flag
from starwake.plans.live_reports import get_materialized_reports, refresh_reports
from starwake.plans.merge import Merge
from starwake.plans.reports import Report
from starwake.runtime.scratch import stage_if_expensive, scratch_scope, stage
from starwake.schemas import (
    DIM_DATE,
    DIM_ORDER_STATUS,
    DIMENSIONS,
    ENTITIES,
    LOADED_TABLES,
    REJECTED_MESSAGES,
    PROCESSED_MESSAGES,
    WAREHOUSE_TABLES,
    Table,
)
from starwake.sources.broker import Positions
from starwake.sources.feed import topic_filter_expr, filter_by_topics
from starwake.sources.tables import Star
from starwake.sources.warehouse import Upsert, Snapshot, Warehouse

log = logging.getLogger(__name__)

ARRIVED_LATE = "arrived_late"

_TARGET_TABLE_BY_ENTITY: Mapping[Table, Table] = dict(zip(ENTITIES, LOADED_TABLES))
# Reserve surrogate keys for up to this many seqs before the first loaded seq, since they may still arrive late.
_SURROGATE_KEY_HEADROOM = 2**40


def backfill(
    feed: DataFrame,
    warehouse: Warehouse,
    entities: Sequence[Table] = ENTITIES,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> Snapshot:
    """Rebuild the warehouse from the full feed. Readers see the old snapshot until the new one is committed."""
    latest = warehouse.latest()
    return load(
        feed, latest.blank(calendar), entities, get_materialized_reports(latest)
    )


def migrate_warehouse(
    feed: DataFrame,
    star: Star,
    warehouse: Warehouse,
    entities: Sequence[Table] = ENTITIES,
) -> Snapshot:
    """Copy the tables of `star` into `warehouse`, preserving their keys, and merge in the feed."""
    with scratch_scope(warehouse.spark):
        return load(
            feed,
            clone_star(star, warehouse, entities),
            entities,
            get_materialized_reports(warehouse.latest()),
        )


def clone_star(
    star: Star, warehouse: Warehouse, entities: Sequence[Table] = ENTITIES
) -> Snapshot:
    """Start a new generation of `warehouse` from the tables of `star`. The first upserts copy the data in."""
    inherited = {
        _TARGET_TABLE_BY_ENTITY[entity].name: _read_migrated_rows(
            star, _TARGET_TABLE_BY_ENTITY[entity]
        )
        for entity in entities
    }
    return replace(
        warehouse.latest().blank(star.calendar), inherited=inherited
    ).advanced(is_taken_over=True)


def commit_rebuilt(rebuilt: Snapshot) -> Snapshot:
    """Commit a new generation together with the reports that the warehouse already materializes."""
    warehouse = rebuilt.warehouse
    return warehouse.commit(
        refresh_reports(rebuilt, rebuilt, get_materialized_reports(warehouse.latest()))
    )


def load(
    feed: DataFrame,
    stored: Snapshot,
    entities: Sequence[Table] = ENTITIES,
    reports: Sequence[Report] = (),
    broker_positions: Positions | None = None,
) -> Snapshot:
    """Merge unprocessed messages into `stored` and commit all tables atomically.

    Loads should receive the feed in seq order but may overlap, since processed seqs are ignored. An unprocessed
    message below the high-water mark is quarantined as `arrived_late` and recorded in the load progress until
    `recover` applies it. The given `reports` are materialized from this load onward.
    """
    if broker_positions is None and stored.progress.broker_positions is not None:
        raise ValueError(
            "this warehouse follows the broker, whose records have other seqs than feed files"
        )
    stored, high_water_mark = (
        _bind_entities(stored, entities).advanced(broker_positions=broker_positions),
        stored.progress.last_seq,
    )
    with scratch_scope(stored.spark, compact=True):
        entity_seq = F.when(F.expr(topic_filter_expr(entities)), F.col("seq"))
        first_seq, last_seq, last_arrival_ms = feed.agg(
            F.min(entity_seq), F.max(entity_seq), epoch_millis(F.max("ingest_ts"))
        ).first()
        feed = filter_by_topics(feed, entities)
        late_messages = _find_late_messages(feed, stored, first_seq)
        has_new_messages = last_seq is not None and (
            high_water_mark is None or last_seq > high_water_mark
        )
        is_initialized = stored.has(PROCESSED_MESSAGES) and all(
            report in get_materialized_reports(stored) for report in reports
        )
        if is_initialized and not has_new_messages and late_messages is None:
            log.info("nothing new after seq %s", high_water_mark)
            return stored
        stored = stored.advanced(
            last_arrival_ms=_reduce_non_null(
                max, last_arrival_ms, stored.progress.last_arrival_ms
            )
        )
        if has_new_messages:
            key_headroom = min(max(first_seq, 0), _SURROGATE_KEY_HEADROOM)
            stored = stored.advanced(
                last_seq=last_seq,
                key_offset=get_key_offset(stored, first_seq - key_headroom),
            )
        if late_messages is not None:
            stored = _record_earliest_late(late_messages, stored)

        merge = Merge.for_load(
            (
                feed
                if high_water_mark is None
                else feed.where(F.col("seq") > high_water_mark)
            ),
            entities,
            stored,
        )
        quarantined = [] if late_messages is None else [late_messages]
        audit_upserts = [
            Upsert(REJECTED_MESSAGES, union_by_name([merge.rejected, *quarantined])),
            Upsert(
                PROCESSED_MESSAGES,
                union_by_name(df.select("seq") for df in (merge.seqs, *quarantined)),
            ),
        ]
        uncommitted = stored.edited(
            chain(seed_static_dimensions(stored), audit_upserts, merge.edits())
        )
        committed = stored.warehouse.commit(
            refresh_reports(stored, uncommitted, reports)
        )
    log.info(
        "committed version %d, up to seq %s",
        committed.version,
        committed.progress.last_seq,
    )
    return committed


def load_in_batches(
    feed: DataFrame,
    stored: Snapshot,
    steps: int,
    entities: Sequence[Table] = ENTITIES,
    reports: Sequence[Report] = (),
) -> Snapshot:
    """Run `load` in roughly equal batches, committing each so that a failure loses only the current batch."""
    if steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")
    seq = F.col("seq")
    high_water_mark = stored.progress.last_seq
    backlog = feed if high_water_mark is None else feed.where(seq > high_water_mark)
    percentiles = [step / steps for step in range(1, steps)]
    boundaries = (
        percentiles and backlog.agg(F.percentile_approx(seq, percentiles)).first()[0]
    )
    remaining = feed
    for boundary in sorted(set(boundaries or ())):
        stored = load(remaining.where(seq <= boundary), stored, entities, reports)
        remaining = feed.where(seq > boundary)
    return load(remaining, stored, entities, reports)


def compact(stored: Snapshot) -> Snapshot:
    """Rewrite the tables in sort order to compact the small, overlapping files left by merges."""
    data_by_table = {
        table: stored.table(table) for table in WAREHOUSE_TABLES if stored.has(table)
    }
    return (
        stored.warehouse.commit(stored.overwritten(data_by_table))
        if data_by_table
        else stored
    )


def seed_static_dimensions(stored: Snapshot) -> list[Upsert]:
    """Return upserts for the date and order status dimensions if the warehouse does not have them yet."""
    if stored.has(DIM_DATE):
        return []
    return [
        Upsert(DIM_DATE, stored.calendar.dimension(stored.spark)),
        Upsert(DIM_ORDER_STATUS, build_status_dimension(stored.spark)),
    ]


def get_key_offset(stored: Snapshot, first_seq: int) -> int:
    """Return the offset that maps seqs above all existing or referenced surrogate keys. Fixed by the first load."""
    if stored.progress.key_offset is not None:
        return stored.progress.key_offset
    key_dfs = [
        stored.table(table).selectExpr(f"{dimension.surrogate_key} as key")
        for table in LOADED_TABLES
        for dimension in DIMENSIONS
        if stored.has(table) and dimension.surrogate_key in table.columns
    ]
    max_key = union_by_name(key_dfs).agg(F.max("key")).first()[0] if key_dfs else None
    return 0 if max_key is None else max(0, max_key + 1 - first_seq)


def _read_migrated_rows(star: Star, table: Table) -> DataFrame:
    """Read another warehouse's rows, clearing their seqs so they count as older than any message in this feed."""
    df = table.conform(star.table(table).drop("opened_seq", "source_seq"))
    dimension = next(
        (dimension for dimension in DIMENSIONS if dimension.table == table), None
    )
    return with_open_version_flag(df, dimension) if dimension else df


def _bind_entities(stored: Snapshot, entities: Sequence[Table]) -> Snapshot:
    """Validate and record the entities. A warehouse has one feed position, so every load must use the same set."""
    entity_names = sorted(entity.name for entity in entities)
    if stored.progress.entities not in (None, entity_names):
        raise ValueError(
            f"this warehouse is loaded with {', '.join(stored.progress.entities)}; backfill to change that"
        )
    return stored.advanced(entities=entity_names)


def _find_late_messages(
    feed: DataFrame, stored: Snapshot, first_seq: int | None
) -> DataFrame | None:
    """Return the unprocessed messages at or below the high-water mark, or None if there are none."""
    high_water_mark = stored.progress.last_seq
    if high_water_mark is None or first_seq is None or first_seq > high_water_mark:
        return None
    candidate_seqs = stage_if_expensive(
        feed.where(F.col("seq") <= high_water_mark).select("seq")
    )
    unprocessed_seqs = stage_if_expensive(
        stored.unknown(PROCESSED_MESSAGES, candidate_seqs)
    )
    if unprocessed_seqs.isEmpty():
        return None
    late_messages = (
        semi_join(feed, unprocessed_seqs)
        .distinct()
        .withColumn("reason", F.lit(ARRIVED_LATE))
    )
    return stage(late_messages, spark=stored.spark)


def _record_earliest_late(late_messages: DataFrame, stored: Snapshot) -> Snapshot:
    """Return `stored` with the earliest late seq that needs recovery recorded in its progress."""
    seq = F.col("seq")
    repaired_seq = stored.progress.repaired_seq
    late_count, earliest_seq = late_messages.agg(
        F.count("*"),
        F.min(seq if repaired_seq is None else F.when(seq > repaired_seq, seq)),
    ).first()
    log.warning("%d messages arrived behind later ones and are quarantined", late_count)
    return stored.advanced(
        earliest_late=_reduce_non_null(min, earliest_seq, stored.progress.earliest_late)
    )


def _reduce_non_null(reducer: Callable, *values: int | None) -> int | None:
    return reducer((value for value in values if value is not None), default=None)
