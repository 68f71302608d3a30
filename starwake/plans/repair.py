"""Repair warehouse drift caused by lost messages, using a full snapshot of the source tables.

Each discrepancy is converted to a synthetic change event and applied through the regular merge. This preserves
history, and rows that match the source keep their versions, prices and timestamps.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.times import time_literal
from starwake.operators.joins import union_by_name
from starwake.operators.numbering import add_row_numbers
from starwake.plans.feed_upkeep import PARENT_RANK
from starwake.plans.load import (
    commit_rebuilt,
    clone_star,
    seed_static_dimensions,
    get_key_offset,
)
from starwake.plans.merge import Merge
from starwake.plans.reconcile import (
    dimension_differences,
    line_differences,
    order_differences,
)
from starwake.runtime.scratch import stage_if_expensive, scratch_scope
from starwake.schemas import (
    DIMENSIONS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    REJECTED_MESSAGES,
    SKIPPED_ORDERS,
    PROCESSED_MESSAGES,
    Table,
)
from starwake.sources.feed import value_columns
from starwake.sources.tables import Star
from starwake.sources.warehouse import Upsert, Snapshot, Warehouse

# Seq range reserved for repairs, so that they sort before any message loaded afterwards.
_FIRST_SEQ, _LAST_SEQ = -(2**62), -(2**61)


def repair(
    sources: Mapping[Table, DataFrame],
    star: Star,
    warehouse: Warehouse,
    load_time: datetime,
) -> Snapshot:
    """Write the corrected tables of `star` to `warehouse`. Loading can then resume from after the source snapshot.

    Customers and products missing from the source are expired at `load_time`, which is also the fallback for a
    null updated_at. Facts missing from the source are retained, as they are after a delete.

    If `star` is a warehouse `Snapshot`, the source snapshot must not predate its last message. The result then
    keeps its feed position and quarantine, so no message is reapplied on top of the repair. The source snapshot
    supersedes pending order line changes and late messages, including those that have yet to arrive.
    """
    with scratch_scope(warehouse.spark):
        snapshot = clone_star(star, warehouse)
        snapshot = snapshot.advanced(key_offset=get_key_offset(snapshot, _FIRST_SEQ))
        changes = stage_if_expensive(
            union_by_name(
                _build_corrections(entity, sources, star, load_time)
                for entity in ENTITIES
            )
        )
        numbered_changes = add_row_numbers(changes, [F.expr(PARENT_RANK), "entity_id"])
        merge = Merge(
            numbered_changes.withColumn("seq", F.col("position") + (_FIRST_SEQ - 1)),
            ENTITIES,
            snapshot,
        )
        repaired = snapshot.edited(
            chain(seed_static_dimensions(snapshot), merge.edits())
        ).advanced(key_offset=None)
        return commit_rebuilt(
            _carry_over_feed_state(star, repaired)
            if isinstance(star, Snapshot)
            else repaired
        )


def _carry_over_feed_state(previous: Snapshot, repaired: Snapshot) -> Snapshot:
    """Return `repaired` with the feed position and the processed, rejected and skipped records of `previous`."""
    tables = filter(
        previous.has, (PROCESSED_MESSAGES, REJECTED_MESSAGES, SKIPPED_ORDERS)
    )
    updated = repaired.edited(
        Upsert(table, previous.table(table).where(F.col("seq") > _LAST_SEQ))
        for table in tables
    )
    progress = previous.progress
    return updated.advanced(
        entities=progress.entities,
        last_seq=progress.last_seq,
        repaired_seq=progress.last_seq,
        last_arrival_ms=progress.last_arrival_ms,
        broker_positions=progress.broker_positions,
        key_offset=(
            None
            if progress.last_seq is None
            else get_key_offset(repaired, progress.last_seq + 1)
        ),
    )


def _build_corrections(
    entity: Table, sources: Mapping[Table, DataFrame], star: Star, load_time: datetime
) -> DataFrame:
    """Convert each discrepancy to a decoded change: a snapshot read of the source row, or a delete if it is missing."""
    discrepancies = _find_discrepancies(entity, sources, star).select(
        entity.key, "finding"
    )
    return discrepancies.join(sources[entity], entity.key, "left").select(
        F.lit("change").alias("outcome"),
        F.lit(entity.name).alias("entity"),
        F.col(entity.key).alias("entity_id"),
        F.expr("if(finding = 'only_warehouse', 'd', 'r') as op"),
        F.expr("finding != 'only_warehouse' as from_after"),
        *value_columns([entity]),
        F.coalesce("updated_at", time_literal(load_time)).alias("change_time"),
        time_literal(load_time).alias("ingest_ts"),
    )


def _find_discrepancies(
    entity: Table, sources: Mapping[Table, DataFrame], star: Star
) -> DataFrame:
    for dimension in DIMENSIONS:
        if dimension.source == entity:
            discrepancies = dimension_differences(sources, star).where(
                F.col("dimension") == dimension.name
            )
            return discrepancies.withColumnRenamed("natural_id", entity.key)
    compare = {ORDERS: order_differences, ORDER_ITEMS: line_differences}[entity]
    return compare(sources[entity], star).where("finding != 'only_warehouse'")
