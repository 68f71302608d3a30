"""Audit a load's skipped orders, deferred order lines and new dimension versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.operators import versions
from starwake.operators.joins import lookup_join, union_by_name
from starwake.operators.numbering import add_row_numbers
from starwake.plans.merge import Merge
from starwake.runtime.scratch import stage_if_expensive
from starwake.schemas import DIMENSIONS, PRODUCT, SKIPPED_ORDERS, Dimension
from starwake.sources.feed import changes, value_columns
from starwake.sources.tables import Star


def audit_skipped_orders(merge: Merge) -> DataFrame:
    """Return the skipped order changes, flagged as `recovered` if a later change to the order was applied."""
    last_applied = merge.applied_orders.groupBy("order_id").agg(
        F.max("seq").alias("last_applied")
    )
    return lookup_join(
        merge.orders.where("reason is not null"), last_applied, "order_id"
    ).selectExpr(
        *SKIPPED_ORDERS.columns, "coalesce(last_applied > seq, false) as recovered"
    )


def audit_deferred_lines(merge: Merge) -> DataFrame:
    """Return the line changes deferred on arrival, with the parents they lacked and the seq that released them."""
    deferred = merge.lines.where("applied_seq is distinct from seq").drop(
        "product_sk", "unity_price"
    )
    return versions.with_version(deferred, merge.products, PRODUCT, "seq").selectExpr(
        "seq",
        "order_item_id",
        "order_id",
        "product_id",
        "case when order_seq <= seq then 'product' when version.since <= seq then 'order' else 'both' end as waits_for",
        "applied_seq as released_seq",
    )


def awaited_parents(deferred_lines: DataFrame) -> DataFrame:
    """Return the deferred change and line counts, and the earliest change, for each missing order or product."""
    return deferred_lines.groupBy("missing_parent", "missing_id").agg(
        F.count("*").alias("change_count"),
        F.count_distinct("order_item_id").alias("line_count"),
        F.min("seq").alias("first_seq"),
        F.min("change_time").alias("oldest_change_time"),
    )


def assign_sequential_keys(feed: DataFrame, star: Star) -> DataFrame:
    """Assign gapless surrogate keys, in arrival order, to the dimension versions that `feed` adds to `star`.

    The keys generated by a load have gaps. These match what a database sequence would have assigned.
    """

    def get_new_versions(dimension: Dimension) -> DataFrame:
        entities = [dimension.source]
        decoded = stage_if_expensive(
            changes(feed, ["op", "change_time", *value_columns(entities)], entities)
        )
        current_versions = stage_if_expensive(
            versions.get_current_versions(star.table(dimension.table), dimension)
        )
        return versions.filter_new_versions(
            versions.build_versions(decoded, current_versions, dimension)
        ).selectExpr(
            f"'{dimension.name}' as dimension",
            "opened_seq",
            f"{dimension.natural_key} as natural_id",
        )

    max_keys = union_by_name(
        star.table(dimension.table).selectExpr(
            f"'{dimension.name}' as dimension",
            f"coalesce(max({dimension.surrogate_key}), 0) as highest",
        )
        for dimension in DIMENSIONS
    )
    return (
        add_row_numbers(
            union_by_name(map(get_new_versions, DIMENSIONS)),
            ["opened_seq"],
            groups=["dimension"],
        )
        .join(max_keys, "dimension")
        .selectExpr(
            "dimension",
            "opened_seq",
            "natural_id",
            "highest + position as surrogate_key",
        )
    )
