"""List warehouse rows independently of their surrogate keys so that two warehouses can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.operators.joins import union_by_name
from starwake.schemas import (
    CUSTOMER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    PRODUCT,
    Dimension,
    Table,
)
from starwake.sources.tables import Star

_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_valid_from",
    "order_date_sk",
    "delivery_date_sk",
    "status_sk",
    "updated_at",
)
_LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "product_valid_from",
    "customer_id",
    "customer_valid_from",
    "delivery_date_sk",
    "status_sk",
    "quantity",
    "unity_price",
    "line_value",
    "updated_at",
)


def warehouse_listing(star: Star) -> DataFrame:
    """Return one row per dimension version, order and order line.

    `ref_id` and `ref_valid_from` identify the dimension version that a fact references.
    """

    def to_listing(
        table: Table, df: DataFrame, id_column: str, time_column: str, *extra_exprs: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table.name}' as table_name",
            f"{id_column} as entity_id",
            f"{time_column} as row_time",
            *extra_exprs,
        )

    def list_facts(table: Table, dimension: Dimension, *extra_exprs: str) -> DataFrame:
        facts = _with_version_names(star.table(table), star, dimension)
        ref_exprs = (
            f"{dimension.natural_key} as ref_id",
            f"{dimension.name}_valid_from as ref_valid_from",
        )
        return to_listing(
            table, facts, table.key, "updated_at", *ref_exprs, "status_sk", *extra_exprs
        )

    return union_by_name(
        [
            to_listing(
                DIM_CUSTOMER,
                star.table(DIM_CUSTOMER),
                "customer_id",
                "valid_from",
                "valid_to",
            ),
            list_facts(FACT_ORDERS, CUSTOMER),
            list_facts(FACT_ORDER_ITEMS, PRODUCT, "line_value as amount"),
            to_listing(
                DIM_PRODUCT,
                star.table(DIM_PRODUCT),
                "product_id",
                "valid_from",
                "valid_to",
                "unity_price as amount",
            ),
        ]
    )


def diff_listings(before: Star, after: Star) -> DataFrame:
    """Compare two warehouse listings. A row's `effect` is kept if it is in both, otherwise added or removed."""
    old_listing = warehouse_listing(before)
    new_listing = warehouse_listing(after)
    row_counts = (
        union_by_name(
            [
                old_listing.withColumn("is_new", F.lit(False)),
                new_listing.withColumn("is_new", F.lit(True)),
            ]
        )
        .groupBy(*old_listing.columns)
        .agg(F.expr("count_if(not is_new) as had"), F.expr("count_if(is_new) as has"))
    )
    effect_expr = "case when occurrence > had then 'added' when occurrence > has then 'removed' else 'kept' end as effect"
    return row_counts.selectExpr(
        "*", "explode(sequence(1L, greatest(had, has))) as occurrence"
    ).selectExpr(*old_listing.columns, effect_expr)


def list_versions(star: Star, dimension: Dimension) -> DataFrame:
    """List each dimension version with the seq of the change that opened it."""
    return star.table(dimension.table).select(
        dimension.surrogate_key,
        dimension.natural_key,
        "opened_seq",
        *_version_columns(dimension),
    )


def list_merged_versions(star: Star, dimension: Dimension) -> DataFrame:
    """List dimension versions, identified by `stored_sk` if migrated or by `opened_seq` if opened by the feed."""
    stored_sk_expr = (
        f"if(opened_seq is null, {dimension.surrogate_key}, null) as stored_sk"
    )
    return star.table(dimension.table).selectExpr(
        stored_sk_expr,
        "opened_seq",
        dimension.natural_key,
        *_version_columns(dimension),
    )


def list_orders(star: Star, baseline: Star | None = None) -> DataFrame:
    """List all orders. Given a pre-migration `baseline`, add an `action` column: inserted, updated or kept."""
    orders, extra_columns = _with_action(star, baseline, FACT_ORDERS)
    return _with_version_names(orders, star, CUSTOMER).select(
        *_ORDER_COLUMNS, *extra_columns
    )


def list_order_lines(star: Star, baseline: Star | None = None) -> DataFrame:
    """List all order lines. Given a pre-migration `baseline`, add an `action` column: inserted, updated or kept."""
    lines, extra_columns = _with_action(star, baseline, FACT_ORDER_ITEMS)
    return _with_version_names(lines, star, PRODUCT, CUSTOMER).select(
        *_LINE_COLUMNS, *extra_columns
    )


def _version_columns(dimension: Dimension) -> list[str]:
    return [*dimension.tracked, "valid_from", "valid_to", "is_current"]


def _with_version_names(
    facts: DataFrame, star: Star, *dimensions: Dimension
) -> DataFrame:
    for dimension in dimensions:
        version_lookup = star.table(dimension.table).selectExpr(
            dimension.surrogate_key,
            dimension.natural_key,
            f"valid_from as {dimension.name}_valid_from",
        )
        facts = facts.join(version_lookup, dimension.surrogate_key, "left")
    return facts


def _with_action(
    star: Star, baseline: Star | None, fact: Table
) -> tuple[DataFrame, list[str]]:
    if baseline is None:
        return star.table(fact), []
    existing_keys = baseline.table(fact).selectExpr(fact.key, "true as was_stored")
    action_expr = """case when was_stored is null then 'inserted'
        when source_seq is not null then 'updated' else 'kept' end as action"""
    return star.table(fact).join(existing_keys, fact.key, "left").selectExpr(
        "*", action_expr
    ), ["action"]
