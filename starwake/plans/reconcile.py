"""Reconcile the source tables with the warehouse to find changes lost by the feed or skipped by the load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.money import normalize_for_comparison
from starwake.functions.status import is_open, status_code
from starwake.functions.times import date_key
from starwake.operators.joins import latest_by_key, union_by_name
from starwake.operators.versions import get_current_versions
from starwake.runtime.scratch import stage
from starwake.schemas import (
    CUSTOMER,
    DIMENSIONS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    ORDER_ITEMS,
    ORDERS,
    PARENTS,
    PRODUCT,
    Dimension,
    Table,
)
from starwake.sources.feed import changes_with_duplicates
from starwake.sources.tables import Star


def order_differences(orders: DataFrame, star: Star) -> DataFrame:
    """Return orders that exist on only one side, or whose customer, status or dates differ."""
    source_df = orders.select(
        "order_id",
        "customer_id",
        "status",
        date_key(F.col("order_date")).alias("order_date_sk"),
        date_key(F.col("delivery_date")).alias("delivery_date_sk"),
    )
    target_df = _with_natural_key(star, FACT_ORDERS, CUSTOMER).withColumn(
        "status", status_code(F.col("status_sk"))
    )
    flags = {
        "customer_differs": _differs_or_null("customer_id"),
        "status_differs": _differs_or_null("status"),
        "order_date_differs": _is_distinct("order_date_sk"),
        "delivery_date_differs": _is_distinct("delivery_date_sk"),
    }
    return _compare(source_df, target_df, flags).select("order_id", "finding", *flags)


def line_differences(lines: DataFrame, star: Star) -> DataFrame:
    """Return order lines that exist on only one side or differ, with the source minus warehouse quantity."""
    source_df = lines.selectExpr(
        "order_item_id", "order_id", "product_id", "quanity as quantity"
    )
    flags = {
        "order_differs": _differs_or_null("order_id"),
        "product_differs": _differs_or_null("product_id"),
        "quantity_differs": _is_distinct("quantity"),
    }
    quantity_gap = (
        "coalesce(source.quantity, 0L) - coalesce(stored.quantity, 0L) as quantity_gap"
    )
    diff_df = _compare(
        source_df, _with_natural_key(star, FACT_ORDER_ITEMS, PRODUCT), flags
    )
    return diff_df.selectExpr("order_item_id", "finding", *flags, quantity_gap)


def dimension_differences(sources: Mapping[Table, DataFrame], star: Star) -> DataFrame:
    """Return customers and products whose current version is missing, stale or has no source row."""

    def compare_dimension(dimension: Dimension) -> DataFrame:
        source_df = sources[dimension.source].select(
            dimension.natural_key, *dimension.tracked
        )
        target_df = get_current_versions(star.table(dimension.table), dimension)
        differing_columns = ", ".join(
            f"if({column}, '{column}', null)" for column in dimension.tracked
        )
        return _compare(
            source_df,
            target_df,
            {column: _is_distinct(column) for column in dimension.tracked},
        ).selectExpr(
            f"'{dimension.name}' as dimension",
            f"{dimension.natural_key} as natural_id",
            "finding",
            f"nullif(concat_ws(',', {differing_columns}), '') as differing_columns",
        )

    return union_by_name(map(compare_dimension, DIMENSIONS))


def find_source_orphans(sources: Mapping[Table, DataFrame]) -> DataFrame:
    """Find source orders and lines whose foreign key is null or has no matching parent row."""

    def join_parents(child: Table, parents: tuple[Table, ...]) -> DataFrame:
        df = sources[child]
        for parent in parents:
            df = df.join(
                sources[parent].selectExpr(parent.key, f"true as has_{parent.key}"),
                parent.key,
                "left",
            )
        stack_args = ", ".join(
            f"'{parent.key}', {parent.key}, has_{parent.key}" for parent in parents
        )
        return df.selectExpr(
            f"'{child.name}' as table_name",
            f"{child.key} as row_id",
            f"stack({len(parents)}, {stack_args}) as (column_name, parent_id, found)",
        )

    references = union_by_name(
        join_parents(child, parents) for child, parents in PARENTS.items()
    )
    problem = "if(parent_id is null, 'null_key', 'not_found') as problem"
    return references.where("found is null").selectExpr("* except (found)", problem)


def find_unapplied_deletes(feed: DataFrame, star: Star) -> DataFrame:
    """Find warehouse orders and lines whose latest change, or whose parent order's latest change, is a delete."""
    decoded = changes_with_duplicates(
        feed, ["entity", "entity_id", "op", "commit_time"], [ORDERS, ORDER_ITEMS]
    )
    deletes = stage(
        latest_by_key(decoded, ["entity", "entity_id"], "seq").where("op = 'd'")
    )

    def get_deletes(entity: Table, cause: str) -> DataFrame:
        return deletes.where(f"entity = '{entity.name}'").selectExpr(
            f"entity_id as {entity.key}",
            f"struct('{cause}' as cause, seq as deleted_seq, commit_time as deleted_at) as {cause}",
        )

    def select_output(fact: Table, df: DataFrame, delete_expr: str) -> DataFrame:
        return df.selectExpr(
            f"'{fact.name}' as table_name",
            f"{fact.key} as row_id",
            f"{delete_expr} as why",
            "status_sk",
        )

    orders = star.table(FACT_ORDERS).join(get_deletes(ORDERS, "own_delete"), "order_id")
    lines = (
        star.table(FACT_ORDER_ITEMS)
        .join(get_deletes(ORDER_ITEMS, "own_delete"), "order_item_id", "left")
        .join(get_deletes(ORDERS, "order_delete"), "order_id", "left")
    )
    return (
        select_output(FACT_ORDERS, orders, "own_delete")
        .union(
            select_output(FACT_ORDER_ITEMS, lines, "coalesce(own_delete, order_delete)")
        )
        .where("why is not null")
        .select(
            "table_name",
            "row_id",
            "why.*",
            is_open(F.col("status_sk")).eqNullSafe(True).alias("is_open"),
        )
    )


def _with_natural_key(star: Star, fact: Table, dimension: Dimension) -> DataFrame:
    key_lookup = star.table(dimension.table).select(
        dimension.surrogate_key, dimension.natural_key
    )
    return star.table(fact).join(key_lookup, dimension.surrogate_key, "left")


def _is_distinct(column: str) -> Column:
    """Return a null-safe predicate that is true when the source and warehouse values differ."""
    return F.expr(
        f"{normalize_for_comparison(f'source.{column}')} is distinct from {normalize_for_comparison(f'stored.{column}')}"
    )


def _differs_or_null(column: str) -> Column:
    """Return a predicate that is true when the source and warehouse values differ or either is null."""
    return F.expr(f"(source.{column} = stored.{column}) is not true")


def _compare(
    source_df: DataFrame, target_df: DataFrame, flags: Mapping[str, Column]
) -> DataFrame:
    """Full outer join on the first column of `source_df` and keep rows with a `finding`. Flags are null if unmatched."""
    join_key, *value_columns = source_df.columns
    is_matched = F.expr("source is not null and stored is not null")
    finding = f"""case when stored is null then 'only_source' when source is null then 'only_warehouse'
        when {" or ".join(flags)} then 'differs' end"""
    return (
        source_df.select(join_key, F.struct(*value_columns).alias("source"))
        .join(
            target_df.select(join_key, F.struct(*value_columns).alias("stored")),
            join_key,
            "full",
        )
        .withColumns({name: F.when(is_matched, flag) for name, flag in flags.items()})
        .withColumn("finding", F.expr(finding))
        .where("finding is not null")
    )
