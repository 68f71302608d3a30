"""Initial warehouse load from a full snapshot of the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.calendar import DEFAULT_CALENDAR, Calendar
from starwake.functions.times import time_literal
from starwake.operators.facts import add_order_keys, with_missing_parent
from starwake.plans.load import commit_rebuilt, seed_static_dimensions
from starwake.runtime.scratch import stage_if_expensive, scratch_scope
from starwake.schemas import (
    BEFORE_FEED,
    CUSTOMER,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT,
    PRODUCTS,
    SKIPPED_ORDERS,
    WAITING_LINES,
    Dimension,
    Table,
)
from starwake.sources.feed import value_columns
from starwake.sources.warehouse import Upsert, Snapshot, Warehouse


def load_snapshot(
    sources: Mapping[Table, DataFrame],
    warehouse: Warehouse,
    load_time: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> Snapshot:
    """Populate the warehouse from the four source tables, parents first. Incremental feed loads can follow.

    A snapshot has one row per ID, so plain joins replace the as-of lookups that a feed needs. A null
    `updated_at` defaults to `load_time`. Orders are skipped and lines are deferred as in a feed load.
    """
    change_time = F.coalesce("updated_at", time_literal(load_time)).alias("change_time")
    rows_by_entity = {
        entity: source.select(
            *value_columns([entity]), change_time, F.lit(BEFORE_FEED).alias("seq")
        )
        for entity, source in sources.items()
    }
    customers = _build_initial_versions(rows_by_entity[CUSTOMERS], CUSTOMER)
    products = _build_initial_versions(rows_by_entity[PRODUCTS], PRODUCT)
    empty_snapshot = warehouse.latest().blank(calendar)

    with scratch_scope(warehouse.spark):
        joined_orders = rows_by_entity[ORDERS].join(
            customers.select("customer_id", "customer_sk"), "customer_id", "left"
        )
        orders = stage_if_expensive(add_order_keys(joined_orders, calendar))
        valid_orders = orders.where("reason is null")
        lines = stage_if_expensive(
            rows_by_entity[ORDER_ITEMS]
            .withColumnRenamed("quanity", "quantity")
            .join(
                products.select("product_id", "product_sk", "unity_price"),
                "product_id",
                "left",
            )
            .join(
                valid_orders.select(
                    "order_id", "customer_sk", "delivery_date_sk", "status_sk"
                ),
                "order_id",
                "left",
            )
        )
        has_order = F.isnotnull("status_sk")
        has_product = F.isnotnull("product_sk")
        upserts = [
            Upsert(
                FACT_ORDER_ITEMS,
                lines.where(has_order & has_product).withColumnRenamed(
                    "change_time", "updated_at"
                ),
            ),
            Upsert(
                WAITING_LINES,
                with_missing_parent(lines.where(~(has_order & has_product)), has_order),
            ),
            Upsert(
                FACT_ORDERS, valid_orders.withColumnRenamed("change_time", "updated_at")
            ),
            Upsert(SKIPPED_ORDERS, orders.where("reason is not null")),
            Upsert(DIM_CUSTOMER, customers),
            Upsert(DIM_PRODUCT, products),
            *seed_static_dimensions(empty_snapshot),
        ]
        return commit_rebuilt(empty_snapshot.edited(upserts))


def _build_initial_versions(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build one current version per ID, using the ID as its surrogate key. Later versions get higher keys."""
    return df.selectExpr(
        "*",
        f"{dimension.natural_key} as {dimension.surrogate_key}",
        "change_time as valid_from",
        "null as valid_to",
    ).withColumn("is_current", F.lit(True))
