"""Apply order and order line changes to the fact tables.

The semantics are those of applying one change at a time in seq order. They are implemented as
set-based operations, so the result is independent of batch size and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.calendar import Calendar
from starwake.functions.status import status_key
from starwake.functions.times import date_key
from starwake.operators.joins import asof_join, latest_by_key, union_by_name
from starwake.operators.versions import with_version
from starwake.runtime.scratch import stage_if_expensive
from starwake.schemas import BEFORE_FEED, CUSTOMER, ORDERS, PRODUCT, PRODUCTS

LINE_CHANGE_COLUMNS = (
    "seq",
    "order_item_id",
    "order_id",
    "product_id",
    "quantity",
    "change_time",
)

# Columns that an order line inherits from its order.
_INHERITED_COLUMNS = ("customer_sk", "delivery_date_sk", "status_sk")


def resolve_orders(
    changes: DataFrame, customers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Resolve the surrogate keys of each order change, using the customer version current at its seq."""
    versioned = with_version(changes, customers, CUSTOMER, "seq", row_id="seq")
    resolved = versioned.selectExpr(
        "* except (version)",
        "if(version.since <= seq, version.customer_sk, null) as customer_sk",
    )
    return add_order_keys(resolved, calendar)


def add_order_keys(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the date and status keys, and a rejection `reason` that is null for loadable rows."""
    order_date = F.col("order_date")
    delivery_date = F.col("delivery_date")
    with_keys = orders.withColumns(
        {
            "order_date_sk": date_key(order_date),
            "delivery_date_sk": date_key(delivery_date),
            "status_sk": status_key(F.col("status")),
        }
    )
    return with_keys.withColumn(
        "reason",
        F.when(F.isnull("customer_sk"), "no_customer")
        .when(F.isnull("status_sk"), "unknown_status")
        .when(
            ~(calendar.admits(order_date) & calendar.admits(delivery_date)),
            "date_out_of_range",
        ),
    )


def build_order_facts(applied_changes: DataFrame) -> DataFrame:
    """Build one fact row per order from the change with the highest seq, regardless of change time."""
    facts = applied_changes.selectExpr(
        "order_id",
        "order_date_sk",
        *_INHERITED_COLUMNS,
        "change_time as updated_at",
        "seq as source_seq",
    )
    return latest_by_key(facts, ["order_id"], "source_seq")


def build_order_states(
    applied_changes: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    """Return the values that lines inherit from each order as of each `seq`. Stored orders start at `BEFORE_FEED`."""
    return applied_changes.select("order_id", "seq", *_INHERITED_COLUMNS).union(
        stored_orders.selectExpr("order_id", f"{BEFORE_FEED}", *_INHERITED_COLUMNS)
    )


def summarize_orders(order_states: DataFrame) -> DataFrame:
    """Return the seq at which each order was first loaded (`order_seq`), and its final seq and status."""
    return order_states.groupBy("order_id").agg(
        F.min("seq").alias("order_seq"),
        F.max("seq").alias("final_seq"),
        F.max_by("status_sk", "seq").alias("final_status_sk"),
    )


def resolve_lines(
    changes: DataFrame, order_summaries: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich line changes with their order summary, `applied_seq` and the product version current at that seq.

    `applied_seq` is the first seq, at or after the change's own, at which its order is loaded and its
    product has a current version. It is null for a change that is still pending.
    """
    with_orders = stage_if_expensive(changes.join(order_summaries, "order_id", "left"))
    return with_version(
        with_orders,
        products,
        PRODUCT,
        "greatest(seq, order_seq)",
        "unity_price",
        row_id="seq",
    ).selectExpr(
        *with_orders.columns,
        "version.product_sk",
        "version.unity_price",
        "if(order_seq is null or version is null, null, greatest(seq, order_seq, version.since)) as applied_seq",
    )


def with_missing_parent(pending_lines: DataFrame, has_order: Column) -> DataFrame:
    """Tag each pending line with one missing parent. The line need not be retried until that parent changes."""
    return pending_lines.withColumns(
        {
            "missing_parent": F.when(has_order, PRODUCTS.name).otherwise(ORDERS.name),
            "missing_id": F.when(has_order, F.col("product_id")).otherwise(
                F.col("order_id")
            ),
        }
    )


def build_line_facts(
    ready_changes: DataFrame,
    stored_lines: DataFrame,
    order_states: DataFrame,
    order_summaries: DataFrame,
) -> DataFrame:
    """Merge `ready_changes` with `stored_lines` into one fact row per order line.

    The change with the highest seq wins, so one that was superseded while pending is discarded. A line
    keeps the order that it was first loaded under, and that order's later changes set its status.
    """
    line_columns = ("product_sk", "quantity", "unity_price")
    order_columns = ("order_id", "final_seq", "final_status_sk")
    applied = asof_join(
        ready_changes,
        order_states,
        "order_id",
        "applied_seq",
        "seq",
        "parent",
        probe_id="seq",
    ).selectExpr(
        "order_item_id",
        *order_columns,
        *line_columns,
        *(f"parent.{column}" for column in _INHERITED_COLUMNS),
        "change_time as updated_at",
        "seq as source_seq",
        "applied_seq",
    )
    existing = stored_lines.join(order_summaries, "order_id", "left").selectExpr(
        "*", f"{BEFORE_FEED} as applied_seq"
    )
    line_fields = ", ".join(
        (*line_columns, *_INHERITED_COLUMNS, "updated_at", "source_seq", "applied_seq")
    )
    return (
        union_by_name([applied, existing])
        .groupBy("order_item_id")
        .agg(
            F.expr(
                f"min_by(struct({', '.join(order_columns)}), struct(applied_seq, source_seq)) as owner"
            ),
            F.expr(
                f"max_by(struct({line_fields}), coalesce(source_seq, {BEFORE_FEED})) as line"
            ),
        )
        .select("order_item_id", "owner.*", "line.*")
        .withColumn(
            "status_sk",
            F.expr("if(final_seq > applied_seq, final_status_sk, status_sk)"),
        )
    )


def cascade_status(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Propagate order status to `lines`, saving the previous one as `old_status_sk`. Orphan lines keep their status."""
    return (
        lines.withColumnRenamed("status_sk", "old_status_sk")
        .join(orders.select("order_id", "status_sk"), "order_id", "left")
        .withColumn("status_sk", F.coalesce("status_sk", "old_status_sk"))
    )
