"""Dashboard tables and metrics derived from the star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions import money
from starwake.functions.calendar import is_weekend
from starwake.functions.status import has_status, is_open, status_code
from starwake.functions.times import date_literal, date_to_key, format_month
from starwake.operators.joins import semi_join, union_by_name
from starwake.schemas import (
    AMOUNT,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ORDER_STATUS,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    Dimension,
)
from starwake.sources.tables import Star

# HyperLogLog sketches use 2 ** 15 buckets, for a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def denormalize_order_lines(star: Star) -> DataFrame:
    """Return every order line with its date, status, customer and product attributes. Failed lookups yield nulls."""
    delivery_date = star.calendar.day(F.col("delivery_date_sk"))
    status = F.col("status_sk")
    customer_columns = ("customer_id", "customer_name")
    product_columns = ("product_id", "product_name", "barcode")
    return (
        star.table(FACT_ORDER_ITEMS)
        .join(
            star.table(FACT_ORDERS).select("order_id", "order_date_sk"),
            "order_id",
            "left",
        )
        .join(
            star.table(DIM_CUSTOMER).select("customer_sk", *customer_columns),
            "customer_sk",
            "left",
        )
        .join(
            star.table(DIM_PRODUCT).select("product_sk", *product_columns),
            "product_sk",
            "left",
        )
        .select(
            "order_item_id",
            "order_id",
            star.calendar.day(F.col("order_date_sk")).alias("order_date"),
            delivery_date.alias("delivery_date"),
            format_month(delivery_date).alias("delivery_month"),
            status_code(status).alias("status"),
            is_open(status).alias("is_open"),
            *customer_columns,
            *product_columns,
            "quantity",
            "unity_price",
            "line_value",
        )
    )


def rollup_value_by_period(star: Star) -> DataFrame:
    """Roll up line count, order count, quantity and value by delivery month, quarter and year, with a grand total.

    Lines are pre-aggregated by order and month. Keeping `order_id` in every grouping set gives one row per
    order and period at each level, so a plain count yields the number of distinct orders.
    """
    delivery_date = star.calendar.day(F.col("delivery_date_sk"))
    line_value = F.col("line_value")
    measures = {
        "line_count": F.lit(1),
        "total_quantity": F.zeroifnull("quantity"),
        "open_value": F.when(has_status("open"), line_value),
        "closed_value": F.when(has_status("closed"), line_value),
        "weekend_value": F.when(is_weekend(F.col("day")), line_value),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    periods = ("year", "quarter", "month")
    grouping_sets = [
        ["order_id", *periods[:depth]] for depth in range(len(periods) + 1)
    ]
    level_expr = """case when month is not null then 'month' when quarter is not null then 'quarter'
        when year is not null then 'year' else 'total' end as level"""
    return (
        star.table(FACT_ORDER_ITEMS)
        .where(has_status("open", "closed"))
        .withColumn("day", delivery_date)
        .groupBy(
            "order_id", *(F.expr(f"{period}(day) as {period}") for period in periods)
        )
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .where("year is not null")
        .groupingSets(grouping_sets, "order_id", *periods)
        .agg(*sums)
        .groupBy(*periods)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("order_count"),
            F.sum("total_quantity").alias("total_quantity"),
            *(
                money.total(F.col(name)).alias(name)
                for name in measures
                if name.endswith("_value")
            ),
        )
        .selectExpr(level_expr, "*")
    )


def delivery_calendar(star: Star) -> DataFrame:
    """Count the open and closed orders due on each day of the date dimension, including days with no orders."""
    count_conditions = {"open_count": "is_open", "closed_count": "not is_open"}
    due_counts = (
        star.table(FACT_ORDERS)
        .groupBy(F.col("delivery_date_sk").alias("date_sk"), "status_sk")
        .count()
    )
    return (
        star.table(DIM_DATE)
        .join(
            due_counts.join(star.table(DIM_ORDER_STATUS), "status_sk"),
            "date_sk",
            "left",
        )
        .groupBy(*DIM_DATE.columns)
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) as {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def find_overdue_orders(star: Star, report_date: date) -> DataFrame:
    """Return open orders that were due before `report_date`, with their customer, days overdue and value."""
    as_of_date = date_literal(report_date)
    overdue = (
        star.table(FACT_ORDERS)
        .where(
            has_status("open") & (F.col("delivery_date_sk") < date_to_key(report_date))
        )
        .withColumn("delivery_date", star.calendar.day(F.col("delivery_date_sk")))
        .where("delivery_date is not null")
    )
    lines_by_order = semi_join(
        star.table(FACT_ORDER_ITEMS), overdue.select("order_id")
    ).groupBy("order_id")
    return (
        overdue.join(
            lines_by_order.agg(
                F.count("*").alias("lines"), F.sum("line_value").alias("value")
            ),
            "order_id",
            "left",
        )
        .join(star.table(DIM_CUSTOMER), "customer_sk", "left")
        .select(
            "order_id",
            status_code(F.col("status_sk")).alias("status"),
            "delivery_date",
            F.datediff(as_of_date, "delivery_date").alias("days_overdue"),
            "customer_id",
            "customer_name",
            F.zeroifnull("lines").alias("line_count"),
            F.zeroifnull("value").cast(AMOUNT).alias("order_value"),
        )
    )


def estimate_distinct_by_month(star: Star) -> DataFrame:
    """Estimate distinct orders, customers and products per delivery month, and across `all` months.

    The overall estimates merge the monthly sketches. Surrogate keys are deduplicated per month before
    their natural keys are looked up, which avoids joining individual order lines.
    """
    month = F.trunc(star.calendar.day(F.col("delivery_date_sk")), "month")
    lines = (
        star.table(FACT_ORDER_ITEMS)
        .withColumn("month", month)
        .where("month is not null")
    )

    def build_monthly_sketches(dimension: Dimension) -> DataFrame:
        distinct_keys = lines.select("month", dimension.surrogate_key).distinct()
        by_month = distinct_keys.join(
            star.table(dimension.table), dimension.surrogate_key
        ).groupBy("month")
        return by_month.agg(
            F.hll_sketch_agg(dimension.natural_key, _HLL_LG_CONFIG_K).alias(
                dimension.source.name
            )
        )

    order_sketches = lines.groupBy("month").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("orders"),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(f"approx_{name}")
        for name in ("orders", "customers", "products")
    )
    return (
        union_by_name([order_sketches, *map(build_monthly_sketches, DIMENSIONS)])
        .withColumn(
            "delivery_month",
            F.explode(F.array(format_month(F.col("month")), F.lit("all"))),
        )
        .groupBy("delivery_month")
        .agg(F.sum("lines").alias("line_count"), *estimates)
    )


def estimate_line_value_quantiles(star: Star) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line value per status."""
    return (
        star.table(FACT_ORDER_ITEMS)
        .where(
            has_status("open", "closed")
            & F.isnotnull("quantity")
            & F.isnotnull("unity_price")
        )
        .groupBy("status_sk")
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx(
                F.col("line_value").cast("double"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("at"),
        )
        .withColumn("status", status_code(F.col("status_sk")))
        .selectExpr(
            "status", "line_count", "at[0] as p50", "at[1] as p90", "at[2] as p99"
        )
    )
