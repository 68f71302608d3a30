"""Data quality checks for the warehouse tables and the incoming change feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.status import STATUS_CODES, status_code
from starwake.operators.expectations import (
    Between,
    Expectation,
    InSet,
    MaxLength,
    NotNull,
    Unique,
    evaluate_expectations,
)
from starwake.operators.history import History
from starwake.operators.joins import union_by_name
from starwake.runtime.scratch import stage_partitioned
from starwake.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ORDER_STATUS,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STAR_TABLES,
    Dimension,
    Table,
)
from starwake.sources.feed import changes
from starwake.sources.tables import Star

Suites = Mapping[Table, Sequence[Expectation]]

# Expectations that must pass before the reports can be trusted. A small fraction of zero prices is tolerated.
WAREHOUSE_SUITES: Suites = {
    DIM_DATE: (NotNull("date_sk"), Unique("date_sk")),
    DIM_ORDER_STATUS: (InSet("status_code", STATUS_CODES), NotNull("is_open")),
    DIM_CUSTOMER: (NotNull("customer_id"), Unique("customer_sk")),
    DIM_PRODUCT: (
        NotNull("product_id"),
        Between("unity_price", low=0, strict_low=True, mostly=0.99),
    ),
    FACT_ORDERS: (Unique("order_id"), NotNull("status_sk")),
    FACT_ORDER_ITEMS: (Unique("order_item_id"), NotNull("order_id")),
}

# Expectations for incoming rows. These are checked before the merge, which would mask the violations.
FEED_SUITES: Suites = {
    CUSTOMERS: (NotNull("customer_address"),),
    PRODUCTS: (Between("unity_price", low=0, strict_low=True, mostly=0.99),),
    ORDERS: (
        NotNull("customer_id"),
        NotNull("delivery_date"),
        Unique("order_id", among="op = 'c'"),
        InSet("status", STATUS_CODES),
    ),
    ORDER_ITEMS: (
        NotNull("order_id"),
        NotNull("product_id"),
        Unique("order_item_id", among="op = 'c'"),
        Between("quanity", low=0, mostly=0.99),
    ),
}

# Each fact table's foreign keys, mapped to the dimension tables they reference.
FOREIGN_KEYS = {
    FACT_ORDERS: {
        "customer_sk": DIM_CUSTOMER,
        "order_date_sk": DIM_DATE,
        "delivery_date_sk": DIM_DATE,
        "status_sk": DIM_ORDER_STATUS,
    },
    FACT_ORDER_ITEMS: {
        "product_sk": DIM_PRODUCT,
        "customer_sk": DIM_CUSTOMER,
        "delivery_date_sk": DIM_DATE,
        "status_sk": DIM_ORDER_STATUS,
    },
}


def run_suites(star: Star, suites: Suites = WAREHOUSE_SUITES) -> DataFrame:
    """Evaluate each suite against its full table and return one row per expectation."""
    return union_by_name(
        evaluate_expectations(star.table(table), suite).selectExpr(
            f"'{table.name}' as table_name", "*"
        )
        for table, suite in suites.items()
    )


def summarize_suite_results(results: DataFrame) -> DataFrame:
    """Roll up `run_suites` results into one pass/fail row per table, plus an overall `all` row."""
    table_summaries = results.groupBy("table_name").agg(
        F.max("element_count").alias("row_count"),
        F.count("*").alias("check_count"),
        F.count_if(~F.col("success")).alias("failed_count"),
    )
    count_columns = ("row_count", "check_count", "failed_count")
    return (
        table_summaries.rollup("table_name")
        .agg(*(F.sum(column).alias(column) for column in count_columns))
        .selectExpr(
            "coalesce(table_name, 'all') as table_name",
            *count_columns,
            "failed_count = 0 as passed",
        )
    )


def build_constraint_suites(tables: Sequence[Table] = STAR_TABLES) -> Suites:
    """Build suites for the schemas' not-null, uniqueness and length constraints, which Parquet doesn't enforce."""
    return {
        table: [
            *(NotNull(field.name) for field in table.fields if field.required),
            *(Unique(field.name) for field in table.fields if field.unique),
            *(
                MaxLength(field.name, field.max_length)
                for field in table.fields
                if field.max_length
            ),
        ]
        for table in tables
    }


def run_feed_suites(feed: DataFrame, suites: Suites = FEED_SUITES) -> DataFrame:
    """Evaluate each entity's suite against its CDC after-images and return one row per expectation."""
    columns = dict.fromkeys(
        check.column for suite in suites.values() for check in suite
    )
    decoded = changes(
        feed, ["entity", "op", "from_after", *columns], list(suites)
    ).where("from_after")
    after_images = stage_partitioned(
        decoded, "entity", [entity.name for entity in suites]
    )
    return union_by_name(
        evaluate_expectations(after_images[entity.name], suite).selectExpr(
            f"'{entity.name}' as entity", "*"
        )
        for entity, suite in suites.items()
    )


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Return one row per fact row and foreign key with no matching dimension row. Each fact table is scanned once."""
    return union_by_name(
        _find_fact_key_violations(star, fact, keys)
        for fact, keys in FOREIGN_KEYS.items()
    )


def find_version_violations(star: Star) -> DataFrame:
    """Find customers and products with overlapping or inverted SCD2 intervals or inconsistent `is_current` flags."""
    return union_by_name(
        _find_dimension_violations(star.table(dimension.table), dimension)
        for dimension in DIMENSIONS
    )


def find_order_line_mismatches(star: Star) -> DataFrame:
    """Find orders whose lines have a different customer, delivery date or status, or have no parent order row.

    Lines and orders are unioned and counted by order and value, so even a heavily skewed order needs no join.
    """
    denormalized_columns = {
        "customer": "customer_sk",
        "delivery": "delivery_date_sk",
        "status": "status_sk",
    }
    stack_args = ", ".join(
        f"'{name}', cast({column} as bigint)"
        for name, column in denormalized_columns.items()
    )
    unpivoted = union_by_name(
        star.table(fact).selectExpr(
            "order_id",
            f"{fact == FACT_ORDERS} as is_order",
            f"stack({len(denormalized_columns)}, {stack_args}) as (name, value)",
        )
        for fact in (FACT_ORDERS, FACT_ORDER_ITEMS)
    )
    drift_counts = (
        F.expr(
            f"if(any(agrees), sum(if(name = '{name}' and not agrees, lines, 0)), 0) as {name}_drift_count"
        )
        for name in denormalized_columns
    )
    return (
        unpivoted.groupBy("order_id", "name", "value")
        .agg(
            F.expr("count_if(not is_order) as lines"), F.expr("any(is_order) as agrees")
        )
        .groupBy("order_id")
        .agg(
            F.expr("not any(agrees) as order_missing"),
            F.expr(f"sum(lines) div {len(denormalized_columns)} as line_count"),
            *drift_counts,
        )
        .where(
            " or ".join(
                [
                    "order_missing",
                    *(f"{name}_drift_count > 0" for name in denormalized_columns),
                ]
            )
        )
    )


def _find_fact_key_violations(
    star: Star, fact: Table, foreign_keys: Mapping[str, Table]
) -> DataFrame:
    df, violations = star.table(fact), []
    for column, target in foreign_keys.items():
        key = F.col(column)
        if target == DIM_DATE:
            lookup: Column = star.calendar.day(key)
        elif target == DIM_ORDER_STATUS:
            lookup = status_code(key)
        else:
            df = df.join(
                star.table(target).selectExpr(column, f"true as has_{column}"),
                column,
                "left",
            )
            lookup = F.col(f"has_{column}")
        violation = F.struct(
            F.lit(column).alias("column_name"), key.cast("bigint").alias("bad_key")
        )
        violations.append(F.when(key.isNotNull() & lookup.isNull(), violation))
    return df.select(
        F.lit(fact.name).alias("table_name"),
        F.col(fact.key).alias("row_id"),
        F.inline(F.array(*violations)),
    ).where("column_name is not null")


def _find_dimension_violations(versions: DataFrame, dimension: Dimension) -> DataFrame:
    violation_conditions = {
        "inverted_count": "valid_to < valid_from",
        "flag_mismatch_count": "is_current = (valid_to is not null)",
        "overlap_count": "next is not null and (valid_to is null or valid_to > next.valid_from)",
    }
    return (
        History.of(versions, [dimension.natural_key], [dimension.surrogate_key])
        .following("next", "valid_from")
        .rows.groupBy(F.col(dimension.natural_key).alias("natural_id"))
        .agg(
            F.expr("count(*) as version_count"),
            F.expr("count_if(is_current) as current_count"),
            *(
                F.expr(f"count_if({condition}) as {name}")
                for name, condition in violation_conditions.items()
            ),
        )
        .where(
            " or ".join(
                ["current_count > 1", *(f"{name} > 0" for name in violation_conditions)]
            )
        )
        .selectExpr(f"'{dimension.name}' as dimension", "*")
    )
