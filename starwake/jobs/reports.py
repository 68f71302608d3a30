"""Jobs that answer business questions from the star schema."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starwake.functions.status import DEFAULT_STATUS
from starwake.operators.versions import get_versions_as_of
from starwake.plans import dashboards, products
from starwake.plans.report_batch import run_report_requests
from starwake.plans.reports import (
    DEFAULT_LIMIT,
    ITEMS_BY_PRODUCT,
    MAX_LIMIT,
    ORDERS_BY_DATE_STATUS,
    TOP_CUSTOMERS,
    TOP_DELIVERY_DATES,
    run_over_all_versions,
    rank_top_rows,
)
from starwake.runtime.scratch import new_scratch_path
from starwake.schemas import (
    CUSTOMER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER_ITEMS,
    PRODUCT,
    STAR_TABLES,
)
from starwake.sources.tables import open_star, read_requests, write_table

AS_OF_MOMENT = datetime(2024, 10, 1)
REPORT_DATE = date(2025, 1, 1)
PREVIEW_ROWS = 100_000


def report_orders_by_date_status(
    spark: SparkSession, data_dir: str, status: str = DEFAULT_STATUS
) -> DataFrame:
    """Count the orders per delivery date and status."""
    return ORDERS_BY_DATE_STATUS.run(open_star(spark, data_dir), status)


def report_top_delivery_dates(
    spark: SparkSession,
    data_dir: str,
    status: str = DEFAULT_STATUS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Find the delivery dates with the most orders."""
    return TOP_DELIVERY_DATES.run(open_star(spark, data_dir), status, limit)


def report_items_by_product(
    spark: SparkSession, data_dir: str, status: str = DEFAULT_STATUS
) -> DataFrame:
    """Aggregate quantity and line count per product, including only lines linked to a current product version."""
    return ITEMS_BY_PRODUCT.run(open_star(spark, data_dir), status)


def report_top_customers(
    spark: SparkSession,
    data_dir: str,
    status: str = DEFAULT_STATUS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Find the customers with the most orders, counting only orders linked to a current customer version."""
    return TOP_CUSTOMERS.run(open_star(spark, data_dir), status, limit)


def report_request_batch(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate and run a batch of report requests against `warehouse` or, by default, the tables in `data_dir`."""
    return run_report_requests(
        read_requests(spark, data_dir), open_star(spark, warehouse or data_dir)
    )


def items_by_product_all_versions(
    spark: SparkSession, data_dir: str, status: str = DEFAULT_STATUS
) -> DataFrame:
    """Aggregate quantity and line count per product across all versions, showing what the standard report omits."""
    totals = run_over_all_versions(ITEMS_BY_PRODUCT, open_star(spark, data_dir), status)
    return totals.withColumnRenamed("hidden_pending_quantity", "hidden_quantity")


def top_customers_all_versions(
    spark: SparkSession,
    data_dir: str,
    status: str = DEFAULT_STATUS,
    limit: int = MAX_LIMIT,
) -> DataFrame:
    """Rank customers by order count across all versions, so orders placed before an address change still count."""
    return rank_top_rows(
        TOP_CUSTOMERS,
        run_over_all_versions(TOP_CUSTOMERS, open_star(spark, data_dir), status),
        limit,
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF_MOMENT
) -> DataFrame:
    """Return a point-in-time view of the customer dimension."""
    return get_versions_as_of(
        open_star(spark, data_dir).table(DIM_CUSTOMER), CUSTOMER, moment
    )


def products_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF_MOMENT
) -> DataFrame:
    """Return a point-in-time view of the product dimension, including prices."""
    return get_versions_as_of(
        open_star(spark, data_dir).table(DIM_PRODUCT), PRODUCT, moment
    )


def capped_table_scan(
    spark: SparkSession,
    data_dir: str,
    table: str = FACT_ORDER_ITEMS.name,
    cap: int = PREVIEW_ROWS,
) -> DataFrame:
    """Preview up to `cap` arbitrary rows of a warehouse table."""
    tables = {star_table.name: star_table for star_table in STAR_TABLES}
    if table not in tables:
        raise ValueError(f"unknown table {table!r}: allowed are {', '.join(tables)}")
    if cap < 0:
        raise ValueError(f"cap must not be negative, not {cap}")
    return (
        open_star(spark, data_dir)
        .table(tables[table])
        .select(*tables[table].columns)
        .limit(cap)
    )


def order_lines_extract(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Denormalize the star schema into a wide order line table and write it partitioned by delivery month."""
    lines = dashboards.denormalize_order_lines(open_star(spark, data_dir))
    return write_table(
        lines,
        out or new_scratch_path(spark, "order_lines"),
        split_by=["delivery_month"],
    )


def order_value_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up open and closed order value by delivery month, quarter and year."""
    return dashboards.rollup_value_by_period(open_star(spark, data_dir))


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every calendar day with its attributes and the open and closed orders due that day."""
    return dashboards.delivery_calendar(open_star(spark, data_dir))


def overdue_open_orders(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """List the open orders that are past their delivery date, with their customer, age and value."""
    return dashboards.find_overdue_orders(open_star(spark, data_dir), report_date)


def approx_distinct_by_delivery_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and product counts per delivery month and overall."""
    return dashboards.estimate_distinct_by_month(open_star(spark, data_dir))


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line value per status."""
    return dashboards.estimate_line_value_quantiles(open_star(spark, data_dir))


def current_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's current price, when it took effect, and the previous price."""
    return products.build_price_list(open_star(spark, data_dir).table(DIM_PRODUCT))


def open_backlog_repriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each product's open lines at booked and current prices, and flag whether the product is still sold."""
    return products.reprice_backlog(open_star(spark, data_dir))


def line_price_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose product version differs from the one valid at event time, and report the impact."""
    return products.find_product_version_mismatches(open_star(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs of duplicate products, matched transitively by shared barcode or name."""
    return products.resolve_product_identities(
        open_star(spark, data_dir).table(DIM_PRODUCT)
    )
