"""Jobs that check data quality and reconcile the warehouse against the source tables and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.plans import quality, reconcile
from starwake.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from starwake.sources.tables import open_star, read_feed, read_source, read_sources

_RESULT_COLUMNS = ("column_name", "expectation", "element_count", "unexpected_count")


def quality_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality suites on all rows of the six warehouse tables."""
    return quality.run_suites(open_star(spark, data_dir)).select(
        "table_name", *_RESULT_COLUMNS, "success"
    )


def check_declared_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the declared not-null, uniqueness and length constraints, which file storage doesn't enforce."""
    return quality.run_suites(
        open_star(spark, data_dir), quality.build_constraint_suites()
    ).selectExpr(
        "table_name",
        "column_name",
        "expectation as constraint_kind",
        "checked_count",
        "unexpected_count as violation_count",
        "longest",
    )


def check_feed_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on incoming feed rows, before merging masks invalid data."""
    results_df = quality.run_feed_suites(read_feed(spark, data_dir))
    return results_df.select("entity", *_RESULT_COLUMNS, "unexpected_ratio", "success")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose foreign keys have no matching dimension row."""
    return quality.find_foreign_key_violations(open_star(spark, data_dir))


def check_version_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products with an inconsistent version history."""
    return quality.find_version_violations(open_star(spark, data_dir))


def check_line_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are inconsistent with their order lines, or that are referenced by lines but missing."""
    return quality.find_order_line_mismatches(open_star(spark, data_dir))


def check_source_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned source orders and order lines, which a load would skip or leave pending."""
    return reconcile.find_source_orphans(read_sources(spark, data_dir))


def reconcile_orders(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List orders that differ between the source and the exported tables (or `warehouse`, if given)."""
    return reconcile.order_differences(
        read_source(spark, data_dir, ORDERS), open_star(spark, warehouse or data_dir)
    )


def reconcile_order_lines(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List order lines that differ between the source and the exported tables (or `warehouse`, if given)."""
    source_lines_df = read_source(spark, data_dir, ORDER_ITEMS)
    return reconcile.line_differences(
        source_lines_df, open_star(spark, warehouse or data_dir)
    )


def reconcile_dimensions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List customers and products whose current dimension version is missing, extra or stale relative to the source."""
    sources = read_sources(spark, data_dir, [CUSTOMERS, PRODUCTS])
    return reconcile.dimension_differences(
        sources, open_star(spark, warehouse or data_dir)
    )


def deleted_facts_still_loaded(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """List stored orders and order lines that the feed marks as deleted but that reports still count."""
    return reconcile.find_unapplied_deletes(
        read_feed(spark, data_dir), open_star(spark, warehouse or data_dir)
    )
