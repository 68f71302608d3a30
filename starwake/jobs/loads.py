"""Jobs that build a warehouse or merge the change feed into an existing one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starwake.operators.facts import cascade_status
from starwake.plans import listing, load_audit
from starwake.plans.first_load import load_snapshot
from starwake.plans.load import backfill, migrate_warehouse
from starwake.plans.merge import ORDERS_AND_CUSTOMERS, Merge
from starwake.plans.quality import run_suites, summarize_suite_results
from starwake.plans.repair import repair
from starwake.plans.report_batch import run_all_reports
from starwake.runtime.scratch import new_scratch_path, stage_if_expensive
from starwake.schemas import (
    CUSTOMER,
    CUSTOMERS,
    ENTITIES,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    PRODUCT,
    PRODUCTS,
    SKIPPED_ORDERS,
    WAITING_LINES,
    Table,
)
from starwake.sources.tables import (
    open_star,
    read_feed,
    read_records,
    read_sources,
    write_table,
)
from starwake.sources.warehouse import Snapshot, Warehouse
from starwake.streaming.ingest import cut_over_to_broker, start_broker_ingest
from starwake.streaming.runner import stream_records

SNAPSHOT_TIME = datetime(2025, 1, 1)


def ingest_backfill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill the entire warehouse from the change feed and list its contents."""
    return listing.warehouse_listing(_run_backfill(spark, data_dir, out))


def ingest_into_stored_warehouse(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the change feed into a copy of the exported warehouse and list its contents."""
    return listing.warehouse_listing(_merge_into_export(spark, data_dir, out))


def ingest_source_snapshot(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run the initial load from the four source tables and list the warehouse contents."""
    snapshot = load_snapshot(
        read_sources(spark, data_dir), _open_warehouse(spark, out), load_time
    )
    return listing.warehouse_listing(snapshot).drop("valid_to")


def ingest_from_broker(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream broker records into a warehouse from the saved or earliest offsets and list its contents."""
    return _consume_broker(spark, data_dir, _open_warehouse(spark, out))


def backfill_handover_to_broker(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill from the archived feed, cut over to the broker for later records, and list the warehouse contents."""
    cutover_snapshot = cut_over_to_broker(
        read_records(spark, data_dir), _run_backfill(spark, data_dir, out)
    )
    return _consume_broker(spark, data_dir, cutover_snapshot.warehouse)


def repair_warehouse_from_source(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    load_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Reconcile a copy of the exported warehouse to match the source tables and list its contents."""
    repaired = repair(
        read_sources(spark, data_dir),
        open_star(spark, data_dir),
        _open_warehouse(spark, out),
        load_time,
    )
    return listing.warehouse_listing(repaired)


def feed_to_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill the warehouse from the change feed and run all four reports against the same snapshot."""
    return run_all_reports(_run_backfill(spark, data_dir, out))


def quality_verdict_after_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill the warehouse and report whether each written table passes its data quality checks."""
    return summarize_suite_results(run_suites(_run_backfill(spark, data_dir, out)))


def dim_customer_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer dimension from the change feed."""
    return listing.list_versions(
        _run_backfill(spark, data_dir, out, [CUSTOMERS]), CUSTOMER
    )


def dim_product_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 product dimension, including price history, from the change feed."""
    return listing.list_versions(
        _run_backfill(spark, data_dir, out, [PRODUCTS]), PRODUCT
    )


def fact_orders_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the order fact table from the change feed, linking orders to the customer version current on arrival."""
    return listing.list_orders(
        _run_backfill(spark, data_dir, out, ORDERS_AND_CUSTOMERS)
    )


def fact_order_items_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the order line fact table from the change feed, pricing each line as of when it could be applied."""
    return listing.list_order_lines(_run_backfill(spark, data_dir, out))


def merge_dim_customer(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the customer changes into a copy of the exported dimension."""
    return listing.list_merged_versions(
        _merge_into_export(spark, data_dir, out, [CUSTOMERS]), CUSTOMER
    )


def merge_dim_product(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the product changes into a copy of the exported dimension."""
    return listing.list_merged_versions(
        _merge_into_export(spark, data_dir, out, [PRODUCTS]), PRODUCT
    )


def merge_fact_orders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the order changes into a copy of the exported fact table and report the outcome per order."""
    return listing.list_orders(
        _merge_into_export(spark, data_dir, out, ORDERS_AND_CUSTOMERS),
        open_star(spark, data_dir),
    )


def merge_fact_order_items(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the order line changes into a copy of the exported fact table and report the outcome per line."""
    return listing.list_order_lines(
        _merge_into_export(spark, data_dir, out), open_star(spark, data_dir)
    )


def status_cascade(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Propagate order statuses to a copy of the order line fact table, write it, and list the corrected lines."""
    star = open_star(spark, data_dir)
    lines = stage_if_expensive(
        cascade_status(star.table(FACT_ORDER_ITEMS), star.table(FACT_ORDERS))
    )
    write_table(
        lines.select(*FACT_ORDER_ITEMS.columns),
        out or new_scratch_path(spark, FACT_ORDER_ITEMS.name),
    )
    corrected = lines.where("status_sk != old_status_sk")
    return corrected.selectExpr(
        "order_item_id", "order_id", "old_status_sk", "status_sk as new_status_sk"
    )


def serial_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential surrogate keys to the feed's new versions, continuing from the exported dimensions."""
    return load_audit.assign_sequential_keys(
        read_feed(spark, data_dir), open_star(spark, data_dir)
    )


def skipped_order_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and list the order changes that a backfill skips, flagging those recovered by a later change."""
    skipped = load_audit.audit_skipped_orders(
        Merge.of(read_feed(spark, data_dir), ORDERS_AND_CUSTOMERS)
    )
    written = write_table(
        skipped,
        out or new_scratch_path(spark, SKIPPED_ORDERS.name),
        split_by=["reason"],
    )
    return written.select(
        "seq", "order_id", "customer_id", "status", "reason", "recovered"
    )


def deferred_line_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """List the order line changes that arrive before a parent record, and write those still pending at the end."""
    merge = Merge.of(read_feed(spark, data_dir))
    write_table(
        WAITING_LINES.conform(merge.waiting),
        out or new_scratch_path(spark, WAITING_LINES.name),
    )
    return load_audit.audit_deferred_lines(merge)


def awaited_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing orders and products that pending lines reference after a backfill, so they can be resent."""
    return load_audit.awaited_parents(Merge.of(read_feed(spark, data_dir)).waiting)


def _open_warehouse(spark: SparkSession, out: str | None) -> Warehouse:
    return Warehouse(spark, out or new_scratch_path(spark, "warehouse"))


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    entities: Sequence[Table] = ENTITIES,
) -> Snapshot:
    return backfill(read_feed(spark, data_dir), _open_warehouse(spark, out), entities)


def _consume_broker(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    start_broker_ingest(stream_records(spark, data_dir), warehouse).awaitTermination()
    return listing.warehouse_listing(warehouse.latest())


def _merge_into_export(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    entities: Sequence[Table] = ENTITIES,
) -> Snapshot:
    return migrate_warehouse(
        read_feed(spark, data_dir),
        open_star(spark, data_dir),
        _open_warehouse(spark, out),
        entities,
    )
