"""Jobs that decode, maintain and audit the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.times import date_key
from starwake.plans import feed_audit, feed_upkeep
from starwake.plans.products import summarize_monthly_prices
from starwake.runtime.scratch import new_scratch_path, stage
from starwake.schemas import (
    CHANGE_FEED,
    CUSTOMER,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT,
    PRODUCTS,
    REJECTED_MESSAGES,
)
from starwake.sources.feed import changes
from starwake.sources.partitions import replace_partitions
from starwake.sources.tables import append_new, read_feed, read_source, write_table


def decode_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the customer topic into typed change rows."""
    return changes(
        read_feed(spark, data_dir),
        ["op", "customer_id", *CUSTOMER.tracked, "change_time"],
        [CUSTOMERS],
    )


def decode_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the product topic into typed change rows, with exact prices."""
    return changes(
        read_feed(spark, data_dir),
        ["op", "product_id", *PRODUCT.tracked, "change_time"],
        [PRODUCTS],
    )


def decode_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order topic into typed change rows, with dates and their date dimension keys."""
    date_columns = ("order_date", "delivery_date")
    columns = ["op", "order_id", "customer_id", "status", *date_columns]
    return changes(
        read_feed(spark, data_dir), [*columns, "change_time"], [ORDERS]
    ).select(
        "seq",
        *columns,
        *(date_key(F.col(column)).alias(f"{column}_sk") for column in date_columns),
        "change_time",
    )


def decode_order_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the order-line topic into typed change rows, renaming the source's misspelled quantity column."""
    columns = [
        "op",
        "order_item_id",
        "order_id",
        "product_id",
        "quanity",
        "change_time",
    ]
    return changes(
        read_feed(spark, data_dir), columns, [ORDER_ITEMS]
    ).withColumnRenamed("quanity", "quantity")


def feed_route_by_topic(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write changes partitioned by entity and ingestion date, and return message counts by outcome.

    A rerun replaces the partitions it writes. Superseded files are not deleted, so read the output with
    `feed_upkeep.read_partitioned_feed`.
    """
    feed_df = read_feed(spark, data_dir)
    excluded_df = stage(feed_upkeep.get_excluded_messages(feed_df))
    replace_partitions(
        feed_upkeep.partition_changes(feed_df, excluded_df),
        out or new_scratch_path(spark, "routed_feed"),
        feed_upkeep.PARTITION_COLUMNS,
    )
    return feed_upkeep.count_outcomes(feed_df, excluded_df)


def feed_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append malformed feed messages unchanged to the quarantine table, partitioned by rejection reason."""
    malformed_df = feed_upkeep.rejected(read_feed(spark, data_dir))
    quarantine_df = append_new(
        malformed_df,
        out or new_scratch_path(spark, REJECTED_MESSAGES.name),
        "seq",
        split_by=["reason"],
    )
    return quarantine_df.select(
        "seq", "topic", "reason", "msg_key", "msg_value", "ingest_ts"
    )


def feed_compaction(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a compacted feed with the latest message per key, and return it with each key's original message count."""
    compacted_df = stage(feed_upkeep.compact_feed(read_feed(spark, data_dir)))
    compacted_df.select(CHANGE_FEED.columns).write.partitionBy("topic").parquet(
        out or new_scratch_path(spark, "compacted_feed")
    )
    return compacted_df


def feed_parent_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global sequence numbers to changes, ordering parents before children within each ingestion hour."""
    return feed_upkeep.order_parents_first(read_feed(spark, data_dir))


def source_replica_orders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a replica of the source orders table with the feed's changes applied, including deletes."""
    replica_df = feed_upkeep.apply_changes_to_replica(
        read_source(spark, data_dir, ORDERS), read_feed(spark, data_dir), ORDERS
    )
    return write_table(replica_df, out or new_scratch_path(spark, "orders_replica"))


def feed_resent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source changes delivered more than once, and those whose redelivery reverted a row to an older state."""
    return feed_audit.find_resent_changes(read_feed(spark, data_dir))


def feed_out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes with an earlier event time than one already received for the same row."""
    return feed_audit.find_out_of_order_changes(read_feed(spark, data_dir))


def feed_continuity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages by comparing each before image with the after image of the row's previous change."""
    return feed_audit.find_continuity_gaps(read_feed(spark, data_dir))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's fields and JSON types to detect schema drift: new, misspelled or wrongly typed fields."""
    return feed_audit.profile_fields(read_feed(spark, data_dir))


def product_price_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's monthly price changes from the change feed."""
    return summarize_monthly_prices(read_feed(spark, data_dir))


def approx_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commit-to-ingestion lag quantiles per entity and day."""
    return feed_audit.estimate_lag_quantiles(read_feed(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for at least `share` of their topic's messages."""
    return feed_audit.find_hot_keys(read_feed(spark, data_dir), share)
