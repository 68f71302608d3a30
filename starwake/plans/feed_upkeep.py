"""Raw feed maintenance: partitioning, quarantine, compaction, reordering and replication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.times import truncate_to_hour
from starwake.operators.joins import latest_by_key, union_by_name
from starwake.operators.numbering import add_row_numbers
from starwake.schemas import CHANGE_FEED, ENTITIES, Table
from starwake.sources.feed import (
    IS_CHANGE,
    IS_REJECTED,
    IS_TOMBSTONE,
    changes,
    changes_with_duplicates,
    classify,
    filter_by_topics,
    value_columns,
    with_entity,
)
from starwake.sources.partitions import read_partitions

# Columns that the change output is partitioned by.
PARTITION_COLUMNS = ("entity", "ingest_date")
# Sort key that orders parent entities before their children.
PARENT_RANK = f"array_position(array({', '.join(repr(entity.name) for entity in ENTITIES)}), entity)"


def get_excluded_messages(feed: DataFrame) -> DataFrame:
    """Return non-change messages with their `outcome` and partition columns, omitting the payload."""
    return _with_ingest_date(
        classify(feed, ["seq", "topic", "entity", "ingest_ts"]).where(
            f"not {IS_CHANGE}"
        )
    )


def partition_changes(feed: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate changes and range-partition them by `PARTITION_COLUMNS` and seq.

    Range partitioning balances the tasks and limits how many directories each writes to. The same shuffle
    co-locates a message with its duplicates and with its row in `excluded`, if any.
    """
    range_columns = [*PARTITION_COLUMNS, "seq"]
    num_partitions = int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    agg_columns = [
        name for name in (*CHANGE_FEED.columns, "outcome") if name not in range_columns
    ]
    return (
        filter_by_topics(
            union_by_name([_with_ingest_date(with_entity(feed)), excluded])
        )
        .repartitionByRange(num_partitions, *range_columns)
        .groupBy(*range_columns)
        .agg(*(F.first(name, ignorenulls=True).alias(name) for name in agg_columns))
        .where("outcome is null")
        .drop("outcome")
    )


def read_partitioned_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned feed, using the latest completed run for each entity and date."""
    return read_partitions(
        spark,
        path,
        f"{CHANGE_FEED.schema}, entity string, ingest_date date",
        PARTITION_COLUMNS,
    )


def count_outcomes(feed: DataFrame, excluded: DataFrame) -> DataFrame:
    """Count messages by topic, ingest date and outcome without reading their payloads."""
    return (
        union_by_name(
            [_with_ingest_date(feed.select("seq", "topic", "ingest_ts")), excluded]
        )
        .groupBy("topic", "ingest_date", "seq")
        .agg(F.coalesce(F.max("outcome"), F.lit("change")).alias("outcome"))
        .groupBy("topic", "ingest_date", "outcome")
        .agg(F.count("*").alias("message_count"))
    )


def rejected(feed: DataFrame) -> DataFrame:
    """Return the distinct malformed messages, unmodified, with their rejection `reason`."""
    classified = classify(filter_by_topics(feed), CHANGE_FEED.columns)
    return (
        classified.where(IS_REJECTED).withColumnRenamed("outcome", "reason").distinct()
    )


def compact_feed(feed: DataFrame) -> DataFrame:
    """Return the latest message and `message_count` per key, dropping keys whose latest message is a tombstone.

    The count needs distinct seqs, so only the key and seq columns are shuffled for deduplication. Those rows are
    then unioned with the messages and processed in a single aggregation.
    """
    key_columns = ["topic", "msg_key"]
    keyed_messages = filter_by_topics(feed).where("msg_key is not null")
    distinct_seqs = (
        keyed_messages.select(*key_columns, "seq")
        .distinct()
        .selectExpr(*key_columns, "true as is_tally")
    )
    return (
        union_by_name([keyed_messages, distinct_seqs])
        .groupBy(*key_columns)
        .agg(
            F.expr("max_by(struct(seq, msg_value, ingest_ts), seq) as last"),
            F.count("is_tally").alias("messages"),
        )
        .selectExpr(*key_columns, "last.*", "messages as message_count")
        .where(f"not ({IS_TOMBSTONE})")
    )


def order_parents_first(feed: DataFrame) -> DataFrame:
    """Number all changes by ingest hour, then entity (parents before children), then seq."""
    hourly_changes = changes(feed, ["entity", "ingest_ts"]).select(
        "seq", "entity", truncate_to_hour(F.col("ingest_ts")).alias("batch_hour")
    )
    return add_row_numbers(hourly_changes, ["batch_hour", F.expr(PARENT_RANK), "seq"])


def apply_changes_to_replica(
    replica: DataFrame, feed: DataFrame, entity: Table
) -> DataFrame:
    """Apply the feed to a replica of a source table. `last_seq` identifies the change that produced each row.

    Unlike the warehouse, a replica applies deletes and orders changes by log sequence number (LSN) rather than
    arrival, so a redelivered message cannot overwrite a newer row.
    """
    columns = [*value_columns([entity]), "updated_at"]
    versions = union_by_name(
        [
            replica.select(*columns),
            changes_with_duplicates(feed, [*columns, "op", "lsn"], [entity]),
        ]
    )
    latest = latest_by_key(versions, [entity.key], "struct(lsn, seq)")
    return latest.where("op is distinct from 'd'").selectExpr(
        *columns, "seq as last_seq"
    )


def _with_ingest_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn("ingest_date", F.col("ingest_ts").cast("date"))
