"""Convert broker records, read from Kafka or from files, into a globally ordered change feed.

Offsets order records within a partition but not across topics. All fetched records are sorted together here and
assigned sequence numbers following the warehouse's last seq; only then may they be split into steps. Reading from
Kafka requires Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.times import epoch_millis, to_utc_ntz
from starwake.operators.history import History
from starwake.operators.numbering import add_row_numbers
from starwake.schemas import ENTITIES, Table, topic_of

# Maps each "topic/partition" to its last processed `offset` and the `clock_ms` used to order that record.
Positions = Mapping[str, Mapping[str, int | None]]

_TOPIC_PARTITION_EXPR = "concat(topic, '/', msg_partition)"


def kafka_options(
    bootstrap_servers: str,
    entities: Sequence[Table] = ENTITIES,
    overrides: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build Kafka source options that read the entities' topics from the earliest offsets and fail on data loss."""
    if "maxoffsetspertrigger" in map(str.lower, overrides or ()):
        raise ValueError(
            "maxOffsetsPerTrigger would cut the topics at different times; limit the step instead"
        )
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(map(topic_of, entities)),
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        **(overrides or {}),
    }


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the broker record schema."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        to_utc_ntz(F.col("timestamp")).alias("record_ts"),
    )


def filter_new_records(records: DataFrame, positions: Positions) -> DataFrame:
    """Return the deduplicated records after each partition's saved offset."""
    last_offset = _lookup_saved_position(positions)["offset"]
    return records.where(
        last_offset.isNull() | (F.col("msg_offset") > last_offset)
    ).distinct()


def get_positions_at(records: DataFrame, timestamp_ms: int | None) -> Positions:
    """Return the positions that resume each partition at its first record later than `timestamp_ms`."""
    is_later = (
        F.lit(True)
        if timestamp_ms is None
        else epoch_millis(F.col("record_ts")) > timestamp_ms
    )
    last_offset = F.coalesce(
        F.min(F.when(is_later, F.col("msg_offset"))) - 1, F.max("msg_offset")
    )
    return _collect_partition_positions(records, last_offset, F.lit(None))


def get_end_positions(feed: DataFrame) -> Positions:
    """Return the last position of each partition in `feed`, which must come from `records_to_feed`."""
    return _collect_partition_positions(feed, F.max("msg_offset"), F.max("clock_ms"))


def records_to_feed(
    records: DataFrame, after_seq: int, positions: Positions | None = None
) -> DataFrame:
    """Add the feed columns to deduplicated records, assigning sequence numbers after `after_seq`.

    Partitions are interleaved by `clock_ms`, with parent tables first on ties. `clock_ms` is the running maximum
    timestamp within a partition, so an out-of-order timestamp can't reorder a key's changes. Numbering stages the
    records, so the result is cheap to reuse.
    """
    with_timestamp = records.withColumn("stamp_ms", epoch_millis(F.col("record_ts")))
    with_clock = (
        History.of(with_timestamp, ["topic", "msg_partition"], ["msg_offset"])
        .greatest("clock_ms", "stamp_ms")
        .rows.withColumn(
            "clock_ms",
            F.greatest(
                "stamp_ms",
                "clock_ms",
                _lookup_saved_position(positions or {})["clock_ms"],
            ),
        )
    )
    parent_rank = F.array_position(
        F.lit([topic_of(entity) for entity in ENTITIES]), F.col("topic")
    )
    return add_row_numbers(
        with_clock, ["clock_ms", parent_rank, "msg_partition", "msg_offset"]
    ).selectExpr(
        f"{after_seq} + position as seq",
        "record_ts as ingest_ts",
        "* except (position, record_ts, stamp_ms)",
    )


def _lookup_saved_position(positions: Positions) -> Column:
    position_map = F.from_json(
        F.lit(json.dumps(positions)),
        "map<string, struct<offset: bigint, clock_ms: bigint>>",
    )
    return position_map[F.expr(_TOPIC_PARTITION_EXPR)]


def _collect_partition_positions(
    records: DataFrame, offset_agg: Column, clock_agg: Column
) -> Positions:
    """Collect one position per broker partition to the driver, regardless of the number of records."""
    rows = (
        records.groupBy(F.expr(_TOPIC_PARTITION_EXPR))
        .agg(offset_agg, clock_agg)
        .collect()
    )
    return {
        partition: {"offset": offset, "clock_ms": clock_ms}
        for partition, offset, clock_ms in rows
    }
