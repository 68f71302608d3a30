"""Monitor hourly volume, rejected messages and lag for each topic of the streaming feed.

Messages can arrive out of order and duplicates can be arbitrarily late, so no watermark would be safe.
Processed seqs are stored in a table rather than in executor state, sorted so that each batch reads only
the range it overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwake.functions.times import truncate_to_hour, millis_between
from starwake.runtime.scratch import stage_if_expensive, scratch_scope, stage
from starwake.schemas import FEED_HEALTH, PROCESSED_MESSAGES
from starwake.sources.feed import IS_CHANGE, IS_REJECTED, classify, filter_by_topics
from starwake.sources.warehouse import Upsert, Snapshot, Warehouse
from starwake.streaming.runner import start

_HOURLY_KEYS = ["entity", "hour_start"]
_COUNT_CONDITIONS = {
    "message_count": "true",
    "change_count": IS_CHANGE,
    "delete_count": f"{IS_CHANGE} and op = 'd'",
    "tombstone_count": "outcome = 'tombstone'",
    "rejected_count": IS_REJECTED,
}


def start_monitor(
    feed: DataFrame, metrics_store: Warehouse, interval_seconds: float | None = None
) -> StreamingQuery:
    """Keep the `feed_health` table of `store`, a folder of its own, up to date."""
    return start(feed, "health", metrics_store, record_health, interval_seconds)


def record_health(feed: DataFrame, stored: Snapshot) -> Snapshot:
    """Merge previously unprocessed messages into the hourly metrics."""
    if stored.progress.last_seq is not None:
        raise ValueError(
            f"{stored.warehouse.folder.path} is a loaded warehouse; the monitor needs a folder of its own"
        )
    with scratch_scope(stored.spark):
        messages = stage(_compute_message_metrics(feed), spark=stored.spark)
        processed = stored.rows_with(PROCESSED_MESSAGES, messages.select("seq"))
        new_messages = stage_if_expensive(messages.join(processed, "seq", "left_anti"))
        batch_metrics = stage(_aggregate_hourly(new_messages))
        if batch_metrics.isEmpty():
            return stored
        hourly_keys = batch_metrics.select(*_HOURLY_KEYS)
        totals = _aggregate_hourly(
            batch_metrics.unionByName(stored.rows_with(FEED_HEALTH, hourly_keys))
        )
        return stored.warehouse.commit(
            stored.edited(
                [
                    Upsert(FEED_HEALTH, totals, hourly_keys),
                    Upsert(PROCESSED_MESSAGES, new_messages),
                ]
            )
        )


def _compute_message_metrics(feed: DataFrame) -> DataFrame:
    """Return deduplicated messages with their contributions to the hourly metrics."""
    lag = F.when(
        F.expr(IS_CHANGE), millis_between(F.col("commit_time"), F.col("ingest_ts"))
    )
    return (
        classify(
            filter_by_topics(feed), ["seq", "entity", "op", "commit_time", "ingest_ts"]
        )
        .select(
            "seq",
            "entity",
            truncate_to_hour(F.col("ingest_ts")).alias("hour_start"),
            *(
                F.expr(f"if({condition}, 1, 0) as {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ),
            lag.alias("max_lag_ms"),
        )
        .distinct()
    )


def _aggregate_hourly(metrics: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
    return metrics.groupBy(*_HOURLY_KEYS).agg(
        *sums, F.max("max_lag_ms").alias("max_lag_ms")
    )
