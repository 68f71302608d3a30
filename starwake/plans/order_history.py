"""Order history metrics derived from the change feed, since the fact table only keeps the latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.status import STATUS_CODES, STATUSES
from starwake.functions.times import epoch_millis
from starwake.operators.history import History
from starwake.operators.joins import latest_by_key
from starwake.runtime.scratch import stage_if_expensive
from starwake.schemas import ORDERS
from starwake.sources.feed import changes


def summarize_status_transitions(feed: DataFrame) -> DataFrame:
    """Count order transitions between each pair of statuses and aggregate the time spent in the prior status."""
    status_events = (
        _get_after_images(feed, "status")
        .where(F.col("status").isin(*STATUS_CODES))
        .select(
            "order_id",
            "seq",
            "status",
            epoch_millis(F.col("commit_time")).alias("at_ms"),
        )
    )
    return (
        History.of(stage_if_expensive(status_events), ["order_id"], ["seq"])
        .previous("last_seen", "status")
        .where("last_seen.status is distinct from status")
        .previous("origin", "status", "at_ms")
        .rows.where("origin is not null")
        .selectExpr(
            "order_id",
            "origin.status as from_status",
            "status as to_status",
            "at_ms - origin.at_ms as wait_ms",
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("wait_ms").alias("total_wait_ms"),
            F.max("wait_ms").alias("max_wait_ms"),
        )
    )


def compute_completion_times(feed: DataFrame) -> DataFrame:
    """Compare the first completion time with the original delivery date for each order created in the feed."""
    is_rescheduled = (
        "was_created and delivery_date is distinct from previous.delivery_date"
    )
    return (
        History.of(
            stage_if_expensive(
                _get_after_images(feed, "op", "status", "delivery_date")
            ),
            ["order_id"],
            ["seq"],
        )
        .greatest("was_created", "op = 'c'")
        .previous("previous", "delivery_date")
        .rows.where("was_created or op = 'c'")
        .groupBy("order_id")
        .agg(
            F.expr("min_by(commit_time, seq) as created_at"),
            F.expr("min_by(delivery_date, seq) as promised_date"),
            F.expr(
                "min_by(commit_time, seq) filter (where status = 'COMPLETED') as completed_at"
            ),
            F.expr(f"count_if({is_rescheduled}) as reschedule_count"),
            F.expr("any(status <=> 'REPROCESSING') as was_reprocessed"),
        )
        .selectExpr(
            "order_id",
            "created_at",
            "promised_date",
            "completed_at",
            "datediff(cast(completed_at as date), promised_date) as days_late",
            "reschedule_count",
            "was_reprocessed",
        )
    )


def compute_daily_status_counts(applied_changes: DataFrame) -> DataFrame:
    """Compute end-of-day order counts per status from the applied order changes.

    To avoid exploding orders across days, each change is treated as a delta between two statuses on one
    day. The counts are running totals of those deltas over a table with one row per day.
    """
    dated_changes = applied_changes.selectExpr(
        "order_id", "cast(ingest_ts as date) as day", "seq", "status_sk"
    )
    count_columns = {
        f"{status.status_code.lower()}_count": status for status in STATUSES
    }
    daily_deltas = (
        History.of(
            stage_if_expensive(
                latest_by_key(dated_changes, ["order_id", "day"], "seq")
            ),
            ["order_id"],
            ["day"],
        )
        .greatest("standing", "struct(seq, status_sk)")
        # A change superseded by a higher seq from an earlier day has no delta, but its day stays in the date range.
        .rows.withColumn(
            "status_sk", F.expr("if(seq < standing.seq, standing.status_sk, status_sk)")
        )
        .groupBy("day")
        .agg(
            *(
                F.expr(
                    f"count_if(status_sk = {key}) - count_if(standing.status_sk = {key}) as {name}"
                )
                for name, (key, _, _) in count_columns.items()
            )
        )
    )
    by_day = Window.orderBy("day")
    unchanged_until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "day")
    totals = daily_deltas.select(
        F.sequence("day", unchanged_until).alias("days"),
        *(F.sum(name).over(by_day).alias(name) for name in count_columns),
    )
    open_count = " + ".join(
        name for name, status in count_columns.items() if status.is_open
    )
    return totals.selectExpr(
        "explode(days) as as_of_date", *count_columns, f"{open_count} as open_count"
    )


def _get_after_images(feed: DataFrame, *columns: str) -> DataFrame:
    decoded = changes(
        feed, ["order_id", "commit_time", "from_after", *columns], [ORDERS]
    )
    return decoded.where("from_after").drop("from_after")
