"""Jobs for order history analysis and forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.functions.times import date_literal
from starwake.plans import order_history
from starwake.plans.forecast import forecast_orders
from starwake.plans.lateness import LatenessModel, build_order_outcomes
from starwake.plans.merge import ORDERS_AND_CUSTOMERS, Merge
from starwake.runtime.scratch import new_scratch_path, stage
from starwake.schemas import ORDERS
from starwake.sources.tables import read_feed, read_source

TRAIN_BEFORE = date(2025, 5, 1)
DUE_BEFORE = date(2025, 7, 1)
HISTORY_FROM = date(2024, 4, 1)
HISTORY_TO = date(2024, 12, 3)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and measure the time spent in the preceding status."""
    return order_history.summarize_status_transitions(read_feed(spark, data_dir))


def order_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each new order's completion time with its originally promised delivery date."""
    return order_history.compute_completion_times(read_feed(spark, data_dir))


def daily_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct end-of-day order counts by status."""
    return order_history.compute_daily_status_counts(
        Merge.of(read_feed(spark, data_dir), ORDERS_AND_CUSTOMERS).applied_orders
    )


def late_completion_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    train_before: date = TRAIN_BEFORE,
    due_before: date = DUE_BEFORE,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict lateness for orders placed since the cutoff, using `saved_model` or training on orders due earlier."""
    order_date = F.col("order_date")
    delivery_date = F.col("delivery_date")
    outcomes = stage(
        build_order_outcomes(read_feed(spark, data_dir)).where(
            delivery_date < date_literal(due_before)
        )
    )
    cutoff = date_literal(train_before)
    if saved_model:
        model = LatenessModel.load(spark, saved_model)
    else:
        model = LatenessModel.train(outcomes.where(delivery_date < cutoff))
        model.save(out or new_scratch_path(spark, "lateness_model"))
    scored = model.score(
        outcomes.where((delivery_date >= cutoff) & (order_date >= cutoff))
    )
    return scored.select("order_id", "was_late", "late_probability")


def daily_order_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = HISTORY_FROM,
    train_to: date = HISTORY_TO,
    horizon: int = 28,
) -> DataFrame:
    """Forecast daily new orders after the training period, alongside actual counts and a constant baseline."""
    return forecast_orders(
        read_source(spark, data_dir, ORDERS), train_from, train_to, horizon
    )
