"""Forecast daily new orders using a linear trend with multiplicative day-of-week seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.functions.times import date_literal

BASELINE_DAYS = 28


def forecast_orders(
    orders: DataFrame, train_from: date, train_to: date, horizon: int
) -> DataFrame:
    """Return the actual count, a flat baseline and the forecast for each of the `horizon` days after `train_to`.

    Only the daily aggregation scans the orders. The model is fitted on one row per day, using training days only.
    """
    train_days = (train_to - train_from).days + 1
    if train_days < BASELINE_DAYS or horizon < 1:
        raise ValueError(
            f"a forecast needs at least {BASELINE_DAYS} training days and a horizon of at least 1"
        )
    start_date = date_literal(train_from)
    daily_counts = (
        orders.where(
            F.col("order_date").between(
                start_date, F.date_add(start_date, train_days + horizon - 1)
            )
        )
        .groupBy(F.datediff("order_date", start_date).alias("day"))
        .count()
    )
    day_spine = orders.sparkSession.range(
        train_days + horizon, numPartitions=1
    ).selectExpr("cast(id as int) as day")
    weekday_window = "over (partition by day % 7)"
    return (
        day_spine.join(daily_counts, "day", "left")
        .selectExpr("day", "coalesce(count, 0) as actual_count")
        .selectExpr(
            "*",
            f"if(day < {train_days}, day, null) as x",
            f"if(day < {train_days}, actual_count, null) as y",
        )
        # Center by day of week so that a partial week at either end cannot bias the slope.
        .selectExpr(
            "*",
            f"x - avg(x) {weekday_window} as dx",
            f"y - avg(y) {weekday_window} as dy",
        )
        .selectExpr(
            "*",
            "greatest(avg(y) over () + regr_slope(dy, dx) over () * (day - avg(x) over ()), 0) as trend",
        )
        .selectExpr(
            "*",
            f"avg(if(day >= {train_days - BASELINE_DAYS}, y, null)) over () as baseline_count",
            f"try_divide(sum(y) {weekday_window}, sum(if(x is null, null, trend)) {weekday_window}) as factor",
        )
        .where("x is null")
        .select(
            F.date_add(start_date, "day").alias("order_date"),
            "actual_count",
            "baseline_count",
            F.expr("trend * coalesce(factor, 1) as forecast_count"),
        )
    )
