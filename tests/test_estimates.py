"""Test sketch estimates against exact results, and predictions against holdout data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starwake.jobs import feed as feed_jobs
from starwake.jobs import orders as order_jobs
from starwake.jobs import reports as report_jobs
from starwake.plans.feed_audit import find_hot_keys
from starwake.plans.forecast import forecast_orders
from starwake.plans.lateness import build_order_outcomes
from starwake.schemas import CHANGE_FEED, ORDERS, topic_of
from starwake.sources.feed import changes
from starwake.sources.tables import read_feed
from tests.support.frames import (
    assert_same_rows,
    connect_duckdb,
    frame,
    collect_rows,
    write_file,
)
from tests.support.messages import FeedBuilder, days, make_feed_df


@pytest.fixture(params=["large", "awkward"])
def any_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def assert_within_rank_error(
    estimates, probabilities, values, rank_error: float
) -> None:
    values, count = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        low = max(math.floor((probability - rank_error) * count), 1)
        high = min(math.ceil((probability + rank_error) * count) + 1, count)
        assert values[low - 1] <= estimate <= values[high - 1]


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    exact = connect_duckdb(any_dir).sql(
        """select coalesce(month, 'all'), count(*), count(distinct order_id), count(distinct customer_id),
            count(distinct product_id)
        from (select *, strftime(try_strptime(delivery_date_sk::text, '%Y%m%d'), '%Y-%m') as month
            from wh_fact_order_items)
        left join wh_dim_customer using (customer_sk) left join wh_dim_product using (product_sk)
        where month between '2020-01' and '2030-12' group by rollup (month) order by 1"""
    )
    estimated = sorted(
        collect_rows(report_jobs.approx_distinct_by_delivery_month(spark, any_dir))
    )
    for estimate, expected in zip(estimated, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_line_value_quantiles_are_within_rank_error(spark, any_dir):
    exact = connect_duckdb(any_dir).sql(
        """select ['PENDING', 'PROCESSING', 'REPROCESSING', 'COMPLETED'][status_sk], list(quantity * unity_price)
        from wh_fact_order_items where status_sk between 1 and 4 and quantity * unity_price is not null group by 1"""
    )
    values_by_status = dict(exact.fetchall())
    estimated = collect_rows(report_jobs.approx_line_value_quantiles(spark, any_dir))
    assert {status: count for status, count, *_ in estimated} == {
        status: len(values) for status, values in values_by_status.items()
    }
    for status, _, *quantiles in estimated:
        assert_within_rank_error(
            quantiles,
            (0.5, 0.9, 0.99),
            [float(value) for value in values_by_status[status]],
            0.002,
        )


def test_lag_quantiles_are_within_rank_error(spark, any_dir):
    lags = {}
    for change in changes(
        read_feed(spark, any_dir), ["entity", "op", "commit_time", "ingest_ts"]
    ).collect():
        if change.op != "r":
            lag_ms = (change.ingest_ts - change.commit_time) // timedelta(
                milliseconds=1
            )
            lags.setdefault((change.entity, change.ingest_ts.date()), []).append(lag_ms)
    estimated = collect_rows(feed_jobs.approx_feed_lag(spark, any_dir))
    assert_same_rows(
        (row[:4] for row in estimated),
        ((*key, len(values), max(values)) for key, values in lags.items()),
    )
    for row in estimated:
        assert_within_rank_error(row[4:], (0.5, 0.95, 0.99), lags[row[:2]], 0.005)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """case when id % 3 = 0 then 'third' when id % 300 in (1, 4, 7) then 'just_hot' when id % 300 = 10 then 'warm'
        else cast(id as string) end"""
    keyed_df = spark.range(600_000).selectExpr(
        f"'{topic_of(ORDERS)}' as topic", f"{key_expr} as msg_key"
    )
    ignored_df = frame(
        spark,
        "topic string, msg_key string",
        [(topic_of(ORDERS), None), ("heartbeat", "third")],
    )
    hot_keys = find_hot_keys(keyed_df.union(ignored_df)).collect()
    assert {row.topic_rows for row in hot_keys} == {600_000}
    assert {row.msg_key: row.approx_rows for row in hot_keys} == pytest.approx(
        {"third": 200_000, "just_hot": 6_000}, abs=600
    )


def test_forecast_beats_flat_baseline_on_holdout(spark, data_root):
    result = order_jobs.daily_order_forecast(spark, str(data_root / "sf0.1")).collect()
    daily_counts = Counter(
        day
        for (day,) in connect_duckdb(str(data_root / "sf0.1"))
        .sql("select order_date from src_orders")
        .fetchall()
    )
    holdout_dates = [date(2024, 12, 4) + timedelta(day) for day in range(28)]
    assert_same_rows(
        ((row.order_date, row.actual_count) for row in result),
        ((day, daily_counts[day]) for day in holdout_dates),
    )
    assert {row.baseline_count for row in result} == {
        sum(daily_counts[day - timedelta(28)] for day in holdout_dates) / 28
    }
    forecast_error, baseline_error = (
        sum(abs(row[name] - row.actual_count) for row in result)
        for name in ("forecast_count", "baseline_count")
    )
    assert forecast_error <= 0.6 * baseline_error


@pytest.mark.parametrize("week", [(0,) * 7, (5, 4, 4, 4, 3, 0, 1)])
def test_forecast_reproduces_weekly_seasonality_without_holdout_leakage(spark, week):
    monday = date(2024, 1, 1)
    history = [
        (monday + timedelta(day),) for day in range(31) for _ in range(week[day % 7])
    ]
    orders_df = frame(
        spark,
        "order_date date",
        history + [(date(2024, 2, 2),)] * 500 + [(None,), (date(1, 1, 1),)],
    )
    result = (
        forecast_orders(orders_df, monday, date(2024, 1, 31), 7)
        .orderBy("order_date")
        .collect()
    )
    assert [row.forecast_count for row in result] == pytest.approx(
        [week[day % 7] for day in range(31, 38)]
    )


def test_lateness_model_ranks_holdout_orders_and_can_be_reloaded(
    spark, data_root, tmp_path
):
    input_dir = str(data_root / "sf0.1")
    model_path = str(tmp_path / "model")
    scored_df = order_jobs.late_completion_model(
        spark, input_dir, model_path
    ).withColumn("label", F.col("was_late").cast("double"))
    count, actual_late_rate, predicted_late_rate = scored_df.agg(
        F.count("*"), F.avg("label"), F.avg("late_probability")
    ).first()
    assert count > 1000
    assert predicted_late_rate == pytest.approx(actual_late_rate, abs=0.05)
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="late_probability").evaluate(
            scored_df
        )
        >= 0.6
    )

    assert_same_rows(
        order_jobs.late_completion_model(spark, input_dir, saved_model=model_path),
        collect_rows(scored_df.drop("label")),
    )


def test_order_is_late_unless_completed_by_original_delivery_date(spark):
    feed, today = FeedBuilder(), days("2025-03-08")
    for order_id, delivery_date in ((1, today), (2, today - 1), (3, today), (4, None)):
        feed.order(order_id, op="c", order_date=today, delivery_date=delivery_date)
    feed.order(1, status="COMPLETED")
    feed.order(2, status="COMPLETED", op="c", order_date=today, delivery_date=today + 5)
    feed.line(1, order_id=3, op="c")
    feed.line(1, order_id=3)
    outcomes_df = build_order_outcomes(make_feed_df(spark, feed * 2)).select(
        "order_id", "line_count", "was_late"
    )
    assert_same_rows(outcomes_df, [(1, 0, False), (2, 0, True), (3, 1, True)])


def test_lateness_model_predicts_fifty_percent_without_training_data(spark, tmp_path):
    feed = FeedBuilder()
    feed.order(
        1,
        customer_id=None,
        op="c",
        order_date=days("2025-05-02"),
        delivery_date=days("2025-05-12"),
    )
    write_file(tmp_path, CHANGE_FEED.schema, feed, CHANGE_FEED.name)
    assert collect_rows(order_jobs.late_completion_model(spark, str(tmp_path))) == [
        (1, True, pytest.approx(0.5))
    ]
