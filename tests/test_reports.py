"""Tests for report parameters, static dimensions and report inputs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from starwake.functions.calendar import Calendar
from starwake.functions.status import STATUS_FILTERS, build_status_dimension
from starwake.jobs import reports as jobs
from starwake.plans.report_batch import run_report_requests
from starwake.plans.reports import REPORTS
from starwake.schemas import (
    DIM_CUSTOMER,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    REPORT_REQUESTS,
)
from starwake.sources.tables import ExportedStarSchema
from tests.support.awkward import write_empty_tables
from tests.support.frames import (
    assert_same_rows,
    connect_duckdb,
    frame,
    collect_rows,
    write_file,
)

NOON = datetime(2024, 5, 1, 12)


@pytest.mark.parametrize("report", REPORTS.values(), ids=REPORTS)
def test_direct_report_matches_batch_result_for_every_status_filter(
    spark, awkward_dir, report
):
    star = ExportedStarSchema(spark, awkward_dir)
    filters = [name.title() for name in STATUS_FILTERS]
    requests_df = frame(
        spark,
        REPORT_REQUESTS.schema,
        [(index, report.name, name, 2) for index, name in enumerate(filters)],
    )
    batch_rows = run_report_requests(requests_df, star).orderBy("position").collect()
    output_columns = (
        "delivery_date",
        "status",
        "entity_id",
        "entity_name",
        "quantity",
        "row_count",
    )
    for index, name in enumerate(filters):
        request_rows = (row for row in batch_rows if row.request_id == index)
        expected = [
            tuple(row[column] for column in output_columns if row[column] is not None)
            for row in request_rows
        ]
        assert collect_rows(report.run(star, name, limit=2)) == expected


@pytest.mark.parametrize("status", ["", " open", "cancelled", "open' or '1'='1"])
def test_unknown_status_error_lists_allowed_values(spark, awkward_dir, status):
    with pytest.raises(
        ValueError, match="open, closed, PENDING, PROCESSING, REPROCESSING, COMPLETED"
    ):
        jobs.report_items_by_product(spark, awkward_dir, status)


@pytest.mark.parametrize("limit", [0, 101, -1, 2.5, True])
@pytest.mark.parametrize(
    "job",
    [
        jobs.report_top_customers,
        jobs.report_top_delivery_dates,
        jobs.top_customers_all_versions,
    ],
)
def test_rejects_invalid_limit(spark, awkward_dir, job, limit):
    with pytest.raises(ValueError, match="from 1 to 100"):
        job(spark, awkward_dir, limit=limit)


def test_orders_on_superseded_customer_version_count_only_in_all_versions_report(
    spark, tmp_path
):
    versions = [
        (1, 7, "Ann", None, True, NOON, NOON, False),
        (2, 7, "Ann Lee", None, True, NOON, None, True),
    ]
    write_file(tmp_path, DIM_CUSTOMER.schema, versions, "wh_dim_customer")
    orders = [
        (order_id, customer_sk, None, None, 1, NOON)
        for order_id, customer_sk in enumerate([1, 1, 2, 99])
    ]
    write_file(tmp_path, FACT_ORDERS.schema, orders, "wh_fact_orders")
    assert collect_rows(jobs.report_top_customers(spark, str(tmp_path))) == [
        (7, "Ann Lee", 1)
    ]
    assert collect_rows(jobs.top_customers_all_versions(spark, str(tmp_path))) == [
        (7, 1, "Ann Lee", 3, 2)
    ]
    assert collect_rows(jobs.report_orders_by_date_status(spark, str(tmp_path))) == []


def test_as_of_timestamp_and_report_date_are_configurable(spark, tmp_path):
    data_dir = write_empty_tables(tmp_path)
    write_file(
        tmp_path,
        DIM_CUSTOMER.schema,
        [(1, 7, "Ann", None, True, NOON, None, True)],
        "wh_dim_customer",
    )
    orders = [
        (date_key, 1, None, date_key, 1, NOON)
        for date_key in (20240228, 20240230, 20240301)
    ]
    write_file(tmp_path, FACT_ORDERS.schema, orders, "wh_fact_orders")
    assert jobs.customers_as_of(spark, data_dir, NOON).count() == 1
    assert jobs.customers_as_of(
        spark, data_dir, NOON - timedelta(milliseconds=1)
    ).isEmpty()
    overdue_df = jobs.overdue_open_orders(spark, data_dir, date(2024, 3, 1))
    assert collect_rows(overdue_df) == [
        (20240228, "PENDING", date(2024, 2, 28), 2, 7, "Ann", 0, 0)
    ]


def test_capped_scan_returns_unmodified_rows(spark, awkward_dir):
    all_rows = (
        connect_duckdb(awkward_dir).sql(f"from wh_{FACT_ORDER_ITEMS.name}").fetchall()
    )
    assert_same_rows(jobs.capped_table_scan(spark, awkward_dir), all_rows)
    capped_rows = set(collect_rows(jobs.capped_table_scan(spark, awkward_dir, cap=9)))
    assert len(capped_rows) == 9 and capped_rows < set(all_rows)
    with pytest.raises(ValueError, match="dim_date"):
        jobs.capped_table_scan(spark, awkward_dir, table="../elsewhere")


def test_date_dimension_rows_and_range_validation(spark):
    def build_expected_row(day: date) -> tuple:
        date_parts = (
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.isocalendar().week,
            day.day,
        )
        return (
            int(f"{day:%Y%m%d}"),
            day,
            *date_parts,
            day.isoweekday() % 7,
            f"{day:%A}",
            day.isoweekday() > 5,
        )

    assert_same_rows(
        Calendar().dimension(spark),
        (build_expected_row(date(2020, 1, 1) + timedelta(day)) for day in range(4018)),
    )
    with pytest.raises(ValueError):
        Calendar(date(2021, 1, 1), date(2020, 1, 1))


def test_status_dimension_rows(spark):
    expected = [
        (1, "PENDING", True),
        (2, "PROCESSING", True),
        (3, "REPROCESSING", True),
        (4, "COMPLETED", False),
    ]
    assert collect_rows(build_status_dimension(spark)) == expected
