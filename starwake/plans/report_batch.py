"""Batch report execution: run all four reports, or a table of report requests, into a single result."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.status import DEFAULT_STATUS, STATUS_FILTERS, has_status
from starwake.operators.joins import lookup_join, union_by_name
from starwake.operators.numbering import add_row_numbers
from starwake.plans.reports import (
    DEFAULT_LIMIT,
    MAX_LIMIT,
    REPORTS,
    Report,
    check_limit,
)
from starwake.sources.tables import Star

# The output schema shared by all reports, and the mapping from report columns to it.
_RESPONSE_COLUMNS = (
    "delivery_date",
    "status",
    "entity_id",
    "entity_name",
    "row_count",
    "quantity",
)
_COLUMN_RENAMES = {
    "product_id": "entity_id",
    "customer_id": "entity_id",
    "product_name": "entity_name",
    "customer_name": "entity_name",
    "order_count": "row_count",
    "item_count": "row_count",
    "pending_quantity": "quantity",
}


def run_all_reports(
    star: Star, status: str = DEFAULT_STATUS, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the union of all four reports, with each row's report name and position in that report."""
    responses = _build_responses(
        lambda report: report.figures(star, [status]), [status], check_limit(limit)
    )
    return responses.select("report_name", "position", *_RESPONSE_COLUMNS)


def run_report_requests(
    requests: DataFrame,
    star: Star,
    get_aggregates: Callable[[Report, Star], DataFrame] = Report.figures,
) -> DataFrame:
    """Return the report rows for each valid request, and one row with the rejection reason for each invalid one.

    There are only six status filters, so each report is computed once for all of them and the requests
    are joined to the results. The number of fact table scans is independent of the number of requests,
    and is zero if `get_aggregates` returns materialized aggregates.
    """
    is_limited = F.col("report_name").isin(
        [report.name for report in REPORTS.values() if report.is_limited]
    )
    validated = requests.select(
        "request_id",
        "report_name",
        F.upper(F.coalesce("status_filter", F.lit(DEFAULT_STATUS))).alias(
            "status_filter"
        ),
        F.when(is_limited, F.coalesce("row_limit", F.lit(DEFAULT_LIMIT))).alias(
            "row_limit"
        ),
    ).withColumn(
        "outcome",
        F.when(~F.col("report_name").isin(*REPORTS), "unknown_report")
        .when(~F.col("row_limit").between(1, MAX_LIMIT), "bad_limit")
        .when(~F.col("status_filter").isin(*STATUS_FILTERS), "bad_status")
        .otherwise("ok"),
    )
    responses = _build_responses(
        lambda report: get_aggregates(report, star), list(STATUS_FILTERS), MAX_LIMIT
    )
    joined = lookup_join(
        validated.where("outcome = 'ok'"),
        responses,
        ["report_name", "status_filter"],
        "inner",
    )
    rejected = validated.where("outcome != 'ok'").withColumn("position", F.lit(0))
    results = union_by_name(
        [joined.where("row_limit is null or position <= row_limit"), rejected]
    )
    return results.select("request_id", "outcome", "position", *_RESPONSE_COLUMNS)


def _build_responses(
    get_aggregates: Callable[[Report], DataFrame], filters: Sequence[str], limit: int
) -> DataFrame:
    return union_by_name(
        _rank_and_limit(
            report,
            _apply_status_filters(report, get_aggregates(report), filters),
            limit,
        )
        .withColumnsRenamed(_COLUMN_RENAMES)
        .withColumn("report_name", F.lit(report.name))
        for report in REPORTS.values()
    )


def _apply_status_filters(
    report: Report, aggregates: DataFrame, filters: Sequence[str]
) -> DataFrame:
    """Roll up per-status aggregates into report rows for each status filter."""
    matches = F.array_compact(
        F.array(*(F.when(has_status(name), name) for name in filters))
    )
    return report.add_up(
        aggregates.withColumn("status_filter", F.explode(matches)),
        ["status_filter", *report.labels],
    )


def _rank_and_limit(report: Report, df: DataFrame, limit: int) -> DataFrame:
    if report.dimension and not report.is_limited:
        return add_row_numbers(df, report.order, groups=["status_filter"])
    # Window partition size is bounded by either the calendar or the limit, which Spark applies before the shuffle.
    ranked = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("status_filter").orderBy(*report.order)),
    )
    return ranked.where(F.col("position") <= limit) if report.is_limited else ranked
