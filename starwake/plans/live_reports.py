"""Materialized reports, refreshed incrementally in the same commit as the fact tables.

Each report stores labelled aggregates per key and status, so any filter and limit can be served without reading
the fact tables. A load adds the aggregates of the fact files it wrote and subtracts those of the files they
replace. Only keys whose totals changed, or whose dimension version was closed, are looked up and rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starwake.functions.status import DEFAULT_STATUS, has_status
from starwake.operators.joins import union_by_name
from starwake.plans.reports import DEFAULT_LIMIT, REPORTS, Report
from starwake.runtime.scratch import stage
from starwake.runtime.session import run_concurrently
from starwake.schemas import Field, Table
from starwake.sources.warehouse import Upsert, Snapshot


def get_materialized_reports(snapshot: Snapshot) -> list[Report]:
    return [
        report
        for report in REPORTS.values()
        if snapshot.has(get_materialized_table(report))
    ]


def read_materialized_aggregates(report: Report, snapshot: Snapshot) -> DataFrame:
    """Read the result of `Report.figures` as materialized by the latest load."""
    if snapshot.version and report not in get_materialized_reports(snapshot):
        raise ValueError(f"this warehouse does not keep the {report.name} report")
    return snapshot.table(get_materialized_table(report))


def run_materialized_report(
    snapshot: Snapshot,
    report: Report,
    status: str = DEFAULT_STATUS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Compute the same result as `Report.run` from the materialized aggregates."""
    aggregates = read_materialized_aggregates(report, snapshot).where(
        has_status(status)
    )
    return report.arranged(report.add_up(aggregates, report.labels), limit)


def refresh_reports(
    before: Snapshot, after: Snapshot, requested: Sequence[Report] = ()
) -> Snapshot:
    """Return `after` with the `requested` reports, and those already materialized in `before`, up to date."""
    existing_reports = get_materialized_reports(before)
    new_reports = [
        report
        for report in REPORTS.values()
        if report in requested and report not in existing_reports
    ]
    reports_by_signature = {
        _aggregation_signature(report): report for report in existing_reports
    }
    deltas = run_concurrently(
        after.spark,
        (
            partial(_compute_deltas, report, before, after)
            for report in reports_by_signature.values()
        ),
    )
    deltas_by_signature = dict(zip(reports_by_signature, deltas))
    upserts = run_concurrently(
        after.spark,
        (
            partial(
                _build_report_upsert,
                report,
                deltas_by_signature[_aggregation_signature(report)],
                before,
                after,
            )
            for report in existing_reports
        ),
    )
    return after.edited(
        [
            *upserts,
            *(
                Upsert(get_materialized_table(report), report.figures(after))
                for report in new_reports
            ),
        ]
    )


def get_materialized_table(report: Report) -> Table:
    fields = {field.name: field for field in report.fact.fields}
    labels = (
        Field(name, "bigint" if name.endswith("_id") else "string")
        for name in report.labels
    )
    measures = (Field(name, "bigint") for name in report.measures)
    keys = report.status_keys
    return Table(
        f"kept_{report.name}",
        (*map(fields.get, keys), *labels, *measures),
        cluster_by=keys,
    )


def _aggregation_signature(report: Report) -> tuple:
    """Return a key that groups reports differing only in their labels, so they can share one fact scan."""
    return report.fact, report.status_keys, tuple(report.measures.items())


def _any_nonzero_measure_expr(report: Report) -> str:
    return " or ".join(f"{name} != 0" for name in report.measures)


def _compute_deltas(report: Report, before: Snapshot, after: Snapshot) -> DataFrame:
    keys = report.status_keys
    signed_measures = union_by_name(
        snapshot.rows_beyond(other, report.fact).selectExpr(
            *keys,
            *(
                f"{sign}L * {measure_expr} as {name}"
                for name, measure_expr in report.measures.items()
            ),
        )
        for sign, snapshot, other in ((1, after, before), (-1, before, after))
    )
    return stage(
        report.add_up(signed_measures, keys).where(_any_nonzero_measure_expr(report))
    )


def _build_report_upsert(
    report: Report, differences: DataFrame, before: Snapshot, after: Snapshot
) -> Upsert:
    table = get_materialized_table(report)
    keys = report.status_keys
    dimension = report.dimension
    affected_keys = differences.select(table.key)
    if dimension:
        # A closed version never becomes current again, so its aggregates can be deleted permanently.
        affected_keys = affected_keys.union(
            after.rows_beyond(before, dimension.table)
            .where("not is_current")
            .select(table.key)
        )
    existing_rows = stage(before.located(table, affected_keys))
    totals = report.add_up(union_by_name([existing_rows, differences]), keys).where(
        _any_nonzero_measure_expr(report)
    )
    current_versions = (
        after.located(dimension.table, affected_keys, flag="is_current")
        if dimension
        else None
    )
    return Upsert(
        table,
        report.named(totals, after, current_versions),
        existing_rows.select(*keys),
        existing_rows,
    )
