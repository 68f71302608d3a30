"""Test that every job expressible in SQL returns the same rows as its reference query in DuckDB."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starwake.cli import JOBS
from starwake.jobs.sql import load_statements
from tests.support.frames import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    settings,
)

STATEMENTS = load_statements()
ORDERED_STATEMENTS = {name for name in STATEMENTS if name.startswith("report_")} - {
    "report_request_batch"
}


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def runs(request, spark) -> tuple[str, dict[str, Future]]:
    """Return an input directory and the selected jobs' results for it. Edge-case tables use the large-input plans.

    The jobs run concurrently because a single job would leave most cores idle.
    """
    input_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(name: str) -> tuple[list[str], list[tuple]]:
        result_df = JOBS[name](spark, input_dir)
        return result_df.columns, collect_rows(result_df)

    with settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "awkward_dir" else {}
    ), ThreadPoolExecutor(5) as pool:
        return input_dir, {
            name: pool.submit(run_job, name) for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(runs, empty_dir, name):
    input_dir, futures = runs
    (columns, rows), expected = futures[name].result(), connect_duckdb(
        input_dir
    ).execute(STATEMENTS[name])
    assert columns == [column[0] for column in expected.description]
    expected_rows = expected.fetchall()
    assert expected_rows or input_dir == empty_dir
    assert_same_rows(rows, expected_rows)
    assert name not in ORDERED_STATEMENTS or rows == expected_rows
