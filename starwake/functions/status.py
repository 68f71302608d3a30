"""Order statuses and the status filter shared by all reports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Status(NamedTuple):
    status_sk: int
    status_code: str
    is_open: bool


# Order lifecycle statuses and their surrogate keys.
STATUSES = (
    Status(1, "PENDING", True),
    Status(2, "PROCESSING", True),
    Status(3, "REPROCESSING", True),
    Status(4, "COMPLETED", False),
)
STATUS_CODES = tuple(status.status_code for status in STATUSES)

STATUS_FILTERS = {
    "OPEN": [status.status_sk for status in STATUSES if status.is_open],
    "CLOSED": [status.status_sk for status in STATUSES if not status.is_open],
    **{status.status_code: [status.status_sk] for status in STATUSES},
}
DEFAULT_STATUS = "open"


def status_keys(status: str) -> list[int]:
    """Return the surrogate keys matching "open", "closed" or a status code (case-insensitive)."""
    if status.upper() not in STATUS_FILTERS:
        raise ValueError(
            f"unknown status {status!r}: allowed are open, closed, {', '.join(STATUS_CODES)}"
        )
    return STATUS_FILTERS[status.upper()]


def has_status(*statuses: str) -> Column:
    """Return whether `status_sk` matches any filter. Uses an IN list instead of a join to allow predicate pushdown."""
    return F.col("status_sk").isin(
        sorted({key for status in statuses for key in status_keys(status)})
    )


def status_key(code: Column) -> Column:
    """Return the surrogate key for a status code, or null if there is no exact match."""
    return _map_values(
        code, {status.status_code: status.status_sk for status in STATUSES}
    )


def status_code(key: Column) -> Column:
    return _map_values(
        key, {status.status_sk: status.status_code for status in STATUSES}
    )


def is_open(key: Column) -> Column:
    """Return whether a key refers to an open status, or null if the key is unknown."""
    return _map_values(key, {status.status_sk: status.is_open for status in STATUSES})


def build_status_dimension(spark: SparkSession) -> DataFrame:
    key = F.col("id").cast("int")
    return spark.range(1, len(STATUSES) + 1, numPartitions=1).select(
        key.alias("status_sk"),
        status_code(key).alias("status_code"),
        is_open(key).alias("is_open"),
    )


def _map_values(column: Column, mapping: dict) -> Column:
    (first_key, value), *remaining_items = mapping.items()
    case_expr = F.when(column == first_key, value)
    for key, value in remaining_items:
        case_expr = case_expr.when(column == key, value)
    return case_expr
