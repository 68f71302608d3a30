"""Declarative data-quality checks, evaluated on every row of a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, fields
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.operators.joins import union_by_name


@dataclass(frozen=True)
class Expectation:
    """A single-column check that passes if the fraction of checked rows that are valid is at least `mostly`.

    Only NotNull checks null values; all other expectations skip them.
    """

    kind: ClassVar[str]

    column: str
    _: KW_ONLY
    mostly: float = 1.0

    def __post_init__(self) -> None:
        if not 0 <= self.mostly <= 1:
            raise ValueError(f"mostly must be a share from 0 to 1, not {self.mostly}")

    @property
    def parameters(self) -> str:
        """The non-default parameters, formatted for failure reports."""
        field_values = ((field, getattr(self, field.name)) for field in fields(self))
        return ", ".join(
            f"{field.name}={value!r}"
            for field, value in field_values
            if value != field.default
        )

    def offends(self) -> Column:
        """Return a predicate that is true for rows violating the expectation. Only row-level checks implement this."""
        raise NotImplementedError


@dataclass(frozen=True)
class NotNull(Expectation):
    kind = "not_null"

    def offends(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class Unique(Expectation):
    """Expect unique values in the rows matching the SQL filter `among`. Every occurrence of a duplicate fails."""

    kind = "unique"

    among: str = "true"


@dataclass(frozen=True)
class InSet(Expectation):
    kind = "in_set"

    values: tuple

    def offends(self) -> Column:
        return F.isnotnull(self.column) & ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Between(Expectation):
    """Expect values between `low` and `high`. Each bound is optional, and inclusive unless marked strict."""

    kind = "between"

    low: object = None
    high: object = None
    strict_low: bool = False
    strict_high: bool = False

    def offends(self) -> Column:
        value = F.col(self.column)
        too_low = value <= self.low if self.strict_low else value < self.low
        too_high = value >= self.high if self.strict_high else value > self.high
        return too_low | too_high


@dataclass(frozen=True)
class MaxLength(Expectation):
    """Expect strings of at most `length` code points."""

    kind = "max_length"

    length: int

    def offends(self) -> Column:
        return F.length(self.column) > self.length


def evaluate_expectations(df: DataFrame, suite: Sequence[Expectation]) -> DataFrame:
    """Return one row per expectation with its counts and `success` flag. Failed checks are reported, not raised.

    All row-level checks share a single scan; each uniqueness check shuffles its column.
    """
    row_checks = [check for check in suite if not isinstance(check, Unique)]
    counts = [
        _count_duplicates(df, check) for check in suite if isinstance(check, Unique)
    ]
    if row_checks:
        counts.append(_count_violations(df, row_checks))
    return union_by_name(counts).selectExpr(
        "* except (tolerance)",
        "try_divide(unexpected_count, checked_count) as unexpected_ratio",
        "unexpected_count <= tolerance * checked_count as success",
    )


def _count_violations(df: DataFrame, checks: Sequence[Expectation]) -> DataFrame:
    flagged = df.withColumns(
        {f"_offends_{index}": check.offends() for index, check in enumerate(checks)}
    )
    result_exprs = (
        _result_struct(
            check,
            elements="count(*)",
            checked=(
                "count(*)" if isinstance(check, NotNull) else f"count({check.column})"
            ),
            unexpected=f"count_if(_offends_{index})",
            longest=(
                f"max(length({check.column}))"
                if isinstance(check, MaxLength)
                else "null"
            ),
        )
        for index, check in enumerate(checks)
    )
    return flagged.selectExpr(f"inline(array({', '.join(result_exprs)}))")


def _count_duplicates(df: DataFrame, check: Unique) -> DataFrame:
    def count_where(condition: str) -> str:
        return f"coalesce(sum(occurrences) filter (where {condition}), 0)"

    value_counts = (
        df.where(check.among)
        .groupBy(F.col(check.column).alias("value"))
        .agg(F.count("*").alias("occurrences"))
    )
    result_expr = _result_struct(
        check,
        elements=count_where("true"),
        checked=count_where("value is not null"),
        unexpected=count_where("value is not null and occurrences > 1"),
    )
    return value_counts.selectExpr(f"inline(array({result_expr}))")


def _result_struct(
    check: Expectation,
    elements: str,
    checked: str,
    unexpected: str,
    longest: str = "null",
) -> str:
    parameters = check.parameters.replace("\\", "\\\\").replace("'", "\\'")
    # Use a decimal tolerance so that a failure rate of exactly 1% still passes mostly=0.99.
    return f"""struct(
        '{check.column}' as column_name, '{check.kind}' as expectation, '{parameters}' as parameters,
        {elements} as element_count, {checked} as checked_count, {unexpected} as unexpected_count,
        cast({longest} as int) as longest, cast({1 - Decimal(str(check.mostly))} as decimal(13,12)) as tolerance)"""
