"""The four business reports.

Each report aggregates its fact table by surrogate key before looking up names and dates. This reduces a
hot customer or product key to one row before any shuffle, avoids joining individual fact rows, and lets
the aggregates be maintained incrementally by adding and subtracting deltas.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.status import (
    DEFAULT_STATUS,
    STATUS_FILTERS,
    has_status,
    status_code,
)
from starwake.schemas import (
    CUSTOMER,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    PRODUCT,
    Dimension,
    Table,
)
from starwake.sources.tables import Star

# Default and maximum row limits for top-N reports.
DEFAULT_LIMIT = 3
MAX_LIMIT = 100


def check_limit(limit: int) -> int:
    if (
        isinstance(limit, bool)
        or not isinstance(limit, int)
        or not 1 <= limit <= MAX_LIMIT
    ):
        raise ValueError(
            f"limit must be a whole number from 1 to {MAX_LIMIT}, not {limit!r}"
        )
    return limit


@dataclass(frozen=True)
class Report:
    """An additive aggregation over a fact table.

    `measures` maps each output column to the SQL expression to sum. Facts are grouped by `keys` and displayed
    with `labels`, which come from the current versions of `dimension`, or from the calendar if it is None.
    """

    name: str
    fact: Table
    keys: tuple[str, ...]
    labels: tuple[str, ...]
    measures: Mapping[str, str]
    dimension: Dimension | None = None
    ranked_by: str | None = None
    is_limited: bool = False

    def run(
        self, star: Star, status: str = DEFAULT_STATUS, limit: int = DEFAULT_LIMIT
    ) -> DataFrame:
        """Return the sorted report for facts matching `status`. `limit` applies only to the two top-N reports."""
        labeled = self.named(
            self.tally(star.table(self.fact).where(has_status(status))), star
        )
        # Re-aggregate dimension reports: a date has one key, but a natural key may have several current versions.
        return self.arranged(
            self.add_up(labeled, self.labels) if self.dimension else labeled, limit
        )

    def tally(self, facts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
        sums = (
            F.expr(f"sum({expr}) as {name}") for name, expr in self.measures.items()
        )
        return facts.groupBy(*dict.fromkeys((*group_by, *self.keys))).agg(*sums)

    def add_up(self, aggregates: DataFrame, group_by: Sequence[str]) -> DataFrame:
        return aggregates.groupBy(*group_by).agg(
            *(F.sum(name).alias(name) for name in self.measures)
        )

    def named(
        self, aggregates: DataFrame, star: Star, current_df: DataFrame | None = None
    ) -> DataFrame:
        """Add label columns, dropping rows that reference a superseded version or a date outside the calendar.

        Pass the current versions that the aggregates may reference as `current_df` to avoid reading the dimension.
        """
        if self.dimension:
            join_key = self.dimension.surrogate_key
            current_df = (
                star.table(self.dimension.table).where("is_current")
                if current_df is None
                else current_df
            )
            return aggregates.join(current_df.select(join_key, *self.labels), join_key)
        labels = {
            "delivery_date": star.calendar.day(F.col("delivery_date_sk")).cast(
                "string"
            ),
            "status": status_code(F.col("status_sk")),
        }
        return aggregates.withColumns(
            {name: labels[name] for name in self.labels}
        ).where("delivery_date is not null")

    def figures(
        self, star: Star, statuses: Sequence[str] = tuple(STATUS_FILTERS)
    ) -> DataFrame:
        """Return labeled aggregates per key and status, which roll up to the report for any filter in `statuses`."""
        return self.named(
            self.tally(
                star.table(self.fact).where(has_status(*statuses)), self.status_keys
            ),
            star,
        )

    def arranged(self, df: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
        sorted_df = df.select(*self.labels, *self.measures).orderBy(*self.order)
        return sorted_df.limit(check_limit(limit)) if self.is_limited else sorted_df

    @property
    def status_keys(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*self.keys, "status_sk")))

    @property
    def order(self) -> list[Column]:
        """The sort order: `ranked_by` descending if set, then the labels ascending as tiebreakers."""
        return [
            *([F.desc(self.ranked_by)] if self.ranked_by else []),
            *map(F.asc, self.labels),
        ]


ORDERS_BY_DATE_STATUS = Report(
    "orders",
    FACT_ORDERS,
    keys=("delivery_date_sk", "status_sk"),
    labels=("delivery_date", "status"),
    measures={"order_count": "1"},
)

TOP_DELIVERY_DATES = Report(
    "top",
    FACT_ORDERS,
    keys=("delivery_date_sk",),
    labels=("delivery_date",),
    measures={"order_count": "1"},
    ranked_by="order_count",
    is_limited=True,
)

ITEMS_BY_PRODUCT = Report(
    "product",
    FACT_ORDER_ITEMS,
    keys=("product_sk",),
    labels=("product_id", "product_name"),
    measures={"pending_quantity": "coalesce(quantity, 0)", "item_count": "1"},
    dimension=PRODUCT,
    ranked_by="pending_quantity",
)

# The fact table has one row per order, so the row count equals the distinct order count.
TOP_CUSTOMERS = Report(
    "customers",
    FACT_ORDERS,
    keys=("customer_sk",),
    labels=("customer_id", "customer_name"),
    measures={"order_count": "1"},
    dimension=CUSTOMER,
    ranked_by="order_count",
    is_limited=True,
)

REPORTS = {
    report.name: report
    for report in (
        ORDERS_BY_DATE_STATUS,
        TOP_DELIVERY_DATES,
        ITEMS_BY_PRODUCT,
        TOP_CUSTOMERS,
    )
}


def run_over_all_versions(
    report: Report, star: Star, status: str = DEFAULT_STATUS
) -> DataFrame:
    """Run a customer or product report, including facts that reference superseded versions.

    The result is unsorted and has one row per natural key, labeled with its latest name. `hidden_<measure>`
    is the amount that the standard report excludes.
    """
    natural_key, name_column = report.labels
    surrogate_key = report.dimension.surrogate_key
    aggregates = report.tally(star.table(report.fact).where(has_status(status)))
    return (
        star.table(report.dimension.table)
        .join(aggregates, surrogate_key, "left")
        .groupBy(natural_key)
        .agg(
            F.max_by(name_column, surrogate_key).alias(name_column),
            *(F.sum(measure).alias(measure) for measure in report.measures),
            *(
                F.expr(
                    f"coalesce(sum({measure}) filter (where not is_current), 0) as hidden_{measure}"
                )
                for measure in report.measures
            ),
        )
        .where(F.isnotnull(report.ranked_by))
    )


def rank_top_rows(
    report: Report, df: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top `limit` rows of a report, with `position` as the second column."""
    first_column, *other_columns = df.columns
    position = F.row_number().over(Window.orderBy(*report.order)).alias("position")
    return (
        df.orderBy(*report.order)
        .limit(check_limit(limit))
        .select(first_column, position, *other_columns)
    )
