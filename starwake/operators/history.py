"""Skew-resistant window functions over the ordered rows of each key.

A plain window puts all rows of a key in one task, and one product may be a third of the feed. This module
samples the data to find hot keys and the boundaries at which to split them into slices. The window runs
per key and slice, and a summary with one row per slice carries values across slice boundaries.
The result is independent of the boundaries, so sampling only affects how well the tasks are balanced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starwake.operators.slicing import Slicing
from starwake.runtime.scratch import stage
from starwake.runtime.sizing import is_small

_SLICE_COLUMN = "_slice"

_last_non_null = partial(F.last, ignorenulls=True)


@dataclass(frozen=True)
class History:
    """Rows partitioned by `key` and sorted by `order`. Each window method adds one column from SQL expressions."""

    frame: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    slicing: Slicing | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        tiebreaker: str = "0",
    ) -> History:
        """Build a history from `df`, which is scanned more than once unless it is small.

        Keys must not be null. Rows that tie on `order` stay in one slice unless `tiebreaker` distinguishes them.
        """
        slicing = None if is_small(df) else Slicing.of(df, key, [*order, tiebreaker])
        frame = df.withColumn(_SLICE_COLUMN, slicing.number) if slicing else df
        return cls(frame, tuple(key), tuple(order), slicing)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE_COLUMN) if self.slicing else self.frame

    def where(self, condition: str) -> History:
        """Filter the rows. Partitioning is preserved, so subsequent windows need no shuffle."""
        return replace(self, frame=self.frame.where(condition))

    def previous(self, name: str, *columns: str) -> History:
        """Add a struct of `columns` from the previous row (lag); null on a key's first row."""
        return self._neighbour(name, columns, ahead=False)

    def following(self, name: str, *columns: str) -> History:
        """Add a struct of `columns` from the next row (lead); null on a key's last row."""
        return self._neighbour(name, columns, ahead=True)

    def nearest(self, name: str, value: str, ahead: bool = False) -> History:
        """Add the nearest non-null `value` from the preceding rows, or from the following rows if `ahead`."""
        window_expr = _last_non_null(F.expr(value)).over(self._rows_passed(ahead))
        return self._add(
            name,
            window_expr,
            value,
            self._edge(ahead),
            _last_non_null,
            F.coalesce,
            ahead,
        )

    def greatest(self, name: str, value: str, ahead: bool = False) -> History:
        """Add the maximum `value` over the preceding rows, or over the following rows if `ahead`."""
        window_expr = F.max(F.expr(value)).over(self._rows_passed(ahead))
        return self._add(name, window_expr, value, F.max, F.max, F.greatest, ahead)

    def least(self, name: str, value: str, ahead: bool = False) -> History:
        """Add the minimum `value` over the preceding rows, or over the following rows if `ahead`."""
        window_expr = F.min(F.expr(value)).over(self._rows_passed(ahead))
        return self._add(name, window_expr, value, F.min, F.min, F.least, ahead)

    @property
    def _groups(self) -> list[str]:
        return [*self.key, _SLICE_COLUMN] if self.slicing else [*self.key]

    def _rows_passed(self, ahead: bool) -> WindowSpec:
        return _ordered_window(self._groups, self.order, ahead).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def _edge(self, ahead: bool) -> Callable[[Column], Column]:
        """Return an aggregate function that takes the value from a slice's last row, or its first if `ahead`."""
        return lambda value: (F.min_by if ahead else F.max_by)(
            value, F.struct(*self.order)
        )

    def _neighbour(self, name: str, columns: Sequence[str], ahead: bool) -> History:
        value = f"struct({', '.join(columns)})"
        window = (
            f"partition by {', '.join(self._groups)} order by {', '.join(self.order)}"
        )
        window_expr = F.expr(f"{'lead' if ahead else 'lag'}({value}) over ({window})")
        return self._add(
            name,
            window_expr,
            value,
            self._edge(ahead),
            _last_non_null,
            F.coalesce,
            ahead,
        )

    def _add(
        self,
        name: str,
        window_expr: Column,
        value: str,
        slice_agg: Callable,
        running_agg: Callable,
        combine: Callable,
        ahead: bool,
    ) -> History:
        """Add the per-slice `window_expr`, combined with a running aggregate of earlier slices (later if `ahead`)."""
        frame = self.frame.withColumn(name, window_expr)
        if not self.slicing:
            return replace(self, frame=frame)

        slice_window = _ordered_window(self.key, [_SLICE_COLUMN], ahead)
        step, end_slice = (
            (-1, self.slicing.first_number) if ahead else (1, self.slicing.last_number)
        )
        # A slice without non-null values has no summary, so each summary is carried up to the next slice that has one.
        carry_until = F.coalesce(
            F.lead(_SLICE_COLUMN).over(slice_window), end_slice + step
        )
        carryover = (
            self.frame.where(self.slicing.is_long & F.isnotnull(F.expr(value)))
            .groupBy(*self._groups)
            .agg(slice_agg(F.expr(value)).alias("_summary"))
            .withColumns(
                {
                    "_carried": running_agg(F.col("_summary")).over(slice_window),
                    "_reach": carry_until,
                }
            )
            .select(
                *self.key,
                "_carried",
                F.expr(
                    f"explode(sequence({_SLICE_COLUMN} + {step}, _reach)) as {_SLICE_COLUMN}"
                ),
            )
        )
        # Stage so that the plan doesn't double with every step. The broadcast has one row per slice, bounded by MAX_SLICES.
        joined = frame.join(F.broadcast(stage(carryover)), self._groups, "left")
        return replace(
            self,
            frame=joined.withColumn(name, combine(name, "_carried")).drop("_carried"),
        )


def _ordered_window(
    partition_by: Sequence[str], order: Sequence[str], ahead: bool
) -> WindowSpec:
    # Look ahead by sorting in descending order, because Spark recomputes a shrinking window frame for every row.
    return Window.partitionBy(*partition_by).orderBy(
        *map(F.desc if ahead else F.asc, order)
    )
