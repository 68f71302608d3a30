"""Binary search over a list of values known at query planning time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_bounds_at_or_below(
    value: Column, json_bounds: Sequence[str], data_type: str
) -> Column:
    """Count the JSON-encoded bounds that are less than or equal to `value`."""
    sorted_bounds = F.sort_array(
        F.from_json(F.lit(f"[{','.join(json_bounds)}]"), f"array<{data_type}>")
    )
    step_sizes = F.lit(
        [2**power for power in reversed(range(len(json_bounds).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance_index(index: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_bounds, index + step - 1) <= target, index + step
            ).otherwise(index)

        return F.aggregate(step_sizes, F.lit(0), advance_index)

    # Wrap the value in a single-element array so it is evaluated once rather than at every search step.
    return F.transform(F.array(value), binary_search)[0]
