"""Split hot keys, which have too many rows for one task, into ordered slices of roughly equal size."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.search import count_bounds_at_or_below

SLICE_ROWS_CONF = "spark.starwake.sliceRows"
MAX_SLICES = 16_384

_DEFAULT_SLICE_ROWS = 200_000
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Slicing:
    """Column expressions that assign rows to slices.

    For a hot key (`is_long`), the slice `number` increases with the sort order, from the key's
    `first_number` to its `last_number`. It is 0 for all other keys.
    """

    is_long: Column
    number: Column
    first_number: Column
    last_number: Column

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> Slicing | None:
        """Count and sample `df` to choose slice boundaries. Return None if there are no hot keys."""
        key_hash = f"xxhash64({', '.join(key)})"
        order_fields = ", ".join(
            f"{column} as part_{index}" for index, column in enumerate(order)
        )
        position = F.expr(f"struct({key_hash} as key_hash, {order_fields})")
        positions = df.select(position.alias("position"))
        boundaries = sorted(_compute_slice_boundaries(positions))
        if not boundaries:
            return None

        first_slices = {
            hot_key: index + 1
            for index, (hot_key, _) in reversed(list(enumerate(boundaries)))
        }
        last_slices = {
            hot_key: index + 2 for index, (hot_key, _) in enumerate(boundaries)
        }
        is_hot_key = F.expr(
            f"{key_hash} in ({', '.join(f'{hot_key}L' for hot_key in last_slices)})"
        )

        def lookup_slice(slice_by_key: Mapping[int, int]) -> Column:
            return F.from_json(F.lit(json.dumps(slice_by_key)), "map<string, int>")[
                F.expr(key_hash).cast("string")
            ]

        slice_index = count_bounds_at_or_below(
            position,
            [boundary for _, boundary in boundaries],
            positions.schema[0].dataType.simpleString(),
        )
        return cls(
            is_hot_key,
            F.when(is_hot_key, slice_index + 1).otherwise(0),
            lookup_slice(first_slices),
            lookup_slice(last_slices),
        )


def _compute_slice_boundaries(positions: DataFrame) -> list[tuple[int, str]]:
    """Return evenly spaced boundaries within each hot key, capped at roughly MAX_SLICES regardless of row count."""
    row_count = positions.count()
    rows_per_slice = max(
        int(positions.sparkSession.conf.get(SLICE_ROWS_CONF, str(_DEFAULT_SLICE_ROWS))),
        row_count // MAX_SLICES,
    )
    if row_count <= rows_per_slice:
        return []
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    return (
        positions.sample(samples_per_slice / rows_per_slice, seed=0)
        .selectExpr(
            "position",
            "row_number() over (partition by position.key_hash order by position) as rank",
        )
        .where(f"rank % {samples_per_slice} = 0")
        .selectExpr("position.key_hash", "to_json(position)")
        .collect()
    )
