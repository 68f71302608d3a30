"""Byte-balanced sharding by histogram sort (Kale and Krishnan, 1993), using only DataFrame functions.

Documents are ordered by text hash and then by id, which randomizes the corpus and keeps duplicates adjacent.
Probes (candidate split keys) divide that order into bins, and one aggregation over the narrow keys computes exact
byte and row counts per bin. Bins containing a shard boundary are refined until a probe is close enough to every
ideal boundary. Only then are the documents shuffled, once.

Tasks sort bins rather than shards: a row's slot is the row count of its shard's earlier bins, known from the
histogram, plus its position in its own bin. Oversized bins are also refined, so no single task has to process a
whole shard or a heavily duplicated text.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.search import count_bounds_at_or_below
from starwake.runtime.scratch import scratch_scope, stage

Key = tuple[int, int]

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_BIN_BYTES = 64 * 2**20
_MIN_BINS, _MAX_BINS = 2**10, 2**17
_PROBES_PER_BIN = 64


def assign_shards(
    docs: DataFrame, num_shards: int = 16, tolerance: float = 0.001
) -> DataFrame:
    """Add `size` (the UTF-8 byte length of `text` plus 1), `shard`, and a zero-based `slot` within the shard.

    Each shard boundary is within `tolerance` times the mean shard size of its ideal position, or else within half
    the largest document. Identical texts stay in one shard unless that would violate this bound. Null text is
    treated as empty, a null doc_id sorts first, and duplicate rows get adjacent slots in one shard. Small inputs
    may leave some shards empty. The result is independent of input partitioning.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError(
            "there must be at least one shard, and the tolerance can't be negative"
        )
    with_size = docs.withColumn(
        "size", F.octet_length(_text_or_empty()).cast("bigint") + 1
    )
    with scratch_scope(docs.sparkSession):
        histogram = _build_refined_histogram(
            stage(with_size.select(_sort_key().alias("key"), "size")),
            num_shards,
            tolerance,
        )

    splitters = [
        histogram.nearest_probe(target) for target in histogram.targets(num_shards)
    ]
    bin_to_shard = [
        bisect_right(splitters, index) for index in range(len(histogram.bins))
    ]
    first_bins = [0, *splitters]
    row_offsets = list(accumulate((bin_.rows for bin_ in histogram.bins), initial=0))
    slot_offsets = [
        row_offsets[index] - row_offsets[first_bins[shard]]
        for index, shard in enumerate(bin_to_shard)
    ]

    def lookup_by_bin(values: Sequence[int], data_type: str) -> Column:
        return F.from_json(F.lit(json.dumps(values)), f"array<{data_type}>")[
            F.col("shard")
        ]

    # `shard` holds the bin index until the last step, avoiding a temporary column that could overwrite an input column.
    binned = with_size.withColumn(
        "shard", _bin_index(_sort_key(), [bin_.start for bin_ in histogram.bins])
    )
    row_index = (
        F.row_number().over(Window.partitionBy("shard").orderBy(*_sort_key_parts())) - 1
    )
    return binned.withColumn(
        "slot", lookup_by_bin(slot_offsets, "bigint") + row_index
    ).withColumn("shard", lookup_by_bin(bin_to_shard, "int"))


def write_shards(
    docs: DataFrame, path: str, num_shards: int = 16, tolerance: float = 0.001
) -> None:
    """Write the documents to a new directory as Parquet, partitioned by shard. Each file is sorted by `slot`."""
    sharded = assign_shards(docs, num_shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class _Bin:
    """Statistics for the rows from the probe `start` up to the next probe, including their hash and id ranges."""

    start: Key
    rows: int
    size: int
    hashes: Sequence[int]
    ids: Sequence[int]

    @property
    def is_one_text(self) -> bool:
        return self.hashes[0] == self.hashes[1]

    def probes(self, count: int) -> set[Key]:
        """Return up to `count` evenly spaced split keys: by hash if the bin has several texts, otherwise by id."""
        low, high = self.ids if self.is_one_text else self.hashes
        split_points = {
            high - (high - low) * step // (count + 1) for step in range(1, count + 1)
        } - {low}
        return {
            (self.hashes[0], point) if self.is_one_text else (point, _LOWEST)
            for point in split_points
        }


class _Histogram:
    """Non-empty bins in key order, with the exact cumulative byte count before each."""

    def __init__(self, bins: Sequence[_Bin]):
        self.bins = bins
        self.below = list(accumulate((bin_.size for bin_ in bins), initial=0))

    def targets(self, num_shards: int) -> list[float]:
        return (
            [self.below[-1] * shard / num_shards for shard in range(1, num_shards)]
            if self.bins
            else []
        )

    def bin_at(self, target: float) -> int:
        return bisect_left(self.below, target) - 1

    def nearest_probe(self, target: float) -> int:
        index = self.bin_at(target)
        return min(index, index + 1, key=lambda edge: abs(self.below[edge] - target))


def _build_refined_histogram(
    keys: DataFrame, num_shards: int, tolerance: float
) -> _Histogram:
    num_rows, total_bytes, max_doc_bytes = keys.agg(
        F.count("*"), F.sum("size"), F.max("size")
    ).first()
    if not num_rows:
        return _Histogram([])
    num_bins = max(
        num_shards, min(max(total_bytes // _BIN_BYTES, _MIN_BINS), _MAX_BINS)
    )
    root_bin = _Bin(
        (_LOWEST, _LOWEST),
        num_rows,
        total_bytes,
        (_LOWEST, _HIGHEST),
        (_LOWEST, _HIGHEST),
    )
    histogram, probes = _Histogram([root_bin]), root_bin.probes(num_bins)
    while probes:
        histogram = _compute_histogram(
            keys, sorted(probes | {bin_.start for bin_ in histogram.bins})
        )
        skew_factors = {
            index: bin_.rows * num_bins // max(num_rows, 16 * num_bins)
            for index, bin_ in enumerate(histogram.bins)
        }
        probe_counts = {
            index: factor for index, factor in skew_factors.items() if factor >= 4
        }
        for target in histogram.targets(num_shards):
            if (
                abs(histogram.below[histogram.nearest_probe(target)] - target)
                > tolerance * total_bytes / num_shards
            ):
                probe_counts.setdefault(histogram.bin_at(target), _PROBES_PER_BIN)
        probes = set()
        for index, num_probes in probe_counts.items():
            coarse_bin = histogram.bins[index]
            if not coarse_bin.is_one_text or coarse_bin.size > max_doc_bytes:
                probes |= coarse_bin.probes(num_probes)
    return histogram


def _compute_histogram(keys: DataFrame, probes: Sequence[Key]) -> _Histogram:
    """Aggregate keys into bins. Collects at most one row per probe to the driver, regardless of corpus size."""
    ranges = (
        F.array(F.min(f"key.{field}"), F.max(f"key.{field}"))
        for field in ("hash", "id")
    )
    bin_stats = keys.groupBy(_bin_index(F.col("key"), probes)).agg(
        F.count("*"), F.sum("size"), *ranges
    )
    return _Histogram(
        [_Bin(probes[index], *stats) for index, *stats in sorted(bin_stats.collect())]
    )


def _bin_index(key: Column, probes: Sequence[Key]) -> Column:
    bounds = [
        json.dumps({"hash": text_hash, "id": doc_id})
        for text_hash, doc_id in probes or [(_LOWEST, _LOWEST)]
    ]
    return count_bounds_at_or_below(key, bounds, "struct<hash: bigint, id: bigint>") - 1


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _sort_key_parts() -> list[Column]:
    return [
        F.xxhash64(_text_or_empty()),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LOWEST)),
    ]


def _sort_key() -> Column:
    text_hash, doc_id = _sort_key_parts()
    return F.struct(text_hash.alias("hash"), doc_id.alias("id"))
