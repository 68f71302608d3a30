"""Length-bucketed training batches that minimize padding for a given number of buckets.

Documents are split into sequences no longer than the model's context, so the length histogram stays small
regardless of corpus size. Dynamic programming over that histogram selects the bucket lengths. Each bucket is
then shuffled by hash and divided into batches that fill a token budget.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwake.functions.search import count_bounds_at_or_below
from starwake.operators.numbering import add_row_numbers
from starwake.runtime.scratch import stage


@dataclass(frozen=True)
class BatchingConfig:
    """Batching limits: `max_length` tokens per sequence, `buckets` padded lengths and `batch_tokens` per batch."""

    max_length: int = 8_192
    buckets: int = 32
    batch_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= self.batch_tokens or self.buckets < 1:
            raise ValueError(
                "there must be a bucket, and a batch must have room for the longest sequence"
            )


def plan_batches(
    docs: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Split documents (doc_id, n_tokens) into sequences and return one row per sequence with its batch assignment.

    A sequence is the `n_tokens` tokens starting at `token_start`, followed by `padding` up to its `bucket_length`.
    `bucket`, `batch_id` and the `slot` within a batch are zero-based, and only a bucket's last batch can be partial.
    Nothing is truncated: a long document yields several sequences. A null or non-positive length yields one
    empty sequence. Duplicate rows and rows with a null id are treated like any other.
    """
    sequences = stage(_split_into_sequences(docs, config.max_length))
    histogram = dict(
        sequences.groupBy(F.greatest("n_tokens", F.lit(1))).count().collect()
    )
    lengths = optimal_bucket_lengths(histogram, config.buckets) or [config.max_length]

    bucket_counts = [0] * len(lengths)
    batch_sizes = [config.batch_tokens // length for length in lengths]
    for length, count in histogram.items():
        bucket_counts[bisect_left(lengths, length)] += count
    batch_offsets = list(
        accumulate(
            (-(-count // size) for count, size in zip(bucket_counts, batch_sizes)),
            initial=0,
        )
    )

    def lookup_by_bucket(values: Sequence[int]) -> Column:
        return F.lit(list(values))[F.col("bucket")]

    bucketed = sequences.withColumn(
        "bucket",
        count_bounds_at_or_below(
            F.col("n_tokens") - 1, list(map(str, lengths)), "bigint"
        ),
    )
    sort_keys = [
        F.xxhash64("doc_id", "token_start", F.lit(config.seed)),
        "doc_id",
        "token_start",
        "n_tokens",
    ]
    row_index = F.col("position") - 1
    batch_size = lookup_by_bucket(batch_sizes)
    return add_row_numbers(bucketed, sort_keys, ["bucket"]).select(
        *bucketed.columns,
        lookup_by_bucket(lengths).alias("bucket_length"),
        (
            lookup_by_bucket(batch_offsets)
            + F.call_function("div", row_index, batch_size)
        ).alias("batch_id"),
        (row_index % batch_size).cast("int").alias("slot"),
        (lookup_by_bucket(lengths) - F.col("n_tokens")).alias("padding"),
    )


def fill_batches(
    plan: DataFrame,
    docs: DataFrame,
    pad_id: int,
    config: BatchingConfig = BatchingConfig(),
) -> DataFrame:
    """Return one row per batch in `plan`, with the padded `input_ids` and unpadded `lengths` of its sequences.

    `docs` has doc_id and `token_ids`. Token arrays are sliced before any sort or shuffle, so each row carries only
    its own sequence. If rows share a doc_id but differ, the greatest token array is used for all matching slots.
    """
    join_keys = ["doc_id", "token_start", "n_tokens"]
    ids = F.slice(
        F.coalesce("token_ids", F.array()),
        F.col("token_start").cast("int") + 1,
        config.max_length,
    )
    sequences = (
        _split_into_sequences(
            docs.withColumn("n_tokens", F.size("token_ids")),
            config.max_length,
            "token_ids",
        )
        .select(*join_keys, ids.alias("ids"))
        .groupBy(*join_keys)
        .agg(F.max("ids").alias("ids"))
    )
    padded = F.concat(
        "ids", F.array_repeat(F.lit(pad_id), F.col("padding").cast("int"))
    )
    return (
        plan.join(
            sequences, [plan[name].eqNullSafe(sequences[name]) for name in join_keys]
        )
        .groupBy("batch_id", "bucket_length")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("slot", plan["n_tokens"], padded.alias("ids")))
            ).alias("rows")
        )
        .selectExpr(
            "batch_id",
            "bucket_length",
            "rows.ids as input_ids",
            "rows.n_tokens as lengths",
        )
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to `max_buckets` bucket lengths that minimize padding for a histogram of sequence lengths."""
    lengths = sorted(histogram)
    if len(lengths) <= max_buckets:
        return lengths
    cum_counts = list(accumulate((histogram[length] for length in lengths), initial=0))
    cost = [0, *(length * count for length, count in zip(lengths, cum_counts[1:]))]
    backpointers = []
    for _ in range(max_buckets - 1):
        cost, starts = _add_bucket(cost, lengths, cum_counts)
        backpointers.append(starts)
    ends = accumulate(
        reversed(backpointers), lambda end, starts: starts[end], initial=len(lengths)
    )
    return sorted(lengths[end - 1] for end in ends if end)


def _add_bucket(
    cost: Sequence[int], lengths: Sequence[int], cum_counts: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum padded token count and last bucket start for each prefix of `lengths`, given one more bucket.

    For the first j lengths, starting the last bucket at i costs
    cost[i] + lengths[j - 1] * (cum_counts[j] - cum_counts[i]), which defines a line in lengths[j - 1] for each i.
    Only the lower envelope of those lines is kept (the convex hull trick), so each call takes linear time.
    """

    def evaluate_line(start: int, length: int) -> int:
        return cost[start] - length * cum_counts[start]

    def is_dominated(first: int, middle: int, last: int) -> bool:
        delta = cost[middle] - cost[first]
        next_delta = cost[last] - cost[middle]
        return delta * (cum_counts[last] - cum_counts[middle]) >= next_delta * (
            cum_counts[middle] - cum_counts[first]
        )

    new_cost, starts, hull = [0], [0], deque()
    for index, length in enumerate(lengths):
        while len(hull) > 1 and is_dominated(hull[-2], hull[-1], index):
            hull.pop()
        hull.append(index)
        while len(hull) > 1 and evaluate_line(hull[1], length) <= evaluate_line(
            hull[0], length
        ):
            hull.popleft()
        new_cost.append(evaluate_line(hull[0], length) + length * cum_counts[index + 1])
        starts.append(hull[0])
    return new_cost, starts


def _split_into_sequences(
    docs: DataFrame, max_length: int, *extra_cols: str
) -> DataFrame:
    return (
        docs.selectExpr(
            "doc_id", "greatest(cast(n_tokens as bigint), 0) as total", *extra_cols
        )
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, greatest(total - 1, 0), {max_length})) as token_start",
        )
        .selectExpr(
            "doc_id",
            "token_start",
            f"least(total - token_start, {max_length}) as n_tokens",
            *extra_cols,
        )
    )
