from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwake.llm.packing import (
    BatchingConfig,
    fill_batches,
    optimal_bucket_lengths,
    plan_batches,
)
from starwake.llm.queries import length_bucket_batches, token_digests
from tests.llm.corpus import table, with_extra_columns
from tests.support.frames import assert_same_rows, collect_rows

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"
HISTOGRAMS = st.dictionaries(
    st.integers(1, 60),
    st.integers(1, 9) | st.integers(1, 10**15),
    min_size=1,
    max_size=10,
)
SMALL_BATCHING = BatchingConfig(max_length=50, buckets=4, batch_tokens=200)


def padding(histogram: dict[int, int], bucket_lengths: list[int]) -> int:
    return sum(
        count * (min(length for length in bucket_lengths if length >= size) - size)
        for size, count in histogram.items()
    )


@settings(max_examples=400, deadline=None, database=None)
@given(HISTOGRAMS, st.integers(1, 6))
def test_optimal_bucket_lengths_minimize_padding(histogram, max_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        [*boundaries, max_length]
        for count in range(max_buckets)
        for boundaries in combinations(shorter_lengths, count)
    ]
    bucket_lengths = optimal_bucket_lengths(histogram, max_buckets)
    assert bucket_lengths in candidates
    assert padding(histogram, bucket_lengths) == min(
        padding(histogram, candidate) for candidate in candidates
    )


def test_plan_assigns_each_token_once_and_fills_batches(spark):
    rng = random.Random(3)
    sizes = [17 if doc_id % 3 == 0 else rng.randint(1, 130) for doc_id in range(600)]
    docs = table(spark, LENGTHS_SCHEMA, enumerate(sizes))
    plan = plan_batches(docs, SMALL_BATCHING).collect()
    chunks = [
        (doc_id, offset, min(50, size - offset))
        for doc_id, size in enumerate(sizes)
        for offset in range(0, size, 50)
    ]
    assert sorted(row[:3] for row in plan) == chunks

    histogram = Counter(size for *_, size in chunks)
    batches = defaultdict(list)
    assert sum(row.padding for row in plan) == padding(
        histogram, optimal_bucket_lengths(histogram, 4)
    )
    for row in plan:
        batches[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 200
        assert len(slots) == 200 // length or (batch_id + 1, length) not in batches
    assert_same_rows(
        plan_batches(docs.repartition(5), SMALL_BATCHING), map(tuple, plan)
    )


def test_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), (4, 7), (4, 7), (None, 100)]
    plan = plan_batches(
        with_extra_columns(
            table(spark, LENGTHS_SCHEMA, rows), "bucket", "position", "total"
        ),
        SMALL_BATCHING,
    )
    assert_same_rows(
        plan.select("doc_id", "token_start", "n_tokens", "bucket_length"),
        [
            (1, 0, 0, 1),
            (2, 0, 0, 1),
            (3, 0, 0, 1),
            (4, 0, 7, 7),
            (4, 0, 7, 7),
            (None, 0, 50, 50),
            (None, 50, 50, 50),
        ],
    )


def test_batches_are_filled_with_padded_tokens(spark):
    rows = [(1, [1, 2, 3, 4, 5]), (2, [6]), (2, [6]), (None, None)]
    docs = table(spark, "doc_id bigint, token_ids array<int>", rows).withColumn(
        "n_tokens", F.size("token_ids")
    )
    config = BatchingConfig(max_length=3, buckets=1, batch_tokens=9)
    batches = (
        fill_batches(plan_batches(docs, config), docs, -1, config)
        .orderBy("batch_id")
        .collect()
    )
    assert [len(batch.input_ids) for batch in batches] == [3, 2]
    sequences = sorted(
        pair for batch in batches for pair in zip(batch.lengths, batch.input_ids)
    )
    assert sequences == [
        (0, [-1, -1, -1]),
        (1, [6, -1, -1]),
        (1, [6, -1, -1]),
        (2, [4, 5, -1]),
        (3, [1, 2, 3]),
    ]


def test_long_document_is_chunked_before_sorting(spark):
    docs = table(
        spark, "doc_id bigint, token_ids array<int>", [(1, list(range(5_000)))]
    )
    batches = fill_batches(
        plan_batches(docs.withColumn("n_tokens", F.size("token_ids")), SMALL_BATCHING),
        docs,
        -1,
        SMALL_BATCHING,
    )
    plan_lines = batches._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not any(
        " Sort [" in parent and re.search(r", token_ids#\d+", child)
        for parent, child in pairwise(plan_lines)
    )
    assert sorted(
        token for row in batches.collect() for ids in row.input_ids for token in ids
    ) == list(range(5_000))


def test_empty_input(spark):
    assert plan_batches(table(spark, LENGTHS_SCHEMA, [])).isEmpty()


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="room"):
        BatchingConfig(max_length=100, batch_tokens=99)


def test_corpus_batch_plan_preserves_token_counts(spark, data_dir, tokenizer_dir):
    token_counts_df = (
        length_bucket_batches(spark, data_dir).groupBy("doc_id").agg(F.sum("n_tokens"))
    )
    assert_same_rows(
        token_counts_df,
        collect_rows(token_digests(spark, data_dir).select("doc_id", "n_tokens")),
    )
