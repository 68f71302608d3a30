from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from starwake.llm.queries import shard_manifest
from starwake.llm.sharding import assign_shards, write_shards
from starwake.runtime.scratch import stage
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_extra_columns,
)
from tests.support.frames import assert_same_rows, collect_rows


def assert_balanced(rows: list[Row], num_shards: int, tolerance: float = 0.001) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_size = shard_sizes.total() / num_shards
    max_deviation = max(tolerance * mean_size, max(row.size for row in rows) / 2)
    for shard, cumulative_size in enumerate(
        accumulate(shard_sizes[shard] for shard in range(num_shards)), 1
    ):
        assert abs(cumulative_size - shard * mean_size) <= max_deviation


@pytest.mark.parametrize(("shards", "tolerance"), [(1, 0.001), (7, 0.0), (16, 0.01)])
def test_shards_are_balanced_regardless_of_input_partitioning(spark, shards, tolerance):
    rng = random.Random(shards)
    docs = stage(
        make_documents(
            spark, [random_text(rng, rng.randint(2, 12)) for _ in range(6_000)]
        )
    )
    rows = assign_shards(docs, shards, tolerance).collect()
    assert_balanced(rows, shards, tolerance)
    assert_same_rows(
        assign_shards(docs.repartition(3), shards, tolerance), map(tuple, rows)
    )


def test_hot_key_is_split_across_shards_and_small_groups_are_colocated(spark):
    texts = (
        ["hot copy"] * 3_000
        + [f"pair {i // 2}" for i in range(6_000)]
        + ["the longest text of them all"]
    )
    rows = assign_shards(stage(make_documents(spark, texts)), 16, 0).collect()
    assert_balanced(rows, 16, 0)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop("hot copy") >= 5 and set(shards_per_text.values()) == {1}


def test_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "x"),
        (3, "x"),
        (None, "x"),
        (2**63 - 1, "x"),
        (-(2**63), "x"),
    ]
    result = assign_shards(
        with_extra_columns(
            table(spark, DOCS_SCHEMA, rows), "size", "shard", "slot", "key"
        )
    ).collect()
    assert_balanced(result, 16)
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "extra") for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.size, row.key) for row in result], expected
    )


def test_empty_input(spark):
    assert collect_rows(assign_shards(make_documents(spark, []))) == []


def test_written_shards_contain_all_documents(spark, tmp_path):
    docs = make_documents(spark, [f"text {i}" for i in range(200)])
    write_shards(docs, str(tmp_path / "out"), 4)
    assert sorted(path.name for path in tmp_path.glob("out/shard=*")) == [
        f"shard={shard}" for shard in range(4)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text"),
        collect_rows(docs),
    )


def test_corpus_manifest_shuffles_once_without_text_column(spark, data_dir):
    manifest = shard_manifest(spark, data_dir)
    plan = manifest._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange") == 1
        and "text#" not in plan.split("Exchange")[0]
        and "Python" not in plan
    )

    rows = manifest.collect()
    assert_balanced(rows, 16)
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], len(doc["text"].encode()) + 1, zlib.crc32(doc["text"].encode()))
        for doc in docs
    ]
    assert_same_rows([row[:3] for row in rows], expected)
