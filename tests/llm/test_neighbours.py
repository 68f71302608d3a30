from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from operator import add, mul

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from starwake.llm.hnsw import NO_NODE, HnswGraph
from starwake.llm.neighbours import build_index, search
from starwake.llm.queries import nearest_embeddings
from starwake.runtime.scratch import stage
from tests.llm.corpus import table, with_extra_columns
from tests.support.frames import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def exact_neighbours(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    rows = []
    for query_id, query in vectors.items():
        candidate_ids = [
            vec_id
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        scored = sorted(
            (-reduce(add, map(mul, query, vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


def recall_at_k(
    neighbours_df: DataFrame, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    retrieved_ids = defaultdict(set)
    for row in neighbours_df.collect():
        retrieved_ids[row.query_id].add(row.vec_id)
    assert {
        query_id: len(ids) for query_id, ids in retrieved_ids.items()
    } == dict.fromkeys(query_ids, k)
    scores = vectors[query_ids] @ vectors.T
    scores[range(len(query_ids)), query_ids] = -np.inf
    return np.mean(
        [
            len(retrieved_ids[query_id] & set(top_k)) / k
            for query_id, top_k in zip(query_ids, np.argsort(-scores)[:, :k])
        ]
    )


@pytest.mark.parametrize("shape", ["uneven lengths", "clusters", "one hot spot"])
def test_recall_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6_000, 24))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (6_000, 1))
    elif shape == "clusters":
        vectors += 6 * rng.normal(size=(40, 24))[rng.integers(40, size=6_000)]
    else:
        vectors[::3] = vectors[0] + vectors[::3] / 100
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = stage(build_index(vectors_df, shard_values=24 * 2_000))
    assert index.count() == 3
    neighbours_df = search(
        index, vectors_df.where("vec_id % 20 = 0"), k=10, block_values=24 * 100
    )
    assert recall_at_k(neighbours_df, vectors, range(0, 6_000, 20), 10) >= 0.95


def test_small_shards_use_exact_search_and_break_ties_by_lowest_id(spark):
    rng = np.random.default_rng(2)
    vectors = dict(
        enumerate(
            (rng.integers(1, 4, (150, 3)) * rng.choice([-0.1, 0.1], (150, 3))).tolist()
        )
    )
    vectors |= {vec_id: [0.3, 0.3, 0.3] for vec_id in range(150, 230)}
    vectors_df = table(spark, VECTORS_SCHEMA, vectors.items())
    assert_same_rows(
        search(stage(build_index(vectors_df, shard_values=200)), vectors_df, k=7),
        exact_neighbours(vectors, 7),
    )


def test_edge_case_rows(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [-1.0, 2.0],
        3: [1e150, 1e-150],
        4: [1.0, 2.0, 3.0],
        5: [3.0, 0.0, 0.0],
        6: [7.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (1, [1.0, 0.0]),
        (2, [-1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows = with_extra_columns(
        table(spark, VECTORS_SCHEMA, rows), "shard", "dimension", "score", "rank"
    )
    assert_same_rows(
        search(stage(build_index(rows)), rows), exact_neighbours(valid_vectors, 20)
    )


def test_float32_vectors_are_stored_as_float_and_scored_as_double(spark):
    float32_vectors = np.random.default_rng(6).normal(size=(90, 5)).astype(np.float32)
    float32_vectors[0], float32_vectors[1] = 3e38, -1e-44
    invalid_vectors = [
        [1.0, None, 1.0, 1.0, 1.0],
        [math.inf] * 5,
        [math.nan] * 5,
        [0.0] * 5,
    ]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA.replace("double", "float"),
        enumerate([*float32_vectors.tolist(), *invalid_vectors]),
    )
    index = stage(build_index(vectors_df))
    assert dict(index.dtypes)["vectors"] == "array<float>"
    assert_same_rows(
        search(index, vectors_df, k=4),
        exact_neighbours(dict(enumerate(float32_vectors.tolist())), 4),
    )


@pytest.mark.parametrize("bundle_values", [1, 300, 2**23])
def test_results_are_independent_of_shard_bundle_size(spark, bundle_values):
    vectors = dict(
        enumerate(
            np.random.default_rng(7).integers(1, 6, (300, 4)).astype(float).tolist()
        )
    )
    vectors_df = table(spark, VECTORS_SCHEMA, vectors.items())
    neighbours_df = search(
        stage(build_index(vectors_df, shard_values=40)),
        vectors_df,
        k=5,
        block_values=500,
        bundle_values=bundle_values,
    )
    assert (
        neighbours_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 3
    )
    assert_same_rows(neighbours_df, exact_neighbours(vectors, 5))


def test_empty_inputs(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    vectors_df = table(spark, VECTORS_SCHEMA, [(1, [1.0]), (2, [2.0])])
    assert search(build_index(empty_df), vectors_df).isEmpty()
    assert search(build_index(vectors_df), empty_df).isEmpty()


def test_hnsw_layers_shrink_and_edges_stay_within_layer():
    graph = HnswGraph.build(
        np.random.default_rng(3).normal(size=(700, 8)).astype(np.float32),
        links=8,
        beam=32,
    )
    assert [layer.shape for layer in graph.layers] == [
        (700, 17),
        (87, 9),
        (10, 9),
        (1, 9),
    ]
    assert all(
        NO_NODE <= layer.min() and layer.max() < len(layer) for layer in graph.layers
    )


def test_recall_on_corpus(spark, data_root):
    corpus_dir = data_root / "sf0.1"
    vectors = np.array(
        pq.read_table(corpus_dir / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall_at_k(
            nearest_embeddings(spark, str(corpus_dir)),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.95
    )


@pytest.mark.parametrize("size", [1, 2, 9, 300])
def test_full_width_beam_returns_all_nodes_sorted_by_score(size):
    rng = np.random.default_rng(4)
    vectors, queries = (
        rng.integers(-9, 10, (num_rows, 5)).astype(np.float32)
        for num_rows in (size, 20)
    )
    neighbour_ids = HnswGraph.build(vectors, links=2, beam=4).search(queries, size)
    assert (np.sort(neighbour_ids) == np.arange(size)).all()
    assert (
        np.diff(np.take_along_axis(queries @ vectors.T, neighbour_ids, 1)) <= 0
    ).all()


def test_pruned_adjacency_lists_have_no_duplicates_or_self_loops():
    graph = HnswGraph.build(
        np.random.default_rng(5).lognormal(size=(900, 6)).astype(np.float32),
        links=4,
        beam=16,
    )
    for layer in graph.layers:
        for node, neighbours in enumerate(layer[:, :-1]):
            node_ids = [node, *neighbours[neighbours != NO_NODE]]
            assert len(set(node_ids)) == len(node_ids)
