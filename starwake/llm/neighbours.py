"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and a top-k merge.

Vectors are hash-partitioned by id into shards of bounded size, so clusters of similar vectors cannot cause skew.
The index is a regular DataFrame with one row of flat arrays per shard, and can be persisted and reused.

A search pairs query blocks with shard bundles, both of bounded size. Each task merges the results of its bundle,
so a query and its results are shuffled once per bundle rather than once per shard. Single-precision vectors are
stored and shuffled without upcasting.

Rows are dropped if the id or vector is null, or if the vector is zero or has a null or non-finite component.
Only vectors of the same dimension are compared. Duplicate ids keep the lexicographically greatest vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starwake.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    positions_in_runs,
    span_indices,
)
from starwake.llm.hnsw import NO_NODE, HnswGraph
from starwake.runtime.scratch import stage

# Identical vectors share a node. The ids of node n are vec_ids[id_offsets[n]:id_offsets[n + 1]], in ascending order.
_INDEX_SCHEMA = (
    "dimension int, shard bigint, links int, layer_sizes array<bigint>, neighbours array<int>,"
    "vectors {vector_type}, vec_ids array<bigint>, id_offsets array<bigint>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_NEAREST_FIRST = [
    ("query_id", "ascending"),
    ("score", "descending"),
    ("vec_id", "ascending"),
]

# Graph links and results use memory per vector regardless of dimension, so row counts are capped as well.
_SHARD_ROWS = 2**14
_BLOCK_ROWS = 2**15
_BUNDLE_ROWS = 2**17
_RESCORE_BATCH_SIZE = 256


def build_index(
    embeddings: DataFrame,
    shard_values: int = 2**22,
    links: int = 16,
    ef_construction: int = 64,
) -> DataFrame:
    """Build an index of (vec_id, embedding), in shards of up to about 16,000 rows or `shard_values` components."""
    if links < 2:
        raise ValueError(f"a node needs at least two links, not {links}")
    vectors = _filter_valid_vectors(embeddings)
    shard_counts = _group_counts_by_dimension(vectors, _SHARD_ROWS, shard_values)
    schema = _INDEX_SCHEMA.format(vector_type=dict(vectors.dtypes)["embedding"])
    sharded = _group_round_robin(
        vectors.withColumn("shard", _hash_group_id(shard_counts)), "shard", shard_counts
    )
    return sharded.applyInArrow(
        lambda table: _index_shard(table, links, ef_construction), schema
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    ef_search: int = 160,
    block_values: int = 2**22,
    bundle_values: int = 2**23,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the approximate top `k` neighbours of each query (vec_id, embedding).

    Self-matches are excluded. The graphs only generate candidates: `score` is the inner product of the original
    vectors, summed in order in double precision, with ties broken by the lower id. A larger `ef_search` improves
    recall. A task holds at most about `block_values` query components and `bundle_values` shard components.
    `index` is read twice, so it should be materialized.
    """
    if k < 1:
        raise ValueError(f"at least one neighbour must be asked for, not {k}")
    queries = stage(_filter_valid_vectors(queries))
    cores = index.sparkSession.sparkContext.defaultParallelism
    block_counts = _group_counts_by_dimension(queries, _BLOCK_ROWS, block_values)
    bundle_counts = {}
    index_stats = index.groupBy("dimension").agg(
        F.max("shard") + 1, F.sum(F.col("layer_sizes")[0])
    )
    for dim, shards, nodes in index_stats.where(
        F.col("dimension").isin(*block_counts)
    ).collect():
        # Use smaller bundles when full-size ones would leave cores idle.
        bundle_counts[dim] = min(
            shards,
            max(
                _groups(nodes, dim, _BUNDLE_ROWS, bundle_values),
                cores // block_counts[dim],
            ),
        )
    tile_counts = {
        dim: count * block_counts[dim] for dim, count in bundle_counts.items()
    }

    def group_by_tile(df: DataFrame, block: Column, bundle: Column) -> GroupedData:
        tile = F.col("bundle") * _lookup_by_dimension(block_counts) + F.col("block")
        tiled = (
            df.withColumn("block", block)
            .withColumn("bundle", bundle)
            .select(*df.columns, tile.alias("tile"))
        )
        return _group_round_robin(tiled, "tile", tile_counts)

    query_groups = group_by_tile(
        queries, _hash_group_id(block_counts), _explode_group_ids(bundle_counts)
    )
    candidates = query_groups.cogroup(
        group_by_tile(
            index,
            _explode_group_ids(block_counts),
            F.col("shard") % _lookup_by_dimension(bundle_counts),
        )
    ).applyInArrow(
        lambda block, bundle: _search_bundle(block, bundle, k, max(ef_search, k + 1)),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vectors = embeddings.selectExpr(
        "bigint(vec_id) as vec_id",
        f"cast(embedding as array<{'float' if is_float32 else 'double'}>) as embedding",
        "size(embedding) as dimension",
    )
    # Spark orders NaN above infinity. With no match, array_contains returns null if the array contains a null.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.isnotnull(
        F.array_contains("embedding", F.lit("inf").cast("float"))
    )
    return vectors.where(
        F.isnotnull("vec_id") & (max_abs > 0) & (max_abs < float("inf")) & has_no_nulls
    )


def _groups(num_rows: int, dimension: int, max_rows: int, max_values: int) -> int:
    return max(-(-num_rows // max_rows), -(-num_rows * dimension // max_values))


def _group_counts_by_dimension(
    vectors: DataFrame, max_rows: int, max_values: int
) -> dict[int, int]:
    """Return the number of groups needed per vector dimension to stay within both limits."""
    counts = vectors.groupBy("dimension").count().collect()
    return {
        dim: _groups(num_rows, dim, max_rows, max_values) for dim, num_rows in counts
    }


def _group_round_robin(
    df: DataFrame, group_col: str, group_counts: Mapping[int, int]
) -> GroupedData:
    """Assign groups to tasks round-robin, as they are too compute-heavy to hash-partition or coalesce by size."""
    spark = df.sparkSession
    max_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_tasks = min(max(group_counts.values(), default=1), max_tasks)
    with_task = df.withColumn(
        "task", ((F.col("dimension") + F.col(group_col)) % num_tasks).cast("int")
    )
    return with_task.repartitionById(num_tasks, "task").groupBy(
        "task", "dimension", group_col
    )


def _lookup_by_dimension(counts: Mapping[int, int]) -> Column:
    dimensions, values = (
        F.lit(list(items)).cast("array<bigint>")
        for items in (counts.keys(), counts.values())
    )
    return F.map_from_arrays(dimensions, values)[F.col("dimension")]


def _hash_group_id(group_counts: Mapping[int, int]) -> Column:
    return F.pmod(F.xxhash64("vec_id"), _lookup_by_dimension(group_counts))


def _explode_group_ids(group_counts: Mapping[int, int]) -> Column:
    return F.explode(F.sequence(F.lit(0), _lookup_by_dimension(group_counts) - 1))


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and the lexicographically greatest vector for each."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    order = (
        np.lexsort([*vectors.T[::-1], ids])
        if len(np.unique(ids)) < len(ids)
        else np.argsort(ids)
    )
    last_per_id = order[np.roll(changes(ids[order]), -1)]
    return ids[last_per_id], vectors[last_per_id]


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to prevent overflow in products and cast to float32. Scaling preserves the neighbour ranking."""
    return (vectors / np.abs(vectors).max(axis, keepdims=True)).astype(np.float32)


def _index_shard(table: pa.Table, links: int, ef_construction: int) -> pa.Table:
    ids, vectors = _deduplicate_vectors(table)
    vectors, first_indices, node_ids = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    permutation = np.argsort(mix64(ids[first_indices]))
    vectors = vectors[permutation]
    node_ids = np.argsort(permutation)[node_ids]
    graph = HnswGraph.build(_scale_to_float32(vectors), links, ef_construction)
    arrays = {
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
        "vectors": vectors.ravel(),
        "vec_ids": ids[np.argsort(node_ids, kind="stable")],
        "id_offsets": lengths_to_offsets(np.bincount(node_ids)),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    key_columns = {name: table[name][:1] for name in ("dimension", "shard")}
    return pa.table(
        {**key_columns, "links": pa.array([links], pa.int32()), **list_columns}
    )


def _search_bundle(
    block: pa.Table, bundle: pa.Table, k: int, ef_search: int
) -> pa.Table:
    """Return each query's top `k` neighbours across the bundle, unpacking one shard at a time."""
    top_k = _RESULT_SCHEMA.empty_table()
    if not len(block):
        return top_k
    query_ids, queries = _deduplicate_vectors(block)
    for row in range(len(bundle)):
        candidates = pa.concat_tables(
            [
                top_k,
                *_search_shard(query_ids, queries, bundle.slice(row, 1), k, ef_search),
            ]
        )
        candidates = candidates.combine_chunks().sort_by(_NEAREST_FIRST)
        top_k = candidates.filter(
            positions_in_runs(changes(candidates["query_id"].to_numpy())) < k
        )
    return top_k


def _search_shard(
    query_ids: np.ndarray, queries: np.ndarray, shard: pa.Table, k: int, ef_search: int
) -> Iterator[pa.Table]:
    """Rescore the graph's candidates exactly and yield those that could be in a query's top `k`."""
    layer_sizes, neighbours, vectors, ids, id_offsets = (
        shard[name][0].values.to_numpy()
        for name in ("layer_sizes", "neighbours", "vectors", "vec_ids", "id_offsets")
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = HnswGraph(
        _scale_to_float32(vectors), shard["links"][0].as_py(), layer_sizes, neighbours
    )
    columns = np.ascontiguousarray(vectors.T)
    # A node may represent many duplicate vectors, but only its lowest ids can reach the top k.
    capped_id_counts = np.minimum(np.diff(id_offsets), k + 1)

    for start in range(0, len(queries), _RESCORE_BATCH_SIZE):
        batch = queries[start : start + _RESCORE_BATCH_SIZE].astype(np.float64)
        candidates = graph.search(_scale_to_float32(batch, axis=1), ef_search)
        scores = sum(
            column.take(candidates) * factors[:, None]
            for column, factors in zip(columns, batch.T)
        )
        scores[candidates == NO_NODE] = -np.inf
        is_below_cutoff = scores < np.sort(scores, axis=1)[:, -k - 1 :][:, :1]
        query_idx, candidate_idx = np.nonzero(
            (candidates != NO_NODE) & ~is_below_cutoff
        )

        nodes = candidates[query_idx, candidate_idx]
        id_counts = capped_id_counts[nodes]
        result_query_ids = np.repeat(query_ids[start + query_idx], id_counts)
        result_vec_ids = ids[span_indices(id_offsets[nodes], id_counts)]
        yield pa.table(
            [
                result_query_ids,
                result_vec_ids,
                np.repeat(scores[query_idx, candidate_idx], id_counts),
            ],
            schema=_RESULT_SCHEMA,
        ).filter(result_query_ids != result_vec_ids)
