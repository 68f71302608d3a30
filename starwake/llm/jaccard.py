"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

Comparing all pairs in a size band would be quadratic, so each band is first subdivided without losing any matches:

1. Each text gets blocking keys in its band, such that matching texts share one (`SimilarityThreshold.meeting_keys`).
2. The lowest doc_id with a given key is its *leader* and the others are *followers*. A leader and its followers in
   one band form a *bucket*, which is merged into the bucket of the text that its leader follows on the most keys.
   A near-duplicate cluster is therefore compared once or twice rather than once per key. Identical shingle sets
   are deduplicated to one representative.
3. Each bucket is split into blocks of bounded size, and a *tile* is one block or a pair of blocks. Within a tile,
   bit counts bound each overlap before sorted arrays are intersected (`SimilarityThreshold.connect`). When
   computing groups, a tile returns only a spanning forest of its edges.
4. Single blocks are processed first, then block pairs, skipping pairs within the bucket's largest component so
   far. The cost of a very large near-duplicate cluster is therefore linear in its size rather than quadratic.

Texts are scanned three times and shingle sets are recomputed, which is cheaper than storing them. Aggregates are
staged before they are joined, which lets adaptive query execution split a skewed bucket or set.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starwake.llm.arrays import find_in_sorted, mix64, lengths_to_offsets
from starwake.llm.shingles import BAND_BITS, ShingleSets, SimilarityThreshold
from starwake.llm.tasks import compute_columns, map_texts
from starwake.operators.components import connected_components
from starwake.operators.joins import semi_join
from starwake.runtime.scratch import new_scratch_path, scratch_scope, stage
from starwake.sources.tables import write_table

_BUCKET_KEY = ["band", "leader"]
_PAIR_COLUMNS = ["doc_id", "other_id", "n_shared", "n_together"]


@dataclass(frozen=True)
class TilingConfig:
    """Memory limits. These control how the work is partitioned and never affect the result.

    A block is limited to roughly `block_docs` sets or `block_shingles` shingles. The `frequent_keys` most frequent
    keys are broadcast, so that key selection avoids them where possible and no task receives every text for a hot
    key. Up to `broadcast_ids` duplicates are dropped with a broadcast join, without shuffling the documents.
    """

    block_docs: int = 2_000
    block_shingles: int = 1_000_000
    frequent_keys: int = 500_000
    broadcast_ids: int = 2_000_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return one row per doc_id with `n_shingles` and `component_id`, the lowest doc_id in its connected component.

    Texts that are null or have no words match nothing. The similarity threshold is inclusive. Rows with the same
    doc_id are treated as one document, with the matches of all its texts and the shingle count of the largest.
    Rows with a null doc_id are ignored.
    """
    with scratch_scope(docs.sparkSession):
        profiles, members, sets = _prepare_candidates(docs, similarity, tiling)
        roots = _find_component_roots(members, sets, similarity).withColumnRenamed(
            "node", "original"
        )
        groups = profiles.join(roots, "original", "left").withColumn(
            "node", F.coalesce("root", "original")
        )
        return write_table(
            _merge_groups_by_doc_id(stage(groups)),
            new_scratch_path(docs.sparkSession, "near-duplicates"),
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Drop near duplicates, keeping rows with their group's lowest doc_id or a null doc_id unchanged."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity, tiling)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    if duplicate_ids.count() <= tiling.broadcast_ids:
        duplicate_ids = F.broadcast(duplicate_ids)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    tiling: TilingConfig = TilingConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from each document to its representative.

    A representative is the lowest doc_id with an identical set. Pairs are (doc_id, other_id, n_shared, n_together)
    between representatives, and the mapping is (doc_id, n_shingles, original). Unlike groups, pairs grow
    quadratically with the size of a near-duplicate cluster.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        profiles, members, sets = _prepare_candidates(docs, similarity, tiling)
        assignments = members.withColumns(
            {"label": F.col("doc_id"), "block": _block_id(F.col("blocks"), F.lit(0))}
        )
        assignments = assignments.withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            pairs = np.fromiter(
                similarity.pairs(*_sort_sets_by_size(tile)),
                (np.int64, len(_PAIR_COLUMNS)),
            )
            return pa.table(list(pairs.T), _PAIR_COLUMNS)

        pairs = _group_by_tile(assignments, sets).applyInArrow(
            find_tile_pairs, ", ".join(f"{name} long" for name in _PAIR_COLUMNS)
        )
        membership = profiles.withColumnRenamed("size", "n_shingles")
        return tuple(
            write_table(df.distinct(), new_scratch_path(spark, "similar-pairs"))
            for df in (pairs, membership)
        )


def _prepare_candidates(
    docs: DataFrame, similarity: SimilarityThreshold, tiling: TilingConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document profiles, the bucket members, and (doc_id, shingles) for those members."""

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        sets = similarity.sets(texts)
        return [
            pa.LargeListArray.from_arrays(sets.offsets, sets.shingles.view(np.int64))
        ]

    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        "doc_id is not null"
    )
    profiles, repeated_keys = _profile_documents(docs, similarity)
    followers = stage(
        _find_followers(
            docs, similarity, _most_frequent_keys(repeated_keys, tiling.frequent_keys)
        )
    )
    members = _get_bucket_members(_assign_buckets(followers), profiles, tiling)
    candidate_docs = semi_join(docs, members.select("doc_id"))
    shingles = compute_columns(
        candidate_docs, "shingles array<bigint>", compute_shingles
    )
    return profiles, members, stage(candidate_docs.withColumns(shingles).drop("text"))


def _profile_documents(
    docs: DataFrame, similarity: SimilarityThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, size, original) profiles and the keys that repeat within a batch.

    `original` is the lowest doc_id with an identical shingle set.
    """

    def profile_batch(texts: pa.Array, ids: pa.Array) -> list[pa.Array]:
        sets = similarity.sets(texts)
        digests = [
            xxhash.xxh3_128_digest(sets.of(row)) if size else None
            for row, size in enumerate(sets.sizes)
        ]
        parts = similarity.parts(sets)
        key_doc_ids = np.repeat(ids.to_numpy()[parts.rows], np.diff(parts.offsets))
        keys, first_idx, counts = np.unique(
            parts.keys, return_index=True, return_counts=True
        )
        tables = (
            {
                "doc_id": ids,
                "size": sets.sizes,
                "digest": pa.array(digests, pa.binary()),
            },
            {
                "key": keys[counts > 1],
                "owner": key_doc_ids[first_idx[counts > 1]],
                "uses": counts[counts > 1],
            },
        )
        structs = [pa.record_batch(table).to_struct_array() for table in tables]
        return [pa.ListArray.from_arrays([0, len(rows)], rows) for rows in structs]

    schema = (
        "sets array<struct<doc_id bigint, size bigint, digest binary>>,"
        "repeats array<struct<key bigint, owner bigint, uses bigint>>"
    )
    batch_stats = stage(map_texts(docs, ["doc_id"], schema, profile_batch))
    sets = batch_stats.select(F.inline("sets"))
    representatives = stage(
        sets.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("original"))
    )
    representative_id = F.coalesce("original", "doc_id").alias("original")
    profiles = sets.join(representatives, "digest", "left").select(
        "doc_id", "size", representative_id
    )
    return stage(profiles), batch_stats.select(F.inline("repeats"))


def _most_frequent_keys(repeated_keys: DataFrame, limit: int) -> pa.Table:
    """Return (key, leader) for up to `limit` of the most frequent keys.

    Any omitted key accounts for at most 1/`limit` of all occurrences, plus one per batch.
    """
    totals = stage(
        repeated_keys.groupBy("key").agg(
            F.sum("uses").alias("uses"), F.min("owner").alias("leader")
        )
    )
    # Safe to collect: one row per distinct frequency, at most about the square root of the total occurrences.
    histogram = sorted(totals.groupBy("uses").count().collect(), reverse=True)
    cumulative_keys = accumulate(num_keys for _, num_keys in histogram)
    cutoff = next(
        (
            frequency
            for (frequency, _), num_keys in zip(histogram, cumulative_keys)
            if num_keys > limit
        ),
        0,
    )
    return (
        totals.where(F.col("uses") > cutoff)
        .select("key", "leader")
        .toArrow()
        .sort_by("key")
    )


def _find_followers(
    docs: DataFrame, similarity: SimilarityThreshold, frequent_keys: pa.Table
) -> DataFrame:
    """Return (band, leader, doc_id, keys), counting each document's blocking keys per leader other than itself."""
    hot_keys = frequent_keys["key"].to_numpy()
    hot_key_leaders = frequent_keys["leader"].to_numpy()

    def compute_blocking_keys(
        texts: pa.Array, ids: pa.Array
    ) -> list[np.ndarray | pa.Array]:
        rows, keys = similarity.meeting_keys(similarity.sets(texts), hot_keys)
        key_doc_ids = ids.to_numpy()[rows]
        leaders = np.zeros_like(keys)
        is_hot, hot_key_idx = find_in_sorted(hot_keys, keys)
        leaders[is_hot] = hot_key_leaders[hot_key_idx]
        # Salt hot keys to avoid skew. Their leaders are already known, so their rows needn't share a partition.
        keys[is_hot] ^= mix64(key_doc_ids[is_hot]).view(np.int64) << BAND_BITS
        return [keys, key_doc_ids, pa.array(leaders, mask=~is_hot)]

    doc_keys = map_texts(
        docs,
        ["doc_id"],
        "key bigint, doc_id bigint, leader bigint",
        compute_blocking_keys,
    )
    leader = F.coalesce("leader", F.min("doc_id").over(Window.partitionBy("key")))
    return (
        doc_keys.withColumn("leader", leader)
        .where("leader != doc_id")
        .groupBy(F.expr(f"key & {2**BAND_BITS - 1} as band"), "leader", "doc_id")
        .agg(F.count("*").alias("keys"))
    )


def _assign_buckets(followers: DataFrame) -> DataFrame:
    """Return (band, leader, doc_id) assignments, including leaders. Buckets merge one hop only, to avoid chaining."""
    primary_leaders = followers.groupBy("band", "doc_id").agg(
        F.expr("min_by(leader, struct(-keys, leader)) as home")
    )
    return followers.join(
        stage(primary_leaders.withColumnRenamed("doc_id", "leader")),
        _BUCKET_KEY,
        "left",
    ).selectExpr(
        "band",
        "coalesce(home, leader) as leader",
        "explode(array(leader, doc_id)) as doc_id",
    )


def _get_bucket_members(
    buckets: DataFrame, profiles: DataFrame, tiling: TilingConfig
) -> DataFrame:
    """Return the representatives in each bucket that has more than one.

    `load` is the fraction of a block that a member fills, and `blocks` is the number of blocks its bucket needs.
    """
    load = F.greatest(
        F.max("size") / tiling.block_shingles, F.lit(1 / tiling.block_docs)
    )
    members = stage(
        buckets.distinct()
        .join(profiles, "doc_id")
        .groupBy(*_BUCKET_KEY, F.col("original").alias("doc_id"))
        .agg(F.least(load, F.lit(1.0)).alias("load"))
    )
    totals = members.groupBy(*_BUCKET_KEY).agg(
        F.count("*").alias("members"), F.ceil(F.sum("load")).alias("blocks")
    )
    return stage(
        members.join(stage(totals.where("members > 1").drop("members")), _BUCKET_KEY)
    )


def _find_component_roots(
    members: DataFrame, sets: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Return (node, root) for each representative that is connected to one with a lower doc_id."""
    roots = connected_components(
        _find_edges(_single_block_tiles(members), sets, similarity)
    )
    multi_block_members = members.where("blocks > 1")
    if multi_block_members.isEmpty():
        return roots
    new_edges = stage(
        _find_edges(_block_pair_tiles(multi_block_members, roots), sets, similarity)
    )
    return (
        roots if new_edges.isEmpty() else connected_components(new_edges.union(roots))
    )


def _block_id(num_blocks: Column, salt: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", *_BUCKET_KEY, salt), num_blocks)


def _single_block_tiles(members: DataFrame) -> DataFrame:
    """Assign members to one tile per block.

    Multi-block buckets are partitioned twice with different salts, so that a cluster's blocks overlap and connect.
    """
    return (
        members.withColumn(
            "deal",
            F.explode(F.when(F.col("blocks") > 1, F.lit([0, 1])).otherwise(F.lit([0]))),
        )
        .withColumn(
            "block",
            F.col("deal") * F.col("blocks") + _block_id(F.col("blocks"), F.col("deal")),
        )
        .selectExpr(
            *_BUCKET_KEY, "doc_id", "doc_id as label", "block", "block as other_block"
        )
    )


def _block_pair_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign members to the tiles that may still contain a new edge.

    Each bucket's largest component gets the last blocks, which are not compared with each other.
    """
    labelled = stage(
        members.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).selectExpr(*_BUCKET_KEY, "doc_id", "load", "coalesce(root, doc_id) as label")
    )
    bucket_stats = (
        labelled.groupBy(*_BUCKET_KEY, "label")
        .agg(F.sum("load").alias("load"))
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.max_by("label", "load").alias("main"),
            F.ceil(F.max("load")).alias("main_blocks"),
            F.ceil(F.sum("load") - F.max("load")).alias("rest_blocks"),
        )
        .where("rest_blocks > 0")
    )
    is_main = F.col("label") == F.col("main")
    main_blocks = F.col("main_blocks")
    rest_blocks = F.col("rest_blocks")
    other_blocks = F.sequence(
        F.lit(0), F.when(is_main, rest_blocks).otherwise(rest_blocks + main_blocks) - 1
    )
    block = F.when(is_main, rest_blocks + _block_id(main_blocks, F.lit(0))).otherwise(
        _block_id(rest_blocks, F.lit(0))
    )
    return labelled.join(stage(bucket_stats), _BUCKET_KEY).select(
        *_BUCKET_KEY,
        "doc_id",
        "label",
        block.alias("block"),
        F.explode(other_blocks).alias("other_block"),
    )


def _group_by_tile(assignments: DataFrame, sets: DataFrame) -> GroupedData:
    block_pair = {
        "low": F.least("block", "other_block"),
        "high": F.greatest("block", "other_block"),
    }
    return (
        assignments.join(sets, "doc_id")
        .withColumns(block_pair)
        .groupBy(*_BUCKET_KEY, "low", "high")
    )


def _sort_sets_by_size(
    tile: pa.Table,
) -> tuple[ShingleSets, np.ndarray, np.ndarray | None]:
    """Return a tile's non-empty sets sorted by size, their labels, and their block ids (None for a single block)."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy()
    order = np.argsort(sizes)[np.count_nonzero(sizes == 0) :]
    shingles = (
        tile["shingles"].combine_chunks().take(order).values.to_numpy().view(np.uint64)
    )
    blocks = (
        None if tile["low"][0] == tile["high"][0] else tile["block"].to_numpy()[order]
    )
    return (
        ShingleSets(shingles, lengths_to_offsets(sizes[order])),
        tile["label"].to_numpy()[order],
        blocks,
    )


def _find_edges(
    assignments: DataFrame, sets: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sorted_sets, labels, blocks = _sort_sets_by_size(tile)
        roots = similarity.connect(sorted_sets, labels, blocks)
        return pa.table(
            {"node": labels[roots != labels], "neighbour": roots[roots != labels]}
        )

    return _group_by_tile(assignments, sets).applyInArrow(
        find_tile_edges, "node long, neighbour long"
    )


def _merge_groups_by_doc_id(groups: DataFrame) -> DataFrame:
    """Aggregate to one row per doc_id, merging any groups that share a doc_id."""
    node_bounds = F.min("node").alias("node"), F.max("node").alias("last")
    doc_groups = stage(
        groups.groupBy("doc_id").agg(F.max("size").alias("size"), *node_bounds)
    )
    multi_group_docs = doc_groups.where("node != last").selectExpr(
        "doc_id", "node as neighbour"
    )
    if not multi_group_docs.isEmpty():
        roots = connected_components(groups.join(multi_group_docs, "doc_id"))
        doc_groups = doc_groups.join(roots, "node", "left").withColumn(
            "node", F.coalesce("root", "node")
        )
    return doc_groups.selectExpr("doc_id", "size as n_shingles", "node as component_id")
