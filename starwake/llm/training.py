"""Deterministic sampling and train/test splitting for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.runtime.scratch import stage

MAX_CLASSES = 1_000

_HASH_BUCKETS = 2**40


def is_held_out(folds: int, remainder: int) -> Column:
    """Return whether a document is in the held-out test fold. False if doc_id is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(remainder)


def sample_per_class(df: DataFrame, label_col: str, max_per_class: int) -> DataFrame:
    """Return (label, text) for at most `max_per_class` distinct, untruncated texts per class, sampled by text hash.

    Rows without a label or text are ignored. Large classes are downsampled map-side and deduplicated before the
    shuffle, so no task receives much more than `max_per_class` texts.
    """
    if max_per_class < 1:
        raise ValueError(
            f"at least one example per class is needed, not {max_per_class}"
        )
    labelled = df.select(F.col(label_col).alias("label"), "text").where(
        "label is not null and text != ''"
    )
    class_sizes = stage(
        labelled.groupBy("label").agg(F.approx_count_distinct("text").alias("texts"))
    )
    if class_sizes.count() > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")
    candidates = (
        labelled.join(F.broadcast(class_sizes), "label")
        .withColumn("draw", _uniform_hash("text"))
        .where(F.col("draw") * F.col("texts") < _oversample_size(max_per_class))
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    return (
        candidates.withColumn("place", rank)
        .where(F.col("place") <= max_per_class)
        .select("label", "text")
    )


def sample_rows(df: DataFrame, row_count: int, limit: int) -> DataFrame:
    """Sample at most `limit` of the `row_count` rows in `df` by doc_id hash, downsampling map-side before the sort."""
    return (
        df.where(_uniform_hash("doc_id") * row_count < _oversample_size(limit))
        .orderBy(_uniform_hash("doc_id"), "doc_id")
        .limit(limit)
    )


def _uniform_hash(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def _oversample_size(target_size: int) -> float:
    return 1.25 * target_size + 20
