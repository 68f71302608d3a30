"""Measure fingerprint sensitivity to edits across a corpus, to help choose a near-duplicate threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.functions.search import count_bounds_at_or_below
from starwake.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    text_signatures,
)

_RANGES_PER_TASK = 8
_MAX_RANGES = 2**16
_SAMPLES_PER_RANGE = 8


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited copy, and score its similarity to that copy and to the next document.

    The next document is the one with the next lower doc_id, wrapping around from the lowest to the highest. The edit
    replaces the last half of the code points (rounded down) with an equally long prefix of the next document, or
    all of it if shorter. Null text is treated as empty. Rows with a null doc_id are dropped, and duplicate
    doc_ids keep the lexicographically greatest text.

    Texts are shuffled once, by id range. All later steps group within a range and need no further shuffle.
    """
    key_cols = ["id_range", "is_own", "doc_id"]
    range_window = Window.partitionBy("id_range").orderBy("is_own", "doc_id")
    dedup_window = range_window.orderBy("is_own", "doc_id", "text")
    is_last_for_id = (
        ~F.lead(F.struct(*key_cols)).over(dedup_window).eqNullSafe(F.struct(*key_cols))
    )
    edit_expr = "concat(left(text, n_chars - n_chars div 2), left(coalesce(next_text, ''), n_chars div 2))"
    docs = docs.selectExpr("bigint(doc_id)", "coalesce(text, '') as text").where(
        "doc_id is not null"
    )
    versions = (
        _assign_overlapping_ranges(docs)
        .withColumn("is_chosen", is_last_for_id)
        .where("is_chosen")
        .withColumns(
            {
                "next_text": F.lag("text").over(range_window),
                "n_chars": F.length("text").cast("bigint"),
            }
        )
        .withColumn("edited", F.expr(edit_expr))
        .selectExpr(
            *key_cols,
            "n_chars",
            "stack(2, null, text, sha2(edited, 256), edited) as (edited_sha256, text)",
        )
    )
    original, edited = F.col("own"), F.col("edited")
    return (
        text_signatures(versions, [*key_cols, "n_chars", "edited_sha256"])
        .groupBy(*key_cols, "n_chars")
        .agg(
            F.max("edited_sha256").alias("edited_sha256"),
            F.expr("first(signature) filter (where edited_sha256 is null) as own"),
            F.expr(
                "first(signature) filter (where edited_sha256 is not null) as edited"
            ),
        )
        .withColumn("next", F.lag(original).over(range_window))
        .where("is_own")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            signature_to_hex(original).alias("fingerprint"),
            signature_to_hex(edited).alias("edited_fingerprint"),
            signature_similarity(original, edited).alias("near_edited"),
            signature_similarity(original, F.col("next")).alias("near_next"),
        )
    )


def _assign_overlapping_ranges(docs: DataFrame) -> DataFrame:
    """Partition rows into balanced id ranges, copying each range's last row into the next range (wrapping around)."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _sample_range_bounds(
        docs, min(num_partitions * _RANGES_PER_TASK, _MAX_RANGES)
    )
    primary_range = F.col("passed") - F.col("is_end").cast("int")
    with_range = (
        docs.withColumn(
            "passed",
            count_bounds_at_or_below(F.col("doc_id"), list(map(str, bounds)), "bigint"),
        )
        .withColumn(
            "is_end",
            F.expr(f"doc_id in ({', '.join(f'{bound}L' for bound in bounds)})"),
        )
        .withColumn(
            "is_own", F.expr("explode(if(is_end, array(true, false), array(true)))")
        )
        .withColumn(
            "id_range",
            F.when(F.col("is_own"), primary_range).otherwise(
                F.col("passed") % len(bounds)
            ),
        )
    )
    return with_range.select("id_range", "is_own", "doc_id", "text").repartitionById(
        num_partitions, "id_range"
    )


def _sample_range_bounds(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return inclusive upper bounds for about `num_ranges` id ranges. Sampling affects balance, not correctness."""
    num_rows, max_id = docs.agg(F.count("*"), F.zeroifnull(F.max("doc_id"))).first()
    stride = 1 + num_rows // (num_ranges * _SAMPLES_PER_RANGE)
    sample = (
        docs.select("doc_id")
        .where(F.xxhash64("doc_id") % stride == 0)
        .distinct()
        .collect()
    )
    return sorted({*sorted(row.doc_id for row in sample)[::_SAMPLES_PER_RANGE], max_id})
