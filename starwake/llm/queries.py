"""Queries that run the corpus operators with production settings. Each is `(spark, data_dir) -> DataFrame`.

The data directory contains `documents.parquet` (doc_id, text, lang), `labels.parquet` (doc_id, toxic) and
`embeddings.parquet` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwake.llm.bpe import Vocabulary, count_tokens, round_trip
from starwake.llm.jaccard import near_duplicate_groups
from starwake.llm.language import identify_language, train_language_model
from starwake.llm.neighbours import build_index, search
from starwake.llm.packing import plan_batches
from starwake.llm.sensitivity import edit_sensitivity
from starwake.llm.sharding import assign_shards
from starwake.llm.shingles import SimilarityThreshold
from starwake.llm.toxicity import score_toxicity, train_toxicity
from starwake.llm.training import is_held_out
from starwake.runtime.scratch import stage
from starwake.runtime.sizing import repartition_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums for verifying a token file."""
    return round_trip(
        read_documents(spark, data_dir), Vocabulary.load(vocabulary_file)
    ).selectExpr(
        "doc_id",
        "octet_length(token_bytes) div 4 as n_tokens",
        "sha2(token_bytes, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each embedding whose id is a multiple of `query_stride`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        stage(build_index(embeddings)),
        embeddings.where(F.col("vec_id") % query_stride == 0),
        k,
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return the shard, slot, size and checksum of every document.

    Shards are balanced by bytes (recorded in `law`), so adding one rebalances all of them and `grown_shard` is null.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.expr("crc32(coalesce(text, ''))")
    )
    return assign_shards(docs, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def fingerprint_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to a half-rewritten copy and to another document."""
    return edit_sensitivity(read_table(spark, data_dir, "documents"))


def length_bucket_batches(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Plan padded training batches for all documents, measured in BPE tokens."""
    return plan_batches(
        count_tokens(read_documents(spark, data_dir), Vocabulary.load(vocabulary_file))
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents connected by a Jaccard similarity of at least 85% on four-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityThreshold(words=4, percent=85)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    held_out = is_held_out(folds=4, remainder=2)
    model = train_language_model(
        read_table(spark, data_dir, "documents").where(~held_out)
    )
    return identify_language(read_documents(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    held_out = is_held_out(folds=3, remainder=1)
    docs = read_documents(spark, data_dir)
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_windows",
        "toxic_windows",
    )
