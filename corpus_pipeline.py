"""Build training batches from raw documents: language filtering, toxicity filtering, deduplication and packing.

Each stage has the signature `(spark, docs, sf_dir) -> DataFrame` and processes the previous stage's full output.
All but the last only filter `docs`, preserving extra columns, and empty input produces empty output. Models are
trained on `documents` and `labels` in `sf_dir`, so predictions don't depend on which rows earlier stages dropped.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starwake.llm.bpe import Vocabulary, count_tokens
from starwake.llm.jaccard import drop_near_duplicates
from starwake.llm.language import filter_known_languages, train_language_model
from starwake.llm.packing import plan_batches
from starwake.llm.queries import read_documents, read_table
from starwake.llm.shingles import SimilarityThreshold
from starwake.llm.stages import get_stage_row_counts, run_stages
from starwake.llm.toxicity import drop_toxic, train_toxicity
from starwake.runtime.scratch import new_scratch_path
from starwake.runtime.session import build_session


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or can't be confidently assigned a corpus language."""
    return filter_known_languages(
        docs, train_language_model(read_table(spark, sf_dir, "documents"))
    )


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are treated as non-toxic."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the lowest doc_id per cluster.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityThreshold(words=5, percent=80))


def training_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's BPE tokens to a padded batch. Null or empty text yields a zero-length sequence."""
    return plan_batches(count_tokens(docs, Vocabulary.load()))


STAGES = [
    ("language_id", known_languages),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_group),
    ("packing", training_batches),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output as Parquet.

    Output is written to `work_dir`, which defaults to a new directory under the shared scratch directory. Pass the
    directory of an interrupted run to resume after its last completed stage.
    """
    return run_stages(
        STAGES,
        read_documents(spark, sf_dir),
        sf_dir,
        work_dir or new_scratch_path(spark, "corpus"),
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("work_dir", help="the folder for every stage's result")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    run(spark, args.data_dir, args.work_dir)
    print(json.dumps(get_stage_row_counts(spark, STAGES, args.work_dir)))


if __name__ == "__main__":
    main()
