"""Run one of the corpus jobs on a data folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starwake.llm import queries
from starwake.runtime.session import build_session

JOBS = (
    queries.language_predictions,
    queries.toxicity_scores,
    queries.similar_document_groups,
    queries.fingerprint_sensitivity,
    queries.nearest_embeddings,
    queries.token_digests,
    queries.length_bucket_batches,
    queries.shard_manifest,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starwake.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument("out", help="a new folder for the result")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
