"""Run pipeline stages over a corpus in sequence, checkpointing each so that an interrupted run can resume.

    <stage>-<attempt>/    the stage's output, as Parquet
    <stage>.json          completion marker, written last: the successful attempt, its input lineage and row count

A failed attempt writes no completion marker, so its output is never read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starwake.runtime.files import Folder, ManagedFolder
from starwake.runtime.scratch import scratch_scope
from starwake.runtime.sizing import estimate_input_bytes
from starwake.sources.tables import write_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    stages: Sequence[Stage], docs: DataFrame, data_dir: str, work_dir: str
) -> DataFrame:
    """Run each stage on the previous stage's output, skipping completed stages, and return the final output.

    Raises ValueError if a completion marker records a different data directory, input size or upstream stages.
    Changes to a stage's code or settings are not detected and require a new `work_dir`.
    """
    spark = docs.sparkSession
    folder = Folder(spark, work_dir)
    lineage = [data_dir.rstrip("/"), estimate_input_bytes(docs)]
    for name, transform in stages:
        if not folder.exists(_completion_marker_name(name)):
            attempt = ManagedFolder(spark, folder.path, name)
            with scratch_scope(spark):
                num_rows = write_table(
                    transform(spark, docs, data_dir), attempt.path
                ).count()
            metadata = {"attempt": attempt.name, "origin": lineage, "rows": num_rows}
            folder.publish_text(_completion_marker_name(name), json.dumps(metadata))
        marker = _read_completion_marker(folder, name)
        if marker["origin"] != lineage:
            raise ValueError(
                f"the stage {name} in {work_dir} ran on other input; use a new folder"
            )
        docs = spark.read.parquet(folder / marker["attempt"])
        lineage = [*lineage, marker["attempt"]]
    return docs


def get_stage_row_counts(
    spark: SparkSession, stages: Sequence[Stage], work_dir: str
) -> dict[str, int]:
    """Return the output row count of each completed stage, without triggering a Spark job."""
    folder = Folder(spark, work_dir)
    return {
        name: _read_completion_marker(folder, name)["rows"]
        for name, _ in stages
        if folder.exists(_completion_marker_name(name))
    }


def _read_completion_marker(folder: Folder, stage_name: str) -> dict:
    return json.loads(folder.read_text(_completion_marker_name(stage_name)))


def _completion_marker_name(stage_name: str) -> str:
    return f"{stage_name}.json"
