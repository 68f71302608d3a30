from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starwake.llm.stages import get_stage_row_counts, run_stages
from starwake.runtime.scratch import stage
from tests.llm.corpus import make_documents
from tests.support.frames import assert_same_rows

DROP_EMPTY_STAGE = (
    "with_text",
    lambda _spark, docs, _corpus_dir: stage(docs.where("text != ''")),
)
UPPERCASE_STAGE = (
    "shouted",
    lambda _spark, docs, _corpus_dir: docs.withColumn("text", F.upper("text")),
)


def make_failing_stage(name: str) -> tuple:
    return name, lambda _spark, docs, _corpus_dir: docs.withColumn(
        "text", F.raise_error("text").cast("string")
    )


def test_run_resumes_after_last_completed_stage(spark, tmp_path):
    docs = stage(make_documents(spark, ["a", None, "b", ""]))
    work_dir = str(tmp_path)
    with pytest.raises(PySparkException):
        run_stages(
            [DROP_EMPTY_STAGE, make_failing_stage("shouted")], docs, "corpus", work_dir
        )
    assert get_stage_row_counts(
        spark, [DROP_EMPTY_STAGE, UPPERCASE_STAGE], work_dir
    ) == {"with_text": 2}
    assert_same_rows(
        run_stages(
            [make_failing_stage("with_text"), UPPERCASE_STAGE], docs, "corpus", work_dir
        ),
        [(0, "A"), (2, "B")],
    )


def test_rejects_checkpoints_from_different_input_or_stages(spark, tmp_path):
    docs = stage(make_documents(spark, ["a"]))
    work_dir = str(tmp_path)
    run_stages([DROP_EMPTY_STAGE, UPPERCASE_STAGE], docs, "corpus", work_dir)
    for changed_args in (
        ([DROP_EMPTY_STAGE], stage(make_documents(spark, ["a", "and more"])), "corpus"),
        ([DROP_EMPTY_STAGE], docs, "another corpus"),
        ([UPPERCASE_STAGE], docs, "corpus"),
        ([DROP_EMPTY_STAGE, DROP_EMPTY_STAGE], docs, "corpus"),
    ):
        with pytest.raises(ValueError, match="other input"):
            run_stages(*changed_args, work_dir)


def test_empty_result_preserves_columns(spark, tmp_path):
    result = run_stages(
        [DROP_EMPTY_STAGE, UPPERCASE_STAGE],
        make_documents(spark, [None]),
        "corpus",
        str(tmp_path),
    )
    assert result.isEmpty() and result.columns == ["doc_id", "text"]
