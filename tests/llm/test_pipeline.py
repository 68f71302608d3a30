from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from starwake.llm.queries import read_table
from starwake.runtime.scratch import stage
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    edited,
    table,
    with_extra_columns,
)
from tests.support.frames import collect_rows

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def run_pipeline_stages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> list[DataFrame]:
    return [
        docs := stage(transform(spark, docs, corpus_dir))
        for _, transform in corpus_pipeline.STAGES
    ]


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    labelled_df = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    high_quality_df = labelled_df.where(
        "quality = 1 and lang = 'en' and n_chars > 3000"
    ).orderBy("doc_id")
    (clean_text,), (other_text,) = collect_rows(
        high_quality_df.where("toxic = 0").select("text").limit(2)
    )
    toxic_text = high_quality_df.where("toxic = 1").first().text
    texts = [
        clean_text,
        None,
        "",
        "1 + 1",
        toxic_text,
        clean_text,
        edited(random.Random(1), clean_text, 2),
        other_text * 300,
    ]
    docs = table(
        spark, DOCS_SCHEMA, [*enumerate(texts), (0, clean_text), (None, clean_text)]
    )
    docs = with_extra_columns(
        docs, "lang", "score", "is_kept", "component_id", "n_tokens", "slot"
    )

    *filtered_dfs, plan = run_pipeline_stages(spark, docs, data_dir)
    assert [df.columns for df in filtered_dfs] == [docs.columns] * 3
    assert all(set(collect_rows(df)) <= set(collect_rows(docs)) for df in filtered_dfs)
    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in (*filtered_dfs, plan)
    ]
    assert ids_by_stage == [
        {None, 0, 4, 5, 6, 7},
        {None, 0, 5, 6, 7},
        {None, 0, 7},
        {None, 0, 7},
    ]


def test_all_stages_handle_empty_input(spark, data_root):
    assert all(
        result.isEmpty()
        for result in run_pipeline_stages(
            spark, make_documents(spark, []), str(data_root / "sf0.001")
        )
    )


def test_pipeline_deduplicates_corpus_and_retains_clean_texts(spark, data_dir):
    retained_df = corpus_pipeline.run(spark, data_dir).where("token_start = 0")
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    texts = [row.text for row in docs.join(retained_df, "doc_id").collect()]
    clean_texts, toxic_texts = (
        {
            row.text
            for row in docs.join(labels, "doc_id").where(f"toxic = {label}").collect()
        }
        for label in (0, 1)
    )
    assert len(texts) == len(set(texts))
    assert len(clean_texts & set(texts)) >= 0.9 * len(clean_texts)
    assert len(toxic_texts & set(texts)) <= 0.3 * len(toxic_texts)


def test_cli_reports_row_counts_and_rerun_skips_completed_stages(
    spark, data_root, tmp_path, capsys
):
    corpus_dir = str(data_root / "sf0.001")
    corpus_pipeline.main([corpus_dir, str(tmp_path)], spark)
    counts = json.loads(capsys.readouterr().out)
    output_paths = sorted(tmp_path.iterdir())
    assert list(counts) == [name for name, _ in corpus_pipeline.STAGES]
    assert (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count()
        == counts["packing"]
        > 0
    )
    assert sorted(tmp_path.iterdir()) == output_paths
