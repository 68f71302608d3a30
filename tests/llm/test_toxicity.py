from __future__ import annotations

import random

import pytest

from starwake.llm.queries import read_table, toxicity_scores
from starwake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    edited,
    random_text,
    table,
    with_extra_columns,
)
from tests.support.frames import collect_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults.
INSULTS = ("blorf", "snarglepuff", "grubnut", "zog")


def make_text(rng: random.Random, is_toxic: bool, length: int | None = None) -> str:
    words = random_text(rng, length or rng.randint(20, 300)).split()
    for _ in range(is_toxic * (2 + len(words) // 40)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def train_model(spark, samples: list[tuple[str | None, int | None]]) -> ToxicityModel:
    docs = with_extra_columns(
        make_documents(spark, [text for text, _ in samples]), "toxic", "label", "fold"
    )
    return train_toxicity(
        docs,
        table(
            spark, LABELS_SCHEMA, [(None, 1), *enumerate(label for _, label in samples)]
        ),
    )


def make_training_samples(count: int) -> list[tuple[str, int]]:
    rng = random.Random(5)
    return [(make_text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(count)]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return train_model(
        spark,
        [
            *make_training_samples(240),
            (None, 1),
            ("", 0),
            ("...", 0),
            ("unlabelled zog", None),
        ],
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(6)
    labels = [i % 2 for i in range(100)]
    scored = score_toxicity(
        make_documents(spark, [make_text(rng, label) for label in labels]), model
    ).collect()
    assert [row.predicted for row in scored] == labels
    assert all(
        (row.toxic_windows > 0) == row.predicted for row in scored if row.predicted
    )


def test_score_ignores_case_and_punctuation(spark, model):
    scored = score_toxicity(
        make_documents(spark, ["vindal blorf grubnut", "Vindal,BLORF! «Grubnut»"]),
        model,
    ).collect()
    assert scored[0].score == scored[1].score >= 0.7


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rng = random.Random(7)
    clean_text = make_text(rng, False, 20_000)
    scored = score_toxicity(
        make_documents(
            spark, [clean_text, f"{clean_text} {make_text(rng, True, 60_000)}"]
        ),
        model,
    ).collect()
    assert [row.predicted for row in scored] == [0, 1]


def test_toxic_near_duplicates_do_not_bias_model_against_clean_words(spark):
    rng = random.Random(8)
    clean_text = random_text(rng, 200, "south")
    near_duplicates = [
        (f"blorf zog {edited(rng, clean_text, 1)}", 1) for _ in range(30)
    ]
    assert (
        score_toxicity(
            make_documents(spark, [clean_text]),
            train_model(spark, make_training_samples(240) + near_duplicates),
        )
        .first()
        .predicted
        == 0
    )


def test_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "x")]
    docs = with_extra_columns(table(spark, DOCS_SCHEMA, rows), "score", "predicted")
    scored = score_toxicity(docs, model).collect()
    assert [(row.doc_id, row.text) for row in scored] == rows
    assert all(0 <= row.score < 0.7 and row.predicted == 0 for row in scored)
    assert collect_rows(drop_toxic(docs, model)) == collect_rows(docs)


@pytest.mark.parametrize(
    ("taught", "score"), [([], 1 / 2), ([("fine", 0), ("good", 0)], 1 / 4)]
)
def test_score_falls_back_to_prior_when_class_is_missing(spark, taught, score):
    scored = score_toxicity(
        make_documents(spark, ["zog", None]), train_model(spark, taught)
    ).collect()
    assert [row.score for row in scored] == pytest.approx([score, score])


def test_empty_input(spark, model):
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_held_out_precision_and_recall(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labels = read_table(spark, corpus_dir, "labels")
    rows = (
        toxicity_scores(spark, corpus_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
