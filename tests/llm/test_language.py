from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starwake.llm.language import (
    LanguageModel,
    identify_language,
    filter_known_languages,
    train_language_model,
)
from starwake.llm.queries import language_predictions, read_table
from starwake.llm.training import sample_per_class
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    random_text,
    table,
    with_extra_columns,
)
from tests.support.frames import collect_rows

LABELLED_SCHEMA = "text string, lang string"
ORDER = 3
TRAINING_SAMPLES = [
    (random_text(random.Random(seed), 60, lang), lang)
    for lang in SYLLABLES
    for seed in range(8)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    ignored_rows = [
        (None, "north"),
        ("", "west"),
        ("unlabelled", None),
        *TRAINING_SAMPLES[:3],
    ]
    return train_language_model(
        with_extra_columns(
            table(spark, LABELLED_SCHEMA, TRAINING_SAMPLES + ignored_rows),
            "label",
            "draw",
        ),
        ORDER,
    )


def reference_code_length(training_texts: list[str], text: str) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with full exclusion."""

    def get_byte_contexts(sample: str) -> list[tuple[list[bytes], int]]:
        data = b"\xff" * ORDER + sample.encode()
        return [
            ([data[i - n : i] for n in range(ORDER, -1, -1)], data[i])
            for i in range(ORDER, len(data))
        ]

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in get_byte_contexts(training_text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in get_byte_contexts(text):
        excluded = set()
        for counts in (
            context_counts[context] for context in contexts if context in context_counts
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = [
        "",
        "s",
        "Zürich 漢",
        *(random_text(random.Random(99), 20, lang) for lang in SYLLABLES),
        "sk",
    ]
    texts_by_lang = {
        lang: [text for text, label in TRAINING_SAMPLES if label == lang]
        for lang in sorted(SYLLABLES)
    }
    expected = [
        [
            reference_code_length(training_texts, text)
            for training_texts in texts_by_lang.values()
        ]
        for text in texts
    ]
    assert list(model.trees) == list(texts_by_lang)
    np.testing.assert_allclose(
        model.code_lengths(pa.array(texts)), expected, rtol=1e-12
    )


@pytest.mark.parametrize("context", [b"vin", b"xin", b"xyz", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(model, context):
    bits = model.trees["north"].bits((int.from_bytes(context) << 8) + np.arange(256))
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_prediction_uses_full_text(spark, model):
    text = (
        random_text(random.Random(1), 3_000, "north")
        + " "
        + random_text(random.Random(2), 30_000, "south")
    )
    assert (
        identify_language(make_documents(spark, [text]), model).first().lang_pred
        == "south"
    )


def test_handles_edge_case_rows(spark, model):
    docs = with_extra_columns(
        table(spark, DOCS_SCHEMA, [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "x")]),
        "score",
        "lang_pred",
    )
    result = identify_language(docs, model).collect()
    assert len(result) == len(EDGE_CASE_TEXTS) + 2
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        table(spark, LABELLED_SCHEMA, [("same text", "b"), ("same text", "a")])
    )
    assert collect_rows(
        identify_language(make_documents(spark, ["text"]), tied_model).select(
            "lang_pred", "score"
        )
    ) == [("a", 0.5)]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(make_documents(spark, []), model).isEmpty()
    empty_model = train_language_model(table(spark, LABELLED_SCHEMA, []))
    assert (
        identify_language(make_documents(spark, ["vindal"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_filter_keeps_known_language_rows_unchanged(spark, model):
    docs = with_extra_columns(
        make_documents(
            spark, ["vindal skor", None, "123", "漢字だけの文", "lamito que"]
        ),
        "is_kept",
    )
    assert collect_rows(filter_known_languages(docs, model)) == [
        (0, "vindal skor", "extra"),
        (4, "lamito que", "extra"),
    ]


def test_training_sample_is_capped_and_deduplicated(spark):
    rows = (
        [(f"text {i}", "many") for i in range(900)]
        + [("copy", "few")] * 900
        + [("other", "few")]
    )
    sample = sample_per_class(table(spark, LABELLED_SCHEMA, rows), "lang", 100)
    assert dict(collect_rows(sample.groupBy("label").count())) == {
        "many": 100,
        "few": 2,
    }


def test_held_out_accuracy(spark, data_dir):
    labels_df = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = language_predictions(spark, data_dir).join(labels_df, "doc_id").collect()
    held_out_matches = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and len(held_out_matches) > len(rows) / 5
    assert sum(held_out_matches) >= 0.98 * len(held_out_matches)
