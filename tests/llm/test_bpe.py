from __future__ import annotations

import hashlib
import struct
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwake.llm import bpe, pretokens
from starwake.llm.queries import token_digests
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_extra_columns,
)
from tests.support.frames import assert_same_rows, collect_rows

FRAGMENTS = [
    *"' \n\tstmdSa1.é\xa0 \x1c\x85\0",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "😀",
]


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / bpe.DEFAULT_FILE))


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_with_reference(library, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_pretokenization_matches_reference_for_all_characters(vocabulary, library):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    for text in (
        "a".join(characters[:250_000]),
        "1".join(characters[:250_000]),
        "".join(characters[250_000:]),
    ):
        pieces, _ = pretokens.split(pa.array([text]), vocabulary.kinds, ())
        expected = [
            text[start:stop].encode()
            for _, (start, stop) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert pieces.to_pylist() == expected


def test_encodes_counts_and_decodes_edge_case_rows(spark, vocabulary, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    docs = with_extra_columns(
        table(spark, DOCS_SCHEMA, rows), "token_ids", "decoded", "n_tokens", "kept"
    )
    result = bpe.count_tokens(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary), vocabulary
    ).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        assert row.token_ids == encode_with_reference(library, row.text)
        assert (row.decoded, row.n_tokens, row.kept) == (
            row.text or "",
            len(row.token_ids),
            "extra",
        )


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # Deliberately invalid UTF-8.
    docs = spark.range(1).select(F.unhex(F.lit("61FF62")).cast("string").alias("text"))
    assert bpe.round_trip(docs, vocabulary).first().decoded == "a�b"


def test_decode_skips_unknown_ids_and_replaces_truncated_characters(
    spark, vocabulary, library
):
    truncated_ids = encode_with_reference(library, "a😀")[:-1]
    df = table(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([64, None, -3, 10**6, 65],), (truncated_ids,)],
    )
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        "",
        "",
        "ab",
        library.decode(truncated_ids),
    ]


def test_handles_empty_input(spark, vocabulary):
    assert collect_rows(bpe.round_trip(make_documents(spark, []), vocabulary)) == []


def test_rejects_non_byte_level_tokenizers(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(str(tokenizer_dir / "word_bpe_49k.json"))


def test_corpus_digests_match_reference(spark, data_dir, library):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = encode_with_reference(library, text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids, skip_special_tokens=False)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    docs = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert_same_rows(
        token_digests(spark, data_dir), [compute_digests(**doc) for doc in docs]
    )
