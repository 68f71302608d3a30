"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "north": ("sk", "or", "vin", "dal", "hei", "mø", "rund", "e"),
    "south": ("la", "mi", "to", "que", "ri", "ña", "so", "a"),
    "east": ("ка", "ро", "ми", "ст", "ви", "до", "не", "а"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "?!",
    "12 34",
    "😀 é 漢字",
    "a" * 50_000,
    "long text " * 30_000,
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, DOCS_SCHEMA, enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in names})


def random_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[random_text(rng, 1)], [], [words[index]] * 2]
        )
    return " ".join(words)
