"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in its longest known context,
escaping to shorter contexts until one contains it, using method C escape counts and full exclusion. The counts
are frozen after training, so a text's code length is exact and doesn't depend on any other text. The predicted
language is the one that encodes the whole text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwake.llm.arrays import to_byte_buffer, find_in_sorted, row_sums
from starwake.llm.tasks import compute_columns, map_texts
from starwake.llm.training import sample_per_class
from starwake.runtime.scratch import scratch_scope

UNDETERMINED = "und"
MAX_ORDER = 6

# This byte never occurs in UTF-8, so it can safely pad the context at the start of a text.
_START_PADDING_BYTE = 0xFF


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    docs_per_language: int = 4_000,
    max_grams: int = 2_000_000,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows where either is missing.

    The model is fitted on at most `docs_per_language` distinct, untruncated texts per language. Its size is capped
    at `max_grams` n-grams (context plus next byte), selected round-robin across languages, most frequent first.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}, not {order}")
    with scratch_scope(docs.sparkSession):
        sample = sample_per_class(docs, "lang", docs_per_language)
        batch_counts = map_texts(
            sample,
            ["label"],
            "lang string, gram bigint, n bigint",
            partial(_count_ngrams, order),
        )
        counts = (
            batch_counts.groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
                ),
            )
            .orderBy("place", "lang")
            .limit(max_grams)
            .toArrow()
        )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree.grow(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score` under a uniform prior, and its `bits_per_byte`.

    Each row is scored independently on its full text, without a shuffle. Ties are broken by language name.
    If the text is null or has no letters, or the model is empty, the result is `und` with score 0 and null bits.
    """
    return docs.withColumns(
        compute_columns(
            docs, "lang_pred string, score double, bits_per_byte double", model.predict
        )
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows whose predicted language meets the `min_score` and `max_bits_per_byte` thresholds.

    By default, the language must be at least as likely as all others combined, and its encoding must be no larger
    than the raw text.
    """

    def is_known_language(texts: pa.Array) -> list[np.ndarray]:
        _, scores, bits_per_byte = model.predict(texts)
        return [
            (scores >= min_score)
            & (bits_per_byte.to_numpy(zero_copy_only=False) <= max_bits_per_byte)
        ]

    return docs.where(
        compute_columns(docs, "is_kept boolean", is_known_language)["is_kept"]
    )


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits with shape (texts, languages). Each distinct n-gram is scored once per tree."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        ngrams = pa.array(ngrams).dictionary_encode()
        distinct = ngrams.dictionary.to_numpy()
        indices = ngrams.indices.to_numpy()
        return np.column_stack(
            [
                row_sums(tree.bits(distinct).take(indices), offsets)
                for tree in self.trees.values()
            ]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        if not self.trees:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        return (
            np.where(
                has_letter,
                np.array(list(self.trees), object)[bits.argmin(axis=1)],
                UNDETERMINED,
            ),
            has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~has_letter,
            ),
        )


@dataclass(frozen=True)
class ContextTreeLevel:
    """The nodes at one depth of a context tree. An n-gram is a context plus its next byte, packed into one integer.

    `counts` is aligned with the sorted `grams`. The other arrays are aligned with the sorted `contexts`: `totals`
    is each context's total count, `followers` is its number of distinct next bytes, and `excluded` is the count of
    those bytes in the parent context, which is excluded there after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """PPM context tree for one language, with levels indexed by context length from 0."""

    levels: Sequence[ContextTreeLevel]

    @classmethod
    def grow(
        cls, max_order_ngrams: np.ndarray, frequencies: np.ndarray, order: int
    ) -> ContextTree:
        levels: list[ContextTreeLevel] = []
        for depth in range(order + 1):
            ngrams, ngram_idx = np.unique(
                _last_bytes(max_order_ngrams, depth + 1), return_inverse=True
            )
            counts = np.bincount(ngram_idx, frequencies)
            contexts, context_idx, num_successors = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            # The root's parent is the uniform (order -1) model, in which every byte has a count of 1.
            parent_counts = (
                levels[-1].counts[
                    np.searchsorted(levels[-1].grams, _last_bytes(ngrams, depth))
                ]
                if depth
                else None
            )
            totals = np.bincount(context_idx, counts)
            excluded = np.bincount(context_idx, parent_counts)
            levels.append(
                ContextTreeLevel(
                    ngrams, counts, contexts, totals, num_successors, excluded
                )
            )
        return cls(levels)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.argsort(ngrams)
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            has_context, context_idx = find_in_sorted(level.contexts, suffixes >> 8)
            has_ngram, ngram_idx = find_in_sorted(level.grams, suffixes)
            weight = level.followers[context_idx].astype(float)
            weight[has_ngram[has_context]] = level.counts[ngram_idx]
            matched = pending[has_context]
            probs[matched] *= weight / (
                level.totals[context_idx]
                - excluded[matched]
                + level.followers[context_idx]
            )
            excluded[matched] = level.excluded[context_idx]
            pending = pending[~has_ngram]
        probs[pending] /= 256 - excluded[pending]
        return -np.log2(probs)


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (256**num_bytes - 1)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte (the byte and the `order` bytes before it), and the text offsets."""
    data, offsets = to_byte_buffer(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data, np.zeros(1, np.uint8)])
    ngrams = _last_bytes(np.ndarray(len(data), ">i8", padded, strides=1), order + 1)
    start_padding = int.from_bytes(bytes([_START_PADDING_BYTE]) * (order + 1))
    for position in range(order):
        text_bits = 8 * (position + 1)
        ngrams[offsets[:-1][np.diff(offsets) > position] + position] |= (
            start_padding >> text_bits << text_bits
        )
    return ngrams, offsets


def _count_ngrams(order: int, texts: pa.Array, langs: pa.Array) -> list[pa.Array]:
    tables = []
    for lang in langs.unique():
        counts = pc.value_counts(
            _extract_ngrams(texts.filter(pc.equal(langs, lang)), order)[0]
        )
        tables.append([pa.repeat(lang, len(counts)), *counts.flatten()])
    return [pa.concat_arrays(column) for column in zip(*tables)]
