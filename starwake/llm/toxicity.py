"""Classify toxicity by compression distance, comparing how well two zstandard dictionaries compress text windows.

One dictionary is trained on toxic text and one on non-toxic text. Toxic text is mostly ordinary words, so
dictionaries built on frequency alone differ more by chance than by class. Two techniques reduce that noise:

- Training is contrastive. Each dictionary holds the terms that are far more common in its class than in the other.
- Text is compressed after a word-replacing transform, which encodes each word as a stem hash and a full-word hash.
  A match is then always a shared stem or word, never an arbitrary substring.

Every window is compressed with both dictionaries, and is flagged if the toxic one saves at least a threshold
number of bytes. A text's evidence is the maximum sum of those savings over a sliding span of windows, so a toxic
passage isn't diluted by a long clean text around it. The threshold and probability are calibrated out of fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwake.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    changes,
    hash_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    span_indices,
    split_words,
)
from starwake.llm.tasks import compute_columns, map_texts
from starwake.llm.training import sample_rows
from starwake.operators.joins import union_by_name
from starwake.runtime.scratch import scratch_scope, stage

TOXICITY_THRESHOLD = 0.7
WINDOW_WORDS = 32
SPAN_WINDOWS = 32
STEM_LETTERS = 5
# Candidate values for the minimum savings, in bytes, that flag a window as toxic. Calibration selects one.
WINDOW_THRESHOLDS = (1, 3, 5, 7, 9, 12)

_FOLDS = 5
_NO_FOLD = _FOLDS
# Minimum lift over the other class and minimum G statistic (p < 0.001) for a term to be selected.
_MIN_LIFT, _MIN_G = 5.0, 10.83
_MANY_SETTINGS = 32
# zstandard stores a frame raw unless it shrinks by several bytes. Zero padding lets a single match affect the size.
_FILLER_WORDS = 4
# L2 penalty for each coefficient: intercept, evidence and length.
_RIDGE_PENALTY = np.diag([0.001, 0.05, 1.0])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 10_000,
    dictionary_terms: int = 4_096,
) -> ToxicityModel:
    """Train on the `text` of the documents labelled 0 or 1 in `labels` (doc_id, toxic), ignoring nulls.

    The model is fitted on at most `docs_per_class` distinct, untruncated texts per class, and calibrated to the
    class priors of the full label set. If either class has no examples, it returns a constant score.
    """
    spark = docs.sparkSession
    labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna().distinct()
    class_sizes = _class_sizes(labels, "toxic")
    # Sample the labels before the broadcast join to avoid shuffling the corpus.
    sampled_labels = union_by_name(
        sample_rows(
            labels.where(F.col("toxic") == label),
            int(class_sizes[label]),
            docs_per_class,
        )
        for label in (0, 1)
    )
    labelled = (
        docs.select("doc_id", "text")
        .where("text != ''")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    with scratch_scope(spark):
        sample = labelled.selectExpr(
            "text", "toxic as label", f"pmod(hash(text), {_FOLDS}) as fold"
        )
        sample = stage(sample.distinct())
        sample_sizes = _class_sizes(sample, "label")
        if not sample_sizes.all():
            prior_odds = (class_sizes[1] + 1) / (class_sizes[0] + 1)
            return ToxicityModel(
                DictionaryPair(b"", b""),
                WINDOW_THRESHOLDS[0],
                np.array([np.log(prior_odds), 0, 0]),
            )
        pairs = _train_dictionaries(sample, sample_sizes, dictionary_terms)
        schema = "label int, words bigint, evidence array<bigint>"
        out_of_fold = map_texts(
            sample, ["label", "fold"], schema, partial(_out_of_fold_evidence, pairs)
        ).toArrow()
    return _calibrate(
        pairs[_NO_FOLD],
        out_of_fold,
        class_sizes / class_sizes.sum() * sample_sizes.sum() / sample_sizes,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if score >= `threshold`), and the counts `n_windows` and `toxic_windows`.

    Each row is scored independently on its full text, without a shuffle. A null or empty text has no windows, and
    is scored like a short text with no evidence.
    """
    scored = docs.withColumns(
        compute_columns(
            docs, "score double, n_windows bigint, toxic_windows bigint", model.score
        )
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, without adding columns."""
    return docs.where(
        compute_columns(docs, "score double", lambda texts: model.score(texts)[:1])[
            "score"
        ]
        < threshold
    )


@dataclass(frozen=True)
class DictionaryPair:
    """Raw contents of the non-toxic and toxic compression dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary, and the texts' window offsets and word counts."""
        codes, word_offsets = _encode_words(texts)
        word_counts = np.diff(word_offsets)
        offsets = lengths_to_offsets(-(-word_counts // WINDOW_WORDS))
        windows = np.zeros(
            (offsets[-1], _FILLER_WORDS + WINDOW_WORDS + 1, 2), codes.dtype
        )
        window_idx, word_idx = np.divmod(
            span_indices(offsets[:-1] * WINDOW_WORDS, word_counts), WINDOW_WORDS
        )
        windows[window_idx, _FILLER_WORDS + word_idx] = codes
        return (
            _compressed_sizes(windows, self.ordinary)
            - _compressed_sizes(windows, self.toxic),
            offsets,
            word_counts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: DictionaryPair
    window_threshold: int
    coefficients: np.ndarray

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        savings, offsets, word_counts = self.dictionaries.savings(texts)
        is_toxic = savings >= self.window_threshold
        log_odds = (
            _build_features(_max_span_savings(savings * is_toxic, offsets), word_counts)
            * self.coefficients
        ).sum(axis=1)
        return [
            _logistic(log_odds),
            np.diff(offsets),
            row_sums(is_toxic.astype(np.int64), offsets),
        ]


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (stem hash, word hash) codes for every word, ignoring case and punctuation, and the per-text offsets."""
    data, offsets = to_byte_buffer(texts)
    translation_table = np.array(
        [
            byte if byte > 127 or chr(byte).isalnum() else ord(" ")
            for byte in range(256)
        ],
        np.uint8,
    )
    words, word_offsets = split_words(
        from_byte_buffer(translation_table[data], offsets).cast(pa.large_string())
    )
    vocabulary = pc.replace_substring_regex(
        pc.utf8_lower(words.dictionary), r"[\pP\pZ\pC]", ""
    )
    stems = pc.utf8_slice_codeunits(vocabulary, 0, STEM_LETTERS)
    codes = np.column_stack([~hash_strings(stems), hash_strings(vocabulary)]).astype(
        "<i8"
    )
    return codes.take(words.indices.to_numpy(), axis=0), word_offsets


def _compressed_sizes(windows: np.ndarray, dictionary_bytes: bytes) -> np.ndarray:
    # A fast level leaves literals uncompressed, so only matches affect size. A large hash table avoids missed matches.
    params = zstandard.ZstdCompressionParameters.from_level(
        -1, window_log=18, hash_log=17, min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + dictionary_bytes + bytes(16), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _max_span_savings(savings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum sum of savings over up to `SPAN_WINDOWS` consecutive windows."""
    text_idx = offsets_to_row_indices(offsets)
    prefix_sums = lengths_to_offsets(savings)
    max_savings = np.zeros(len(offsets) - 1, np.int64)
    ends = np.minimum(np.arange(len(savings)) + SPAN_WINDOWS, offsets[text_idx + 1])
    np.maximum.at(max_savings, text_idx, prefix_sums[ends] - prefix_sums[:-1])
    return max_savings


def _class_sizes(df: DataFrame, label_col: str) -> np.ndarray:
    return np.array(
        df.agg(
            F.count_if(F.col(label_col) == 0), F.count_if(F.col(label_col) == 1)
        ).first()
    )


def _count_terms(
    texts: pa.Array, labels: pa.Array, folds: pa.Array
) -> list[np.ndarray]:
    """Return the document frequency and a context bitmap for each (code, class, fold).

    A context is a hash of the two words adjacent to the term's first occurrence in a text.
    """
    codes, offsets = _encode_words(texts)
    context_bits = np.int64(1) << (
        (np.roll(codes[:, 1], 1) ^ np.roll(codes[:, 1], -1) >> 6) & 63
    )
    groups = labels.to_numpy() * _FOLDS + folds.to_numpy()
    text_idx = offsets_to_row_indices(2 * offsets)
    order = np.lexsort([groups[text_idx], codes.ravel()])
    order = order[changes(codes.ravel()[order]) | changes(text_idx[order])]
    sorted_codes = codes.ravel()[order]
    sorted_groups = groups[text_idx[order]]
    starts = np.flatnonzero(changes(sorted_codes) | changes(sorted_groups))
    doc_freqs = np.diff(starts, append=len(order))
    return [
        sorted_codes[starts],
        *np.divmod(sorted_groups[starts], _FOLDS),
        doc_freqs,
        np.bitwise_or.reduceat(context_bits[order // 2], starts),
    ]


def _train_dictionaries(
    sample: DataFrame, class_sizes: np.ndarray, max_terms: int
) -> list[DictionaryPair]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all folds."""
    schema = "code bigint, label int, fold int, texts bigint, settings bigint"
    term_counts = map_texts(sample, ["label", "fold"], schema, _count_terms)

    def aggregate_excluding_fold(fold: int) -> Column:
        filter_clauses = (
            f"filter (where label = {label} and fold != {fold})" for label in (0, 1)
        )
        agg_template = "struct(zeroifnull(sum(texts) {0}) as texts, bit_count(zeroifnull(bit_or(settings) {0})) as settings)"
        return F.array(
            *(F.expr(agg_template.format(clause)) for clause in filter_clauses)
        )

    label = F.col("label")
    class_stats = F.col("uses")[label]
    other_count = F.col("uses")[1 - label]["texts"]
    # Near-duplicates and shared passages repeat a term in the same context, so those occurrences count only once.
    effective_count = F.when(
        class_stats["settings"] < _MANY_SETTINGS, class_stats["settings"]
    ).otherwise(class_stats["texts"])
    class_prior = F.lit((class_sizes / class_sizes.sum()).tolist())[label]

    def g_test_term(observed: Column, expected_fraction: Column) -> Column:
        return F.when(
            observed > 0,
            2
            * observed
            * F.log(observed / ((effective_count + other_count) * expected_fraction)),
        ).otherwise(0)

    rank_window = Window.partitionBy("left_out", "label").orderBy(
        F.desc("strength"), "code"
    )
    top_terms = (
        term_counts.groupBy("code")
        .agg(
            F.array(*map(aggregate_excluding_fold, range(_NO_FOLD + 1))).alias(
                "by_fold"
            )
        )
        .select("code", F.posexplode("by_fold").alias("left_out", "uses"))
        .withColumn("label", F.explode(F.lit([0, 1])))
        .withColumn(
            "strength",
            g_test_term(effective_count, class_prior)
            + g_test_term(other_count, 1 - class_prior),
        )
        .where(
            (
                effective_count / class_prior
                >= _MIN_LIFT * other_count / (1 - class_prior)
            )
            & (F.col("strength") >= _MIN_G)
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= max_terms)
        .groupBy("left_out", "label")
        # Put the top-ranked terms last, where the compressor matches them most reliably and with the shortest offsets.
        .agg(F.sort_array(F.collect_list(F.struct("place", "code")), asc=False)["code"])
    )
    contents = {
        (fold, label): np.array(codes, "<i8").tobytes()
        for fold, label, codes in top_terms.collect()
    }
    return [
        DictionaryPair(contents.get((fold, 0), b""), contents.get((fold, 1), b""))
        for fold in range(_NO_FOLD + 1)
    ]


def _out_of_fold_evidence(
    pairs: Sequence[DictionaryPair], texts: pa.Array, labels: pa.Array, folds: pa.Array
) -> list[Sequence]:
    """Compute each text's evidence at every threshold, using the dictionaries trained without its fold."""
    word_counts = np.zeros(len(texts), np.int64)
    evidence = np.zeros((len(texts), len(WINDOW_THRESHOLDS)), np.int64)
    for fold in folds.unique().to_pylist():
        fold_mask = folds.to_numpy() == fold
        savings, offsets, word_counts[fold_mask] = pairs[fold].savings(
            texts.filter(fold_mask)
        )
        for threshold_idx, threshold in enumerate(WINDOW_THRESHOLDS):
            evidence[fold_mask, threshold_idx] = _max_span_savings(
                savings * (savings >= threshold), offsets
            )
    return [labels, word_counts, evidence.tolist()]


def _calibrate(
    dictionaries: DictionaryPair, out_of_fold: pa.Table, class_weights: np.ndarray
) -> ToxicityModel:
    """Fit a logistic regression for each window threshold and return the model with the lowest loss."""
    table = np.column_stack(
        [
            out_of_fold["label"],
            out_of_fold["words"],
            out_of_fold["evidence"].to_pylist(),
        ]
    )
    # Sort so that floating-point rounding doesn't depend on task completion order.
    labels, word_counts, *evidence_by_threshold = table[np.lexsort(table.T)].T
    fits = [
        _fit_logistic(
            _build_features(evidence, word_counts), labels, class_weights[labels]
        )
        for evidence in evidence_by_threshold
    ]
    best_idx = int(np.argmin([loss for loss, _ in fits]))
    return ToxicityModel(dictionaries, WINDOW_THRESHOLDS[best_idx], fits[best_idx][1])


def _build_features(evidence: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Build the feature matrix, normalising evidence by span length because longer spans have more chance matches."""
    span_lengths = 1 + np.minimum(word_counts / WINDOW_WORDS, SPAN_WINDOWS)
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            np.log1p(evidence / span_lengths),
            np.log(span_lengths),
        ]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a weighted, L2-regularised logistic regression and return its loss and coefficients.

    Uses Newton's method with step halving.
    """

    def loss(candidate: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ candidate))
            + candidate @ _RIDGE_PENALTY @ candidate / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = _logistic(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - labels))
            + _RIDGE_PENALTY @ coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + _RIDGE_PENALTY
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(6)), key=loss
        )
    return loss(coefficients), coefficients


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
