"""Byte-level BPE tokenization using an inverted index of symbol pairs.

Each task stores the distinct pre-tokens of its texts as one linked list of symbols and indexes the positions of
every mergeable pair. It processes the indexed merge ranks in ascending order, merges all occurrences of a rank
at once, and indexes the resulting pairs. The cost therefore scales with the number of merges in distinct
pre-tokens, and a very long pre-token costs no more than many short ones. No shuffle is required.

Each input row produces one output row, including duplicates. Null text is treated as empty and has no tokens.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    changes,
    find_in_sorted,
    lengths_to_offsets,
    positions_in_runs,
    row_sums,
    slice_by_size,
)
from starwake.llm.pretokens import character_classes, split
from starwake.llm.tasks import BATCH_BYTES, compute_columns

DEFAULT_FILE = "byte_bpe_50k.json"
# Partitions with more text than this are indexed in batches to bound task memory.
INDEX_BYTES = BATCH_BYTES

_SPLIT_BYTES = _FILED_AT_ONCE = 2**17
_DECODE_TOKENS = 2**20
_NONE = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` and add the result as `token_ids`."""
    ids = compute_columns(
        docs,
        "token_ids array<int>",
        lambda texts: [vocabulary.encode(texts)],
        INDEX_BYTES,
    )
    return docs.withColumns(ids)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens` without materializing each text's token IDs."""
    return docs.withColumns(
        compute_columns(
            docs,
            "n_tokens bigint",
            lambda texts: [vocabulary.count(texts)],
            INDEX_BYTES,
        )
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `decoded`, skipping null and unknown IDs and replacing invalid UTF-8 with U+FFFD."""
    ids = F.coalesce(F.col("token_ids"), F.array())
    texts = compute_columns(
        df,
        "decoded string",
        lambda id_lists: [vocabulary.decode(id_lists)],
        _DECODE_TOKENS,
        ids,
    )
    return df.withColumns(texts)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_bytes`, the token IDs in token file format (little-endian 32-bit), and their `decoded` text."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        packed = from_byte_buffer(
            ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
        )
        return [packed, vocabulary.decode(ids)]

    return docs.withColumns(
        compute_columns(
            docs, "token_bytes binary, decoded string", encode_and_decode, INDEX_BYTES
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary and its merge rules.

    `merges` holds the left, right and merged token IDs for each rank. `pairs` holds the sorted pair keys, and
    `ranks` holds the corresponding merge ranks.
    """

    byte_ids: np.ndarray
    merges: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    spellings: pa.Array
    specials: Mapping[str, int]
    kinds: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a byte-level BPE file in the `tokenizers` format, by default from the TOKENIZER_DIR directory."""
        config = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in merge_pairs],
            np.int32,
        )
        merges = merges.reshape(-1, 3)
        pairs, ranks = np.unique(
            _pair_keys(merges[:, 0], merges[:, 1]), return_index=True
        )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        to_latin1 = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.translate(to_latin1).encode("latin-1", "replace")
            for token, token_id in ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        token_bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )
        byte_ids = np.array([ids[char] for char in alphabet], np.int32)
        return cls(
            byte_ids,
            merges,
            pairs,
            ranks,
            token_bytes,
            special_tokens,
            character_classes(),
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        tokens, pretoken_indices, offsets = self._encode_pieces(texts)
        ordered_tokens = tokens.take(pretoken_indices)
        return pa.LargeListArray.from_arrays(
            ordered_tokens.offsets.take(offsets), ordered_tokens.values
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        tokens, pretoken_indices, offsets = self._encode_pieces(texts)
        return row_sums(np.diff(tokens.offsets.to_numpy())[pretoken_indices], offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        is_known = (ids >= 0) & (ids < len(self.spellings))
        data, token_offsets = to_byte_buffer(self.spellings.take(ids[is_known]))
        known_counts = row_sums(
            is_known.astype(np.int32),
            lengths_to_offsets(pc.list_value_length(id_lists).to_numpy()),
        )
        texts = from_byte_buffer(data, token_offsets[lengths_to_offsets(known_counts)])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_pieces(
        self, texts: pa.Array
    ) -> tuple[pa.LargeListArray, np.ndarray, np.ndarray]:
        """Return the token IDs per distinct pre-token, each occurrence's dictionary index, and per-text offsets."""
        batches = slice_by_size(pc.binary_length(texts).to_numpy(), _SPLIT_BYTES)
        pretokens, counts = zip(
            *(split(texts[batch], self.kinds, self.specials) for batch in batches)
        )
        pretokens = pa.concat_arrays(pretokens).dictionary_encode()

        data, offsets = to_byte_buffer(pretokens.dictionary)
        symbols = self.byte_ids[data]
        for special_token, token_id in self.specials.items():
            index = pretokens.dictionary.index(special_token.encode()).as_py()
            if index != _NONE:
                symbols[offsets[index] : offsets[index + 1]] = _NONE
                symbols[offsets[index]] = token_id
        PairIndex(self, symbols, offsets).merge_all()

        is_token = symbols != _NONE
        tokens = pa.LargeListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets], symbols[is_token]
        )
        return (
            tokens,
            pretokens.indices.to_numpy(),
            lengths_to_offsets(np.concatenate(counts)),
        )


class PairIndex:
    """An inverted index from merge rank to pair positions in `symbols`, which is modified in place.

    A merge writes the new token to the left position and sets the right one to `_NONE`. Entries made stale by an
    adjacent merge are discarded lazily, when their rank is processed.
    """

    def __init__(
        self, vocabulary: Vocabulary, symbols: np.ndarray, offsets: np.ndarray
    ):
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._after = np.arange(1, len(symbols) + 1)
        self._before = np.arange(-1, len(symbols) - 1)
        self._after[offsets[1:] - 1] = self._before[offsets[:-1]] = _NONE
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, len(symbols), _FILED_AT_ONCE):
            self._file(
                start
                + np.flatnonzero(self._after[start : start + _FILED_AT_ONCE] != _NONE)
            )

    def merge_all(self) -> None:
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            self._merge(
                np.sort(np.concatenate(self._positions.pop(rank))),
                *self._vocabulary.merges[rank].tolist(),
            )

    def _merge(
        self, positions: np.ndarray, left_id: int, right_id: int, merged_id: int
    ) -> None:
        symbols = self._symbols
        next_pos = self._after
        prev_pos = self._before
        positions = positions[
            (symbols[positions] == left_id) & (symbols[next_pos[positions]] == right_id)
        ]
        if not len(positions):
            return
        if left_id == right_id:
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            positions = positions[
                positions_in_runs(positions != np.roll(next_pos[positions], 1)) % 2 == 0
            ]
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged_id, _NONE
        next_pos[positions] = next_pos[right_positions]
        with_successor = positions[next_pos[positions] != _NONE]
        prev_pos[next_pos[with_successor]] = with_successor
        predecessors = prev_pos[positions]
        # The pair between two adjacent merges is already in `with_successor`, so don't index it twice.
        predecessors[1:][predecessors[1:] == positions[:-1]] = _NONE
        self._file(
            np.concatenate([with_successor, predecessors[predecessors != _NONE]])
        )

    def _file(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at `positions` by merge rank."""
        pairs = _pair_keys(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        order = np.argsort(pairs)
        positions, pairs = positions[order], pairs[order]
        boundaries = np.append(np.flatnonzero(changes(pairs)), len(positions))
        is_mergeable, pair_indices = find_in_sorted(
            self._vocabulary.pairs, pairs[boundaries[:-1]]
        )
        rank_spans = (
            self._vocabulary.ranks[pair_indices],
            boundaries[:-1][is_mergeable],
            boundaries[1:][is_mergeable],
        )
        for rank, start, stop in zip(*(column.tolist() for column in rank_spans)):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 maps to itself, the rest sequentially from U+0100."""
    placeholders = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and chr(byte) != " "
            else next(placeholders)
        )
        for byte in range(256)
    ]


def _require_plain_byte_level(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, prefix, suffix or dropout"
        )
