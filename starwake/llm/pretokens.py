"""Pre-tokenization for byte-level BPE. Merges never cross a pre-token boundary.

A pre-token is an English contraction, a run of letters, numbers or other symbols with an optional leading space,
or a run of whitespace. Boundaries are computed for a batch of texts at once from each character's class.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from starwake.llm.arrays import from_byte_buffer, to_byte_buffer

SIGN, LETTER, NUMBER, SPACE = range(4)
# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    """Return the character class of every code point, using the Unicode version of the `tokenizers` library.

    That version may be older than the one `regex` uses. Given a string of all letters, `tokenizers` then splits
    around those it doesn't recognize, so every second pre-token consists of unrecognized characters.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    char_classes = np.full(len(all_chars), SIGN, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\p{White_Space}+"),
    ):
        matched_chars = "".join(regex.findall(pattern, all_chars))
        for _, (start, stop) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
            matched_chars
        )[::2]:
            char_classes[_code_points(matched_chars[start:stop])] = char_class
    return char_classes


def split(
    texts: pa.Array, char_classes: np.ndarray, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the bytes of all pre-tokens in order and the count per text. Each special token is its own pre-token."""
    data, byte_offsets = to_byte_buffer(texts)
    joined_text = data.tobytes().decode()
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    text_starts = np.searchsorted(char_offsets, byte_offsets)
    special_spans = _find_special_token_spans(joined_text, text_starts, special_tokens)

    is_boundary = np.zeros(len(joined_text) + 1, bool)
    is_boundary[text_starts] = is_boundary[special_spans.ravel()] = True
    code_points = _code_points(joined_text)
    is_start = _find_pretoken_starts(
        code_points, char_classes[code_points], is_boundary
    )
    for start, stop in special_spans:
        is_start[start + 1 : stop] = False
    pretoken_starts = np.flatnonzero(is_start)
    return from_byte_buffer(data, char_offsets[pretoken_starts]), np.diff(
        np.searchsorted(pretoken_starts, text_starts)
    )


def _find_pretoken_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token start positions. No rule matches across a text or special token boundary."""
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _find_special_token_spans(
    joined_text: str, text_starts: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in special_tokens if token in joined_text),
        key=len,
        reverse=True,
    )
    pattern = re.compile("|".join(map(re.escape, present_tokens)))
    text_spans = zip(text_starts, text_starts[1:]) if present_tokens else ()
    token_spans = [
        match.span()
        for start, stop in text_spans
        for match in pattern.finditer(joined_text, start, stop)
    ]
    return np.array(token_spans, np.int64).reshape(-1, 2)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
