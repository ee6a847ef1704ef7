"""Byte-level pre-tokenization: split text into words that are then encoded independently.

Splits are computed for a whole batch by comparing adjacent bytes, and match the standard regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

import re
import sys
from collections.abc import Collection
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from waymark.llm.buffers import to_binary_array, flatten_bytes

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_LOOK_AHEAD = 4


def build_code_point_categories() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, number, whitespace or other.

    Categories depend on the Unicode version, so they come from the ``tokenizers`` regex engine
    that tokenizer files are written for.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    categories = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for category, negated_pattern in {
        _LETTER: r"\P{L}+",
        _NUMBER: r"\P{N}+",
        _BLANK: r"\S+",
    }.items():
        chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(all_chars)
        categories[list(map(ord, chars))] = category
    return categories


def split_words(
    texts: pa.Array, category_table: np.ndarray, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts, returning the words and each text's offsets into the word array.

    Each special token becomes a separate word, and the text on either side is split independently.
    """
    data, text_offsets = flatten_bytes(texts)
    special_spans = _find_special_tokens(data, text_offsets, special_tokens)
    padded = np.concatenate([data, np.zeros(_LOOK_AHEAD, np.uint8)])
    is_boundary = np.zeros(padded.size, bool)
    is_boundary[[*text_offsets, *chain(*special_spans)]] = True
    categories = _categorize_bytes(padded, category_table)

    # A word is a run of one category. The last whitespace character before non-whitespace is split
    # from its run, and is prefixed to the next word if it is an ASCII space.
    is_start = is_boundary.copy()
    is_start[1:] |= (categories[1:] != categories[:-1]) & (padded[:-1] != ord(" "))
    is_last_whitespace = (
        (categories[:-1] == _BLANK) & (categories[1:] != _BLANK) & ~is_boundary[1:]
    )
    is_start[:-1] |= is_last_whitespace & (padded[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(is_last_whitespace & (padded[:-1] >= 0x80))
    is_start[multibyte_ends - np.where(padded[multibyte_ends - 1] >= 0xC0, 1, 2)] = True

    apostrophes = np.flatnonzero(is_start & (padded == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(contraction[1:], 1):
            matches = matches[(padded[matches + i] == byte) & ~is_boundary[matches + i]]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True

    for start, end in special_spans:
        is_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_start[: data.size + 1])
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def _find_special_tokens(
    data: np.ndarray, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    if not special_tokens:
        return []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    return [
        match.span()
        for start, end in pairwise(text_offsets.tolist())
        for match in pattern.finditer(data.data, start, end)
    ]


def _categorize_bytes(padded: np.ndarray, category_table: np.ndarray) -> np.ndarray:
    """Return, for each byte, the category of the UTF-8 character it belongs to."""
    categories = np.frombuffer(
        bytearray(padded.data).translate(category_table[:256].tobytes()), np.uint8
    )
    lead_positions = np.flatnonzero(padded >= 0xC0)
    widths = 2 + (padded[lead_positions] >= 0xE0) + (padded[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_point = padded[starts].astype(np.int32) & (0x7F >> width)
        for i in range(1, width):
            code_point = code_point << 6 | padded[starts + i] & 0x3F
        for i in range(width):
            categories[starts + i] = category_table[code_point]
    return categories
