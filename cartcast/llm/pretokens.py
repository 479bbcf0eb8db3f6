r"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

Splits match the standard regex, but are computed with vectorized operations on character classes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartcast.llm.batches import split_bytes, concat_bytes

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Arrow treats these separators as whitespace, but Unicode and the regex do not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def split_words(
    texts: pa.Array, special_tokens: Collection[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words as bytes, and each text's offset into that array.

    Each of ``special_tokens`` is kept as one word, and the text on either side is split separately.
    """
    data, offsets = concat_bytes(texts)
    special_spans = _find_reserved_spans(data, offsets, special_tokens)
    char_offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10), len(data)
    )
    is_boundary = np.zeros(len(char_offsets), dtype=bool)
    is_boundary[np.searchsorted(char_offsets, np.append(offsets, special_spans))] = True

    is_word_start = _mark_word_starts(
        np.frombuffer(data.decode().encode("utf-32-le"), np.uint32), is_boundary
    )
    for start, stop in np.searchsorted(char_offsets, special_spans).tolist():
        is_word_start[start + 1 : stop] = False
    word_offsets = char_offsets[is_word_start]
    return split_bytes(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _find_reserved_spans(
    data: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    present_tokens = sorted(
        (token for token in special_tokens if token in data), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_bounds = pairwise(offsets.tolist()) if present_tokens else ()
    spans = [
        match.span()
        for bounds in text_bounds
        for match in pattern.finditer(data, *bounds)
    ]
    return np.array(spans, dtype=np.int64).reshape(-1, 2)


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    class_lookup = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    alphabet = np.append(np.arange(128), np.unique(code_points[code_points >= 128]))
    characters = pa.array(map(chr, alphabet.tolist()), pa.string())
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _BLANK: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        class_lookup[alphabet[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    class_lookup[_INFORMATION_SEPARATORS] = _OTHER
    return class_lookup[code_points]


def _mark_word_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word start positions; ``is_boundary`` marks where texts begin and end."""
    char_classes = _classify_characters(code_points)
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word; a plain space attaches to the word.
    is_whitespace = char_classes == _BLANK
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    is_word_start[:-2] |= is_last_whitespace
    is_word_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start
