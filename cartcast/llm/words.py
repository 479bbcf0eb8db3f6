"""Vectorized tokenization and 64-bit hashing of words and word shingles."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartcast.llm.batches import concat_bytes

# Lookup tables that mark which bytes can be part of a word.
_NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# Words up to this size are hashed in vectorized 8-byte steps; longer words are hashed individually.
_SHORT_WORD_BYTES = 32
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Attributes:
        data: the concatenated, lowercased bytes of all texts.
        starts, ends: the byte offsets of each word in ``data``.
        first: the index of each text's first word, followed by the total word count.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
        data, offsets = concat_bytes(texts)
        return cls._split(
            data.lower(), offsets, np.frombuffer(data.translate(_NON_WHITESPACE), bool)
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> Self:
        """Tokenize on whitespace and punctuation, with Unicode-aware lowercasing."""
        data, offsets = concat_bytes(pc.utf8_lower(texts))
        in_word = np.frombuffer(data.translate(_ALPHANUMERIC), bool).copy()
        in_word[_find_typographic_bytes(np.frombuffer(data, np.uint8))] = False
        return cls._split(data, offsets, in_word)

    @classmethod
    def _split(cls, data: bytes, offsets: np.ndarray, in_word: np.ndarray) -> Self:
        is_text_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_text_boundary[offsets] = True
        padded = np.concatenate([[False], in_word, [False]])
        prev_in_word = padded[:-1]
        next_in_word = padded[1:]
        starts = np.flatnonzero(next_in_word & (is_text_boundary | ~prev_in_word))
        ends = np.flatnonzero(prev_in_word & (is_text_boundary | ~next_in_word))
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the bytes of each word in the index range ``[start, stop)``."""
        bounds = zip(
            self.starts[start:stop].tolist(),
            self.ends[start:stop].tolist(),
            strict=True,
        )
        return [self.data[begin:end] for begin, end in bounds]

    def hashes(self) -> np.ndarray:
        sizes = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = sizes.astype(np.uint64) * _GOLDEN
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            block = uint64_view[self.starts[pending] + offset]
            block &= _PREFIX_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            hashes[pending] = _mix_bits(hashes[pending] ^ block)
            pending = np.flatnonzero(sizes > offset + 8)
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` words, including those that cross text boundaries."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(count, dtype=np.uint64)
    for offset in range(size):
        hashes *= _GOLDEN
        hashes += word_hashes[offset : offset + count]
    return _mix_bits(hashes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer in place, so each bit depends on all input bits."""
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def _find_typographic_bytes(data: np.ndarray) -> np.ndarray:
    """Return byte offsets of Latin-1 symbols, dashes, quotes, special spaces and CJK punctuation."""
    symbol_starts = np.flatnonzero(data == 0xC2)
    lead_offsets = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    punct_starts = lead_offsets[data[lead_offsets + 1] == 0x80]
    return np.concatenate(
        [
            symbol_starts,
            symbol_starts + 1,
            punct_starts,
            punct_starts + 1,
            punct_starts + 2,
        ]
    )
