"""Byte-level BPE encoding and decoding using an inverted index of token pairs.

Instead of merging word by word, each task stores the distinct words from several megabytes of its
partition in one linked list and maps every mergeable pair to its positions. Merges are applied in
ascending rank order, each to all of its occurrences at once, and only the pairs adjacent to a
merge are reindexed.
"""

import heapq
import json
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.llm.batches import (
    concat_bytes,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from cartcast.llm.pretokens import split_words

# Bytes of text per index. Larger values deduplicate more repeated words but use more memory.
INDEX_BYTES = 4 << 20
# Sentinel for word boundaries and for tokens that were merged into their predecessor.
_SEPARATOR_TOKEN = -1
# Vocabulary files map these bytes to themselves and all others to code points from U+0100 up.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


@dataclass(frozen=True, eq=False)
class BytePairCodec:
    """A byte-level BPE vocabulary with column expressions for encoding and decoding.

    Rows are processed independently, so duplicate rows produce duplicate results. A null text or
    list is treated as empty, and texts are never truncated.

    Attributes:
        spellings: the bytes of each token, indexed by token id.
        byte_ids: the token id of each single byte.
        merges: the (left, right, merged) token ids, indexed by rank.
        reserved: the ids of special tokens, which encode as one token anywhere in a text.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    reserved: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a byte-level BPE model from a ``tokenizers`` JSON file."""
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        code_points = count(0x100)
        alphabet = [
            chr(b if b in _PRINTABLE_BYTES else next(code_points)) for b in range(256)
        ]
        to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        reserved = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {
            i: token.translate(to_bytes).encode("latin-1") for token, i in vocab.items()
        }
        bytes_by_id |= {i: token for token, i in reserved.items()}
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        return cls(
            pa.array(
                (bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)),
                pa.large_binary(),
            ),
            np.array([vocab[char] for char in alphabet], dtype=np.int32),
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
            ).reshape(-1, 3),
            reserved,
        )

    def encode(self, text: Column | str, index_bytes: int = INDEX_BYTES) -> Column:
        """Encode text as token ids without adding special tokens."""
        return map_texts(text, lambda: self.encode_array, "ARRAY<INT>", index_bytes)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""

        @F.arrow_udf("STRING")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self.decode_array(id_lists)

        return decode_batch(ids)

    def round_trip(self, text: Column | str, index_bytes: int = INDEX_BYTES) -> Column:
        """Encode and decode in a single Python UDF pass, returning ``STRUCT<ids, decoded>``."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_array(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_array(ids)], ["ids", "decoded"]
            )

        return_type = "STRUCT<ids: ARRAY<INT>, decoded: STRING>"
        return map_texts(text, lambda: encode_and_decode, return_type, index_bytes)

    def encode_array(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = split_words(texts, self.reserved)
        words = words.dictionary_encode()
        tokens = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(text_offsets), tokens.values
        )

    def decode_array(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(_SEPARATOR_TOKEN).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        data, offsets = concat_bytes(self.spellings.take(valid_ids))
        bounds = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = (
            data[start:stop].decode(errors="replace")
            for start, stop in pairwise(bounds)
        )
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = concat_bytes(words)
        starts = offsets + np.arange(1, len(words) + 2)
        tokens = np.full(starts[-1], _SEPARATOR_TOKEN, dtype=np.int32)
        tokens[concat_ranges(starts[:-1], np.diff(offsets))] = self.byte_ids[
            np.frombuffer(data, np.uint8)
        ]
        for token_bytes, token_id in self.reserved.items():
            if (word_idx := pc.index(words, token_bytes).as_py()) >= 0:
                tokens[starts[word_idx] : starts[word_idx + 1]] = _SEPARATOR_TOKEN
                tokens[starts[word_idx]] = token_id
        _PairIndex(tokens, self.merges).merge_all()
        is_token = tokens != _SEPARATOR_TOKEN
        bounds = lengths_to_offsets(is_token)[starts].astype(np.int32)
        return pa.ListArray.from_arrays(bounds, tokens[is_token])


class _PairIndex:
    """An index of the mergeable pair positions in ``tokens``. Merges modify ``tokens`` in place."""

    def __init__(self, tokens: np.ndarray, merges: np.ndarray) -> None:
        self._tokens, self._merges = tokens, merges
        self._next = np.arange(len(tokens)) + 1
        self._previous = np.arange(len(tokens)) - 1
        pairs = _pair_key(merges[:, 0], merges[:, 1])
        self._ranks = np.argsort(pairs)
        self._pairs = np.append(pairs[self._ranks], np.iinfo(np.int64).max)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._index(np.flatnonzero(tokens != _SEPARATOR_TOKEN))

    def merge_all(self) -> None:
        while self._active:
            rank = heapq.heappop(self._active)
            self._merge(
                np.concatenate(self._positions.pop(rank)), *self._merges[rank].tolist()
            )

    def _merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        tokens, next_pos = self._tokens, self._next
        # Lazy deletion: positions invalidated by an adjacent merge are only filtered out here.
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if left == right:
            positions = self._every_other(np.sort(positions))
        if not len(positions):
            return
        right_positions = next_pos[positions]
        successors = next_pos[right_positions]
        tokens[positions], tokens[right_positions] = merged, _SEPARATOR_TOKEN
        next_pos[positions], self._previous[successors] = successors, positions
        affected = np.sort(np.concatenate([self._previous[positions], positions]))
        self._index(affected[find_run_offsets(affected)[:-1]])

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, left to right, within each run of a repeated token."""
        indices = np.arange(len(positions))
        overlaps = self._previous[positions] == np.roll(positions, 1)
        run_starts = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]

    def _index(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at ``positions`` by merge rank."""
        pairs = _pair_key(self._tokens[positions], self._tokens[self._next[positions]])
        order = np.argsort(pairs)
        pairs, positions = pairs[order], positions[order]
        runs = find_run_offsets(pairs)
        slots = np.searchsorted(self._pairs, pairs[runs[:-1]])
        matches = np.flatnonzero(self._pairs[slots] == pairs[runs[:-1]])
        entries = np.column_stack(
            [self._ranks[slots[matches]], runs[matches], runs[matches + 1]]
        )
        for rank, start, stop in entries.tolist():
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:stop])


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into an int64 key, which is negative if either token is a separator."""
    return left.astype(np.int64) << 32 | right


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported))
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE without normaliser, prefix or suffix is supported"
        )
