"""Finding benchmark items inside documents, by SimHash over item-sized windows.

For every length that an item has, each window of that many words gets a 64-bit SimHash of its
weighted shingles; prefix sums make that one comparison per bit. A multi-index over four 16-bit
blocks yields every item of that length within a Hamming radius. Such a candidate counts if the
weighted Jaccard similarity of the actual shingles reaches the threshold.

A verbatim copy, in any case and punctuation, has distance 0 and is always found. An edited copy
is found if its fingerprint stays within the radius. A window cannot reach the threshold if too
little of its weight lies in shingles that items of its length have, so it is not looked up; that
changes no result.

If the benchmark fits into one pass, no document is shuffled. Otherwise each pass reads the texts
and stores only what it has found, and one join hands all findings to the documents.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import map_texts, offsets_of, or_empty, ranges
from cartcast.llm.rows import text_digest, unwrap, wrap
from cartcast.llm.words import Words, shingle_hashes
from cartcast.operators.frames import splittable_join
from cartcast.runtime import materialize

LEAKS = "leaks"
# At most about this much of the benchmark is held in memory; a larger one takes several passes.
PASS_BYTES = 4 << 20

_LEAKS_TYPE = "ARRAY<STRUCT<item_id: BIGINT, similarity: DOUBLE, first_word: INT>>"
_ARROW_LEAKS = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int32()}
    )
)
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_MAX_WEIGHT, _BYTES_PER_WEIGHT = 7, 8
# What an item costs in the index, counted as bytes of text.
_ITEM_OVERHEAD_BYTES = 32
# The prefix sums of this many windows fit into a processor's cache.
_TILE = 4_096
_SEARCHES_AT_ONCE = 32
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LeakRule:
    """When a window of a document counts as a copy of an item.

    Attributes:
        shingle_words: words per shingle; a shorter item is one shingle.
        similarity: the least weighted Jaccard similarity, above 0.
        radius: how many of the fingerprints' 64 bits may differ. At a similarity of 0.8, ten do
            on average, and more than 19 in about one case of a thousand.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 19


DEFAULT_RULE = LeakRule()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = DEFAULT_RULE,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Add ``leaks``: the items of ``benchmark`` (item_id, text) that each row's ``text`` holds.

    A leak is the item's id, the similarity of its best window and the number of that window's
    first word, from 0; of equally good windows the first counts. Leaks are sorted by item.

    Every row is kept, repeated ones too, and a column ``leaks`` is replaced. A null or empty text
    has no leaks, and texts of any length are searched whole. Items without words match nothing,
    repeated items count once, and a null ``item_id`` is reported as null.
    """
    text = F.make_valid_utf8(or_empty("text")).alias("text")
    items = benchmark.select(F.col("item_id").cast("long"), text).distinct()
    size = (
        items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    passes = ceil(size / pass_bytes)

    def leaks_in_pass(number: int) -> Column:
        chosen = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number
        )
        table = chosen.toArrow()
        leaks = map_texts(
            "text", lambda: _Scanner(table, rule).leaks, _LEAKS_TYPE, _SLICE_BYTES
        )
        return F.sort_array(leaks)

    def findings_of_pass(number: int) -> DataFrame:
        searched = docs.select(
            text_digest().alias("digest"), leaks_in_pass(number).alias(LEAKS)
        )
        return materialize(searched.where(F.size(LEAKS) > 0).distinct())

    if passes == 1:
        return docs.withColumn(LEAKS, leaks_in_pass(0))
    findings = reduce(DataFrame.union, map(findings_of_pass, range(passes)))
    by_text = findings.groupBy("digest").agg(
        F.flatten(F.collect_list(LEAKS)).alias(LEAKS)
    )
    marked = splittable_join(
        wrap(docs, digest=text_digest()), by_text, ["digest"], "left"
    )
    return unwrap(marked, leaks=F.sort_array(F.coalesce(LEAKS, F.array())))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """The rows in which ``find_leaks`` finds nothing, with their columns unchanged."""
    marked = find_leaks(wrap(docs, text=F.col("text")), benchmark, rule)
    return unwrap(marked.where(F.size(LEAKS) == 0))


class HammingIndex:
    """Finds all stored fingerprints of a group that lie within a radius of a given one.

    Two fingerprints that differ in at most ``radius`` bits differ in at most ``radius // 4`` bits
    in one of their four blocks. Looking up all values that near to each block thus misses nothing,
    and the index has four entries per fingerprint whatever the radius.
    """

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        self._flips = values[np.bitwise_count(values) <= radius // _BLOCKS]
        blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
        # Whether any block has a value at all settles most lookups.
        self._occupied = np.zeros((groups.max() + 1, _BLOCK_VALUES), dtype=bool)
        self._occupied[groups[:, None], blocks] = True
        keys = self._key(groups[:, None], np.arange(_BLOCKS), blocks).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = order // _BLOCKS

    @staticmethod
    def _key(
        group: np.ndarray | int, block: np.ndarray, value: np.ndarray
    ) -> np.ndarray:
        return (group * _BLOCKS + block) * _BLOCK_VALUES + value

    def search(self, fingerprints: np.ndarray, group: int) -> set[tuple[int, int]]:
        """All pairs of a place in ``fingerprints`` and a stored entry that is near enough."""
        found = set()
        for start in range(0, len(fingerprints), _SEARCHES_AT_ONCE):
            asked = fingerprints[start : start + _SEARCHES_AT_ONCE]
            values = (asked.view(np.uint16)[:, None] ^ self._flips).ravel()
            hits = np.flatnonzero(self._occupied[group].take(values))
            places, blocks = np.divmod(hits // len(self._flips), _BLOCKS)
            keys = self._key(group, blocks, values[hits])
            firsts = np.searchsorted(self._keys, keys)
            counts = np.searchsorted(self._keys, keys, side="right") - firsts
            places = np.repeat(places, counts)
            entries = self._entries[ranges(firsts, counts)]
            near = (
                np.bitwise_count(asked[places] ^ self._fingerprints[entries])
                <= self._radius
            )
            found.update(
                zip(
                    (start + places[near]).tolist(), entries[near].tolist(), strict=True
                )
            )
        return found


def weighted_shingles(words: Sequence[bytes], size: int) -> Counter:
    """Each shingle with its weight, summed over its occurrences."""
    shingles = Counter()
    for shingle in zip(*(words[place:] for place in range(size)), strict=False):
        shingles[shingle] += min(
            1 + sum(map(len, shingle)) // _BYTES_PER_WEIGHT, _MAX_WEIGHT
        )
    return shingles


def _shingle_weights(words: Words, size: int) -> np.ndarray:
    """Short words are common ones, so a shingle weighs by its letters."""
    letters = offsets_of(words.ends - words.starts)
    weights = 1 + (letters[size:] - letters[:-size]) // _BYTES_PER_WEIGHT
    return np.minimum(weights, _MAX_WEIGHT).astype(np.int8)


def _vote_sums(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Row ``i`` holds, for each bit, the weighted votes of the shingles before ``i``."""
    bits = np.unpackbits(shingles.view(np.uint8)).view(np.int8).reshape(-1, 64)
    is_short = len(shingles) * _MAX_WEIGHT <= np.iinfo(np.int16).max
    sums = np.zeros((len(shingles) + 1, 64), dtype=np.int16 if is_short else np.int32)
    sums[1:] = (2 * bits - 1) * weights[:, None]
    return np.cumsum(sums, axis=0, dtype=sums.dtype, out=sums)


def _fingerprints(sums: np.ndarray, starts: np.ndarray | int, span: int) -> np.ndarray:
    """The SimHash of the ``span`` consecutive shingles from each start on."""
    return np.packbits(sums[starts + span] > sums[starts]).view(np.uint64)


class _WindowSearch:
    """Looks up the windows of texts among the items that share one shingle size."""

    def __init__(
        self, items: Words, chosen: np.ndarray, size: int, rule: LeakRule
    ) -> None:
        self._chosen = chosen
        self._size = size
        self._similarity = rule.similarity
        firsts = items.first[chosen]
        spans = np.diff(items.first)[chosen] - size + 1
        shingles = shingle_hashes(items.hashes(), size)
        weights = _shingle_weights(items, size)
        fingerprints = [
            _fingerprints(
                _vote_sums(shingles[at : at + span], weights[at : at + span]), 0, span
            )
            for at, span in zip(firsts, spans, strict=True)
        ]
        distinct, groups = np.unique(spans, return_inverse=True)
        self._spans = distinct.tolist()
        self._index = HammingIndex(np.concatenate(fingerprints), groups, rule.radius)
        members = (spans == span for span in distinct)
        self._known_to = [
            np.unique(shingles[ranges(firsts[m], spans[m])]) for m in members
        ]
        self._known = pa.array(np.concatenate(self._known_to))

    def candidates(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a window's first word and an item; the window may overrun its text."""
        shingles = shingle_hashes(hashes, self._size)
        weights = _shingle_weights(words, self._size)
        places = self._within_reach(shingles)
        for start in range(0, len(places), _TILE):
            tile = places[start : start + _TILE + self._spans[-1] - 1]
            content = shingles[tile], weights[tile]
            sums = _vote_sums(*content)
            for group, span in enumerate(self._spans):
                windows = self._promising(*content, group)
                for place, entry in self._index.search(
                    _fingerprints(sums, windows, span), group
                ):
                    yield int(tile[windows[place]]), int(self._chosen[entry])

    def _promising(
        self, shingles: np.ndarray, weights: np.ndarray, group: int
    ) -> np.ndarray:
        """The windows of a tile that have enough of their weight in shingles of a group's items."""
        known = self._known_to[group]
        span = self._spans[group]
        is_known = known.take(np.searchsorted(known, shingles), mode="clip") == shingles
        part = offsets_of(weights * is_known)
        whole = offsets_of(weights)
        share = (part[span:] - part[:-span]) / (whole[span:] - whole[:-span])
        return np.flatnonzero(share[:_TILE] >= self._similarity)

    def _within_reach(self, shingles: np.ndarray) -> np.ndarray:
        """The places that can lie in one window with a shingle of the items."""
        known = np.flatnonzero(pc.is_in(pa.array(shingles), self._known))
        stops = np.minimum(known + self._spans[-1], len(shingles))
        starts = np.maximum(known - self._spans[-1] + 1, np.append(0, stops)[:-1])
        return ranges(starts, stops - starts)


class _Scanner:
    """Some benchmark items, ready to be searched for."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        self._ids = items["item_id"].to_pylist()
        self._rule = rule
        self._items = Words.without_punctuation(items["text"].combine_chunks())
        self._lengths = np.diff(self._items.first)
        sizes = np.minimum(self._lengths, rule.shingle_words)
        self._searches = [
            _WindowSearch(self._items, np.flatnonzero(sizes == size), size, rule)
            for size in set(sizes.tolist()) - {0}
        ]

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = Words.without_punctuation(texts)
        hashes = words.hashes()
        best = [{} for _ in range(len(texts))]
        for search in self._searches:
            for start, item in sorted(search.candidates(words, hashes)):
                row = np.searchsorted(words.first, start, side="right") - 1
                stop = start + self._lengths[item]
                if stop > words.first[row + 1]:
                    continue
                similarity = self._similarity(words.spelled(start, stop), item)
                is_better = item not in best[row] or similarity > best[row][item][1]
                if similarity >= self._rule.similarity and is_better:
                    best[row][item] = (
                        self._ids[item],
                        similarity,
                        start - words.first[row],
                    )
        return pa.array([list(found.values()) for found in best], _ARROW_LEAKS)

    def _similarity(self, window: list[bytes], item: int) -> float:
        size = min(len(window), self._rule.shingle_words)
        ours = weighted_shingles(window, size)
        theirs = weighted_shingles(
            self._items.spelled(*self._items.first[item : item + 2]), size
        )
        shared = (ours & theirs).total()
        return shared / (ours.total() + theirs.total() - shared)
