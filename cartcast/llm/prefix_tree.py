"""Jaccard similarity join over a bounded number of sets, using a prefix tree.

Each set is a path of tokens in a global order, most frequent first, so boilerplate and
near-duplicates share prefixes. A single traversal accumulates overlaps for all probe sets, counting
each shared prefix once for its whole subtree. A probe is pruned as soon as the remaining tokens,
in either the probe or the longest path in the subtree, are too few to reach the threshold.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from cartcast.llm.batches import lengths_to_offsets, find_run_offsets


def reindex_shared_tokens(tokens: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split ``tokens`` into sets, keeping only shared tokens, renumbered in order from 0."""
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    dense_ids = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    return np.split(dense_ids, lengths_to_offsets(is_shared)[offsets[1:-1]])


def build_bit_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set of small integers as a bitset, one row of 64-bit words per set."""
    members = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    matrix = np.zeros((len(sets), members.max(initial=0) // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(matrix, (rows, members // 64), _bit_mask(members))
    return matrix


class PrefixTree:
    """A path-compressed trie. Each node is the index range of the sorted paths in its subtree."""

    def __init__(self, paths: Sequence[np.ndarray], build_indices: np.ndarray) -> None:
        self.members = np.array(
            sorted(build_indices, key=lambda i: paths[i].astype(">u4").tobytes())
        )
        self._paths = [paths[member] for member in self.members]
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], dtype=int
        )

    def path(self, low: int, high: int) -> np.ndarray:
        """Return the tokens on the path from the root to a node."""
        is_leaf = high - low == 1
        return self._paths[low][
            : None if is_leaf else self._forks[low : high - 1].min()
        ]

    def children(self, low: int, high: int) -> Iterator[tuple[int, int]]:
        prefix_lengths = self._forks[low : high - 1]
        return pairwise(
            [
                low,
                *(low + 1 + np.flatnonzero(prefix_lengths == prefix_lengths.min())),
                high,
            ]
        )


def find_similar_sets(
    paths: Sequence[np.ndarray],
    sizes: np.ndarray,
    build_indices: np.ndarray,
    probe_indices: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matched build-side set with the probes that are at least ``percent`` similar.

    Args:
        paths: each set's tokens in ascending order. Tokens unique to one set may be omitted.
        sizes: the full size of each set.
        build_indices, probe_indices: indices of the sets on each side of the join. A pair whose
            sets are both on both sides is reported once.
    """
    if not len(build_indices):
        return
    tree = PrefixTree(paths, build_indices)
    bitsets = build_bit_matrix(paths)
    suffix_counts = np.cumsum(
        np.bitwise_count(bitsets[:, ::-1]), axis=1, dtype=np.int32
    )[:, ::-1]
    path_lengths = suffix_counts[tree.members, 0]
    build_sizes = sizes[tree.members]
    leaf_indices = np.full(len(paths), -1)
    leaf_indices[tree.members] = np.arange(len(build_indices))

    stack = [
        (
            0,
            len(build_indices),
            0,
            probe_indices,
            np.zeros(len(probe_indices), dtype=np.int64),
        )
    ]
    while stack:
        low, high, depth, active, overlap = stack.pop()
        path = tree.path(low, high)
        overlap = overlap + _count_members(bitsets, active, path[depth:])
        max_remaining = np.minimum(
            path_lengths[low:high].max() - len(path),
            suffix_counts[active, path[-1:].sum() // 64],
        )
        threshold = percent * (sizes[active] + build_sizes[low:high].min())
        is_candidate = (overlap + max_remaining) * (100 + percent) >= threshold
        is_candidate &= leaf_indices[active] < high - 1
        active, overlap = active[is_candidate], overlap[is_candidate]
        if len(active) and high - low == 1:
            yield tree.members[low], active
        elif len(active):
            stack += [
                (*child, len(path), active, overlap)
                for child in tree.children(low, high)
            ]


def _bit_mask(values: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (values % 64).astype(np.uint64)


def _count_members(
    bitsets: np.ndarray, rows: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Count how many of ``tokens`` (sorted ascending) each selected row contains."""
    word_indices = tokens // 64
    starts = find_run_offsets(word_indices)[:-1]
    masks = np.bitwise_or.reduceat(_bit_mask(tokens), starts)
    return np.bitwise_count(bitsets[rows[:, None], word_indices[starts]] & masks).sum(
        axis=1, dtype=np.int64
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return np.append(first[:length] != second[:length], True).argmax()
