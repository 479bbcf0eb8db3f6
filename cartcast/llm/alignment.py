"""Longest common subsequence (LCS) in linear space, using Hirschberg's algorithm."""

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np


def find_lcs_indices(source: Sequence[int], target: Sequence[int]) -> list[int]:
    """Return the ascending indices in ``source`` of an LCS of ``source`` and ``target``."""
    common_values = set(source) & set(target)
    source_indices = [i for i, value in enumerate(source) if value in common_values]
    aligned = _align(
        [source[i] for i in source_indices],
        [v for v in target if v in common_values],
        0,
    )
    return [source_indices[i] for i in aligned]


def _align(source: list[int], target: list[int], offset: int) -> list[int]:
    prefix_len = len(commonprefix([source, target]))
    suffix_len = len(
        commonprefix([source[prefix_len:][::-1], target[prefix_len:][::-1]])
    )
    start = offset + prefix_len
    stop = offset + len(source) - suffix_len
    source = source[prefix_len : len(source) - suffix_len]
    target = target[prefix_len : len(target) - suffix_len]
    if len(source) > 1 and target:
        mid = len(source) // 2
        backward_lengths = _lengths(source[mid:][::-1], target[::-1])[::-1]
        split_index = np.argmax(_lengths(source[:mid], target) + backward_lengths)
        middle_indices = _align(source[:mid], target[:split_index], start)
        middle_indices += _align(source[mid:], target[split_index:], start + mid)
    else:
        middle_indices = [start] if source and source[0] in target else []
    return [*range(offset, start), *middle_indices, *range(stop, stop + suffix_len)]


def _lengths(source: list[int], target: list[int]) -> np.ndarray:
    """Return the LCS length between ``source`` and each prefix of ``target``."""
    target_array = np.array(target)
    row = np.zeros(len(target) + 1, dtype=np.int32)
    for value in source:
        row[1:] = np.maximum.accumulate(
            np.where(target_array == value, row[:-1] + 1, row[1:])
        )
    return row
