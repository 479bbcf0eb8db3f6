"""Utilities for processing Arrow string arrays in slices of bounded byte size."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ArrayFunction = Callable[[pa.Array], pa.Array]


def null_to_empty(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    if not len(texts):
        return b"", np.zeros(1, dtype=np.int64)
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into a binary array without copying it. Inverse of ``concat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices, each at most ``slice_bytes`` plus the size of its last string."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // slice_bytes)
    ):
        yield texts[start:stop]


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release freed memory to the operating system after the block completes.

    Spark reuses Python workers across tasks, so their allocators would otherwise retain the peak
    memory of every operator they have run.
    """
    yield
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_texts(
    column: Column | str,
    make_transform: Callable[[], ArrayFunction],
    return_type: str,
    slice_bytes: int,
) -> Column:
    """Apply a vectorized transform to a string column in slices of about ``slice_bytes``.

    ``make_transform`` is called once per task to create the transform. In its input, nulls are
    replaced with empty strings and malformed UTF-8 with U+FFFD.
    """

    @F.arrow_udf(return_type)
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            with releasing_memory():
                yield from map(transform, iter_slices(batch, slice_bytes))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return transform_batches.asNondeterministic()(
        F.make_valid_utf8(null_to_empty(column))
    )
