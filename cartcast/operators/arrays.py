"""Conversions between Spark array columns and NumPy that avoid intermediate Python objects."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def flatten_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of vector sequences into a matrix and an array of sequence lengths."""
    return to_matrix(sequences.flatten()), sequences.value_lengths().to_numpy()


def to_state_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Convert a column of lists to a matrix, mapping each empty list to a row of zeros."""
    states = np.zeros((len(vectors), size))
    states[vectors.value_lengths().to_numpy() > 0] = (
        vectors.flatten().to_numpy().reshape(-1, size)
    )
    return states


def sum_over_partitions(
    df: DataFrame,
    reduce_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Reduce each partition to a vector of length ``size`` and sum the vectors element-wise.

    The sum runs in Spark, so the driver collects only ``size`` values regardless of cluster size.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"place": np.arange(size, dtype=np.int32), "part": reduce_fn(batches)}
        )

    partials = df.mapInArrow(reduce_partition, "place INT, part DOUBLE")
    sums = partials.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    totals = np.zeros(size)
    totals[sums["place"].to_numpy()] = sums["total"].to_numpy()
    return totals
