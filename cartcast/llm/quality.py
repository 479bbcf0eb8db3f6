"""A text quality classifier based on which of two zstandard dictionaries compresses better.

One dictionary is trained on text labelled good and the other on text labelled bad. Each text is
compressed with both in short chunks, because on long inputs the compressor's own history soon
outweighs the dictionary. Platt scaling maps the bytes saved by the good dictionary, per byte of
text, to a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import ArrayFunction, map_texts, null_to_empty
from cartcast.runtime import materialize

# Maximum number of labelled documents used for fitting, sampled by a hash of their ids.
MAX_EXAMPLES = 6_000
CHUNK_BYTES = 1_024
# Maximum number of evenly spaced chunks per document used to train a dictionary.
_CHUNKS_PER_EXAMPLE = 4
_DICTIONARY_BYTES = 64 << 10
_COMPRESSION_LEVEL = 3
# Savings on short texts are mostly noise; at this length they are shrunk halfway to the median.
_PRIOR_BYTES = 64
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class CompressionDictionaries:
    good: bytes
    bad: bytes

    def saving(self, text: Column | str) -> Column:
        """Return the total bytes saved by compressing with the good dictionary versus the bad."""
        return map_texts(text, self._prepare, "BIGINT", _SLICE_BYTES)

    def _prepare(self) -> ArrayFunction:
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(data),
                write_dict_id=False,
            ).compress
            for data in (self.good, self.bad)
        )

        def compute_saving(text: bytes) -> int:
            n_chunks = len(text) // CHUNK_BYTES + 1
            chunk_bounds = pairwise(
                len(text) * i // n_chunks for i in range(n_chunks + 1)
            )
            return sum(
                len(compress_bad(text[a:b])) - len(compress_good(text[a:b]))
                for a, b in chunk_bounds
            )

        return lambda texts: pa.array(
            map(compute_saving, texts.cast(pa.large_binary()).to_pylist()), pa.int64()
        )


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and the calibration from normalized savings to a probability."""

    dictionaries: CompressionDictionaries
    usual_saving: float
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> Self:
        """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 good, 0 bad).

        Two thirds of the examples train the dictionaries and the rest are held out for calibration,
        because a dictionary overfits its training texts. Duplicate texts count once. Rows with a
        null id, no text, or null or conflicting labels are ignored. With no examples every text
        scores 0.5, and with only one class the scores are biased towards that class.
        """
        examples = materialize(_sample_examples(docs, labels, max_examples))
        is_calibration = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
        chunks = sorted(_pieces(examples.where(~is_calibration)).collect())
        dictionaries = CompressionDictionaries(
            *(
                _train_dictionary(
                    [bytes(row.piece) for row in chunks if row.quality == label]
                )
                for label in (1, 0)
            )
        )
        calibration_data = examples.where(is_calibration).select(
            dictionaries.saving("text"), F.octet_length("text"), "quality"
        )
        bytes_saved, size, quality = (
            np.array(sorted(calibration_data.collect()), float).reshape(-1, 3).T
        )
        median_rate = float(np.median(bytes_saved / size)) if len(size) else 0.0
        return cls(
            dictionaries,
            median_rate,
            *_fit_platt_scaling(
                _normalize_saving(bytes_saved, size, median_rate), quality
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is good, or 0 if it is null or empty."""
        size = F.octet_length(null_to_empty(text))
        normalized_saving = _normalize_saving(
            self.dictionaries.saving(text), size, self.usual_saving
        )
        probability = 1 / (1 + F.exp(-self.intercept - self.slope * normalized_saving))
        return F.when(size > 0, probability).otherwise(0.0)


def _normalize_saving[T: (Column, np.ndarray)](
    bytes_saved: T, size: T, median_rate: float
) -> T:
    return (bytes_saved - median_rate * size) / (size + _PRIOR_BYTES)


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct (text, quality) rows, shuffling only the sampled texts."""
    consistent_labels = (
        labels.select("doc_id", "quality")
        .where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where("quality = highest")
    )
    matched_labels = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
        .where("text != ''")
        .select("text", "quality")
        .distinct()
    )


def _pieces(examples: DataFrame) -> DataFrame:
    """Sample a few chunks per example, with a leading hash as a deterministic random sort key."""
    size = F.octet_length("text")
    stride = F.greatest(
        F.ceil(size / _CHUNKS_PER_EXAMPLE).cast("int"), F.lit(CHUNK_BYTES)
    )
    chunk_starts = examples.withColumn(
        "start", F.explode(F.sequence(F.lit(1), size, stride))
    )
    chunk = F.col("text").cast("binary").substr(F.col("start"), F.lit(CHUNK_BYTES))
    return chunk_starts.select(F.xxhash64(chunk), chunk.alias("piece"), "quality")


def _train_dictionary(chunks: Sequence[bytes]) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Too little training data, so fall back to the raw text as the dictionary.
        return b"".join(chunks)[:_DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, steps: int = 2_000
) -> tuple[float, float]:
    """Fit a logistic regression on smoothed labels and return its intercept and slope.

    The step size comes from an upper bound on the loss curvature, so updates never overshoot.
    """
    n_good, n_bad = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.column_stack([np.ones(len(scores)), scores])
    step_matrix = 4 * np.linalg.pinv(features)
    weights = np.zeros(2)
    for _ in range(steps):
        weights += step_matrix @ (targets - (1 + np.tanh(features @ weights / 2)) / 2)
    return float(weights[0]), float(weights[1])
