"""Shingle sets for the distinct texts of a corpus, ordered by document frequency.

A corpus has hundreds of shingles per row, far too many to shuffle as individual rows. Texts are
hash-partitioned into chunks once. Each chunk pre-aggregates its shingle counts and sends one packed
message per bucket; each bucket sums them and responds only for shingles found in multiple texts.
A shingle that occurs in every text therefore costs one entry per chunk.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import (
    split_bytes,
    concat_bytes,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    find_run_offsets,
    iter_slices,
)
from cartcast.llm.words import TokenizedTexts, hash_shingles
from cartcast.runtime import shuffle_width

# The amount of text whose shingles a single chunk or bucket holds in memory.
CHUNK_BYTES = 8 << 20
_SLICE_BYTES = 1 << 20
# A token is a shingle hash with its frequency class in the high bits; rare shingles sort last.
_FREQUENCY_CLASS_BITS = 6
_RAREST_CLASS = (1 << _FREQUENCY_CLASS_BITS) - 1


def build_ordered_shingle_sets(
    texts: DataFrame, total_bytes: int, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Build one row per distinct text in ``texts`` (digest, text), totalling ``total_bytes``.

    Returns:
        digest, set_id: each uniquely identifies the text.
        size: the number of distinct shingles.
        prefix: the rarest tokens, excluding those unique to this text. Two sets with a Jaccard
            similarity of at least ``threshold_pct`` percent always share a prefix token.
        tokens: all tokens shared with other texts, as ascending unsigned 64-bit integers.
            A text with an empty prefix cannot match any other, so its tokens are omitted.
    """
    num_partitions = max(
        shuffle_width(texts.sparkSession), ceil(total_bytes / CHUNK_BYTES)
    )
    chunks = (
        texts.mapInArrow(_deduplicate_and_compress, "digest BINARY, packed BINARY")
        .withColumn("chunk", F.pmod(F.xxhash64("digest"), F.lit(num_partitions)))
        .repartition("chunk")
        .groupBy("chunk", "digest")
        .agg(F.first("packed").alias("packed"))
        .groupBy("chunk")
    )

    def count_chunk(chunk: pa.Table) -> pa.Table:
        with releasing_memory():
            return _count_cells(chunk, shingle_size, num_partitions)

    def order_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        with releasing_memory():
            return _order_sets(
                chunk, responses, shingle_size, num_partitions, threshold_pct
            )

    repeated_cells = (
        chunks.applyInArrow(
            count_chunk, "sender BIGINT, bucket BIGINT, cells BINARY, n BINARY"
        )
        .groupBy("bucket")
        .applyInArrow(
            _find_repeated_cells,
            "sender BIGINT, bucket BIGINT, cells BINARY, classes BINARY",
        )
    )
    return chunks.cogroup(repeated_cells.groupBy("sender")).applyInArrow(
        order_chunk,
        "digest BINARY, set_id BIGINT, size BIGINT, prefix ARRAY<BIGINT>, tokens BINARY",
    )


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in one flat array, and the shingle count per text.

    A text with fewer than ``size`` words yields one shingle; a text with no words yields none.
    """
    words = TokenizedTexts.between_blanks(texts)
    lengths = np.diff(words.first)
    # Zero-pad each text to complete short shingles and keep shingles from spanning two texts.
    starts = words.first[:-1] + np.arange(len(texts)) * (size - 1)
    padded = np.zeros(words.first[-1] + len(texts) * (size - 1), dtype=np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes()
    counts = np.maximum(lengths - size + 1, lengths > 0)
    shingles = hash_shingles(padded, size)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles) + 1, dtype=bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], np.diff(lengths_to_offsets(is_new)[offsets])


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric arrays into a binary column to avoid per-element serialization in Spark."""
    return split_bytes(values.tobytes(), offsets * values.itemsize).cast(pa.binary())


def unpack_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = concat_bytes(column.combine_chunks())
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize


def _deduplicate_and_compress(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts by digest within the task and compress them for the shuffle."""
    compressor = zstandard.ZstdCompressor(level=1)
    seen = set()
    schema = pa.schema({"digest": pa.binary(), "packed": pa.binary()})
    for batch in batches:
        compressed = {}
        for digest, text in zip(
            batch["digest"].to_pylist(), batch["text"], strict=True
        ):
            if digest not in seen:
                seen.add(digest)
                compressed[digest] = compressor.compress(text.as_buffer())
        yield pa.record_batch(
            [list(compressed), list(compressed.values())], schema=schema
        )


def _build_chunk_shingle_sets(
    chunk: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, chunk["packed"].to_pylist()
    )
    slices = iter_slices(pa.array(decompressed, pa.large_binary()), _SLICE_BYTES)
    shingles, sizes = zip(
        *map(partial(shingle_sets, size=shingle_size), slices), strict=True
    )
    return np.concatenate(shingles), np.concatenate(sizes)


def _hash_to_cells(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map shingles to counter cells: the bucket in the high 32 bits, hash bits in the low 32.

    Collisions overestimate shingle frequency. This slightly weakens pruning but loses no matches,
    because the join is exact under any ordering that is consistent across texts.
    """
    return (shingles >> 32) * num_buckets >> 32 << 32 | shingles & 0xFFFFFFFF


def _count_cells(chunk: pa.Table, shingle_size: int, num_buckets: int) -> pa.Table:
    cells = np.sort(
        _hash_to_cells(_build_chunk_shingle_sets(chunk, shingle_size)[0], num_buckets)
    )
    run_offsets = find_run_offsets(cells)
    cells = cells[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    offsets = find_run_offsets(cells >> 32)
    return pa.table(
        {
            "sender": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
            "bucket": (cells[offsets[:-1]] >> 32).astype(np.int64),
            "cells": pack_arrays(cells.astype(np.uint32), offsets),
            "n": pack_arrays(counts.astype(np.uint32), offsets),
        }
    )


def _find_repeated_cells(messages: pa.Table) -> pa.Table:
    """Return each chunk's cells that occur in multiple texts, with their frequency classes."""
    cells, offsets = unpack_arrays(messages["cells"], np.uint32)
    _, cell_indices = np.unique(cells, return_inverse=True)
    totals = np.bincount(cell_indices, unpack_arrays(messages["n"], np.uint32)[0])[
        cell_indices
    ]
    is_repeated = totals > 1
    repeated_offsets = lengths_to_offsets(is_repeated)[offsets]
    classes = _RAREST_CLASS - np.log2(totals[is_repeated]).astype(np.uint8)
    responses = messages.select(["sender", "bucket"])
    responses = responses.append_column(
        "cells", pack_arrays(cells[is_repeated], repeated_offsets)
    )
    return responses.append_column(
        "classes", pack_arrays(classes, repeated_offsets)
    ).filter(np.diff(repeated_offsets) > 0)


def _order_sets(
    chunk: pa.Table,
    responses: pa.Table,
    shingle_size: int,
    num_buckets: int,
    threshold_pct: int,
) -> pa.Table:
    shingles, sizes = _build_chunk_shingle_sets(chunk, shingle_size)
    cells, offsets = unpack_arrays(responses["cells"], np.uint32)
    bucket_ids = np.repeat(
        responses["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    cell_indices = pc.index_in(
        _hash_to_cells(shingles, num_buckets), pa.array(bucket_ids << 32 | cells)
    )
    is_shared = cell_indices.is_valid().to_numpy(zero_copy_only=False)
    classes = unpack_arrays(responses["classes"], np.uint8)[0][
        cell_indices.drop_null().to_numpy()
    ]
    tokens = (
        classes.astype(np.uint64) << 64 - _FREQUENCY_CLASS_BITS
        | shingles[is_shared] >> _FREQUENCY_CLASS_BITS
    )

    # Prefix filtering: a match shares at least ``min_overlap`` tokens, so it must contain one of
    # any ``size - min_overlap + 1`` tokens of the set.
    bounds = lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)]
    shared_counts = np.diff(bounds)
    min_overlap = -(-threshold_pct * sizes // 100)
    prefix_sizes = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)
    for row in np.flatnonzero(prefix_sizes):
        tokens[bounds[row] : bounds[row + 1]].sort()
    prefixes = tokens[concat_ranges(bounds[1:] - prefix_sizes, prefix_sizes)].view(
        np.int64
    )
    output_sizes = np.where(prefix_sizes > 0, shared_counts, 0)
    return pa.table(
        {
            "digest": chunk["digest"],
            "set_id": chunk["chunk"][0].as_py() + _ranks(chunk["digest"]) * num_buckets,
            "size": sizes,
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_sizes).astype(np.int32), prefixes
            ),
            "tokens": pack_arrays(
                tokens[concat_ranges(bounds[:-1], output_sizes)],
                lengths_to_offsets(output_sizes),
            ),
        }
    )


def _ranks(digests: pa.ChunkedArray) -> np.ndarray:
    """Rank digests independently of input order, so task retries are deterministic."""
    return pc.rank(digests).to_numpy().astype(np.int64)
