"""Text span matching and extraction using only native Spark expressions.

Offsets are zero-based code point positions with exclusive ends. Every function runs in roughly
linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array in a Spark expression copies it, so prefix sums are computed in blocks.
_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements for each element of an integer array."""

    def scan(block: Column, start: Column) -> Column:
        return F.aggregate(
            block,
            F.array(start),
            lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n),
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(values, start, _BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        starts = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        sums = F.zip_with(
            blocks, starts, lambda b, start: F.slice(scan(b, start), 1, F.size(b))
        )
        return F.flatten(sums)

    return let(let(numbers, split_into_blocks), scan_blocks)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``ARRAY<STRUCT<start, end, text>>``.

    The pattern must not match the empty string.
    """

    def build_spans(matches: Column, gap_lengths: Column) -> Column:
        steps = F.transform(matches, lambda match, i: gap_lengths[i] + F.length(match))
        return F.transform(
            exclusive_prefix_sums(steps),
            lambda offset, i: F.struct(
                (offset + gap_lengths[i]).alias("start"),
                (offset + gap_lengths[i] + F.length(matches[i])).alias("end"),
                matches[i].alias("text"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gap_lengths = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
        spans = let(gap_lengths, lambda lengths: build_spans(matches, lengths))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span in an array of structs with ``start`` and ``end``."""

    def extract_span(characters: Column, span: Column) -> Column:
        return F.array_join(
            F.slice(characters, span["start"] + 1, span["end"] - span["start"]), ""
        )

    return let(
        F.split(text, ""),
        lambda chars: F.transform(spans, lambda s: extract_span(chars, s)),
    )
