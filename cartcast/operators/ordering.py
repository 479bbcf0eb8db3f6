"""Skew-resistant window functions that split hot groups across tasks.

A plain window partitioned by client sends all rows of a bot, or of the pooled unknown client,
to a single task. ``Ordering`` detects such groups in a small sample and range-partitions them
into consecutive slices by sort key. Windows then run per slice, and their results are combined
with a summary that has one row per slice.

The sample only determines where work is split. Results are exact for any slice boundaries, and
without hot groups the plan is a plain window.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.runtime import cached, materialize

# Spark session config: a group is split once it has about twice this many rows.
SLICE_ROWS_SETTING = "spark.cartcast.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
# In a smaller table, even a group with a third of the rows would be too small to split.
MIN_SLICES = 6
# These two bound the sample and the broadcast summary, regardless of the input size.
MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 16

SLICE = "_slice"
_GROUP_HASH = "_group_hash"


def slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class WindowMeasure:
    """SQL templates for a window function that can be computed per slice and then merged.

    Attributes:
        value: the input expression, evaluated for each row.
        function: the window function, applied to rows and again to the slice summaries.
        summary: the aggregate that summarizes a slice.
        combined: the expression that merges the within-slice and cross-slice results.
    """

    value: str
    function: str
    summary: str
    combined: str


def position() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return sum_before("1", start=1)


def sum_before(value: str, start: int = 0) -> WindowMeasure:
    """Return a measure for ``start`` plus the sum over the group's preceding rows."""
    prefix_sum = (
        "sum({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return WindowMeasure(
        value,
        function=f"{start} + coalesce({prefix_sum}, 0)",
        summary="sum({value})",
        combined=f"{{within}} + coalesce({{across}} - {start}, 0)",
    )


def max_before(value: str) -> WindowMeasure:
    """Return a measure for the maximum over the group's preceding rows."""
    return WindowMeasure(
        value,
        function="max({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        summary="max({value})",
        combined="greatest({within}, {across})",
    )


def total(value: str) -> WindowMeasure:
    """Return a measure for the sum over all rows of the group."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return WindowMeasure(
        value,
        function=f"sum({{value}}) OVER ({{window}} {frame})",
        summary="sum({value})",
        combined="coalesce({across}, {within})",
    )


def previous_non_null(value: str) -> WindowMeasure:
    """Return a measure for the last non-null value in the group's preceding rows."""
    return WindowMeasure(
        value,
        function="lag({value}) IGNORE NULLS OVER ({window})",
        summary="max_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)",
        combined="coalesce({within}, {across})",
    )


def next_non_null(value: str) -> WindowMeasure:
    """Return a measure for the first non-null value in the group's following rows."""
    return WindowMeasure(
        value,
        function="lead({value}) IGNORE NULLS OVER ({window})",
        summary="min_by({value}, {order}) FILTER (WHERE {value} IS NOT NULL)",
        combined="coalesce({within}, {across})",
    )


@dataclass(frozen=True)
class Ordering:
    """The sort order within groups, and the slices that hot groups are split into.

    Group and order columns must be non-null and together form a unique key. ``slice_number``
    increases with the sort order in a hot group and is null in other groups; it is None without
    hot groups. ``has_long_ties`` means that one key has several slices' worth of rows, which no
    boundary can split.
    """

    group: Sequence[str]
    order: Sequence[str]
    slice_number: Column | None = None
    has_long_ties: bool = False

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        row_cost: int = 1,
    ) -> Self:
        """Choose slice boundaries from ``rows``: the data, or a cheaper proxy with similar keys.

        ``row_cost`` is the cost per row relative to a window function; it scales down the slices.
        """
        slice_length = max(slice_rows(rows.sparkSession) // row_cost, 1)
        group_hash = f"xxhash64({', '.join(group)})"
        key = f"struct({group_hash} AS {_GROUP_HASH}, {', '.join(order)})"
        sample, samples_per_slice = _sample_keys(rows, key, slice_length)

        boundaries = []
        for _, group_keys in groupby(sample, key=itemgetter(_GROUP_HASH)):
            if len(group_sample := list(group_keys)) >= 2 * samples_per_slice:
                boundaries += group_sample[samples_per_slice::samples_per_slice]
        if not boundaries:
            return cls(group, order)

        hot_hashes = ", ".join(
            sorted({str(boundary[_GROUP_HASH]) for boundary in boundaries})
        )
        [(_, key_type)] = rows.selectExpr(key).dtypes
        sorted_boundaries = F.from_json(
            F.lit(json.dumps(boundaries)), f"ARRAY<{key_type}>"
        )
        boundary_index = _bisect_right(sorted_boundaries, len(boundaries), F.expr(key))
        slice_number = F.when(F.expr(f"{group_hash} IN ({hot_hashes})"), boundary_index)
        return cls(
            group, order, slice_number, any(a == b for a, b in pairwise(boundaries))
        )

    def then_by(self, column: str) -> Self:
        """Return a copy with the same slice boundaries and an additional tiebreaker column."""
        return replace(self, order=[*self.order, column])

    @property
    def has_hot_groups(self) -> bool:
        return self.slice_number is not None

    @property
    def partition(self) -> list[str]:
        """The partition columns that identify a slice in the output of ``arrange``."""
        return [*self.group, SLICE] if self.has_hot_groups else list(self.group)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition so that each slice or unsplit group is in a single partition."""
        return self._sliced(rows).repartition(*self.partition)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort so that each slice or unsplit group is contiguous and in order."""
        # Sorting by a hash first resolves most comparisons without comparing the ids.
        key_hash = F.expr(f"xxhash64({', '.join(self.partition)})")
        return self.spread(rows).sortWithinPartitions(
            key_hash, *self.partition, *self.order
        )

    def annotate(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one new column per measure, computed over each row's whole group.

        With hot groups, ``rows`` is materialized and read twice, so drop unused columns first.
        """
        window_exprs = _build_window_exprs(measures, self.partition, self.order)
        if not self.has_hot_groups:
            return rows.selectExpr("*", *window_exprs)
        sliced = materialize(self._sliced(rows))
        # The summary has a row per slice of a hot group, so MAX_SLICES bounds the broadcast.
        slice_summary = F.broadcast(self._across_slices(sliced, measures))
        combined_exprs = (
            f"{measure.combined.format(within=name, across=f'_across.{name}')} AS {name}"
            for name, measure in measures.items()
        )
        return (
            sliced.repartition(*self.partition)
            .selectExpr("*", *window_exprs)
            .join(slice_summary, self.partition, "left")
            .selectExpr(*rows.columns, *combined_exprs)
        )

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add an integer column with the 1-based row number within each group."""
        return self.annotate(rows, **{name: position()}).withColumn(
            name, F.col(name).cast("int")
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(SLICE, self.slice_number) if self.has_hot_groups else rows
        )

    def _across_slices(
        self, sliced: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        order = f"struct({', '.join(self.order)})"
        summary_exprs = (
            F.expr(
                f"{measure.summary.format(value=f'({measure.value})', order=order)} AS _{name}"
            )
            for name, measure in measures.items()
        )
        slice_measures = {
            name: replace(measure, value=f"_{name}")
            for name, measure in measures.items()
        }
        return (
            sliced.where(F.isnotnull(SLICE))
            .groupBy(*self.partition)
            .agg(*summary_exprs)
            .selectExpr(
                *self.partition,
                *_build_window_exprs(slice_measures, self.group, [SLICE]),
            )
            .select(*self.partition, F.struct(*measures).alias("_across"))
        )


def _sample_keys(
    rows: DataFrame, key: str, slice_length: int
) -> tuple[list[dict], int]:
    """Return a sorted sample of keys and the number of samples per slice.

    If there would be more than ``MAX_SLICES`` slices, the keys are downsampled before they are
    collected, which makes the slices longer.
    """
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_length)
    sampled = rows.sample(samples_per_slice / slice_length, seed=0)
    if (
        len(sampled.select().take(MIN_SLICES * samples_per_slice))
        < MIN_SLICES * samples_per_slice
    ):
        return [], samples_per_slice
    with cached(sampled.selectExpr(f"{key} AS key")) as keys:
        capped = keys.sample(
            min(1.0, MAX_SLICES * samples_per_slice / (keys.count() or 1)), seed=1
        )
        sorted_keys = capped.agg(F.to_json(F.sort_array(F.collect_list("key"))))
        return json.loads(sorted_keys.first()[0]), samples_per_slice


def _build_window_exprs(
    measures: dict[str, WindowMeasure], partition: Sequence[str], order: Sequence[str]
) -> list[str]:
    window = f"PARTITION BY {', '.join(partition)} ORDER BY {', '.join(order)}"
    return [
        f"{measure.function.format(value=measure.value, window=window)} AS {name}"
        for name, measure in measures.items()
    ]


def _bisect_right(sorted_values: Column, size: int, key: Column) -> Column:
    """Count the elements of a sorted array that are at most ``key``, using binary search."""
    strides = F.lit([1 << power for power in reversed(range(size.bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda index, stride: F.when(
            F.get(sorted_values, index + stride - 1) <= key, index + stride
        ).otherwise(index),
    )
