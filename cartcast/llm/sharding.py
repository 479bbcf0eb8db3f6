"""Contiguous, size-balanced sharding based on global prefix sums.

Rows are range-partitioned. The per-partition totals give each partition's starting offset, so a
row's global byte offset only requires a running sum within its own partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.rows import content_hash, unwrap_rows, wrap_rows
from cartcast.operators.frames import literal_frame, splittable_join
from cartcast.runtime import materialize


def assign_shards(
    df: DataFrame,
    size: Column,
    order: Sequence[Column | str],
    shards: int,
    group: Column | None = None,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's zero-based index in its shard.

    Reading the shards in sequence yields rows sorted by ``group``, then ``order``. Rows are
    assigned by their byte midpoint, so shard sizes deviate from the mean by at most the largest
    row's size. A group no larger than that row is never split, which preserves this bound.

    Every row is assigned, including duplicates. Nulls sort first, ties are broken by row content,
    and a size that is null or below 1 is treated as 1. Small inputs may leave some shards empty.
    Existing ``shard`` or ``slot`` columns are overwritten.
    """
    wrapped = wrap_rows(
        df,
        size=F.greatest(size.cast("long"), F.lit(1)),
        group=F.struct(F.lit(0) if group is None else group),
        order=F.struct(*order),
    )
    with_offsets, total_size, max_size = _add_offsets(wrapped)

    with_offsets = with_offsets.withColumn("twice_middle", F.expr("2 * start + size"))
    if group is not None:
        small_groups = (
            with_offsets.groupBy("group")
            .agg(
                *map(
                    F.expr,
                    ["min(start) AS start", "sum(size) AS size", "count(*) AS n"],
                )
            )
            .where(f"n > 1 AND size <= {max_size}")
            .selectExpr("group", "2 * start + size AS of_group")
        )
        with_offsets = splittable_join(with_offsets, small_groups, ["group"], "left")
        with_offsets = with_offsets.withColumn(
            "twice_middle", F.coalesce("of_group", "twice_middle")
        )
    shard_sql = f"CAST(CAST(twice_middle AS DECIMAL(20)) * {shards} DIV {2 * total_size} AS INT) AS shard"
    sharded = materialize(with_offsets.selectExpr("row", "number", shard_sql))

    shard_starts = F.broadcast(
        sharded.groupBy("shard").agg(F.min("number").alias("first"))
    )
    return unwrap_rows(
        sharded.join(shard_starts, "shard"),
        shard=F.col("shard"),
        slot=F.expr("number - first"),
    )


def write_shards(sharded: DataFrame, path: str, num_tasks: int | None = None) -> None:
    """Write one Parquet directory per shard, with file name order matching slot order.

    Each task writes one range of slots, so no task has to hold a whole shard. If ``num_tasks`` is
    omitted, Spark chooses it based on the data size. Fails if ``path`` already exists.
    """
    sort_keys = ("shard", "slot")
    partitioned = sharded.repartitionByRange(
        *([num_tasks] if num_tasks else []), *sort_keys
    )
    partitioned.sortWithinPartitions(*sort_keys).write.partitionBy("shard").parquet(
        path
    )


def _add_offsets(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Add each row's global byte offset (``start``) and zero-based row index (``number``).

    Returns the DataFrame, the total size and the maximum row size. Both materializations are needed
    for safe retries, because serial IDs and range boundaries are nondeterministic.
    """
    # The serial ID allows many duplicates of one row to be split across range partitions.
    tiebreakers = {"content": content_hash(), "serial": F.monotonically_increasing_id()}
    sort_keys = ["group", "order", *tiebreakers]
    partitioned = materialize(df.withColumns(tiebreakers)).repartitionByRange(
        *sort_keys
    )
    partitioned = materialize(partitioned.withColumn("part", F.spark_partition_id()))

    aggs = (
        F.sum("size").alias("bytes"),
        F.count("*").alias("n"),
        F.max("size").alias("largest"),
    )
    partition_stats = sorted(partitioned.groupBy("part").agg(*aggs).collect())
    *bytes_before, total_size = accumulate(
        (stats.bytes for stats in partition_stats), initial=0
    )
    *rows_before, _ = accumulate((stats.n for stats in partition_stats), initial=0)
    partition_offsets = literal_frame(
        df.sparkSession,
        zip(
            (stats.part for stats in partition_stats),
            bytes_before,
            rows_before,
            strict=True,
        ),
        {"part": "INT", "bytes_before": "BIGINT", "rows_before": "BIGINT"},
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = {
        "start": F.col("bytes_before")
        + F.sum("size").over(running_window)
        - F.col("size"),
        "number": F.col("rows_before") + F.row_number().over(running_window) - 1,
    }
    with_offsets = partitioned.join(F.broadcast(partition_offsets), "part").withColumns(
        offsets
    )
    return (
        with_offsets,
        max(total_size, 1),
        max((stats.largest for stats in partition_stats), default=0),
    )
