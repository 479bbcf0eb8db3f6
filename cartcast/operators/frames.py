"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cartcast.days import DayRange
from cartcast.names import DAY


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def latest_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    additive: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with ``additive`` columns summed per key.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle.
    """
    payload = ", ".join(
        column for column in df.columns if column not in (*key, *additive)
    )
    latest = F.expr(
        f"max_by(struct({payload}), struct({', '.join(order_by)})) AS _last"
    )
    sums = (F.sum(column).alias(column) for column in additive)
    return df.groupBy(*key).agg(latest, *sums).selectExpr(*key, "_last.*", *additive)


def splittable_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a skewed key of ``df`` across tasks.

    Spark only splits a skewed join if both sides are shuffled specifically for it and no downstream
    operator relies on that partitioning. Adding the key's hash to the join keys guarantees both,
    wherever the join appears in the plan.
    """
    left, right = (side.withColumn("_hash", F.hash(*key)) for side in (df, lookup))
    return left.join(right, ["_hash", *key], how).drop("_hash")


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and prevent downstream filters and joins from being pushed below them.

    Predicate pushdown inlines the projected expressions into the filter, once per reference. Spark
    also pushes down semi joins, which would shuffle raw JSON instead of the few values parsed from
    it. Referencing ``spark_partition_id()`` makes the projection nondeterministic, blocking both.
    """
    always_true = F.expr("spark_partition_id() >= 0")
    return df.withColumns(
        {name: F.when(always_true, column) for name, column in columns.items()}
    )


def group_by_partition_bucket(df: DataFrame, num_buckets: int = 256) -> GroupedData:
    """Group rows into buckets by input partition id, for two-stage aggregation.

    The scan keeps its parallelism, and the final merge sees at most ``num_buckets`` partial results.
    """
    return df.withColumn("_group", F.spark_partition_id() % num_buckets).groupBy(
        "_group"
    )


def distinct_days(df: DataFrame, column: str = DAY) -> list[date]:
    """Return a column's distinct dates, sorted. Their low cardinality makes collecting safe."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def get_day_range(df: DataFrame) -> DayRange:
    """Return the range from the first to the last capture day, unbounded if ``df`` is empty."""
    return DayRange(*df.agg(F.min(DAY), F.max(DAY)).first())


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of settings or labels. Using Arrow inlines it in the query plan."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    if not records:
        return empty_frame(spark, column_types)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def empty_frame(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty at planning time."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def fill_missing_combinations(
    df: DataFrame, dimensions: Mapping[str, Iterable], zeros: Iterable[str]
) -> DataFrame:
    """Densify a summary to exactly one row per combination of the given dimension values.

    Combinations missing from ``df`` get 0 in the ``zeros`` columns and null in the others.
    """
    dtypes = dict(df.dtypes)
    combinations = literal_frame(
        df.sparkSession,
        product(*dimensions.values()),
        {dim: dtypes[dim] for dim in dimensions},
    )
    return combinations.join(df, list(dimensions), "left").fillna(0, list(zeros))
