"""Exact top-k maximum inner product search for any number of queries and vectors.

Queries and data are hash-partitioned into blocks by ID, so duplicate vectors do not cause skew.
Each pair of blocks is searched with cover trees (``cover_tree``) and emits k candidates per query,
which are then merged into the global top k.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.cover_tree import (
    MAX_SQUARED_LENGTH,
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
)
from cartcast.operators.arrays import to_matrix
from cartcast.runtime import materialize, shuffle_width

# Target number of vector components per block, including a fixed overhead per vector.
BLOCK_COMPONENTS = 1 << 22
_VECTOR_OVERHEAD = 16


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it does not fit a 64-bit integer."""

    def quantize_component(x: Column) -> Column:
        scaled = scale * x.cast("double")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` inner products for each query as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``vector`` (an integer array); other columns are ignored.
    A query is compared with every data vector of the same dimension, except the one with its own
    ID. Ties are broken by smallest ID. A query with fewer than ``k`` candidates returns them all.

    Rows are dropped if the ID, the vector or any component is null, or if the norm is large enough
    for scores to overflow. Rows are deduplicated by ID, keeping the lexicographically last vector.
    """
    queries = materialize(_filter_valid_vectors(queries))
    data = materialize(_filter_valid_vectors(data))
    num_query_blocks = _compute_num_blocks(queries, block_components)
    min_data_blocks = ceil(shuffle_width(data.sparkSession) / num_query_blocks)
    num_data_blocks = max(_compute_num_blocks(data, block_components), min_data_blocks)

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search(block_pair: pa.Table) -> pa.Table:
        return _search_blocks(block_pair, k)

    tagged_queries = queries.withColumns(
        {"asks": F.lit(True), "query_block": hash_to_block(num_query_blocks)}
    )
    tagged_data = data.withColumns(
        {"asks": F.lit(False), "data_block": hash_to_block(num_data_blocks)}
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tagged_queries.withColumn("data_block", explode_block_ids(num_data_blocks))
        .unionByName(
            tagged_data.withColumn("query_block", explode_block_ids(num_query_blocks))
        )
        .groupBy("dimension", "query_block", "data_block")
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>"))
        .where(F.isnotnull("vec_id") & (squared_norm < MAX_SQUARED_LENGTH))
        .groupBy("vec_id")
        .agg(F.max(F.col("vector").cast("array<int>")).alias("vector"))
        .withColumn("dimension", F.size("vector"))
    )


def _compute_num_blocks(df: DataFrame, block_components: int) -> int:
    total_components = df.agg(F.sum(F.col("dimension") + _VECTOR_OVERHEAD)).first()[0]
    return ceil((total_components or 1) / block_components)


def _search_blocks(block_pair: pa.Table, k: int) -> pa.Table:
    sides = block_pair.filter(block_pair["asks"]), block_pair.filter(
        pc.invert(block_pair["asks"])
    )
    schema = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
    if not all(sides):
        return schema.empty_table()
    query_tree, data_tree = (
        CoverTree(side["vec_id"].to_numpy(), to_matrix(side["vector"].combine_chunks()))
        for side in sides
    )
    results = DualTreeSearch(query_tree, data_tree, k)
    columns = [
        np.repeat(query_tree.ids, k),
        results.ids.ravel(),
        results.scores.ravel(),
    ]
    return pa.table(columns, schema=schema).filter(results.scores.ravel() != NO_SCORE)
