"""Helpers to generate synthetic text and convert small tables between Python, Spark and DuckDB."""

import random
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators.frames import literal_frame

VOCABULARY = [
    "".join(parts)
    for parts in product("bdklmnrst", ["a", "ei", "ou"], "lmnrsx", "aeiü")
]


def words(count: int, seed: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def make_df(spark: SparkSession, rows: Iterable[Sequence], **columns: str) -> DataFrame:
    return literal_frame(spark, rows, columns)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, doc_id="BIGINT", text="STRING")


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, each set to its own name."""
    return rows.withColumns({name: F.lit(name) for name in names})


def collect_sorted_tuples(rows: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, rows.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def table(corpus: Path, name: str) -> list[dict]:
    return pq.read_table(corpus / f"{name}.parquet").to_pylist()


def run_reference_sql(corpus: Path, name: str, query: str) -> list[tuple]:
    """Run a reference query in DuckDB against the table ``name`` and return the sorted rows."""
    connection = duckdb.connect()
    connection.register(name, pq.read_table(corpus / f"{name}.parquet"))
    return sort_rows(connection.sql(query).fetchall())
