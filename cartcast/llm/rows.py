"""Helpers for passing a caller's columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import null_to_empty


def wrap_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct, alongside ``working_cols`` derived from them."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in working_cols.items())
    )


def unwrap_rows(wrapped: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``result_cols``, overwriting columns of the same name."""
    row = F.col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return wrapped.select(row.alias("row")).select("row.*")


def content_hash() -> Column:
    """Hash ``row`` for use as a deterministic tie-breaker. Supports any column type."""
    return F.xxhash64(F.to_json("row"))


def text_digest() -> Column:
    """Return the SHA-256 of ``text``, the key for joining results to all rows with that text."""
    return F.unhex(F.sha2(null_to_empty("text"), 256))
