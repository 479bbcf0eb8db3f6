"""Order-insensitive row comparison with floating-point tolerance."""

import math
from collections.abc import Iterable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

Row = dict[str, Any]


def collect_rows(df: DataFrame) -> list[Row]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns).collect()))


def assert_same_rows(
    actual: DataFrame | Iterable[Row],
    expected: DataFrame | Iterable[Row],
    tolerance: float = 1e-9,
) -> None:
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data,
            key=_exact_match_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if not _is_close(actual_row, expected_row, tolerance):
            assert (
                actual_row == expected_row
            ), f"found {actual_row}, but expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _exact_match_key(row: Row) -> str:
    """Build a sort key from a row, excluding floats and lists, which may match only approximately."""
    exact_values = (
        row[name] for name in sorted(row) if not isinstance(row[name], float | list)
    )
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in exact_values
        ]
    )


def _is_close(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_is_close(a[k], b[k], tolerance) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return _is_close(dict(enumerate(a)), dict(enumerate(b)), tolerance)
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
