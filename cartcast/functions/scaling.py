"""Expressions for feature scaling, categorical encoding and rates."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected (min, max) of each numeric feature, keyed by column name.
Bounds = Mapping[str, tuple[float, float]]


def clip(value: str) -> Column:
    """Clip to [0, 1], preserving null and NaN (which Spark treats as greater than 1)."""
    return F.expr(
        f"CASE WHEN {value} <= 0 THEN 0D WHEN {value} > 1 AND NOT isnan({value}) THEN 1D"
        f" ELSE {value} END"
    )


def min_max_scale(bounds: Bounds) -> list[Column]:
    """Min-max scale each feature and clip it to [0, 1]. Equal bounds always produce 0.0."""
    return [
        clip(f"(({name} - ({low}D)) / {high - low}D)") if high > low else F.lit(0.0)
        for name, (low, high) in bounds.items()
    ]


def to_indicator(condition: str) -> Column:
    """Return 1.0 where the condition is true and 0.0 where it is false or null."""
    return F.expr(f"if({condition}, 1D, 0D)")


def one_hot_encode(column: str, categories: Iterable[str]) -> list[Column]:
    """Return one indicator column per category. Null and unlisted values encode as all zeros."""
    return [to_indicator(f"{column} = '{category}'") for category in categories]


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator``, or 0.0 where the denominator is 0."""
    return F.expr(f"coalesce(try_divide(100D * {numerator}, {denominator}), 0D)")
