"""Shopper analytics queries: purchase journeys, product sales and cart abandonment."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.analysis import journeys, products
from cartcast.days import DayRange
from cartcast.functions.identifiers import is_known_client
from cartcast.operators.completeness import Features, build_stage_labels
from cartcast.operators.vectors import build_history_ordering
from cartcast.queries.defaults import FEATURE_DAYS
from cartcast.sources.catalog import (
    PREDICTIONS,
    SESSION_INDEXES,
    SESSION_REPORTS,
    STAGE_REPORTS,
)
from cartcast.sources.inputs import InputFolder


def daily_shopping_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each funnel step from visit to purchase."""
    return journeys.compute_daily_funnel(
        InputFolder(spark, data_dir).read(STAGE_REPORTS)
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stage transitions between consecutive sessions of the same client."""
    stages = InputFolder(spark, data_dir).read(STAGE_REPORTS).where(is_known_client())
    return journeys.count_stage_transitions(
        build_stage_labels(stages), build_history_ordering(stages)
    )


def purchase_absorption_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eventual purchase probability and expected remaining sessions for each stage."""
    return journeys.compute_absorption_probabilities(stage_transitions(spark, data_dir))


def linear_revenue_attribution(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Attribute each purchase's revenue evenly to the sessions that led to it."""
    source = InputFolder(spark, data_dir)
    ordering = build_history_ordering(
        source.read(SESSION_REPORTS, days).where(is_known_client())
    )
    return journeys.compute_linear_attribution(
        Features.parsed(source, days).sessions, ordering
    )


def returning_client_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning and purchasing clients in later weeks for each weekly new-visitor cohort."""
    source = InputFolder(spark, data_dir)
    return journeys.compute_weekly_cohorts(
        source.read(SESSION_INDEXES), source.read(STAGE_REPORTS)
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Return products in abandoned carts with the client's stored purchase probability."""
    source = InputFolder(spark, data_dir)
    return products.find_open_carts(
        Features.parsed(source, days).products, source.read(PREDICTIONS)
    )


def top_selling_products(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS, top: int = 20
) -> DataFrame:
    """Return each week's best sellers with their views and cart-to-detail rate."""
    return products.rank_best_sellers(
        Features.parsed(InputFolder(spark, data_dir), days).products, top
    )
