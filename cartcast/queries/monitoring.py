"""Monitoring queries for traffic and model inputs: volumes, latency, distributions and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.analysis import distributions, traffic
from cartcast.days import DEFAULT_INTERVAL, DayRange, Schedule
from cartcast.operators.completeness import Features
from cartcast.operators.hit_log import HitLog
from cartcast.queries.defaults import FEATURE_DAYS, NIGHTLY_SCHEDULE
from cartcast.sources.catalog import HIT_REPORTS, SCALING_BOUNDS, TRACKER_HITS
from cartcast.sources.inputs import InputFolder
from cartcast.sources.warehouse import Warehouse


def client_segment_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volumes for the nine client ID segments and for unmatched traffic."""
    return traffic.compute_segment_volumes(
        InputFolder(spark, data_dir).read(TRACKER_HITS)
    )


def late_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the late-arriving hits that each nightly pull missed."""
    return traffic.summarize_late_hits(
        HitLog.clean(InputFolder(spark, data_dir).read(TRACKER_HITS))
    )


def approx_daily_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches per browser and brand, and estimate daily and total distinct clients."""
    sketch_table = Warehouse.scratch(spark).table(traffic.CLIENT_SKETCHES)
    sketch_table.upsert(
        traffic.build_client_sketches(InputFolder(spark, data_dir).read(TRACKER_HITS))
    )
    return traffic.estimate_distinct_clients(sketch_table.read())


def approx_window_reach(
    spark: SparkSession, data_dir: str, *, window_days: int = DEFAULT_INTERVAL
) -> DataFrame:
    """Estimate distinct clients and sessions over a rolling window ending on each day."""
    return traffic.estimate_rolling_reach(
        InputFolder(spark, data_dir).read(HIT_REPORTS), window_days
    )


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters (bots and shared IDs): clients with more than ``share`` of all hits."""
    return traffic.find_heavy_hitter_clients(
        InputFolder(spark, data_dir).read(TRACKER_HITS), share
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = FEATURE_DAYS,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate quantiles of each raw feature as candidates for robust scaling bounds."""
    return distributions.estimate_quantiles(
        InputFolder(spark, data_dir), days, percents
    )


def refit_scaling_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = NIGHTLY_SCHEDULE.training_window,
) -> DataFrame:
    """Store the range and exact 99th percentile of each raw feature over the training window."""
    bounds_table = Warehouse.scratch(spark).table(SCALING_BOUNDS)
    bounds_table.overwrite(
        distributions.compute_exact_bounds(InputFolder(spark, data_dir), days)
    )
    return bounds_table.read()


def session_feature_drift(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = NIGHTLY_SCHEDULE
) -> DataFrame:
    """Measure each session feature's drift between the training and prediction windows."""
    training_window = schedule.training_window
    prediction_window = schedule.prediction_window
    features = Features.parsed(
        InputFolder(spark, data_dir),
        DayRange(training_window.first, prediction_window.last),
    )
    return distributions.compute_feature_drift(
        features.sessions, training_window, prediction_window
    )


def feature_clipping_rates(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Compute how often each input feature falls outside its scaling bounds."""
    return distributions.compute_clipping_rates(
        Features.parsed(InputFolder(spark, data_dir), days)
    )


def sequence_length_profile(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Profile the sequence lengths of client histories and the resulting padding overhead."""
    return distributions.profile_sequence_lengths(
        Features.parsed(InputFolder(spark, data_dir), days)
    )
