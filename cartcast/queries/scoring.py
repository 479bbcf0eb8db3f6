"""Queries that run the stage network and evaluate new and currently served predictions."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.days import DayRange, Schedule
from cartcast.model import evaluation, scoring
from cartcast.model.network import Network
from cartcast.names import CLIENT, SESSION_KEY, STAGES
from cartcast.operators import completeness
from cartcast.operators.completeness import Features
from cartcast.queries.defaults import FEATURE_DAYS, LAST_WEEK, NIGHTLY_SCHEDULE
from cartcast.runtime import materialize
from cartcast.sources.catalog import MODEL_WEIGHTS, PREDICTIONS, STAGE_REPORTS
from cartcast.sources.inputs import InputFolder


def encode_sessions(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Encode the hits of each complete session with the network's first layer."""
    features, network = _load_features_and_network(spark, data_dir, days)
    encoded = completeness.filter_to_complete_sessions(
        scoring.encode_hits(features, [network]), features
    )
    return encoded.selectExpr(*SESSION_KEY, "int(hit_count) AS hits", "encoding")


def score_all_sessions(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Return the six stage probabilities for every session of each client with complete data."""
    scores = _score_sessions(
        *_load_features_and_network(spark, data_dir, days), *SESSION_KEY
    )
    return scores.selectExpr(*SESSION_KEY, "int(step) AS session_position", *STAGES)


def stage_confusion_matrix(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Compute the confusion matrix of actual versus highest-scoring session stages."""
    scores = _score_sessions(
        *_load_features_and_network(spark, data_dir, days), "shopping_stage"
    )
    return evaluation.compute_confusion_matrix(scores)


def hit_feature_importance(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Measure how much predictions change when each hit feature is ablated in turn."""
    return evaluation.compute_hit_feature_importance(
        *_load_features_and_network(spark, data_dir, days)
    )


def point_in_time_scores(
    spark: SparkSession, data_dir: str, *, days: DayRange = LAST_WEEK
) -> DataFrame:
    """Backtest the model by scoring each past day with only the reports available at the time."""
    source = InputFolder(spark, data_dir)
    return evaluation.backtest(source, Network.load(source.read(MODEL_WEIGHTS)), days)


def decision_changes(
    spark: SparkSession, data_dir: str, *, night: Schedule = NIGHTLY_SCHEDULE
) -> DataFrame:
    """Count the clients whose decision would change if this run's scores were served."""
    features, network = _load_features_and_network(
        spark, data_dir, night.feature_window
    )
    day_range = DayRange(night.prediction_day, night.prediction_day)
    visitors = materialize(
        Features.parsed(features.source, day_range).users.select(CLIENT)
    )
    sessions = scoring.build_encoded_inputs_for_clients(
        visitors, features, network
    ).joined()
    new_scores = scoring.score_clients(
        sessions, network, scoring.build_scoring_ordering(features.window_indexes)
    )
    return evaluation.count_decision_changes(
        new_scores, features.source.read(PREDICTIONS)
    )


def evaluate_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and ranking metrics of served predictions against later outcomes."""
    source = InputFolder(spark, data_dir)
    labels = completeness.build_stage_labels(source.read(STAGE_REPORTS))
    return evaluation.compute_classification_metrics(
        evaluation.join_scores_with_outcomes(source.read(PREDICTIONS), labels)
    )


def _load_features_and_network(
    spark: SparkSession, data_dir: str, days: DayRange
) -> tuple[Features, Network]:
    source = InputFolder(spark, data_dir)
    return Features.parsed(source, days), Network.load(source.read(MODEL_WEIGHTS))


def _score_sessions(features: Features, network: Network, *keep: str) -> DataFrame:
    sessions = scoring.build_encoded_inputs(features, [network]).joined()
    ordering = scoring.build_scoring_ordering(features.window_indexes)
    return scoring.score_sessions(sessions, network, ordering, keep)
