"""Model training queries. Each query saves its model and returns the model's output on the data.

Pass a ``warehouse`` to keep the model; otherwise it goes to a new scratch path in the shared folder.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.days import DayRange, Schedule
from cartcast.functions.identifiers import is_known_client
from cartcast.functions.stages import stage_name
from cartcast.model import adaptation, behaviour, evaluation, scoring, training
from cartcast.model.examples import TrainingExamples
from cartcast.model.network import Design, Network
from cartcast.names import CLIENT, SESSION_KEY, STAGES
from cartcast.operators import completeness, vectors
from cartcast.operators.completeness import Features
from cartcast.plans import retraining, summaries
from cartcast.queries.defaults import FEATURE_DAYS, NIGHTLY_SCHEDULE
from cartcast.runtime import materialize
from cartcast.sources.catalog import (
    MODEL_WEIGHTS,
    PREDICTIONS,
    STAGE_REPORTS,
    TableSpec,
)
from cartcast.sources.inputs import InputFolder
from cartcast.sources.warehouse import Warehouse

# The baseline config, followed by its hyperparameter variants.
MODEL_CONFIGS = (
    Design(),
    Design(hidden_size=10),
    Design(hidden_size=20),
    Design(use_previous_stage=False),
    Design(history_length=2),
    Design(lookahead=1),
    Design(lookahead=1, hidden_size=10),
)
RELEASED_MODEL_CONFIG = Design(hidden_size=16, use_previous_stage=False)


def train_stage_model(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = NIGHTLY_SCHEDULE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train a new network on the training window and score the prediction window."""
    training_features, prediction_features = _load_window_features(
        spark, data_dir, schedule
    )
    [network] = training.train(TrainingExamples.build(training_features), [Design()])
    _save_model(network.to_table(spark), MODEL_WEIGHTS, warehouse)
    sessions = scoring.build_encoded_inputs(prediction_features, [network]).joined()
    ordering = scoring.build_scoring_ordering(prediction_features.window_indexes)
    scores = scoring.score_sessions(
        sessions, network, ordering, [*SESSION_KEY, "shopping_stage"]
    )
    return scores.select(*SESSION_KEY, stage_name().alias("stage_name"), *STAGES)


def tune_stage_model(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = NIGHTLY_SCHEDULE,
    designs: Sequence[Design] = MODEL_CONFIGS,
) -> DataFrame:
    """Train one network per config and return each one's loss on the prediction window."""
    return training.compare_model_configs(
        *_load_window_features(spark, data_dir, schedule), designs
    )


def release_retrained_model(
    spark: SparkSession,
    data_dir: str,
    *,
    design: Design = RELEASED_MODEL_CONFIG,
    day: date = NIGHTLY_SCHEDULE.prediction_day,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Retrain the model, publish it as the next version and score the day's visitors with it.

    If the warehouse has no model yet, the source weights become version 1.
    """
    source = InputFolder(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    if warehouse.read(MODEL_WEIGHTS).isEmpty():
        warehouse.copy_from(source, [MODEL_WEIGHTS])
    released_model, scores = retraining.release(
        warehouse, source, day, design, allow_untrained=True
    )
    return scores.join(summaries.summarize_packed_histories(warehouse), CLIENT).select(
        CLIENT,
        "prediction_date",
        F.lit(released_model.version).alias("model_version"),
        F.lit(released_model.network.hidden_size).alias("hidden_size"),
        F.lit(bool(released_model.network.design.use_previous_stage)).alias(
            "previous_stage"
        ),
        "stage_name",
        *STAGES,
    )


def refit_output_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = FEATURE_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refit only the output layer on the current sessions and score them with the result."""
    source = InputFolder(spark, data_dir)
    network = Network.load(source.read(MODEL_WEIGHTS))
    inputs = scoring.build_encoded_inputs(Features.parsed(source, days), [network])
    refitted_network, scores = adaptation.refit_last_layer(inputs, network)
    _save_model(refitted_network.to_table(spark), MODEL_WEIGHTS, warehouse)
    return scores


def calibrate_stored_scores(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and apply a monotonic calibration from served score to outcome rate for each stage."""
    source = InputFolder(spark, data_dir)
    labels = completeness.build_stage_labels(source.read(STAGE_REPORTS))
    outcomes = materialize(
        evaluation.join_scores_with_outcomes(source.read(PREDICTIONS), labels)
    )
    models = adaptation.fit_calibration(outcomes)
    _save_model(
        adaptation.build_calibration_table(spark, models),
        adaptation.CALIBRATION,
        warehouse,
    )
    return adaptation.calibrate(outcomes.drop("positive"), models)


def next_session_cart_model(
    spark: SparkSession,
    data_dir: str,
    *,
    split_day: date = date(2025, 4, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train a next-session add-to-cart classifier and score sessions from ``split_day`` onward."""
    stages = InputFolder(spark, data_dir).read(STAGE_REPORTS).where(is_known_client())
    labels = completeness.build_stage_labels(stages)
    examples = behaviour.build_cart_examples(
        labels, vectors.build_history_ordering(stages)
    )
    scores, weights = behaviour.forecast_carts(examples, split_day)
    _save_model(weights, behaviour.CART_MODEL, warehouse)
    return scores


def cluster_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = FEATURE_DAYS,
    segments: int = 8,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Cluster clients into behaviour segments by the mean of their session vectors."""
    sessions = completeness.get_complete_sessions(
        Features.parsed(InputFolder(spark, data_dir), days)
    )
    profiles = behaviour.build_behaviour_profiles(vectors.session_vectors(sessions))
    assignments, centroids = behaviour.segment_clients(profiles, segments)
    _save_model(centroids, behaviour.SEGMENT_CENTRES, warehouse)
    return assignments


def _save_model(
    model_df: DataFrame, spec: TableSpec, warehouse: Warehouse | None
) -> None:
    (warehouse or Warehouse.scratch(model_df.sparkSession)).table(spec).overwrite(
        model_df
    )


def _load_window_features(
    spark: SparkSession, data_dir: str, schedule: Schedule
) -> list[Features]:
    """Load the features of the training and prediction windows, in that order."""
    windows = schedule.training_window, schedule.prediction_window
    return [Features.parsed(InputFolder(spark, data_dir), days) for days in windows]
