"""Model evaluation: classification metrics, feature importance, decision changes and backtests."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.days import DEFAULT_INTERVAL, DayRange
from cartcast.functions import decisions
from cartcast.functions.stages import stage_name
from cartcast.model import scoring
from cartcast.model.network import Network
from cartcast.names import CLIENT, DAY, SESSION, STAGES
from cartcast.operators import completeness, parsing, serving, vectors
from cartcast.operators.completeness import Features
from cartcast.operators.frames import fill_missing_combinations
from cartcast.operators.ordering import Ordering, sum_before
from cartcast.operators.packing import build_session_inputs
from cartcast.operators.vectors import HIT_DIM
from cartcast.runtime import materialize
from cartcast.sources.inputs import TableSource

_CONFUSION_AGGREGATES = {
    "true_positives": "sum(positives) FILTER (WHERE flagged)",
    "false_positives": "sum(negatives) FILTER (WHERE flagged)",
    "false_negatives": "sum(positives) FILTER (WHERE NOT flagged)",
    "true_negatives": "sum(negatives) FILTER (WHERE NOT flagged)",
}


def join_scores_with_outcomes(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``score`` per client and stage, and whether the next session had that stage.

    The next session is the first one after the prediction date. Clients without one are dropped,
    as are null and NaN scores.
    """
    daily_outcomes = labels.groupBy(CLIENT, DAY).agg(
        F.min_by("stage_name", SESSION).alias("outcome")
    )
    outcomes = (
        predictions.join(daily_outcomes, CLIENT)
        .where(F.col(DAY) > F.col("prediction_date"))
        .groupBy(CLIENT, *STAGES)
        .agg(F.min_by("outcome", DAY).alias("outcome"))
    )
    return (
        outcomes.unpivot([CLIENT, "outcome"], list(STAGES), "stage_name", "score")
        .where("score IS NOT NULL AND NOT isnan(score)")
        .selectExpr("stage_name", CLIENT, "score", "outcome = stage_name AS positive")
    )


def compute_classification_metrics(
    outcomes: DataFrame, threshold: float = decisions.THRESHOLD
) -> DataFrame:
    """Compute confusion counts and the exact ROC AUC for each of the six stages.

    A cumulative sum avoids a pairwise join of clients: each positive is credited with all
    lower-scoring negatives and half of the negatives tied with it.
    """
    score_counts = materialize(
        outcomes.groupBy("stage_name", "score").agg(
            F.expr("count_if(positive) AS positives"),
            F.expr("count_if(NOT positive) AS negatives"),
        )
    )
    score_ordering = Ordering.fit(score_counts, ["stage_name"], ["score"])
    u_statistic = "sum(positives * (lower_negatives + negatives / 2))"
    metrics = (
        score_ordering.annotate(score_counts, lower_negatives=sum_before("negatives"))
        .withColumn("flagged", decisions.exceeds_threshold("score", threshold))
        .groupBy("stage_name")
        .agg(
            *(
                F.expr(agg_sql).alias(name)
                for name, agg_sql in _CONFUSION_AGGREGATES.items()
            ),
            F.expr(
                f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )
    return fill_missing_combinations(
        metrics, {"stage_name": STAGES}, zeros=_CONFUSION_AGGREGATES
    )


def compute_confusion_matrix(scores: DataFrame) -> DataFrame:
    """Count sessions by actual and highest-scoring stage. Requires a ``shopping_stage`` column."""
    counts = (
        scores.withColumn("strongest", F.greatest(*STAGES))
        .groupBy(
            stage_name().alias("actual_stage"),
            decisions.get_stage_for_probability("strongest").alias("predicted_stage"),
        )
        .agg(F.count("*").alias("sessions"))
    )
    matrix = fill_missing_combinations(
        counts, {"actual_stage": STAGES, "predicted_stage": STAGES}, ["sessions"]
    )
    actual_total = F.sum("sessions").over(Window.partitionBy("actual_stage"))
    return matrix.withColumn("share", F.try_divide("sessions", actual_total))


def compute_hit_feature_importance(features: Features, network: Network) -> DataFrame:
    """Measure the mean absolute change in client predictions when each hit feature is ablated.

    Zeroing a feature is equivalent to zeroing its input weights, so all ablations run as network
    variants over the same data, which is parsed, sorted and sent to Python only once.
    """
    tensor_name = "lstm1.weight_ih"
    weights = network.tensors()[tensor_name]
    variants = [
        network,
        *(
            network.changed({tensor_name: weights * mask})
            for mask in 1 - np.eye(HIT_DIM)
        ),
    ]
    inputs = scoring.build_encoded_inputs(features, variants)
    ordering = scoring.build_scoring_ordering(features.window_indexes)
    num_stages = len(STAGES)
    importance = (
        scoring.run_networks(inputs.joined(), variants, ordering, last_only=True)
        .selectExpr(
            f"posexplode(transform(output, (p, n) -> abs(p - output[n % {num_stages}])))"
        )
        .groupBy("pos")
        .agg(F.count("*").alias("clients"), F.avg("col").alias("mean_absolute_change"))
        .withColumn("slot", F.expr(f"int(pos DIV {num_stages})"))
        .withColumn("stage_name", F.lit(list(STAGES))[F.col("pos") % num_stages])
        .drop("pos")
    )
    return fill_missing_combinations(
        importance, {"slot": range(1, HIT_DIM + 1), "stage_name": STAGES}, ["clients"]
    )


def count_decision_changes(
    new_predictions: DataFrame, stored_predictions: DataFrame
) -> DataFrame:
    """Count newly scored clients by their old and new decision."""

    def select_decisions(predictions: DataFrame, alias: str) -> DataFrame:
        return serving.apply_decision_threshold(predictions).select(
            CLIENT, F.col("decision").alias(alias)
        )

    message_changed = decisions.select_message(
        "old_decision"
    ) != decisions.select_message("new_decision")
    return (
        select_decisions(new_predictions, "new_decision")
        .join(select_decisions(stored_predictions, "old_decision"), CLIENT, "left")
        .fillna({"old_decision": "none"})
        .groupBy("old_decision", "new_decision")
        .agg(F.count("*").alias("clients"))
        .withColumn("message_changes", message_changed)
    )


def backtest(
    source: TableSource,
    network: Network,
    days: DayRange,
    interval: int = DEFAULT_INTERVAL,
) -> DataFrame:
    """Compute point-in-time predictions for each day, using only the reports available then.

    Session features do not depend on the prediction date, so reports are parsed once, and sessions
    are encoded once and only for clients who visited during ``days``. Only the small client-level
    computation is repeated for each day.
    """
    features = Features.parsed(
        source, DayRange(days.first - timedelta(interval), days.last)
    )
    features = features.computed_once(parsing.HITS, parsing.USERS)
    visitors = features.users.where(days.covers())
    sessions = materialize(completeness.get_sessions_with_hits(features))
    encoded_hits = scoring.encode_hits(features.of_clients(visitors), [network])
    session_inputs = build_session_inputs(sessions, encoded_hits, network.bounds)
    group_keys = ["prediction_date"]
    history_keys = [*group_keys, CLIENT]
    in_window = F.datediff("prediction_date", DAY).between(0, interval)

    def explode_prediction_dates(df: DataFrame) -> DataFrame:
        """Replicate each row for every prediction date on or after the row's date."""
        prediction_dates = F.explode(F.sequence(F.lit(days.first), F.lit(days.last)))
        return df.withColumn("prediction_date", prediction_dates).where(
            f"{DAY} <= prediction_date"
        )

    profiles = completeness.build_client_profiles(
        explode_prediction_dates(features.users).where(in_window),
        explode_prediction_dates(features.all_indexes),
        explode_prediction_dates(features.all_brands),
        group_keys,
    )
    sales = vectors.aggregate_client_sales(
        profiles, explode_prediction_dates(sessions).where(in_window), group_keys
    )
    visits = visitors.select(F.col(DAY).alias("prediction_date"), CLIENT)
    users = vectors.user_vectors(sales, group_keys, network.bounds).join(
        visits, history_keys
    )
    ordering = scoring.build_scoring_ordering(
        explode_prediction_dates(features.window_indexes), history_keys
    )
    return scoring.score_clients(
        session_inputs.join(users, CLIENT).where(in_window), network, ordering
    )
