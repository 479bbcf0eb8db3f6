"""Customer journey analysis: funnels, stage transitions, revenue attribution and cohorts."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.identifiers import is_known_client
from cartcast.functions.stages import PURCHASE
from cartcast.functions.times import week_start
from cartcast.names import CLIENT, DAY, SESSION_KEY
from cartcast.operators.frames import literal_frame
from cartcast.operators.ordering import (
    Ordering,
    next_non_null,
    position,
    previous_non_null,
    sum_before,
    total,
)

EXIT = "exit"
# Funnel steps in order, mapped to the shopping stage that each requires.
FUNNEL_STEPS = {
    "viewed": "PRODUCT_VIEW",
    "carted": "ADD_TO_CART",
    "checked_out": "CHECKOUT",
    "bought": "TRANSACTION",
}


def compute_daily_funnel(stages: DataFrame) -> DataFrame:
    """Count daily sessions that completed each step and all prior steps, and all purchasing sessions."""
    sessions = stages.groupBy(*SESSION_KEY).agg(
        *(
            F.bool_or(F.col("shopping_stage") == stage).alias(step)
            for step, stage in FUNNEL_STEPS.items()
        )
    )
    steps = list(FUNNEL_STEPS)
    step_counts = (
        F.expr(f"count_if({' AND '.join(steps[: depth + 1])})").alias(step)
        for depth, step in enumerate(steps)
    )
    return (
        sessions.groupBy(DAY)
        .agg(
            F.count("*").alias("sessions"),
            *step_counts,
            F.count_if("bought").alias("bought_any"),
        )
        .withColumn("conversion_rate", F.col("bought_any") / F.col("sessions"))
    )


def count_stage_transitions(labels: DataFrame, ordering: Ordering) -> DataFrame:
    """Count stage transitions between a client's consecutive sessions, using 'exit' after the last."""
    transitions = ordering.annotate(
        labels.where(is_known_client()),
        next_stage=next_non_null("stage_name"),
        next_day=next_non_null(DAY),
    )
    transition_counts = transitions.groupBy(
        F.col("stage_name").alias("from_stage"),
        F.coalesce("next_stage", F.lit(EXIT)).alias("to_stage"),
    ).agg(
        F.count("*").alias("transitions"),
        F.avg(F.datediff("next_day", DAY)).alias("mean_gap_days"),
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_stage")
    )
    return transition_counts.select(
        "from_stage", "to_stage", "transitions", share.alias("share"), "mean_gap_days"
    )


def compute_absorption_probabilities(stage_transitions: DataFrame) -> DataFrame:
    """Compute each stage's probability of a later purchase and expected number of remaining sessions.

    The transitions form a Markov chain with six stages and an absorbing exit state. Only the
    transition probabilities (at most 42) are collected to the driver, where each result is
    computed by solving a linear system.
    """
    transition_probs = {
        (row.from_stage, row.to_stage): row.share for row in stage_transitions.collect()
    }
    stages = sorted({origin for origin, _ in transition_probs})
    transition_matrix = np.array(
        [
            transition_probs.get((origin, target), 0.0)
            for origin in stages
            for target in stages
        ]
    )
    transition_matrix = transition_matrix.reshape(len(stages), len(stages))
    is_purchase = np.array([stage == "transaction" for stage in stages], dtype=float)
    identity = np.eye(len(stages))
    purchase_probs = np.linalg.solve(
        identity - transition_matrix * (1 - is_purchase),
        transition_matrix @ is_purchase,
    )
    remaining_sessions = np.linalg.solve(
        identity - transition_matrix, transition_matrix.sum(axis=1)
    )
    return literal_frame(
        stage_transitions.sparkSession,
        zip(stages, purchase_probs.tolist(), remaining_sessions.tolist(), strict=True),
        {
            "stage_name": "STRING",
            "purchase_odds": "DOUBLE",
            "further_sessions": "DOUBLE",
        },
    )


def compute_linear_attribution(sessions: DataFrame, ordering: Ordering) -> DataFrame:
    """Attribute each purchase's revenue evenly to the sessions since the client's previous purchase.

    Journey boundaries come from the nearest purchase before and after each session, so even a very
    long journey does not have to fit in a single partition.
    """
    known_sessions = sessions.where(is_known_client()).selectExpr(
        *SESSION_KEY, "transactions > 0 AS closes", "transaction_revenue AS revenue"
    )
    numbered_sessions = ordering.annotate(
        known_sessions,
        number=position(),
        last_number=total("1"),
        journey=sum_before("int(closes)", start=1),
    ).withColumn("purchase", F.expr("if(closes, struct(number, revenue), NULL)"))
    with_boundaries = ordering.annotate(
        numbered_sessions,
        opened_after=previous_non_null("purchase.number"),
        next_purchase=next_non_null("purchase"),
    ).withColumn("closing", F.coalesce("purchase", "next_purchase"))
    journey_length_sql = "nvl(closing.number, last_number) - nvl(opened_after, 0)"
    return with_boundaries.selectExpr(
        *SESSION_KEY,
        "int(journey) AS journey",
        f"int({journey_length_sql}) AS journey_sessions",
        "closing IS NOT NULL AS converted",
        f"nvl(closing.revenue, 0D) / ({journey_length_sql}) AS credited_revenue",
    )


def compute_weekly_cohorts(session_indexes: DataFrame, stages: DataFrame) -> DataFrame:
    """Compute retention and buyer counts by week for each weekly cohort of new visitors."""
    purchases = stages.where(F.col("shopping_stage") == PURCHASE)
    # Pre-aggregate to one row per client and day to avoid skew in the per-client window.
    client_days = (
        session_indexes.where(is_known_client())
        .join(purchases, list(SESSION_KEY), "left")
        .groupBy(CLIENT, DAY)
        .agg(
            F.expr("bool_or(session_index = 1) AS is_new"),
            F.expr("count(shopping_stage) > 0 AS bought"),
        )
    )
    start_day = F.min(F.when(F.col("is_new"), F.col(DAY))).over(
        Window.partitionBy(CLIENT)
    )
    client_weeks = (
        client_days.withColumn("start_day", start_day)
        .where(F.col(DAY) >= F.col("start_day"))
        .withColumn("cohort_week", week_start("start_day"))
        .withColumn("weeks_later", F.expr(f"int(datediff({DAY}, cohort_week) DIV 7)"))
        .groupBy(CLIENT, "cohort_week", "weeks_later")
        .agg(F.bool_or("bought").alias("bought"))
    )
    cohort_activity = client_weeks.groupBy("cohort_week", "weeks_later").agg(
        F.count("*").alias("active_clients"),
        F.count_if("bought").alias("buying_clients"),
    )
    cohort_size = F.first("active_clients").over(
        Window.partitionBy("cohort_week").orderBy("weeks_later")
    )
    return cohort_activity.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_clients"),
        "active_clients",
        "buying_clients",
        (F.col("active_clients") / cohort_size).alias("retention"),
    )
