"""Client behaviour models: k-means segmentation and next-session cart prediction."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.identifiers import is_known_client
from cartcast.model.logistic import fit_logistic, logistic_probability
from cartcast.names import CART_STAGES, CLIENT, DAY, SESSION_KEY
from cartcast.operators.frames import literal_frame
from cartcast.operators.ordering import (
    Ordering,
    next_non_null,
    position,
    previous_non_null,
    sum_before,
)
from cartcast.operators.vectors import SESSION_DIM, STAGE_DIM
from cartcast.runtime import materialize
from cartcast.sources.catalog import keyed_table

SEGMENT_CENTRES = keyed_table(
    "segment_centres", {"segment": "INT"}, {"centre": "ARRAY<DOUBLE>"}
)
CART_MODEL = keyed_table("next_cart_model", {"input": "STRING"}, {"weight": "DOUBLE"})

# Cart model features. Each uses only the current and earlier sessions to avoid label leakage.
CART_INPUTS = {
    "viewed_only": "stage_name = 'product_view'",
    "reached_cart": "carted = 1",
    "bought": "stage_name = 'transaction'",
    "previous_reached_cart": "coalesce(carted_last_time, 0)",
    "cart_share": "(carted_before + carted) / (sessions + 1)",
    "bounce_share": "(bounced_before + bounced) / (sessions + 1)",
    "novelty": "1 / sessions",
}
CART_REG_PARAM = 0.002


def build_behaviour_profiles(session_vectors: DataFrame) -> DataFrame:
    """Average each client's session features and stage vectors into a ``profile`` column."""
    elements = [f"session_features[{i}]" for i in range(SESSION_DIM)]
    elements += [f"stage_vector[{i}]" for i in range(STAGE_DIM)]
    means_sql = ", ".join(f"avg({element})" for element in elements)
    return session_vectors.groupBy(CLIENT).agg(F.expr(f"array({means_sql}) AS profile"))


def segment_clients(
    profiles: DataFrame, num_segments: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return profiles with their k-means ``segment``, and centroids as ``SEGMENT_CENTRES`` rows."""
    points = materialize(profiles).withColumn("point", array_to_vector("profile"))
    centroids = []
    if points.isEmpty():
        segmented = points.withColumn("segment", F.lit(0))
    else:
        k_means = KMeans(k=num_segments, maxIter=200, tol=1e-3, seed=seed)
        model = k_means.setFeaturesCol("point").setPredictionCol("segment").fit(points)
        segmented = model.transform(points)
        centroids = np.array(model.clusterCenters()).tolist()
    centroids_df = literal_frame(
        profiles.sparkSession, enumerate(centroids), SEGMENT_CENTRES.columns
    )
    return segmented.drop("point"), centroids_df


def build_cart_examples(labels: DataFrame, ordering: Ordering) -> DataFrame:
    """Build each session's ``inputs`` and next-session ``label``, dropping final sessions."""
    sessions = labels.where(is_known_client()).withColumns(
        {
            "carted": F.col("stage_name").isin(*CART_STAGES).cast("int"),
            "bounced": (F.col("stage_name") == "all_visits").cast("int"),
        }
    )
    histories = ordering.annotate(
        sessions,
        sessions=position(),
        carted_before=sum_before("carted"),
        bounced_before=sum_before("bounced"),
        carted_last_time=previous_non_null("carted"),
        label=next_non_null("carted"),
        next_day=next_non_null(DAY),
    )
    inputs_sql = ", ".join(f"double({expr})" for expr in CART_INPUTS.values())
    return histories.where("label IS NOT NULL").selectExpr(
        *SESSION_KEY, "next_day", "label", f"array({inputs_sql}) AS inputs"
    )


def forecast_carts(examples: DataFrame, split_day: date) -> tuple[DataFrame, DataFrame]:
    """Train on data available before ``split_day`` and score examples on or after it.

    Returns the scored examples with their ``probability``, and the model as ``CART_MODEL`` rows.
    """
    examples = materialize(examples)
    before_split = examples.where(F.greatest(DAY, "next_day") < split_day)
    train_df = before_split.selectExpr("inputs", "array(double(label)) AS targets")
    [weights] = fit_logistic(train_df, len(CART_INPUTS), 1, CART_REG_PARAM)
    scored = examples.where(F.col(DAY) >= split_day).select(
        *SESSION_KEY,
        "label",
        logistic_probability("inputs", weights).alias("probability"),
    )
    named_weights = zip([*CART_INPUTS, "bias"], weights.tolist(), strict=True)
    return scored, literal_frame(
        examples.sparkSession, named_weights, CART_MODEL.columns
    )
