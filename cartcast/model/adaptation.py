"""Lightweight adaptation of a deployed model: output layer refitting and score calibration."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.scaling import one_hot_encode
from cartcast.functions.stages import STAGE_LABELS
from cartcast.model.logistic import fit_logistic, logistic_probability
from cartcast.model.network import Network
from cartcast.model.scoring import run_networks, build_scoring_ordering
from cartcast.names import SESSION_KEY, STAGES
from cartcast.operators.frames import literal_frame, union_all
from cartcast.operators.packing import ModelInputs
from cartcast.runtime import map_concurrently, materialize
from cartcast.sources.catalog import keyed_table

OUTPUT_LAYER_PENALTY = 0.005
# Clamp scores, because linear interpolation needs a finite distance between breakpoints.
_FINITE_SCORE_SQL = "least(greatest(score, -1e300), 1e300) AS finite"

# Breakpoints of each stage's piecewise linear mapping from score to outcome rate.
CALIBRATION = keyed_table(
    "score_calibration",
    {"stage_name": "STRING", "score": "DOUBLE"},
    {"calibrated": "DOUBLE"},
)


def refit_last_layer(
    inputs: ModelInputs, network: Network, penalty: float = OUTPUT_LAYER_PENALTY
) -> tuple[Network, DataFrame]:
    """Refit the last layer on ``build_encoded_inputs`` output; return the network and its scores."""
    activations = run_networks(
        inputs.joined(),
        [network],
        build_scoring_ordering(inputs.sessions),
        keep=[*SESSION_KEY, "shopping_stage"],
        readout=Network.hidden_values,
    )
    targets = F.array(
        *one_hot_encode("shopping_stage", (STAGE_LABELS[stage] for stage in STAGES))
    )
    examples = materialize(
        activations.select(
            *SESSION_KEY, F.col("output").alias("inputs"), targets.alias("targets")
        )
    )
    layer = fit_logistic(examples, network.hidden_size, len(STAGES), penalty)
    scores = (
        logistic_probability("inputs", weights).alias(stage)
        for stage, weights in zip(STAGES, layer, strict=True)
    )
    refitted = network.changed({"fc2.weight": layer[:, :-1], "fc2.bias": layer[:, -1]})
    return refitted, examples.select(*SESSION_KEY, *scores)


def fit_calibration(outcomes: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """Fit an isotonic regression of outcome on score per stage in ``join_scores_with_outcomes``.

    Equal scores are aggregated first. Spark then pools adjacent violators per range partition on
    the executors and merges only the few remaining steps on the driver, giving the exact solution.
    """
    points = materialize(
        outcomes.groupBy("stage_name", F.expr(_FINITE_SCORE_SQL)).agg(
            F.expr("avg(double(positive)) AS rate"),
            F.expr("double(count(*)) AS clients"),
        )
    )
    stages = [
        row.stage_name for row in points.select("stage_name").distinct().collect()
    ]

    def fit(stage: str) -> IsotonicRegressionModel:
        regression = IsotonicRegression(
            featuresCol="finite",
            labelCol="rate",
            weightCol="clients",
            predictionCol="calibrated",
        )
        return regression.fit(points.where(F.col("stage_name") == stage))

    return dict(
        zip(stages, map_concurrently(outcomes.sparkSession, stages, fit), strict=True)
    )


def calibrate(
    scores: DataFrame, models: dict[str, IsotonicRegressionModel]
) -> DataFrame:
    """Add ``calibrated`` to (``stage_name``, ``score``) rows; null if the stage has no model."""
    stage = F.col("stage_name")
    clamped = scores.selectExpr("*", _FINITE_SCORE_SQL)
    calibrated = [
        model.transform(clamped.where(stage == name)) for name, model in models.items()
    ]
    uncalibrated = scores.where(~stage.isin(list(models))).selectExpr(
        "*", "double(NULL) AS calibrated"
    )
    return union_all([*calibrated, uncalibrated]).drop("finite")


def build_calibration_table(
    spark: SparkSession, models: dict[str, IsotonicRegressionModel]
) -> DataFrame:
    """Return the breakpoints of the fitted models as ``CALIBRATION`` rows."""
    breakpoints = [
        (stage, score, rate)
        for stage, model in models.items()
        for score, rate in zip(model.boundaries, model.predictions, strict=True)
    ]
    return literal_frame(spark, breakpoints, CALIBRATION.columns)
