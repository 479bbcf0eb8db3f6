"""Serve prediction requests and derive shop page decisions from the responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import decisions
from cartcast.functions.decisions import THRESHOLD
from cartcast.functions.identifiers import parse_cookie_client_id, is_servable
from cartcast.names import CLIENT, STAGES
from cartcast.operators.frames import splittable_join

STATUSES = ("ok", "not_found", "invalid_id", "unauthorized")
# Matches requests that reach the prediction store.
LOOKED_UP_CONDITION = "status IN ('ok', 'not_found')"
# Sentinel probability written to the access log when a client has no prediction.
NOT_FOUND_PROBABILITY = -1.0
# Effective timestamp of a prediction version; null means it has always been in effect.
UPDATED_AT = "updated_at"
_SERVED_COLUMNS = ("prediction_date", *STAGES)


def round_probabilities(predictions: DataFrame) -> DataFrame:
    """Round the six probabilities to four decimal places, as returned by the service."""
    return predictions.withColumns(
        {stage: decisions.four_decimals(stage) for stage in STAGES}
    )


def lookup(predictions: DataFrame, client_id: str) -> DataFrame:
    """Return a client's rounded prediction, or no rows if the id is malformed or unknown."""
    return round_probabilities(
        predictions.where((F.col(CLIENT) == client_id) & is_servable(CLIENT))
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Resolve each request's ``requested_id``, drop requests without one, and deduplicate.

    Direct callers pass a client id; shop pages send a cookie and are flagged with ``from_page``.
    """
    identified_requests = requests.select(
        "request_id",
        "tstamp",
        "authorized",
        F.coalesce(CLIENT, parse_cookie_client_id("cookie")).alias("requested_id"),
        F.isnull(CLIENT).alias("from_page"),
    ).where("requested_id IS NOT NULL")
    # Duplicates are identical, so hash aggregation avoids the sort needed to pick one row per key.
    return identified_requests.distinct()


def answer_requests(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the ``status`` and unrounded prediction for each distinct request with a client id."""
    return answer_deduplicated_requests(deduplicate_requests(requests), predictions)


def answer_deduplicated_requests(
    requests: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Build responses for the output of ``deduplicate_requests``."""
    return _build_responses(
        _join_on_client(requests, predictions.withColumn("stored", F.lit(True))),
        _SERVED_COLUMNS,
    )


def answer_as_of(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Answer each deduplicated request with the latest prediction version as of its timestamp.

    A client has at most one version per day. Versions are collected into an array before the join,
    which avoids join fan-out and sorting all requests for a hot client key.
    """
    version_list = F.collect_list(F.struct(UPDATED_AT, *_SERVED_COLUMNS)).alias(
        "versions"
    )
    effective_version = F.expr(
        f"array_max(filter(versions, v -> nvl(v.{UPDATED_AT} <= tstamp, true)))"
    )
    joined_df = _join_on_client(
        requests, versions.groupBy(CLIENT).agg(version_list)
    ).withColumn("stored", effective_version)
    return _build_responses(
        joined_df.select("*", "stored.*"), (*_SERVED_COLUMNS, UPDATED_AT)
    )


def _join_on_client(requests: DataFrame, lookup_df: DataFrame) -> DataFrame:
    keyed_requests = requests.withColumn(CLIENT, F.col("requested_id"))
    return splittable_join(keyed_requests, lookup_df, [CLIENT], "left")


def _build_responses(joined_df: DataFrame, served_columns: Sequence[str]) -> DataFrame:
    """Build a response with a status for each request. A null ``stored`` means no match."""
    status = (
        F.when(F.expr("authorized IS NOT TRUE"), "unauthorized")
        .when(~is_servable("requested_id"), "invalid_id")
        .when(F.isnull("stored"), "not_found")
        .otherwise("ok")
    )
    return joined_df.withColumn("status", status).selectExpr(
        "request_id",
        "tstamp",
        "from_page",
        "requested_id",
        "status",
        *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in served_columns),
    )


def build_access_entries(responses: DataFrame) -> DataFrame:
    """Build an access log entry per lookup. Entries sharing a client and timestamp are identical."""
    return responses.where(LOOKED_UP_CONDITION).selectExpr(
        f"requested_id AS {CLIENT}",
        "tstamp",
        *(
            f"if(status = 'ok', {stage}, {NOT_FOUND_PROBABILITY}D) AS {stage}"
            for stage in STAGES
        ),
    )


def apply_decision_threshold(
    predictions: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace the six probabilities with the top stage, the decision and the message to show.

    Shop pages only receive rounded probabilities, so comparisons use the rounded values.
    """
    return (
        round_probabilities(predictions)
        .withColumn("top_probability", decisions.top_probability(threshold))
        .withColumn("top_stage", decisions.get_stage_for_probability("top_probability"))
        .withColumn("decision", decisions.decide_stage("top_stage"))
        .withColumn("message", decisions.select_message("decision"))
        .drop(*STAGES)
    )


def compute_page_decisions(
    responses: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the decision for each authorized request from a shop page."""
    page_responses = responses.where("from_page AND status != 'unauthorized'")
    return apply_decision_threshold(
        page_responses.withColumnRenamed("requested_id", CLIENT), threshold
    )


def compute_prediction_statistics(
    predictions: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Count predictions per prediction date, in total and above the threshold for each stage."""
    stage_counts = (
        F.count_if(decisions.exceeds_threshold(s, threshold)).alias(s) for s in STAGES
    )
    return (
        predictions.where("prediction_date IS NOT NULL")
        .groupBy("prediction_date")
        .agg(F.count("*").alias("total_predictions"), *stage_counts)
    )
