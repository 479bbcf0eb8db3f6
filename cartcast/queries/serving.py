"""Queries that serve stored predictions and derive decisions from them."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.analysis import traffic
from cartcast.names import CLIENT
from cartcast.operators import messages, serving
from cartcast.plans import requests
from cartcast.runtime import materialize, new_scratch_path
from cartcast.sources import catalog
from cartcast.sources.catalog import PREDICTION_REQUESTS, PREDICTIONS
from cartcast.sources.inputs import InputFolder
from cartcast.sources.lookup_store import DEFAULT_FILES, LookupStore
from cartcast.sources.warehouse import Warehouse


def serve_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve and log each request, and return its status and rounded prediction."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    requests.serve_requests(
        warehouse, source.read(PREDICTION_REQUESTS), source.read(PREDICTIONS)
    )
    return warehouse.read(requests.RESPONSES).drop(requests.REQUEST_DAY)


def publish_lookup_store(
    spark: SparkSession,
    data_dir: str,
    *,
    max_files: int = DEFAULT_FILES,
    path: str | None = None
) -> DataFrame:
    """Write predictions range-partitioned by client and return each row with its file."""
    store = LookupStore(spark, path or new_scratch_path(spark))
    store.publish(InputFolder(spark, data_dir).read(PREDICTIONS), max_files)
    return store.read()


def build_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each valid request with the served probabilities, or -1 for an unknown client."""
    warehouse = Warehouse.scratch(spark)
    requests.log_access(
        warehouse, _answer_stored_requests(InputFolder(spark, data_dir))
    )
    return warehouse.read(requests.ACCESS_LOG).drop(requests.REQUEST_DAY)


def decide_page_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted stage and the message to show for each shop page request."""
    decisions = serving.compute_page_decisions(
        _answer_stored_requests(InputFolder(spark, data_dir))
    )
    return decisions.select("request_id", CLIENT, "top_stage", "decision", "message")


def message_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client conversion rates by day and message, with a 30-minute attribution window."""
    source = InputFolder(spark, data_dir)
    decisions = serving.compute_page_decisions(_answer_stored_requests(source))
    timeline = materialize(
        messages.build_message_timeline(decisions, source.read(catalog.TRACKER_HITS))
    )
    return messages.compute_conversion_rates(messages.attribute_purchases(timeline))


def client_stage_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decision per stored prediction, for building campaign audiences."""
    decisions = serving.apply_decision_threshold(
        InputFolder(spark, data_dir).read(PREDICTIONS)
    )
    return decisions.select(
        CLIENT, "top_stage", "top_probability", "decision", "message"
    )


def prediction_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return total and per-stage prediction counts for each prediction date."""
    table = Warehouse.scratch(spark).table(catalog.PREDICTION_STATISTICS)
    table.upsert(
        serving.compute_prediction_statistics(
            InputFolder(spark, data_dir).read(PREDICTIONS)
        )
    )
    return table.read()


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily coverage: matched requests, prediction age and unmatched clients."""
    source = InputFolder(spark, data_dir)
    return traffic.compute_request_coverage(
        _answer_stored_requests(source), source.read(catalog.USER_REPORTS)
    )


def _answer_stored_requests(source: InputFolder) -> DataFrame:
    return serving.answer_requests(
        source.read(PREDICTION_REQUESTS), source.read(PREDICTIONS)
    )
