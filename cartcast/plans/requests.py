"""Serve a log of prediction requests and persist the responses."""

from pyspark.sql import DataFrame

from cartcast.functions.times import utc_day
from cartcast.names import CLIENT
from cartcast.operators import serving
from cartcast.runtime import materialize, run_concurrently
from cartcast.sources.catalog import (
    CLIENT_COLUMN,
    PROBABILITY_COLUMNS,
    keyed_table,
    typed_columns,
)
from cartcast.sources.warehouse import Warehouse

REQUEST_DAY = "request_day"

RESPONSES = keyed_table(
    "responses",
    {"request_id": "BIGINT"},
    typed_columns("STRING", "requested_id", "status")
    | {"prediction_date": "DATE"}
    | PROBABILITY_COLUMNS
    | {REQUEST_DAY: "DATE"},
    day=REQUEST_DAY,
)
ACCESS_LOG = keyed_table(
    "access_log",
    CLIENT_COLUMN | {"tstamp": "TIMESTAMP"},
    PROBABILITY_COLUMNS | {REQUEST_DAY: "DATE"},
    day=REQUEST_DAY,
    order=(CLIENT, "-tstamp"),
)


def build_access_log_rows(responses: DataFrame) -> DataFrame:
    """Build one ``ACCESS_LOG`` row per client and lookup timestamp."""
    return (
        serving.build_access_entries(responses)
        .distinct()
        .withColumn(REQUEST_DAY, utc_day("tstamp"))
    )


def log_access(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert served requests into the access log without duplicating existing entries."""
    warehouse.table(ACCESS_LOG).upsert(build_access_log_rows(responses))


def serve_requests(
    warehouse: Warehouse, requests: DataFrame, predictions: DataFrame
) -> None:
    """Store the response to each request and log the lookups. Idempotent."""
    responses = materialize(serving.answer_requests(requests, predictions))
    rounded_responses = serving.round_probabilities(responses).withColumn(
        REQUEST_DAY, utc_day("tstamp")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(RESPONSES).upsert(rounded_responses),
        lambda: log_access(warehouse, responses),
    )
