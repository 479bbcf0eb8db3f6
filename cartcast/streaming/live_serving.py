"""Streaming request serving against predictions that are updated nightly.

The store keeps every version of a client's prediction with its effective timestamp. Lookups use
the request's event time rather than the batch's processing time, so late arrivals, restarts and
batch boundaries do not affect responses. Responses are never revised, so an update must be
published before it takes effect.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.days import NIGHTLY_HOUR, DayRange
from cartcast.functions.times import utc_day
from cartcast.names import CLIENT
from cartcast.operators import serving
from cartcast.operators.frames import distinct_days
from cartcast.operators.serving import UPDATED_AT
from cartcast.plans.requests import (
    ACCESS_LOG,
    REQUEST_DAY,
    RESPONSES,
    build_access_log_rows,
)
from cartcast.runtime import materialize
from cartcast.sources.catalog import CLIENT_COLUMN, PREDICTIONS, keyed_table
from cartcast.sources.warehouse import Warehouse
from cartcast.streaming.runner import start_stream

_UPDATE_DAY = "update_day"
# Partition date for the initial predictions, which precede all updates.
_EPOCH_DATE = date(1970, 1, 1)

PREDICTION_VERSIONS = keyed_table(
    "prediction_versions",
    CLIENT_COLUMN | {UPDATED_AT: "TIMESTAMP"},
    PREDICTIONS.columns | {_UPDATE_DAY: "DATE"},
    day=_UPDATE_DAY,
    order=(CLIENT,),
)
LIVE_RESPONSES = replace(
    RESPONSES,
    name="live_responses",
    columns=RESPONSES.columns | {UPDATED_AT: "TIMESTAMP"},
)
LIVE_ACCESS_LOG = replace(ACCESS_LOG, name="live_access_log")


def seed_store(warehouse: Warehouse, predictions: DataFrame) -> None:
    """Write the initial predictions, which are served until an update supersedes them."""
    seed_rows = predictions.withColumns(
        {UPDATED_AT: F.lit(None), _UPDATE_DAY: F.lit(_EPOCH_DATE)}
    )
    warehouse.table(PREDICTION_VERSIONS).overwrite(seed_rows, [_EPOCH_DATE])


def publish_updates(
    warehouse: Warehouse, scores: DataFrame, days: Iterable[date], delay_days: int
) -> None:
    """Publish each given prediction day's scores, effective on the night ``delay_days`` later.

    The write is atomic, and republishing a day overwrites its previous update.
    """
    days = list(days)
    effective_at = (
        f"timestamp_seconds(86400L * unix_date({_UPDATE_DAY}) + 3600 * {NIGHTLY_HOUR})"
    )
    updates = (
        scores.where(F.col("prediction_date").isin(days))
        .withColumn(_UPDATE_DAY, F.date_add("prediction_date", delay_days))
        .withColumn(UPDATED_AT, F.expr(effective_at))
    )
    update_days = [day + timedelta(delay_days) for day in days]
    warehouse.table(PREDICTION_VERSIONS).overwrite(updates, update_days)


def start_live_serving(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Serve and log each request exactly once, using the predictions as of its timestamp.

    Every batch rereads the store, filtered to the batch's clients and to updates on or before its
    latest request date.
    """
    name = LIVE_RESPONSES.name
    versions = warehouse.table(PREDICTION_VERSIONS)
    responses = warehouse.table(LIVE_RESPONSES)
    access_log = warehouse.table(LIVE_ACCESS_LOG)
    day_column = {REQUEST_DAY: utc_day("tstamp")}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        days = distinct_days(batch.withColumns(day_column), REQUEST_DAY)
        deduplicated = serving.deduplicate_requests(batch)
        clients = deduplicated.select(F.col("requested_id").alias(CLIENT)).distinct()
        predictions = versions.read(DayRange(last=max([_EPOCH_DATE, *days])), clients)
        new_requests = deduplicated.join(
            responses.read(days), "request_id", "left_anti"
        )
        new_responses = materialize(
            serving.answer_as_of(new_requests, predictions).withColumns(day_column)
        )
        # Write the access log first: a replay skips requests that already have a stored response.
        access_log.upsert_batch(build_access_log_rows(new_responses), name, batch_id)
        responses.upsert_batch(
            serving.round_probabilities(new_responses), name, batch_id
        )

    return [start_stream(requests, warehouse, name, process_batch, every)]
