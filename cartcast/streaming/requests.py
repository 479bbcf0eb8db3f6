"""Streaming queries over prediction requests.

Requests are joined with predictions inside each micro-batch rather than in the streaming plan, so
adaptive query execution can split a skewed client's requests across several tasks.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.days import DayRange
from cartcast.functions.times import seconds_between, time_bucket, utc_day, utc_hour
from cartcast.names import CLIENT, DAY
from cartcast.operators import messages, serving
from cartcast.operators.frames import distinct_days, splittable_join, union_all
from cartcast.plans.requests import ACCESS_LOG, REQUEST_DAY, build_access_log_rows
from cartcast.runtime import cached, materialize
from cartcast.sources.catalog import (
    CLIENT_COLUMN,
    TableSpec,
    keyed_table,
    typed_columns,
)
from cartcast.sources.warehouse import Warehouse
from cartcast.streaming.runner import start_stream

# Returns the predictions to serve. Called for each batch, so they may change between batches.
PredictionsLoader = Callable[[], DataFrame]


def _day_partitioned_spec(
    name: str, key: dict[str, str], payload: dict[str, str]
) -> TableSpec:
    return keyed_table(name, key, payload | {REQUEST_DAY: "DATE"}, day=REQUEST_DAY)


_HEALTH_COUNTS = ("requests", *serving.STATUSES, "clients")

REQUEST_HEALTH = keyed_table(
    "live_request_health",
    {"hour_start": "TIMESTAMP"},
    typed_columns("BIGINT", *_HEALTH_COUNTS),
)
SEEN_REQUESTS = _day_partitioned_spec(
    "live_seen_requests", {"request_id": "BIGINT"}, {}
)
HOURLY_CLIENTS = _day_partitioned_spec(
    "live_hourly_clients", {"hour_start": "TIMESTAMP"} | CLIENT_COLUMN, {}
)
TIMELINE = _day_partitioned_spec(
    "live_message_timeline",
    CLIENT_COLUMN | {"slot": "BIGINT", "is_purchase": "BOOLEAN", "event_id": "BIGINT"},
    {"tstamp": "TIMESTAMP", "message": "STRING"},
)
CONVERSIONS = _day_partitioned_spec(
    "live_message_conversions",
    {"request_id": "BIGINT"},
    typed_columns("STRING", CLIENT, "message")
    | {"purchase_hit_id": "BIGINT", "seconds_to_purchase": "DOUBLE"},
)
PAGE_CALLS = _day_partitioned_spec(
    "live_page_calls",
    CLIENT_COLUMN | {"request_id": "BIGINT"},
    {"tstamp": "TIMESTAMP", "decision": "STRING"},
)
HOLDS = _day_partitioned_spec(
    "live_decision_holds",
    {"request_id": "BIGINT"},
    CLIENT_COLUMN | {"opened_at": "TIMESTAMP", "decision": "STRING", "calls": "BIGINT"},
)


def start_request_health(
    warehouse: Warehouse,
    requests: DataFrame,
    predictions: PredictionsLoader,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Log every lookup and maintain hourly counts of response statuses and distinct clients.

    Requests and hourly clients are deduplicated against tables of previously seen keys. Unlike
    streaming state, these tables let each batch read only the date partitions it touches.
    """
    name = REQUEST_HEALTH.name
    health = warehouse.table(REQUEST_HEALTH)
    access_log = warehouse.table(ACCESS_LOG)
    seen_requests = warehouse.table(SEEN_REQUESTS)
    seen_clients = warehouse.table(HOURLY_CLIENTS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        days = distinct_days(batch.select(utc_day("tstamp").alias(DAY)))
        deduplicated = serving.deduplicate_requests(batch)
        new_requests = deduplicated.join(
            seen_requests.read(days), "request_id", "left_anti"
        )
        time_columns = {
            "hour_start": utc_hour("tstamp"),
            REQUEST_DAY: utc_day("tstamp"),
        }
        responses = materialize(
            serving.answer_deduplicated_requests(
                new_requests, predictions()
            ).withColumns(time_columns)
        )
        new_clients = (
            responses.where(serving.LOOKED_UP_CONDITION)
            .select(*time_columns, F.col("requested_id").alias(CLIENT))
            .distinct()
            .join(seen_clients.read(days), list(HOURLY_CLIENTS.key), "left_anti")
        )
        status_flags = (
            f"int(status = '{status}') AS {status}" for status in serving.STATUSES
        )
        counts = union_all(
            [
                health.read().where(utc_day("hour_start").isin(days)),
                responses.selectExpr("hour_start", "1 AS requests", *status_flags),
                new_clients.selectExpr("hour_start", "1 AS clients"),
            ]
        )
        sums = (
            F.expr(f"nvl(sum({column}), 0) AS {column}") for column in _HEALTH_COUNTS
        )
        access_log.upsert_batch(build_access_log_rows(responses), name, batch_id)
        # Write the counts first: a replay skips requests and clients already marked as seen.
        health.upsert_batch(counts.groupBy("hour_start").agg(*sums), name, batch_id)
        seen_clients.upsert_batch(new_clients, name, batch_id)
        seen_requests.upsert_batch(responses, name, batch_id)

    return [start_stream(requests, warehouse, name, process_batch, every)]


def start_message_conversions(
    warehouse: Warehouse,
    requests: DataFrame,
    raw_hits: DataFrame,
    predictions: PredictionsLoader,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Match each page call to the purchase that followed its message within 30 minutes.

    Both streams are upserted into one timeline table, bucketed into 30-minute slots. A new event
    can only affect its client's calls in the same or the previous slot, so attribution is
    recomputed only for those calls.
    """
    name = CONVERSIONS.name
    timeline = warehouse.table(TIMELINE)
    conversions = warehouse.table(CONVERSIONS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        responses = serving.answer_requests(
            batch.where("request_id IS NOT NULL"), predictions()
        )
        new_events = messages.build_message_timeline(
            serving.compute_page_decisions(responses), batch
        )
        slot = time_bucket("tstamp", messages.CONVERSION_SECONDS)
        with cached(
            new_events.withColumns({"slot": slot, REQUEST_DAY: utc_day("tstamp")})
        ) as events:
            days = timeline.upsert_batch(events, name, batch_id)
            adjacent_slots = (
                events.selectExpr(CLIENT, "slot", "explode(array(-1, 0, 1)) AS shift")
                .groupBy(CLIENT, F.expr("slot + shift AS slot"))
                .agg(F.expr("min(shift) < 1 AS affected"))
            )
            adjacent_days = {
                day + timedelta(offset) for day in days for offset in (-1, 0, 1)
            }
            with cached(
                timeline.read(adjacent_days, adjacent_slots.drop("affected"))
            ) as context_events:
                attributed = messages.attribute_purchases(context_events)
                updates = attributed.join(
                    adjacent_slots.where("affected"), [CLIENT, "slot"], "left_semi"
                )
                conversions.upsert_batch(updates, name, batch_id)

    purchases = raw_hits.where("shop_action = 'purchase'")
    combined = union_all(
        [requests, purchases.select("hit_id", "hit_time", CLIENT, "shop_action")]
    )
    return [start_stream(combined, warehouse, name, process_batch, every)]


def start_decision_holds(
    warehouse: Warehouse,
    requests: DataFrame,
    predictions: PredictionsLoader,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain holds: two-hour windows, opened by a page call, that pin a client's decision.

    A late-arriving call can shift all of its client's subsequent holds. Each batch therefore
    recomputes a client's holds from its earliest new call, or from the hold containing that call.
    """
    name = HOLDS.name
    calls = warehouse.table(PAGE_CALLS)
    holds = warehouse.table(HOLDS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        decisions = serving.compute_page_decisions(
            serving.answer_requests(batch, predictions())
        )
        with cached(decisions.withColumn(REQUEST_DAY, utc_day("tstamp"))) as new_calls:
            affected_days = calls.upsert_batch(new_calls, name, batch_id)
            if not affected_days:
                return
            days = DayRange(affected_days[0] - timedelta(1))
            existing = holds.read(days)
            start_times = _get_recompute_start_times(new_calls, existing)
            client_calls = splittable_join(calls.read(days), start_times, [CLIENT])
            recomputed = messages.find_holds(client_calls.where("tstamp >= restart"))
            unchanged = existing.join(start_times, CLIENT, "left").where(
                "nvl(opened_at < restart, true)"
            )
            merged = union_all([unchanged, recomputed]).withColumn(
                REQUEST_DAY, utc_day("opened_at")
            )
            holds.overwrite(merged, days)

    return [start_stream(requests, warehouse, name, process_batch, every)]


def _get_recompute_start_times(new_calls: DataFrame, holds: DataFrame) -> DataFrame:
    """Return the earliest timestamp at which holds can change for each client with new calls."""
    earliest_calls = new_calls.groupBy(CLIENT).agg(F.min("tstamp").alias("earliest"))
    age = seconds_between("opened_at", "earliest")
    active_hold_start = F.when(
        (age >= 0) & (age < messages.HOLD_SECONDS), F.col("opened_at")
    )
    start_time = F.min(F.coalesce(active_hold_start, "earliest")).alias("restart")
    return materialize(
        earliest_calls.join(holds, CLIENT, "left").groupBy(CLIENT).agg(start_time)
    )
