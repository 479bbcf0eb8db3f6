"""Streaming queries. Each runs a job over all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.days import DayRange
from cartcast.model import evaluation
from cartcast.model.network import Network
from cartcast.operators.completeness import Features
from cartcast.operators.packing import ModelInputs
from cartcast.plans.requests import REQUEST_DAY
from cartcast.queries.defaults import FEATURE_DAYS, LAST_WEEK
from cartcast.runtime import materialize, new_scratch_path, run_concurrently
from cartcast.sources import catalog
from cartcast.sources.catalog import PREDICTION_REQUESTS, PREDICTIONS, TRACKER_HITS
from cartcast.sources.inputs import InputFolder, LandingFolder
from cartcast.sources.warehouse import Warehouse
from cartcast.streaming import live_serving, reports, requests, scores
from cartcast.streaming.runner import wait_for


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages as they land and return each stored key with its latest record and versions."""
    warehouse = Warehouse.scratch(spark)
    landing = LandingFolder.holding(
        InputFolder(spark, data_dir).read(catalog.REPORT_PAGES)
    )
    wait_for(reports.start_page_ingestion(warehouse, landing.stream()))
    return warehouse.read(reports.RECORD_LEDGER).drop("fetched_at")


def stream_user_totals(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Parse the user report stream and maintain running totals per client."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    wait_for(
        reports.start_user_totals(warehouse, source.stream(catalog.USER_REPORTS), days)
    )
    return warehouse.read(reports.USER_TOTALS)


def stream_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update session counts by day and label as stage records arrive."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    wait_for(
        reports.start_stage_counts(warehouse, source.stream(catalog.STAGE_REPORTS))
    )
    return warehouse.read(reports.STAGE_COUNTS)


def stream_complete_sessions(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Return the sessions present in all four streams: features, hits, index and stages."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    streams = map(source.stream, reports.SESSION_REPORT_TABLES)
    wait_for(reports.start_ready_sessions(warehouse, *streams, days))
    return warehouse.read(reports.READY_SESSIONS)


def stream_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session metrics from the raw hit stream, handling duplicate and late hits."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    wait_for(reports.start_session_metrics(warehouse, source.stream(TRACKER_HITS)))
    return warehouse.read(reports.SESSION_METRICS).drop(
        *reports.SESSION_AGGREGATE_COLUMNS
    )


def stream_client_scores(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Publish the window's completed sessions to a stream and update each client's prediction."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    network = Network.load(source.read(catalog.MODEL_WEIGHTS))
    inputs = ModelInputs.in_pieces(Features.parsed(source, days), network.bounds)
    session_source = InputFolder(spark, new_scratch_path(spark))
    users, _ = run_concurrently(
        spark,
        lambda: materialize(inputs.users),
        lambda: session_source.append(scores.COMPLETED_SESSIONS, inputs.sessions),
    )
    session_stream = session_source.stream(scores.COMPLETED_SESSIONS)
    wait_for(scores.start_client_scores(warehouse, session_stream, users, network))
    return warehouse.read(scores.LIVE_PREDICTIONS).drop("last_day", "state")


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve and log the request stream, and return hourly outcome and client counts."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    request_stream = source.stream(PREDICTION_REQUESTS)
    predictions = source.read(PREDICTIONS)
    wait_for(
        requests.start_request_health(warehouse, request_stream, lambda: predictions)
    )
    return warehouse.read(requests.REQUEST_HEALTH)


def stream_live_serving(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = LAST_WEEK,
    delay_days: int = 14
) -> DataFrame:
    """Serve each request with the latest nightly prediction available as of the request time."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    updates = evaluation.backtest(
        source, Network.load(source.read(catalog.MODEL_WEIGHTS)), days
    )
    live_serving.seed_store(warehouse, source.read(PREDICTIONS))
    live_serving.publish_updates(warehouse, updates, days, delay_days)
    wait_for(
        live_serving.start_live_serving(warehouse, source.stream(PREDICTION_REQUESTS))
    )
    return warehouse.read(live_serving.LIVE_RESPONSES).drop(REQUEST_DAY)


def stream_message_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message impression to the purchase that followed within 30 minutes, if any."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    request_stream = source.stream(PREDICTION_REQUESTS)
    hit_stream = source.stream(TRACKER_HITS)
    predictions = source.read(PREDICTIONS)
    wait_for(
        requests.start_message_conversions(
            warehouse, request_stream, hit_stream, lambda: predictions
        )
    )
    return warehouse.read(requests.CONVERSIONS).drop(REQUEST_DAY)


def stream_decision_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each two-hour hold on a client's decision with the page requests that reused it."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    request_stream = source.stream(PREDICTION_REQUESTS)
    predictions = source.read(PREDICTIONS)
    wait_for(
        requests.start_decision_holds(warehouse, request_stream, lambda: predictions)
    )
    return warehouse.read(requests.HOLDS).drop(REQUEST_DAY)
