"""Nightly pipeline queries: individual stages, end-to-end runs and backfills."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.days import DayRange, Schedule
from cartcast.model.network import Network
from cartcast.names import CLIENT, STAGES
from cartcast.operators import packing
from cartcast.operators.completeness import Features
from cartcast.operators.parsing import HITS, USERS
from cartcast.plans import maintenance, nightly, stages, summaries
from cartcast.plans.run_folders import RunFolders
from cartcast.queries.defaults import (
    LAST_LOGGED_DAY,
    LAST_WEEK,
    NEXT_RUN_DAYS,
    NIGHTLY_SCHEDULE,
    RUN_ID,
)
from cartcast.sources import catalog
from cartcast.sources.inputs import InputFolder
from cartcast.sources.report_types import REPORT_TABLES
from cartcast.sources.warehouse import Warehouse


def parse_raw_features(
    spark: SparkSession, data_dir: str, *, night: Schedule = NIGHTLY_SCHEDULE
) -> DataFrame:
    """Run the parse stage and return daily accepted and rejected counts with a control total."""
    warehouse = Warehouse.scratch(spark)
    stages.parse_reports(warehouse, InputFolder(spark, data_dir), night.run_day)
    return summaries.summarize_parsed_days(warehouse)


def filter_complete_data(
    spark: SparkSession, data_dir: str, *, night: Schedule = NIGHTLY_SCHEDULE
) -> DataFrame:
    """Run the parse and filter stages and summarize the four outputs per client."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stages.parse_reports(warehouse, source, night.run_day)
    stages.filter_features(warehouse, source, night.prediction_day, RUN_ID)
    return summaries.summarize_filtered_clients(
        RunFolders(warehouse, night.prediction_day, RUN_ID)
    )


def build_inference_data(
    spark: SparkSession, data_dir: str, *, night: Schedule = NIGHTLY_SCHEDULE
) -> DataFrame:
    """Run the pack stage and return each client's full history as padded, nested arrays."""
    warehouse = Warehouse.scratch(spark)
    features = Features.parsed(InputFolder(spark, data_dir), night.feature_window)
    RunFolders(warehouse, night.prediction_day, RUN_ID).fill(
        features.computed_once(HITS, USERS)
    )
    stages.pack_features(warehouse, night.prediction_day, RUN_ID)
    return packing.pad_histories(warehouse.read(catalog.INFERENCE_DATA))


def score_day_clients(
    spark: SparkSession, data_dir: str, *, night: Schedule = NIGHTLY_SCHEDULE
) -> DataFrame:
    """Run the score stage and return a prediction for each client active on the prediction day."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    network = Network.load(source.read(catalog.MODEL_WEIGHTS))
    stages.prepare_scoring(warehouse, source, night.feature_window, network.bounds)
    return stages.score_visitors(warehouse, network, [night.prediction_day])


def daily_prediction_run(
    spark: SparkSession, data_dir: str, *, night: Schedule = NIGHTLY_SCHEDULE
) -> DataFrame:
    """Run the full nightly job on a copy of the serving store and return the updated store."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.copy_from(source, [catalog.PREDICTIONS])
    weights = source.read(catalog.MODEL_WEIGHTS)
    nightly.run_nightly_job(warehouse, source, weights, night.prediction_day, RUN_ID)
    scored_clients = stages.scored_clients(warehouse, night.prediction_day)
    return (
        warehouse.read(catalog.PREDICTIONS)
        .join(scored_clients.withColumn("refreshed", F.lit(True)), CLIENT, "left")
        .fillna({"refreshed": False})
    )


def predict_from_hit_log(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = LAST_LOGGED_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Populate the serving store from raw hits and return each prediction with its history size."""
    source = InputFolder(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_hits = source.read(catalog.TRACKER_HITS)
    weights = source.read(catalog.MODEL_WEIGHTS)
    nightly.predict_from_hits(warehouse, raw_hits, weights, day, RUN_ID)
    history_sizes = summaries.summarize_history_sizes(warehouse)
    predictions = warehouse.read(catalog.PREDICTIONS).join(
        history_sizes, CLIENT, "left"
    )
    return predictions.select(
        CLIENT, "prediction_date", *history_sizes.drop(CLIENT).columns, *STAGES
    )


def run_consecutive_nights(
    spark: SparkSession, data_dir: str, *, run_days: DayRange = NEXT_RUN_DAYS
) -> DataFrame:
    """Run ingestion and prediction for each day in ``run_days``.

    Returns the serving store with the number of nightly runs that scored each client.
    """
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.copy_from(source, [*REPORT_TABLES, catalog.PREDICTIONS])
    pages = source.read(catalog.REPORT_PAGES)
    weights = source.read(catalog.MODEL_WEIGHTS)
    nightly.run_nightly_jobs(warehouse, pages, weights, run_days)
    runs_by_client = warehouse.read(nightly.SCORED_CLIENTS).groupBy(CLIENT)
    return (
        warehouse.read(catalog.PREDICTIONS)
        .join(
            runs_by_client.agg(F.expr("int(count(*)) AS nights_scored")), CLIENT, "left"
        )
        .fillna({"nights_scored": 0})
    )


def catch_up_predictions(
    spark: SparkSession, data_dir: str, *, days: DayRange = LAST_WEEK
) -> DataFrame:
    """Backfill predictions for the visitors of missed days and return the statistics table."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    nightly.backfill_predictions(
        warehouse, source, source.read(catalog.MODEL_WEIGHTS), days
    )
    return warehouse.read(catalog.PREDICTION_STATISTICS)


def slide_client_window(
    spark: SparkSession, data_dir: str, *, night: Schedule = NIGHTLY_SCHEDULE
) -> DataFrame:
    """Build the previous day's window, slide it forward one day and return the per-client diff."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    day = night.prediction_day
    interval = night.prediction_interval
    maintenance.build_window(warehouse, source, day - timedelta(1), interval)
    previous_sessions = maintenance.read_window_sessions(warehouse)
    maintenance.slide_window(warehouse, source, day, interval)
    return maintenance.diff_windows(
        previous_sessions, maintenance.read_window_sessions(warehouse)
    )
