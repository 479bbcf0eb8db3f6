"""Command-line interface. Each command is a function whose parameters define its options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from cartcast.days import ALLOWED_INTERVALS, DEFAULT_INTERVAL, DayRange, Schedule
from cartcast.model.network import HIDDEN_SIZE, Design, Network
from cartcast.operators import serving
from cartcast.plans import ingestion, maintenance, nightly, requests, retraining, stages
from cartcast.queries.registry import all_queries
from cartcast.runtime import build_session
from cartcast.sources import catalog
from cartcast.sources.catalog import (
    MODEL_WEIGHTS,
    PREDICTION_REQUESTS,
    PREDICTIONS,
    TRACKER_HITS,
)
from cartcast.sources.inputs import InputFolder, LandingFolder
from cartcast.sources.lookup_store import DEFAULT_FILES, LookupStore
from cartcast.sources.report_types import REPORT_TABLES
from cartcast.sources.warehouse import Warehouse
from cartcast.streaming import live_serving
from cartcast.streaming import reports as report_streams
from cartcast.streaming import requests as request_streams
from cartcast.streaming import scores as score_streams
from cartcast.streaming.runner import wait_for

DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
INTERVAL_OPTION = {"type": int, "choices": ALLOWED_INTERVALS}
FLAG_OPTION = {"action": "store_true"}
OPTIONS = {
    "warehouse": {"help": "the folder that holds the shop's tables"},
    "inputs": {"help": "a folder with delivered tables, as <table>.parquet"},
    "landing": {"help": "the folder in which report pages land"},
    "store": {"help": "the folder that holds the predictions laid out for look-ups"},
    "max_files": {"type": int, "help": "how many files the store may have"},
    "day": DATE_OPTION | {"help": "the prediction day"},
    "days": DATE_OPTION | {"nargs": "+", "help": "capture days"},
    "run_day": DATE_OPTION | {"help": "the day after the prediction day"},
    "first": DATE_OPTION | {"help": "the first day"},
    "last": DATE_OPTION | {"help": "the last day"},
    "training_interval": INTERVAL_OPTION
    | {"help": "the length of the training window"},
    "prediction_interval": INTERVAL_OPTION
    | {"help": "the length of the prediction window"},
    "run_id": {"help": "a name for the run; give the same one to resume it"},
    "strict": FLAG_OPTION | {"help": "fail if any record is rejected"},
    "resume": FLAG_OPTION | {"help": "go on in the folders that this run has begun"},
    "free_space": FLAG_OPTION
    | {"help": "empty the work tables afterwards and remove this run's files"},
    "rebuild": FLAG_OPTION
    | {"help": "build the whole window instead of adding one day"},
    "refit_bounds": FLAG_OPTION | {"help": "refit the scaling bounds as well"},
    "hidden_size": {"type": int, "help": "the width of the network's layers"},
    "without_previous_stage": FLAG_OPTION
    | {"help": "do not show the network the previous stage"},
    "lookahead": {"type": int, "help": "predict the stage this many sessions ahead"},
    "history_length": {
        "type": int,
        "help": "let the network forget after this many sessions",
    },
    "client": {"help": "a client id"},
    "clients": {"nargs": "+", "help": "client ids"},
    "delay_days": {
        "type": int,
        "help": "the days from the prediction day until it is served",
    },
    "every": {"help": "keep running with this interval, such as '1 minute'"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "see list-queries",
    },
    "output": {
        "help": "a new folder to write the result to, instead of showing its first rows"
    },
}
# Maps each directory option to the class that wraps its path.
FOLDER_TYPES = {
    "warehouse": Warehouse,
    "inputs": InputFolder,
    "landing": LandingFolder,
    "store": LookupStore,
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def adopt(warehouse: Warehouse, inputs: InputFolder) -> None:
    """Initialize the warehouse from any reports, predictions and weights in a folder."""
    tables = (*REPORT_TABLES, PREDICTIONS, MODEL_WEIGHTS)
    warehouse.copy_from(inputs, [spec for spec in tables if inputs.has(spec)])


@command
def ingest(warehouse: Warehouse, landing: LandingFolder, days: list[date]) -> None:
    """Upsert the landed pages for the given capture days into the report tables."""
    ingestion.ingest_pages(warehouse, landing.read(), days)


@command
def load_history(
    warehouse: Warehouse,
    landing: LandingFolder,
    run_day: date,
    training_interval: int = DEFAULT_INTERVAL,
    prediction_interval: int = DEFAULT_INTERVAL,
) -> None:
    """Save the intervals, truncate the tables and ingest the prediction window."""
    schedule = Schedule(run_day, training_interval, prediction_interval)
    ingestion.load_history(warehouse, landing.read(), schedule)


@command
def rebuild_reports(
    warehouse: Warehouse, inputs: InputFolder, first: date, last: date
) -> None:
    """Overwrite a date range in the report tables with reports computed from the hit log."""
    ingestion.rebuild_reports(
        warehouse, inputs.read(TRACKER_HITS), DayRange(first, last)
    )


@command
def parse_reports(warehouse: Warehouse, run_day: date, strict: bool = False) -> None:
    """Nightly stage 1: parse the window's reports into typed features."""
    stages.parse_reports(warehouse, warehouse, run_day, strict)


@command
def filter_features(
    warehouse: Warehouse, day: date, run_id: str, resume: bool = False
) -> None:
    """Nightly stage 2: filter out clients and sessions with incomplete data."""
    stages.filter_features(warehouse, warehouse, day, run_id, resume)


@command
def pack_features(warehouse: Warehouse, day: date, run_id: str) -> None:
    """Nightly stage 3: pack each client's history, scaled with the saved network's bounds."""
    bounds = Network.load(warehouse.read(MODEL_WEIGHTS)).bounds
    stages.pack_features(warehouse, day, run_id, bounds)


@command
def score_visitors(warehouse: Warehouse, day: date) -> None:
    """Nightly stage 4: predict the shopping stage of the day's visitors."""
    stages.score_visitors(warehouse, Network.load(warehouse.read(MODEL_WEIGHTS)), [day])


@command
def run_night(
    warehouse: Warehouse, day: date, run_id: str, free_space: bool = False
) -> None:
    """Run all four nightly stages, resuming an interrupted run with the same ID."""
    nightly.run_nightly_job(
        warehouse, warehouse, warehouse.read(MODEL_WEIGHTS), day, run_id, free_space
    )


@command
def run_nights(
    warehouse: Warehouse, landing: LandingFolder, first: date, last: date
) -> None:
    """Ingest, predict and clean up for each run day in a range, resuming if interrupted."""
    weights_df = warehouse.read(MODEL_WEIGHTS)
    nightly.run_nightly_jobs(
        warehouse, landing.read(), weights_df, DayRange(first, last)
    )


@command
def predict_from_hits(
    warehouse: Warehouse, inputs: InputFolder, day: date, run_id: str
) -> None:
    """Compute all reports from the hit log and run the nightly stages as one resumable job."""
    raw_hits_df = inputs.read(TRACKER_HITS)
    weights_df = warehouse.read(MODEL_WEIGHTS)
    nightly.predict_from_hits(warehouse, raw_hits_df, weights_df, day, run_id)


@command
def catch_up(warehouse: Warehouse, first: date, last: date) -> None:
    """Backfill predictions and statistics for missed days."""
    nightly.backfill_predictions(
        warehouse, warehouse, warehouse.read(MODEL_WEIGHTS), DayRange(first, last)
    )


@command
def slide_window(
    warehouse: Warehouse,
    day: date,
    prediction_interval: int = DEFAULT_INTERVAL,
    rebuild: bool = False,
) -> None:
    """Advance the stored sliding window of complete sessions to the given day."""
    job = maintenance.build_window if rebuild else maintenance.slide_window
    job(warehouse, warehouse, day, prediction_interval)


@command
def retrain(
    warehouse: Warehouse,
    run_day: date,
    refit_bounds: bool = False,
    hidden_size: int = HIDDEN_SIZE,
    without_previous_stage: bool = False,
    lookahead: int = 0,
    history_length: int | None = None,
) -> None:
    """Replace the network with one trained on the training window."""
    config = Design(hidden_size, not without_previous_stage, lookahead, history_length)
    retraining.retrain(warehouse, warehouse, run_day, config, refit_bounds)


@command
def release(
    warehouse: Warehouse,
    day: date,
    hidden_size: int = HIDDEN_SIZE,
    without_previous_stage: bool = False,
    lookahead: int = 0,
    history_length: int | None = None,
) -> None:
    """Retrain with new bounds, publish the next version, and score the day's visitors with it."""
    config = Design(hidden_size, not without_previous_stage, lookahead, history_length)
    current_release, _ = retraining.release(warehouse, warehouse, day, config)
    print(f"Version {current_release.version} is in service")


@command
def list_unused(warehouse: Warehouse) -> None:
    """List folders no longer referenced by any table, so a retention policy can expire them."""
    for folder in warehouse.unused_folders():
        print(folder)


@command
def serve_requests(warehouse: Warehouse, inputs: InputFolder) -> None:
    """Serve a batch of logged prediction requests and add them to the access log."""
    requests_df = inputs.read(PREDICTION_REQUESTS)
    requests.serve_requests(warehouse, requests_df, warehouse.read(PREDICTIONS))


@command
def lookup(warehouse: Warehouse, client: str) -> None:
    """Show one client's prediction."""
    serving.lookup(warehouse.read(PREDICTIONS), client).show(
        truncate=False, vertical=True
    )


@command
def publish_store(
    warehouse: Warehouse, store: LookupStore, max_files: int = DEFAULT_FILES
) -> None:
    """Overwrite a lookup store with the current predictions."""
    store.publish(warehouse.read(PREDICTIONS), max_files)


@command
def update_store(warehouse: Warehouse, store: LookupStore, day: date) -> None:
    """Upsert one day's predictions into a lookup store."""
    store.upsert(
        warehouse.read(PREDICTIONS).where(DayRange(day, day).covers("prediction_date"))
    )


@command
def search_store(store: LookupStore, clients: list[str]) -> None:
    """Show the given clients' rows from a lookup store, reading at most one file per client."""
    store.lookup(clients).show(len(clients), truncate=False, vertical=True)


@command
def seed_serving(warehouse: Warehouse) -> None:
    """Seed live serving with the current predictions."""
    live_serving.seed_store(warehouse, warehouse.read(PREDICTIONS))


@command
def update_serving(warehouse: Warehouse, day: date, delay_days: int) -> None:
    """Publish the latest nightly predictions to live serving, effective after a delay."""
    live_serving.publish_updates(
        warehouse, warehouse.read(PREDICTIONS), [day], delay_days
    )


@command
def stream_serving(
    warehouse: Warehouse, inputs: InputFolder, every: str | None = None
) -> None:
    """Serve and log requests as they arrive, using the prediction as of each request's time."""
    wait_for(
        live_serving.start_live_serving(
            warehouse, inputs.stream(PREDICTION_REQUESTS), every
        )
    )


@command
def stream_pages(
    warehouse: Warehouse, landing: LandingFolder, every: str | None = None
) -> None:
    """Ingest report pages as they land."""
    wait_for(report_streams.start_page_ingestion(warehouse, landing.stream(), every))


@command
def stream_reports(
    warehouse: Warehouse, inputs: InputFolder, first: date, every: str | None = None
) -> None:
    """Update user totals, stage counts and ready sessions as reports arrive."""
    users_df = inputs.stream(catalog.USER_REPORTS)
    days = DayRange(first)
    *other_report_dfs, stages_df = map(
        inputs.stream, report_streams.SESSION_REPORT_TABLES
    )
    wait_for(
        [
            *report_streams.start_user_totals(warehouse, users_df, days, every),
            *report_streams.start_stage_counts(warehouse, stages_df, every),
            *report_streams.start_ready_sessions(
                warehouse, *other_report_dfs, stages_df, days, every
            ),
        ]
    )


@command
def stream_traffic(
    warehouse: Warehouse, inputs: InputFolder, every: str | None = None
) -> None:
    """Update session metrics, request health, conversions and decision holds as events arrive."""
    requests_df = inputs.stream(PREDICTION_REQUESTS)
    hits_df = inputs.stream(TRACKER_HITS)
    read_predictions = warehouse.table(PREDICTIONS).read
    wait_for(
        [
            *report_streams.start_session_metrics(warehouse, hits_df, every),
            *request_streams.start_request_health(
                warehouse, requests_df, read_predictions, every
            ),
            *request_streams.start_message_conversions(
                warehouse, requests_df, hits_df, read_predictions, every
            ),
            *request_streams.start_decision_holds(
                warehouse, requests_df, read_predictions, every
            ),
        ]
    )


@command
def stream_scores(
    warehouse: Warehouse, inputs: InputFolder, every: str | None = None
) -> None:
    """Score completed sessions as they arrive, using user vectors from the latest nightly run."""
    sessions_df = inputs.stream(score_streams.COMPLETED_SESSIONS)
    users_df = stages.read_packed_users(warehouse)
    network = Network.load(warehouse.read(MODEL_WEIGHTS))
    wait_for(
        score_streams.start_client_scores(
            warehouse, sessions_df, users_df, network, every
        )
    )


@command
def list_queries() -> None:
    """List the built-in queries."""
    for name, function in all_queries().items():
        print(f"{name:28} {function.__doc__.splitlines()[0]}")


@command
def query(name: str, inputs: InputFolder, output: str | None = None) -> None:
    """Run a built-in query on a folder of tables."""
    result_df = all_queries()[name](inputs.spark, inputs.root)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartcast")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            required = parameter.default is parameter.empty
            extra_kwargs = (
                {"required": True} if required else {"default": parameter.default}
            )
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, **OPTIONS[parameter.name], **extra_kwargs)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    options = vars(build_parser().parse_args(arguments))
    function = COMMANDS[options.pop("command")]
    master = options.pop("master")
    for name in options.keys() & FOLDER_TYPES:
        spark = spark or build_session(master)
        options[name] = FOLDER_TYPES[name](spark, options[name])
    function(**options)
