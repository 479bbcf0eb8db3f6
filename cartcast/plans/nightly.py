"""Nightly pipeline orchestration: single runs, runs from the hit log, multi-day runs and backfills."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.days import ALL_DAYS, DayRange, get_nightly_start_time
from cartcast.model.network import Network
from cartcast.operators.frames import distinct_days
from cartcast.plans import ingestion, stages
from cartcast.plans.progress import RunProgress
from cartcast.plans.run_folders import PrivateRunFolders, validate_run_id
from cartcast.sources import catalog
from cartcast.sources.catalog import CLIENT_COLUMN, WORK_TABLES, TableSpec, keyed_table
from cartcast.sources.files import VersionedDocument
from cartcast.sources.inputs import TableSource
from cartcast.sources.report_types import REPORT_TABLES
from cartcast.sources.settings import load_schedule
from cartcast.sources.warehouse import Warehouse

# The clients scored on each night of a multi-day run.
SCORED_CLIENTS = keyed_table(
    "scored_clients",
    {"prediction_date": "DATE"} | CLIENT_COLUMN,
    {},
    day="prediction_date",
)
# Tables that persist across nightly runs, but in which a run may replace rows.
PERSISTENT_TABLES = (
    *REPORT_TABLES,
    ingestion.PAGE_QUARANTINE,
    stages.RECORD_QUARANTINE,
    catalog.PREDICTIONS,
    catalog.PREDICTION_STATISTICS,
    SCORED_CLIENTS,
)


def run_nightly_job(
    warehouse: Warehouse,
    reports: TableSource,
    weights: DataFrame,
    day: date,
    run_id: str,
    vacuum: bool = False,
) -> None:
    """Predict the shopping stage of every client seen on ``day``. The run day is the day after.

    An interrupted run restarted with the same day, run id and network resumes at the incomplete
    stage. With ``vacuum``, the job ends by truncating the work tables and deleting the files it
    wrote to them, so that they do not accumulate across runs.
    """
    network = Network.load(weights)
    validate_run_id(run_id)
    with RunProgress(
        warehouse, f"night of {day} as {run_id} by {network.checksum}"
    ) as progress:
        run_warehouse = warehouse.written_by(progress.token)
        _predict(run_warehouse, reports, network, day, run_id, progress)
        if vacuum:
            _vacuum_tables(run_warehouse)


def predict_from_hits(
    warehouse: Warehouse,
    raw_hits: DataFrame,
    weights: DataFrame,
    day: date,
    run_id: str,
) -> None:
    """Rebuild the report tables from the full hit log, then run the nightly pipeline.

    Invalid weights fail the job before anything is written. A restart resumes at the incomplete
    stage, so the log is not read again once its reports are stored.
    """
    network = Network.load(weights)
    validate_run_id(run_id)
    with RunProgress(
        warehouse, f"hits to {day} as {run_id} by {network.checksum}"
    ) as progress:
        progress.once(
            "report", lambda: ingestion.rebuild_reports(warehouse, raw_hits, ALL_DAYS)
        )
        _predict(warehouse, warehouse, network, day, run_id, progress)


def run_nightly_jobs(
    warehouse: Warehouse, pages: DataFrame, weights: DataFrame, run_days: DayRange
) -> None:
    """For each run day, ingest newly fetched pages, score the previous day, and vacuum the tables.

    Each night ingests the pages fetched between the start of the last completed night and its own
    start, regardless of capture day. A completed night is never rerun, as it would then see later
    pages. A restart resumes at the incomplete stage.

    After each night, the run deletes the files it wrote and has since truncated or replaced,
    including those from before a restart. Adopted tables and other runs' files are preserved.
    """
    network = Network.load(weights)
    watermark = VersionedDocument(warehouse.folder / "nights", run_day=None).refresh()
    with RunProgress(warehouse, f"nights {run_days} by {network.checksum}") as progress:
        run_warehouse = warehouse.written_by(progress.token)
        for run_day in run_days:
            new_pages = pages.where(
                F.col("fetched_at") < get_nightly_start_time(run_day)
            )
            if watermark["run_day"]:
                last_run_day = date.fromisoformat(watermark["run_day"])
                if run_day <= last_run_day:
                    continue
                new_pages = new_pages.where(
                    F.col("fetched_at") >= get_nightly_start_time(last_run_day)
                )
            _ingest_and_predict(
                run_warehouse, new_pages, network, run_day - timedelta(1), progress
            )
            _vacuum_tables(run_warehouse, *PERSISTENT_TABLES)
            watermark.publish(run_day=str(run_day))


def backfill_predictions(
    warehouse: Warehouse,
    reports: TableSource,
    weights: DataFrame,
    days: DayRange,
    days_per_step: int = 3,
) -> None:
    """Score the visitors of several missed days, using the last day's features for all of them.

    Each client keeps the prediction for its latest day. A restart resumes with the pending days.
    """
    network = Network.load(weights)
    window = load_schedule(warehouse, days.last + timedelta(1)).feature_window
    prepare = partial(
        stages.prepare_scoring, warehouse, reports, window, network.bounds
    )
    with RunProgress(
        warehouse, f"catching up on {days} by {network.checksum}"
    ) as progress:
        progress.once("prepare", prepare)
        for batch_days in progress.pending_days(days, days_per_step):
            stages.score_visitors(warehouse, network, batch_days, keep_newer=True)


def _predict(
    warehouse: Warehouse,
    reports: TableSource,
    network: Network,
    day: date,
    run_id: str,
    progress: RunProgress,
) -> None:
    """Run the pipeline stages for one prediction day, skipping those already completed."""
    folders = PrivateRunFolders(warehouse, day, run_id, progress)
    private_run_id = folders.run_id
    steps = {
        "empty": lambda: warehouse.clear(WORK_TABLES),
        "parse": lambda: stages.parse_reports(warehouse, reports, day + timedelta(1)),
        "filter": lambda: stages.filter_features(
            warehouse, reports, day, private_run_id, resume=True
        ),
        "pack": lambda: stages.pack_features(
            warehouse, day, private_run_id, network.bounds
        ),
        "score": lambda: stages.score_visitors(warehouse, network, [day]),
        "tidy up": folders.remove,
    }
    for name, step in steps.items():
        progress.once(f"{name} {day}", step)


def _ingest_and_predict(
    warehouse: Warehouse,
    pages: DataFrame,
    network: Network,
    day: date,
    progress: RunProgress,
) -> None:
    def ingest() -> None:
        if capture_days := distinct_days(pages):
            ingestion.ingest_pages(warehouse, pages, capture_days)

    def write_scored_clients() -> None:
        scored = stages.scored_clients(warehouse, day).withColumn(
            "prediction_date", F.lit(day)
        )
        warehouse.table(SCORED_CLIENTS).overwrite(scored, [day])

    progress.once(f"ingest {day}", ingest)
    _predict(warehouse, warehouse, network, day, "nights", progress)
    progress.once(f"record {day}", write_scored_clients)


def _vacuum_tables(warehouse: Warehouse, *persistent_tables: TableSpec) -> None:
    warehouse.clear(WORK_TABLES)
    warehouse.free_own_writes((*WORK_TABLES, *persistent_tables))
