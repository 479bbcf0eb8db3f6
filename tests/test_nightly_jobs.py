"""Tests for the nightly stages: outputs, input validation and failure recovery."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from cartcast.days import Schedule
from cartcast.model.network import Network
from cartcast.names import CLIENT, STAGES
from cartcast.operators import packing
from cartcast.operators.frames import get_day_range, literal_frame
from cartcast.plans import maintenance, nightly, stages
from cartcast.plans.progress import RunProgress
from cartcast.plans.run_folders import RunFolders
from cartcast.queries.defaults import FEATURE_DAYS, LAST_WEEK, NIGHTLY_SCHEDULE
from cartcast.sources import catalog
from cartcast.sources.catalog import MODEL_WEIGHTS, PREDICTION_STATISTICS, PREDICTIONS
from cartcast.sources.inputs import InputFolder
from cartcast.sources.settings import store_intervals
from tests.support.brute_force import select_columns
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.failures import FaultInjectingWarehouse, run_until_done

PREDICTION_DAY = NIGHTLY_SCHEDULE.prediction_day


def test_nightly_job_recovers_from_crash_in_every_stage(warehouse, source, awkward):
    crash_tables = [
        catalog.HIT_FEATURES,
        catalog.FILTERED_HITS,
        catalog.INFERENCE_DATA,
        PREDICTIONS,
    ]
    faulty_warehouse = FaultInjectingWarehouse(warehouse, crash_tables)
    weights_df = source.read(MODEL_WEIGHTS)
    unrelated_folder = Path(
        warehouse.folder.path, "runs", f"{PREDICTION_DAY}_tonight_filtered_users"
    )
    unrelated_folder.mkdir(parents=True)

    crash_count = run_until_done(
        lambda: nightly.run_nightly_job(
            faulty_warehouse, source, weights_df, PREDICTION_DAY, "tonight"
        )
    )

    assert crash_count == len(crash_tables)
    assert set(Counter(faulty_warehouse.written).values()) == {
        2
    }, "only the stopped stage is repeated"
    assert_same_rows(
        warehouse.read(PREDICTIONS), awkward.scorer.predictions(PREDICTION_DAY)
    )
    assert_same_rows(
        warehouse.read(PREDICTION_STATISTICS),
        [awkward.scorer.statistics(PREDICTION_DAY)],
    )
    assert_same_rows(
        warehouse.read(catalog.FILTERED_USERS), awkward.expected("complete_users")
    )
    key = catalog.FILTERED_HITS.key
    expected_keys = {
        tuple(row.values())
        for row in select_columns(awkward.expected("complete_hits"), *key)
    }
    assert collect_sorted_values(warehouse.read(catalog.FILTERED_HITS), *key) == sorted(
        expected_keys
    )
    assert list(unrelated_folder.parent.iterdir()) == [
        unrelated_folder
    ], "the run removes only its own folders"

    first_results = {
        spec: warehouse.read(spec) for spec in (PREDICTIONS, PREDICTION_STATISTICS)
    }
    nightly.run_nightly_job(
        faulty_warehouse, source, weights_df, PREDICTION_DAY, "tonight"
    )
    assert set(Counter(faulty_warehouse.written).values()) == {
        3
    }, "a finished run starts afresh"
    for spec, expected_df in first_results.items():
        assert_same_rows(warehouse.read(spec), expected_df)


def test_invalid_weights_fail_nightly_job_before_any_write(warehouse, source):
    weights_df = source.read(MODEL_WEIGHTS).where("tensor_name != 'fc2.bias'")
    with pytest.raises(ValueError, match="Expected the tensors"):
        nightly.run_nightly_job(
            warehouse, source, weights_df, PREDICTION_DAY, "tonight"
        )
    assert not warehouse.folder.exists()


@pytest.mark.parametrize("run_id", ["", "../tables", "a/b", "*"])
def test_rejects_path_unsafe_run_id(warehouse, run_id):
    with pytest.raises(ValueError, match="run id"):
        RunFolders(warehouse, PREDICTION_DAY, run_id)


def test_strict_parsing_quarantines_but_writes_no_features(warehouse, source, awkward):
    with pytest.raises(stages.RejectedRecordsError):
        stages.parse_reports(warehouse, source, NIGHTLY_SCHEDULE.run_day, strict=True)
    assert warehouse.read(catalog.SESSION_FEATURES).isEmpty()
    key = stages.RECORD_QUARANTINE.key
    rejected_keys = select_columns(awkward.expected("rejected_report_records"), *key)
    raw_records = (
        r
        for r in awkward.expected("json_records")
        if select_columns([r], *key)[0] in rejected_keys
    )
    quarantined_df = warehouse.read(stages.RECORD_QUARANTINE).select(
        *key, *catalog.JSON_COLUMNS
    )
    assert_same_rows(
        quarantined_df, select_columns(raw_records, *key, *catalog.JSON_COLUMNS)
    )


def test_stages_use_stored_interval_and_validate_run_folders(warehouse, source):
    store_intervals(
        warehouse, Schedule(NIGHTLY_SCHEDULE.run_day, prediction_interval=5)
    )
    stages.parse_reports(warehouse, source, NIGHTLY_SCHEDULE.run_day)
    assert get_day_range(warehouse.read(catalog.SESSION_FEATURES)).first == date(
        2025, 4, 25
    )
    incomplete_folder = Path(
        warehouse.folder.path,
        "runs",
        f"{PREDICTION_DAY}_once_filtered_users",
        "attempt-1",
    )
    incomplete_folder.mkdir(parents=True)
    (incomplete_folder / "part-0.parquet").write_text("cut off")
    with pytest.raises(FileNotFoundError, match="not been finished"):
        stages.pack_features(warehouse, PREDICTION_DAY, "once")
    stages.filter_features(warehouse, source, PREDICTION_DAY, "once")
    assert not warehouse.read(catalog.FILTERED_USERS).isEmpty()
    assert (incomplete_folder / "part-0.parquet").exists()
    with pytest.raises(FileExistsError):
        stages.filter_features(warehouse, source, PREDICTION_DAY, "once")


def test_history_spanning_multiple_rows_is_scored_in_full(warehouse, sample):
    source = InputFolder(warehouse.spark, str(sample.path))
    stages.prepare_scoring(warehouse, source, FEATURE_DAYS)
    packed_df = warehouse.read(catalog.INFERENCE_DATA)
    assert not packed_df.where("first_position > 1").isEmpty()
    assert_same_rows(
        packing.pad_histories(packed_df), sample.expected("build_inference_data")
    )
    scores_df = stages.score_visitors(
        warehouse, Network.load(source.read(MODEL_WEIGHTS)), [PREDICTION_DAY]
    )
    assert_same_rows(scores_df, sample.scorer.predictions(PREDICTION_DAY))


def test_backfill_resumes_and_keeps_latest_prediction_per_client(
    warehouse, source, awkward
):
    latest_by_client = {
        row[CLIENT]: row for day in LAST_WEEK for row in awkward.scorer.predictions(day)
    }
    newer_row = {
        CLIENT: min(latest_by_client),
        "prediction_date": date(2025, 5, 2),
    } | dict.fromkeys(STAGES, 0.5)
    existing_df = literal_frame(
        warehouse.spark, [newer_row.values()], PREDICTIONS.columns
    )
    warehouse.table(PREDICTIONS).upsert(existing_df)
    faulty_warehouse = FaultInjectingWarehouse(warehouse, [PREDICTIONS])
    weights_df = source.read(MODEL_WEIGHTS)

    assert (
        run_until_done(
            lambda: nightly.backfill_predictions(
                faulty_warehouse, source, weights_df, LAST_WEEK, 4
            )
        )
        == 1
    )

    assert faulty_warehouse.written.count(catalog.INFERENCE_DATA.name) == 1
    assert_same_rows(
        warehouse.read(PREDICTIONS),
        (latest_by_client | {newer_row[CLIENT]: newer_row}).values(),
    )
    statistics = map(awkward.scorer.statistics, LAST_WEEK)
    assert_same_rows(warehouse.read(PREDICTION_STATISTICS), statistics)


def test_window_slide_resumed_after_crash_matches_full_rebuild(warehouse, source):
    maintenance.build_window(warehouse, source, PREDICTION_DAY - timedelta(1))
    faulty_warehouse = FaultInjectingWarehouse(warehouse, [maintenance.WINDOW_SESSIONS])
    assert (
        run_until_done(
            lambda: maintenance.slide_window(faulty_warehouse, source, PREDICTION_DAY)
        )
        == 1
    )
    incremental_df = maintenance.read_window_sessions(warehouse)
    maintenance.build_window(warehouse, source, PREDICTION_DAY)
    assert_same_rows(incremental_df, maintenance.read_window_sessions(warehouse))


def test_only_latest_incomplete_run_resumes(warehouse):
    executed_runs = []

    def attempt_run(run_id, fails):
        with RunProgress(warehouse, run_id) as progress:
            progress.once("step", lambda: executed_runs.append(run_id))
            if fails:
                raise ConnectionError

    for run_id in ("a", "a", "b", "a"):
        with pytest.raises(ConnectionError):
            attempt_run(run_id, fails=True)
    attempt_run("a", fails=False)
    assert executed_runs == ["a", "b", "a"]
    attempt_run("a", fails=False)
    assert executed_runs == ["a", "b", "a", "a"]
