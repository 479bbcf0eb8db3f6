"""End-to-end tests of ingestion and the nightly run: results, crash recovery and file cleanup."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartcast.days import DayRange, get_nightly_start_time
from cartcast.names import CLIENT, SESSION
from cartcast.operators.frames import distinct_days
from cartcast.plans import ingestion, nightly
from cartcast.queries import nightly as queries
from cartcast.queries.defaults import LAST_LOGGED_DAY, NEXT_RUN_DAYS
from cartcast.sources import catalog
from cartcast.sources.catalog import MODEL_WEIGHTS, PREDICTION_STATISTICS, PREDICTIONS
from cartcast.sources.report_types import REPORT_TABLES
from cartcast.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.failures import (
    FaultInjectingWarehouse,
    SimulatedCrash,
    run_until_done,
)


def list_data_files(warehouse):
    return {str(file) for file in Path(warehouse.folder.path).rglob("*.parquet")}


def test_predict_from_hit_log_resumes_after_crashes(
    warehouse, source, awkward, tmp_path
):
    day = LAST_LOGGED_DAY.replace(day=26)
    faulty_warehouse = FaultInjectingWarehouse(
        warehouse, [catalog.HIT_REPORTS, catalog.INFERENCE_DATA]
    )

    def run():
        return queries.predict_from_hit_log(
            source.spark, source.root, day=day, warehouse=faulty_warehouse
        )

    for _ in range(2):
        with pytest.raises(SimulatedCrash):
            run()
    actual_df = run()

    assert faulty_warehouse.written.count(catalog.HIT_REPORTS.name) == 2
    assert faulty_warehouse.written.count(catalog.HIT_FEATURES.name) == 1
    scorer = awkward.with_reports(warehouse, tmp_path / "reported").scorer_on(day)
    hit_counts = Counter(row[CLIENT] for row in scorer.hits)
    expected = scorer.predictions(day)
    for row in expected:
        latest_score = scorer.last_scores[row[CLIENT]]
        row.update(
            sessions=latest_score["session_position"],
            last_session_id=latest_score[SESSION],
        )
        row["hit_rows"] = hit_counts[row[CLIENT]]
    assert expected
    assert_same_rows(actual_df, expected)
    assert_same_rows(warehouse.read(PREDICTION_STATISTICS), [scorer.statistics(day)])


def test_invalid_weights_fail_before_reports_are_written(warehouse, source):
    hits = source.read(catalog.TRACKER_HITS)
    weights = source.read(MODEL_WEIGHTS).limit(11)
    with pytest.raises(ValueError, match="Expected the tensors"):
        nightly.predict_from_hits(warehouse, hits, weights, LAST_LOGGED_DAY, "tonight")
    assert not warehouse.folder.exists()


def test_nightly_runs_respect_fetch_cutoff_and_delete_stale_files(
    warehouse, source, awkward, tmp_path
):
    run_days = DayRange(NEXT_RUN_DAYS.first + timedelta(1), NEXT_RUN_DAYS.last)
    # Fetch times fall exactly at the start of a nightly run or up to two microseconds before it.
    offset = F.expr(
        "make_dt_interval(int(page_id % 2), 0, 0, -0.000001 * (page_id % 3))"
    )
    pages = source.read(catalog.REPORT_PAGES)
    pages = pages.withColumn(
        "fetched_at", F.lit(get_nightly_start_time(run_days.first)) + offset
    )
    input_snapshot = {file: file.read_bytes() for file in awkward.path.iterdir()}
    warehouse.copy_from(source, REPORT_TABLES)
    warehouse.table(PREDICTIONS).overwrite(source.read(PREDICTIONS))
    preexisting_files = list_data_files(warehouse)
    crash_tables = [catalog.SESSION_REPORTS, PREDICTIONS, nightly.SCORED_CLIENTS]
    faulty_warehouse = FaultInjectingWarehouse(warehouse, crash_tables, spared_writes=1)

    def run():
        nightly.run_nightly_jobs(
            faulty_warehouse, pages, source.read(MODEL_WEIGHTS), run_days
        )

    assert run_until_done(run) == len(crash_tables)
    run()
    assert (
        faulty_warehouse.written.count(catalog.INFERENCE_DATA.name) == 2
    ), "no finished stage is repeated"

    expected_predictions = {
        row[CLIENT]: row for row in awkward.sql("FROM stored_predictions")
    }
    expected_statistics, expected_clients = [], []
    for run_day in run_days:
        day, reference_warehouse = run_day - timedelta(1), Warehouse.scratch(
            source.spark
        )
        reference_warehouse.copy_from(source, REPORT_TABLES)
        available_pages = pages.where(
            F.col("fetched_at") < get_nightly_start_time(run_day)
        )
        ingestion.ingest_pages(
            reference_warehouse, available_pages, distinct_days(available_pages)
        )
        scorer = awkward.with_reports(
            reference_warehouse, tmp_path / str(day)
        ).scorer_on(day)
        expected_predictions |= {row[CLIENT]: row for row in scorer.predictions(day)}
        expected_clients += [(day, row[CLIENT]) for row in scorer.predictions(day)]
        expected_statistics.append(scorer.statistics(day))
    assert expected_clients
    assert_same_rows(warehouse.read(PREDICTIONS), expected_predictions.values())
    assert_same_rows(warehouse.read(PREDICTION_STATISTICS), expected_statistics)
    assert collect_sorted_values(warehouse.read(nightly.SCORED_CLIENTS), "*") == sorted(
        expected_clients
    )
    for spec in (*REPORT_TABLES, ingestion.PAGE_QUARANTINE):
        assert_same_rows(warehouse.read(spec), reference_warehouse.read(spec))

    persistent_table_files = (
        warehouse.read(spec).inputFiles() for spec in nightly.PERSISTENT_TABLES
    )
    active_files = {
        file.removeprefix("file://")
        for files in persistent_table_files
        for file in files
    }
    assert (
        list_data_files(warehouse)
        == active_files - set(map(str, input_snapshot)) | preexisting_files
    )
    assert {
        file: file.read_bytes() for file in awkward.path.iterdir()
    } == input_snapshot


@pytest.mark.parametrize(
    "query", [queries.predict_from_hit_log, queries.run_consecutive_nights]
)
def test_empty_input_produces_no_predictions(empty, quick_spark, query):
    assert query(quick_spark, str(empty.path)).isEmpty()
