"""Streaming results must be independent of batch boundaries and failure points.

Rows are randomly split into three batches, so many arrive late and duplicates often span batches.
During the second batch, each stream is made to crash after a write to each of its tables.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartcast import cli
from cartcast.model.network import Network
from cartcast.names import CLIENT, SESSION, STAGES
from cartcast.operators.completeness import Features
from cartcast.operators.frames import distinct_days, literal_frame
from cartcast.operators.packing import ModelInputs
from cartcast.plans.ingestion import PAGE_QUARANTINE, ingest_pages
from cartcast.plans.requests import ACCESS_LOG
from cartcast.queries.defaults import FEATURE_DAYS
from cartcast.runtime import materialize
from cartcast.sources import catalog
from cartcast.sources.catalog import PREDICTION_REQUESTS, TRACKER_HITS, TableSpec
from cartcast.sources.inputs import InputFolder, LandingFolder
from cartcast.sources.report_types import REPORT_TABLES
from cartcast.sources.warehouse import Table, Warehouse
from cartcast.streaming import reports, requests, scores
from cartcast.streaming.runner import wait_for
from tests.support.brute_force import select_columns
from tests.support.compare import assert_same_rows
from tests.support.failures import FaultInjectingWarehouse, run_until_done

NUM_BATCHES = 3


@dataclass
class StreamCase:
    start: Callable
    inputs: dict[TableSpec, pa.Table]
    fixed_arguments: tuple = ()

    def play(self, spark, base_dir: Path) -> Warehouse:
        feed = InputFolder(spark, str(base_dir / "feed"))
        warehouse = FaultInjectingWarehouse(
            Warehouse(spark, str(base_dir / "warehouse"))
        )

        def run() -> None:
            wait_for(
                self.start(
                    warehouse, *map(feed.stream, self.inputs), *self.fixed_arguments
                )
            )

        for batch_id in range(NUM_BATCHES):
            for spec, rows in self.inputs.items():
                row_batch_ids = np.random.default_rng(0).integers(
                    NUM_BATCHES, size=len(rows)
                )
                pq.write_to_dataset(
                    rows.filter(row_batch_ids == batch_id), feed.path(spec)
                )
            warehouse.fragile = set(warehouse.written) if batch_id == 1 else set()
            assert (run_until_done(run) > 0) == (batch_id == 1)
        return warehouse


@pytest.fixture(scope="module")
def played(source, awkward, tmp_path_factory):
    """Run every stream and yield a lookup from its start function to its output warehouse."""

    def read_tables(*specs):
        return {spec: pq.read_table(source.path(spec)) for spec in specs}

    def build_scoring_case():
        # Use small chunks so that even a single session is split across batches.
        inputs = ModelInputs.in_pieces(Features.parsed(awkward.source, FEATURE_DAYS))
        assert not inputs.joined().where("piece > 0").isEmpty()
        fixed_args = (
            materialize(inputs.users),
            Network.load(source.read(catalog.MODEL_WEIGHTS)),
        )
        sessions = inputs.sessions.toArrow()
        with_duplicates = pa.concat_tables([sessions, sessions[:9]])
        return StreamCase(
            scores.start_client_scores,
            {scores.COMPLETED_SESSIONS: with_duplicates},
            fixed_args,
        )

    def iter_cases():
        days_args = (FEATURE_DAYS,)
        prediction_args = (lambda: source.read(catalog.PREDICTIONS),)
        both_logs = read_tables(PREDICTION_REQUESTS, TRACKER_HITS)
        yield StreamCase(
            requests.start_decision_holds,
            read_tables(PREDICTION_REQUESTS),
            prediction_args,
        )
        yield StreamCase(requests.start_message_conversions, both_logs, prediction_args)
        yield StreamCase(
            requests.start_request_health,
            read_tables(PREDICTION_REQUESTS),
            prediction_args,
        )
        yield StreamCase(
            reports.start_page_ingestion, read_tables(catalog.REPORT_PAGES)
        )
        yield build_scoring_case()
        yield StreamCase(
            reports.start_user_totals, read_tables(catalog.USER_REPORTS), days_args
        )
        yield StreamCase(reports.start_stage_counts, read_tables(catalog.STAGE_REPORTS))
        yield StreamCase(
            reports.start_ready_sessions,
            read_tables(*reports.SESSION_REPORT_TABLES),
            days_args,
        )
        yield StreamCase(reports.start_session_metrics, read_tables(TRACKER_HITS))

    with ThreadPoolExecutor(5) as pool:
        futures = {
            case.start: pool.submit(
                case.play, source.spark, tmp_path_factory.mktemp("stream")
            )
            for case in iter_cases()
        }
        yield lambda start: futures[start].result()


@pytest.mark.parametrize(
    ("start", "table", "name"),
    [
        (reports.start_page_ingestion, reports.RECORD_LEDGER, "stream_ingest_pages"),
        (reports.start_user_totals, reports.USER_TOTALS, "stream_user_totals"),
        (reports.start_stage_counts, reports.STAGE_COUNTS, "stream_stage_counts"),
        (
            reports.start_ready_sessions,
            reports.READY_SESSIONS,
            "stream_complete_sessions",
        ),
        (
            reports.start_session_metrics,
            reports.SESSION_METRICS,
            "stream_session_metrics",
        ),
        (
            requests.start_request_health,
            requests.REQUEST_HEALTH,
            "stream_request_health",
        ),
        (requests.start_request_health, ACCESS_LOG, "build_access_log"),
        (
            requests.start_message_conversions,
            requests.CONVERSIONS,
            "stream_message_conversions",
        ),
        (requests.start_decision_holds, requests.HOLDS, "stream_decision_holds"),
    ],
)
def test_output_table_matches_expected_rows(played, awkward, start, table, name):
    actual_df = (
        played(start)
        .read(table)
        .drop("request_day", "fetched_at", *reports.SESSION_AGGREGATE_COLUMNS)
    )
    assert_same_rows(actual_df, awkward.expected(name))


def test_streaming_ingestion_matches_batch_ingestion(played, warehouse, source):
    pages = source.read(catalog.REPORT_PAGES)
    ingest_pages(warehouse, pages, distinct_days(pages))
    for spec in (*REPORT_TABLES, PAGE_QUARANTINE):
        assert_same_rows(
            played(reports.start_page_ingestion).read(spec), warehouse.read(spec)
        )


def test_rejected_user_records_are_quarantined_once(played, awkward):
    quarantine_df = played(reports.start_user_totals).read(reports.USER_QUARANTINE)
    expected = (
        r for r in awkward.expected("rejected_report_records") if r["entity"] == "users"
    )
    assert_same_rows(quarantine_df.drop(*catalog.JSON_COLUMNS), expected)


def test_scores_are_correct_with_late_and_duplicate_sessions(played, awkward):
    columns = (CLIENT, "sessions", "last_session_id", *STAGES)
    latest_scores = awkward.scorer.last_scores.values()
    expected = (
        r | {"sessions": r["session_position"], "last_session_id": r[SESSION]}
        for r in latest_scores
    )
    actual_df = played(scores.start_client_scores).read(scores.LIVE_PREDICTIONS)
    assert_same_rows(actual_df.select(*columns), select_columns(expected, *columns))


def test_rejects_stored_state_from_different_weights(played, source):
    modified_network = Network.load(source.read(catalog.MODEL_WEIGHTS)).changed(
        {"fc1.bias": np.zeros(30)}
    )
    with pytest.raises(ValueError, match="other weights"):
        scores.start_client_scores(
            played(scores.start_client_scores), None, None, modified_network
        )


def test_stream_started_on_empty_directory_ingests_new_pages(
    warehouse, source, awkward, tmp_path
):
    (tmp_path / "landing").mkdir()
    landing = LandingFolder(source.spark, str(tmp_path / "landing"))
    [query] = reports.start_page_ingestion(
        warehouse, landing.stream(), every="1 second"
    )
    try:
        landing.add(source.read(catalog.REPORT_PAGES))
        query.processAllAvailable()
    finally:
        query.stop()
    ledger_df = warehouse.read(reports.RECORD_LEDGER).drop("fetched_at")
    assert_same_rows(ledger_df, awkward.expected("stream_ingest_pages"))


def append_request(feed: InputFolder, request_id: int, day: int) -> None:
    rows = [(request_id, datetime(2025, 5, day, tzinfo=UTC), "GA1.1", None, True)]
    feed.append(
        PREDICTION_REQUESTS,
        literal_frame(feed.spark, rows, PREDICTION_REQUESTS.columns),
    )


def append_hit(feed: InputFolder, hit_id: int, day: int) -> None:
    overrides = {
        "hit_id": hit_id,
        "hit_time": datetime(2025, 5, day, tzinfo=UTC),
        CLIENT: "GA1.1",
    }
    hit = dict.fromkeys(TRACKER_HITS.columns) | overrides | {"session_tag": "visit"}
    feed.append(
        TRACKER_HITS, literal_frame(feed.spark, [hit.values()], TRACKER_HITS.columns)
    )


def test_small_batch_prunes_partitions_and_uses_no_state_store(
    warehouse, tmp_path, monkeypatch
):
    feed = InputFolder(warehouse.spark, str(tmp_path / "feed"))
    original_read = Table.read
    scanned_files = set()

    def run_batch(record_id: int, day: int) -> None:
        append_request(feed, record_id, day)
        append_hit(feed, record_id, day)
        request_stream = feed.stream(PREDICTION_REQUESTS)
        read_predictions = warehouse.table(catalog.PREDICTIONS).read
        health_queries = requests.start_request_health(
            warehouse, request_stream, read_predictions
        )
        wait_for(
            [
                *health_queries,
                *reports.start_session_metrics(warehouse, feed.stream(TRACKER_HITS)),
            ]
        )

    def spy_read(table: Table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        if table is warehouse.table(table.spec) and table.spec.day:
            scanned_files.update(df.inputFiles())
        return df

    run_batch(1, day=4)
    run_batch(2, day=5)
    state_specs = [reports.SEEN_HITS, reports.SESSION_METRICS]
    state_specs += [requests.SEEN_REQUESTS, requests.HOURLY_CLIENTS]
    partition_files = {
        f
        for spec in state_specs
        for f in warehouse.read(spec, [date(2025, 5, 4)]).inputFiles()
    }
    monkeypatch.setattr(Table, "read", spy_read)
    run_batch(3, day=4)
    assert scanned_files == partition_files != set()
    assert not list(Path(warehouse.folder.path).glob("streams/*/state"))


def test_running_streams_serve_newly_written_predictions(
    warehouse, tmp_path, monkeypatch
):
    feed = InputFolder(warehouse.spark, str(tmp_path / "feed"))
    queries = []
    append_hit(feed, 1, day=4)
    append_request(feed, 1, day=4)
    monkeypatch.setattr(cli, "wait_for", queries.extend)
    cli.stream_traffic(warehouse, feed, every="1 second")
    try:
        _, health_query, *_ = queries
        health_query.processAllAvailable()
        rows = [("GA1.1", None, *[0.25] * len(STAGES))]
        predictions_df = literal_frame(feed.spark, rows, catalog.PREDICTIONS.columns)
        Warehouse(feed.spark, warehouse.folder.path).table(catalog.PREDICTIONS).upsert(
            predictions_df
        )
        append_request(feed, 2, day=5)
        # The first call may return after a file listing that started before the append.
        health_query.processAllAvailable()
        health_query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    access_log_df = warehouse.read(ACCESS_LOG).orderBy("tstamp")
    assert [row.transaction for row in access_log_df.collect()] == [-1.0, 0.25]
