"""Tests for the jobs that load the report tables, including failure recovery and idempotency."""

import json
from datetime import date
from functools import partial

import pyarrow.parquet as pq

from cartcast.days import ALL_DAYS, DayRange
from cartcast.names import CLIENT, DAY, MINUTE, SESSION, SESSION_KEY
from cartcast.operators import parsing
from cartcast.operators.frames import literal_frame, union_all
from cartcast.operators.routing import RECORD_KEY, record_key_exprs
from cartcast.plans import ingestion, maintenance, requests
from cartcast.queries.defaults import INITIAL_LOAD_SCHEDULE
from cartcast.sources import catalog
from cartcast.sources.inputs import LandingFolder
from cartcast.sources.report_types import REPORT_TABLES, REPORT_TYPES
from cartcast.sources.settings import load_schedule
from tests.support.brute_force import select_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import FaultInjectingWarehouse, run_until_done

SALE_DAY = date(2025, 4, 30)


def collect_all_reports(tables, days=ALL_DAYS):
    def read_with_record_key(report):
        payload_columns = (
            name for name in report.table.columns if name not in report.table.key
        )
        return tables.read(report.table, days).selectExpr(
            *record_key_exprs(report), *payload_columns
        )

    return collect_rows(union_all(map(read_with_record_key, REPORT_TYPES)))


def index_by_record_key(rows):
    return {tuple(row[name] for name in RECORD_KEY): row for row in rows}


def read_rows_per_file(df):
    return [
        pq.read_table(path.removeprefix("file:")).to_pylist()
        for path in df.inputFiles()
    ]


def test_pages_round_trip_through_landing_folder(source, tmp_path):
    landing = LandingFolder(source.spark, str(tmp_path))
    landing.add(source.read(catalog.REPORT_PAGES))
    assert_same_rows(landing.read(), source.read(catalog.REPORT_PAGES))


def test_retried_daily_ingestion_upserts_or_quarantines_every_record(
    warehouse, source, awkward
):
    warehouse.copy_from(source, REPORT_TABLES)
    faulty_warehouse = FaultInjectingWarehouse(warehouse, [catalog.HIT_REPORTS])
    pages_df = source.read(catalog.REPORT_PAGES)
    assert (
        run_until_done(
            lambda: ingestion.ingest_pages(faulty_warehouse, pages_df, [SALE_DAY])
        )
        == 1
    )

    records = {
        (r["page_id"], r["row_position"]): r
        for r in awkward.expected("read_report_pages")
    }
    routed = index_by_record_key(
        r for r in awkward.expected("stream_ingest_pages") if r[DAY] == SALE_DAY
    )
    for other_days in (DayRange(last=date(2025, 4, 29)), DayRange(date(2025, 5, 1))):
        assert_same_rows(
            collect_all_reports(warehouse, other_days),
            collect_all_reports(source, other_days),
        )
    day_range = DayRange(SALE_DAY, SALE_DAY)
    before = index_by_record_key(collect_all_reports(source, day_range))
    after = collect_all_reports(warehouse, day_range)
    assert len(after) == len(before | routed)
    for key, row in index_by_record_key(after).items():
        if key not in routed:
            assert row == before[key]
        elif row["json_data"]:
            expected = records[routed[key]["page_id"], routed[key]["row_position"]]
            assert json.loads(row["json_data"])["dimensions"] == expected["dimensions"]
            assert (
                json.loads(row["json_meta"]).get("metrics") == expected["metric_names"]
            )

    quarantined = collect_rows(warehouse.read(ingestion.PAGE_QUARANTINE))
    rejected_count = sum(row["row_position"] > 0 for row in quarantined)
    accepted_count = sum(row["versions"] for row in routed.values())
    assert rejected_count + accepted_count == sum(
        record[DAY] == SALE_DAY for record in records.values()
    )
    bodies = {
        page["page_id"]: page["body"] for page in awkward.sql("FROM report_pages")
    }
    for row in quarantined:
        if row["row_position"] == 0:
            assert row["content"] == bodies[row["page_id"]]
        elif expected := records[row["page_id"], row["row_position"]]["dimensions"]:
            assert json.loads(row["content"])["dimensions"] == expected
    assert {row["reason"] for row in quarantined} >= {
        "unreadable_body",
        "unknown_report_type",
        "missing_dimension",
        "foreign_stage",
        "bad_session_index",
    }


def test_reload_truncates_tables_once_and_resumes_unfinished_days(
    warehouse, source, awkward
):
    warehouse.copy_from(source, REPORT_TABLES)
    pages_df = source.read(catalog.REPORT_PAGES)
    faulty_warehouse = FaultInjectingWarehouse(
        warehouse, [catalog.HIT_REPORTS], spared_writes=1
    )
    load = partial(
        ingestion.load_history,
        faulty_warehouse,
        pages_df,
        INITIAL_LOAD_SCHEDULE,
        days_per_step=3,
    )

    assert run_until_done(load) == 1

    assert (
        faulty_warehouse.written.count("hit_reports") == 3
    ), "only the second of two steps is repeated"
    days = INITIAL_LOAD_SCHEDULE.prediction_window
    expected = (
        row for row in awkward.expected("route_report_records") if row[DAY] in days
    )
    assert_same_rows(
        select_columns(collect_all_reports(warehouse), *RECORD_KEY),
        select_columns(expected, *RECORD_KEY),
    )
    assert (
        load_schedule(warehouse, INITIAL_LOAD_SCHEDULE.run_day) == INITIAL_LOAD_SCHEDULE
    )


def test_reports_rebuilt_from_hits_parse_to_expected_values(warehouse, source, awkward):
    warehouse.copy_from(source, REPORT_TABLES)
    days = DayRange(date(2025, 5, 1), date(2025, 5, 5))
    earlier_days = DayRange(last=SALE_DAY)
    ingestion.rebuild_reports(warehouse, source.read(catalog.TRACKER_HITS), days)

    def get_expected_rows(name):
        return [row for row in awkward.expected(name) if row[DAY] in days]

    rebuilt_days = DayRange(days.first)
    reject_dfs = (
        parsing.parse_rejects(warehouse, entity, rebuilt_days)
        for entity in parsing.ENTITIES
    )
    assert union_all(reject_dfs).isEmpty()
    assert_same_rows(
        collect_all_reports(warehouse, earlier_days),
        collect_all_reports(source, earlier_days),
    )
    sessions = collect_rows(
        parsing.parse_features(warehouse, parsing.SESSIONS, rebuilt_days)
    )
    for name in ("report_sessions", "report_site_search", "report_session_index"):
        measures = get_expected_rows(name)[0].keys() & set(catalog.SESSION_MEASURES)
        expected = (
            row | {m: float(row[m]) for m in measures}
            for row in get_expected_rows(name)
        )
        columns = (*SESSION_KEY, *measures)
        assert_same_rows(
            select_columns(sessions, *columns),
            select_columns(expected, *columns),
            tolerance=1e-6,
        )

    sorted_users = sorted(
        get_expected_rows("report_users"), key=lambda row: list(row.values())
    )
    deduplicated_users = {(row[CLIENT], row[DAY]): row for row in sorted_users}.values()
    columns = (CLIENT, DAY, "device_category", "browser")
    users_df = parsing.parse_features(warehouse, parsing.USERS, rebuilt_days)
    assert_same_rows(
        users_df.select(*columns), select_columns(deduplicated_users, *columns)
    )


def test_clustered_files_are_sorted_by_client_then_descending_day(warehouse, source):
    clustered_df = maintenance.cluster_by_client(
        warehouse, source, catalog.HIT_REPORTS
    ).read()
    assert_same_rows(clustered_df, source.read(catalog.HIT_REPORTS))
    for rows in read_rows_per_file(clustered_df):
        keys = [
            (row[CLIENT], -row[DAY].toordinal(), row[SESSION], row[MINUTE])
            for row in rows
        ]
        assert keys == sorted(keys)


def test_overlapping_request_logs_are_deduplicated(warehouse, source, awkward):
    requests_df = source.read(catalog.PREDICTION_REQUESTS)
    for predicate in ("request_id < 300", "request_id >= 200"):
        requests.serve_requests(
            warehouse, requests_df.where(predicate), source.read(catalog.PREDICTIONS)
        )
    log_df, responses_df = map(
        warehouse.read, (requests.ACCESS_LOG, requests.RESPONSES)
    )
    assert_same_rows(log_df.drop("request_day"), awkward.expected("build_access_log"))
    assert_same_rows(
        responses_df.drop("request_day"), awkward.expected("serve_prediction_requests")
    )
    for rows in read_rows_per_file(log_df):
        for client in {row[CLIENT] for row in rows}:
            timestamps = [row["tstamp"] for row in rows if row[CLIENT] == client]
            assert timestamps == sorted(timestamps, reverse=True)


def test_ingestion_preserves_undeclared_json_fields(warehouse):
    record = {
        "dimensions": ["GA1.1"],
        "metrics": [{"values": ["1"], "unit": "€"}],
        "new": [None],
    }
    body = json.dumps({"reports": [{"data": {"rows": [record, {"lost": True}]}}]})
    page_fields = {"page_id": 1, "report_type": "users", DAY: SALE_DAY, "body": body}
    page = dict.fromkeys(catalog.REPORT_PAGES.columns) | page_fields
    pages_df = literal_frame(
        warehouse.spark, [page.values()], catalog.REPORT_PAGES.columns
    )
    ingestion.ingest_pages(warehouse, pages_df, [SALE_DAY])
    assert json.loads(warehouse.read(catalog.USER_REPORTS).first().json_data) == record
    assert json.loads(warehouse.read(ingestion.PAGE_QUARANTINE).first().content) == {
        "lost": True
    }
