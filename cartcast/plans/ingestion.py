"""Load the seven report tables from landed pages or from the shop's own hit log."""

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.days import DayRange, Schedule
from cartcast.functions.json_text import serialize_header, serialize_record
from cartcast.names import DAY, SESSION
from cartcast.operators import reports
from cartcast.operators.frames import distinct_days, latest_by_key, union_all
from cartcast.operators.hit_log import VISIT_KEY, HitLog
from cartcast.operators.ordering import Ordering
from cartcast.operators.routing import get_storable_entries, table_rows
from cartcast.plans.progress import RunProgress
from cartcast.runtime import map_concurrently, materialize
from cartcast.sources import report_types
from cartcast.sources.catalog import WORK_TABLES, TableSpec, keyed_table, typed_columns
from cartcast.sources.files import written
from cartcast.sources.inputs import TableSource
from cartcast.sources.report_types import REPORT_TABLES, REPORT_TYPES, ReportType
from cartcast.sources.settings import store_intervals
from cartcast.sources.warehouse import Warehouse

# Holds rejected records and unparseable pages. The latter are stored at position 0 with their body.
PAGE_QUARANTINE = keyed_table(
    "page_quarantine",
    {"page_id": "BIGINT", "row_position": "INT"},
    {DAY: "DATE"} | typed_columns("STRING", "report_type", "reason", "content"),
    day=DAY,
)
# Reports that can produce multiple rows per table key.
FINE_GRAINED_REPORTS = (report_types.USERS, report_types.BRANDS, report_types.PRODUCTS)


def build_quarantine_rows(
    entries: DataFrame, content_column: str = "json_data"
) -> DataFrame:
    """Return the rejected page entries as ``PAGE_QUARANTINE`` rows."""
    return entries.where("reason IS NOT NULL").withColumnRenamed(
        content_column, "content"
    )


def route_entries(entries: DataFrame) -> dict[TableSpec, DataFrame]:
    """Route ``get_storable_entries`` output to the seven report tables and the quarantine table."""
    rows_by_table = {
        report.table: table_rows(entries, report) for report in REPORT_TYPES
    }
    return rows_by_table | {PAGE_QUARANTINE: build_quarantine_rows(entries)}


def ingest_pages(
    warehouse: Warehouse, pages: DataFrame, days: Collection[date]
) -> DataFrame:
    """Upsert the records that were captured on the given days into the seven report tables.

    Other days are neither read nor written. Ingestion is idempotent, so it can be rerun after any
    failure. Returns the stored entries.
    """
    entries = materialize(
        get_storable_entries(pages.where(F.col(DAY).isin(list(days))))
    )
    rows_by_table = route_entries(entries)
    map_concurrently(
        warehouse.spark,
        rows_by_table,
        lambda spec: warehouse.table(spec).upsert(rows_by_table[spec], days),
    )
    return entries


def write_merged_copy(
    warehouse: Warehouse, source: TableSource, pages: DataFrame, report: ReportType
) -> DataFrame:
    """Write ``merged_<table>``, a copy of a report's table with ``pages`` upserted into it.

    The ``origin`` column marks each row as 'stored', 'inserted' or 'replaced'. Only the days
    affected by the pages are shuffled.
    """
    spec = report.table
    report_pages = pages.where(F.col("report_type") == report.name)
    is_affected_day = F.col(DAY).isin(distinct_days(report_pages))
    existing_df = source.read(spec).selectExpr("*", "false AS is_new", "1L AS sides")
    incoming_df = table_rows(get_storable_entries(report_pages), report)
    candidates_df = existing_df.where(is_affected_day).unionByName(
        incoming_df.selectExpr("*", "true AS is_new", "1L AS sides")
    )
    upserted_df = latest_by_key(candidates_df, spec.key, ["is_new"], additive=["sides"])
    origin_expr = "CASE WHEN sides = 2 THEN 'replaced' WHEN is_new THEN 'inserted' ELSE 'stored' END"

    columns = spec.columns | {"origin": "STRING"}
    target = warehouse.table(TableSpec(f"merged_{spec.name}", columns, spec.key))
    merged_df = union_all([existing_df.where(~is_affected_day), upserted_df])
    target.overwrite(merged_df.withColumn("origin", F.expr(origin_expr)))
    return target.read()


def load_history(
    warehouse: Warehouse, pages: DataFrame, schedule: Schedule, days_per_step: int = 3
) -> None:
    """Run a full reload: store the intervals, clear the warehouse, backfill the prediction window.

    Days are ingested in batches, oldest first, and a restart resumes from the first unfinished
    day. Existing predictions and their statistics remain available during the load.
    """

    def reset_warehouse() -> None:
        store_intervals(warehouse, schedule)
        warehouse.clear((*REPORT_TABLES, PAGE_QUARANTINE, *WORK_TABLES))

    with RunProgress(warehouse, f"load {schedule}") as progress:
        progress.once("start over", reset_warehouse)
        for days in progress.pending_days(schedule.prediction_window, days_per_step):
            ingest_pages(warehouse, pages, days)


def rebuild_reports(
    warehouse: Warehouse, raw_hits: DataFrame, days: DayRange
) -> dict[ReportType, DataFrame]:
    """Overwrite the given days in all report tables with reports computed from the hit log.

    Apart from key sampling, the log is read, cleaned, deduplicated and partitioned by session only
    once for all reports. Returns each report as computed, before its rows are deduplicated on the
    table key.
    """
    cleaned_log = HitLog.clean(raw_hits, days)
    ordering = cleaned_log.session_order()
    with written(
        cleaned_log.hits_by_session(ordering, *reports.REPORTED_COLUMNS)
    ) as hits:
        log = HitLog(hits, is_distinct=True)
        compute_visit_metrics = partial(reports.site_search, with_visit_totals=True)
        visits = log.per_session(ordering, compute_visit_metrics)
        if days.first:
            # The session index spans a client's full history, so earlier days must be included.
            earlier_log = HitLog.clean(
                raw_hits, DayRange(last=days.first - timedelta(1))
            )
            visits = union_all([visits, reports.aggregate_visits(earlier_log)])
        passthrough_columns = visits.drop(
            *VISIT_KEY, SESSION, "started_at", "hits"
        ).columns
        indexed_visits = materialize(
            reports.build_session_index_report(visits, *passthrough_columns).where(
                days.covers()
            )
        )
        return _store_reports(
            warehouse, _build_all_reports(log, ordering, indexed_visits), days
        )


def _build_all_reports(
    log: HitLog, ordering: Ordering, visits: DataFrame
) -> dict[ReportType, DataFrame]:
    """Build all seven reports. ``visits`` holds each session's totals, index and search metrics."""
    session_metrics = log.per_session(ordering, reports.session_figures).drop(SESSION)
    return {
        report_types.USERS: reports.build_user_report(log),
        report_types.BRANDS: reports.build_brand_report(log),
        report_types.SESSIONS: visits.join(session_metrics, list(VISIT_KEY)),
        report_types.SHOPPING_STAGES: reports.build_stage_report(visits),
        report_types.HITS: log.per_session(ordering, reports.hit_report),
        report_types.PRODUCTS: log.per_session(ordering, reports.product_report),
        report_types.SESSION_INDEX: visits,
    }


def _store_reports(
    warehouse: Warehouse, report_dfs: dict[ReportType, DataFrame], days: DayRange
) -> dict[ReportType, DataFrame]:
    def write_report(report: ReportType) -> DataFrame:
        table = warehouse.table(report.table)
        report_df = report_dfs[report]
        if report not in FINE_GRAINED_REPORTS:
            table.overwrite(_with_json(report_df, report), days)
            return table.read(days)
        report_df = materialize(report_df)
        deduplicated_df = latest_by_key(report_df, report.table.key, report.dimensions)
        table.overwrite(_with_json(deduplicated_df, report), days)
        return report_df

    return dict(
        zip(
            report_dfs,
            map_concurrently(warehouse.spark, report_dfs, write_report),
            strict=True,
        )
    )


def _with_json(report_df: DataFrame, report: ReportType) -> DataFrame:
    """Add the serialized report header as ``json_meta`` and each record as ``json_data``."""
    header_arrays = (F.lit(names) for names in report.header.values())
    value_arrays = (
        F.expr(f"array({', '.join(f'string({column})' for column in columns)})")
        for columns in (report.dimensions, report.metrics)
    )
    return report_df.withColumns(
        {
            "json_meta": serialize_header(*header_arrays),
            "json_data": serialize_record(*value_arrays),
        }
    )
