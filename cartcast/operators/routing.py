"""Route each landed record to one of the seven keyed report tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.identifiers import client_id, session_id
from cartcast.functions.stages import REPORTED_STAGES
from cartcast.names import CLIENT, DAY, SESSION
from cartcast.operators.frames import latest_by_key
from cartcast.operators.pages import explode_pages
from cartcast.sources.report_types import (
    JSON_REPORT_TYPES,
    REPORT_TYPES,
    SESSION_INDEX,
    SHOPPING_STAGES,
    ReportType,
)

# Composite key shared by all seven tables. Columns that are not in a table's own key are set to ''.
RECORD_KEY = ("report_type", CLIENT, DAY, SESSION, "detail")
# Deduplication order: when records share a key, the last one is kept.
ARRIVAL_ORDER = ("fetched_at", "page_id", "row_position")

_SESSION_INDEX_TEXT = r"^[0-9]{1,9}\z"


def extract_keyed_entries(pages: DataFrame, with_json: bool = False) -> DataFrame:
    """Extract page entries with their ``RECORD_KEY``, ``attribute`` and any rejection ``reason``."""
    report_type = F.col("report_type")
    raw_client_id = F.get("dimensions", 0)
    session_tag = F.get("dimensions", 1)
    is_per_session = report_type.isin(
        [report.name for report in REPORT_TYPES if report.per_session]
    )
    entries = explode_pages(pages, with_json).withColumns(
        {
            CLIENT: client_id(raw_client_id),
            "detail": _get_dimension(lambda report: report.detail, otherwise="''"),
            "attribute": _get_dimension(
                lambda report: report.attribute, otherwise="NULL"
            ),
        }
    )
    is_incomplete = (
        raw_client_id.isNull()
        | (is_per_session & session_tag.isNull())
        | F.isnull("detail")
    )
    is_known_stage = F.col("detail").isin(*REPORTED_STAGES)
    is_valid_index = F.coalesce(
        F.col("attribute").rlike(_SESSION_INDEX_TEXT), F.lit(False)
    )
    rejection_reason = (
        F.when(
            ~report_type.isin([report.name for report in REPORT_TYPES]),
            "unknown_report_type",
        )
        .when(is_incomplete, "missing_dimension")
        .when((report_type == SHOPPING_STAGES.name) & ~is_known_stage, "foreign_stage")
        .when(
            (report_type == SESSION_INDEX.name) & ~is_valid_index, "bad_session_index"
        )
    )
    return entries.withColumns(
        {
            SESSION: F.when(is_per_session, session_id(session_tag)).otherwise(""),
            "reason": F.coalesce("reason", rejection_reason),
        }
    )


def get_latest_records(entries: DataFrame, *payload_exprs: str) -> DataFrame:
    """Return the latest valid record for each key."""
    valid_records = entries.where("reason IS NULL").selectExpr(
        *RECORD_KEY, *ARRIVAL_ORDER, *payload_exprs
    )
    return latest_by_key(valid_records, RECORD_KEY, ARRIVAL_ORDER)


def get_storable_entries(pages: DataFrame) -> DataFrame:
    """Return the latest valid record per key and all rejected entries, with the JSON to store.

    ``versions`` is the number of records that shared the key before deduplication.
    """
    stores_json = F.col("report_type").isin(
        [report.name for report in JSON_REPORT_TYPES]
    )
    payload = F.coalesce("unreadable_body", "record_json")
    entries = extract_keyed_entries(pages, with_json=True).select(
        *RECORD_KEY,
        F.expr(
            "if(reason IS NULL, NULL, struct(page_id, row_position)) AS rejected_entry"
        ),
        *ARRIVAL_ORDER,
        "attribute",
        "reason",
        F.when(stores_json, F.col("json_meta")).alias("json_meta"),
        F.when(stores_json | F.isnotnull("reason"), payload).alias("json_data"),
        F.lit(1).alias("versions"),
    )
    latest_entries = latest_by_key(
        entries, (*RECORD_KEY, "rejected_entry"), ARRIVAL_ORDER, ["versions"]
    )
    return latest_entries.drop("rejected_entry")


def table_rows(entries: DataFrame, report: ReportType) -> DataFrame:
    """Select a report's valid rows from ``get_storable_entries``, cast to its table schema."""
    source_columns = {report.detail: "detail", report.attribute: "attribute"}
    cast_exprs = (
        f"CAST({source_columns.get(name, name)} AS {data_type}) AS {name}"
        for name, data_type in report.table.columns.items()
    )
    return entries.where(
        f"report_type = '{report.name}' AND reason IS NULL"
    ).selectExpr(*cast_exprs)


def record_key_exprs(report: ReportType) -> list[str]:
    """Return SQL expressions that derive ``RECORD_KEY`` from a report's table."""
    session_expr = SESSION if report.per_session else "''"
    key_exprs = (f"'{report.name}'", CLIENT, DAY, session_expr, report.detail or "''")
    return [
        f"{expr} AS {name}" for expr, name in zip(key_exprs, RECORD_KEY, strict=True)
    ]


def _get_dimension(
    selector: Callable[[ReportType], str | None], otherwise: str
) -> Column:
    """Get the dimension that ``selector`` names for the row's report type, by request position."""
    cases = " ".join(
        f"WHEN '{report.name}' THEN get(dimensions, {report.dimensions.index(name)})"
        for report in REPORT_TYPES
        if (name := selector(report))
    )
    return F.expr(f"CASE report_type {cases} ELSE {otherwise} END")
