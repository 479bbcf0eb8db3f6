"""Control totals for auditing a job, computed from its output tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.stages import PURCHASE
from cartcast.names import CLIENT, DAY, MINUTE, SESSION, SESSION_KEY
from cartcast.operators import parsing
from cartcast.operators.frames import get_day_range, union_all
from cartcast.operators.routing import RECORD_KEY, record_key_exprs
from cartcast.operators.vectors import STAGE_CATEGORIES
from cartcast.plans.run_folders import RunFolders
from cartcast.plans.stages import RECORD_QUARANTINE
from cartcast.sources import catalog
from cartcast.sources.inputs import TableSource
from cartcast.sources.report_types import REPORT_TYPES, ReportType
from cartcast.sources.warehouse import Warehouse

# The measure that is summed as the control total of each feature table.
CONTROL_MEASURES = {
    parsing.USERS: "revenue_per_user",
    parsing.SESSIONS: "transaction_revenue",
    parsing.HITS: "time_on_page",
    parsing.PRODUCTS: "item_revenue",
}


def summarize_stored_days(tables: TableSource) -> DataFrame:
    """Count rows, clients and sessions per report and capture day."""

    def select_keys(report: ReportType) -> DataFrame:
        session_expr = (
            f"{SESSION if report.per_session else 'string(NULL)'} AS {SESSION}"
        )
        return _select_with_report_type(
            report, tables.read(report.table), CLIENT, session_expr
        )

    return (
        union_all(map(select_keys, REPORT_TYPES))
        .groupBy("report_type", DAY, CLIENT)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct(SESSION).alias("sessions"),
        )
        .groupBy("report_type", DAY)
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.count("*").alias("clients"),
            F.sum("sessions").alias("sessions"),
        )
    )


def summarize_ingested_days(
    before: TableSource, entries: DataFrame, after: TableSource
) -> DataFrame:
    """Count the keys that an ingestion inserted, replaced and left untouched, per report and day.

    Keys are joined only for the ingested days; row counts are sufficient for all other days.
    """
    days = get_day_range(entries)
    existing_keys = union_all(
        before.read(r.table, days).selectExpr(*record_key_exprs(r))
        for r in REPORT_TYPES
    )
    incoming_keys = entries.where("reason IS NULL").selectExpr(*RECORD_KEY)
    matched_keys = incoming_keys.join(existing_keys, list(RECORD_KEY), "left_semi")
    combined = union_all(
        [
            incoming_keys.selectExpr("report_type", DAY, "1 AS incoming"),
            matched_keys.selectExpr("report_type", DAY, "1 AS matched"),
            union_all(
                _select_with_report_type(r, after.read(r.table), CLIENT)
                for r in REPORT_TYPES
            ),
        ]
    )
    return combined.groupBy("report_type", DAY).agg(
        F.expr("count(incoming) - count(matched) AS inserted"),
        F.expr("count(matched) AS replaced"),
        F.expr(f"count({CLIENT}) - count(incoming) AS untouched"),
        F.expr(f"count(DISTINCT {CLIENT}) AS clients"),
    )


def summarize_rebuilt_days(
    computed_reports: Mapping[ReportType, DataFrame], tables: TableSource
) -> DataFrame:
    """Count computed rows, stored rows and stored clients per report and day."""
    combined = union_all(
        [
            union_all(
                _select_with_report_type(r, computed_reports[r], "1 AS computed")
                for r in computed_reports
            ),
            union_all(
                _select_with_report_type(r, tables.read(r.table), CLIENT)
                for r in computed_reports
            ),
        ]
    )
    return combined.groupBy("report_type", DAY).agg(
        F.count("computed").alias("report_rows"),
        F.count(CLIENT).alias("stored_rows"),
        F.count_distinct(CLIENT).alias("clients"),
    )


def summarize_parsed_days(warehouse: Warehouse) -> DataFrame:
    """Count accepted and rejected records and sum the control measure, per entity and day."""
    accepted = union_all(
        warehouse.read(entity.features).selectExpr(
            f"'{entity.name}' AS entity", DAY, f"{measure} AS amount"
        )
        for entity, measure in CONTROL_MEASURES.items()
    )
    rejected = warehouse.read(RECORD_QUARANTINE).select("entity", DAY, "reason")
    return (
        union_all([accepted, rejected])
        .groupBy("entity", DAY)
        .agg(
            F.count("amount").alias("accepted"),
            F.count("reason").alias("rejected"),
            F.expr("coalesce(sum(amount), 0D) AS amount"),
        )
    )


def summarize_filtered_clients(folders: RunFolders) -> DataFrame:
    """Count the sessions, purchases and hits retained by the filter stage, per complete client."""
    users, sessions, hits, stages = map(folders.read, RunFolders.TABLES)
    hits_per_minute = hits.groupBy(*SESSION_KEY, MINUTE).count()
    combined = union_all(
        [
            sessions.select(CLIENT, SESSION),
            stages.select(CLIENT, "shopping_stage"),
            hits_per_minute.select(CLIENT, "count"),
        ]
    )
    counts = combined.groupBy(CLIENT).agg(
        F.count(SESSION).alias("sessions"),
        F.count_if(F.col("shopping_stage") == PURCHASE).alias("buying_sessions"),
        F.sum("count").alias("hit_rows"),
        F.count("count").alias("hit_minutes"),
    )
    return users.select(CLIENT, "session_count", "mobile_device_branding").join(
        counts, CLIENT
    )


def _select_with_report_type(
    report: ReportType, df: DataFrame, *columns: str
) -> DataFrame:
    return df.selectExpr(f"'{report.name}' AS report_type", DAY, *columns)


def summarize_packed_histories(warehouse: Warehouse) -> DataFrame:
    """Return ``hit_rows`` and the last ``stage_name`` for each client in the inference table."""
    last_stage_expr = "int(array_position(element_at(shopping_stages, -1), 1D))"
    return (
        warehouse.read(catalog.INFERENCE_DATA)
        .groupBy(CLIENT)
        .agg(
            F.expr(
                "sum(aggregate(sessions_hits_count, 0L, (sum, n) -> sum + n)) AS hit_rows"
            ),
            F.expr(f"max_by({last_stage_expr}, first_position) AS stage"),
        )
        .withColumn(
            "stage_name", F.element_at(F.lit(list(STAGE_CATEGORIES)), F.col("stage"))
        )
        .drop("stage")
    )


def summarize_history_sizes(warehouse: Warehouse) -> DataFrame:
    """Return each client's session count, hit row count and last session in the last nightly run."""
    sessions_by_client = warehouse.read(catalog.FILTERED_SESSIONS).groupBy(CLIENT)
    return (
        sessions_by_client.agg(
            F.count("*").alias("sessions"), F.max(SESSION).alias("last_session_id")
        )
        .join(summarize_packed_histories(warehouse), CLIENT)
        .select(CLIENT, "sessions", "hit_rows", "last_session_id")
    )
