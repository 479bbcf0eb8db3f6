"""Data quality checks for reports: completeness, reconciliation and restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.days import DayRange
from cartcast.functions.json_text import parse_header_names, parse_record_values
from cartcast.names import CLIENT, DAY, MINUTE, SESSION_KEY
from cartcast.operators import parsing
from cartcast.operators.frames import (
    get_day_range,
    with_pushdown_barrier,
    fill_missing_combinations,
    union_all,
)
from cartcast.operators.pages import audit_pulls
from cartcast.operators.routing import (
    RECORD_KEY,
    extract_keyed_entries,
    get_latest_records,
    record_key_exprs,
)
from cartcast.sources import catalog
from cartcast.sources.inputs import TableSource
from cartcast.sources.report_types import JSON_REPORT_TYPES, REPORT_TYPES

REVENUE_TOLERANCE = 0.01


def find_restatements(pages: DataFrame, source: TableSource) -> DataFrame:
    """Find fields of stored records whose string values would change if these pages were ingested."""
    json_pages = pages.where(
        F.col("report_type").isin([r.name for r in JSON_REPORT_TYPES])
    )
    entries = extract_keyed_entries(json_pages).withColumns(
        {
            "new_names": F.concat("dimension_names", "metric_names"),
            "new_texts": F.concat("dimensions", "metric_values"),
        }
    )
    days = get_day_range(json_pages)
    stored_records = union_all(
        source.read(report.table, days).selectExpr(
            *record_key_exprs(report), *catalog.JSON_COLUMNS
        )
        for report in JSON_REPORT_TYPES
    )
    matched_records = with_pushdown_barrier(
        get_latest_records(entries, "new_names", "new_texts").join(
            stored_records, list(RECORD_KEY)
        ),
        old_names=parse_header_names("json_meta"),
        old_texts=parse_record_values("json_data"),
    )
    versions = ("old", "new")
    field_value_exprs = (
        f"filter({version}_texts, (text, place) -> get({version}_names, place) = field_name) AS {version}"
        for version in versions
    )
    return (
        matched_records.withColumn(
            "field_name", F.explode(F.array_intersect("old_names", "new_names"))
        )
        .selectExpr(*RECORD_KEY, "field_name", *field_value_exprs)
        .selectExpr(
            "*",
            *(
                f"try_element_at({version}, -1) AS {version}_value"
                for version in versions
            ),
        )
        .where(
            "old_value IS DISTINCT FROM new_value AND array_size(old) * array_size(new) > 0"
        )
        .drop(*versions)
    )


def find_missing_pulls(pages: DataFrame) -> DataFrame:
    """Find (report type, day) pairs with no complete pull, within the landed pages' date range."""
    grouped_pulls = audit_pulls(pages).groupBy("report_type", DAY)
    pull_stats = grouped_pulls.agg(
        F.count("*").alias("attempts"),
        F.max("records").alias("most_records"),
        F.expr("count_if(status IN ('complete', 'empty')) AS whole"),
    )
    landed_days = get_day_range(pages)
    expected_keys = {
        "report_type": [r.name for r in REPORT_TYPES],
        DAY: landed_days if landed_days.first else [],
    }
    filled_stats = fill_missing_combinations(
        pull_stats, expected_keys, zeros=["attempts", "most_records", "whole"]
    )
    return filled_stats.where("whole = 0").drop("whole")


def compute_product_join_coverage(products: DataFrame, hits: DataFrame) -> DataFrame:
    """Aggregate daily product rows and sales by whether they join to a hit on session and minute."""
    outcome_sql = f"""CASE WHEN {MINUTE} IS NULL THEN 'no_minute'
                       WHEN time_on_page IS NULL THEN 'no_hit'
                       ELSE 'matched' END AS outcome"""
    return (
        products.join(hits, [*SESSION_KEY, MINUTE], "left")
        .groupBy(DAY, F.expr(outcome_sql))
        .agg(
            F.count("*").alias("product_rows"),
            F.sum("item_quantity").alias("units"),
            F.sum("item_revenue").alias("revenue"),
        )
    )


def compute_session_coverage(source: TableSource, days: DayRange) -> DataFrame:
    """Count daily sessions that reach the model, and excluded sessions by their first failed check."""

    def read_validity_flags(entity: parsing.Entity, flag_name: str) -> DataFrame:
        validated = parsing.validate_records(
            source.read(entity.report.table, days), entity
        )
        return validated.selectExpr(*SESSION_KEY, f"reason IS NULL AS {flag_name}")

    def read_presence_flags(table: catalog.TableSpec, flag_name: str) -> DataFrame:
        return source.read(table, days).selectExpr(*SESSION_KEY, f"true AS {flag_name}")

    flag_dfs = {
        "session": read_validity_flags(parsing.SESSIONS, "session"),
        "index": read_presence_flags(catalog.SESSION_INDEXES, "index"),
        "hits": read_validity_flags(parsing.HITS, "hits"),
        "stages": read_presence_flags(catalog.STAGE_REPORTS, "stages"),
    }
    exclusion_reason = F.coalesce(
        *(F.expr(f"if(bool_or({flag}), NULL, 'no_{flag}')") for flag in flag_dfs)
    )
    client_days = (
        union_all(flag_dfs.values())
        .groupBy(*SESSION_KEY)
        .agg(exclusion_reason.alias("lacks"))
        .groupBy(CLIENT, DAY, "lacks")
        .count()
    )
    client_statuses = (
        parsing.parse_features(source, parsing.USERS, days)
        .groupBy(CLIENT)
        .agg(
            F.expr(
                f"if(min_by(browser, {DAY}) IS NULL, 'no_browser', 'kept') AS standing"
            )
        )
    )
    return (
        client_days.join(client_statuses, CLIENT, "left")
        .groupBy(
            DAY, F.coalesce("lacks", "standing", F.lit("no_user")).alias("outcome")
        )
        .agg(F.sum("count").alias("sessions"), F.count("*").alias("clients"))
    )


def find_revenue_mismatches(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find (client, day) pairs whose user-level revenue or transactions differ from session totals."""
    user_metrics = users.withColumnsRenamed(
        {
            "revenue_per_user": "user_revenue",
            "transactions_per_user": "user_transactions",
        }
    )
    session_metrics = sessions.withColumnsRenamed(
        {
            "transaction_revenue": "session_revenue",
            "transactions": "session_transactions",
        }
    )
    metric_columns = (
        "user_revenue",
        "session_revenue",
        "user_transactions",
        "session_transactions",
    )
    issue_sql = f"""CASE
        WHEN user_revenue IS NULL THEN 'no_user_row'
        WHEN session_revenue IS NULL THEN 'no_sessions'
        WHEN user_transactions != session_transactions THEN 'transactions'
        WHEN abs(user_revenue - session_revenue) > {REVENUE_TOLERANCE}D THEN 'revenue'
    END AS issue"""
    return (
        union_all([user_metrics, session_metrics])
        .groupBy(CLIENT, DAY)
        .agg(*(F.sum(column).alias(column) for column in metric_columns))
        .selectExpr(CLIENT, DAY, issue_sql, *metric_columns)
        .where("issue IS NOT NULL")
    )
