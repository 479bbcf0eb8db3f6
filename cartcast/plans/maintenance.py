"""Table maintenance: cluster tables, split them by window, and advance the sliding window."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.days import DEFAULT_INTERVAL, DayRange, Schedule
from cartcast.names import CLIENT, DAY, SESSION_KEY
from cartcast.operators import completeness
from cartcast.operators.completeness import Features
from cartcast.operators.frames import union_all
from cartcast.runtime import map_concurrently
from cartcast.sources.catalog import (
    CLIENT_DAY_COLUMNS,
    FILTERED_SESSIONS,
    TableSpec,
    keyed_table,
)
from cartcast.sources.inputs import TableSource
from cartcast.sources.report_types import REPORT_TABLES
from cartcast.sources.warehouse import Table, Warehouse

# Sliding window state. Each row depends only on its own day, so advancing the window never
# rewrites intermediate days. Joining the two tables yields the complete sessions.
WINDOW_SESSIONS = replace(FILTERED_SESSIONS, name="window_sessions", day=DAY)
WINDOW_VISITORS = keyed_table("window_visitors", CLIENT_DAY_COLUMNS, {}, day=DAY)


def cluster_by_client(
    warehouse: Warehouse, source: TableSource, spec: TableSpec
) -> Table:
    """Rewrite a report table as ``<name>_by_client``, in its declared sort order across all days.

    Files cover consecutive ranges of the sort key. Lookups can skip most files using their
    statistics, and a hot client key simply spans several files.
    """
    target = warehouse.table(replace(spec, name=f"{spec.name}_by_client", day=None))
    target.overwrite(source.read(spec))
    return target


def get_window_table_spec(spec: TableSpec, window_name: str) -> TableSpec:
    """Return the table spec for a report's 'training' or 'prediction' window."""
    return replace(spec, name=f"{window_name}_{spec.name}", day=None, order=())


def split_reports(
    warehouse: Warehouse, source: TableSource, schedule: Schedule
) -> None:
    """Copy each report's training and prediction rows to separate tables, without a shuffle."""

    def copy_window(table_window: tuple[TableSpec, str]) -> None:
        spec, window_name = table_window
        window_df = source.read(spec, schedule.windows[window_name])
        warehouse.table(get_window_table_spec(spec, window_name)).overwrite(window_df)

    map_concurrently(
        warehouse.spark, product(REPORT_TABLES, schedule.windows), copy_window
    )


def build_window(
    warehouse: Warehouse,
    source: TableSource,
    last_day: date,
    interval: int = DEFAULT_INTERVAL,
) -> None:
    """Store the state of the window ending on ``last_day`` and starting ``interval`` days earlier."""
    days = DayRange(last_day - timedelta(interval), last_day)
    _store_window(warehouse, source, added=days, kept=days)


def slide_window(
    warehouse: Warehouse,
    source: TableSource,
    new_day: date,
    interval: int = DEFAULT_INTERVAL,
) -> None:
    """Add one day to the stored window and drop expired days.

    Only the new day's reports are read. That day's partition is overwritten, so the operation is
    idempotent across reruns and restarts.
    """
    retained_days = DayRange(new_day - timedelta(interval))
    _store_window(
        warehouse, source, added=DayRange(new_day, new_day), kept=retained_days
    )


def _store_window(
    warehouse: Warehouse, source: TableSource, added: DayRange, kept: DayRange
) -> None:
    features = Features.parsed(source, added)
    rows_by_table = {
        WINDOW_SESSIONS: completeness.get_sessions_with_hits(features),
        WINDOW_VISITORS: features.users,
    }

    def overwrite_partitions(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        days_to_replace = {
            day for day in table.days() if day in added or day not in kept
        }
        table.overwrite(rows_by_table[spec], days_to_replace)

    map_concurrently(warehouse.spark, rows_by_table, overwrite_partitions)


def read_window_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the complete sessions in the stored window."""
    sessions = warehouse.read(WINDOW_SESSIONS)
    visitors = warehouse.read(WINDOW_VISITORS)
    return completeness.filter_by_clients(sessions, visitors)


def diff_windows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two window snapshots and return each client's session counts and change type."""
    combined_df = union_all(
        [
            before_df.selectExpr(*SESSION_KEY, "1 AS before"),
            after_df.selectExpr(*SESSION_KEY, "1 AS after"),
        ]
    )
    sessions_by_client = (
        combined_df.groupBy(*SESSION_KEY)
        .agg(F.count("before").alias("before"), F.count("after").alias("after"))
        .groupBy(CLIENT)
    )
    return sessions_by_client.agg(
        F.sum("before").alias("sessions_before"),
        F.sum("after").alias("sessions_after"),
        F.expr("""CASE WHEN sum(before) = 0 THEN 'added'
                       WHEN sum(after) = 0 THEN 'removed'
                       WHEN bool_or(before != after) THEN 'changed'
                       ELSE 'same' END AS change"""),
    )
