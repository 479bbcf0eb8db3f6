"""Streaming queries over landed pages, stored reports and raw hits."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.days import DayRange
from cartcast.functions.stages import stage_bit, stage_label
from cartcast.names import CLIENT, DAY, SESSION_KEY
from cartcast.operators import parsing
from cartcast.operators.completeness import build_stage_labels, user_aggregates
from cartcast.operators.frames import distinct_days, splittable_join, union_all
from cartcast.operators.hit_log import HIT_ORDER, HitLog, with_session_id
from cartcast.operators.routing import ARRIVAL_ORDER, RECORD_KEY, get_storable_entries
from cartcast.plans.ingestion import route_entries
from cartcast.plans.stages import RECORD_QUARANTINE
from cartcast.runtime import map_concurrently, materialize
from cartcast.sources import catalog
from cartcast.sources.catalog import (
    CLIENT_COLUMN,
    SESSION_COLUMNS,
    TableSpec,
    keyed_table,
    typed_columns,
)
from cartcast.sources.warehouse import Warehouse
from cartcast.streaming.runner import start_stream, start_upserts

# Tracks the current record and the number of versions received for each report table key.
RECORD_LEDGER = keyed_table(
    "record_ledger",
    {"report_type": "STRING"} | SESSION_COLUMNS | {"detail": "STRING"},
    {
        "fetched_at": "TIMESTAMP",
        "page_id": "BIGINT",
        "row_position": "INT",
        "attribute": "STRING",
        "versions": "BIGINT",
    },
    day=DAY,
)
USER_TOTALS = keyed_table(
    "live_user_totals",
    CLIENT_COLUMN,
    {"days": "BIGINT", "last_day": "DATE"}
    | typed_columns("STRING", "device_category", "browser")
    | typed_columns("DOUBLE", "revenue_per_user", "transactions_per_user"),
)
USER_QUARANTINE = replace(RECORD_QUARANTINE, name="live_user_quarantine")
SESSION_LABELS = keyed_table(
    "live_session_labels", SESSION_COLUMNS, {"stage_name": "STRING"}, day=DAY
)
STAGE_COUNTS = keyed_table(
    "live_stage_counts", {DAY: "DATE", "stage_name": "STRING"}, {"sessions": "BIGINT"}
)
# Tables a session must appear in to be ready, in ``start_ready_sessions`` argument order.
SESSION_REPORT_TABLES = (
    catalog.SESSION_REPORTS,
    catalog.HIT_REPORTS,
    catalog.SESSION_INDEXES,
    catalog.STAGE_REPORTS,
)
READY_SESSIONS = keyed_table(
    "live_ready_sessions",
    SESSION_COLUMNS,
    {
        "session_index": "INT",
        "session_duration": "DOUBLE",
        "hit_minutes": "BIGINT",
        "shopping_stage": "STRING",
    },
    day=DAY,
)
# Intermediate aggregates stored with a session's metrics so that later hits can be merged in.
SESSION_AGGREGATE_COLUMNS = {
    "revenue_cents": "DOUBLE",
    "last_view": "STRUCT<hit_time: TIMESTAMP, hit_id: BIGINT, page_path: STRING>",
}
SEEN_HITS = keyed_table("live_seen_hits", {"hit_id": "BIGINT"}, {DAY: "DATE"}, day=DAY)
SESSION_METRICS = keyed_table(
    "live_session_metrics",
    SESSION_COLUMNS,
    typed_columns("TIMESTAMP", "started_at", "ended_at")
    | typed_columns("BIGINT", "hits", "pageviews", "transactions")
    | {"transaction_revenue": "DOUBLE", "exit_page": "STRING"}
    | SESSION_AGGREGATE_COLUMNS,
    day=DAY,
)


def start_page_ingestion(
    warehouse: Warehouse, pages: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert valid records from incoming pages into the report tables and quarantine the rest.

    The ledger prevents a late-arriving page from overwriting a newer record. It is a table rather
    than streaming state, so each batch reads only the date partitions it touches.
    """
    name = "page_ingestion"
    ledger = warehouse.table(RECORD_LEDGER)
    version_expr = f"struct({', '.join(ARRIVAL_ORDER)}, attribute)"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing = ledger.read(distinct_days(batch)).selectExpr(
            *RECORD_KEY, f"{version_expr} AS stored", "versions AS stored_versions"
        )
        entries = materialize(
            splittable_join(get_storable_entries(batch), existing, RECORD_KEY, "left")
        )
        rows_by_table = route_entries(
            entries.where(f"reason IS NOT NULL OR nvl({version_expr} > stored, true)")
        )

        def upsert_table(spec: TableSpec) -> None:
            warehouse.table(spec).upsert_batch(rows_by_table[spec], name, batch_id)

        map_concurrently(warehouse.spark, rows_by_table, upsert_table)
        # Update the ledger last so that a replayed batch is compared against the same ledger state.
        latest = entries.where("reason IS NULL").selectExpr(
            *RECORD_KEY,
            f"greatest({version_expr}, stored) AS latest",
            "versions + nvl(stored_versions, 0) AS versions",
        )
        ledger.upsert_batch(latest.select("*", "latest.*"), name, batch_id)

    return [start_stream(pages, warehouse, name, process_batch, every)]


def start_user_totals(
    warehouse: Warehouse,
    user_reports: DataFrame,
    days: DayRange,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain per-client totals from user reports and quarantine invalid records."""
    validated = parsing.validate_records(
        user_reports.where(days.covers()), parsing.USERS
    )
    totals = (
        parsing.get_valid_records(validated, parsing.USERS)
        .groupBy(CLIENT)
        .agg(
            F.count("*").alias("days"), F.max(DAY).alias("last_day"), *user_aggregates()
        )
    )
    rejected = parsing.get_rejected_records(
        parsing.with_error_details(validated, parsing.USERS), parsing.USERS
    )
    return [
        start_upserts(totals, warehouse, USER_TOTALS, every),
        start_upserts(rejected, warehouse, USER_QUARANTINE, every),
    ]


def start_stage_counts(
    warehouse: Warehouse, stages: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain session counts per day and label, allowing late stages to change a session's label.

    The state is one bitmask per session. Each batch relabels its sessions and recomputes the
    counts for the affected days.
    """
    labels = warehouse.table(SESSION_LABELS)
    counts = warehouse.table(STAGE_COUNTS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        days = labels.upsert_batch(batch, STAGE_COUNTS.name, batch_id)
        new_counts = (
            labels.read(days)
            .groupBy(*STAGE_COUNTS.key)
            .agg(F.count("*").alias("sessions"))
        )
        counts.overwrite(
            counts.read().where(~F.col(DAY).isin(days)).unionByName(new_counts)
        )

    return [
        start_stream(
            build_stage_labels(stages),
            warehouse,
            STAGE_COUNTS.name,
            process_batch,
            every,
        )
    ]


def start_ready_sessions(
    warehouse: Warehouse,
    session_reports: DataFrame,
    hit_reports: DataFrame,
    indexes: DataFrame,
    stages: DataFrame,
    days: DayRange,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Emit each session once it has appeared in all four streams, and keep it up to date.

    A single aggregation over the union of the streams keeps four values of state per session,
    whereas chained stream-stream joins would buffer every row from every input.
    """

    def parse_reports(reports: DataFrame, entity: parsing.Entity) -> DataFrame:
        return parsing.get_valid_records(
            parsing.validate_records(reports, entity), entity
        )

    session_records = union_all(
        [
            parse_reports(session_reports, parsing.SESSIONS).select(
                *SESSION_KEY, "session_duration"
            ),
            parse_reports(hit_reports, parsing.HITS).select(
                *SESSION_KEY, F.lit(1).alias("hit")
            ),
            indexes,
            stages.select(*SESSION_KEY, stage_bit().alias("stage")),
        ]
    )
    sessions = (
        session_records.where(days.covers())
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("session_index").alias("session_index"),
            F.max("session_duration").alias("session_duration"),
            F.sum("hit").alias("hit_minutes"),
            F.bit_or("stage").alias("mask"),
        )
    )
    ready_sessions = sessions.dropna().withColumn("shopping_stage", stage_label("mask"))
    return [start_upserts(ready_sessions, warehouse, READY_SESSIONS, every)]


def start_session_metrics(
    warehouse: Warehouse, raw_hits: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain per-session metrics from the hit log, counting each hit exactly once.

    Each batch merges its new hits into the stored session metrics. Deduplication uses a table of
    seen ids rather than streaming state, so arbitrarily late hits are handled while each batch
    reads only the date partitions it touches.
    """
    name = SESSION_METRICS.name
    metrics = warehouse.table(SESSION_METRICS)
    seen_hits = warehouse.table(SEEN_HITS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        hit_log = HitLog.clean(batch)
        days = distinct_days(hit_log.delivered)
        hits = hit_log.hits(
            "hit_time", "page_path", "is_pageview", "is_purchase", "revenue_cents"
        )
        new_hits = materialize(
            with_session_id(hits.join(seen_hits.read(days), "hit_id", "left_anti"))
        )
        increments = new_hits.selectExpr(
            *SESSION_KEY,
            "hit_time AS started_at",
            "hit_time AS ended_at",
            "1 AS hits",
            "int(is_pageview) AS pageviews",
            "int(is_purchase) AS transactions",
            "revenue_cents",
            f"if(is_pageview, struct({', '.join(HIT_ORDER)}, page_path), NULL) AS last_view",
        )
        existing = metrics.read(days, matching=new_hits.select(*SESSION_KEY).distinct())
        sums = (
            F.sum(c).alias(c)
            for c in ("hits", "pageviews", "transactions", "revenue_cents")
        )
        time_bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
            "ended_at"
        )
        sessions = (
            union_all([existing, increments])
            .groupBy(*SESSION_KEY)
            .agg(*time_bounds, *sums, F.max("last_view").alias("last_view"))
            .withColumn("transaction_revenue", F.col("revenue_cents") / 100)
            .withColumn("exit_page", F.col("last_view.page_path"))
        )
        # Write the metrics first: a replay skips hits that are already marked as seen.
        metrics.upsert_batch(sessions, name, batch_id)
        seen_hits.upsert_batch(new_hits, name, batch_id)

    return [start_stream(raw_hits, warehouse, name, process_batch, every)]
