"""Queries that ingest landed pages into the seven report tables and maintain those tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.analysis import report_quality
from cartcast.days import Schedule
from cartcast.functions.json_text import parse_metric_values
from cartcast.names import CLIENT, DAY, MINUTE, SESSION
from cartcast.operators import pages, routing
from cartcast.operators.frames import (
    distinct_days,
    fill_missing_combinations,
    union_all,
)
from cartcast.operators.ordering import Ordering, position
from cartcast.plans import ingestion, maintenance, summaries
from cartcast.queries.defaults import INITIAL_LOAD_SCHEDULE, NIGHTLY_SCHEDULE
from cartcast.runtime import materialize
from cartcast.sources.catalog import (
    HIT_REPORTS,
    PRODUCT_REPORTS,
    REPORT_PAGES,
    TableSpec,
)
from cartcast.sources.inputs import InputFolder, LandingFolder
from cartcast.sources.report_types import PRODUCTS, REPORT_TABLES, REPORT_TYPES
from cartcast.sources.warehouse import Warehouse


def read_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode landed pages into one row per record, with field names and values.

    Unparseable pages are written to the page quarantine table.
    """
    landing = LandingFolder.holding(InputFolder(spark, data_dir).read(REPORT_PAGES))
    entries = materialize(
        pages.explode_pages(landing.read()).drop("record_json", "json_meta")
    )
    quarantine = Warehouse.scratch(spark).table(ingestion.PAGE_QUARANTINE)
    quarantine.upsert(ingestion.build_quarantine_rows(entries, "unreadable_body"))
    return entries.where("reason IS NULL").select(
        "page_id",
        "row_position",
        "report_type",
        DAY,
        "dimension_names",
        "metric_names",
        "dimensions",
        "metric_values",
    )


def route_report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest landed record for each target table key."""
    entries = routing.extract_keyed_entries(
        InputFolder(spark, data_dir).read(REPORT_PAGES)
    )
    latest_records = routing.get_latest_records(entries, "attribute")
    return latest_records.select(
        *routing.RECORD_KEY, "page_id", "row_position", "attribute"
    )


def audit_report_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pull for completeness so that incomplete pulls can be retried."""
    return pages.audit_pulls(InputFolder(spark, data_dir).read(REPORT_PAGES))


def pulls_to_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports and days to refetch because no pull or retry was complete."""
    return report_quality.find_missing_pulls(
        InputFolder(spark, data_dir).read(REPORT_PAGES)
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff of the stored values that the landed pages would overwrite."""
    source = InputFolder(spark, data_dir)
    return report_quality.find_restatements(source.read(REPORT_PAGES), source)


def ingest_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed days into copies of the report tables and return daily outcome counts."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.copy_from(source, REPORT_TABLES)
    source_pages = source.read(REPORT_PAGES)
    landed_pages = LandingFolder.holding(source_pages).read()
    entries = ingestion.ingest_pages(
        warehouse, landed_pages, distinct_days(source_pages)
    )
    return summaries.summarize_ingested_days(source, entries, warehouse)


def upsert_product_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed records into a copy of the product table and return rows with their origin."""
    source = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merged = ingestion.write_merged_copy(
        warehouse, source, source.read(REPORT_PAGES), PRODUCTS
    )
    metric_values = parse_metric_values("json_data").alias("metric_values")
    return merged.select(*PRODUCT_REPORTS.key, MINUTE, metric_values, "origin")


def load_report_history(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = INITIAL_LOAD_SCHEDULE
) -> DataFrame:
    """Load the prediction window into empty tables and return counts per report and day."""
    warehouse = Warehouse.scratch(spark)
    ingestion.load_history(
        warehouse, InputFolder(spark, data_dir).read(REPORT_PAGES), schedule
    )
    dimensions = {
        "report_type": [r.name for r in REPORT_TYPES],
        DAY: schedule.prediction_window,
    }
    counts = summaries.summarize_stored_days(warehouse)
    return fill_missing_combinations(
        counts, dimensions, zeros=["stored_rows", "clients", "sessions"]
    )


def cluster_hit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the hit table by client and descending day, and return each row's sort position."""
    source = InputFolder(spark, data_dir)
    clustered = maintenance.cluster_by_client(
        Warehouse.scratch(spark), source, HIT_REPORTS
    )
    hits = clustered.read().select(
        *HIT_REPORTS.key,
        (-F.unix_date(DAY)).alias("age"),
        F.length("json_data").alias("data_length"),
    )
    ordering = Ordering.fit(hits, [CLIENT], ["age", SESSION, MINUTE])
    return ordering.annotate(hits, position=position()).select(
        *HIT_REPORTS.key, "position", "data_length"
    )


def split_history_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Schedule = NIGHTLY_SCHEDULE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Split each report into training and prediction tables.

    Returns counts and date ranges for each window and for the rows outside both windows.
    """
    source, warehouse = InputFolder(spark, data_dir), warehouse or Warehouse.scratch(
        spark
    )
    maintenance.split_reports(warehouse, source, schedule)
    is_outside_windows = ~(
        schedule.training_window.covers() | schedule.prediction_window.covers()
    )

    def read_splits(spec: TableSpec) -> list[DataFrame]:
        window_specs = (
            maintenance.get_window_table_spec(spec, name) for name in schedule.windows
        )
        return [
            *map(warehouse.read, window_specs),
            source.read(spec).where(is_outside_windows),
        ]

    all_splits = union_all(
        split_df.select(F.lit(spec.name).alias("table_name"), CLIENT, DAY)
        for spec in REPORT_TABLES
        for split_df in read_splits(spec)
    )
    window_stats = all_splits.groupBy(
        "table_name", schedule.window_name().alias("window_name")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(CLIENT).alias("clients"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
    )
    table_names = [spec.name for spec in REPORT_TABLES]
    dimensions = {"table_name": table_names, "window_name": Schedule.WINDOW_NAMES}
    return fill_missing_combinations(
        window_stats, dimensions, zeros=["row_count", "clients"]
    )
