"""Reports computed from the shop's own hit log instead of the reporting service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.days import ALL_DAYS, DayRange
from cartcast.functions.times import format_utc_minute
from cartcast.names import MINUTE, SESSION_KEY
from cartcast.operators import hit_log, reports
from cartcast.operators.hit_log import VISIT_KEY, HitLog
from cartcast.operators.reports import CustomReport
from cartcast.plans import ingestion, summaries
from cartcast.sources.catalog import TRACKER_HITS
from cartcast.sources.inputs import InputFolder
from cartcast.sources.warehouse import Warehouse

MOBILE_PRODUCT_PAGES = CustomReport(
    dimensions=("country", "browser"),
    metrics=("sessions", "clients", "pageviews", "cart_hits"),
    days=DayRange(date(2025, 5, 5), date(2025, 5, 25)),
    dimension_filters=(
        "device_category IN ('mobile', 'tablet')",
        "page_path LIKE '/p/%'",
    ),
    metric_filters=("sessions >= 2",),
)


def clean_tracker_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated reportable hits with session key, minute, position and revenue."""
    hits = _read_hit_log(spark, data_dir).numbered("is_pageview", "revenue_cents")
    return hit_log.with_session_id(hits).select(
        "hit_id",
        *SESSION_KEY,
        format_utc_minute("hit_time").alias(MINUTE),
        "hit_position",
        "is_pageview",
        (F.col("revenue_cents") / 100).alias("revenue"),
    )


def report_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, transactions and sessions by client, day, device and location."""
    return reports.build_user_report(_read_hit_log(spark, data_dir))


def report_mobile_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by client, day and device brand."""
    return reports.build_brand_report(_read_hit_log(spark, data_dir))


def report_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration, distinct pages and purchases per session."""
    return _with_session_key_first(
        reports.session_figures(_read_hit_log(spark, data_dir))
    )


def report_site_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search count, distinct keywords, search depth and refinements per session."""
    return _with_session_key_first(reports.site_search(_read_hit_log(spark, data_dir)))


def report_shopping_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shopping stages that each session reached."""
    stages = reports.build_stage_report(
        reports.aggregate_visits(_read_hit_log(spark, data_dir))
    )
    return stages.select(*SESSION_KEY, "shopping_stage", "pageviews")


def report_hit_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate time on page and page views by session and minute."""
    return _with_session_key_first(reports.hit_report(_read_hit_log(spark, data_dir)))


def report_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, cart additions, checkouts and purchases by session, minute and product."""
    return _with_session_key_first(
        reports.product_report(_read_hit_log(spark, data_dir))
    )


def report_session_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's per-client sequence number and days since the previous session."""
    return _with_session_key_first(
        reports.build_session_index_report(
            reports.aggregate_visits(_read_hit_log(spark, data_dir))
        )
    )


def filtered_custom_report(
    spark: SparkSession, data_dir: str, *, report: CustomReport = MOBILE_PRODUCT_PAGES
) -> DataFrame:
    """Run a declarative custom report, by default for product pages on phones and tablets."""
    return report.run(InputFolder(spark, data_dir).read(TRACKER_HITS))


def sessionize_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits by inactivity gap alone, for when session tags are missing or unreliable."""
    return hit_log.sessionize_by_inactivity(
        InputFolder(spark, data_dir).read(TRACKER_HITS)
    )


def build_reports_from_hits(
    spark: SparkSession, data_dir: str, *, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Build and write all seven reports, and return row counts before and after the write."""
    warehouse = Warehouse.scratch(spark)
    raw_hits = InputFolder(spark, data_dir).read(TRACKER_HITS)
    return summaries.summarize_rebuilt_days(
        ingestion.rebuild_reports(warehouse, raw_hits, days), warehouse
    )


def _read_hit_log(spark: SparkSession, data_dir: str) -> HitLog:
    return HitLog.clean(InputFolder(spark, data_dir).read(TRACKER_HITS))


def _with_session_key_first(report: DataFrame) -> DataFrame:
    """Move the session key columns first and drop the session tag, which the key contains."""
    non_key_columns = (
        name for name in report.columns if name not in (*SESSION_KEY, *VISIT_KEY)
    )
    return report.selectExpr(*SESSION_KEY, *non_key_columns)
