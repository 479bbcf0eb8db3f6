"""Compute reports from the hit log instead of fetching them from the reporting service.

Each of the seven daily reports has a function here. Its output has the columns listed by the report
type, plus the capture day and, where applicable, the session id.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.days import ALL_DAYS, DayRange
from cartcast.functions.scaling import percentage
from cartcast.functions.stages import VISIT
from cartcast.functions.times import format_utc_minute, seconds_between, time_bucket
from cartcast.names import (
    CLIENT,
    DAY,
    MINUTE,
    NOT_SET,
    SESSION,
    WITH_SEARCH,
    WITHOUT_SEARCH,
)
from cartcast.operators.hit_log import HIT_ORDER, VISIT_KEY, HitLog, with_session_id
from cartcast.operators.ordering import Ordering, position, previous_non_null
from cartcast.runtime import materialize


class Metric(NamedTuple):
    """A SQL aggregate over cleaned hits and the columns it requires besides ``VISIT_KEY``."""

    aggregate: str
    reads: Sequence[str] = ()


# Metrics available to custom reports.
METRICS = {
    "hits": Metric("count(*)"),
    "sessions": Metric(f"count(DISTINCT {', '.join(VISIT_KEY)})"),
    "clients": Metric(f"count(DISTINCT {CLIENT})"),
    "pageviews": Metric("count_if(is_pageview)", ["is_pageview"]),
    "cart_hits": Metric("count_if(shop_action = 'add')", ["shop_action"]),
    "transactions": Metric("count_if(is_purchase)", ["is_purchase"]),
    "revenue": Metric("sum(revenue_cents) / 100", ["revenue_cents"]),
}

# Cleaned hit columns required by the seven reports, besides the hit id and ``VISIT_KEY``.
REPORTED_COLUMNS = (
    *("hit_time", "is_pageview", "page_path", "search_keyword"),
    *("shop_action", "products", "is_purchase", "revenue_cents"),
    *("device_category", "browser", "mobile_device_branding", "city", "country"),
)

# Maps each shop action to its shopping stage.
ACTION_STAGES = {
    "detail": "PRODUCT_VIEW",
    "add": "ADD_TO_CART",
    "checkout": "CHECKOUT",
    "purchase": "TRANSACTION",
}


@dataclass(frozen=True)
class CustomReport:
    """A declarative report definition.

    Attributes:
        dimensions: columns of the cleaned hit log to group by.
        metrics: metric names from ``METRICS``.
        dimension_filters: SQL predicates applied to raw hits, combined with AND.
        metric_filters: SQL predicates applied to the aggregated rows, combined with AND.
    """

    dimensions: Sequence[str]
    metrics: Sequence[str]
    days: DayRange = ALL_DAYS
    dimension_filters: Sequence[str] = ()
    metric_filters: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.metrics or not set(self.metrics) <= METRICS.keys():
            raise ValueError(f"Choose one or more metrics from {sorted(METRICS)}")

    def run(self, raw_hits: DataFrame) -> DataFrame:
        for condition in self.dimension_filters:
            raw_hits = raw_hits.where(condition)
        metric_columns = (
            column for name in self.metrics for column in METRICS[name].reads
        )
        hits = HitLog.clean(raw_hits, self.days).hits(*self.dimensions, *metric_columns)
        report_df = summarize(hits, self.dimensions, self.metrics)
        for condition in self.metric_filters:
            report_df = report_df.where(condition)
        return report_df


def summarize(
    hits: DataFrame, dimensions: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate cleaned hits by ``dimensions``. Null string dimensions become '(not set)'."""
    aggregates = (F.expr(METRICS[name].aggregate).alias(name) for name in metrics)
    return hits.fillna(NOT_SET, list(dimensions)).groupBy(*dimensions).agg(*aggregates)


def build_user_report(log: HitLog) -> DataFrame:
    """Aggregate revenue, transactions and sessions by client, day, device and location.

    Only purchases keep their hit id, so a session's other hits are deduplicated before the shuffle.
    """
    dimensions = (CLIENT, DAY, "device_category", "browser", "city", "country")
    purchase_exprs = (
        "is_purchase",
        "revenue_cents",
        "if(is_purchase, hit_id, NULL) AS purchase_id",
    )
    facts = log.delivered.selectExpr(*dimensions, "session_tag", *purchase_exprs)
    facts = facts if log.is_distinct else facts.distinct()
    report_df = summarize(facts, dimensions, ("revenue", "transactions", "sessions"))
    return report_df.withColumnsRenamed(
        {"revenue": "revenue_per_user", "transactions": "transactions_per_user"}
    )


def build_brand_report(log: HitLog) -> DataFrame:
    """Count sessions by client, day and device brand, ignoring hits with a null brand."""
    branded_hits = log.delivered.where("mobile_device_branding IS NOT NULL")
    return summarize(
        branded_hits, (CLIENT, DAY, "mobile_device_branding"), ("sessions",)
    )


def session_figures(log: HitLog) -> DataFrame:
    """Compute the duration, distinct page count and purchase metrics of each session.

    Each hit is exploded into items: its page and, for a purchase, its hit id and products. A single
    aggregation then deduplicates all three item types, which also handles duplicate hits.
    """
    purchase_items = "if(is_purchase, array(string(hit_id)) || coalesce(products.name, array()), array())"
    items = log.delivered.selectExpr(
        "*",
        f"posexplode(array(if(is_pageview, page_path, NULL)) || {purchase_items}) AS (place, item)",
    )
    page_kind, purchase_kind, product_kind = range(3)
    item_kind = F.least("place", F.lit(product_kind)).alias("kind")
    distinct_items = items.groupBy(*VISIT_KEY, item_kind, "item").agg(
        F.min("hit_time").alias("first_seen"),
        F.max("hit_time").alias("last_seen"),
        F.max("revenue_cents").alias("cents"),
    )
    sessions = distinct_items.groupBy(*VISIT_KEY).agg(
        seconds_between(F.min("first_seen"), F.max("last_seen")).alias(
            "session_duration"
        ),
        F.expr(
            f"count_if(kind = {page_kind} AND item IS NOT NULL) AS unique_page_views"
        ),
        F.expr(f"count_if(kind = {purchase_kind}) AS transactions"),
        F.expr(
            f"sum(if(kind = {purchase_kind}, cents, 0)) / 100 AS transaction_revenue"
        ),
        F.expr(
            f"count_if(kind = {product_kind} AND item IS NOT NULL) AS unique_purchases"
        ),
    )
    return with_session_id(sessions)


def site_search(log: HitLog, with_visit_totals: bool = False) -> DataFrame:
    """Compute site search metrics per session. A search is a page view with a keyword.

    Only search hits, which are rare, are sorted. Other hits are just compared with their session's
    first search. ``with_visit_totals`` adds the ``aggregate_visits`` metrics in the same pass.
    """
    searches = log.where("is_pageview AND search_keyword IS NOT NULL")
    sort_key = f"struct({', '.join(HIT_ORDER)})"
    search_stats = (
        searches.session_order()
        .annotate(
            searches.hits("hit_time", "search_keyword"),
            before=previous_non_null("search_keyword"),
        )
        .groupBy(*VISIT_KEY)
        .agg(
            F.expr(f"min({sort_key}) AS first_search"),
            F.expr("count(*) AS searches"),
            F.expr("count(DISTINCT search_keyword) AS keywords"),
            F.expr("count_if(search_keyword != before) AS changes"),
        )
    )
    is_post_search_view = (
        f"is_pageview AND search_keyword IS NULL AND {sort_key} > first_search"
    )
    search_metrics = (
        F.expr(
            f"nvl2(max(searches), '{WITH_SEARCH}', '{WITHOUT_SEARCH}') AS search_used"
        ),
        F.expr("nvl(max(searches), 0) AS search_result_views"),
        F.expr("nvl(max(keywords), 0) AS search_uniques"),
        F.expr(
            f"count(DISTINCT if({is_post_search_view}, hit_id, NULL)) AS search_depth"
        ),
        F.expr("nvl(max(changes), 0) AS search_refinements"),
    )
    hits = log.with_sessions(search_stats)
    if not with_visit_totals:
        return with_session_id(hits.groupBy(*VISIT_KEY).agg(*search_metrics))
    input_columns = ("search_keyword", *search_stats.columns)
    return with_session_id(
        aggregate_visits(
            replace(log, delivered=hits), *search_metrics, reads=input_columns
        )
    )


def aggregate_visits(
    log: HitLog, *extra_aggregates: Column, reads: Sequence[str] = ()
) -> DataFrame:
    """Compute each session's start time, hit count, page view count and ``stages`` array.

    Stages that the session did not reach are null. ``extra_aggregates`` are added to the output,
    and ``reads`` lists the columns they require.
    """
    stage_exprs = (
        F.expr(f"if(bool_or(shop_action = '{action}'), '{stage}', NULL)")
        for action, stage in ACTION_STAGES.items()
    )
    hits = log.hits("hit_time", "shop_action", "is_pageview", *reads)
    return hits.groupBy(*VISIT_KEY).agg(
        F.min("hit_time").alias("started_at"),
        F.count("*").alias("hits"),
        F.count_if("is_pageview").alias("pageviews"),
        F.array(F.lit(VISIT), *stage_exprs).alias("stages"),
        *extra_aggregates,
    )


def build_stage_report(visits: DataFrame) -> DataFrame:
    """Explode ``aggregate_visits`` output into one row per session and shopping stage reached."""
    stages = visits.select(
        *VISIT_KEY, "pageviews", F.explode("stages").alias("shopping_stage")
    )
    return with_session_id(stages.where("shopping_stage IS NOT NULL"))


def hit_report(log: HitLog) -> DataFrame:
    """Compute page views and time on page per session and minute.

    A page view lasts until the next one, so a minute's total is the time from its first page view
    to the first page view of the next active minute. The window therefore only sorts per-minute
    rows, at most 1,440 per session.
    """
    minute_stats = (
        log.where("is_pageview")
        .hits("hit_time")
        .groupBy(*VISIT_KEY, time_bucket("hit_time", 60).alias("minute"))
        .agg(
            F.min("hit_time").alias("first_view"),
            F.max("hit_time").alias("last_view"),
            F.count("*").alias("pageviews"),
        )
    )
    next_view = F.lead("first_view").over(
        Window.partitionBy(*VISIT_KEY).orderBy("minute")
    )
    report_df = minute_stats.select(
        *VISIT_KEY,
        format_utc_minute("first_view").alias(MINUTE),
        seconds_between("first_view", F.coalesce(next_view, "last_view")).alias(
            "time_on_page"
        ),
        "pageviews",
    )
    return with_session_id(report_df)


def product_report(log: HitLog) -> DataFrame:
    """Aggregate views, cart additions, checkouts and purchases by session, minute and product."""
    product_events = (
        log.where(F.col("shop_action").isin(*ACTION_STAGES))
        .hits("hit_time", "shop_action", "products")
        .withColumn(MINUTE, format_utc_minute("hit_time"))
        .selectExpr("*", "inline(products) AS (product_name, quantity, price_cents)")
        .where("product_name IS NOT NULL")
    )

    def sum_for_action(action: str, value_expr: str) -> str:
        return f"coalesce(sum({value_expr}) FILTER (WHERE shop_action = '{action}'), 0)"

    products = product_events.groupBy(*VISIT_KEY, MINUTE, "product_name").agg(
        F.expr(f"{sum_for_action('detail', '1')} AS product_detail_views"),
        F.expr(f"{sum_for_action('add', '1')} AS product_adds_to_cart"),
        F.expr(f"{sum_for_action('checkout', '1')} AS product_checkouts"),
        F.expr(f"{sum_for_action('add', 'quantity')} AS quantity_added_to_cart"),
        F.expr(f"{sum_for_action('purchase', 'quantity')} AS item_quantity"),
        F.expr(
            f"{sum_for_action('purchase', 'double(quantity) * price_cents')} / 100 AS item_revenue"
        ),
    )
    rate = percentage("product_adds_to_cart", "product_detail_views")
    return with_session_id(products.withColumn("cart_to_detail_rate", rate))


def build_session_index_report(
    visits: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Compute each session's index in its client's history and the days since the previous session.

    ``visits`` is the output of ``aggregate_visits``; its ``passthrough_columns`` are preserved.
    """
    sessions = with_session_id(
        materialize(
            visits.select(*VISIT_KEY, "started_at", "hits", *passthrough_columns)
        )
    )
    ordering = Ordering.fit(sessions, [CLIENT], ["started_at", SESSION])
    return ordering.annotate(
        sessions, number=position(), last_day=previous_non_null(DAY)
    ).selectExpr(
        *VISIT_KEY,
        SESSION,
        "int(number) AS session_index",
        f"coalesce(datediff({DAY}, last_day), 0) AS days_since_last_session",
        "hits",
        *passthrough_columns,
    )
