"""Definitions of the seven daily reports: their fields and target tables."""

from dataclasses import dataclass

from cartcast.names import CLIENT, MINUTE, SESSION, SESSION_KEY
from cartcast.sources import catalog
from cartcast.sources.catalog import TableSpec

# Mapping from internal column names to reporting API field names.
FIELD_PREFIX = "ga:"
FIELD_NAMES = {
    "client_id": "dimension8",
    "session_tag": "dimension2",
    "device_category": "deviceCategory",
    "browser": "browser",
    "city": "city",
    "country": "country",
    "revenue_per_user": "revenuePerUser",
    "transactions_per_user": "transactionsPerUser",
    "sessions": "sessions",
    "mobile_device_branding": "mobileDeviceBranding",
    "search_used": "searchUsed",
    "days_since_last_session": "daysSinceLastSession",
    "session_duration": "sessionDuration",
    "unique_page_views": "uniquePageviews",
    "transactions": "transactions",
    "transaction_revenue": "transactionRevenue",
    "unique_purchases": "uniquePurchases",
    "search_result_views": "searchResultViews",
    "search_uniques": "searchUniques",
    "search_depth": "searchDepth",
    "search_refinements": "searchRefinements",
    "shopping_stage": "shoppingStage",
    "pageviews": "pageviews",
    "date_hour_minute": "dateHourMinute",
    "time_on_page": "timeOnPage",
    "product_name": "productName",
    "quantity_added_to_cart": "quantityAddedToCart",
    "product_adds_to_cart": "productAddsToCart",
    "product_checkouts": "productCheckouts",
    "item_quantity": "itemQuantity",
    "item_revenue": "itemRevenue",
    "product_detail_views": "productDetailViews",
    "cart_to_detail_rate": "cartToDetailRate",
    "session_index": "sessionCount",
    "hits": "hits",
}


def field_name(column: str) -> str:
    """Return the API field name used for a column in report headers."""
    return FIELD_PREFIX + FIELD_NAMES[column]


@dataclass(frozen=True)
class ReportType:
    """A report's target table and its dimensions and metrics, in request order."""

    name: str
    table: TableSpec
    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]

    @property
    def per_session(self) -> bool:
        return SESSION in self.table.key

    @property
    def detail(self) -> str | None:
        """The key dimension that distinguishes rows within a session, if any."""
        return next(
            (column for column in self.table.key if column not in SESSION_KEY), None
        )

    @property
    def attribute(self) -> str | None:
        """The non-key dimension stored in its own column, if any."""
        non_key_columns = self.table.columns.keys() - set(self.table.key)
        return next(
            (column for column in self.dimensions if column in non_key_columns), None
        )

    @property
    def header(self) -> dict[str, list[str]]:
        """The field names in request order. The API response may use a different layout."""
        return {
            "dimensions": [field_name(column) for column in self.dimensions],
            "metrics": [field_name(column) for column in self.metrics],
        }


USERS = ReportType(
    "users",
    catalog.USER_REPORTS,
    (CLIENT, "device_category", "browser", "city", "country"),
    ("revenue_per_user", "transactions_per_user", "sessions"),
)
BRANDS = ReportType(
    "users_mobile_brand",
    catalog.BRAND_REPORTS,
    (CLIENT, "mobile_device_branding"),
    ("sessions",),
)
SESSIONS = ReportType(
    "sessions",
    catalog.SESSION_REPORTS,
    (CLIENT, "session_tag", "search_used", "days_since_last_session"),
    (
        "session_duration",
        "unique_page_views",
        "transactions",
        "transaction_revenue",
        "unique_purchases",
        "search_result_views",
        "search_uniques",
        "search_depth",
        "search_refinements",
    ),
)
SHOPPING_STAGES = ReportType(
    "sessions_shopping_stages",
    catalog.STAGE_REPORTS,
    (CLIENT, "session_tag", "shopping_stage"),
    ("pageviews",),
)
HITS = ReportType(
    "hits",
    catalog.HIT_REPORTS,
    (CLIENT, "session_tag", MINUTE),
    ("time_on_page", "pageviews"),
)
PRODUCTS = ReportType(
    "product_info",
    catalog.PRODUCT_REPORTS,
    (CLIENT, "session_tag", MINUTE, "product_name"),
    (
        "quantity_added_to_cart",
        "product_adds_to_cart",
        "product_checkouts",
        "item_quantity",
        "item_revenue",
        "product_detail_views",
        "cart_to_detail_rate",
    ),
)
SESSION_INDEX = ReportType(
    "session_index",
    catalog.SESSION_INDEXES,
    (CLIENT, "session_tag", "session_index"),
    ("hits",),
)

REPORT_TYPES = (USERS, BRANDS, SESSIONS, SHOPPING_STAGES, HITS, PRODUCTS, SESSION_INDEX)
REPORT_TABLES = tuple(report.table for report in REPORT_TYPES)
# Reports whose tables store the header and the record as JSON.
JSON_REPORT_TYPES = (USERS, SESSIONS, HITS, PRODUCTS)
