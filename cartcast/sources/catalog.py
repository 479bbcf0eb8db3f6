"""Schemas, primary keys and storage layouts of the tables shared between jobs."""

from dataclasses import dataclass

from cartcast.names import CLIENT, DAY, MINUTE, SESSION, SESSION_KEY, STAGES


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, primary key and storage layout.

    Attributes:
        columns: ordered mapping of column name to SQL type.
        key: the primary key columns.
        day: a non-null date partition column, constant for each key. Partitions are read and
            overwritten independently.
        order: the sort order within each file of a date-partitioned or bucketed table, or the
            global sort order of any other table. A leading '-' means descending.
        buckets: the number of buckets to hash client IDs into, instead of partitioning by date.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    day: str | None = None
    order: tuple[str, ...] = ()
    buckets: int | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def typed_columns(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to the same SQL type."""
    return dict.fromkeys(names, data_type)


CLIENT_COLUMN = {CLIENT: "STRING"}
CLIENT_DAY_COLUMNS = CLIENT_COLUMN | {DAY: "DATE"}
SESSION_COLUMNS = CLIENT_DAY_COLUMNS | {SESSION: "STRING"}
MINUTE_COLUMNS = SESSION_COLUMNS | {MINUTE: "STRING"}
PRODUCT_COLUMNS = SESSION_COLUMNS | {"product_name": "STRING"}
JSON_COLUMNS = typed_columns("STRING", "json_meta", "json_data")
PROBABILITY_COLUMNS = typed_columns("DOUBLE", *STAGES)

# The numeric features of each entity.
USER_MEASURES = ("revenue_per_user", "transactions_per_user")
SESSION_MEASURES = (
    "session_duration",
    "unique_page_views",
    "transactions",
    "transaction_revenue",
    "unique_purchases",
    "days_since_last_session",
    "search_result_views",
    "search_uniques",
    "search_depth",
    "search_refinements",
)
HIT_MEASURES = ("time_on_page",)
PRODUCT_MEASURES = (
    "product_detail_views",
    "cart_to_detail_rate",
    "item_quantity",
    "item_revenue",
    "product_adds_to_cart",
    "product_checkouts",
    "quantity_added_to_cart",
)


def keyed_table(
    name: str, key: dict[str, str], payload: dict[str, str], **layout
) -> TableSpec:
    """Build a table spec with the key columns first, followed by the payload columns."""
    return TableSpec(name, key | payload, tuple(key), **layout)


def _report_table(name: str, key: dict[str, str], payload: dict[str, str]) -> TableSpec:
    """Build a date-partitioned report spec, sorted by key with each client's latest day first."""
    order = tuple(f"-{DAY}" if column == DAY else column for column in key)
    return keyed_table(name, key, payload, day=DAY, order=order)


# External inputs.

REPORT_PAGES = keyed_table(
    "report_pages",
    {"page_id": "BIGINT"},
    {
        "pull_id": "BIGINT",
        "report_type": "STRING",
        DAY: "DATE",
        "page_token": "STRING",
        "fetched_at": "TIMESTAMP",
        "body": "STRING",
    },
)
TRACKER_HITS = keyed_table(
    "tracker_hits",
    {"hit_id": "BIGINT"},
    typed_columns("TIMESTAMP", "hit_time", "received_at")
    | typed_columns("STRING", CLIENT, "session_tag", "hit_type", "page_path")
    | typed_columns("STRING", "search_keyword", "shop_action")
    | {"products": "ARRAY<STRUCT<name: STRING, quantity: INT, price_cents: BIGINT>>"}
    | typed_columns(
        "STRING",
        "device_category",
        "browser",
        "mobile_device_branding",
        "city",
        "country",
    ),
)
PREDICTION_REQUESTS = keyed_table(
    "prediction_requests",
    {"request_id": "BIGINT"},
    {
        "tstamp": "TIMESTAMP",
        CLIENT: "STRING",
        "cookie": "STRING",
        "authorized": "BOOLEAN",
    },
)
MODEL_WEIGHTS = keyed_table(
    "model_weights",
    {"tensor_name": "STRING"},
    {"shape": "ARRAY<INT>", "weights": "ARRAY<FLOAT>"},
)

# The seven daily reports.

USER_REPORTS = _report_table("user_reports", CLIENT_DAY_COLUMNS, JSON_COLUMNS)
BRAND_REPORTS = _report_table(
    "brand_reports", CLIENT_DAY_COLUMNS, {"mobile_device_branding": "STRING"}
)
SESSION_REPORTS = _report_table("session_reports", SESSION_COLUMNS, JSON_COLUMNS)
STAGE_REPORTS = _report_table(
    "stage_reports", SESSION_COLUMNS | {"shopping_stage": "STRING"}, {}
)
HIT_REPORTS = _report_table("hit_reports", MINUTE_COLUMNS, JSON_COLUMNS)
PRODUCT_REPORTS = _report_table(
    "product_reports", PRODUCT_COLUMNS, {MINUTE: "STRING"} | JSON_COLUMNS
)
SESSION_INDEXES = _report_table(
    "session_indexes", SESSION_COLUMNS, {"session_index": "INT"}
)

# Intermediate tables of the nightly pipeline, in stage order.

USER_FEATURES = keyed_table(
    "user_features",
    CLIENT_DAY_COLUMNS,
    typed_columns("STRING", "device_category", "browser")
    | typed_columns("DOUBLE", *USER_MEASURES),
)
SESSION_FEATURES = keyed_table(
    "session_features",
    SESSION_COLUMNS,
    {"search_used": "STRING"} | typed_columns("DOUBLE", *SESSION_MEASURES),
)
HIT_FEATURES = keyed_table(
    "hit_features", MINUTE_COLUMNS, typed_columns("DOUBLE", *HIT_MEASURES)
)
PRODUCT_FEATURES = keyed_table(
    "product_features",
    PRODUCT_COLUMNS,
    {MINUTE: "STRING"} | typed_columns("DOUBLE", *PRODUCT_MEASURES),
)
FILTERED_USERS = keyed_table(
    "filtered_users",
    CLIENT_COLUMN,
    typed_columns("STRING", "device_category", "browser", "mobile_device_branding")
    | {"session_count": "INT"}
    | typed_columns("DOUBLE", *USER_MEASURES),
)
FILTERED_SESSIONS = TableSpec(
    "filtered_sessions",
    SESSION_FEATURES.columns | {"session_index": "INT", "shopping_stage": "STRING"},
    SESSION_KEY,
)
FILTERED_HITS = keyed_table(
    "filtered_hits",
    MINUTE_COLUMNS,
    {"product_name": "STRING"}
    | typed_columns("DOUBLE", *HIT_MEASURES, *PRODUCT_MEASURES),
)
FILTERED_STAGES = keyed_table(
    "filtered_stages",
    SESSION_COLUMNS,
    typed_columns("STRING", "shopping_stage", "stage_name"),
)
INFERENCE_DATA = keyed_table(
    "inference_data",
    CLIENT_COLUMN | {"first_position": "BIGINT"},
    {
        "user_features": "ARRAY<DOUBLE>",
        "sessions_features": "ARRAY<ARRAY<DOUBLE>>",
        "hits_features": "ARRAY<ARRAY<ARRAY<DOUBLE>>>",
        "sessions_hits_count": "ARRAY<INT>",
        "shopping_stages": "ARRAY<ARRAY<DOUBLE>>",
        "pieces": "ARRAY<INT>",
    },
)
WORK_TABLES = (
    USER_FEATURES,
    SESSION_FEATURES,
    HIT_FEATURES,
    PRODUCT_FEATURES,
    FILTERED_USERS,
    FILTERED_SESSIONS,
    FILTERED_HITS,
    FILTERED_STAGES,
    INFERENCE_DATA,
)

# Serving and job configuration tables.

PREDICTIONS = keyed_table(
    "stored_predictions",
    CLIENT_COLUMN,
    {"prediction_date": "DATE"} | PROBABILITY_COLUMNS,
    order=(CLIENT,),
)
PREDICTION_STATISTICS = keyed_table(
    "prediction_statistics",
    {"prediction_date": "DATE"},
    typed_columns("BIGINT", "total_predictions", *STAGES),
)
SCALING_BOUNDS = keyed_table(
    "scaling_bounds",
    {"feature": "STRING"},
    {"value_count": "BIGINT"} | typed_columns("DOUBLE", "low", "high", "p99"),
)
SETTINGS = keyed_table(
    "settings", typed_columns("STRING", "component", "parameter"), {"value": "STRING"}
)
