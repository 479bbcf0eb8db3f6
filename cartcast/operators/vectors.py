"""Scale and encode users, sessions and hits into feature vectors for the network."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.scaling import (
    Bounds,
    to_indicator,
    min_max_scale,
    one_hot_encode,
)
from cartcast.functions.stages import STAGE_LABELS
from cartcast.names import (
    CLIENT,
    MINUTE,
    SESSION_KEY,
    SESSION_ORDER,
    WITH_SEARCH,
    WITHOUT_SEARCH,
)
from cartcast.operators.ordering import (
    WindowMeasure,
    Ordering,
    position,
    previous_non_null,
)
from cartcast.runtime import materialize
from cartcast.sources.catalog import HIT_MEASURES, PRODUCT_MEASURES, SESSION_MEASURES

# Minimum and maximum of each feature in the network's training data.
BOUNDS: Bounds = {
    "session_count": (1, 6305),
    "brand_transactions_per_user": (0.007, 0.048),
    "brand_revenue_per_transaction": (225, 2432.607),
    "browser_transactions_per_user": (0.015, 0.061),
    "browser_revenue_per_transaction": (1540.256, 4209.32),
    "session_duration": (8, 11196),
    "unique_page_views": (1, 115),
    "transactions": (0, 1),
    "transaction_revenue": (0, 4477),
    "unique_purchases": (0, 5),
    "days_since_last_session": (0, 149),
    "search_result_views": (0, 40),
    "search_uniques": (0, 22),
    "search_depth": (0, 118),
    "search_refinements": (0, 25),
    "time_on_page": (0, 1451),
    "product_detail_views": (0, 2),
    "cart_to_detail_rate": (0, 100),
    "item_quantity": (0, 1),
    "item_revenue": (0, 482),
    "product_adds_to_cart": (0, 1),
    "product_checkouts": (0, 1),
    "quantity_added_to_cart": (0, 1),
}

# Scaled features and one-hot categories of each vector, in element order.
USER_INPUTS = (
    "session_count",
    "brand_transactions_per_user",
    "brand_revenue_per_transaction",
    "browser_transactions_per_user",
    "browser_revenue_per_transaction",
)
SESSION_INPUTS = SESSION_MEASURES
HIT_INPUTS = HIT_MEASURES + PRODUCT_MEASURES
DEVICE_CATEGORIES = ("mobile", "desktop", "tablet")
SEARCH_CATEGORIES = (WITH_SEARCH, WITHOUT_SEARCH)
VISITOR_TYPE_CONDITIONS = ("session_index = 1", "session_index > 1")
STAGE_CATEGORIES = (
    "product_view",
    "all_visits",
    "add_to_cart",
    "transaction",
    "checkout_with_add_to_cart",
    "checkout_without_add_to_cart",
)

USER_DIM = len(USER_INPUTS) + len(DEVICE_CATEGORIES)
SESSION_DIM = (
    len(SESSION_INPUTS) + len(SEARCH_CATEGORIES) + len(VISITOR_TYPE_CONDITIONS)
)
HIT_DIM = len(HIT_INPUTS)
STAGE_DIM = len(STAGE_CATEGORIES)

# Added to the transaction count to avoid division by zero in revenue per transaction.
TRANSACTIONS_EPSILON = 1e-5


def collect_bounds(bounds_df: DataFrame) -> Bounds:
    """Collect each feature's refitted bounds, using (0, 0) for features that had no values."""
    rows = (
        bounds_df.where(F.col("feature").isin(*BOUNDS))
        .fillna(0.0, ["low", "high"])
        .collect()
    )
    return {row.feature: (row.low, row.high) for row in rows}


def aggregate_client_sales(
    users: DataFrame, sessions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join client profiles with their sales totals, dropping clients without sessions."""
    join_keys = [*scope, CLIENT]
    sales_totals = sessions.groupBy(join_keys).agg(
        F.sum("transactions").alias("transactions"),
        F.sum("transaction_revenue").alias("revenue"),
    )
    return users.join(sales_totals, join_keys)


def compute_brand_browser_rates(
    sales: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute transactions per client and revenue per transaction for each brand and browser."""
    unpivoted_sales = sales.selectExpr(
        "*",
        "stack(2, 'brand', mobile_device_branding, 'browser', browser) AS (dimension, label)",
    )
    return (
        unpivoted_sales.where("label IS NOT NULL")
        .groupBy(*scope, "dimension", "label")
        .agg(
            F.count("*").alias("clients"),
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").alias("revenue"),
        )
        .selectExpr(
            "*",
            "transactions / clients AS transactions_per_user",
            f"revenue / (transactions + {TRANSACTIONS_EPSILON}D) AS revenue_per_transaction",
        )
    )


def compute_user_measures(sales: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute each client's unscaled features. The rate join drops clients without a browser."""
    clients = materialize(sales)
    rates = compute_brand_browser_rates(clients, scope)
    # Labels are free text and may have high cardinality, so let Spark decide whether to broadcast.
    for dimension, column in (
        ("brand", "mobile_device_branding"),
        ("browser", "browser"),
    ):
        dimension_rates = rates.where(F.col("dimension") == dimension).selectExpr(
            *scope,
            f"label AS {column}",
            f"transactions_per_user AS {dimension}_transactions_per_user",
            f"revenue_per_transaction AS {dimension}_revenue_per_transaction",
        )
        clients = clients.join(dimension_rates, [*scope, column])
    return clients


def user_vectors(
    sales: DataFrame, scope: Sequence[str] = (), bounds: Bounds = BOUNDS
) -> DataFrame:
    """Build the ``user_features`` vector for each client."""
    vector = F.array(
        *_scale_inputs(USER_INPUTS, bounds),
        *one_hot_encode("device_category", DEVICE_CATEGORIES),
    )
    return compute_user_measures(sales, scope).select(
        *scope, CLIENT, vector.alias("user_features")
    )


def session_vectors(
    sessions: DataFrame, *keep: str, bounds: Bounds = BOUNDS
) -> DataFrame:
    """Build ``session_features`` and ``stage_vector`` from sessions with an index and a label."""
    features = F.array(
        *_scale_inputs(SESSION_INPUTS, bounds),
        *one_hot_encode("search_used", SEARCH_CATEGORIES),
        *(to_indicator(condition) for condition in VISITOR_TYPE_CONDITIONS),
    )
    stage_vector = F.array(
        *one_hot_encode(
            "shopping_stage", (STAGE_LABELS[name] for name in STAGE_CATEGORIES)
        )
    )
    vectors = (features.alias("session_features"), stage_vector.alias("stage_vector"))
    return sessions.select(*SESSION_KEY, *keep, *vectors)


def hit_vectors(hits: DataFrame, bounds: Bounds = BOUNDS) -> DataFrame:
    """Build ``hit_features`` for each hit row, with its session key, minute and ``product_hash``."""
    vector = F.array(*_scale_inputs(HIT_INPUTS, bounds)).alias("hit_features")
    return hits.select(
        *SESSION_KEY, MINUTE, F.hash("product_name").alias("product_hash"), vector
    )


def hit_order(
    hits: DataFrame,
    keys: DataFrame | None = None,
    row_cost: int = 1,
    vector: str = "hit_features",
) -> Ordering:
    """Build the ordering of a session's ``hit_vectors``: by minute, then by the ``vector`` column.

    Slice boundaries between minutes can be sampled from ``keys``, a cheaper table of sessions and
    minutes. Vectors are sampled only when a minute has too many rows for one slice and must be
    split. The product hash then breaks ties, so identical vectors are also spread across slices.
    """
    minute_ordering = Ordering.fit(
        hits if keys is None else keys, SESSION_KEY, [MINUTE], row_cost
    )
    if minute_ordering.has_long_ties:
        return Ordering.fit(
            hits, SESSION_KEY, [MINUTE, vector, "product_hash"], row_cost
        )
    return minute_ordering.then_by(vector)


def build_history_ordering(sessions: DataFrame) -> Ordering:
    """Build the per-client session ordering, with slice boundaries from any table of session keys."""
    return Ordering.fit(sessions, [CLIENT], SESSION_ORDER)


def with_previous_session(
    vectors: DataFrame, ordering: Ordering, *lag_columns: str, **measures: WindowMeasure
) -> DataFrame:
    """Add the previous session's stage and features, using zeros for a client's first session.

    Also adds ``session_position``, any extra window ``measures``, and the previous session's value
    of each column in ``lag_columns`` as ``previous_<column>``.
    """
    previous_session = previous_non_null(
        f"struct({', '.join(('stage_vector', 'session_features', *lag_columns))})"
    )
    measures = {"session_position": position(), **measures}
    return ordering.annotate(vectors, **measures, before=previous_session).selectExpr(
        *vectors.columns,
        *measures,
        *(f"before.{column} AS previous_{column}" for column in lag_columns),
        f"nvl(before.stage_vector, array_repeat(0D, {STAGE_DIM})) AS previous_stage",
        f"nvl(before.session_features, array_repeat(0D, {SESSION_DIM})) AS previous_features",
    )


def _scale_inputs(inputs: Iterable[str], bounds: Bounds) -> list[Column]:
    return min_max_scale({name: bounds[name] for name in inputs})
