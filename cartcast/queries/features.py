"""Queries that turn stored reports into typed features, complete sessions and model input vectors."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.analysis import json_shapes, report_quality
from cartcast.days import DayRange
from cartcast.names import MINUTE, SESSION, SESSION_KEY
from cartcast.operators import completeness, parsing, vectors
from cartcast.operators.completeness import Features
from cartcast.operators.frames import union_all
from cartcast.plans.stages import RECORD_QUARANTINE
from cartcast.queries.defaults import FEATURE_DAYS
from cartcast.sources.catalog import JSON_COLUMNS, STAGE_REPORTS
from cartcast.sources.inputs import InputFolder
from cartcast.sources.warehouse import Warehouse


def parse_user_features(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Parse device, browser, revenue and transactions from each valid user record."""
    return Features.parsed(InputFolder(spark, data_dir), days).users


def parse_session_features(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Parse the eleven typed fields of each valid session record."""
    return Features.parsed(InputFolder(spark, data_dir), days).sessions


def parse_hit_features(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Parse the time on page from each valid hit record."""
    return Features.parsed(InputFolder(spark, data_dir), days).hits


def parse_product_features(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Parse the seven measures of each valid product record."""
    return Features.parsed(InputFolder(spark, data_dir), days).products


def rejected_report_records(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Quarantine unparseable records with their JSON, and list them with the rejection reason."""
    source = InputFolder(spark, data_dir)
    quarantine = Warehouse.scratch(spark).table(RECORD_QUARANTINE)
    quarantine.overwrite(
        union_all(
            parsing.parse_rejects(source, entity, days) for entity in parsing.ENTITIES
        )
    )
    return quarantine.read().drop(*JSON_COLUMNS)


def infer_record_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every path and value type in the stored JSON, with its row count."""
    return json_shapes.profile_json_paths(InputFolder(spark, data_dir))


def check_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the Spark type of each stored JSON column and compare it with the declared type."""
    return json_shapes.infer_json_schemas(InputFolder(spark, data_dir))


def report_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field order used in the stored reports and the days on which it occurs."""
    return json_shapes.profile_header_layouts(InputFolder(spark, data_dir))


def reconcile_user_revenue(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Find revenue mismatches between the user and session reports, per client and day."""
    features = Features.parsed(InputFolder(spark, data_dir), days)
    return report_quality.find_revenue_mismatches(features.users, features.sessions)


def hits_with_products(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Left join each hit minute to its products, filling with zeros where there is no match."""
    return Features.parsed(InputFolder(spark, data_dir), days).product_hits


def unmatched_product_sales(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Return the daily sales excluded from the model inputs because no hit minute matches them."""
    features = Features.parsed(InputFolder(spark, data_dir), days)
    return report_quality.compute_product_join_coverage(
        features.products, features.hits
    )


def session_stage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each session's set of shopping stages to one of the six labels."""
    return completeness.build_stage_labels(
        InputFolder(spark, data_dir).read(STAGE_REPORTS)
    )


def complete_sessions(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Return the sessions that have features, an index, hits, stages and a known client."""
    return completeness.get_complete_sessions(
        Features.parsed(InputFolder(spark, data_dir), days)
    )


def complete_users(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Return one profile for each client that has a complete session."""
    features = Features.parsed(InputFolder(spark, data_dir), days)
    return completeness.complete_users(
        features, completeness.get_sessions_with_hits(features)
    )


def completeness_losses(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Count the sessions excluded from the model inputs, by day and reason."""
    return report_quality.compute_session_coverage(InputFolder(spark, data_dir), days)


def brand_browser_rates(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Compute transactions per client and revenue per transaction by device brand and browser."""
    features = Features.parsed(InputFolder(spark, data_dir), days)
    sales = vectors.aggregate_client_sales(
        features.profiles, completeness.get_sessions_with_hits(features)
    )
    return vectors.compute_brand_browser_rates(sales)


def user_vectors(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Build the eight-feature vector for each complete client."""
    features = Features.parsed(InputFolder(spark, data_dir), days)
    sales = vectors.aggregate_client_sales(
        features.profiles, completeness.get_sessions_with_hits(features)
    )
    return vectors.user_vectors(sales)


def session_vectors(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Build each complete session's fourteen features and one-hot stage, numbered per client."""
    features = Features.parsed(InputFolder(spark, data_dir), days)
    sessions = vectors.session_vectors(completeness.get_complete_sessions(features))
    ordering = vectors.build_history_ordering(features.window_indexes)
    return ordering.number(sessions, "session_position").select(
        *SESSION_KEY, "session_position", "session_features", "stage_vector"
    )


def hit_vectors(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """Build the eight-feature vector for each hit in a complete session, numbered per session."""
    features = Features.parsed(InputFolder(spark, data_dir), days)
    hits = vectors.hit_vectors(features.product_hits)
    ordering = vectors.hit_order(hits, features.hit_keys)
    filtered_hits = completeness.filter_to_complete_sessions(
        hits, features, ordering.has_hot_groups
    )
    numbered_hits = ordering.number(filtered_hits, "hit_position")
    return numbered_hits.select(*SESSION_KEY, "hit_position", MINUTE, "hit_features")


def previous_session_inputs(
    spark: SparkSession, data_dir: str, *, days: DayRange = FEATURE_DAYS
) -> DataFrame:
    """For each complete session, return the stage and features of the client's previous session."""
    features = Features.parsed(InputFolder(spark, data_dir), days)
    sessions = vectors.session_vectors(completeness.get_complete_sessions(features))
    ordering = vectors.build_history_ordering(features.window_indexes)
    lagged_sessions = vectors.with_previous_session(sessions, ordering, SESSION)
    return lagged_sessions.selectExpr(
        *SESSION_KEY,
        "int(session_position) AS session_position",
        "previous_session_id",
        "previous_stage",
        "previous_features",
    )
