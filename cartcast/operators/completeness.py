"""Completeness filters that keep the sessions and clients present in every report.

Sessions are joined on the full session key, which avoids skew from hot clients.
Client-level joins either aggregate to one row per client first or use ``splittable_join``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.days import DayRange
from cartcast.functions.stages import stage_bit, stage_label, stage_name
from cartcast.names import CLIENT, DAY, MINUTE, NOT_SET, SESSION_KEY
from cartcast.operators import parsing
from cartcast.operators.frames import get_day_range, splittable_join, union_all
from cartcast.operators.parsing import Entity
from cartcast.runtime import map_concurrently, materialize
from cartcast.sources import catalog
from cartcast.sources.inputs import TableSource


@dataclass(frozen=True)
class Features:
    """Typed features for a date range, plus the three reports that need no parsing."""

    source: TableSource
    days: DayRange
    of_entity: Callable[[Entity], DataFrame]

    @classmethod
    def parsed(cls, source: TableSource, days: DayRange) -> Self:
        """Parse features on demand from the stored reports."""
        return cls(
            source, days, lambda entity: parsing.parse_features(source, entity, days)
        )

    @classmethod
    def written(cls, tables: TableSource, source: TableSource) -> Self:
        """Read features from the ``tables`` that the parse stage wrote for ``source``."""
        days = get_day_range(tables.read(catalog.SESSION_FEATURES))
        return cls(source, days, lambda entity: tables.read(entity.features))

    def computed_once(self, *entities: Entity) -> Self:
        """Return a copy with the given entities' features materialized for reuse."""
        materialized = map_concurrently(
            self.source.spark, map(self.of_entity, entities), materialize
        )
        cache = dict(zip(entities, materialized, strict=True))
        return replace(
            self, of_entity=lambda e: cache[e] if e in cache else self.of_entity(e)
        )

    def of_clients(self, clients: DataFrame) -> Self:
        """Return a copy with the typed features filtered to the given clients."""
        return replace(
            self, of_entity=lambda e: filter_by_clients(self.of_entity(e), clients)
        )

    @cached_property
    def users(self) -> DataFrame:
        return self.of_entity(parsing.USERS)

    @cached_property
    def sessions(self) -> DataFrame:
        return self.of_entity(parsing.SESSIONS)

    @cached_property
    def hits(self) -> DataFrame:
        return self.of_entity(parsing.HITS)

    @cached_property
    def products(self) -> DataFrame:
        return self.of_entity(parsing.PRODUCTS)

    @cached_property
    def hit_keys(self) -> DataFrame:
        """Session key and minute of all hits and products, valid or not, read without parsing."""
        hits, products = (
            self.source.read(table, self.days).select(*SESSION_KEY, MINUTE)
            for table in (catalog.HIT_REPORTS, catalog.PRODUCT_REPORTS)
        )
        return hits.union(products.where(F.isnotnull(MINUTE)))

    @cached_property
    def stages(self) -> DataFrame:
        return self.source.read(catalog.STAGE_REPORTS, self.days)

    @cached_property
    def window_indexes(self) -> DataFrame:
        return self.source.read(catalog.SESSION_INDEXES, self.days)

    @cached_property
    def all_indexes(self) -> DataFrame:
        """Session indexes for all days, since session counts extend beyond the date range."""
        return self.source.read(catalog.SESSION_INDEXES)

    @cached_property
    def all_brands(self) -> DataFrame:
        """Brand reports for all days, since each client keeps its first-seen brand."""
        return self.source.read(catalog.BRAND_REPORTS)

    @cached_property
    def profiles(self) -> DataFrame:
        return build_client_profiles(self.users, self.all_indexes, self.all_brands)

    @cached_property
    def product_hits(self) -> DataFrame:
        return join_hits_with_products(self.hits, self.products)


def build_stage_labels(stages: DataFrame) -> DataFrame:
    """Return one row per session with its ``shopping_stage`` label and ``stage_name``."""
    return (
        stages.groupBy(*SESSION_KEY)
        .agg(F.bit_or(stage_bit()).alias("mask"))
        .select(*SESSION_KEY, stage_label("mask").alias("shopping_stage"))
        .withColumn("stage_name", stage_name())
    )


def join_hits_with_products(hits: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per hit minute and product, with product measures of 0 if none matches.

    Equivalent to a left join on the minute, but partitioned by session, as all downstream steps
    require. A session has at most one row per minute of the day and catalogue product.
    """
    join_keys = [*SESSION_KEY, MINUTE]
    unioned = union_all(
        [
            hits.select(*join_keys, F.struct(*catalog.HIT_MEASURES).alias("hit")),
            products.dropna(subset=join_keys).select(
                *join_keys, "product_name", *catalog.PRODUCT_MEASURES
            ),
        ]
    )
    minute_window = Window.partitionBy(*join_keys)
    joined = unioned.repartition(*SESSION_KEY).withColumns(
        {
            "minute_hits": F.collect_list("hit").over(minute_window),
            "has_products": F.bool_or(F.isnull("hit")).over(minute_window),
        }
    )
    return joined.selectExpr(
        *join_keys,
        "coalesce(product_name, '') AS product_name",
        "inline(CASE WHEN hit IS NULL THEN minute_hits WHEN NOT has_products THEN array(hit) END)",
        *(
            f"coalesce({measure}, 0D) AS {measure}"
            for measure in catalog.PRODUCT_MEASURES
        ),
    )


def filter_by_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep rows whose session is in ``sessions``, which must be unique on the session key.

    Unlike a semi join, this inner join is not pushed down and leaves rows partitioned by session.
    """
    return df.join(sessions.selectExpr(*SESSION_KEY), list(SESSION_KEY))


def filter_by_clients(df: DataFrame, clients: DataFrame) -> DataFrame:
    """Keep rows whose client is in ``clients``, which should be unique per client and day."""
    return splittable_join(df, clients.select(CLIENT), [CLIENT], "left_semi")


def get_labelled_sessions(features: Features) -> DataFrame:
    """Inner join session features with session indexes and stage labels."""
    join_keys = list(SESSION_KEY)
    indexed = features.sessions.join(features.window_indexes, join_keys)
    return indexed.join(build_stage_labels(features.stages), join_keys)


def get_sessions_with_hits(features: Features) -> DataFrame:
    """Return labelled sessions that have hits, based only on data from each session's own day."""
    session_keys = features.hits.selectExpr(*SESSION_KEY).distinct()
    sessions_with_hits = filter_by_sessions(
        get_labelled_sessions(features), session_keys
    )
    return sessions_with_hits.selectExpr(*catalog.FILTERED_SESSIONS.columns)


def get_complete_sessions(features: Features) -> DataFrame:
    """Return labelled sessions with hits whose client has user features in the date range."""
    return filter_by_clients(get_sessions_with_hits(features), features.users)


def filter_to_complete_sessions(
    hits: DataFrame, features: Features, has_hot_sessions: bool = False
) -> DataFrame:
    """Filter hit-derived rows to those that belong to complete sessions.

    Each row already implies that its session has hits, which avoids a second scan of the hits.
    """
    sessions = filter_by_clients(get_labelled_sessions(features), features.users)
    if has_hot_sessions:
        return splittable_join(hits, sessions.selectExpr(*SESSION_KEY), SESSION_KEY)
    return filter_by_sessions(hits, sessions)


def build_client_profiles(
    users: DataFrame,
    indexes: DataFrame,
    brands: DataFrame,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Return totals and first-seen device and brand per client with user features and an index.

    If given, ``scope_cols`` must exist in all three inputs and are added to the grouping key.
    """
    key_cols = [*scope_cols, CLIENT]
    aggregated_users = users.groupBy(key_cols).agg(*user_aggregates())
    session_counts = indexes.groupBy(key_cols).agg(
        F.max("session_index").alias("session_count")
    )
    first_brands = brands.groupBy(key_cols).agg(_earliest("mobile_device_branding"))
    return (
        aggregated_users.join(session_counts, key_cols)
        .join(first_brands, key_cols, "left")
        .fillna({"mobile_device_branding": NOT_SET})
        .selectExpr(*scope_cols, *catalog.FILTERED_USERS.columns)
    )


def user_aggregates() -> list[Column]:
    """Return expressions that aggregate a client's daily user features into one row."""
    sums = (F.expr(f"sum({name}) AS {name}") for name in catalog.USER_MEASURES)
    return [_earliest("device_category"), _earliest("browser"), *sums]


def complete_users(features: Features, sessions: DataFrame) -> DataFrame:
    """Return profiles of the clients in ``sessions`` (sessions with hits, or complete sessions)."""
    return features.profiles.join(sessions.select(CLIENT).distinct(), CLIENT)


def _earliest(column: str) -> Column:
    return F.expr(f"min_by({column}, {DAY}) AS {column}")
