"""Cleaning and sessionization of the shop's raw hit log."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.days import ALL_DAYS, DayRange
from cartcast.functions.identifiers import in_segment, session_id
from cartcast.functions.times import seconds_between, time_bucket, utc_day
from cartcast.names import CLIENT, DAY, SESSION
from cartcast.operators.frames import splittable_join
from cartcast.operators.ordering import (
    SLICE,
    Ordering,
    max_before,
    position,
    sum_before,
)
from cartcast.runtime import materialize

# Identifies a session in the log. Equivalent to the session id, but cheaper to shuffle.
VISIT_KEY = (CLIENT, DAY, "session_tag")
HIT_ORDER = ("hit_time", "hit_id")
SESSION_TIMEOUT_SECONDS = 30 * 60
# Must divide a day and be below the timeout. All of a bot's hits in one bucket go to one task.
SPAN_SECONDS = 5 * 60

# Sum revenue in whole cents so that totals do not depend on row order.
_REVENUE_CENTS = """if(
    shop_action = 'purchase' AND products IS NOT NULL,
    aggregate(products, 0D, (cents, p) -> cents + coalesce(double(p.quantity) * p.price_cents, 0)),
    0D)"""


@dataclass(frozen=True)
class HitLog:
    """Reportable hits: those with a session tag and a client id in one of the segments.

    ``delivered`` may contain duplicates unless ``is_distinct`` is set; it is cheaper to use when
    duplicates are harmless. ``is_gathered`` means it is partitioned by session and has no hot
    sessions.
    """

    delivered: DataFrame
    is_distinct: bool = False
    is_gathered: bool = False

    @classmethod
    def clean(cls, raw_hits: DataFrame, days: DayRange = ALL_DAYS) -> Self:
        """Clean a batch or streaming DataFrame of raw hits and filter it to the given UTC days."""
        is_valid = (
            in_segment()
            & F.col("session_tag").isNotNull()
            & days.covers_time("hit_time")
        )
        cleaned = raw_hits.where(is_valid).withColumns(
            {
                DAY: utc_day("hit_time"),
                "is_pageview": F.expr("hit_type <=> 'pageview'"),
                "is_purchase": F.expr("shop_action <=> 'purchase'"),
                "revenue_cents": F.expr(_REVENUE_CENTS),
            }
        )
        return cls(cleaned)

    def hits(self, *columns: str) -> DataFrame:
        """Return deduplicated hits with id, ``VISIT_KEY`` and the given columns or SQL expressions.

        Duplicates are identical in every column, so a hash aggregate removes them without the sort
        needed to pick one row per key.
        """
        df = self.delivered.selectExpr(*dict.fromkeys(["hit_id", *VISIT_KEY, *columns]))
        return df if self.is_distinct else df.distinct()

    def where(self, condition: str | Column) -> Self:
        """Filter hits by a condition before deduplication."""
        return replace(self, delivered=self.delivered.where(condition))

    def numbered(self, *columns: str) -> DataFrame:
        """Like ``hits``, but add each hit's time and ``hit_position`` within its session.

        Even a single session can be a hot key, because a bot may reuse one tag for a whole day.
        """
        return self.session_order().number(
            self.hits("hit_time", *columns), "hit_position"
        )

    def session_order(self) -> Ordering:
        """Return the ordering of hits within each session, with hot sessions split into slices."""
        if self.is_gathered:
            return Ordering(VISIT_KEY, HIT_ORDER)
        return Ordering.fit(self.delivered, VISIT_KEY, HIT_ORDER)

    def with_sessions(self, sessions: DataFrame) -> DataFrame:
        """Left join the ``delivered`` hits to ``sessions`` on ``VISIT_KEY``."""
        if self.is_gathered:
            return self.delivered.join(sessions, list(VISIT_KEY), "left")
        return splittable_join(self.delivered, sessions, VISIT_KEY, "left")

    def hits_by_session(self, ordering: Ordering, *columns: str) -> DataFrame:
        """Like ``hits``, but co-located and sorted per session, or per slice of a hot session.

        This layout compresses well, and session totals pre-aggregate to one row before a shuffle.
        The sort also makes duplicates adjacent. They are only dropped in a separate shuffle first
        if there are enough of them to overload a task.
        """
        selected_cols = list(dict.fromkeys([*VISIT_KEY, *HIT_ORDER, *columns]))
        df = (
            self.hits(*selected_cols)
            if ordering.has_long_ties
            else self.delivered.select(*selected_cols)
        )
        dedup_window = Window.partitionBy(
            *dict.fromkeys([*ordering.partition, *selected_cols])
        ).orderBy("hit_id")
        numbered = ordering.spread(df).withColumn(
            "copy", F.row_number().over(dedup_window)
        )
        return numbered.where("copy = 1").drop("copy", SLICE)

    def per_session(
        self, ordering: Ordering, report_fn: Callable[[Self], DataFrame]
    ) -> DataFrame:
        """Compute a report that only groups within sessions, sharing one shuffle across its steps.

        Hot sessions are processed separately, so each step can partition them by its own finer key.
        """
        is_hot = (
            F.isnotnull(ordering.slice_number)
            if ordering.has_hot_groups
            else F.lit(False)
        )
        partitioned = self.delivered.where(~is_hot).repartition(*VISIT_KEY)
        result = report_fn(replace(self, delivered=partitioned, is_gathered=True))
        return (
            result.unionByName(report_fn(self.where(is_hot)))
            if ordering.has_hot_groups
            else result
        )


def with_session_id(df: DataFrame) -> DataFrame:
    """Add the session id to a DataFrame that has the ``VISIT_KEY`` columns."""
    return df.withColumn(SESSION, session_id("session_tag"))


def sessionize_by_inactivity(raw_hits: DataFrame) -> DataFrame:
    """Split hits into sessions at UTC midnight or after more than 30 idle minutes, ignoring tags.

    A session boundary cannot fall inside a short time bucket, so hits are pre-aggregated per bucket
    and tag. Only the resulting spans are sorted, in slices for hot clients.
    """
    hits = raw_hits.where(F.isnotnull(CLIENT)).select(CLIENT, "session_tag", *HIT_ORDER)
    spans = materialize(_aggregate_tagged_spans(hits))
    ordering = Ordering.fit(spans, [CLIENT], ["started_at", "session_tag"])

    is_same_session = (
        seconds_between("last_seen", "started_at") <= SESSION_TIMEOUT_SECONDS
    ) & (utc_day("last_seen") == utc_day("started_at"))
    # Hits with a null timestamp share the client's first session index and are not reported.
    is_repeated_null_time = F.expr("started_at IS NULL AND place > 1")
    with_last_seen = ordering.annotate(
        spans, last_seen=max_before("ended_at"), place=position()
    )
    flagged = with_last_seen.withColumn(
        "opens", F.when(is_same_session | is_repeated_null_time, 0).otherwise(1)
    )
    numbered = ordering.annotate(
        flagged.drop("last_seen", "place"), earlier=sum_before("opens")
    )

    # A hot client may have too many tags for collect_set, so use a distributed distinct count.
    tag = F.col("session_tag")
    tag_count = (
        F.count_distinct(tag) if ordering.has_hot_groups else F.size(F.collect_set(tag))
    )
    return (
        numbered.where("started_at IS NOT NULL")
        .groupBy(CLIENT, F.expr("int(earlier + opens) AS session_index"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("hits").alias("hits"),
            tag_count.cast("long").alias("tags"),
            F.expr("sum(if(session_tag IS NULL, hits, 0)) AS untagged_hits"),
        )
    )


def _aggregate_tagged_spans(hits: DataFrame) -> DataFrame:
    """Return the start time, end time and distinct hit count per client, tag and time bucket.

    Duplicates share a dense rank, so the last rank is the distinct count, with no extra shuffle to
    deduplicate.
    """
    bucket = time_bucket("hit_time", SPAN_SECONDS)
    partitioned = hits.repartition(CLIENT, "session_tag", bucket).withColumn(
        "slot", bucket
    )
    bucket_window = Window.partitionBy(CLIENT, "session_tag", "slot").orderBy(
        *HIT_ORDER
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_stats = partitioned.select(
        CLIENT,
        "session_tag",
        F.min("hit_time").over(running_window).alias("started_at"),
        F.col("hit_time").alias("ended_at"),
        F.dense_rank().over(bucket_window).cast("long").alias("hits"),
        F.lead(F.lit(False), default=True).over(bucket_window).alias("is_last"),
    )
    return running_stats.where("is_last").drop("is_last")
