"""Traffic analysis: volume, reach, heavy hitters, late-arriving hits and prediction coverage."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.identifiers import get_id_segment
from cartcast.functions.times import SECONDS_PER_HOUR, midnight_epoch_seconds, utc_day
from cartcast.names import CLIENT, DAY, NOT_SET, SESSION_KEY
from cartcast.operators.frames import group_by_partition_bucket
from cartcast.operators.hit_log import VISIT_KEY, HitLog
from cartcast.operators.serving import LOOKED_UP_CONDITION
from cartcast.sources.catalog import keyed_table

# A day's reports are pulled at 01:00 on the next day.
PULL_DELAY_HOURS = 25
# 2 ** 14 registers give a standard error of 0.8%, in at most 16 kB per sketch.
HLL_LG_CONFIG_K = 14

CLIENT_SKETCHES = keyed_table(
    "client_sketches",
    {"dimension": "STRING", "label": "STRING", DAY: "DATE"},
    {"sketch": "BINARY"},
    day=DAY,
)


def compute_segment_volumes(raw_hits: DataFrame) -> DataFrame:
    """Compute daily hits, distinct clients and share of hits for each ID segment."""
    hits = raw_hits.select("hit_id", utc_day("hit_time").alias(DAY), CLIENT).distinct()
    volumes = hits.groupBy(DAY, get_id_segment().alias("segment")).agg(
        F.count("*").alias("hits"), F.count_distinct(CLIENT).alias("clients")
    )
    return volumes.withColumn(
        "share", F.col("hits") / F.sum("hits").over(Window.partitionBy(DAY))
    )


def summarize_late_hits(
    hit_log: HitLog, pull_delay_hours: int = PULL_DELAY_HOURS
) -> DataFrame:
    """Summarize the hits, sessions and revenue that arrived after each day's reports were pulled."""
    pulled_at = F.timestamp_seconds(
        midnight_epoch_seconds(DAY) + pull_delay_hours * SECONDS_PER_HOUR
    )
    sessions = (
        hit_log.hits("received_at", "revenue_cents")
        .withColumn("late", F.col("received_at") > pulled_at)
        .groupBy(*VISIT_KEY)
        .agg(
            F.count("*").alias("hits"),
            F.count_if("late").alias("late_hits"),
            F.expr("sum(if(late, revenue_cents, 0)) AS late_cents"),
            F.max("received_at").alias("last_arrival"),
        )
    )
    return sessions.groupBy(DAY).agg(
        F.sum("hits").alias("hits"),
        F.sum("late_hits").alias("late_hits"),
        F.expr("count_if(late_hits = hits) AS missed_sessions"),
        F.expr("count_if(late_hits BETWEEN 1 AND hits - 1) AS partial_sessions"),
        F.expr("sum(late_cents) / 100 AS late_revenue"),
        F.max("last_arrival").alias("last_arrival"),
    )


def compute_request_coverage(
    responses: DataFrame, user_reports: DataFrame
) -> DataFrame:
    """Compute the daily lookup hit rate, mean prediction age and number of clients with no prediction."""
    client_requests = (
        responses.where(LOOKED_UP_CONDITION)
        .groupBy(
            utc_day("tstamp").alias("request_day"), F.col("requested_id").alias(CLIENT)
        )
        .agg(
            F.count("*").alias("calls"),
            F.expr("count_if(status = 'ok') AS answered"),
            F.max("prediction_date").alias("prediction_date"),
        )
        .withColumn("age", F.datediff("request_day", "prediction_date"))
    )
    first_reports = user_reports.groupBy(CLIENT).agg(F.min(DAY).alias("known_since"))
    return (
        client_requests.join(first_reports, CLIENT, "left")
        .groupBy("request_day")
        .agg(
            F.expr("sum(calls) AS requests"),
            F.expr("sum(answered) AS found"),
            F.expr("sum(answered) / sum(calls) AS hit_rate"),
            F.expr("sum(age * calls) / sum(nvl2(age, calls, NULL)) AS mean_age_days"),
            F.expr("count_if(answered = 0) AS missed_clients"),
            F.expr(
                "count_if(answered = 0 AND known_since < request_day) AS missed_known_clients"
            ),
        )
    )


def _build_hll_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch, hashing first to support multiple columns and count empty strings."""
    return F.hll_sketch_agg(F.xxhash64(*columns), HLL_LG_CONFIG_K)


def _estimate_union_cardinality(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def build_client_sketches(raw_hits: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of daily clients for each browser and each device brand."""
    stack_sql = "stack(2, 'browser', browser, 'brand', mobile_device_branding) AS (dimension, label)"
    labelled_hits = raw_hits.where(F.isnotnull(CLIENT)).select(
        CLIENT, utc_day("hit_time").alias(DAY), F.expr(stack_sql)
    )
    grouped = labelled_hits.fillna({"label": NOT_SET}).groupBy(*CLIENT_SKETCHES.key)
    return grouped.agg(_build_hll_sketch(CLIENT).alias("sketch"))


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per label for each day, and for 'all' days by merging the sketches."""
    periods = F.explode(F.array(F.col(DAY).cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("dimension", "label", "period")
        .agg(_estimate_union_cardinality("sketch").alias("clients"))
    )


def estimate_rolling_reach(hit_reports: DataFrame, window_days: int) -> DataFrame:
    """Count rows and estimate distinct clients and sessions over a rolling window ending on each day.

    The table is scanned once to build daily sketches; only these are replicated for each window.
    """
    daily_sketches = hit_reports.groupBy(DAY).agg(
        F.count("*").alias("hit_rows"),
        _build_hll_sketch(CLIENT).alias("clients"),
        _build_hll_sketch(*SESSION_KEY).alias("sessions"),
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add(DAY, "age").alias(DAY))
        .agg(
            F.sum("hit_rows").alias("hit_rows"),
            _estimate_union_cardinality("clients").alias("clients"),
            _estimate_union_cardinality("sessions").alias("sessions"),
            F.min("age").alias("days_without_rows"),
        )
        .where("days_without_rows = 0")
        .drop("days_without_rows")
    )


def find_heavy_hitter_clients(raw_hits: DataFrame, share_threshold: float) -> DataFrame:
    """Find clients that account for more than ``share_threshold`` of the rows with a client ID.

    A fixed-size frequent-items sketch yields at most 2 / ``share_threshold`` candidates, with no
    false negatives. Only the candidates are counted exactly, which avoids shuffling a row for
    every other client.
    """
    client_ids = raw_hits.select(CLIENT).where(F.col(CLIENT).isNotNull())
    # The sketch's count error is at most 3.5 / max_items_tracked of the total row count.
    max_candidates = math.ceil(2 / share_threshold)
    max_items_tracked = math.ceil(10 / share_threshold)
    candidates = (
        group_by_partition_bucket(client_ids)
        .agg(
            F.expr(f"approx_top_k_accumulate({CLIENT}, {max_items_tracked}) AS summary")
        )
        .groupBy(F.lit(True))
        .agg(F.expr(f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"))
        .selectExpr(
            f"explode(approx_top_k_estimate(summary, {max_candidates}).item) AS suspect"
        )
    )
    counts = (
        client_ids.join(
            F.broadcast(candidates), F.col(CLIENT) == F.col("suspect"), "left"
        )
        .groupBy("suspect")
        .agg(F.count("*").alias("hits"))
    )
    candidate_struct = F.struct(F.col("suspect").alias(CLIENT), "hits")
    return (
        counts.agg(
            F.collect_list(candidate_struct).alias("suspects"),
            F.sum("hits").alias("total_hits"),
        )
        .select(F.inline("suspects"), "total_hits")
        .where(
            F.col(CLIENT).isNotNull()
            & (F.col("hits") > F.col("total_hits") * share_threshold)
        )
    )
