"""Feature distributions: scaling bounds, drift, clipping rates and sequence lengths.

Exact statistics first count each distinct value. The cumulative sums over those counts have only
one group per feature, so they rely on ``Ordering`` to distribute the work across many tasks.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.days import DayRange
from cartcast.functions.scaling import Bounds
from cartcast.names import CLIENT, DAY, SESSION_KEY
from cartcast.operators import completeness, parsing, vectors
from cartcast.operators.completeness import Features
from cartcast.operators.frames import (
    fill_missing_combinations,
    group_by_partition_bucket,
    union_all,
)
from cartcast.operators.ordering import Ordering, sum_before, total
from cartcast.operators.vectors import BOUNDS, HIT_INPUTS, SESSION_INPUTS, USER_INPUTS
from cartcast.runtime import materialize
from cartcast.sources.catalog import SESSION_MEASURES
from cartcast.sources.inputs import TableSource

SCALED_ENTITIES = (parsing.SESSIONS, parsing.HITS, parsing.PRODUCTS)
INPUTS_BY_LEVEL = {"user": USER_INPUTS, "session": SESSION_INPUTS, "hit": HIT_INPUTS}
# A KLL sketch of this size has a rank error of at most 0.04%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192


def compute_exact_bounds(source: TableSource, days: DayRange) -> DataFrame:
    """Compute the count, min, max and exact p99 of each session, hit and product measure."""
    entity_dfs = {
        entity: parsing.parse_features(source, entity, days)
        for entity in SCALED_ENTITIES
    }
    values = union_all(
        entity_dfs[e].unpivot([], e.measures, "feature", "value") for e in entity_dfs
    )
    counts = materialize(
        values.groupBy("feature", "value").agg(F.count("*").alias("times"))
    )
    cumulative_counts = Ordering.fit(counts, ["feature"], ["value"]).annotate(
        counts, smaller=sum_before("times"), all_times=total("times")
    )
    bounds = cumulative_counts.groupBy("feature").agg(
        F.sum("times").alias("value_count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.expr(
            "min(value) FILTER (WHERE 100 * (smaller + times) >= 99 * all_times) AS p99"
        ),
    )
    features = [measure for entity in SCALED_ENTITIES for measure in entity.measures]
    return fill_missing_combinations(bounds, {"feature": features}, ["value_count"])


def estimate_quantiles(
    source: TableSource, days: DayRange, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of each session, hit and product measure in one pass with KLL sketches."""

    def build_sketches(entity: parsing.Entity) -> DataFrame:
        sketch_structs_sql = ", ".join(
            f"""struct('{measure}' AS feature, count({measure}) AS value_count,
                kll_sketch_agg_double({measure}, {QUANTILE_SKETCH_SIZE}) AS sketch)"""
            for measure in entity.measures
        )
        grouped = group_by_partition_bucket(
            parsing.parse_features(source, entity, days)
        )
        return grouped.agg(F.expr(f"array({sketch_structs_sql}) AS each")).select(
            F.inline("each")
        )

    probabilities_sql = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    merged_sketch = F.expr(
        f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"
    )
    quantiles = F.expr(f"kll_sketch_get_quantile_double(sketch, {probabilities_sql})")
    estimates = (
        union_all(map(build_sketches, SCALED_ENTITIES))
        .groupBy("feature")
        .agg(F.sum("value_count").alias("value_count"), merged_sketch)
        .select("*", F.posexplode(quantiles).alias("place", "estimate"))
    )
    percentile = F.lit(list(percentiles))[F.col("place")]
    return estimates.select(
        "feature", percentile.alias("percent"), "value_count", "estimate"
    )


def compute_feature_drift(
    sessions: DataFrame, training_days: DayRange, prediction_days: DayRange
) -> DataFrame:
    """Compare each session measure across two periods by mean and exact Kolmogorov-Smirnov distance."""
    counts = materialize(
        sessions.unpivot([DAY], list(SESSION_MEASURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.count_if(training_days.covers()).alias("old"),
            F.count_if(prediction_days.covers()).alias("new"),
        )
    )
    cumulative_counts = Ordering.fit(counts, ["feature"], ["value"]).annotate(
        counts,
        old_below=sum_before("old"),
        old_total=total("old"),
        new_below=sum_before("new"),
        new_total=total("new"),
    )
    cdf_diff_sql = "try_divide(old_below + old, old_total) - try_divide(new_below + new, new_total)"
    drift = cumulative_counts.groupBy("feature").agg(
        F.expr("sum(old) AS training_count"),
        F.expr("sum(new) AS prediction_count"),
        F.expr("try_divide(sum(value * old), sum(old)) AS training_mean"),
        F.expr("try_divide(sum(value * new), sum(new)) AS prediction_mean"),
        F.expr(f"max(abs({cdf_diff_sql})) AS distance"),
    )
    return fill_missing_combinations(
        drift, {"feature": SESSION_MEASURES}, ["training_count", "prediction_count"]
    )


def compute_clipping_rates(features: Features, bounds: Bounds = BOUNDS) -> DataFrame:
    """Compute the out-of-bounds rate of each user, session and hit input, over complete records.

    Hits are pre-aggregated by session so that they are scanned only once.
    """
    session_hits = features.product_hits.groupBy(*SESSION_KEY).agg(
        *_build_clipping_aggregates("hit", bounds)
    )
    labelled_sessions = completeness.get_labelled_sessions(features).join(
        session_hits, list(SESSION_KEY)
    )
    sessions = materialize(
        completeness.filter_by_clients(labelled_sessions, features.users)
    )
    users = vectors.compute_user_measures(
        vectors.aggregate_client_sales(features.profiles, sessions)
    )
    hit_count_columns = session_hits.drop(*SESSION_KEY).columns
    totals = {
        "user": users.agg(*_build_clipping_aggregates("user", bounds)),
        "session": sessions.agg(*_build_clipping_aggregates("session", bounds)),
        "hit": sessions.agg(
            *(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in hit_count_columns)
        ),
    }

    def unpivot_slot_counts(level: str) -> DataFrame:
        slots = range(1, len(INPUTS_BY_LEVEL[level]) + 1)
        stack_args = ", ".join(
            f"{slot}, value_count, below_{slot}, above_{slot}" for slot in slots
        )
        stack_sql = (
            f"stack({len(slots)}, {stack_args}) AS (slot, value_count, below, above)"
        )
        return totals[level].selectExpr(f"'{level}' AS level", stack_sql)

    counts = union_all(map(unpivot_slot_counts, totals))
    return counts.withColumn(
        "clipped_share", F.expr("try_divide(below + above, value_count)")
    )


def _build_clipping_aggregates(level: str, bounds: Bounds) -> Iterator[Column]:
    yield F.expr("count(*) AS value_count")
    for slot, name in enumerate(INPUTS_BY_LEVEL[level], start=1):
        low, high = bounds[name]
        yield F.expr(f"count_if({name} < {low}D) AS below_{slot}")
        yield F.expr(f"count_if({name} > {high}D) AS above_{slot}")


def profile_sequence_lengths(features: Features) -> DataFrame:
    """Count actual and padded hits for the clients the model scores, bucketed by session count."""
    hit_counts = features.product_hits.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("hits")
    )
    first_browsers = features.users.groupBy(CLIENT).agg(
        F.min_by("browser", DAY).alias("browser")
    )
    clients = (
        completeness.filter_by_sessions(
            hit_counts, completeness.get_labelled_sessions(features)
        )
        .groupBy(CLIENT)
        .agg(
            F.count("*").alias("sessions"),
            F.sum("hits").alias("hits"),
            F.max("hits").alias("longest"),
        )
        .join(first_browsers.where("browser IS NOT NULL"), CLIENT)
    )
    size_bucket = F.expr("shiftleft(1, length(bin(sessions)) - 1) AS size_class")
    bucket_stats = clients.groupBy(size_bucket).agg(
        F.expr("count(*) AS clients"),
        F.expr("sum(sessions) AS sessions"),
        F.expr("sum(hits) AS real_hits"),
        F.expr("sum(sessions * longest) AS padded_hits"),
        F.expr("int(max(longest)) AS longest_session"),
    )
    return bucket_stats.withColumn(
        "padding_share", F.expr("(padded_hits - real_hits) / padded_hits")
    )
