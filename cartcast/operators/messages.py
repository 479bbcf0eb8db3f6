"""Decision holds and purchase attribution for the messages shown to clients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    seconds_between,
    utc_day,
)
from cartcast.names import CLIENT
from cartcast.operators.frames import splittable_join, union_all
from cartcast.operators.ordering import (
    Ordering,
    next_non_null,
    previous_non_null,
    sum_before,
)
from cartcast.runtime import materialize

# A page reuses its decision for two hours. The purchase attribution window is 30 minutes.
HOLD_SECONDS = 2 * SECONDS_PER_HOUR
CONVERSION_SECONDS = 30 * 60
_HOLD_MICROS = HOLD_SECONDS * MICROS_PER_SECOND


def build_message_timeline(calls: DataFrame, raw_hits: DataFrame) -> DataFrame:
    """Union page calls and deduplicated purchases into events identified by request or hit id."""
    call_events = calls.selectExpr(
        CLIENT, "tstamp", "false AS is_purchase", "request_id AS event_id", "message"
    )
    purchases = raw_hits.where(
        f"shop_action = 'purchase' AND {CLIENT} IS NOT NULL"
    ).selectExpr(
        CLIENT, "hit_time AS tstamp", "true AS is_purchase", "hit_id AS event_id"
    )
    return union_all([call_events, purchases.distinct()])


def attribute_purchases(timeline: DataFrame) -> DataFrame:
    """Annotate each page call with the client's first purchase 0 to 30 minutes later, if any.

    A window function looks up the next purchase in time order. This avoids a many-to-many join
    between a client's calls and purchases.
    """
    ordering = Ordering.fit(timeline, [CLIENT], ["tstamp", "is_purchase", "event_id"])
    next_purchase = next_non_null("if(is_purchase, struct(tstamp, event_id), NULL)")
    delay = seconds_between("tstamp", "purchase.tstamp")
    return (
        ordering.annotate(timeline, purchase=next_purchase)
        .where("NOT is_purchase")
        .withColumns(
            {
                "request_id": F.col("event_id"),
                "purchase_hit_id": F.when(
                    delay <= CONVERSION_SECONDS, F.col("purchase.event_id")
                ),
                "seconds_to_purchase": F.when(delay <= CONVERSION_SECONDS, delay),
            }
        )
        .drop("is_purchase", "event_id", "purchase")
    )


def compute_conversion_rates(attributed_calls: DataFrame) -> DataFrame:
    """Compute call counts, client counts and the conversion rate per day and message.

    Each client counts once, so a bot with many calls does not skew the rate.
    """
    return (
        attributed_calls.groupBy(
            utc_day("tstamp").alias("request_day"), "message", CLIENT
        )
        .agg(
            F.count("*").alias("calls"),
            F.expr("count(purchase_hit_id) > 0 AS converted"),
        )
        .groupBy("request_day", "message")
        .agg(
            F.sum("calls").alias("calls"),
            F.count("*").alias("clients"),
            F.count_if("converted").alias("converted_clients"),
            F.expr("count_if(converted) / count(*) AS conversion_rate"),
        )
    )


def find_holds(calls: DataFrame) -> DataFrame:
    """Return one row per hold, the period in which a client reuses the opening call's decision.

    Each hold depends on when the previous one expires, but no task scans a client's calls
    sequentially. A call after a gap of at least the hold duration always opens a hold, which
    resolves nearly all clients. In longer runs, each call points to its successor: the first call
    after its own candidate hold expires. Pointer jumping follows these links from the known
    openers, doubling the distance covered in each iteration.
    """
    key = [CLIENT, "opened_at"]
    candidates = materialize(_find_candidate_holds(calls))
    edges = candidates.where("successor IS NOT NULL").select(*key, "successor", "opens")
    holds, reached_dfs = candidates.where("opens"), []
    while not (openers := edges.where("opens")).isEmpty():
        reached = openers.selectExpr(
            CLIENT, "successor AS opened_at", "true AS is_reached"
        )
        reached_dfs.append(reached)
        next_hop = edges.selectExpr(
            CLIENT, "opened_at AS successor", "successor AS beyond"
        )
        two_hop = splittable_join(edges, next_hop, [CLIENT, "successor"]).join(
            reached, key, "left"
        )
        edges = materialize(
            two_hop.selectExpr(
                *key, "beyond AS successor", "nvl(is_reached, opens) AS opens"
            )
        )
    if reached_dfs:
        holds = holds.unionByName(
            candidates.join(union_all(reached_dfs), key, "left_semi")
        )
    return holds.select("opener.*", *key, "calls")


def build_hold_events(calls: DataFrame) -> tuple[DataFrame, Ordering]:
    """Return hold start and expiry events for each client and call time, and their ordering."""
    call_times = calls.groupBy(CLIENT, F.col("tstamp").alias("opened_at")).agg(
        F.min(F.struct("request_id", "decision")).alias("opener"),
        F.count("*").alias("calls"),
    )
    start = "unix_micros(opened_at)"
    stack_expr = (
        f"stack(2, {start}, true, {start} + {_HOLD_MICROS}, false) AS (micros, is_call)"
    )
    events = materialize(call_times).selectExpr("*", stack_expr)
    return events, Ordering.fit(events, [CLIENT], ["micros", "is_call"])


def _find_candidate_holds(calls: DataFrame) -> DataFrame:
    """Return one candidate hold per client and call time, flagging those guaranteed to open."""
    events, ordering = build_hold_events(calls)
    call_time = "if(is_call, micros, NULL)"
    annotated = ordering.annotate(
        events,
        calls_before=sum_before("if(is_call, calls, 0)"),
        last_call=previous_non_null(call_time),
        next_call=next_non_null(call_time),
    )
    has_successor = f"NOT is_call AND next_call - last_call < {_HOLD_MICROS}"
    return annotated.groupBy(CLIENT, "opened_at", "opener").agg(
        F.expr("max(calls_before) - min(calls_before) AS calls"),
        F.expr(
            f"bool_or(is_call AND nvl(micros - last_call >= {_HOLD_MICROS}, true)) AS opens"
        ),
        F.expr(
            f"timestamp_micros(max(if({has_successor}, next_call, NULL))) AS successor"
        ),
    )
