"""Tests that order-dependent operations stay exact and spread across tasks under data skew."""

import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartcast.names import CLIENT, MINUTE, SESSION_KEY
from cartcast.operators import messages, vectors
from cartcast.operators.frames import literal_frame
from cartcast.operators.ordering import (
    SLICE_ROWS_SETTING,
    Ordering,
    next_non_null,
    position,
    previous_non_null,
    sum_before,
    total,
)
from cartcast.operators.recurrence import START_STATE, Recurrence, scan
from cartcast.runtime import SHUFFLE_PARTITIONS_SETTING
from tests.conftest import FAST_SPARK_CONF
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.shop import create_spark_session

MIDNIGHT = datetime(2025, 5, 4, tzinfo=UTC)
WINDOW_SPEC_SQL = "PARTITION BY who ORDER BY tag, n"


def make_skewed_rows(spark, num_rows):
    """Build a DataFrame with half its rows in one group, a quarter in another and long null runs."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 'hot', if(id % 4 = 1, 'warm', string(id % 31))) AS who",
        "string(id % 7) AS tag",
        "id AS n",
        "if(id % 7 IN (0, 2, 3) OR id % 5 = 0, NULL, id % 11) AS x",
    )


def running_sum() -> Recurrence:
    """Return a running-sum recurrence. Its state never decays, the worst case for slice convergence."""

    def advance(batch, lengths, initial_states):
        values = np.split(batch["n"].to_numpy(), np.cumsum(lengths)[:-1])
        sums = [
            initial_states[group] + np.cumsum(part)[:, None]
            for group, part in enumerate(values)
        ]
        return np.vstack(sums), np.array([part[-1] for part in sums])

    return Recurrence(["n"], 1, advance)


def test_hot_groups_are_split_into_small_slices(strained_spark):
    df = make_skewed_rows(strained_spark, 1_000)
    ordering = Ordering.fit(df, ["who"], ["tag", "n"])
    slice_sizes_df = ordering.arrange(df).groupBy(*ordering.partition).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 60


def test_small_tables_use_unsliced_window(quick_spark):
    assert not Ordering.fit(
        make_skewed_rows(quick_spark, 1_000), ["who"], ["tag", "n"]
    ).has_hot_groups


@pytest.mark.parametrize("cuts_from", ["true", "n % 3 = 0 AND tag < '4'"])
def test_sliced_windows_match_unsliced_windows_regardless_of_boundaries(
    strained_spark, cuts_from
):
    df = make_skewed_rows(strained_spark, 1_000)
    ordering = Ordering.fit(df.where(cuts_from), ["who"], ["tag", "n"])
    assert ordering.has_hot_groups
    annotated_df = ordering.annotate(
        df,
        a=position(),
        b=sum_before("x"),
        c=total("x"),
        d=previous_non_null("x"),
        e=next_non_null("x"),
    )
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({WINDOW_SPEC_SQL}) AS a",
        f"nvl(sum(x) OVER ({WINDOW_SPEC_SQL}), 0) - nvl(x, 0) AS b",
        "sum(x) OVER (PARTITION BY who) AS c",
        f"last(x, true) OVER ({WINDOW_SPEC_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS d",
        f"first(x, true) OVER ({WINDOW_SPEC_SQL} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS e",
    )
    assert_same_rows(annotated_df, expected_df)


@pytest.mark.parametrize("last_only", [False, True])
def test_scan_is_exact_for_non_decaying_recurrence(strained_spark, last_only):
    initial_state_sql = "if(who IN ('hot', '3'), 1000D, NULL)"
    df = make_skewed_rows(strained_spark, 160).selectExpr(
        "*",
        f"nvl2({initial_state_sql}, array({initial_state_sql}), NULL) AS {START_STATE}",
    )
    ordering = Ordering.fit(df, ["who"], ["tag", "n"])
    assert ordering.has_hot_groups
    expected_df = df.selectExpr(
        "who",
        "n",
        f"row_number() OVER ({WINDOW_SPEC_SQL}) AS step",
        f"array(nvl({initial_state_sql}, 0) + sum(n) OVER ({WINDOW_SPEC_SQL})) AS output",
    ).selectExpr(
        "*", "if(step = count(*) OVER (PARTITION BY who), output, NULL) AS state"
    )
    scanned_df = scan(df, ordering, running_sum(), ["n"], last_only)
    assert_same_rows(
        scanned_df, expected_df.where("state IS NOT NULL" if last_only else "true")
    )


@pytest.mark.parametrize("distinct_vectors", [1, 97])
def test_minute_with_many_products_is_split_into_slices(
    strained_spark, distinct_vectors
):
    df = strained_spark.range(1_000, numPartitions=2).selectExpr(
        *(f"'one' AS {name}" for name in SESSION_KEY),
        f"if(id < 900, '1200', string(1150 + id % 100)) AS {MINUTE}",
        "string(id) AS product_name",
        *(f"double(id % {distinct_vectors}) AS {name}" for name in vectors.HIT_INPUTS),
    )
    hits_df = vectors.hit_vectors(df)
    ordering = vectors.hit_order(hits_df, df.select(*SESSION_KEY, MINUTE))
    slice_sizes_df = ordering.arrange(hits_df).groupBy(*ordering.partition).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 60
    numbered_hits = collect_sorted_values(
        ordering.number(hits_df, "n"), "n", MINUTE, "hit_features"
    )
    sorted_hits = collect_sorted_values(hits_df, MINUTE, "hit_features")
    assert numbered_hits == [(n, *hit) for n, hit in enumerate(sorted_hits, start=1)]


def make_page_calls(calls_df):
    return calls_df.withColumns(
        {
            "tstamp": F.timestamp_seconds(F.col("second") + MIDNIGHT.timestamp()),
            "decision": F.lit("n/a"),
        }
    )


def compute_holds_sequentially(calls):
    holds = []
    for client, second, request_id in sorted(calls):
        call_time = MIDNIGHT + timedelta(seconds=second)
        hold = holds[-1] if holds else {CLIENT: None}
        if hold[CLIENT] != client or call_time >= hold["opened_at"] + timedelta(
            hours=2
        ):
            hold = {
                CLIENT: client,
                "opened_at": call_time,
                "request_id": request_id,
                "calls": 0,
            }
            holds.append(hold)
        hold["calls"] += 1
    return holds


def test_holds_match_sequential_reference(strained_spark):
    rng = random.Random(0)
    clients = ["robot"] * 30 + ["regular"] * 3 + ["a", "b"]
    calls = [(rng.choice(clients), 600 * rng.randrange(500), n) for n in range(1_500)]
    schema = {CLIENT: "STRING", "second": "INT", "request_id": "BIGINT"}
    holds_df = messages.find_holds(
        make_page_calls(literal_frame(strained_spark, calls, schema))
    )
    assert_same_rows(holds_df.drop("decision"), compute_holds_sequentially(calls))


def test_continuous_bot_traffic_is_spread_across_partitions(spark):
    conf = {SLICE_ROWS_SETTING: "5000", SHUFFLE_PARTITIONS_SETTING: "8"}
    spark_session = create_spark_session(spark, FAST_SPARK_CONF | conf)
    bot_exprs = (f"'robot' AS {CLIENT}", "id / 16 AS second", "id AS request_id")
    calls = [("robot", n / 16, n) for n in range(960 * 250)]
    calls_df = make_page_calls(spark_session.range(len(calls)).selectExpr(*bot_exprs))
    events_df, ordering = messages.build_hold_events(calls_df)
    partition_sizes_df = (
        ordering.arrange(events_df).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < events_df.count() / 3
    assert_same_rows(
        messages.find_holds(calls_df).drop("decision"),
        compute_holds_sequentially(calls),
    )
