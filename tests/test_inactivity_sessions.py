"""Tests for inactivity-based sessionization on synthetic hits: edge cases, skew and shuffles."""

import pytest
from pyspark.sql import functions as F

from cartcast.operators.frames import literal_frame
from cartcast.operators.hit_log import sessionize_by_inactivity
from cartcast.operators.ordering import SLICE
from tests.conftest import FAST_SPARK_CONF, STRESS_SPARK_CONF
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.shop import create_spark_session

COLUMNS = {
    "hit_id": "BIGINT",
    "client_id": "STRING",
    "session_tag": "STRING",
    "second": "BIGINT",
}


def sessionize_hits(spark, hits):
    hits_df = literal_frame(spark, hits, COLUMNS).withColumn(
        "hit_time", F.timestamp_seconds("second")
    )
    epoch_seconds = {name: F.unix_seconds(name) for name in ("started_at", "ended_at")}
    return sessionize_by_inactivity(hits_df).withColumns(epoch_seconds)


def test_handles_nulls_duplicates_and_overlapping_tags(quick_spark):
    hits = [
        # The gap of exactly 30 minutes is measured from tag x's last hit, although y started later.
        *[(1, "a", "x", 0), (2, "a", "y", 10), (3, "a", "x", 200), (4, "a", "y", 2000)],
        *[(5, "a", None, 3801), (5, "a", None, 3801), (6, "a", "", 3801)],
        *[(7, "", "x", 86399), (8, "", "x", 86400), (9, None, "x", 0)],
        *[
            (10, "b", "x", 5),
            (10, "b", "x", 6),
            (None, "b", "x", 6),
            (None, "b", "x", 6),
        ],
        *[
            (11, "c", "x", None),
            (12, "c", "y", None),
            (13, "c", "x", 7),
            (14, "d", "x", None),
        ],
    ]
    assert collect_sorted_values(sessionize_hits(quick_spark, hits), "*") == [
        ("", 1, 86399, 86399, 1, 1, 0),
        ("", 2, 86400, 86400, 1, 1, 0),
        ("a", 1, 0, 2000, 4, 2, 0),
        ("a", 2, 3801, 3801, 2, 1, 1),
        ("b", 1, 5, 6, 3, 1, 0),
        ("c", 2, 7, 7, 1, 1, 0),
    ]
    assert sessionize_hits(quick_spark, []).isEmpty()


def test_client_with_many_distinct_tags_is_split_into_slices(
    quick_spark, strained_spark
):
    hits = [
        (n, "robot", [None, "stuck", str(n)][n % 3], n // 4 * 40 + n // 250 * 5000)
        for n in range(1000)
    ]
    sliced_df = sessionize_hits(strained_spark, hits * 2)
    assert SLICE in sliced_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_values(sliced_df, "session_index", "hits") == [
        (n, 250) for n in range(1, 5)
    ]
    assert_same_rows(sliced_df, sessionize_hits(quick_spark, hits))


def test_hits_and_spans_are_each_shuffled_once(spark, monkeypatch):
    spark_session = create_spark_session(spark, FAST_SPARK_CONF | STRESS_SPARK_CONF)
    df_class, plans = type(spark_session.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        if df.sparkSession is spark_session:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    sessionize_hits(spark_session, [(1, "a", "x", 0), (2, "b", "x", 0)]).checkpoint()
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
