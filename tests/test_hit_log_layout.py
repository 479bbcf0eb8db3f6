"""Tests that partitioning the hit log by session avoids shuffles without changing any report."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartcast.days import ALL_DAYS
from cartcast.operators import reports
from cartcast.operators.hit_log import VISIT_KEY, HitLog
from cartcast.operators.ordering import SLICE_ROWS_SETTING
from cartcast.plans.ingestion import rebuild_reports
from cartcast.runtime import SHUFFLE_PARTITIONS_SETTING
from cartcast.sources.warehouse import Warehouse
from tests.conftest import FAST_SPARK_CONF
from tests.support.compare import assert_same_rows
from tests.support.shop import create_spark_session

DIMENSION_COLUMNS = (
    "device_category",
    "browser",
    "mobile_device_branding",
    "city",
    "country",
)


def make_skewed_hit_log(spark, slice_rows: int) -> HitLog:
    """Build a synthetic hit log in which half of the distinct hits belong to one session.

    Every hit appears twice, and one has 200 additional duplicates.
    """
    conf = {SLICE_ROWS_SETTING: str(slice_rows), SHUFFLE_PARTITIONS_SETTING: "4"}
    ids_df = create_spark_session(spark, FAST_SPARK_CONF | conf).range(
        800, numPartitions=2
    )
    hits_df = ids_df.selectExpr("if(id < 600, id % 300, 0) AS hit_id").selectExpr(
        "hit_id",
        "timestamp_seconds(1746000000 + hit_id * 7) AS hit_time",
        "concat('GA1.', hit_id % 2) AS client_id",
        "if(hit_id % 2 = 0, 'stuck', string(hit_id % 30)) AS session_tag",
        "if(hit_id % 7 = 0, 'event', 'pageview') AS hit_type",
        "string(hit_id % 11) AS page_path",
        "if(hit_id % 13 < 3, string(hit_id % 4), NULL) AS search_keyword",
        "get(array('detail', 'add', 'purchase'), int(hit_id % 9)) AS shop_action",
        "array(named_struct('name', 'mug', 'quantity', 2, 'price_cents', hit_id)) AS products",
        *(f"'any' AS {name}" for name in DIMENSION_COLUMNS),
    )
    return HitLog.clean(hits_df)


@pytest.mark.parametrize(("slice_rows", "spread"), [(100_000, []), (16, ["stuck"])])
def test_hits_are_deduplicated_and_only_hot_sessions_span_partitions(
    spark, slice_rows, spread
):
    log = make_skewed_hit_log(spark, slice_rows)
    hits_df = log.hits_by_session(log.session_order(), *reports.REPORTED_COLUMNS)
    expected_df = log.hits(*reports.REPORTED_COLUMNS)
    assert sorted(hits_df.collect()) == sorted(
        expected_df.select(hits_df.columns).collect()
    )
    partitions_by_session = (
        hits_df.select("session_tag", F.spark_partition_id())
        .distinct()
        .groupBy("session_tag")
    )
    assert [
        row.session_tag
        for row in partitions_by_session.count().where("count > 1").collect()
    ] == spread


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (reports.session_figures, 1),
        (reports.hit_report, 1),
        (reports.product_report, 1),
        (reports.site_search, 2),
    ],
)
def test_report_shuffles_hits_once_and_is_correct_with_hot_session(
    spark, capsys, report, shuffles
):
    unsliced_log = make_skewed_hit_log(spark, 100_000)
    sliced_log = make_skewed_hit_log(spark, 16)
    unsliced_log.per_session(unsliced_log.session_order(), report).explain()
    assert capsys.readouterr().out.count("Exchange") == shuffles
    assert_same_rows(
        sliced_log.per_session(sliced_log.session_order(), report), report(unsliced_log)
    )


@pytest.mark.parametrize("slice_rows", [100_000, 16])
def test_single_pass_search_and_totals_match_join_with_nulls_and_duplicate_ids(
    spark, slice_rows
):
    hits_df = make_skewed_hit_log(spark, slice_rows).delivered
    null_columns = dict.fromkeys(
        ("hit_type", "search_keyword", "shop_action"), F.lit(None)
    )
    shifted_time = {"hit_time": F.expr("hit_time + INTERVAL 1 SECOND")}
    subset_df = hits_df.where("hit_id % 5 = 0")
    cleaned_log = HitLog.clean(
        hits_df.union(subset_df.withColumns(null_columns)).union(
            subset_df.withColumns(shifted_time)
        )
    )
    log = HitLog(cleaned_log.hits(*reports.REPORTED_COLUMNS), is_distinct=True)
    single_pass_df = log.per_session(
        log.session_order(),
        lambda partial_log: reports.site_search(partial_log, with_visit_totals=True),
    )
    joined_df = reports.site_search(log).join(
        reports.aggregate_visits(log), list(VISIT_KEY)
    )
    assert_same_rows(single_pass_df, joined_df)


def test_visit_totals_require_no_extra_scan(spark, tmp_path, monkeypatch):
    hits_df = make_skewed_hit_log(spark, 100_000).delivered
    plans = []

    def capture_plans(target_class, method_name, get_df):
        original_method = getattr(target_class, method_name)

        def spy(target, *args, **kwargs):
            if get_df(target).sparkSession is hits_df.sparkSession:
                plans.append(
                    get_df(target)._jdf.queryExecution().executedPlan().toString()
                )
            return original_method(target, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, spy)

    capture_plans(type(hits_df), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    rebuild_reports(Warehouse(hits_df.sparkSession, str(tmp_path)), hits_df, ALL_DAYS)
    scans = re.findall("FileScan", "".join(plans))
    assert (
        len(scans) == 7
    ), "users, brands, figures, minutes, products, searches and their sessions"
