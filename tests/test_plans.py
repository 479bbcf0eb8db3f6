"""Tests for physical plan properties that affect scalability but are not visible in results."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartcast.model import scoring as networks
from cartcast.names import CLIENT, DAY
from cartcast.operators.frames import splittable_join
from cartcast.queries import (
    features,
    hit_reports,
    ingestion,
    monitoring,
    nightly,
    scoring,
    serving,
    shoppers,
)
from cartcast.queries.defaults import LAST_WEEK, NIGHTLY_SCHEDULE
from cartcast.sources.catalog import REPORT_PAGES
from cartcast.sources.inputs import LandingFolder
from tests.support.shop import create_spark_session


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a Spark session with automatic broadcast joins disabled and a low skew threshold."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    return create_spark_session(spark, conf)


@pytest.fixture
def plan_of(at_scale, sample, capsys):
    def explain(query):
        query(at_scale, str(sample.path)).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        features.hit_vectors,
        features.previous_session_inputs,
        hit_reports.report_sessions,
        ingestion.route_report_records,
        serving.decide_page_messages,
    ],
)
def test_core_queries_avoid_python_udfs_nested_loops_and_single_partitions(
    plan_of, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_of(query)
    )


def test_date_filter_is_pushed_down_and_json_is_parsed_once(plan_of):
    plan = plan_of(features.parse_session_features)
    assert "GreaterThanOrEqual(day_of_data_capture,2025-03-01)" in plan
    assert plan.count("from_json") == 2


def test_raw_json_is_never_shuffled(plan_of):
    lines = plan_of(features.complete_sessions).splitlines()
    shuffle_inputs = [
        lines[i + 1] for i, line in enumerate(lines) if "Exchange" in line
    ]
    assert shuffle_inputs and not any("json_data" in line for line in shuffle_inputs)


def test_custom_report_pushes_down_filters_and_prunes_columns(plan_of):
    plan = plan_of(hit_reports.filtered_custom_report)
    pushed_filters, read_schema = re.search(
        "PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "StringStartsWith(page_path,/p/)" in pushed_filters
        and "GreaterThanOrEqual(hit_time" in pushed_filters
    )
    assert "search_keyword" not in read_schema and "products" not in read_schema


def test_top_selling_products_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(shoppers.top_selling_products)
    )


def test_skewed_join_is_split_between_two_aggregations(at_scale, capsys):
    client_expr = f"string(if(id % 2 = 0, 0, id % 500)) AS {CLIENT}"
    skewed_df = at_scale.range(40_000, numPartitions=8).selectExpr(
        client_expr, "xxhash64(id) AS x"
    )
    joined_df = splittable_join(
        skewed_df, skewed_df.groupBy(CLIENT).agg(F.max("x").alias("top")), [CLIENT]
    )
    counts_df = joined_df.groupBy(CLIENT).agg(F.expr("count_if(x = top) AS tops"))
    assert {row.tops for row in counts_df.collect()} == {1}
    counts_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_daily_ingestion_prunes_landing_partitions(sample, capsys):
    landing = LandingFolder.holding(sample.source.read(REPORT_PAGES))
    landing.read().where(F.col(DAY).isin([date(2025, 5, 1)])).explain()
    assert re.search(r"PartitionFilters: [^\]]*2025-05-01", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("query", "scan"),
    [
        (hit_reports.build_reports_from_hits, "FileScan.*tracker_hits"),
        (nightly.build_inference_data, "FileScan.*hit_reports.*json_data"),
        (nightly.build_inference_data, "FileScan.*user_reports.*json_data"),
        (
            nightly.parse_raw_features,
            "FileScan.*hit_reports.*json_data|InMemoryRelation",
        ),
    ],
)
def test_expensive_inputs_are_scanned_once_per_job(
    plan_of, at_scale, monkeypatch, query, scan
):
    def wrap_with_explain(action, get_df):
        def wrapper(target, *args, **kwargs):
            if get_df(target).sparkSession is at_scale:
                get_df(target).explain()
            return action(target, *args, **kwargs)

        return wrapper

    df_cls = type(at_scale.range(0))
    writer_cls = DataFrameWriter
    monkeypatch.setattr(
        df_cls, "checkpoint", wrap_with_explain(df_cls.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        writer_cls,
        "parquet",
        wrap_with_explain(writer_cls.parquet, lambda writer: writer._df),
    )
    assert len(re.findall(scan, plan_of(query))) == 1


@pytest.mark.parametrize(
    "query", [monitoring.approx_feature_quantiles, monitoring.approx_heavy_clients]
)
def test_sketches_preserve_scan_parallelism_and_merge_in_two_levels(plan_of, query):
    plan = plan_of(query)
    assert "Coalesce" not in plan and "hashpartitioning(_group" in plan


@pytest.mark.parametrize(
    ("query", "days"),
    [
        (scoring.decision_changes, [NIGHTLY_SCHEDULE.prediction_day]),
        (scoring.point_in_time_scores, LAST_WEEK),
    ],
)
def test_only_visitor_hits_are_encoded(at_scale, sample, monkeypatch, query, days):
    original_encode = networks.encode_pieces
    encoded_clients = set()

    def spy_encode(chunks_df, *args):
        if chunks_df.sparkSession is at_scale:
            encoded_clients.update(
                row[CLIENT] for row in chunks_df.select(CLIENT).collect()
            )
        return original_encode(chunks_df, *args)

    monkeypatch.setattr(networks, "encode_pieces", spy_encode)
    query(at_scale, str(sample.path))
    assert encoded_clients and encoded_clients <= {
        client for client, day in sample.scorer.visits if day in days
    }
