"""Tests that the nightly job minimizes shuffles and storage. All test data is synthetic."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartcast.days import ALL_DAYS
from cartcast.names import CLIENT, MINUTE, SESSION_KEY
from cartcast.operators import completeness, vectors
from cartcast.operators.frames import latest_by_key, literal_frame
from cartcast.operators.ordering import SLICE_ROWS_SETTING
from cartcast.plans import stages
from cartcast.plans.run_folders import RunFolders
from cartcast.runtime import BROADCAST_SETTING, SHUFFLE_PARTITIONS_SETTING
from cartcast.sources import catalog
from cartcast.sources.warehouse import Warehouse
from tests.conftest import FAST_SPARK_CONF
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.scans import count_scanned_rows
from tests.support.shop import create_spark_session

TODAY = date(2025, 4, 30)
SAMPLE_SESSION_KEY = ("GA1.1", TODAY, "visit")


@pytest.fixture(scope="module")
def at_scale(spark):
    return create_spark_session(
        spark,
        FAST_SPARK_CONF | {BROADCAST_SETTING: "1", SHUFFLE_PARTITIONS_SETTING: "2"},
    )


def test_hits_join_products_and_sessions_in_one_shuffle(at_scale, capsys):
    hit_rows = [
        ("1", 1.0),
        ("1", 2.0),
        ("2", 3.0),
        ("2", 3.0),
        ("3", None),
        (None, 4.0),
    ]
    product_keys = [
        ("mug", "1"),
        ("pan", "1"),
        ("pan", "1"),
        (None, "3"),
        ("lid", "4"),
        ("jar", None),
    ]
    hits_df = literal_frame(
        at_scale,
        (SAMPLE_SESSION_KEY + row for row in hit_rows),
        catalog.HIT_FEATURES.columns,
    )
    product_rows = (
        SAMPLE_SESSION_KEY + row + (5.0,) * len(catalog.PRODUCT_MEASURES)
        for row in product_keys
    )
    products_df = literal_frame(
        at_scale, product_rows, catalog.PRODUCT_FEATURES.columns
    )
    sessions_df = literal_frame(at_scale, [SAMPLE_SESSION_KEY], catalog.SESSION_COLUMNS)

    filtered_df = completeness.filter_by_sessions(
        completeness.join_hits_with_products(hits_df, products_df), sessions_df
    )
    joined_df = hits_df.join(products_df, [*SESSION_KEY, MINUTE], "left").select(
        filtered_df.columns
    )
    expected_df = joined_df.fillna("", ["product_name"]).fillna(
        0.0, list(catalog.PRODUCT_MEASURES)
    )
    assert sorted(filtered_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )
    filtered_df.explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 2
    ), "the other one is that of the sessions"


def test_only_hits_with_duplicate_minute_keys_are_flagged_for_shuffle(
    warehouse, source
):
    folders = RunFolders(warehouse, TODAY, "once")
    spec = catalog.FILTERED_HITS
    folders.fill(completeness.Features.parsed(source, ALL_DAYS))
    stored_df = warehouse.spark.read.parquet(*folders.read(spec).inputFiles())
    key_counts = Counter(stored_df.select(*spec.key, "shares_minute").collect())
    assert {row.shares_minute for row in key_counts} == {False, True}
    assert all(row.shares_minute == (count > 1) for row, count in key_counts.items())


@pytest.mark.parametrize("is_marked", [True, False])
def test_hits_table_keeps_last_product_per_minute(warehouse, is_marked):
    spec = catalog.FILTERED_HITS
    hit_rows = [("1", "mug", True), ("1", "pan", True), ("2", "", False)]
    columns = catalog.MINUTE_COLUMNS | {
        "product_name": "STRING",
        "shares_minute": "BOOLEAN",
    }
    hits_df = literal_frame(
        warehouse.spark, (SAMPLE_SESSION_KEY + row for row in hit_rows), columns
    )
    folder = warehouse.folder / "runs" / f"{TODAY}_once_{spec.name}" / "attempt-1"
    (hits_df if is_marked else hits_df.drop("shares_minute")).write.parquet(folder.path)
    result_df = RunFolders(warehouse, TODAY, "once").table_rows(spec)
    assert collect_sorted_values(result_df, MINUTE, "product_name") == [
        ("1", "pan"),
        ("2", ""),
    ]


def make_run_folders(warehouse, monkeypatch, source, hits_df):
    """Create run folders, using the given minute and product rows as a single session's hits."""
    features = completeness.Features.parsed(source, ALL_DAYS)
    session_key = (
        completeness.get_complete_sessions(features)
        .select(*SESSION_KEY)
        .first()
        .asDict()
    )
    measures = dict.fromkeys((*catalog.HIT_MEASURES, *catalog.PRODUCT_MEASURES), 1.0)
    literal_columns = {
        name: F.lit(value) for name, value in (session_key | measures).items()
    }
    monkeypatch.setitem(
        vars(features), "product_hits", hits_df.withColumns(literal_columns)
    )
    folders = RunFolders(warehouse, TODAY, "once")
    folders.fill(features)
    return folders


def test_hits_table_scans_each_hit_once_with_nulls_and_duplicates(
    warehouse, monkeypatch, source
):
    hit_rows = [
        ("1", "mug"),
        ("1", "pan"),
        ("1", "pan"),
        ("1", None),
        ("2", ""),
        ("2", ""),
        ("3", ""),
    ]
    hit_rows += [(None, "jar"), (None, "lid")]
    hits_df = literal_frame(
        source.spark, hit_rows, catalog.typed_columns("STRING", MINUTE, "product_name")
    )
    folders = make_run_folders(warehouse, monkeypatch, source, hits_df)
    spec = catalog.FILTERED_HITS
    expected_df = latest_by_key(folders.read(spec), spec.key, ["product_name"])
    assert_same_rows(folders.table_rows(spec), expected_df)
    assert count_scanned_rows(folders.table_rows(spec)) == len(hit_rows)


def test_packing_samples_no_hits_without_skewed_minutes(warehouse, monkeypatch, source):
    RunFolders(warehouse, TODAY, "once").fill(
        completeness.Features.parsed(source, ALL_DAYS)
    )
    original_hit_order = vectors.hit_order
    scanned_counts = []

    def spy_hit_order(hits, keys=None, *args, **kwargs):
        if hits.sparkSession is warehouse.spark:
            scanned_counts.append(count_scanned_rows(hits if keys is None else keys))
        return original_hit_order(hits, keys, *args, **kwargs)

    monkeypatch.setattr(vectors, "hit_order", spy_hit_order)
    stages.pack_features(warehouse, TODAY, "once")
    assert scanned_counts == [0]


def test_session_with_skewed_minutes_is_detected_as_hot_key(
    warehouse, monkeypatch, source
):
    exprs = (f"string(id % 1440) AS {MINUTE}", "string(id) AS product_name")
    make_run_folders(
        warehouse, monkeypatch, source, source.spark.range(60_000).selectExpr(*exprs)
    )
    small_slice_spark = create_spark_session(
        source.spark, FAST_SPARK_CONF | {SLICE_ROWS_SETTING: "6000"}
    )
    folders = RunFolders(
        Warehouse(small_slice_spark, warehouse.folder.path), TODAY, "once"
    )
    hits_df = folders.read(catalog.FILTERED_HITS)
    keys_df = folders.crowded_hit_keys()
    assert keys_df.count() == 60_000 - 1440
    assert vectors.hit_order(vectors.hit_vectors(hits_df), keys_df).has_hot_groups


@pytest.mark.parametrize(("most_visits", "is_broadcast"), [(3, True), (2, False)])
def test_small_visit_sets_are_broadcast_to_filter_histories_before_shuffle(
    at_scale, capsys, monkeypatch, most_visits, is_broadcast
):
    monkeypatch.setattr(stages, "MAX_BROADCAST_VISITS", most_visits)
    histories_df = at_scale.range(50).select(F.col("id").cast("string").alias(CLIENT))
    visits_df = literal_frame(
        at_scale, [("7",), ("7",), ("99",)], catalog.CLIENT_COLUMN
    )
    filtered_df = stages.filter_visitor_histories(histories_df, visits_df)
    assert collect_sorted_values(filtered_df, CLIENT) == [("7",)]
    filtered_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange hashpartitioning")[2]
    assert ("BroadcastHashJoin" in pre_shuffle_plan) == is_broadcast


def test_tables_use_zstd_compression(warehouse):
    table = warehouse.table(catalog.SESSION_INDEXES)
    table.overwrite(
        literal_frame(warehouse.spark, [(*SAMPLE_SESSION_KEY, 1)], table.spec.columns)
    )
    [file] = table.read().inputFiles()
    metadata = pq.read_metadata(file.removeprefix("file://"))
    assert metadata.row_group(0).column(0).compression == "ZSTD"
