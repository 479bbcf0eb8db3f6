"""Writes to keyed tables are atomic and touch only the affected day partitions."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartcast.days import DayRange
from cartcast.names import CLIENT, DAY
from cartcast.operators.frames import literal_frame
from cartcast.runtime import SHUFFLE_PARTITIONS_SETTING
from cartcast.sources import warehouse as tables
from cartcast.sources.catalog import keyed_table
from cartcast.sources.files import Folder, VersionedDocument
from cartcast.sources.inputs import InputFolder
from cartcast.sources.warehouse import Warehouse
from tests.conftest import FAST_SPARK_CONF
from tests.support.compare import collect_sorted_values
from tests.support.shop import create_spark_session

STOCK = keyed_table(
    "stock", {DAY: "DATE", "item": "STRING"}, {"units": "BIGINT"}, day=DAY
)
SCORES = keyed_table("scores", {CLIENT: "STRING"}, {"score": "INT"}, order=(CLIENT,))
MON, TUE, WED = DayRange(date(2025, 5, 5), date(2025, 5, 7))


@pytest.fixture
def stock(quick_spark):
    return lambda *rows: literal_frame(quick_spark, rows, STOCK.columns).coalesce(1)


@pytest.fixture
def table(warehouse, stock):
    stock_table = warehouse.table(STOCK)
    stock_table.upsert(
        stock((MON, "mug", 1), (TUE, "mug", 2), (TUE, "pan", 3), (WED, "mug", 4))
    )
    return stock_table


def scores(spark, clients, score=0):
    return literal_frame(
        spark, ((str(client), score) for client in clients), SCORES.columns
    )


def content(df):
    return collect_sorted_values(df, *STOCK.columns)


def test_unwritten_table_is_empty(warehouse):
    df = warehouse.read(STOCK)
    assert df.columns == list(STOCK.columns) and df.isEmpty()


def test_upsert_replaces_by_key_and_preserves_earlier_snapshots(
    warehouse, table, stock
):
    snapshot_df = table.read([TUE])
    table.upsert(stock((TUE, "mug", 7), (TUE, "tea", 8)))
    reopened = Warehouse(warehouse.spark, warehouse.folder.path)
    assert content(reopened.read(STOCK)) == [
        (MON, "mug", 1),
        (TUE, "mug", 7),
        (TUE, "pan", 3),
        (TUE, "tea", 8),
        (WED, "mug", 4),
    ]
    assert content(snapshot_df) == [(TUE, "mug", 2), (TUE, "pan", 3)]


def test_other_partitions_are_not_rewritten_or_scanned(table, stock):
    mon_files, tue_files, wed_files = (
        set(table.read([day]).inputFiles()) for day in (MON, TUE, WED)
    )
    assert len(mon_files | tue_files | wed_files) == 3 * len(
        mon_files
    ), "a day opens only its own files"
    table.upsert(stock((TUE, "mug", 7)))
    assert set(table.read([MON, WED]).inputFiles()) == mon_files | wed_files
    assert not set(table.read([TUE]).inputFiles()) & (mon_files | tue_files | wed_files)


@pytest.mark.parametrize("days", [None, [MON, TUE]])
def test_each_upsert_writes_one_data_directory(warehouse, table, stock, days):
    table.upsert(stock((TUE, "mug", 7), (TUE, None, 8)), days)
    table.upsert(stock((TUE, None, 9)), days)
    assert len(list(Path(warehouse.folder.path).glob("tables/stock/data/*"))) == 3
    assert sorted(row.units for row in table.read().collect()) == [1, 3, 4, 7, 9]


def test_sorted_table_files_have_disjoint_key_ranges(spark, tmp_path):
    multi_partition_spark = create_spark_session(
        spark, FAST_SPARK_CONF | {SHUFFLE_PARTITIONS_SETTING: "4"}
    )
    table = Warehouse(multi_partition_spark, str(tmp_path)).table(SCORES)
    table.upsert(scores(multi_partition_spark, range(0, 400, 2)))
    table.upsert(scores(multi_partition_spark, range(0, 400, 3)))
    files = sorted(table.read().inputFiles())
    ids = [
        client for file in files for client in pq.read_table(file)[CLIENT].to_pylist()
    ]
    assert len(files) == 4 and len(ids) == 267 and ids == sorted(set(ids))


def test_client_lookup_scans_only_matching_buckets(warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_BATCHES", 1)
    table = warehouse.table(replace(SCORES, buckets=8))
    spark = warehouse.spark
    for batch_id in range(2):
        table.upsert_batch(scores(spark, range(100), batch_id), "scores", batch_id)
    monkeypatch.undo()
    table.upsert_batch(scores(spark, [7], 2), "scores", 2)
    matched_df = table.read(matching=scores(spark, [7]).select(CLIENT))
    assert collect_sorted_values(matched_df, CLIENT, "score") == [("7", 2)]
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (2, 9)
    assert table.read().where("score = 1").count() == 99


def test_overwrite_clears_target_partitions_without_new_rows(table, stock):
    table.overwrite(stock((WED, "tea", 9)), DayRange(TUE, WED))
    assert content(table.read()) == [(MON, "mug", 1), (WED, "tea", 9)]
    assert table.days() == [MON, WED]


def test_failed_write_leaves_table_unchanged(table, stock):
    original_rows = content(table.read())
    failing_df = stock((TUE, "pan", 6)).withColumn(
        "units", F.raise_error(F.lit("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(stock((MON, "mug", 5)).union(failing_df))
    assert content(table.read()) == original_rows


def test_folder_is_unused_only_when_no_partition_references_it(table, stock):
    [original_file] = table.read([MON]).inputFiles()
    table.overwrite(stock((MON, "tea", 1)), [MON])
    assert table.unused_folders() == []
    table.overwrite(stock(), [TUE, WED])
    assert Path(original_file).parents[1].name in [
        Path(path).name for path in table.unused_folders()
    ]


def test_cleanup_deletes_only_files_written_by_same_instance(warehouse, table, stock):
    snapshot_df = table.read()
    for _ in range(3):
        reopened_table = Warehouse(warehouse.spark, warehouse.folder.path).table(STOCK)
        reopened_table.overwrite(stock((MON, "tea", 1)))
        reopened_table.clear()
        reopened_table.free_own_writes()
        assert len(list(Path(warehouse.folder.path).glob("tables/stock/data/*"))) == 1
    assert table.read().isEmpty() and snapshot_df.count() == 4


def test_upsert_into_copy_leaves_original_unchanged(warehouse, stock, tmp_path):
    original = InputFolder(warehouse.spark, str(tmp_path / "delivered"))
    original.append(STOCK, stock((MON, "mug", 1), (TUE, "mug", 2), (TUE, "pan", 3)))
    warehouse.copy_from(original, [STOCK])
    warehouse.table(STOCK).upsert(stock((TUE, "mug", 7)))
    assert content(warehouse.read(STOCK)) == [
        (MON, "mug", 1),
        (TUE, "mug", 7),
        (TUE, "pan", 3),
    ]
    assert content(original.read(STOCK)) == [
        (MON, "mug", 1),
        (TUE, "mug", 2),
        (TUE, "pan", 3),
    ]


def test_batch_replay_is_idempotent(warehouse, stock, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_BATCHES", 2)
    table = warehouse.table(STOCK)
    for batch_id, units in [(0, 0), (1, 1), (1, 99), (2, 2), (2, 99), (3, 3)]:
        assert table.upsert_batch(stock((MON, "mug", units)), "sales", batch_id) == [
            MON
        ]
        assert content(table.read()) == [(MON, "mug", batch_id)]
    assert (
        len(table.read().inputFiles()) == 2
    ), "the first three batches have been merged"
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        table.upsert_batch(stock(), "sales", 0)


def test_stale_writer_fails_on_version_conflict(quick_spark, tmp_path):
    active_writer, stale_writer = (
        VersionedDocument(Folder(quick_spark, str(tmp_path)), n=0) for _ in range(2)
    )
    for n in range(1, 12):
        active_writer.publish(n=n)
    with pytest.raises(FileExistsError):
        stale_writer.publish(n=-1)
    assert (stale_writer.refresh().version, stale_writer["n"]) == (11, 11)
