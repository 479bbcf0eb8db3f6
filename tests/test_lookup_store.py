"""Tests that the lookup store keeps file key ranges disjoint and balanced and reads one file per ID."""

from collections import Counter
from operator import itemgetter

import pytest

from cartcast import cli
from cartcast.names import CLIENT, STAGES
from cartcast.operators.frames import literal_frame
from cartcast.queries import serving
from cartcast.queries.defaults import NIGHTLY_SCHEDULE
from cartcast.sources.catalog import PREDICTIONS
from cartcast.sources.lookup_store import LookupStore
from tests.support.brute_force import select_columns
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.shop import parametrize_queries

# Synthetic IDs with a common prefix, plus some that sort differently in UTF-16 than by code point.
COMMON_PREFIX_IDS = [f"GA1000000000.{number:04d}" for number in range(0, 1_200, 2)]
EDGE_CASE_IDS = ["", " GA1", "ga1", "GA1 ", "it's", "Ａ", "\U0001f6d2"]


def predictions(spark, client_ids, probability=0.25):
    rows = (
        (client, NIGHTLY_SCHEDULE.prediction_day, *[probability] * len(STAGES))
        for client in client_ids
    )
    return literal_frame(spark, rows, PREDICTIONS.columns)


def assert_file_layout(rows, max_files=16):
    file_numbers = [row["file_number"] for row in sorted(rows, key=itemgetter(CLIENT))]
    row_counts = Counter(file_numbers)
    assert file_numbers == sorted(file_numbers)
    assert (
        list(row_counts) == list(range(1, len(row_counts) + 1))
        and len(row_counts) <= max_files
    )
    assert len(rows) < 500 or max(row_counts.values()) <= 2 * len(rows) / max_files


@pytest.fixture
def store(spark, tmp_path):
    store = LookupStore(spark, str(tmp_path / "a store"))
    store.publish(predictions(spark, COMMON_PREFIX_IDS + EDGE_CASE_IDS))
    return store


@parametrize_queries(serving.publish_lookup_store)
def test_publish_preserves_rows_and_balances_key_ranges(shop, rows):
    assert_same_rows(
        select_columns(rows, *PREDICTIONS.columns),
        shop.sql("FROM stored_predictions"),
        0,
    )
    assert_file_layout(rows)


def test_lookup_matches_exactly_and_reads_at_most_one_file(store):
    for client in [
        *EDGE_CASE_IDS,
        *COMMON_PREFIX_IDS[::150],
        "GA1",
        "GA1000000000.0001",
        "\U0010ffff",
    ]:
        result_df = store.lookup([client])
        assert len(result_df.inputFiles()) <= 1
        assert collect_sorted_values(result_df, CLIENT) == [(client,)] * (
            client in COMMON_PREFIX_IDS + EDGE_CASE_IDS
        )
    assert (
        store.lookup(
            [COMMON_PREFIX_IDS[0], COMMON_PREFIX_IDS[0], COMMON_PREFIX_IDS[-1]]
        ).count()
        == 2
    )
    assert store.lookup([]).isEmpty()


def test_upsert_rewrites_only_affected_files(spark, store):
    original_files = set(store.read().inputFiles())
    upserted_ids = [COMMON_PREFIX_IDS[300], "!", "\U0010ffff"]
    store.upsert(predictions(spark, upserted_ids, 0.75))
    store.upsert(predictions(spark, []))

    assert len(original_files - set(store.read().inputFiles())) == len(upserted_ids)
    assert_file_layout(collect_rows(store.read()))
    expected = dict.fromkeys(COMMON_PREFIX_IDS + EDGE_CASE_IDS, 0.25) | dict.fromkeys(
        upserted_ids, 0.75
    )
    assert collect_sorted_values(store.read(), CLIENT, "transaction") == sorted(
        expected.items()
    )
    for client in upserted_ids:
        result_df = store.lookup([client])
        assert (len(result_df.inputFiles()), result_df.first().transaction) == (1, 0.75)


def test_skewed_upsert_rebalances_key_ranges(spark, store):
    store.upsert(predictions(spark, (f"GA2.{number}" for number in range(900))))
    rows = collect_rows(store.read())
    assert len(rows) == len(COMMON_PREFIX_IDS + EDGE_CASE_IDS) + 900
    assert_file_layout(rows)


def test_publish_overwrites_atomically(spark, store):
    failing_df = predictions(spark, COMMON_PREFIX_IDS).selectExpr(
        "*", "raise_error('power cut') AS cut"
    )
    with pytest.raises(Exception, match="power cut"):
        store.publish(failing_df.where("cut IS NULL OR transaction > rand()"))
    assert store.read().count() == len(COMMON_PREFIX_IDS + EDGE_CASE_IDS)

    store.publish(predictions(spark, COMMON_PREFIX_IDS), max_files=4)
    assert collect_sorted_values(store.read(), CLIENT) == [
        (client,) for client in COMMON_PREFIX_IDS
    ]
    assert_file_layout(collect_rows(store.read()), max_files=4)


def test_cli_publishes_updates_and_searches_store(warehouse, tmp_path, capsys):
    def run_cli(command):
        cli.main(
            [*command.split(), "--store", str(tmp_path / "store")], warehouse.spark
        )

    run_cli(f"publish-store --warehouse {warehouse.folder.path} --max-files 2")
    warehouse.table(PREDICTIONS).upsert(
        predictions(warehouse.spark, COMMON_PREFIX_IDS[:5], 0.625)
    )
    run_cli(
        f"update-store --warehouse {warehouse.folder.path} --day {NIGHTLY_SCHEDULE.prediction_day}"
    )
    run_cli(f"search-store --clients {COMMON_PREFIX_IDS[1]} GA9")
    assert capsys.readouterr().out.count("0.625") == len(STAGES)
