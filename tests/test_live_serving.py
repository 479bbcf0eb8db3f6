"""Tests that each request gets the prediction as of its event time, regardless of arrival time."""

from datetime import UTC, date, datetime, time, timedelta

from cartcast.names import CLIENT, STAGES
from cartcast.operators.frames import literal_frame
from cartcast.queries import streams
from cartcast.sources.catalog import PREDICTION_REQUESTS, PREDICTIONS
from cartcast.sources.inputs import InputFolder
from cartcast.sources.warehouse import Warehouse
from cartcast.streaming import live_serving
from cartcast.streaming.live_serving import LIVE_ACCESS_LOG, LIVE_RESPONSES
from cartcast.streaming.runner import wait_for
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.failures import FaultInjectingWarehouse, run_until_done
from tests.support.shop import parametrize_queries

ONE_MICROSECOND = timedelta(microseconds=1)


def nightly_update_time(day: int) -> datetime:
    return datetime(2025, 5, day, 3, tzinfo=UTC)


def scores(spark, day, scores_by_client):
    rows = (
        (client, day, *[score] * len(STAGES))
        for client, score in scores_by_client.items()
    )
    return literal_frame(spark, rows, PREDICTIONS.columns)


def publish(warehouse, day, scores_by_client):
    """Simulate a separate job publishing an update that takes effect the night after ``day``."""
    spark, day = warehouse.spark, date(2025, 5, day)
    publisher_warehouse = Warehouse(spark, warehouse.folder.path)
    live_serving.publish_updates(
        publisher_warehouse, scores(spark, day, scores_by_client), [day], delay_days=1
    )


def append_requests(feed, *requests):
    rows = [(*request, None, True) for request in requests]
    batch_df = literal_frame(feed.spark, rows, PREDICTION_REQUESTS.columns).coalesce(1)
    feed.append(PREDICTION_REQUESTS, batch_df)


@parametrize_queries(streams.stream_live_serving)
def test_responses_match_point_in_time_replay_of_updates(shop, rows):
    request_times = {
        row["request_id"]: row["tstamp"] for row in shop.sql("FROM prediction_requests")
    }
    expected = [
        row | {"updated_at": None} for row in shop.expected("serve_prediction_requests")
    ]
    for update in shop.backtest:
        effective_at = datetime.combine(
            update["prediction_date"] + timedelta(14), time(3), UTC
        )
        for row in expected:
            is_match = row["requested_id"] == update[CLIENT] and row["status"] in (
                "ok",
                "not_found",
            )
            if is_match and effective_at <= request_times[row["request_id"]].replace(
                tzinfo=UTC
            ):
                row |= {stage: round(update[stage], 4) for stage in STAGES}
                row.update(status="ok", prediction_date=update["prediction_date"])
                row["updated_at"] = effective_at
    assert_same_rows(rows, expected)


def test_running_stream_applies_updates_from_their_effective_time(warehouse, tmp_path):
    feed = InputFolder(warehouse.spark, str(tmp_path / "feed"))
    live_serving.seed_store(
        warehouse, scores(feed.spark, date(2025, 6, 1), {"GA1": 0.125})
    )
    append_requests(
        feed, (1, nightly_update_time(4), "GA1"), (2, nightly_update_time(4), "GA2")
    )
    [query] = live_serving.start_live_serving(
        warehouse, feed.stream(PREDICTION_REQUESTS), every="1 second"
    )
    try:
        query.processAllAvailable()
        publish(warehouse, 4, {"GA1": 0.25, "GA2": 0.5})
        publish(warehouse, 5, {"GA2": 0.75})
        late_requests = [
            (3, nightly_update_time(5) - ONE_MICROSECOND, "GA1"),
            (4, nightly_update_time(5) - ONE_MICROSECOND, "GA2"),
        ]
        on_time_requests = [
            (5, nightly_update_time(5), "GA2"),
            (6, nightly_update_time(6), "GA1"),
            (7, nightly_update_time(6), "GA2"),
        ]
        append_requests(
            feed, (1, nightly_update_time(4), "GA1"), *late_requests, *on_time_requests
        )
        # Wait twice: the first call may return after a file listing that started before the append.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    responses = collect_sorted_values(
        warehouse.read(LIVE_RESPONSES), "request_id", "transaction"
    )
    assert responses == list(
        enumerate([0.125, None, 0.125, None, 0.5, 0.25, 0.75], start=1)
    )
    log = collect_sorted_values(
        warehouse.read(LIVE_ACCESS_LOG), CLIENT, "tstamp", "transaction"
    )
    assert [score for *_, score in log] == [0.125, 0.125, 0.25, -1, -1, 0.5, 0.75]


def test_requests_are_served_exactly_once_despite_failures_and_redelivery(
    warehouse, source, awkward, tmp_path
):
    feed = InputFolder(warehouse.spark, str(tmp_path / "feed"))
    live_serving.seed_store(warehouse, source.read(PREDICTIONS))
    faulty_warehouse = FaultInjectingWarehouse(
        warehouse, [LIVE_ACCESS_LOG, LIVE_RESPONSES], spared_writes=1
    )

    def run_stream():
        wait_for(
            live_serving.start_live_serving(
                faulty_warehouse, feed.stream(PREDICTION_REQUESTS)
            )
        )

    for remainder, expected_failures in ((0, 0), (1, 2)):
        requests_df = source.read(PREDICTION_REQUESTS).where(
            f"request_id % 3 != {remainder}"
        )
        feed.append(PREDICTION_REQUESTS, requests_df)
        assert run_until_done(run_stream) == expected_failures
    responses_df = warehouse.read(LIVE_RESPONSES).drop("request_day", "updated_at")
    assert_same_rows(responses_df, awkward.expected("serve_prediction_requests"))
    log_df = warehouse.read(LIVE_ACCESS_LOG).drop("request_day")
    assert_same_rows(log_df, awkward.expected("build_access_log"))
