"""Small test cases with hand-computed expected results. All rows are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from cartcast.functions.json_text import HEADER_SCHEMA
from cartcast.names import CLIENT
from cartcast.operators import serving
from cartcast.operators.reports import CustomReport
from cartcast.queries import features, hit_reports, ingestion
from cartcast.queries import serving as serving_queries
from cartcast.sources import catalog, report_types
from cartcast.sources.inputs import InputFolder
from tests.support.awkward import write_table
from tests.support.compare import collect_sorted_values
from tests.support.shop import INPUT_TABLES, parametrize_queries

SALE_DAY = date(2025, 4, 30)
NOON = datetime(2025, 5, 5, 12, tzinfo=UTC)
HIT_HEADER = json.dumps(report_types.HITS.header)


@pytest.fixture
def tables(quick_spark, tmp_path):
    """Provide a function that writes input tables (empty by default) and returns query arguments."""

    def write_tables(**rows_by_table):
        for spec in INPUT_TABLES:
            write_table(tmp_path, spec, rows_by_table.get(spec.name, []))
        return quick_spark, str(tmp_path)

    return write_tables


def make_report_record(dimensions, values, **extra_fields):
    return {"dimensions": dimensions, "metrics": [{"values": values}], **extra_fields}


def make_stored_hits(*json_pairs):
    return [
        ("GA1.1", SALE_DAY, "s", str(minute), *pair)
        for minute, pair in enumerate(json_pairs)
    ]


def make_raw_hits(*hits):
    """Build raw hit rows for a session from (seconds after noon, column overrides) pairs."""
    defaults = dict.fromkeys(catalog.TRACKER_HITS.columns) | {
        "received_at": NOON,
        CLIENT: "GA1.1",
        "session_tag": "t",
        "hit_type": "pageview",
    }
    return [
        tuple(
            (
                defaults
                | {"hit_id": n, "hit_time": NOON + timedelta(seconds=offset)}
                | overrides
            ).values()
        )
        for n, (offset, overrides) in enumerate(hits)
    ]


def test_resolves_fields_by_name_using_last_paired_value(tables):
    def make_json_pair(names, values):
        return json.dumps({"dimensions": [], "metrics": names}), json.dumps(
            make_report_record([], values)
        )

    query_args = tables(
        hit_reports=make_stored_hits(
            make_json_pair(["ga:bounces", "ga:timeOnPage"], ["n/a", "0.1"]),
            make_json_pair(["ga:timeOnPage"] * 3, ["1", "2"]),
            make_json_pair(["ga:bounces", "ga:timeOnPage"], ["3"]),
            make_json_pair(["ga:timeOnPage"] * 2, ["4", None]),
            ("{}", "{}"),
        )
    )
    valid_rows = collect_sorted_values(
        features.parse_hit_features(*query_args), "time_on_page"
    )
    assert valid_rows == [(0.10000000149011612,), (2.0,)]
    assert collect_sorted_values(
        features.rejected_report_records(*query_args), "detail", "reason", "field_name"
    ) == [
        ("2", "missing_field", "ga:timeOnPage"),
        ("3", "bad_number", "ga:timeOnPage"),
        ("4", "bad_json", None),
    ]


def test_parses_and_validates_long_json_strings_in_full(tables):
    plain, escaped = (
        json.dumps(make_report_record(["a", "b", char * 300_000], ["7", "1"]))
        for char in 'x"'
    )
    query_args = tables(
        hit_reports=make_stored_hits(
            *((HIT_HEADER, t) for t in (plain, escaped, plain[:-1]))
        )
    )
    assert collect_sorted_values(
        features.parse_hit_features(*query_args), "time_on_page"
    ) == [(7.0,), (7.0,)]
    root_types_df = features.infer_record_schemas(*query_args).where(
        "column_name = 'json_data' AND path = '$'"
    )
    assert collect_sorted_values(root_types_df, "kind", "records") == [
        ("invalid", 1),
        ("object", 2),
    ]


def test_deduplicates_full_page_keeping_last_record(tables):
    records = [
        make_report_record(["visitor", "tag", str(n % 2)], [str(n)])
        for n in range(10_000)
    ]
    body = json.dumps({"reports": [{"data": {"rows": records}}]})
    routed_df = ingestion.route_report_records(
        *tables(report_pages=[(1, 1, "hits", SALE_DAY, None, NOON, body)])
    )
    assert collect_sorted_values(routed_df, "session_id", "detail", "row_position") == [
        ("tag.UNKNOWN.1745971200", "0", 9_999),
        ("tag.UNKNOWN.1745971200", "1", 10_000),
    ]


def test_new_field_in_single_record_changes_inferred_schema(tables):
    base_json, extended_json = (
        json.dumps(make_report_record(["a"], ["1"], **extra_fields))
        for extra_fields in ({}, {"sampled": True})
    )
    json_strings = [base_json] * 30 + [
        extended_json,
        "[1]",
        base_json.replace('"a"', "5") + "}",
    ]
    result_df = features.check_declared_types(
        *tables(
            hit_reports=make_stored_hits(*((HIT_HEADER, text) for text in json_strings))
        )
    )
    evolved_schema = (
        "STRUCT<dimensions: ARRAY<STRING>, metrics: ARRAY<STRUCT<values: ARRAY<STRING>>>,"
        " sampled: BOOLEAN>"
    )
    assert collect_sorted_values(
        result_df, "column_name", "records", "inferred_type", "is_declared"
    ) == [
        ("json_data", 31, evolved_schema, False),
        ("json_meta", 33, HEADER_SCHEMA, True),
    ]


@parametrize_queries(features.check_declared_types)
def test_schema_inference_uses_every_json_object(shop, rows):
    paths = shop.expected("infer_record_schemas")
    root_objects = (
        row for row in paths if (row["path"], row["kind"]) == ("$", "object")
    )
    tables_with_extra_field = {
        row["table_name"] for row in paths if row["path"] == "$.Extra"
    }
    assert {(r["table_name"], r["column_name"], r["records"]) for r in rows} == {
        (r["table_name"], r["column_name"], r["records"]) for r in root_objects
    }
    assert {
        row["table_name"] for row in rows if not row["is_declared"]
    } == tables_with_extra_field


def test_site_search_counts_refinements_and_depth(tables):
    keywords = [None, "a", "a", None, "b", "b", "a", None]
    hits = make_raw_hits(
        *((n, {"search_keyword": keyword}) for n, keyword in enumerate(keywords))
    )
    [session] = hit_reports.report_site_search(*tables(tracker_hits=hits * 2)).collect()
    assert (session.search_result_views, session.search_uniques) == (5, 2)
    assert (session.search_refinements, session.search_depth) == (2, 2)


def test_time_on_page_ends_at_next_pageview_and_ignores_events(tables):
    hits = make_raw_hits((10, {}), (50.5, {}), (70, {"hit_type": "event"}), (200, {}))
    minutes_df = hit_reports.report_hit_minutes(*tables(tracker_hits=hits))
    assert collect_sorted_values(
        minutes_df, "date_hour_minute", "time_on_page", "pageviews"
    ) == [
        ("202505051200", 190.0, 2),
        ("202505051203", 0.0, 1),
    ]


def test_sessions_split_after_inactivity_timeout_and_at_midnight(tables):
    hits = make_raw_hits(
        *((offset, {}) for offset in (0, 1_800, 3_600.000001, 43_199, 43_200))
    )
    sessions_df = hit_reports.sessionize_hits(*tables(tracker_hits=hits))
    assert collect_sorted_values(sessions_df, "session_index", "hits") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


def test_custom_report_applies_filters_and_rejects_unknown_metrics(tables):
    purchase = {
        "shop_action": "purchase",
        "products": [{"quantity": 3, "price_cents": 250}],
    }
    hits = make_raw_hits(
        (0, purchase),
        (1, purchase),
        (2, {"city": "Ur"}),
        (3, purchase | {"browser": "Robot"}),
    )
    report = CustomReport(
        dimensions=["city"],
        metrics=["hits", "revenue"],
        dimension_filters=["browser IS DISTINCT FROM 'Robot'"],
        metric_filters=["revenue > 0"],
    )
    result_df = hit_reports.filtered_custom_report(
        *tables(tracker_hits=hits * 2), report=report
    )
    assert collect_sorted_values(result_df, "city", "hits", "revenue") == [
        ("(not set)", 2, 15.0)
    ]
    with pytest.raises(ValueError, match="Choose one or more metrics"):
        CustomReport(["city"], ["profit"])


def test_decisions_use_rounded_probabilities_and_break_ties_by_stage_order(tables):
    query_args = tables(
        stored_predictions=[
            ("barely", SALE_DAY, 0.1, 0.1, 0.50003, 0.1, 0.1, 0.1),
            ("browsing", SALE_DAY, 0.1, 0.90001, 0.90004, 0.1, 0.1, 0.1),
            ("buying", SALE_DAY, float("nan"), None, 0.6, 0.1, 0.1, 0.7),
            ("not servable", SALE_DAY, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1),
        ]
    )
    decisions_df = serving_queries.client_stage_decisions(*query_args)
    assert collect_sorted_values(decisions_df, CLIENT, "top_stage", "message")[:3] == [
        ("barely", "n/a", "general"),
        ("browsing", "product_view", "general"),
        ("buying", "transaction", "cart"),
    ]
    predictions_df = InputFolder(*query_args).read(catalog.PREDICTIONS)
    assert collect_sorted_values(
        serving.lookup(predictions_df, "barely"), "add_to_cart"
    ) == [(0.5,)]
    assert serving.lookup(predictions_df, "not servable").isEmpty()
