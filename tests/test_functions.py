"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartcast.analysis.json_shapes import distinct_paths
from cartcast.functions import decisions, identifiers, json_text, scaling, stages, times
from cartcast.names import SESSION
from cartcast.operators.completeness import build_stage_labels
from cartcast.operators.frames import literal_frame
from cartcast.operators.pages import PAGE_TYPE
from cartcast.sources.catalog import STAGE_REPORTS

RECORD = '{"dimensions": ["a"], "metrics": [{"values": ["1"]}]}'
# Suffixes that would parse successfully if the input were embedded in a larger JSON document.
INJECTED_JSON_SUFFIXES = (
    ',"x":1',
    ',"x":null',
    ',"whole":true} junk',
    ',"x":null}} z',
    '},"y":{"z":null',
)
JSON_FRAGMENTS = [
    *'[]{}:, \n"0',
    '{"\\u00e9":',
    '"k":',
    "[1,",
    '"a"',
    "-1.5e3",
    "true",
    "null]",
]


@pytest.fixture
def evaluate(strained_spark):
    """Return a function that evaluates an expression for each given value of column ``x``."""

    def run(expression, data_type, values):
        df = literal_frame(
            strained_spark, enumerate(values), {"n": "INT", "x": data_type}
        )
        return df.orderBy("n").select(expression).toArrow().column(0).to_pylist()

    return run


def test_malformed_json_records_parse_to_null(evaluate):
    malformed = [
        None,
        "",
        RECORD[:-1],
        RECORD + "}",
        RECORD + " x",
        RECORD + RECORD,
        f"{RECORD},{RECORD}",
        *(RECORD + suffix for suffix in INJECTED_JSON_SUFFIXES),
        *(
            RECORD.replace("}]}", "}, 5]}") + suffix
            for suffix in INJECTED_JSON_SUFFIXES
        ),
        RECORD.replace('"', "'"),
        RECORD.replace('"1"', "NaN"),
        RECORD.replace('"1"', '"1",'),
        RECORD.replace('"a"', '"a\tb"'),
        RECORD.replace('"a"', r'"\x"'),
    ]
    assert evaluate(json_text.parse_record_values("x"), "STRING", malformed) == [
        None
    ] * len(malformed)


def test_headers_and_page_bodies_with_trailing_content_parse_to_null(evaluate):
    header = '{"dimensions": ["a"], "metrics": []}'
    body = '{"reports": [{"nextPageToken": "a"}]}'
    tokens = json_text.parse_json("x", PAGE_TYPE, "doc.reports.nextPageToken")
    for expression, text in (
        (json_text.parse_header_names("x"), header),
        (tokens, body),
    ):
        actual = evaluate(
            expression,
            "STRING",
            [text + suffix for suffix in ("", *INJECTED_JSON_SUFFIXES)],
        )
        assert actual == [["a"]] + [None] * len(INJECTED_JSON_SUFFIXES)


def test_distinct_paths_handles_deeply_nested_json():
    text = '[{"k": ' * 750 + "1" + "}]" * 750
    paths = distinct_paths(text)
    assert len(paths) == 1_501 and paths[-1] == ("$" + "[].k" * 750, "number")
    assert distinct_paths(text[:-1]) == [("$", "invalid")]


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7).map("".join))
def test_distinct_paths_matches_stdlib_json_parser(text):
    def iter_paths(value, path):
        json_types = {
            tuple: "object",
            list: "array",
            str: "string",
            float: "number",
            bool: "boolean",
        }
        yield path, json_types.get(type(value), "null")
        for key, member in value if isinstance(value, tuple) else ():
            yield from iter_paths(member, f"{path}.{key}")
        for element in value if isinstance(value, list) else ():
            yield from iter_paths(element, f"{path}[]")

    try:
        expected = set(
            iter_paths(json.loads(text, object_pairs_hook=tuple, parse_int=float), "$")
        )
    except ValueError:
        expected = {("$", "invalid")}
    assert distinct_paths(text) == sorted(expected)


def test_record_requires_only_dimensions_and_metrics_arrays(evaluate):
    cases = {
        f" {RECORD}\n": ["a", "1"],
        RECORD.replace('"a"', r'"é\n", null'): ["é\n", None, "1"],
        RECORD.replace("}]}", "}, 5, [6]]}"): ["a", "1"],
        RECORD.replace("}]}", '}], "whole": false}'): ["a", "1"],
        RECORD.replace('"1"', "1.5"): ["a", "1.5"],
        RECORD.replace('["a"]', '"a"'): None,
        RECORD.replace("dimensions", "Dimensions"): None,
        f"[{RECORD}]": None,
    }
    assert evaluate(json_text.parse_record_values("x"), "STRING", cases) == list(
        cases.values()
    )


def test_numeric_features_are_rounded_to_float32(evaluate):
    valid = ["0.1", "-3", "16777217", "1E+3", "1e-60", "3.4e38"]
    invalid = [
        "1.",
        ".5",
        "+1",
        " 1",
        "1\n",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1,299.00",
        "",
        None,
    ]
    expected = (
        [float(np.float32(text)) for text in valid] + [math.inf] + [None] * len(invalid)
    )
    assert (
        evaluate(
            json_text.parse_numeric_feature("x"), "STRING", [*valid, "1e39", *invalid]
        )
        == expected
    )


def test_four_decimals_matches_python_round_on_exact_and_near_ties(evaluate):
    ties = [(2 * n + 1) / 20_000 for n in range(10_000)]
    rng = random.Random(0)
    values = [
        *ties,
        *(rng.uniform(-2, 2) for _ in range(2_000)),
        1e300,
        math.inf,
        -0.03125,
    ]
    assert evaluate(decisions.four_decimals("x"), "DOUBLE", values) == [
        round(v, 4) for v in values
    ]


@pytest.mark.parametrize("function", [decisions.four_decimals, scaling.clip])
def test_null_and_nan_are_preserved(evaluate, function):
    null_result, nan_result = evaluate(function("x"), "DOUBLE", [None, math.nan])
    assert null_result is None and math.isnan(nan_result)


def test_min_max_scale_clips_and_handles_equal_bounds(evaluate):
    [range_expr] = scaling.min_max_scale({"x": (-2, 2)})
    [equal_bounds_expr] = scaling.min_max_scale({"x": (3, 3)})
    assert evaluate(range_expr, "DOUBLE", [-5.0, -2.0, 1.0, 2.0, 9.0]) == [
        0,
        0,
        0.75,
        1,
        1,
    ]
    assert evaluate(equal_bounds_expr, "DOUBLE", [3.0, 7.0]) == [0, 0]


def test_client_id_is_parsed_from_last_two_cookie_parts(evaluate):
    cases = {
        "GA1.2.34.56": "GA34.56",
        "1.2": "GA1.2",
        "a..": "GA.",
        "dotless": None,
        "": None,
    }
    assert evaluate(identifiers.parse_cookie_client_id("x"), "STRING", cases) == list(
        cases.values()
    )


def test_time_functions_use_utc_regardless_of_session_time_zone(evaluate):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2024)
    ]
    parts = F.struct(
        times.utc_day("x").alias("day"), times.format_utc_minute("x").alias("minute")
    )
    assert evaluate(parts, "TIMESTAMP", timestamps) == [
        {"day": ts.date(), "minute": f"{ts.year}12312359"} for ts in timestamps
    ]


def test_stage_labels_match_reference_for_all_stage_combinations(quick_spark):
    stage_values = [
        *stages.REPORTED_STAGES,
        "X_TRANSACTION",
        "",
        "ALL_VISITS|PRODUCT_VIEW",
        "A|B",
    ]
    stage_sets = [
        stage_set
        for size in range(1, 7)
        for stage_set in combinations(stage_values, size)
    ]
    day = date(2025, 1, 1)
    rows = [
        ("GA1.1", day, str(n), stage)
        for n, stage_set in enumerate(stage_sets)
        for stage in stage_set
    ]
    labeled_df = build_stage_labels(
        literal_frame(quick_spark, rows, STAGE_REPORTS.columns)
    )

    def get_expected_label(stage_set):
        joined = "|".join(sorted(stage_set))
        if "TRANSACTION" in joined:
            return "TRANSACTION"
        joined = "ALL_VISITS|PRODUCT_VIEW" if joined == "PRODUCT_VIEW" else joined
        return joined if joined in stages.STAGE_NAMES else "ALL_VISITS"

    actual = {row[SESSION]: row["shopping_stage"] for row in labeled_df.collect()}
    assert actual == {
        str(n): get_expected_label(stage_set) for n, stage_set in enumerate(stage_sets)
    }
