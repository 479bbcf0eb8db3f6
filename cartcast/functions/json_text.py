"""Strict parsing of the JSON and numeric strings in reports."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_SCHEMA = "STRUCT<dimensions: ARRAY<STRING>, metrics: ARRAY<STRING>>"
RECORD_SCHEMA = (
    "STRUCT<dimensions: ARRAY<STRING>, metrics: ARRAY<STRUCT<values: ARRAY<STRING>>>>"
)

# An optional minus, digits, an optional fraction and an optional exponent.
_NUMBER_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
# The content of a JSON string that has no escapes.
_UNESCAPED_TEXT_PATTERN = r'[^"\\\x00-\x1f]*+'
# Matches every JSON string. Captures only the quotes of a valid value, but all of a key or a
# string with an invalid escape. Keeping only the captures never changes whether the JSON is valid.
_JSON_STRING_PATTERN = (
    r'(")(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+(")(?!\s*+:)'
    r'|("(?:[^"\\]++|\\[\s\S])*+"?)'
)


def parse_json(column: str, data_type: str, select_expr: str = "doc") -> Column:
    """Parse a JSON column, returning null unless the entire string is valid JSON.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    To detect both, the input is wrapped as the first member of a two-member object. The second
    member is a sentinel keyed by the input's hash, which the input cannot contain, so finding
    exactly these two members proves that the input was a single value. Valid JSON that does not
    match ``data_type`` is reparsed as a variant, which nulls only the mismatched fields.

    ``select_expr`` is the SQL expression to return. It refers to the parsed value as ``doc``.
    """
    return F.expr(_parse_json_sql(column, data_type, select_expr))


def parse_header_names(column: str) -> Column:
    """Return a header's dimension names, then its metric names; null if either list is missing."""
    return F.expr(_header_names_sql(column))


def parse_record_values(column: str) -> Column:
    """Return a record's dimensions and first date range's values; null if either is missing."""
    return F.expr(_record_values_sql(column))


def parse_metric_values(column: str) -> Column:
    """Return the metric values of a record's first date range, or null if it has none."""
    return parse_json(column, RECORD_SCHEMA, "get(doc.metrics, 0).values")


def extract_values_by_name(
    header: str,
    record: str,
    field_names: Sequence[str],
    expected_header: Mapping[str, list[str]],
) -> Column:
    """Return an array of matching values per field; null if the header or record is malformed.

    Most rows have ``expected_header`` and one unescaped string per field. A fast path checks the
    record with a single regex and splits it on quotes, which takes half the time of parsing it.
    """
    header_literals = _format_sql_literals(
        [
            json.dumps(expected_header),
            json.dumps(expected_header, separators=(",", ":")),
        ]
    )
    header_names = expected_header["dimensions"] + expected_header["metrics"]
    template = {
        "dimensions": expected_header["dimensions"],
        "metrics": [{"values": expected_header["metrics"]}],
    }
    tokens = json.dumps(template).split('"')
    pattern = '"'.join(
        (
            _UNESCAPED_TEXT_PATTERN
            if t in header_names
            else _escape_with_optional_spaces(t)
        )
        for t in tokens
    )
    value_exprs = ", ".join(
        f"array(pieces[{tokens.index(name)}])" for name in field_names
    )
    by_position = _let_sql(
        "pieces", f"""split({record}, '"')""", f"array({value_exprs})"
    )
    by_name = _let_sql(
        "lists",
        f"struct({_header_names_sql(header)} AS names, {_record_values_sql(record)} AS texts)",
        f"""if(lists.names IS NULL OR lists.texts IS NULL, NULL, transform(
              array({_format_sql_literals(field_names)}),
              name -> filter(lists.texts, (text, place) -> get(lists.names, place) = name)))""",
    )
    use_fast_path = (
        rf"{header} IN ({header_literals}) AND {record} RLIKE r'^{pattern}\z'"
    )
    return F.expr(f"if({use_fast_path}, {by_position}, {by_name})")


def blank_string_values(column: str) -> Column:
    """Reduce a record to a skeleton with empty string values. Malformed JSON stays malformed."""
    skeleton = '{"dimensions": [""], "metrics": [{"values": [""]}]}'
    string_list_pattern = (
        f'"{_UNESCAPED_TEXT_PATTERN}"(?:, ?"{_UNESCAPED_TEXT_PATTERN}")*+'
    )
    pattern = _escape_with_optional_spaces(skeleton).replace('""', string_list_pattern)
    matches_skeleton = F.col(column).rlike(rf"^{pattern}\z")
    return F.when(matches_skeleton, skeleton).otherwise(
        F.regexp_replace(column, _JSON_STRING_PATTERN, "$1$2$3")
    )


def serialize_header(dimension_names: Column, metric_names: Column) -> Column:
    """Serialize a header to JSON. Null lists are omitted, so a missing header becomes {}."""
    return F.to_json(
        F.struct(dimension_names.alias("dimensions"), metric_names.alias("metrics"))
    )


def serialize_record(dimensions: Column, values: Column) -> Column:
    """Serialize a record with one date range to JSON."""
    date_ranges = F.array(F.struct(values.alias("values")))
    return F.to_json(
        F.struct(dimensions.alias("dimensions"), date_ranges.alias("metrics"))
    )


def parse_numeric_feature(text: str) -> Column:
    """Parse a numeric string as a double, rounded to the network's float32 precision.

    Non-numeric strings become null, and values that overflow float32 become +/- infinity.
    """
    return F.expr(
        f"if({text} RLIKE r'{_NUMBER_PATTERN}', double(float(try_cast({text} AS DOUBLE))), NULL)"
    )


def _parse_json_sql(column: str, data_type: str, select_expr: str) -> str:
    sentinel_key = f"string(xxhash64({column}))"
    wrapped = f"""from_json(
        concat('{{"members":{{"doc":', {column}, ',"', {sentinel_key}, '":null}}}}'),
        'members MAP<STRING, {data_type}>, misfit STRING',
        map('columnNameOfCorruptRecord', 'misfit',
            'allowSingleQuotes', 'false',
            'allowNonNumericNumbers', 'false'))"""
    members = f"""if(
        parsed.misfit IS NULL,
        parsed.members,
        try_variant_get(try_parse_json(parsed.misfit), '$.members', 'MAP<STRING, {data_type}>'))"""
    doc = f"if(size(members) = 2 AND map_contains_key(members, {sentinel_key}), members['doc'], NULL)"
    return _let_sql(
        "doc",
        _let_sql("members", _let_sql("parsed", wrapped, members), doc),
        select_expr,
    )


def _header_names_sql(column: str) -> str:
    return _parse_json_sql(column, HEADER_SCHEMA, "concat(doc.dimensions, doc.metrics)")


def _record_values_sql(column: str) -> str:
    return _parse_json_sql(
        column, RECORD_SCHEMA, "concat(doc.dimensions, get(doc.metrics, 0).values)"
    )


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _escape_with_optional_spaces(text: str) -> str:
    return re.escape(text).replace(" ", " ?")


def _format_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)
