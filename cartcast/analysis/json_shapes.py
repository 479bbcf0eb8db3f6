"""Profiling of stored JSON over all rows: paths, inferred schemas and header layouts."""

import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.json_text import (
    HEADER_SCHEMA,
    RECORD_SCHEMA,
    parse_json,
    blank_string_values,
)
from cartcast.names import DAY
from cartcast.operators.frames import with_pushdown_barrier, union_all
from cartcast.runtime import materialize
from cartcast.sources.catalog import JSON_COLUMNS
from cartcast.sources.inputs import TableSource
from cartcast.sources.report_types import JSON_REPORT_TYPES

_COLUMN_KEYS = ("table_name", "column_name")

# JSON token patterns. Each compiled pattern also consumes the surrounding whitespace.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_VALUE, _KEY, _COMMA, _CLOSER, _END = (
    re.compile(rf"[ \t\n\r]*+(?:{token})[ \t\n\r]*+", re.ASCII)
    for token in (
        rf"(?P<object>\{{)|(?P<array>\[)|(?P<string>{_JSON_STRING_PATTERN})|(?P<boolean>true|false)"
        r"|(?P<null>null)|(?P<number>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)",
        rf"({_JSON_STRING_PATTERN})[ \t\n\r]*+:",
        ",",
        r"[\]}]",
        r"\Z",
    )
)
_CLOSING_BRACKETS = {"object": "}", "array": "]"}


def profile_json_paths(source: TableSource) -> DataFrame:
    """Count the rows containing each path and value type in the JSON columns."""
    paths_udf = F.udf(
        distinct_paths, "ARRAY<STRUCT<path: STRING, kind: STRING>>", useArrow=True
    )
    return (
        _count_json_structures(source)
        .select(*_COLUMN_KEYS, "count", F.inline(paths_udf("skeleton")))
        .groupBy(*_COLUMN_KEYS, "path", "kind")
        .agg(F.sum("count").alias("records"))
    )


def infer_json_schemas(source: TableSource) -> DataFrame:
    """Infer a merged schema for each JSON column from all of its objects."""
    variants = with_pushdown_barrier(
        _count_json_structures(source), value=parse_json("skeleton", "VARIANT")
    )
    objects = variants.where("schema_of_variant(value) LIKE 'OBJECT%'")
    merged_schema_sql = (
        "replace(schema_of_variant_agg(value), 'OBJECT<', 'STRUCT<') AS inferred_type"
    )
    declared_schema = F.when(
        F.col("column_name") == "json_meta", HEADER_SCHEMA
    ).otherwise(RECORD_SCHEMA)
    schemas = objects.groupBy(*_COLUMN_KEYS).agg(
        F.sum("count").alias("records"), F.expr(merged_schema_sql)
    )
    return schemas.withColumn("is_declared", F.col("inferred_type") == declared_schema)


def profile_header_layouts(source: TableSource) -> DataFrame:
    """List each JSON report's header layouts with their date ranges, and flag the most common one."""
    usage_aggregates = (
        F.sum("records").alias("records"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    headers = union_all(
        source.read(report.table).selectExpr(
            f"'{report.table.name}' AS table_name",
            "json_meta",
            "1 AS records",
            f"{DAY} AS first_day",
            f"{DAY} AS last_day",
        )
        for report in JSON_REPORT_TYPES
    )
    distinct_headers = headers.groupBy("table_name", "json_meta").agg(*usage_aggregates)
    layouts = materialize(
        with_pushdown_barrier(
            distinct_headers, header=parse_json("json_meta", HEADER_SCHEMA)
        )
        .groupBy(
            "table_name",
            F.concat_ws(",", "header.dimensions").alias("dimension_names"),
            F.concat_ws(",", "header.metrics").alias("metric_names"),
        )
        .agg(*usage_aggregates)
    )
    sort_key = F.expr("struct(-records AS rarity, dimension_names, metric_names)")
    most_common = layouts.groupBy("table_name").agg(F.min(sort_key).alias("usual"))
    flagged_layouts = layouts.join(most_common, "table_name").withColumn(
        "is_usual", sort_key == F.col("usual")
    )
    return flagged_layouts.drop("usual")


def _count_json_structures(source: TableSource) -> DataFrame:
    """Count the occurrences of each distinct structure in each JSON column.

    Headers already have low cardinality, and blanking string values leaves only a few distinct
    records. Aggregating first means that only the distinct structures have to be parsed.
    """
    structures = union_all(
        source.read(report.table)
        .withColumn("json_data", blank_string_values("json_data"))
        .unpivot([], list(JSON_COLUMNS), "column_name", "skeleton")
        .withColumn("table_name", F.lit(report.table.name))
        for report in JSON_REPORT_TYPES
    )
    return structures.groupBy(*_COLUMN_KEYS, "skeleton").count()


def distinct_paths(text: str | None) -> list[tuple[str, str]]:
    """Return the distinct (path, value type) pairs in a JSON string, at any nesting depth."""
    if text is None:
        return [("$", "missing")]
    try:
        return sorted(set(_paths(text)))
    except ValueError:
        return [("$", "invalid")]


def _paths(text: str) -> Iterator[tuple[str, str]]:
    """Yield (path, value type) pairs, using a stack to avoid the recursion limit of ``json.loads``."""
    offset, stack = 0, []

    def consume(pattern: re.Pattern) -> re.Match:
        nonlocal offset
        if not (match := pattern.match(text, offset)):
            raise ValueError(f"Not JSON at {offset}")
        offset = match.end()
        return match

    path = "$"
    while True:
        value_type = consume(_VALUE).lastgroup
        yield path, value_type
        if is_first := value_type in _CLOSING_BRACKETS:
            stack.append((_CLOSING_BRACKETS[value_type], path))
        while stack and text.startswith(stack[-1][0], offset):
            consume(_CLOSER)
            stack.pop()
            is_first = False
        if not stack:
            consume(_END)
            return
        if not is_first:
            consume(_COMMA)
        closing_bracket, parent = stack[-1]
        path = (
            f"{parent}[]"
            if closing_bracket == "]"
            else f"{parent}.{json.loads(consume(_KEY)[1])}"
        )
