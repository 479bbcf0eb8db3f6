"""Parse stored JSON reports into typed features, with a rejection reason for invalid records."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.days import DayRange
from cartcast.functions.json_text import parse_numeric_feature, extract_values_by_name
from cartcast.operators.frames import with_pushdown_barrier
from cartcast.operators.routing import record_key_exprs
from cartcast.sources import catalog, report_types
from cartcast.sources.catalog import JSON_COLUMNS, TableSpec
from cartcast.sources.inputs import TableSource
from cartcast.sources.report_types import ReportType, field_name


@dataclass(frozen=True)
class Entity:
    """A JSON report together with the feature table that it is parsed into."""

    name: str
    report: ReportType
    features: TableSpec

    @property
    def fields(self) -> list[str]:
        """The columns extracted from the JSON; the others are copied from the report table."""
        return [
            name
            for name in self.features.columns
            if name not in self.report.table.columns
        ]

    @property
    def measures(self) -> list[str]:
        return [name for name in self.fields if self.features.columns[name] == "DOUBLE"]


USERS = Entity("users", report_types.USERS, catalog.USER_FEATURES)
SESSIONS = Entity("sessions", report_types.SESSIONS, catalog.SESSION_FEATURES)
HITS = Entity("hits", report_types.HITS, catalog.HIT_FEATURES)
PRODUCTS = Entity("products", report_types.PRODUCTS, catalog.PRODUCT_FEATURES)
ENTITIES = (USERS, SESSIONS, HITS, PRODUCTS)


def validate_records(reports: DataFrame, entity: Entity) -> DataFrame:
    """Add typed fields to every report row, and a rejection ``reason`` to invalid rows.

    Names are matched to values by position. A name without a value is ignored, and a duplicate
    name takes its last value. Pass the result to ``get_valid_records``, or through
    ``with_error_details`` to ``get_rejected_records``.
    """
    field_names = [field_name(field) for field in entity.fields]
    extracted = extract_values_by_name(
        "json_meta", "json_data", field_names, entity.report.header
    )
    raw_exprs = {
        field: f"try_element_at(found[{i}], -1)"
        for i, field in enumerate(entity.fields)
    }
    typed_cols = {
        field: parse_numeric_feature(expr) if field in entity.measures else F.expr(expr)
        for field, expr in raw_exprs.items()
    }
    reason = F.expr(f"""CASE
        WHEN found IS NULL THEN 'bad_json'
        WHEN array_contains(found, array()) THEN 'missing_field'
        WHEN {_any_null_or_infinite(entity.measures)} THEN 'bad_number'
    END""")
    parsed = reports.withColumn("found", extracted).withColumns(typed_cols)
    return with_pushdown_barrier(parsed, reason=reason)


def get_valid_records(validated: DataFrame, entity: Entity) -> DataFrame:
    """Return the valid rows in the schema of the entity's feature table."""
    return validated.where("reason IS NULL").selectExpr(*entity.features.columns)


def with_error_details(validated: DataFrame, entity: Entity) -> DataFrame:
    """Add the ``field_name`` that failed validation and drop intermediate columns.

    Only rejected rows keep their JSON, so the result is barely larger than the features alone.
    """
    missing = {
        field: f"array_size(found[{i}]) = 0" for i, field in enumerate(entity.fields)
    }
    invalid = {measure: _any_null_or_infinite([measure]) for measure in entity.measures}
    failed_field = f"""CASE reason
        WHEN 'missing_field' THEN {_min_matching_field_name(missing)}
        WHEN 'bad_number' THEN {_min_matching_field_name(invalid)}
    END AS field_name"""
    json_exprs = (
        f"if(reason IS NULL, NULL, {column}) AS {column}" for column in JSON_COLUMNS
    )
    return validated.selectExpr(
        *entity.features.columns, "reason", failed_field, *json_exprs
    )


def get_rejected_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the rejected rows from ``with_error_details`` in a schema shared by all entities."""
    _, *key_exprs = record_key_exprs(entity.report)
    return records.where("reason IS NOT NULL").selectExpr(
        f"'{entity.name}' AS entity", *key_exprs, "reason", "field_name", *JSON_COLUMNS
    )


def parse_features(source: TableSource, entity: Entity, days: DayRange) -> DataFrame:
    """Read an entity's report for the given days and return the features of its valid records."""
    return get_valid_records(
        validate_records(source.read(entity.report.table, days), entity), entity
    )


def parse_rejects(source: TableSource, entity: Entity, days: DayRange) -> DataFrame:
    """Return the records that ``parse_features`` rejects for the given days."""
    validated = validate_records(source.read(entity.report.table, days), entity)
    return get_rejected_records(with_error_details(validated, entity), entity)


def _any_null_or_infinite(measures: Iterable[str]) -> str:
    """Build a SQL predicate for any null or infinite measure; both propagate through a sum."""
    return f"({' + '.join(f'abs({name})' for name in measures)} < double('inf')) IS NOT TRUE"


def _min_matching_field_name(conditions: dict[str, str]) -> str:
    """Build SQL for the lexicographically first report field name whose condition is true."""
    sorted_cols = sorted(conditions, key=field_name)
    cases = (
        f"WHEN {conditions[column]} THEN '{field_name(column)}'"
        for column in sorted_cols
    )
    return f"CASE {' '.join(cases)} END"
