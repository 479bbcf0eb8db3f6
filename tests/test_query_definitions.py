"""Tests that every query expressible in SQL returns the same result as its SQL definition."""

import pyarrow as pa

from cartcast.queries.definitions import build_definition_sql, is_defined
from cartcast.queries.registry import all_queries
from tests.support.compare import assert_same_rows
from tests.support.shop import parametrize_queries


def normalize_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {normalize_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, normalize_type_name(field.type)) for field in table.schema]


@parametrize_queries(
    *(query for name, query in all_queries().items() if is_defined(name))
)
def test_query_matches_sql_definition(shop, query, result, awkward):
    expected = shop.table(build_definition_sql(query.__name__))
    assert (
        len(expected) or shop is not awkward
    ), "the awkward tables must give every query work"
    assert columns(result) == columns(expected)
    assert_same_rows(result.to_pylist(), expected.to_pylist())
