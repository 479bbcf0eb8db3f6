"""Reference implementations of the queries in DuckDB SQL.

The files in ``sql`` express the same logic as the Spark code, written for clarity rather than scale.
They share no code with it, so the tests use them to verify its results. A file may read the input
tables and reference any other file by name.
"""

import re
from collections.abc import Iterator
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    folder = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in folder.iterdir()
    }


def is_defined(name: str) -> bool:
    return name in _load_statements()


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes ``name`` from the input tables."""
    ctes = (
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in dict.fromkeys(_steps(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _steps(name: str) -> Iterator[str]:
    """Yield the transitive dependencies of ``name`` in dependency order, then ``name`` itself."""
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name]):
        if is_defined(source):
            yield from _steps(source)
    yield name
