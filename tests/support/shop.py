"""Query the same directory of input tables with both Spark and DuckDB."""

from collections.abc import Callable
from concurrent.futures import Executor, Future
from datetime import date, timedelta
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cartcast.names import DAY
from cartcast.queries.defaults import FEATURE_DAYS, LAST_WEEK
from cartcast.queries.definitions import build_definition_sql
from cartcast.sources import catalog
from cartcast.sources.inputs import InputFolder, TableSource
from cartcast.sources.report_types import REPORT_TABLES
from tests.support.brute_force import PlainScorer
from tests.support.compare import Row

INPUT_TABLES = (
    *REPORT_TABLES,
    catalog.REPORT_PAGES,
    catalog.TRACKER_HITS,
    catalog.PREDICTION_REQUESTS,
    catalog.PREDICTIONS,
    catalog.MODEL_WEIGHTS,
)

Query = Callable[[SparkSession, str], DataFrame]


def create_spark_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def parametrize_queries(*queries: Query) -> pytest.MarkDecorator:
    """Parametrize a test by query, for use with the ``result`` or ``rows`` fixture."""
    return pytest.mark.parametrize(
        "query", queries, ids=[query.__name__ for query in queries]
    )


class Shop:
    def __init__(self, spark: SparkSession, path: Path, pool: Executor) -> None:
        self.spark = spark
        self.path = path
        self.source = InputFolder(spark, str(path))
        self._pool = pool
        self._results: dict[Query, Future] = {}

    def table(self, statement: str, last_day: date = date.max) -> pa.Table:
        """Run a DuckDB statement, excluding report rows dated after ``last_day``."""
        with duckdb.connect() as connection:
            for spec in INPUT_TABLES:
                date_filter = (
                    f"{DAY} <= DATE '{last_day}'" if spec in REPORT_TABLES else "true"
                )
                view_sql = f"FROM '{self.source.path(spec)}' WHERE {date_filter}"
                connection.execute(f"CREATE VIEW {spec.name} AS {view_sql}")
            return connection.sql(statement).to_arrow_table()

    def sql(self, statement: str) -> list[Row]:
        return self.table(statement).to_pylist()

    def expected(self, name: str) -> list[Row]:
        """Run the named SQL definition and return its rows."""
        return self.sql(build_definition_sql(name))

    def scorable_sessions(self, first_day: date, last_day: date) -> list[Row]:
        """Return scorable sessions and their stages, parsing only the given date range."""
        statement = build_definition_sql("scorable_sessions")
        date_filter = f"BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
        return self.sql(
            statement.replace(f">= DATE '{FEATURE_DAYS.first}'", date_filter)
        )

    @cached_property
    def scorer(self) -> PlainScorer:
        return PlainScorer(self.sql("FROM model_weights"), self.expected)

    def scorer_on(self, day: date, last_day: date = date.max) -> PlainScorer:
        """Build a scorer for the given prediction day, excluding reports after ``last_day``."""

        def run_definition(name: str) -> list[Row]:
            shifted_sql = build_definition_sql(name).replace(
                str(FEATURE_DAYS.first), str(day - timedelta(60))
            )
            return self.table(shifted_sql, last_day).to_pylist()

        return PlainScorer(self.sql("FROM model_weights"), run_definition)

    @cached_property
    def backtest(self) -> list[Row]:
        """Point-in-time predictions for each day of the last week, using reports up to that day."""
        return [
            row
            for day in LAST_WEEK
            for row in self.scorer_on(day, day).predictions(day)
        ]

    def with_reports(self, reports: TableSource, folder: Path) -> "Shop":
        """Copy this shop to a new folder, replacing its report tables with those in ``reports``."""
        folder.mkdir()
        for spec in INPUT_TABLES:
            df = (reports if spec in REPORT_TABLES else self.source).read(spec)
            pq.write_table(df.toArrow(), folder / f"{spec.name}.parquet")
        return Shop(self.spark, folder, self._pool)

    def start(self, query: Query) -> Future:
        """Submit a query on first use and return its cached future."""
        if query not in self._results:
            self._results[query] = self._pool.submit(self._run, query)
        return self._results[query]

    def _run(self, query: Query) -> pa.Table:
        return query(self.spark, str(self.path)).toArrow()
