"""Fixtures for Spark sessions and the three shop datasets used in query tests."""

import os
from collections.abc import Iterator
from concurrent.futures import Executor, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cartcast.operators.ordering import SLICE_ROWS_SETTING
from cartcast.runtime import build_session
from cartcast.sources.catalog import MODEL_WEIGHTS
from cartcast.sources.inputs import InputFolder
from cartcast.sources.warehouse import Warehouse
from tests.support.awkward import EdgeCaseTables, generate_model_weights, write_table
from tests.support.compare import Row
from tests.support.shop import INPUT_TABLES, Query, Shop, create_spark_session

# On tiny inputs, code generation and adaptive replanning cost more than they save.
FAST_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
}
# Simulate large tables in a non-UTC time zone: groups are split into slices and span Arrow batches.
STRESS_SPARK_CONF = {
    SLICE_ROWS_SETTING: "20",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.shuffle.partitions": "2",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def quick_spark(spark: SparkSession) -> SparkSession:
    return create_spark_session(spark, FAST_SPARK_CONF)


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    return create_spark_session(spark, FAST_SPARK_CONF | STRESS_SPARK_CONF)


@pytest.fixture
def warehouse(quick_spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(quick_spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def pool() -> Iterator[Executor]:
    """Thread pool to run small queries concurrently, as single-threaded planning dominates them."""
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample(spark: SparkSession, pool: Executor) -> Shop:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return Shop(spark, Path(data_dir) / "sf0.01", pool)


@pytest.fixture(scope="session")
def awkward(strained_spark: SparkSession, pool: Executor, tmp_path_factory) -> Shop:
    data_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables(1).write(data_dir)
    return Shop(strained_spark, data_dir, pool)


@pytest.fixture(scope="session")
def empty(spark: SparkSession, pool: Executor, tmp_path_factory) -> Shop:
    data_dir = tmp_path_factory.mktemp("empty")
    for spec in INPUT_TABLES:
        write_table(
            data_dir, spec, generate_model_weights() if spec is MODEL_WEIGHTS else []
        )
    return Shop(spark, data_dir, pool)


@pytest.fixture(scope="session")
def source(quick_spark: SparkSession, awkward: Shop) -> InputFolder:
    """Edge-case input tables for job tests."""
    return InputFolder(quick_spark, str(awkward.path))


@pytest.fixture(params=["sample", "awkward", "empty"])
def shop(request: pytest.FixtureRequest) -> Shop:
    return request.getfixturevalue(request.param)


@pytest.fixture
def result(shop: Shop, query: Query) -> pa.Table:
    return shop.start(query).result()


@pytest.fixture
def rows(result: pa.Table) -> list[Row]:
    return result.to_pylist()


@pytest.fixture(scope="session", autouse=True)
def head_start(request: pytest.FixtureRequest) -> None:
    """Start the selected tests' queries in the background so they overlap with other tests."""
    for item in request.session.items:
        if "result" in item.fixturenames:
            params = item.callspec.params
            request.getfixturevalue(params["shop"]).start(params["query"])


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=lambda item: "result" in item.fixturenames)
