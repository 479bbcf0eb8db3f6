"""Fixtures for the sample corpus and a Spark session tuned for small DataFrames."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.shop import Shop, create_spark_session


@pytest.fixture(scope="session")
def session(spark: SparkSession) -> SparkSession:
    """Spark session that splits even small inputs across several partitions and Arrow batches."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.shuffle.partitions": "3",
    }
    return create_spark_session(spark, settings)


@pytest.fixture(scope="session")
def corpus(sample: Shop) -> Path:
    return sample.path
