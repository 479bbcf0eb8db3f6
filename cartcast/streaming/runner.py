"""Helpers for starting streaming queries against a warehouse and awaiting their termination."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartcast.runtime import SHUFFLE_PARTITIONS_SETTING, shuffle_width
from cartcast.sources.catalog import TableSpec
from cartcast.sources.warehouse import Warehouse


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of new or updated rows.

    The query resumes from the checkpoint for ``name``. Without ``every``, it stops after processing
    all available data. With a trigger interval, such as '1 minute', it keeps running.
    """

    def process_batch_with_aqe(batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful streams. Jobs within a
        # micro-batch are regular batch jobs and need AQE to split joins on skewed client keys.
        with _override_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            process_batch(batch, batch_id)

    writer = (
        df.writeStream.foreachBatch(process_batch_with_aqe)
        .outputMode("update")
        .option("checkpointLocation", (warehouse.folder / "streams" / name).path)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _override_settings(
        df.sparkSession, _get_state_store_defaults(df.sparkSession)
    ):
        return writer.start()


def start_upserts(
    df: DataFrame, warehouse: Warehouse, spec: TableSpec, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of new or updated rows into a table."""
    table = warehouse.table(spec)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert_batch(batch, spec.name, batch_id)

    return start_stream(df, warehouse, spec.name, process_batch, every)


def wait_for(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    queries = list(queries)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset state store settings. A query copies the settings at startup.

    State never expires, so it is kept on disk rather than on the heap, and only changelogs are
    uploaded. The first batch permanently fixes the number of state partitions.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        SHUFFLE_PARTITIONS_SETTING: str(shuffle_width(spark)),
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def _override_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark settings for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
