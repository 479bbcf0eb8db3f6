"""Readers for data delivered by upstream systems. Every read uses an explicit schema."""

from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.days import ALL_DAYS, DayRange
from cartcast.names import DAY
from cartcast.runtime import new_scratch_path
from cartcast.sources.catalog import REPORT_PAGES, TableSpec
from cartcast.sources.files import Folder

# Cap the micro-batch size so that interrupting a stream with a backlog loses little work.
MAX_BATCH_BYTES = 256 * 1024**3


class TableSource(Protocol):
    """Interface for reading tables, implemented by ``InputFolder`` and ``Warehouse``."""

    spark: SparkSession

    def read(self, spec: TableSpec, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read the rows of a table that were captured on the given days."""


class InputFolder:
    """A directory with one Parquet file or subdirectory, ``<table>.parquet``, per table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = str(path).rstrip("/")

    def path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}.parquet"

    def has(self, spec: TableSpec) -> bool:
        return Folder(self.spark, self.path(spec)).exists()

    def read(self, spec: TableSpec, days: DayRange = ALL_DAYS) -> DataFrame:
        df = self.spark.read.schema(spec.schema).parquet(self.path(spec))
        return df if days == ALL_DAYS else df.where(days.covers())

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows to a table as new files, visible to batch and streaming readers."""
        df.selectExpr(*spec.columns).write.parquet(self.path(spec), mode="append")

    def stream(
        self, spec: TableSpec, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        path = self.path(spec)
        if Folder(self.spark, path).is_file():
            # The streaming file source needs a directory or glob, so match the file with a glob.
            path = f"{self.root}/{{{spec.name}.parquet}}"
        reader = self.spark.readStream.schema(spec.schema)
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path)


class LandingFolder:
    """Landing zone for fetched report pages: one JSON line per page, partitioned by capture day.

    A page's body may be arbitrarily malformed. A malformed enclosing JSON line indicates a fetcher
    bug and fails the read, because the page could not even be identified for a refetch.
    """

    # Spark defaults to milliseconds, but the exact fetch time determines which record is latest.
    TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    @classmethod
    def holding(cls, pages: DataFrame) -> Self:
        """Create a landing zone under the cluster's shared directory and write ``pages`` to it."""
        landing = cls(pages.sparkSession, new_scratch_path(pages.sparkSession))
        landing.add(pages)
        return landing

    def add(self, pages: DataFrame) -> None:
        writer = (
            pages.withColumn("day", F.col(DAY)).write.mode("append").partitionBy("day")
        )
        writer.json(self._path, timestampFormat=self.TIME_FORMAT)

    def read(self) -> DataFrame:
        """Read all pages, taking the capture day from the path to enable partition pruning."""
        reader = self._spark.read.schema(f"{REPORT_PAGES.schema}, day DATE")
        return (
            reader.json(self._path, mode="FAILFAST")
            .withColumn(DAY, F.col("day"))
            .drop("day")
        )

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream pages without partition discovery, so it can start before any partition exists."""
        reader = self._spark.readStream.schema(REPORT_PAGES.schema)
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.json(self._path, mode="FAILFAST", recursiveFileLookup=True)
