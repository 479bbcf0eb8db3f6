"""Prediction store for point lookups: sorted Parquet files, range-partitioned by client ID.

Spark computes and writes the ranges. A small manifest lists the active files with their min and max
IDs, so a lookup can locate its file without opening any, and every commit is atomic.
Superseded files are retained for readers that still have them open.
"""

import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.names import CLIENT
from cartcast.operators.frames import empty_frame, literal_frame
from cartcast.sources.catalog import PREDICTIONS
from cartcast.sources.files import Folder, VersionedDocument

DEFAULT_FILES = 16
# An upsert repartitions the whole store if a file would exceed this multiple of its target size.
MAX_IMBALANCE = 2

_COLUMNS = list(PREDICTIONS.columns)


class _DataFile(NamedTuple):
    first: str
    last: str
    rows: int
    folder: str
    name: str


class LookupStore:
    """A store with one row per client. Client IDs in each write must be non-null and unique."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._data = Folder(spark, path) / "data"
        self._note = VersionedDocument(
            Folder(spark, path) / "ranges", files=[], limit=DEFAULT_FILES
        )

    def publish(self, predictions: DataFrame, max_files: int = DEFAULT_FILES) -> None:
        """Overwrite the whole store with at most ``max_files`` files of roughly equal size."""
        self._note.refresh()
        files = self._write(
            predictions.select(_COLUMNS).repartitionByRange(max_files, CLIENT)
        )
        self._note.publish(files=files, limit=max_files)

    def upsert(self, predictions: DataFrame) -> None:
        """Upsert rows by client ID, rewriting only the files whose key ranges are affected.

        ``predictions`` is evaluated more than once, so it should be cheap or materialized.
        """
        files, max_files, updates = (
            self._files(),
            self._note["limit"],
            predictions.select(_COLUMNS),
        )
        partition_id = _range_partition_index([file.first for file in files[1:]]).alias(
            "place"
        )
        affected_ids = {
            row.place for row in updates.select(partition_id).distinct().collect()
        }
        if not affected_ids:
            return
        unchanged = [
            file for index, file in enumerate(files) if index not in affected_ids
        ]
        existing = self._rows(set(files) - set(unchanged))
        merged = existing.join(updates, CLIENT, "left_anti").unionByName(updates)
        row_counts = [
            count for _, count in merged.groupBy(partition_id).count().collect()
        ]
        row_counts += [file.rows for file in unchanged]
        if not files or max(row_counts) * max_files > MAX_IMBALANCE * sum(row_counts):
            files = self._write(
                merged.union(self._rows(unchanged)).repartitionByRange(
                    max_files, CLIENT
                )
            )
        else:
            files = sorted(
                unchanged
                + self._write(merged.repartitionById(len(files), partition_id))
            )
        self._note.publish(files=files)

    def lookup(self, client_ids: Collection[str]) -> DataFrame:
        """Return the rows that exactly match these IDs, reading at most one file per ID."""
        files, candidates = self._files(), set()
        for client_id in client_ids:
            index = bisect_left(files, client_id, key=lambda file: file.last)
            candidates.update(
                file for file in files[index : index + 1] if file.first <= client_id
            )
        return self._rows(candidates).where(F.col(CLIENT).isin(list(client_ids)))

    def read(self) -> DataFrame:
        """Read all rows, adding ``file_number``: the file's 1-based position in client ID order."""
        files = self._files()
        entries = ((file.name, number) for number, file in enumerate(files, start=1))
        file_index = literal_frame(
            self._spark, entries, {"file": "STRING", "file_number": "INT"}
        )
        return (
            self._scan(map(self._path, files))
            .join(F.broadcast(file_index), "file")
            .drop("file")
        )

    def _files(self) -> list[_DataFile]:
        return [_DataFile(*entry) for entry in self._note.refresh()["files"]]

    def _write(self, df: DataFrame) -> list[_DataFile]:
        """Write each partition as one sorted file and return metadata for the non-empty files."""
        folder = uuid.uuid4().hex
        path = (self._data / folder).path
        df.sortWithinPartitions(CLIENT).write.option("maxRecordsPerFile", 0).parquet(
            path
        )
        stats_df = (
            self._scan([path])
            .groupBy("file")
            .agg(F.min(CLIENT), F.max(CLIENT), F.count("*"))
        )
        return sorted(
            _DataFile(*stats, folder, name) for name, *stats in stats_df.collect()
        )

    def _rows(self, files: Iterable[_DataFile]) -> DataFrame:
        return self._scan(map(self._path, files)).drop("file")

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if not (paths := sorted(paths)):
            return empty_frame(self._spark, PREDICTIONS.columns | {"file": "STRING"})
        df = self._spark.read.schema(PREDICTIONS.schema).parquet(*paths)
        return df.withColumn("file", F.col("_metadata.file_name"))

    def _path(self, file: _DataFile) -> str:
        return (self._data / file.folder / file.name).path


def _range_partition_index(boundaries: Sequence[str], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``boundaries`` <= the client ID."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    lower = _range_partition_index(boundaries[:middle], offset)
    upper = _range_partition_index(boundaries[middle + 1 :], offset + middle + 1)
    return F.when(F.col(CLIENT) < boundaries[middle], lower).otherwise(upper)
