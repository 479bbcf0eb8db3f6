"""Metadata files and temporary directories, accessed through the Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from cartcast.runtime import new_scratch_path

# IDs account for most of a table's size, and Snappy compresses digit strings poorly.
COMPRESSION = "zstd"


class Folder:
    """A directory on HDFS, an object store or local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """List the names of the entries in this directory."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(path)]

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        fs, target_path = (self / name)._locate()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        fs, path = self._locate()
        fs.delete(path, True)

    def _locate(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@contextmanager
def written(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet files for the duration of a ``with`` block.

    Unlike a checkpoint, this allows column pruning in each downstream read.
    """
    temp_dir = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession))
    try:
        rows.write.parquet(temp_dir.path, compression=COMPRESSION)
        yield temp_dir.spark.read.schema(rows.schema).parquet(temp_dir.path)
    finally:
        temp_dir.remove()


class VersionedDocument:
    """A small JSON document, updated atomically by writing version n to a new file ``n.json``.

    Version 0 is the initial content passed to the constructor.
    """

    def __init__(self, folder: Folder, **content: Any) -> None:
        self.version = 0
        self._folder = folder
        self._content = content

    def __getitem__(self, name: str) -> Any:
        return self._content[name]

    def refresh(self) -> Self:
        """Load the latest version."""
        version, step = self.version, 1
        # Versions are contiguous, so exponential search finds the latest without listing files.
        while step:
            if (self._folder / f"{version + step}.json").exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self.version:
            self._content = json.loads(self._folder.read_text(f"{version}.json"))
            self.version = version
        return self

    def publish(self, **changes: Any) -> None:
        """Commit the next version; fails if another writer has committed since the last refresh."""
        content = self._content | changes
        self._folder.publish_text(f"{self.version + 1}.json", json.dumps(content))
        self._content, self.version = content, self.version + 1
