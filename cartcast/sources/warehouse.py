"""Keyed Parquet tables with atomic commits.

Overwriting Parquet in place loses data if a job fails partway. Instead, each change is written to
a new directory and committed by publishing a small manifest that maps partitions to directories.
A partition is either a day or a hash bucket of clients::

    <table>/data/write=0000000007-<writer>-1f3a9c2e/part=2025-04-30/*.parquet
    <table>/manifest/7.json

Writes never modify or delete files, so a DataFrame is a snapshot of the table at read time. Writes
skip unaffected partitions, and reads open only the directories of the requested partitions.
Micro-batches are not partitioned until compaction, since partitioning them on write would turn
each batch of late data into hundreds of small files.

A table supports one writer at a time. On a commit conflict, the losing writer fails and leaves the
table unchanged.
"""

import copy
import uuid
from collections import defaultdict
from collections.abc import Collection, Container, Iterable
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.days import ALL_DAYS
from cartcast.names import CLIENT
from cartcast.operators.frames import (
    empty_frame,
    latest_by_key,
    splittable_join,
    union_all,
)
from cartcast.runtime import map_concurrently, new_scratch_path
from cartcast.sources.catalog import TableSpec
from cartcast.sources.files import COMPRESSION, Folder, VersionedDocument
from cartcast.sources.inputs import InputFolder

# Maximum number of micro-batches a partition can accumulate before it is compacted.
MAX_PENDING_BATCHES = 16

_WRITE, _PART = "write", "part"
# Placeholder partition for a table that is neither date-partitioned nor bucketed.
_WHOLE_TABLE = "*"
# Sentinel write ID for the source table of a shallow clone. It sorts before every real write.
_BASE_WRITE_ID = ""

# Maps each partition to its writes or their subdirectories. For each key, the latest write wins.
WritesByPartition = dict[str, list[str]]


class StagedWrite(NamedTuple):
    """An uncommitted write and the rows that were rejected from it."""

    writes: WritesByPartition
    refused: DataFrame


class Table:
    """A keyed table. The input to a write must not contain duplicate keys."""

    def __init__(
        self, folder: Folder, spec: TableSpec, writer_id: str | None = None
    ) -> None:
        self.spec = spec
        self._spark = folder.spark
        self._data = folder / "data"
        self._manifest = VersionedDocument(
            folder / "manifest", writes={}, batches={}, original=None
        )
        self._part = (
            f"pmod(xxhash64({CLIENT}), {spec.buckets})" if spec.buckets else spec.day
        )
        self._writer = writer_id or uuid.uuid4().hex[:12]

    @property
    def version(self) -> int:
        """The number of commits as of this instance's last read or write."""
        return self._manifest.version

    def read(
        self, days: Container[date] = ALL_DAYS, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot for the given days. A table that was never written is empty.

        ``matching`` holds values for a subset of the key columns. If given, only rows with those
        values are returned, and all other buckets are pruned.
        """
        writes = self._on(self._current(), days)
        if writes and self.spec.buckets and matching is not None:
            writes = _filter_partitions(writes, self._parts_of(matching))
        return self._rows(writes, matching)

    def days(self) -> list[date]:
        """List the days that have rows in a date-partitioned table."""
        return self._dates(self._current())

    def start_from(self, source: InputFolder) -> None:
        """Shallow-clone the table in ``source``, whose files must not change afterwards.

        No data is copied: each partition is read from the source until it is first modified here.
        """
        writes = {
            part: [_BASE_WRITE_ID] for part in self._parts_of(source.read(self.spec))
        }
        self._manifest.refresh().publish(writes=writes, original=source.path(self.spec))

    def overwrite(
        self, rows: DataFrame | StagedWrite, days: Container[date] = ALL_DAYS
    ) -> None:
        """Overwrite the whole table or only the given days, clearing any that have no new rows."""
        retained_writes = self._apart_from(days)
        new_writes = (
            rows.writes if isinstance(rows, StagedWrite) else self._write_parts(rows)
        )
        self._manifest.publish(writes=retained_writes | new_writes)

    def draft(self, rows: DataFrame, is_accepted: Column) -> StagedWrite:
        """Stage rows for a later ``overwrite`` of an unpartitioned table, splitting off rejects.

        Accepted and rejected rows are written in one pass, so an expensive input is computed once.
        """
        self._manifest.refresh()
        name = self._new_name()
        accepted_dir = f"{_PART}=true"
        folder = Folder(self._spark, self._path(name))
        writer = rows.withColumn(_PART, is_accepted).write.partitionBy(_PART)
        writer.parquet(folder.path, compression=COMPRESSION)
        reader = self._spark.read.schema(f"{rows.schema.toDDL()}, {_PART} BOOLEAN")
        rejected_df = reader.parquet(folder.path).where(f"NOT {_PART}").drop(_PART)
        writes = (
            {_WHOLE_TABLE: [f"{name}/{accepted_dir}"]}
            if (folder / accepted_dir).exists()
            else {}
        )
        return StagedWrite(writes, rejected_df)

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._manifest.publish(writes=self._apart_from(ALL_DAYS))

    def free_own_writes(self) -> None:
        """Delete directories created by this writer that the manifest no longer references.

        This invalidates DataFrames that were read from them. No other directory is ever deleted.
        """
        referenced = {name for names in self._current().values() for name in names}
        referenced_ids = set(map(_get_write_id, referenced))
        candidates = (
            name for name in self._written() - referenced if f"-{self._writer}-" in name
        )
        for write_id in candidates:
            folder = Folder(self._spark, self._path(write_id))
            if write_id not in referenced_ids:
                folder.remove()
                continue
            for entry in folder.names():
                if (
                    entry.startswith(f"{_PART}=")
                    and f"{write_id}/{entry}" not in referenced
                ):
                    (folder / entry).remove()

    def upsert(self, rows: DataFrame, days: Collection[date] | None = None) -> None:
        """Upsert rows by key in a single write.

        ``days`` lists the dates present in ``rows``, if known. Unless the table is empty, ``rows``
        is evaluated more than once, so it should be cheap or materialized.
        """
        current = self._current()
        key = self.spec.key
        rows = self._laid_out(rows)
        if current:
            partitions = self._parts_of(rows) if days is None else map(str, days)
            existing = self._rows(_filter_partitions(current, partitions))
            if set(key) == set(rows.columns):
                # A key-only table has set semantics, but a cloned source may contain duplicates.
                existing = existing.distinct()
            join_cond = F.expr(
                " AND ".join(f"stored.{name} <=> new.{name}" for name in key)
            )
            unchanged = existing.alias("stored").join(
                rows.alias("new"), join_cond, "left_anti"
            )
            rows = unchanged.union(rows)
        self._manifest.publish(writes=current | self._write_parts(rows))

    def upsert_batch(self, rows: DataFrame, stream: str, batch_id: int) -> list[date]:
        """Upsert a micro-batch exactly once, even if it is replayed, and return the affected days.

        Uses merge-on-read: only the batch is written, and readers merge it with the existing rows
        until a partition has accumulated enough batches to be compacted.
        """
        current = self._current()
        batches = self._manifest["batches"]
        last_batch = batches.get(stream, {"id": -1})
        if last_batch["id"] > batch_id:
            raise RuntimeError(
                f"{self.spec.name} is ahead of the checkpoint of stream {stream}"
            )
        if last_batch["id"] == batch_id:
            # Spark commits a batch's state only when its rows are consumed, so run a no-op write.
            rows.write.format("noop").mode("append").save()
            return self._dates(last_batch["days"])
        write_id = self._write_together(self._laid_out(rows))
        partitions = self._parts_of(self._files([write_id]))
        updated = {part: [*current.get(part, []), write_id] for part in partitions}
        if to_compact := _filter_partitions(
            updated, (p for p in partitions if len(updated[p]) > MAX_PENDING_BATCHES)
        ):
            merged = self._merge(self._scan(to_compact))
            if self._part:
                merged = merged.withColumn(_PART, F.expr(self._part)).hint(
                    "rebalance", _PART
                )
            updated |= self._write_parts(merged)
        batch_entry = {stream: {"id": batch_id, "days": partitions}}
        self._manifest.publish(writes=current | updated, batches=batches | batch_entry)
        return self._dates(partitions)

    def unused_folders(self) -> list[str]:
        """List unreferenced write directories, for a retention policy to expire."""
        referenced = {
            _get_write_id(name) for names in self._current().values() for name in names
        }
        unreferenced = self._written() - referenced
        # A write for the next version may still be in progress.
        obsolete = (
            name for name in unreferenced if int(name.partition("-")[0]) <= self.version
        )
        return sorted(map(self._path, obsolete))

    def _written(self) -> set[str]:
        return {entry.removeprefix(f"{_WRITE}=") for entry in self._data.names()}

    def _write_parts(self, rows: DataFrame) -> WritesByPartition:
        """Write a directory per partition. Sorted, unpartitioned tables split files by range."""
        rows, order = self._laid_out(rows), self._order()
        if not self._part:
            output_df = rows.repartitionByRange(*order) if order else rows
            return {_WHOLE_TABLE: [self._write_together(output_df)]}
        write_id = self._new_name()
        output_df = rows.selectExpr("*", f"string({self._part}) AS {_PART}")
        folder = Folder(self._spark, self._path(write_id))
        writer = output_df.sortWithinPartitions(_PART, *order).write.partitionBy(_PART)
        writer.parquet(folder.path, compression=COMPRESSION)
        entries = (entry.partition("=") for entry in folder.names())
        return {
            part: [f"{write_id}/{_PART}={part}"]
            for key, _, part in entries
            if key == _PART
        }

    def _write_together(self, rows: DataFrame) -> str:
        """Write a single directory, sorted by day so Parquet statistics enable data skipping."""
        write_id = self._new_name()
        day_column = self.spec.day
        order = [F.desc(day_column), *self._order()] if day_column else self._order()
        writer = (rows.sortWithinPartitions(order) if order else rows).write
        writer.parquet(self._path(write_id), compression=COMPRESSION)
        return write_id

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(f"CAST({c} AS {t}) AS {c}" for c, t in self.spec.columns.items())
        )

    def _order(self) -> list[Column]:
        return [
            F.desc(n[1:]) if n.startswith("-") else F.asc(n) for n in self.spec.order
        ]

    def _parts_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values, bounded by the number of days or buckets."""
        if not self._part:
            return [_WHOLE_TABLE]
        return sorted(
            str(part) for (part,) in rows.selectExpr(self._part).distinct().collect()
        )

    def _rows(
        self, writes: WritesByPartition, matching: DataFrame | None = None
    ) -> DataFrame:
        def scan_matching(writes: WritesByPartition) -> DataFrame:
            if matching is None:
                return self._scan(writes)
            return splittable_join(
                self._scan(writes), matching, matching.columns, "left_semi"
            )

        uncompacted = {part: names for part, names in writes.items() if len(names) > 1}
        compacted = {part: names for part, names in writes.items() if len(names) == 1}
        dfs = [self._merge(scan_matching(uncompacted))] if uncompacted else []
        if compacted or not uncompacted:
            dfs.append(scan_matching(compacted))
        return union_all(dfs).selectExpr(*self.spec.columns)

    def _scan(self, writes: WritesByPartition) -> DataFrame:
        """Scan the given partitions and writes, tagging each row with its write ID."""
        parts_by_write = defaultdict(list)
        for part, names in sorted(writes.items()):
            for name in names:
                parts_by_write[name].append(f"DATE '{part}'" if self.spec.day else part)

        def read_partitions(names: list[str]) -> DataFrame:
            if not self._part or "/" in names[0]:
                return self._files(names)
            in_lists = {name: ", ".join(parts_by_write[name]) for name in names}
            predicates = (
                f"{_WRITE} = '{name}' AND {self._part} IN ({in_lists[name]})"
                for name in names
            )
            return self._files(names).where(" OR ".join(predicates))

        # Spark's partition discovery requires all directories in a read to have the same depth.
        by_depth = (
            [n for n in parts_by_write if bool(n) + n.count("/") == depth]
            for depth in range(3)
        )
        dfs = [read_partitions(names) for names in by_depth if names]
        return union_all(dfs) if dfs else empty_frame(self._spark, self.spec.columns)

    def _files(self, names: list[str]) -> DataFrame:
        if names == [_BASE_WRITE_ID]:
            base_df = self._spark.read.schema(self.spec.schema).parquet(
                self._manifest["original"]
            )
            return base_df.withColumn(_WRITE, F.lit(_BASE_WRITE_ID))
        reader = self._spark.read.schema(f"{self.spec.schema}, {_WRITE} STRING")
        return reader.option("basePath", self._data.path).parquet(
            *map(self._path, names)
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        return latest_by_key(rows, self.spec.key, [_WRITE])

    def _new_name(self) -> str:
        return f"{self.version + 1:010d}-{self._writer}-{uuid.uuid4().hex[:8]}"

    def _path(self, name: str) -> str:
        return f"{self._data.path}/{_WRITE}={name}"

    def _current(self) -> WritesByPartition:
        return self._manifest.refresh()["writes"]

    def _on(
        self, writes: WritesByPartition, days: Container[date]
    ) -> WritesByPartition:
        if days == ALL_DAYS:
            return writes
        if not self.spec.day:
            raise ValueError(f"{self.spec.name} is not kept by day")
        return {
            day: names
            for day, names in writes.items()
            if date.fromisoformat(day) in days
        }

    def _apart_from(self, days: Container[date]) -> WritesByPartition:
        current = self._current()
        return _filter_partitions(
            current, current.keys() - self._on(current, days).keys()
        )

    def _dates(self, partitions: Iterable[str]) -> list[date]:
        return sorted(map(date.fromisoformat, partitions)) if self.spec.day else []


def _filter_partitions(
    writes: WritesByPartition, partitions: Iterable[str]
) -> WritesByPartition:
    return {part: writes[part] for part in partitions if part in writes}


def _get_write_id(name: str) -> str:
    return name.partition("/")[0]


class Warehouse:
    """The root directory for a shop's tables, job progress and streaming state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.writer: str | None = None
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse under the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark))

    def written_by(self, writer_id: str | None) -> Self:
        """Return a view of this warehouse that tags new directories with a run's random ID."""
        warehouse = copy.copy(self)
        warehouse.writer, warehouse._tables = writer_id, {}
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        table = Table(self.folder / "tables" / spec.name, spec, self.writer)
        return self._tables.setdefault(spec, table)

    def read(self, spec: TableSpec, days: Container[date] = ALL_DAYS) -> DataFrame:
        return self.table(spec).read(days)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories across all tables. Older snapshots may still need them."""
        specs = (TableSpec(name, {}, ()) for name in (self.folder / "tables").names())
        return sorted(
            path for spec in specs for path in self.table(spec).unused_folders()
        )

    def clear(self, specs: Iterable[TableSpec]) -> None:
        """Truncate the given tables, creating any that do not exist."""
        map_concurrently(self.spark, specs, lambda spec: self.table(spec).clear())

    def free_own_writes(self, specs: Iterable[TableSpec]) -> None:
        """Delete this writer's unreferenced directories from the given tables."""
        map_concurrently(
            self.spark, specs, lambda spec: self.table(spec).free_own_writes()
        )

    def copy_from(self, source: InputFolder, specs: Iterable[TableSpec]) -> None:
        """Shallow-clone tables from ``source``. Later writes do not affect the source."""
        map_concurrently(
            self.spark, specs, lambda spec: self.table(spec).start_from(source)
        )
