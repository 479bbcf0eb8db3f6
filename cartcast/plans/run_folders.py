"""The four Parquet staging folders that pass a run's filtered data to the pack stage."""

import re
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.stages import stage_name
from cartcast.functions.times import SECONDS_PER_DAY
from cartcast.operators import completeness
from cartcast.operators.completeness import Features
from cartcast.operators.frames import latest_by_key
from cartcast.operators.ordering import slice_rows
from cartcast.plans.progress import RunProgress
from cartcast.runtime import map_concurrently
from cartcast.sources import catalog
from cartcast.sources.catalog import TableSpec
from cartcast.sources.files import COMPRESSION, Folder
from cartcast.sources.warehouse import Warehouse

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Marker columns in the hits folder: whether other rows share the row's minute, and its rank among
# them by descending product name. They read as null from a folder written without them.
_SHARES_MINUTE = "shares_minute"
_RANK = "rank_in_minute"
_MARKER_COLUMNS = {_SHARES_MINUTE: "BOOLEAN", _RANK: "INT"}
# The maximum rows per session that skew detection may skip, as a fraction of the slice size.
_UNSAMPLED_FRACTION = 0.25


def validate_run_id(run_id: str) -> None:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", run_id):
        raise ValueError(
            f"A run id is made of letters, digits, '_' and '-', unlike {run_id!r}"
        )


class RunFolders:
    """A run's staging folders, named ``<prediction day>_<run id>_<table>``.

    Each write attempt goes to a new subfolder, so nothing is ever overwritten.
    """

    TABLES = (
        catalog.FILTERED_USERS,
        catalog.FILTERED_SESSIONS,
        catalog.FILTERED_HITS,
        catalog.FILTERED_STAGES,
    )

    def __init__(self, warehouse: Warehouse, prediction_day: date, run_id: str) -> None:
        validate_run_id(run_id)
        self.run_id = run_id
        self._spark = warehouse.spark
        self._folders = {
            spec: warehouse.folder
            / "runs"
            / f"{prediction_day:%Y-%m-%d}_{run_id}_{spec.name}"
            for spec in self.TABLES
        }

    def require_unfinished(self) -> None:
        for spec, folder in self._folders.items():
            if self._finished_attempt(spec):
                raise FileExistsError(
                    f"{folder.path} is finished; resume or use another run id"
                )

    def fill(self, features: Features) -> None:
        """Write the complete sessions, followed by their users, hits and stages.

        Folders that are already committed are left unchanged.
        """
        self._write(
            catalog.FILTERED_SESSIONS, completeness.get_complete_sessions(features)
        )
        sessions = self.read(catalog.FILTERED_SESSIONS)
        hits = completeness.filter_by_sessions(features.product_hits, sessions)
        minute_window = Window.partitionBy(*catalog.FILTERED_HITS.key).orderBy(
            F.desc("product_name")
        )
        unbounded_window = minute_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        marker_columns = {
            _SHARES_MINUTE: F.count("*").over(unbounded_window) > 1,
            _RANK: F.row_number().over(minute_window),
        }
        outputs = {
            catalog.FILTERED_USERS: completeness.complete_users(features, sessions),
            catalog.FILTERED_HITS: hits.withColumns(marker_columns),
            catalog.FILTERED_STAGES: sessions.withColumn("stage_name", stage_name()),
        }
        map_concurrently(
            self._spark, outputs, lambda spec: self._write(spec, outputs[spec])
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self._read(spec, spec.schema)

    def table_rows(self, spec: TableSpec) -> DataFrame:
        """Return a folder's rows to upsert, deduplicating hits to the last product per minute."""
        if spec is not catalog.FILTERED_HITS:
            return self.read(spec)
        hits = self._marked_hits()
        is_unique = F.col(_SHARES_MINUTE).eqNullSafe(False)
        # Parquet statistics let Spark skip data with no unranked rows without scanning it.
        deduplicated = latest_by_key(
            hits.where(~is_unique & F.isnull(_RANK)), spec.key, ["product_name"]
        )
        return (
            hits.where(is_unique | (F.col(_RANK) == 1))
            .unionByName(deduplicated)
            .drop(*_MARKER_COLUMNS)
        )

    def crowded_hit_keys(self) -> DataFrame:
        """Return the session and minute of the hits that can make a session a hot key.

        A day has too few minutes for the first rows of each to fill a slice. Only the later rows
        are returned, so Parquet statistics let Spark skip all data without a high-volume minute.
        """
        minutes_per_day = SECONDS_PER_DAY // 60
        rank_threshold = int(
            _UNSAMPLED_FRACTION * slice_rows(self._spark) / minutes_per_day
        )
        skew_candidates = self._marked_hits().where(
            F.isnull(_RANK) | (F.col(_RANK) > rank_threshold)
        )
        return skew_candidates.select(*catalog.FILTERED_HITS.key)

    def _marked_hits(self) -> DataFrame:
        marker_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _MARKER_COLUMNS.items()
        )
        return self._read(
            catalog.FILTERED_HITS, f"{catalog.FILTERED_HITS.schema}, {marker_schema}"
        )

    def _read(self, spec: TableSpec, schema: str) -> DataFrame:
        if not (attempt := self._finished_attempt(spec)):
            raise FileNotFoundError(f"{self._folders[spec].path} has not been finished")
        return self._spark.read.schema(schema).parquet(attempt.path)

    def _write(self, spec: TableSpec, df: DataFrame) -> None:
        if not self._finished_attempt(spec):
            folder = self._folders[spec]
            marker_columns = [name for name in _MARKER_COLUMNS if name in df.columns]
            writer = df.select(*spec.columns, *marker_columns).write.option(
                _SUCCESS_MARKER_SETTING, True
            )
            attempt = folder / f"attempt-{len(folder.names()) + 1}"
            writer.parquet(attempt.path, compression=COMPRESSION)

    def _finished_attempt(self, spec: TableSpec) -> Folder | None:
        attempts = (self._folders[spec] / name for name in self._folders[spec].names())
        return next(
            (attempt for attempt in attempts if (attempt / "_SUCCESS").exists()), None
        )


class PrivateRunFolders(RunFolders):
    """Staging folders named with a run's random token, so only that run can have created them."""

    def __init__(
        self,
        warehouse: Warehouse,
        prediction_day: date,
        run_id: str,
        progress: RunProgress,
    ) -> None:
        super().__init__(warehouse, prediction_day, f"{run_id}-{progress.token}")

    def remove(self) -> None:
        for folder in self._folders.values():
            folder.remove()
