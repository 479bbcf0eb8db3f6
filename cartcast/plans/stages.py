"""The four pipeline stages from stored reports to predictions: parse, filter, pack and score.

Each stage reads the persisted output of the previous one, so it can be run or rerun independently.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.days import DayRange
from cartcast.functions.scaling import Bounds
from cartcast.model import scoring
from cartcast.model.network import Network
from cartcast.names import CLIENT, DAY, STAGES
from cartcast.operators import completeness, packing, parsing, serving, vectors
from cartcast.operators.completeness import Features
from cartcast.operators.frames import (
    fill_missing_combinations,
    latest_by_key,
    union_all,
)
from cartcast.operators.packing import ModelInputs
from cartcast.operators.vectors import BOUNDS
from cartcast.plans.run_folders import RunFolders
from cartcast.runtime import (
    BROADCAST_SETTING,
    map_concurrently,
    materialize,
    run_concurrently,
)
from cartcast.sources import catalog
from cartcast.sources.catalog import TableSpec, keyed_table, typed_columns
from cartcast.sources.inputs import TableSource
from cartcast.sources.settings import load_schedule
from cartcast.sources.warehouse import StagedWrite, Warehouse

RECORD_QUARANTINE = keyed_table(
    "record_quarantine",
    {"entity": "STRING"} | catalog.SESSION_COLUMNS | {"detail": "STRING"},
    typed_columns("STRING", "reason", "field_name") | catalog.JSON_COLUMNS,
)
# Maximum number of visits to broadcast (one 64-bit hash each) to filter histories during the scan.
MAX_BROADCAST_VISITS = 1_000_000


class RejectedRecordsError(ValueError):
    """Raised when strict parsing finds invalid records, after they have been quarantined."""


def parse_reports(
    warehouse: Warehouse, reports: TableSource, run_day: date, strict: bool = False
) -> None:
    """Overwrite the four feature tables and the record quarantine from the run's feature window.

    In strict mode, any rejected record fails the stage and leaves the feature tables unchanged.
    """
    days = load_schedule(warehouse, run_day).feature_window
    quarantine = warehouse.table(RECORD_QUARANTINE)

    def stage_write(entity: parsing.Entity) -> StagedWrite:
        records = parsing.validate_records(
            reports.read(entity.report.table, days), entity
        )
        table = warehouse.table(entity.features)
        return table.draft(
            parsing.with_error_details(records, entity), F.isnull("reason")
        )

    entities = parsing.ENTITIES
    staged_writes = dict(
        zip(
            entities,
            map_concurrently(warehouse.spark, entities, stage_write),
            strict=True,
        )
    )
    quarantine.overwrite(
        union_all(
            parsing.get_rejected_records(staged_writes[e].refused, e) for e in entities
        )
    )
    if strict and (rejected_count := quarantine.read().count()):
        raise RejectedRecordsError(
            f"{rejected_count} rejected records are in {RECORD_QUARANTINE.name}"
        )
    map_concurrently(
        warehouse.spark,
        entities,
        lambda e: warehouse.table(e.features).overwrite(staged_writes[e]),
    )


def filter_features(
    warehouse: Warehouse,
    reports: TableSource,
    prediction_day: date,
    run_id: str,
    resume: bool = False,
) -> None:
    """Write the complete clients' data to the run's folders, and upsert it into the keyed tables.

    An already committed folder raises an error, unless ``resume`` is set, in which case it is reused.
    """
    folders = RunFolders(warehouse, prediction_day, run_id)
    if not resume:
        folders.require_unfinished()
    folders.fill(Features.written(warehouse, reports))

    def upsert(spec: TableSpec) -> None:
        warehouse.table(spec).upsert(folders.table_rows(spec))

    map_concurrently(warehouse.spark, RunFolders.TABLES, upsert)


def pack_features(
    warehouse: Warehouse, prediction_day: date, run_id: str, bounds: Bounds = BOUNDS
) -> None:
    """Overwrite the inference table with the scaled and packed data from the run's folders."""
    folders = RunFolders(warehouse, prediction_day, run_id)
    users, sessions, hits, stages = map(folders.read, RunFolders.TABLES)
    labelled_sessions = sessions.drop("shopping_stage").join(
        stages, list(catalog.FILTERED_STAGES.key)
    )
    hit_chunks = packing.build_hit_chunks(
        vectors.hit_vectors(hits, bounds), folders.crowded_hit_keys()
    )
    inputs = ModelInputs(
        vectors.user_vectors(
            vectors.aggregate_client_sales(users, sessions), bounds=bounds
        ),
        packing.build_session_inputs(labelled_sessions, hit_chunks, bounds),
    )
    packed = packing.pack_histories(inputs, vectors.build_history_ordering(sessions))
    warehouse.table(catalog.INFERENCE_DATA).overwrite(packed)


def prepare_scoring(
    warehouse: Warehouse, reports: TableSource, days: DayRange, bounds: Bounds = BOUNDS
) -> None:
    """Run parse, filter and pack as one step, writing only the two tables that scoring reads."""
    features = Features.parsed(reports, days)
    inputs, ordering, _ = run_concurrently(
        warehouse.spark,
        lambda: ModelInputs.in_pieces(features, bounds),
        lambda: vectors.build_history_ordering(features.window_indexes),
        lambda: warehouse.table(catalog.USER_FEATURES).overwrite(features.users),
    )
    warehouse.table(catalog.INFERENCE_DATA).overwrite(
        packing.pack_histories(inputs, ordering)
    )


def score_visitors(
    warehouse: Warehouse,
    network: Network,
    days: Collection[date],
    keep_newer: bool = False,
) -> DataFrame:
    """Score the clients seen on the given days; upsert their predictions and each day's statistics.

    A client seen on several days is scored once, counted in each day's statistics, and stored
    under the latest day. With ``keep_newer``, an existing prediction for a later day is not
    overwritten. Returns the scores, one row per day and client.
    """
    visits = read_daily_visitors(warehouse, days)
    histories = warehouse.read(catalog.INFERENCE_DATA)
    chunks = packing.unpack_histories(filter_visitor_histories(histories, visits))
    keys = packing.unpack_keys(histories)
    chunk_ordering = scoring.build_chunk_ordering(keys, session=[CLIENT, "position"])
    session_ordering = scoring.build_scoring_ordering(keys, order=["position"])
    sessions = scoring.encode_pieces(chunks, [network], chunk_ordering)
    client_scores = scoring.score_clients(sessions, network, session_ordering)
    scores = materialize(visits.join(client_scores, CLIENT))

    counts = serving.compute_prediction_statistics(scores)
    statistics = fill_missing_combinations(
        counts, {"prediction_date": days}, ["total_predictions", *STAGES]
    )
    predictions = warehouse.table(catalog.PREDICTIONS)
    latest_scores = latest_by_key(scores, [CLIENT], ["prediction_date"])
    if keep_newer:
        stored_dates = predictions.read().select(
            CLIENT, F.col("prediction_date").alias("stored_date")
        )
        recent_dates = stored_dates.where(F.col("stored_date") > min(days))
        is_current = "stored_date IS NULL OR stored_date <= prediction_date"
        latest_scores = latest_scores.join(recent_dates, CLIENT, "left").where(
            is_current
        )
    run_concurrently(
        warehouse.spark,
        partial(predictions.upsert, latest_scores),
        partial(warehouse.table(catalog.PREDICTION_STATISTICS).upsert, statistics),
    )
    return scores


def read_daily_visitors(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Return the (client, ``prediction_date``) pairs that have user features on the given days."""
    users = warehouse.read(catalog.USER_FEATURES).where(F.col(DAY).isin(list(days)))
    return users.select(CLIENT, F.col(DAY).alias("prediction_date"))


def filter_visitor_histories(histories: DataFrame, visits: DataFrame) -> DataFrame:
    """Filter histories to the clients in ``visits``.

    A day's visitors are a small fraction of the window's clients, so a broadcast semi-join drops
    the other histories before any shuffle, unless there are too many visits or broadcast joins
    are disabled.
    """
    broadcast_enabled = not visits.sparkSession.conf.get(BROADCAST_SETTING).startswith(
        "-"
    )
    if broadcast_enabled and visits.count() <= MAX_BROADCAST_VISITS:
        hashes = F.broadcast(visits.select(F.xxhash64(CLIENT).alias("visitor_hash")))
        histories = histories.join(
            hashes, F.xxhash64(CLIENT) == F.col("visitor_hash"), "left_semi"
        )
    return completeness.filter_by_clients(histories, visits)


def read_packed_users(warehouse: Warehouse) -> DataFrame:
    """Return one row per client in the inference table, with its ``user_features``."""
    first_rows = warehouse.read(catalog.INFERENCE_DATA).where("first_position = 1")
    return first_rows.select(CLIENT, "user_features")


def scored_clients(warehouse: Warehouse, day: date) -> DataFrame:
    """Return the clients that the score stage covers for ``day``, given the current work tables."""
    return (
        read_packed_users(warehouse)
        .join(read_daily_visitors(warehouse, [day]), CLIENT)
        .select(CLIENT)
    )
