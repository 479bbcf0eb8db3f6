"""Incremental prediction updates from a stream of completed sessions."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.model import scoring
from cartcast.model.network import Network
from cartcast.names import CLIENT, DAY, SESSION, SESSION_ORDER
from cartcast.operators.frames import splittable_join
from cartcast.operators.packing import CHUNK
from cartcast.operators.recurrence import START_STATE
from cartcast.runtime import materialize
from cartcast.sources import catalog
from cartcast.sources.catalog import keyed_table, typed_columns
from cartcast.sources.files import VersionedDocument
from cartcast.sources.warehouse import Warehouse
from cartcast.streaming.runner import start_stream

# Stream input: the session chunks produced by ``ModelInputs.in_pieces``.
COMPLETED_SESSIONS = keyed_table(
    "completed_sessions",
    catalog.SESSION_COLUMNS | {CHUNK: "INT"},
    typed_columns("ARRAY<DOUBLE>", "session_features", "stage_vector")
    | {"hits": "ARRAY<ARRAY<DOUBLE>>"},
)
# Histories and predictions are looked up by client, so a batch reads only its clients' buckets.
CLIENT_BUCKETS = 1_024
SESSION_HISTORY = replace(
    COMPLETED_SESSIONS,
    name="live_session_history",
    order=(CLIENT,),
    buckets=CLIENT_BUCKETS,
)
LIVE_PREDICTIONS = keyed_table(
    "live_predictions",
    catalog.CLIENT_COLUMN,
    {"sessions": "BIGINT", "last_session_id": "STRING"}
    | catalog.PROBABILITY_COLUMNS
    | {"last_day": "DATE", "state": "ARRAY<DOUBLE>"},
    order=(CLIENT,),
    buckets=CLIENT_BUCKETS,
)


def start_client_scores(
    warehouse: Warehouse,
    sessions: DataFrame,
    users: DataFrame,
    network: Network,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Update a client's prediction whenever one of its ``COMPLETED_SESSIONS`` arrives.

    The user vectors and the network stay fixed. Each prediction is stored with the network's
    recurrent state, so in-order sessions are scored incrementally. Only clients with an
    out-of-order session have their full history reloaded and rescored.
    """
    name = LIVE_PREDICTIONS.name
    _require_same_network(warehouse, network)
    history = warehouse.table(SESSION_HISTORY)
    predictions = warehouse.table(LIVE_PREDICTIONS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pending = materialize(batch.dropDuplicates(SESSION_HISTORY.key))
        history.upsert_batch(pending, name, batch_id)
        first_sessions = pending.groupBy(CLIENT).agg(
            F.min(F.struct(*SESSION_ORDER)).alias("first_new")
        )
        existing = predictions.read(matching=first_sessions.select(CLIENT))
        clients = materialize(
            _get_resume_points(first_sessions.join(users, CLIENT), existing)
        )
        clients_to_rescore = clients.where("NOT in_order").select(CLIENT)
        if not clients_to_rescore.isEmpty():
            in_order_sessions = splittable_join(
                pending, clients_to_rescore, [CLIENT], "left_anti"
            )
            pending = materialize(
                in_order_sessions.unionByName(history.read(matching=clients_to_rescore))
            )
        predictions.upsert_batch(
            _score_incrementally(clients, pending, network), name, batch_id
        )

    return [start_stream(sessions, warehouse, name, process_batch, every)]


def _require_same_network(warehouse: Warehouse, network: Network) -> None:
    """Record the network's checksum on first use and raise if it later differs.

    Stored recurrent states are only valid for the network that produced them.
    """
    metadata = VersionedDocument(
        warehouse.folder / "streams" / "network", checksum=None
    ).refresh()
    if metadata["checksum"] is None:
        metadata.publish(checksum=network.checksum)
    elif metadata["checksum"] != network.checksum:
        raise ValueError(
            "This stream was begun with other weights; give it a new warehouse"
        )


def _get_resume_points(clients: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return whether each client's new sessions are in order and, if so, the state to resume."""
    last_session_expr = f"struct(last_session_id AS {SESSION}, last_day AS {DAY})"
    return (
        clients.join(predictions, CLIENT, "left")
        .selectExpr(
            "*", f"state IS NULL OR first_new > {last_session_expr} AS in_order"
        )
        .selectExpr(
            CLIENT,
            "user_features",
            "in_order",
            f"if(in_order, state, NULL) AS {START_STATE}",
            "if(in_order, coalesce(sessions, 0), 0) AS sessions_before",
        )
    )


def _score_incrementally(
    clients: DataFrame, chunks: DataFrame, network: Network
) -> DataFrame:
    """Score each client's sessions from its resume point, returning ``LIVE_PREDICTIONS`` rows."""
    encoded = scoring.encode_pieces(
        chunks, [network], scoring.build_chunk_ordering(chunks)
    )
    scores = scoring.score_sessions(
        splittable_join(encoded, clients, [CLIENT]),
        network,
        scoring.build_scoring_ordering(chunks),
        keep=[*SESSION_ORDER, "sessions_before"],
        last_only=True,
    )
    return scores.selectExpr(
        "*",
        "sessions_before + step AS sessions",
        f"{SESSION} AS last_session_id",
        f"{DAY} AS last_day",
    )
