"""Pack vectors into sequences: hits into sessions, and sessions into client histories.

Array sizes must stay bounded however large a session or history gets. A session's hits are
therefore split into chunks, and a client's chunks into rows, both with a maximum length. Nearly
all sessions fit in one chunk, and nearly all clients in one row.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.scaling import Bounds
from cartcast.names import CLIENT, SESSION_KEY
from cartcast.operators import completeness, vectors
from cartcast.operators.completeness import Features
from cartcast.operators.frames import with_pushdown_barrier
from cartcast.operators.ordering import Ordering, position, slice_rows
from cartcast.operators.vectors import BOUNDS, HIT_DIM
from cartcast.runtime import map_concurrently, materialize
from cartcast.sources.catalog import INFERENCE_DATA

# The column with the 0-based chunk index within a session.
CHUNK = "piece"
# Larger than the number of minutes in a day.
HITS_PER_CHUNK = 2_000
CHUNKS_PER_ROW = 32


@dataclass(frozen=True)
class ModelInputs:
    """The network's inputs: the results of ``user_vectors`` and ``build_session_inputs``.

    Only sessions whose client has a user vector are used.
    """

    users: DataFrame
    sessions: DataFrame

    @classmethod
    def build(
        cls, features: Features, session_hits: DataFrame, bounds: Bounds = BOUNDS
    ) -> Self:
        """Build model inputs from features, reading each feature table once.

        ``session_hits`` holds each session's hits, either encoded or from ``build_hit_chunks``.
        """
        labelled = completeness.get_labelled_sessions(features)
        input_dfs = (
            build_session_inputs(labelled, session_hits, bounds),
            features.profiles,
        )
        sessions, profiles = map_concurrently(
            features.source.spark, input_dfs, materialize
        )
        deduplicated = (
            sessions.where(F.col(CHUNK) == 0) if CHUNK in sessions.columns else sessions
        )
        sales = vectors.aggregate_client_sales(profiles, deduplicated)
        return cls(vectors.user_vectors(sales, bounds=bounds), sessions)

    @classmethod
    def in_pieces(cls, features: Features, bounds: Bounds = BOUNDS) -> Self:
        """Build network-independent inputs, with each session's hits in one or more chunks."""
        chunks = build_hit_chunks(
            vectors.hit_vectors(features.product_hits, bounds), features.hit_keys
        )
        return cls.build(features, chunks, bounds)

    def joined(self) -> DataFrame:
        """Join ``sessions`` with each client's ``user_features``."""
        return self.sessions.join(self.users, CLIENT)


def build_hit_chunks(hits: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Return one row per session and chunk, with the chunk's ordered hit vectors in ``hits``.

    Takes the same arguments as ``vectors.hit_order``.
    """
    chunk_size = min(HITS_PER_CHUNK, slice_rows(hits.sparkSession))
    numbered_hits = vectors.hit_order(hits, keys).annotate(hits, position=position())
    return collect_chunks(numbered_hits, f"(position - 1) DIV {chunk_size}")


def collect_chunks(numbered_hits: DataFrame, chunk_expr: str) -> DataFrame:
    """Collect hit vectors in ``position`` order, grouped by session and the SQL ``chunk_expr``."""
    sorted_hits = F.sort_array(F.collect_list(F.struct("position", "hit_features")))
    chunks = numbered_hits.groupBy(
        *SESSION_KEY, F.expr(f"int({chunk_expr}) AS {CHUNK}")
    )
    return chunks.agg(sorted_hits["hit_features"].alias("hits"))


def build_session_inputs(
    sessions: DataFrame, session_hits: DataFrame, bounds: Bounds = BOUNDS
) -> DataFrame:
    """Join ``session_hits`` with each labelled session's label, sales and vectors."""
    passthrough_cols = ("shopping_stage", "transactions", "transaction_revenue")
    session_vectors = vectors.session_vectors(
        sessions, *passthrough_cols, bounds=bounds
    )
    return session_vectors.join(session_hits, list(SESSION_KEY))


def pack_histories(inputs: ModelInputs, ordering: Ordering) -> DataFrame:
    """Build inference table rows that hold each client's chunks as aligned, unpadded arrays.

    ``first_position`` is the position of a row's first chunk in the history, so nearly always 1.
    """
    chunks = inputs.sessions.select(
        *SESSION_KEY, CHUNK, "session_features", "stage_vector", "hits"
    )
    numbered = ordering.then_by(CHUNK).annotate(chunks, position=position())
    first_position = f"position - (position - 1) % {CHUNKS_PER_ROW} AS first_position"
    packed = _collect_aligned_lists(
        numbered.selectExpr("*", first_position), *INFERENCE_DATA.key
    )
    return packed.join(inputs.users, CLIENT)


def unpack_histories(packed: DataFrame) -> DataFrame:
    """Explode the inference table into chunks. Chunks of one session share a ``position``."""
    zipped = "arrays_zip(pieces, sessions_features, shopping_stages, hits_features)"
    exploded = packed.selectExpr(
        *INFERENCE_DATA.key, "user_features", f"posexplode({zipped}) AS (place, entry)"
    )
    return exploded.selectExpr(
        CLIENT,
        "first_position + place - entry.pieces AS position",
        f"entry.pieces AS {CHUNK}",
        "user_features",
        "entry.sessions_features AS session_features",
        "entry.shopping_stages AS stage_vector",
        "entry.hits_features AS hits",
    )


def unpack_keys(packed: DataFrame) -> DataFrame:
    """Return only the key columns of ``unpack_histories``, to avoid reading the vectors."""
    exploded = packed.selectExpr(
        *INFERENCE_DATA.key, f"posexplode(pieces) AS (place, {CHUNK})"
    )
    return exploded.selectExpr(
        CLIENT, f"first_position + place - {CHUNK} AS position", CHUNK
    )


def pad_histories(packed: DataFrame) -> DataFrame:
    """Pad the inference table for tools that require one rectangular tensor per client.

    Chunks and rows are reassembled, and each session is zero-padded to the length of the client's
    longest session. Row size grows with the history, so no job here depends on this format.
    """
    is_unsplit = f"first_position = 1 AND size(pieces) < {CHUNKS_PER_ROW} AND array_max(pieces) = 0"
    all_hits = f"flatten(sort_array(collect_list(struct({CHUNK}, hits))).hits) AS hits"
    sessions = (
        unpack_histories(packed.where(f"NOT ({is_unsplit})"))
        .groupBy(
            CLIENT, "position", "user_features", "session_features", "stage_vector"
        )
        .agg(F.expr(all_hits), F.min(CHUNK).alias(CHUNK))
    )
    reassembled = _collect_aligned_lists(sessions, CLIENT, "user_features").drop(
        "pieces"
    )
    histories = reassembled.unionByName(
        packed.where(is_unsplit).drop("first_position", "pieces")
    )
    padding = f"array_repeat(array_repeat(0D, {HIT_DIM}), longest - size(hits))"
    return (
        with_pushdown_barrier(histories, longest=F.array_max("sessions_hits_count"))
        .withColumn(
            "hits_features",
            F.expr(f"transform(hits_features, hits -> hits || {padding})"),
        )
        .drop("longest")
    )


def _collect_aligned_lists(chunks: DataFrame, *key: str) -> DataFrame:
    """Collect aligned arrays for each key, with one entry per chunk, ordered by ``position``."""
    entry = F.struct("position", CHUNK, "session_features", "stage_vector", "hits")
    return (
        chunks.groupBy(*key)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr(
            *key,
            "entries.session_features AS sessions_features",
            "entries.hits AS hits_features",
            "transform(entries, entry -> size(entry.hits)) AS sessions_hits_count",
            "entries.stage_vector AS shopping_stages",
            f"entries.{CHUNK} AS pieces",
        )
    )
