"""Expressions for client IDs, session IDs and the segments used to fetch reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.functions.times import midnight_epoch_seconds
from cartcast.names import CLIENT, DAY, UNKNOWN_CLIENT

# Prefix of valid client IDs. Report requests are segmented by the digit that follows it.
ID_PREFIX = "GA"
SEGMENTS = tuple(f"{ID_PREFIX}{digit}" for digit in range(1, 10))
# IDs accepted by the prediction service. Unlike $, \z rejects a trailing newline.
SERVABLE_ID_PATTERN = r"^[a-zA-Z0-9.]+\z"


def client_id(raw_id: Column) -> Column:
    """Keep valid client IDs unchanged and map all others to ``UNKNOWN_CLIENT``."""
    return F.when(raw_id.startswith(ID_PREFIX), raw_id).otherwise(UNKNOWN_CLIENT)


def session_id(visit_tag: str | Column) -> Column:
    """Build a unique session ID from the visit tag, client ID and capture day."""
    return F.concat_ws(
        ".", visit_tag, CLIENT, midnight_epoch_seconds(DAY).cast("string")
    )


def is_known_client() -> Column:
    return F.col(CLIENT) != UNKNOWN_CLIENT


def in_segment(raw_id: str = CLIENT) -> Column:
    """Check whether the ID belongs to one of the nine segments."""
    return F.substring(raw_id, 1, len(SEGMENTS[0])).isin(*SEGMENTS)


def get_id_segment(raw_id: str = CLIENT) -> Column:
    """Return the ID's segment, 'unread' for a valid ID with no segment, or 'unknown' otherwise."""
    return (
        F.when(in_segment(raw_id), F.substring(raw_id, 1, len(SEGMENTS[0])))
        .when(F.col(raw_id).startswith(ID_PREFIX), "unread")
        .otherwise("unknown")
    )


def parse_cookie_client_id(cookie: str) -> Column:
    """Return the client ID from an analytics cookie's last two parts, or null if it has no dot."""
    return F.when(
        F.col(cookie).contains("."),
        F.concat(F.lit(ID_PREFIX), F.substring_index(cookie, ".", -2)),
    )


def is_servable(requested_id: str) -> Column:
    return F.col(requested_id).rlike(SERVABLE_ID_PATTERN)
