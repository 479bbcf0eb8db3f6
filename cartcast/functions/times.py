"""UTC days, hours and minutes, whatever the time zone of the session."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp: str, seconds: int) -> Column:
    """The number of whole slots of this many seconds between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_day(timestamp: str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: str) -> Column:
    return F.timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def format_utc_minute(timestamp: str) -> Column:
    """The UTC minute as reports write it, such as 202505041307."""
    return F.expr(
        f"date_format(TIMESTAMP_NTZ '1970-01-01' + unix_seconds({timestamp}) * INTERVAL 1 SECOND,"
        " 'yyyyMMddHHmm')"
    )


def midnight_epoch_seconds(day: str) -> Column:
    """The start of a day in UTC, in seconds since the epoch."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def week_start(day: str | Column) -> Column:
    """The Monday on or before a day."""
    return F.trunc(day, "week")
