"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    regexp_extract,
    replace,
    struct,
    timestamp_micros,
    to_csv,
    to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from ticketloom.functions import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def period_number(instant: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(instant) / period_seconds)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(instant, SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of the given UTC day."""
    return to_timestamp(lit(f"{day.isoformat()}T00:00:00Z"))


def add_seconds(instant: ColumnOrName, seconds: int) -> Column:
    """Add a fixed number of seconds to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(instant) + seconds * MICROS_PER_SECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def iso_text(instant: ColumnOrName) -> Column:
    """A timestamp as in ``2024-01-02T03:04:05+00:00``, with six fraction digits unless they are all zero."""
    # Unlike `date_format`, `to_csv` accepts an explicit time zone.
    formatted = to_csv(
        struct(instant),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"},
    )
    return when(isnotnull(instant), replace(formatted, lit(".000000")))


def parse_utc(text: ColumnOrName) -> Column:
    """The instant that a text like ``2024-01-02T03:04:05Z`` names; null for any other text."""
    return regexp_extract(text, r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z", 0).try_cast(
        "timestamp"
    )
