"""Device clocks and arrival times. Dates are UTC, whatever the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName, as_column, floor_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MICROS_PER_MS = 1_000

# A device clock at or beyond this (the year 2096) is counting in some other unit.
TS_LIMIT = 4_000_000_000_000


def is_valid_ts(ts: ColumnOrName) -> Column:
    """Whether a device clock can be read as epoch milliseconds."""
    ts = as_column(ts)
    return (ts >= 0) & (ts < TS_LIMIT)


def event_time(ts: ColumnOrName) -> Column:
    """The instant of a device clock; null if the clock is unusable."""
    return F.when(is_valid_ts(ts), F.timestamp_millis(ts))


def epoch_second(ts: ColumnOrName) -> Column:
    """The whole second in which a device clock falls."""
    return floor_div(ts, SECOND_MS)


def event_date(ts: ColumnOrName) -> Column:
    """The date of a usable device clock."""
    return F.date_from_unix_date(floor_div(ts, DAY_MS).cast("int"))


def utc_date(instant: ColumnOrName) -> Column:
    """The date of a timestamp."""
    return event_date(F.unix_millis(instant))


def week_start(day: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
