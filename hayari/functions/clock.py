"""UTC minute, hour and day conversions, independent of the session time zone.

A *tick* is a minute boundary, stored as minutes since the Unix epoch so that windows are plain
integer ranges. The window of width `w` at tick `t` covers the interval `[t - w, t)`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR


def to_epoch_minute(time: Column | str) -> Column:
    """Return the last tick at or before `time`."""
    return floor(unix_seconds(time) / 60)


def tick_after(time: Column | str) -> Column:
    """Return the first tick whose windows contain `time`."""
    return to_epoch_minute(time) + 1


def tick_to_timestamp(tick: Column | str) -> Column:
    """Convert a tick to a timestamp."""
    return timestamp_seconds((col(tick) if isinstance(tick, str) else tick) * 60)


def window_end() -> Column:
    """Convert the `tick` column to the `window_end` timestamp used in job output."""
    return tick_to_timestamp("tick").alias("window_end")


def to_epoch_hour(time: Column | str) -> Column:
    """Convert `time` to whole hours since the Unix epoch."""
    return floor(unix_seconds(time) / (60 * MINUTES_PER_HOUR))


def hour_start(time: Column | str) -> Column:
    """Truncate `time` to the start of its UTC hour."""
    return tick_to_timestamp(to_epoch_hour(time) * MINUTES_PER_HOUR)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(
        floor(unix_seconds(time) / (60 * MINUTES_PER_DAY)).cast("int")
    )
