"""Arithmetic on clock readings (`timestamp_ntz`) and on `HH:mm:ss` strings.

`date_trunc`, `timestampdiff` and `date_format` pass a clock reading through the session's time
zone, which moves it around a change to summer time. Nothing here depends on that zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    pmod,
    substring,
    trunc,
    unix_micros,
    unix_timestamp,
    weekday,
    when,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SECONDS_PER_DAY = 86_400
# Timestamps in the tables use this fixed UTC offset all year (no DST).
CITY_UTC_OFFSET = -5 * HOUR

TIME_OF_DAY = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_city_time(instant: Column, utc_offset: timedelta = CITY_UTC_OFFSET) -> Column:
    """Convert a time-zone-aware `timestamp` to a `timestamp_ntz` in the city's local time."""
    return timestamp_ntz_literal(EPOCH + utc_offset) + lit(MICROSECOND) * unix_micros(
        instant
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the epoch, rounded down, without time zone conversion."""
    epoch = timestamp_ntz_literal(EPOCH)
    # unix_timestamp is much faster, but it rounds pre-1970 timestamps up.
    return when(timestamp >= epoch, unix_timestamp(timestamp)).otherwise(
        floor(seconds_between(epoch, timestamp)).cast("long")
    )


def microseconds(timestamp: Column) -> Column:
    """Return microseconds since the epoch, without time zone conversion."""
    # Casting an interval truncates it to whole units of its end field, so scale up the sub-minute
    # remainder first. This avoids decimal arithmetic, which is several times slower.
    elapsed = timestamp - timestamp_ntz_literal(EPOCH)
    minutes = elapsed.cast("interval minute")
    return minutes.cast("long") * 60_000_000 + ((elapsed - minutes) * 1_000_000).cast(
        "long"
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`."""
    if width.microseconds:
        return floor_div(microseconds(timestamp), width // MICROSECOND)
    return floor_div(to_epoch_seconds(timestamp), int(width.total_seconds()))


def add_hours(timestamp: Column, hours: Column) -> Column:
    return timestamp + make_dt_interval(hours=hours)


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), hour(timestamp))


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def is_weekend(timestamp: Column) -> Column:
    return weekday(timestamp) >= 5


def valid_time_of_day(time_str: Column) -> Column:
    """Return `time_str` if it is exactly `HH:mm:ss` between 00:00:00 and 23:59:59, else null."""
    return when(time_str.rlike(TIME_OF_DAY), time_str)


def hour_of_day(time_str: Column) -> Column:
    """Extract the hour from an `HH:mm:ss` string, or null if it is invalid."""
    return substring(valid_time_of_day(time_str), 1, 2).cast("int")


def second_of_day(time_str: Column) -> Column:
    """Convert an `HH:mm:ss` string to seconds since midnight, or null if it is invalid."""
    return valid_time_of_day(time_str).cast("interval hour to second").cast("int")


def utc_time_of_day(epoch_seconds: Column) -> Column:
    """Format epoch seconds as `HH:mm:ss` in UTC."""
    second = pmod(epoch_seconds, lit(SECONDS_PER_DAY))
    parts = floor(second / 3600), floor(second / 60) % 60, second % 60
    time_str = concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))
    return when(epoch_seconds.isNotNull(), time_str)
