"""Date and time arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the session time zone, which
shifts them around daylight saving time transitions. The expressions here are independent of the time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatewright.schema import DATE, TIMESTAMP

SECONDS_PER_DAY = 86_400
# Timestamps further in the future than this are treated as invalid.
MAX_CLOCK_SKEW = timedelta(days=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP)


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal that can be added to a timestamp or compared with a timestamp difference."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def microseconds(column: str) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00, ignoring time zones."""
    return F.call_function(
        "div",
        F.col(column) - timestamp_literal(datetime(1970, 1, 1)),
        interval_literal(timedelta(microseconds=1)),
    )


def event_time(column: str) -> Column:
    """Interpret the timestamp as UTC, as required for watermarking.

    Timestamps more than a day in the future become null, so that one bad timestamp cannot advance the watermark
    and make all other rows late.
    """
    utc_timestamp = F.timestamp_micros(microseconds(column))
    return F.when(
        utc_timestamp <= F.current_timestamp() + interval_literal(MAX_CLOCK_SKEW),
        utc_timestamp,
    )


def day_of(column: str) -> Column:
    return F.col(column).cast(DATE)


def week_of(column: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(day_of(column), "week")


def month_of(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(column), "month")


def hour_of(column: str) -> Column:
    """Truncate the timestamp to the hour."""
    return day_of(column).cast(TIMESTAMP) + F.make_dt_interval(hours=F.hour(column))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def is_weekend(column: str) -> Column:
    return F.weekday(day_of(column)) >= 5
