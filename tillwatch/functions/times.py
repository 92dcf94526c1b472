"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` convert these values through the session
time zone, which shifts timestamps that fall in a DST transition. These helpers avoid that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    hour,
    lit,
    to_date,
    trunc,
    unix_micros,
)

from tillwatch import rules


def minutes(count: int) -> Column:
    """Return an interval literal of ``count`` minutes."""
    return expr(f"INTERVAL {count:d} MINUTES")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated: 20 minutes 59 seconds gives 20."""
    return (end - start).cast("interval minute").cast("bigint")


def time_bucket(timestamp: Column, width_minutes: int) -> Column:
    """Return the index of the timestamp's ``width_minutes`` bucket, counting from 0001-01-01."""
    origin = expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return floor(whole_minutes_between(origin, timestamp) / width_minutes)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + hour(timestamp).cast(
        "interval hour"
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def to_business_time(
    timestamp: Column, timezone: str = rules.BUSINESS_TIMEZONE
) -> Column:
    """Convert a UTC timestamp to local time in ``timezone``."""
    return convert_timezone(lit("UTC"), lit(timezone), timestamp)
