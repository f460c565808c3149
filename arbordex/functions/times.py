"""Time expressions whose results do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_FIRST_MONDAY_MICROS = 4 * _MICROS_PER_DAY


def utc_week_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its week, Monday 00:00 UTC."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros - _FIRST_MONDAY_MICROS, lit(7 * _MICROS_PER_DAY))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to a later `end`, rounded down."""
    return call_function("div", micros_between(start, end), lit(MICROS_PER_SECOND))
