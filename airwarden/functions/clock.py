"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

YEAR_10000_IN_SECONDS = 253_402_300_800


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding down for negative numbers too."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains ``timestamp``."""
    return floor_divide(F.unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def is_since_epoch(timestamp: Column | str) -> Column:
    """Return whether ``timestamp`` is at or after the Unix epoch.

    A stream's watermark starts at the epoch, so earlier timestamps can never enter its state.
    """
    return F.unix_micros(timestamp) >= 0


def event_time(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a whole-second timestamp, or null outside the years 1970 to 9999.

    The range check also rejects epoch milliseconds, which would advance a watermark past all valid data.
    """
    in_range = (epoch_seconds >= 0) & (epoch_seconds < YEAR_10000_IN_SECONDS)
    return F.when(in_range, F.timestamp_seconds(F.floor(epoch_seconds)))
