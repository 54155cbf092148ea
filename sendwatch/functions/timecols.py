"""Column expressions for time arithmetic.

Zone-less times (``TIMESTAMP_NTZ``) and UTC instants (``TIMESTAMP``) are compared in a UTC session,
so converting one to the other never shifts it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600


def ntz(value: str | datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, e.g. ``ntz("2024-10-01 00:00:00")``."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(value))


def instant(value: str | datetime) -> Column:
    """A UTC ``TIMESTAMP`` literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def hours(n: float) -> Column:
    """A day-time interval of ``n`` hours (whole seconds)."""
    return F.expr(f"INTERVAL {int(round(float(n) * SECONDS_PER_HOUR))} SECONDS")


def micros(ts: Column) -> Column:
    """Microseconds since the epoch for a ``TIMESTAMP`` or ``TIMESTAMP_NTZ`` column."""
    return F.unix_micros(ts.cast("timestamp"))


def delta_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds (double)."""
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds, rounded down (bigint)."""
    return F.floor((micros(end) - micros(start)) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def delta_hours(start: Column, end: Column) -> Column:
    return delta_seconds(start, end) / F.lit(float(SECONDS_PER_HOUR))


def hour_floor(ts: Column) -> Column:
    """The whole hour at or before ``ts``, same type as ``ts``."""
    return F.date_trunc("hour", ts)


def hour_ceil(ts: Column) -> Column:
    """The first whole hour at or after ``ts`` (a ``TIMESTAMP``)."""
    floor = F.date_trunc("hour", ts)
    return F.when(floor == ts, floor).otherwise(floor + F.expr("INTERVAL 1 HOUR"))


def epoch_hour(ts: Column) -> Column:
    """Whole hours since the epoch (bigint), a join key for hour-bucketed range joins."""
    return F.floor(micros(ts) / F.lit(MICROS_PER_SECOND * SECONDS_PER_HOUR)).cast("bigint")
