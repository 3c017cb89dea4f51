"""Time arithmetic and time-zone conversion on timestamp_ntz columns.

Several of Spark's time functions (``date_trunc``, ``timestamp_diff``, casts to
``timestamp``) read a zone-less time in the session's zone, where an hour can be
missing or repeated. The functions here use calendar fields and intervals
instead, so results are the same in every session. ``convert_timezone`` applies
each row's own IANA rules, daylight saving included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions.parsing import col_of


def utc_to_local(ts_utc, tz) -> Column:
    """Wall-clock time in zone ``tz`` of a UTC timestamp_ntz (NULL zone gives NULL)."""
    return F.convert_timezone(F.lit("UTC"), col_of(tz), col_of(ts_utc))


def offset_hours(ts_utc, ts_local) -> Column:
    """Local minus UTC in whole minutes, divided by 60 and truncated toward zero."""
    minutes = (seconds_between(ts_utc, ts_local) / 60).cast("long")
    return (minutes / 60).cast("int")


def hour_start(ts) -> Column:
    """The time at which the hour of ``ts`` began."""
    ts = col_of(ts)
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))


def _micros(ts) -> Column:
    ts = col_of(ts)
    minutes = (F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end``, with fractions."""
    return (_micros(end) - _micros(start)) / 1e6


def hours_between(start, end) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return (seconds_between(start, end) / 3600).cast("int")


def as_utc_instant(ts) -> Column:
    """A zone-less UTC time as the instant it names, for functions that need one."""
    return F.timestamp_micros(_micros(ts))


def from_utc_instant(instant) -> Column:
    """The zone-less UTC time of an instant, the inverse of ``as_utc_instant``."""
    seconds = (F.unix_micros(col_of(instant)) / 1e6).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
