"""Elapsed time and exact rounding on naive timestamps.

Differences are taken in whole microseconds with ``timestamp_diff`` (``unix_micros`` rejects
``TIMESTAMP_NTZ``), so rounding can be done in integers and is exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def naive(moment: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a wall-clock time, the same in every session time zone
    (a Python datetime literal would pass through the zone of the Python process)."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a naive wall-clock time, computed from its calendar
    fields so that no time zone (and no daylight-saving gap) enters, unlike Spark's timestamp
    arithmetic, which applies the session zone to ``TIMESTAMP_NTZ`` values."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (days * 86_400_000_000 + F.hour(t).cast("long") * 3_600_000_000
            + F.minute(t).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return wall_micros(end) - wall_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970 of a naive timestamp, truncating the fraction."""
    return F.floor(wall_micros(ts) / F.lit(1_000_000))


def boundaries_seconds(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from ``start`` to ``end``: both ends truncated to the second first."""
    return epoch_seconds(end) - epoch_seconds(start)


def round_micros(us: Column, unit_micros: int, digits: int) -> Column:
    """``us / unit_micros`` rounded half away from zero to ``digits`` places, exactly."""
    step = unit_micros // (10 ** digits)
    half = step // 2
    scaled = F.when(us >= 0, F.floor((us + half) / step)).otherwise(-F.floor((-us + half) / step))
    return scaled.cast("double") / F.lit(float(10 ** digits))


def minutes_between(start: Column | str, end: Column | str, digits: int = 1) -> Column:
    """Minutes from ``start`` to ``end`` rounded half away from zero to ``digits`` places."""
    return round_micros(micros_between(start, end), 60_000_000, digits)


def tenths_of_minute(us: Column) -> Column:
    """Microseconds as whole tenths of a minute, rounded half away from zero."""
    return F.when(us >= 0, F.floor((us + 3_000_000) / 6_000_000)).otherwise(
        -F.floor((-us + 3_000_000) / 6_000_000))


def utc_wall_time(ts: Column | str) -> Column:
    """A zoned timestamp as the naive wall time in UTC, whatever the session zone is."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), naive(_EPOCH))

