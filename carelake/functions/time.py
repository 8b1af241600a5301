"""Wall-clock arithmetic on ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from start to end, as a wall-clock difference."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def add_hours(ts: Column | str, hours: Column | str | int) -> Column:
    n = F.lit(hours) if isinstance(hours, int) else _col(hours)
    return F.timestamp_add("HOUR", n, _col(ts))


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour holding ts, keeping the wall-clock type."""
    c = _col(ts)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.extract(F.lit("SECOND"), c))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def ntz_lit(value) -> Column:
    """A wall-clock literal that does not depend on the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
