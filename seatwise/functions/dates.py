"""Date and time helpers. All timestamps are zoneless (timestamp_ntz)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(ts) -> Column:
    """Midnight at the start of the timestamp's day, as timestamp_ntz."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def midnight_after(d) -> Column:
    """Midnight at the start of the day after date `d`, as timestamp_ntz."""
    return F.date_add(_col(d), 1).cast("timestamp_ntz")


def month_start_date(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_boundaries_between(start, end) -> Column:
    """Number of calendar-month boundaries crossed from `start` to `end` (31 Jan to 1 Feb is 1)."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
