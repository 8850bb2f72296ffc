"""Month-end calendars.

A spine has one row per month and its length is fixed by configuration (months between two
dates), never by data volume, so it is safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def months_between_dates(start: dt.date, end: dt.date) -> int:
    """Number of month starts from the month of `start` through the month of `end`."""
    return (end.year - start.year) * 12 + (end.month - start.month) + 1


def month_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "month_end") -> DataFrame:
    """One row per month from `start`'s month to `end`'s month: `month_end` (last day) and
    `month_index` (0 for the first month). Empty when `end` precedes `start`."""
    n = max(months_between_dates(start, end), 0)
    first = dt.date(start.year, start.month, 1)
    return spark.range(n).select(
        F.col("id").cast("int").alias("month_index"),
        F.last_day(F.add_months(F.lit(first), F.col("id").cast("int"))).alias(name),
    )
