"""Sessionisation by inactivity gap without sending a company's history to one task.

A usage row starts a new session when it is the company's first or comes more than `gap`
after the previous row; rows at the same instant share a session. Ordering all of a
company's rows in one window would put a heavy company's whole history into a single task.
Instead the work is split by calendar day:

1. rows collapse to distinct instants per company (map-side partial aggregation);
2. each day's first instant learns the last instant of the company's previous active day
   from a per-company window over day summaries (one row per active day);
3. within (company, day) a window finds session starts and the running latest start;
4. instants before the first start of their day inherit the latest start of earlier days,
   again from the day summaries;
5. sessions are aggregated by (company, session start).

Windows over individual instants are partitioned by (company, day); per-company windows see
one row per active day, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.numeric import SUM_TYPE


def sessionize(usage: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions of `usage` (company_id, usage_at, credit_amount, usage_category; no null
    company or time): company_id, session_start, session_end, events, credits, categories."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    points = usage.groupBy("company_id", "usage_at").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("credit_amount").cast(SUM_TYPE)).alias("credits"),
        F.collect_set("usage_category").alias("categories"),
    ).withColumn("day", F.to_date("usage_at"))

    by_day = Window.partitionBy("company_id").orderBy("day")
    day_bounds = points.groupBy("company_id", "day").agg(F.max("usage_at").alias("last_at")).select(
        "company_id", "day", F.lag("last_at").over(by_day).alias("prev_day_last")
    )
    in_day = Window.partitionBy("company_id", "day").orderBy("usage_at")
    prev = F.coalesce(F.lag("usage_at").over(in_day), F.col("prev_day_last"))
    starts = points.join(day_bounds, ["company_id", "day"]).withColumn(
        "is_start", prev.isNull() | (F.col("usage_at") > prev + gap)
    ).withColumn(
        "start_in_day",
        F.max(F.when(F.col("is_start"), F.col("usage_at"))).over(
            in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    carried = starts.groupBy("company_id", "day").agg(
        F.max(F.when(F.col("is_start"), F.col("usage_at"))).alias("last_start")
    ).select(
        "company_id", "day",
        F.max("last_start").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("carried_start"),
    )
    assigned = starts.join(carried, ["company_id", "day"]).select(
        "company_id", F.coalesce("start_in_day", "carried_start").alias("session_start"),
        "usage_at", "events", "credits", "categories",
    )
    # One row per instant and category (an instant without category keeps one row); events and
    # credits count on the first row of each instant only, so one aggregation gives them all.
    exploded = assigned.select(
        "company_id", "session_start", "usage_at", "events", "credits",
        F.posexplode_outer("categories").alias("pos", "category"),
    )
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return exploded.groupBy("company_id", "session_start").agg(
        F.max("usage_at").alias("session_end"),
        F.sum(F.when(first, F.col("events"))).cast("long").alias("events"),
        F.sum(F.when(first, F.col("credits"))).cast("double").alias("credits"),
        F.count_distinct("category").cast("long").alias("categories"),
    ).select("company_id", "session_start", "session_end", "events", "credits", "categories")
