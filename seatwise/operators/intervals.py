"""Interval and as-of joins on an equality key.

All have an equality key (the company), so Spark plans them as ordinary equi-joins (broadcast
or sort-merge, chosen at run time) with the range as a residual condition; no nested-loop join
is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days in a slot of time, and the slots there are before they repeat.
SLOT_DAYS = 32
SLOTS = 128


def _slot(day: str) -> Column:
    return F.floor(F.unix_date(F.col(day)) / SLOT_DAYS)


def interval_join(periods: DataFrame, events: DataFrame, key: str, start: str, end: str, at: str) -> DataFrame:
    """Every period with each event of the same key whose day `at` lies in [start, end].

    Both sides are cut into slots of time and joined on key and slot. So one company's events
    spread over tasks, and a short period meets only the events around it. Slots repeat after 11
    years, which bounds the copies of a period; each event still meets a period in one slot only.

    Meant to be aggregated: where no event lies in a period's slot, a row with null event columns
    stands in, so every period is kept, also one with a null key, a null bound or its end before
    its start. The event key is dropped; other columns keep their names.
    """
    first, last = _slot(start), _slot(end)
    crossed = F.transform(F.sequence(first, F.least(last, first + (SLOTS - 1))), lambda slot: F.pmod(slot, F.lit(SLOTS)))
    cut = periods.withColumn("_slot", F.explode_outer(F.when(first <= last, crossed)))
    placed = events.withColumnRenamed(key, "_event_key").withColumn("_event_slot", F.pmod(_slot(at), F.lit(SLOTS)))
    same = (F.col(key) == F.col("_event_key")) & (F.col("_slot") == F.col("_event_slot"))
    return cut.join(placed, same & F.col(at).between(F.col(start), F.col(end)), "left").drop("_slot", "_event_key", "_event_slot")


def last_event_before(anchors: DataFrame, events: DataFrame, key: str, anchor: str, at: str, name: str) -> DataFrame:
    """For every distinct (key, anchor) of `anchors`, the latest `at` of `events` of that key on
    or before the anchor; a null anchor is unbounded (any event counts). Keys without a
    qualifying event get no row. Returns key, anchor and `name`."""
    a = anchors.select(key, anchor).distinct()
    cond = F.col(anchor).isNull() | (F.col(at) <= F.col(anchor))
    return a.join(events.select(key, at), key).where(cond).groupBy(key, anchor).agg(F.max(at).alias(name))


def trailing_activity(daily: DataFrame, key: str, day: str, window_start: Column, window_end: Column | None,
                      measures: dict) -> DataFrame:
    """Per key, `measures` (name -> aggregate Column) over the pre-aggregated `daily` rows whose
    `day` lies in [window_start, window_end] (no upper bound when `window_end` is None)."""
    cond = F.col(day) >= window_start
    if window_end is not None:
        cond = cond & (F.col(day) <= window_end)
    return daily.where(cond).groupBy(key).agg(*[m.alias(n) for n, m in measures.items()])
