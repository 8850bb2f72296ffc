"""Month-end state of per-company step functions in linear work.

A company's level (for example its MRR) is set by dated change rows and holds until the
next change. The state at a month end is the change with the latest effective date on or
before it. Instead of pairing every change with every later month end (a theta join whose
output is changes x months), each change is assigned to the month it falls in, one winner is
kept per company and month, and the month-end state is carried forward:

* `monthly_winners` keeps one change per company and month (a top-1 per key);
* `month_end_totals` turns the winners into per-company deltas with `lag`, sums the deltas
  by month and accumulates them over the spine, so work is linear in the number of changes;
* `company_month_panel` expands each winner over the months it stays in force, for
  consumers that need the per-company panel itself.

Per-company windows here hold at most one row per spine month, so no group is unbounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.numeric import SUM_TYPE, round_half_away
from seatwise.operators.keyed import latest_per_key
from seatwise.operators.spine import month_spine, months_between_dates


def month_index(date_col: Column, spine_start: dt.date) -> Column:
    """Months from the spine's first month to the month of `date_col` (negative before it)."""
    return (F.year(date_col) - spine_start.year) * 12 + (F.month(date_col) - spine_start.month)


def monthly_winners(
    changes: DataFrame,
    spine_start: dt.date,
    spine_end: dt.date,
    value: str = "new_mrr",
    tie_breaker: str = "subscription_event_id",
    keys: tuple[str, ...] = ("company_id",),
) -> DataFrame:
    """One change per key and month_index: the one in force at that month's end.

    Changes with a null date or a date after `spine_end` never apply; changes before the
    spine count from its first month. On equal dates a zero value wins, then the larger
    `tie_breaker`.
    """
    dated = changes.where(F.col("effective_date").isNotNull() & (F.col("effective_date") <= F.lit(spine_end)))
    dated = dated.withColumn("month_index", F.greatest(month_index(F.col("effective_date"), spine_start), F.lit(0)))
    order = [
        F.col("effective_date").desc_nulls_last(),
        (F.col(value) == 0).desc_nulls_last(),
        F.col(tie_breaker).desc_nulls_last(),
    ]
    return latest_per_key(dated, [*keys, "month_index"], order).select(
        *keys, "month_index", "effective_date", F.col(value).alias("value"), tie_breaker
    )


def month_end_totals(spark: SparkSession, winners: DataFrame, spine_start: dt.date, spine_end: dt.date) -> DataFrame:
    """Per month end: companies with a state, the sum of non-null values (null when every
    state is null), and the number of positive states.

    Columns: month_end, states, value_sum, active. Months before the first state are absent.
    """
    by_company = Window.partitionBy("company_id").orderBy("month_index")
    measures = {
        "d_states": (F.lit(1), "int"),
        "d_nonnull": (F.when(F.col("value").isNotNull(), 1).otherwise(0), "int"),
        "d_active": (F.when(F.col("value") > 0, 1).otherwise(0), "int"),
        "d_sum": (F.coalesce(F.col("value").cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)), SUM_TYPE),
    }
    deltas = winners.select(
        "company_id", "month_index",
        *[
            (expr - F.coalesce(F.lag(expr).over(by_company), F.lit(0).cast(expr_type))).alias(name)
            for name, (expr, expr_type) in measures.items()
        ],
    )
    monthly = deltas.groupBy("month_index").agg(*[F.sum(n).alias(n) for n in measures])
    spine = month_spine(spark, spine_start, spine_end)
    running = Window.orderBy("month_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The spine has one row per configured month, so this single-partition running sum is bounded.
    totals = spine.join(F.broadcast(monthly), "month_index", "left").select(
        "month_index", "month_end",
        *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).alias(n) for n in measures],
    )
    return totals.where(F.col("d_states") > 0).select(
        "month_end",
        F.col("d_states").cast("long").alias("states"),
        F.when(F.col("d_nonnull") > 0, F.col("d_sum").cast("double")).alias("value_sum"),
        F.col("d_active").cast("long").alias("active"),
    )


def monthly_mrr_report(spark: SparkSession, winners: DataFrame, spine_start: dt.date, spine_end: dt.date) -> DataFrame:
    """month_end, mrr, active_customers, arpa (mrr per active customer, 0 places), by month."""
    t = month_end_totals(spark, winners, spine_start, spine_end)
    return t.select(
        "month_end",
        F.col("value_sum").alias("mrr"),
        F.col("active").alias("active_customers"),
        F.when(F.col("active") > 0, round_half_away(F.col("value_sum") / F.col("active"), 0)).alias("arpa"),
    ).orderBy("month_end")


def company_month_panel(spark: SparkSession, winners: DataFrame, spine_start: dt.date, spine_end: dt.date) -> DataFrame:
    """One row per company and month end from its first state on: month_index, month_end,
    company_id, value (the state in force)."""
    last_index = months_between_dates(spine_start, spine_end) - 1
    nxt = F.lead("month_index").over(Window.partitionBy("company_id").orderBy("month_index"))
    spans = winners.select(
        "company_id", "value", "month_index",
        F.coalesce(nxt - 1, F.lit(last_index)).alias("last_index"),
    )
    expanded = spans.select(
        "company_id", "value",
        F.explode(F.sequence(F.col("month_index"), F.col("last_index"))).alias("month_index"),
    )
    spine = month_spine(spark, spine_start, spine_end)
    return expanded.join(F.broadcast(spine), "month_index").select("month_index", "month_end", "company_id", "value")


def state_as_of(spark: SparkSession, changes: DataFrame, spine_start: dt.date, spine_end: dt.date) -> DataFrame:
    """The state of every company at every month end of the spine from its first change on:
    month_end, company_id, value. `changes` holds company_id, effective_date, new_mrr and
    subscription_event_id (the tie-breaker); see `monthly_winners` for the rules."""
    winners = monthly_winners(changes, spine_start, spine_end)
    return company_month_panel(spark, winners, spine_start, spine_end).drop("month_index")
