"""How reported MRR changes later, because events are recorded after they take effect.

Each MRR change has two dates: the one it takes effect on and the one it was recorded on. A month's
MRR as known at a later month end counts only changes recorded by then. Changes are first reduced to
one per company, month of effect and month of record; only these few are then copied to the month
ends that know them, so the work grows with the companies' months, not with their events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.numeric import SUM_TYPE, round_half_away
from seatwise.operators.monthly_state import month_index, monthly_winners
from seatwise.operators.spine import month_spine, months_between_dates
from seatwise.plans.lifecycle import Lifecycle


def mrr_restatements(lc: Lifecycle) -> DataFrame:
    """MRR and paying customers of each month end as known at it and at each later one.

    Returns month_end, known_at, mrr, active_customers and restated, the change of mrr since the
    month end before known_at (null where a month is first reported). Events without a record time
    never count.
    """
    cfg = lc.config
    start, end = cfg.spine_start, cfg.spine_end
    recorded = F.to_date("created_at")
    changes = lc.mrr_changes.where(recorded <= F.lit(end)).withColumn("known", F.greatest(month_index(recorded, start), F.lit(0)))
    first = monthly_winners(changes, start, end, keys=("company_id", "known"))
    # A month is reported from its own end on, so no month end needs changes that take effect after it.
    last = F.lit(months_between_dates(start, end) - 1)
    known_at = F.explode(F.sequence(F.greatest("known", "month_index"), last))
    copies = first.select("company_id", known_at.alias("known"), "effective_date", "value", "subscription_event_id")
    levels = monthly_winners(copies, start, end, value="value", keys=("company_id", "known"))

    # Each level replaces the one before it, so running sums of the differences give every month's total.
    before = Window.partitionBy("company_id", "known").orderBy("month_index")
    mrr = F.coalesce(F.col("value"), F.lit(0.0)).cast(SUM_TYPE)
    active = F.when(F.col("value") > 0, 1).otherwise(0)
    steps = levels.select(
        "known", "month_index",
        (mrr - F.lag(mrr, 1).over(before)).alias("later_mrr"), mrr.alias("mrr"),
        (active - F.lag(active, 1).over(before)).alias("later_active"), active.alias("active"),
    ).groupBy("known", "month_index").agg(
        F.sum(F.coalesce("later_mrr", "mrr")).alias("mrr"), F.sum(F.coalesce("later_active", "active")).alias("active")
    )
    # From here on, rows are pairs of month ends.
    months = month_spine(lc.spark, start, end)
    ends = F.last_day(F.add_months(F.trunc(F.lit(start), "month"), F.col("known")))
    pairs = months.select("month_index", "month_end", F.explode(F.sequence("month_index", last)).alias("known"))
    so_far = Window.partitionBy("known").orderBy("month_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = pairs.join(steps, ["known", "month_index"], "left").select(
        "month_end", ends.alias("known_at"),
        round_half_away(F.coalesce(F.sum("mrr").over(so_far), F.lit(0)), 2).alias("mrr"),
        F.coalesce(F.sum("active").over(so_far), F.lit(0)).cast("long").alias("active_customers"),
    )
    earlier = F.lag("mrr").over(Window.partitionBy("month_end").orderBy("known_at"))
    return totals.withColumn("restated", round_half_away(F.col("mrr") - earlier, 2))
