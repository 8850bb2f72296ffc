"""Which rule of activation tells trials that convert from those that don't."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.numeric import safe_divide
from seatwise.plans.lifecycle import Lifecycle


def activation_rule_search(lc: Lifecycle) -> DataFrame:
    """Every rule of at least so many active days and usage categories, with the trials it activates.

    Returns min_active_days, min_categories, activated, activated_converted, conversion_rate (of the
    activated trials) and separation: the activated share of converted trials less that of the
    others. Trials are counted once by their days and categories; the rules are judged on these
    counts, whose number is bounded by the length of a trial and the categories there are.
    """
    trials = lc.rpt_trial_activation.where("company_id IS NOT NULL").select(
        "company_id", F.coalesce("trial_active_days", F.lit(0)).cast("int").alias("days"),
        F.coalesce("trial_categories_touched", F.lit(0)).cast("int").alias("categories"), "ever_converted",
    ).distinct()
    counts = trials.groupBy("days", "categories").agg(F.count(F.lit(1)).alias("n"), F.count_if("ever_converted").alias("converted"))
    totals = counts.agg(
        F.max("days").alias("most_days"), F.max("categories").alias("most_categories"),
        F.sum("n").alias("all_trials"), F.sum("converted").alias("all_converted"),
    )
    rules = (
        totals.where("most_days > 0 AND most_categories > 0")
        .withColumn("days", F.explode(F.sequence(F.lit(1), "most_days")))
        .withColumn("categories", F.explode(F.sequence(F.lit(1), "most_categories")))
        .join(counts, ["days", "categories"], "left")
    )
    more_days = Window.partitionBy("categories").orderBy(F.desc("days"))
    more_categories = Window.partitionBy("days").orderBy(F.desc("categories"))
    for window in (more_days, more_categories):
        rules = rules.withColumns({name: F.sum(F.coalesce(name, F.lit(0))).over(window) for name in ("n", "converted")})
    n, converted, everyone, buyers = map(F.col, ("n", "converted", "all_trials", "all_converted"))
    return rules.select(
        F.col("days").alias("min_active_days"), F.col("categories").alias("min_categories"),
        n.alias("activated"), converted.alias("activated_converted"), safe_divide(converted, n).alias("conversion_rate"),
        (safe_divide(converted, buyers) - safe_divide(n - converted, everyone - buyers)).alias("separation"),
    )
