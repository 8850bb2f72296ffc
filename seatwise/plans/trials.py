"""How likely running trials are to convert: a discrete-time hazard model.

A trial gives one row for each of its days until it converts or is seen no longer. A logistic
regression learns the chance that a trial which hasn't converted yet does so that day, from how far
the trial's end is away and from the usage recorded up to the day before. Running trials are scored
by their chance to convert on any of the days left to them. Only events and usage count, by the day
when they were recorded; the customer snapshot would tell what became of a company later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.plans.lifecycle import USAGE_DUPLICATE_KEY, Lifecycle
from seatwise.plans.models import _cut_lineage

#: A trial is followed for so many days from its start.
FOLLOWED_DAYS = 35
#: Days from the trial's end that have a chance of their own; those beyond share the outermost.
BEFORE_END, AFTER_END = 14, 28
USAGE_FEATURES = ("events", "active_days", "categories", "recent_events")
TRIAL = ["company_id", "trial_started_at"]


def _usage_of_trials(lc: Lifecycle, trials: DataFrame) -> DataFrame:
    """What became known of each trial's usage on each of its days: events, new active days, new categories."""
    kept = lc.usage_cleaned.where("company_id IS NOT NULL").groupBy(*USAGE_DUPLICATE_KEY).agg(F.min("created_at").alias("created_at"))
    used, recorded = F.to_date("usage_at"), F.to_date("created_at")
    days = kept.groupBy("company_id", used.alias("used_on"), "usage_category", F.greatest(used, recorded).alias("known_on")).agg(F.count("*").alias("n"))
    last = F.date_add("start", FOLLOWED_DAYS)
    rows = days.join(trials.select(*TRIAL, "start"), "company_id").where((F.col("used_on") >= F.col("start")) & (F.col("known_on") <= last))
    rows = rows.where(F.col("known_on") <= F.lit(lc.config.as_of_date)).withColumn("day", F.datediff("known_on", "start"))

    def news(events: Column, days_: Column, categories: Column) -> list[Column]:
        return [events.cast("long").alias("events"), days_.cast("long").alias("active_days"), categories.cast("long").alias("categories")]

    zero, one = F.lit(0), F.lit(1)
    first_days = rows.groupBy(*TRIAL, "used_on").agg(F.min("day").alias("day"))
    first_categories = rows.where("usage_category IS NOT NULL").groupBy(*TRIAL, "usage_category").agg(F.min("day").alias("day"))
    each = (
        rows.select(*TRIAL, "day", *news(F.col("n"), zero, zero))
        .union(first_days.select(*TRIAL, "day", *news(zero, one, zero)))
        .union(first_categories.select(*TRIAL, "day", *news(zero, zero, one)))
    )
    return each.groupBy(*TRIAL, "day").agg(*(F.sum(name).alias(name) for name in ("events", "active_days", "categories")))


def trial_days(lc: Lifecycle) -> DataFrame:
    """A row for every followed day of every trial of a company that had not converted before it.

    `today` is the reporting date's day of the trial and `converted_on` the day when the conversion
    was recorded, null if none was by the reporting date. Usage features tell what was known at the
    end of the day before.
    """
    as_of = F.lit(lc.config.as_of_date)
    conversions = (
        lc.stg_subscription_events.where((F.col("event_type") == "converted") & (F.to_date("created_at") <= as_of))
        .groupBy("company_id").agg(F.min(F.to_date("created_at")).alias("converted"))
    )
    start = F.to_date("trial_started_at")
    trials = (
        lc.int_trial_periods.where(F.col("company_id").isNotNull() & (start <= as_of)).groupBy(*TRIAL).agg(F.max("trial_end_date").alias("trial_end_date"))
        .withColumn("start", start).join(conversions, "company_id", "left").where("converted IS NULL OR converted >= start")
        .withColumns({"today": F.datediff(as_of, "start"), "converted_on": F.datediff("converted", "start")})
    )
    grid = trials.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(FOLLOWED_DAYS))))
    so_far = Window.partitionBy(*TRIAL).orderBy("day")
    to_end = F.coalesce(F.datediff(F.date_add("start", F.col("day")), "trial_end_date"), F.col("day") - 6)
    rows = grid.join(_usage_of_trials(lc, trials), [*TRIAL, "day"], "left")
    sums = {name: F.log1p(F.coalesce(F.sum(name).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("double")) for name in ("events", "active_days", "categories")}
    recent = F.log1p(F.coalesce(F.sum("events").over(so_far.rowsBetween(-3, -1)), F.lit(0)).cast("double"))
    return rows.withColumns({"recent_events": recent, **sums}).withColumn(
        "phase", F.greatest(F.lit(0), F.least(F.lit(BEFORE_END + AFTER_END), to_end + BEFORE_END)).cast("double")
    ).drop("start", "converted")


def _log_loss(chance: str) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col(chance)))
    return F.avg(-F.when(F.col("label") == 1, F.log(p)).otherwise(F.log(1 - p)))


def _fit(rows: DataFrame) -> PipelineModel:
    encoder = OneHotEncoder(inputCol="phase", outputCol="phases", dropLast=False, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["phases", *USAGE_FEATURES], outputCol="features")
    return Pipeline(stages=[encoder, assembler, LogisticRegression(maxIter=60, regParam=1e-3)]).fit(rows)


def trial_conversion_model(lc: Lifecycle) -> DataFrame:
    """Every running trial with its chance to convert in the days left of those followed.

    Returns company_id, trial_started_at, trial_end_date, trial_day (at the reporting date),
    conversion_probability, and how well the model foretells the days of the fifth of all companies
    that it didn't learn from: holdout_log_loss beside base_log_loss, that of the chance for each day
    around the trial's end without regard to usage. Both are null if there was nothing to hold out.
    """
    days = _cut_lineage(trial_days(lc))
    seen = days.where("day <= least(today, coalesce(converted_on, today))").withColumn("label", F.col("day").eqNullSafe(F.col("converted_on")).cast("double"))
    held_out = F.pmod(F.xxhash64("company_id"), F.lit(5)) == 0
    known, unseen = seen.where(~held_out), seen.where(held_out)
    running = days.where("converted_on IS NULL AND day > today")
    model = _fit(known)
    chance = vector_to_array("probability")[1]
    base = known.groupBy("phase").agg(((F.sum("label") + 0.1) / (F.count("*") + 1)).alias("base"))
    judged = model.transform(unseen).withColumn("chance", chance).join(F.broadcast(base), "phase", "left").fillna(0.01, ["base"])
    losses = judged.agg(_log_loss("chance"), _log_loss("base")).first()
    # Survival is a product, so its logarithm is a sum over the days left.
    stays = F.sum(F.log(F.greatest(1 - chance, F.lit(1e-9))))
    scored = model.transform(running).groupBy(*TRIAL, "trial_end_date", F.col("today").alias("trial_day")).agg((1 - F.exp(stays)).alias("conversion_probability"))
    return scored.withColumns({"holdout_log_loss": F.lit(losses[0]).cast("double"), "base_log_loss": F.lit(losses[1]).cast("double")})
