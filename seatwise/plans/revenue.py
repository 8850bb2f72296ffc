"""Revenue analytics built on the lifecycle models.

* `mrr_movements`: each month's MRR change split into new, reactivated, expansion,
  contraction and churned revenue, from the company-month panel.
* `cohort_retention`: logo and net revenue retention of monthly conversion cohorts.
* `mrr_monthly_dated_fx`: month-end MRR with each change converted at the exchange rate of its
  effective date (an as-of lookup into a calendar-bounded daily rate table).
* `churn_survival_curve`: Kaplan-Meier survival of converted customers by month since conversion.
* `payment_delay_days`, `payment_failure_recovery`, `plan_transition_matrix`: billing views.
* `current_mrr_by_segment`, `trial_funnel_by_channel`, `lifecycle_kpis`: headline breakdowns.

Per-company windows here run over the company-month panel (at most one row per spine month)
or over one company's billing events (bounded by its billing cadence), never over usage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.numeric import SUM_TYPE, exact_sum, round_half_away, safe_divide
from seatwise.functions.text import upper_trim
from seatwise.operators.asof import daily_rates
from seatwise.operators.monthly_state import monthly_mrr_report, monthly_winners
from seatwise.operators.spine import month_spine, months_between_dates
from seatwise.plans.lifecycle import Lifecycle


def mrr_movements(lc: Lifecycle) -> DataFrame:
    cfg = lc.config
    panel = lc.company_month_mrr.select(
        "month_end", "company_id", F.coalesce(F.col("mrr"), F.lit(0.0)).cast(SUM_TYPE).alias("m")
    )
    w = Window.partitionBy("company_id").orderBy("month_end")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(SUM_TYPE)
    # The panel is contiguous from a company's first state, so the previous row is the
    # previous month end; before the first state the value is 0.
    flows = panel.select(
        "month_end", "m",
        F.coalesce(F.lag("m").over(w), zero).alias("p"),
        F.coalesce(F.max(F.when(F.col("m") > 0, 1).otherwise(0)).over(earlier), F.lit(0)).alias("had_positive"),
    )
    p, m = F.col("p"), F.col("m")
    starts = (p == 0) & (m > 0)
    monthly = flows.groupBy("month_end").agg(
        F.sum(p).alias("opening_mrr"),
        F.sum(F.when(starts & (F.col("had_positive") == 0), m)).alias("new_mrr"),
        F.sum(F.when(starts & (F.col("had_positive") == 1), m)).alias("reactivation_mrr"),
        F.sum(F.when((p > 0) & (p < m), m - p)).alias("expansion_mrr"),
        F.sum(F.when((m > 0) & (m < p), p - m)).alias("contraction_mrr"),
        F.sum(F.when((p > 0) & (m == 0), p)).alias("churned_mrr"),
        F.sum(m).alias("closing_mrr"),
    )
    spine = month_spine(lc.spark, cfg.spine_start, cfg.spine_end)
    cols = ["opening_mrr", "new_mrr", "reactivation_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr",
            "closing_mrr"]
    return (
        spine.join(monthly, "month_end", "left")
        .select("month_end", *[F.coalesce(F.col(c), zero).cast("double").alias(c) for c in cols])
        .orderBy("month_end")
    )


def cohort_retention(lc: Lifecycle) -> DataFrame:
    cfg = lc.config
    last_index = months_between_dates(cfg.spine_start, cfg.spine_end) - 1
    conv = lc.int_conversions.where(F.col("company_id").isNotNull() & F.col("first_paid_date").isNotNull())
    cohort_index = (F.year("first_paid_date") - cfg.spine_start.year) * 12 + (
        F.month("first_paid_date") - cfg.spine_start.month
    )
    members = conv.select("company_id", cohort_index.alias("cohort_index")).where(
        (F.col("cohort_index") >= 0) & (F.col("cohort_index") <= last_index)
    )
    # One row per member and month since conversion, bounded by the spine length.
    grid = members.select(
        "company_id", "cohort_index",
        F.explode(F.sequence(F.lit(0), F.lit(last_index) - F.col("cohort_index"))).alias("months_since"),
    ).withColumn("month_index", F.col("cohort_index") + F.col("months_since"))
    panel = lc.company_month_mrr.join(
        F.broadcast(month_spine(lc.spark, cfg.spine_start, cfg.spine_end)), "month_end"
    ).select("company_id", "month_index", F.col("mrr").cast(SUM_TYPE).alias("mrr"))
    values = grid.join(panel, ["company_id", "month_index"], "left").select(
        "cohort_index", "months_since", F.coalesce(F.col("mrr"), F.lit(0).cast(SUM_TYPE)).alias("v")
    )
    agg = values.groupBy("cohort_index", "months_since").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count(F.when(F.col("v") > 0, 1)).alias("retained_companies"),
        F.sum("v").alias("mrr"),
    )
    base = F.first(F.when(F.col("months_since") == 0, F.col("mrr")), ignorenulls=True).over(
        Window.partitionBy("cohort_index")
    )
    return agg.select(
        F.add_months(F.lit(cfg.spine_start.replace(day=1)), F.col("cohort_index")).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        F.col("companies").cast("long").alias("companies"),
        F.col("retained_companies").cast("long").alias("retained_companies"),
        (F.col("retained_companies") / F.col("companies")).alias("logo_retention"),
        F.col("mrr").cast("double").alias("mrr"),
        F.when(base != 0, F.col("mrr").cast("double") / base.cast("double")).alias("net_revenue_retention"),
    ).orderBy("cohort_month", "months_since")


def mrr_monthly_dated_fx(lc: Lifecycle) -> DataFrame:
    cfg = lc.config
    if lc.raw_fx_rates is None:
        raise ValueError("mrr_monthly_dated_fx needs the fx_rates extract")
    rates = daily_rates(lc.raw_fx_rates, cfg.spine_end)
    # Every currency with a rate at any time: before its first rate there is no amount in GBP.
    known = lc.raw_fx_rates.select(upper_trim("currency").alias("currency")).distinct().withColumn("_known", F.lit(True))
    ch = lc.mrr_changes
    is_churn = F.col("event_type").isin(*cfg.churn_event_types)
    # Daily rates span the calendar between the first rate and the spine end: bounded by
    # days x currencies, independent of the event volume, so they are broadcast.
    joined = (
        ch.join(F.broadcast(known), "currency", "left")
        .join(
            F.broadcast(rates.withColumnRenamed("rate_day", "effective_date")),
            ["currency", "effective_date"], "left",
        )
    )
    converted = F.when(is_churn, F.lit(0.0)).when(
        F.col("_known").isNotNull(), round_half_away(F.col("monthly_recurring_revenue") * F.col("rate_to_gbp"), 2)
    ).otherwise(F.col("monthly_recurring_revenue"))
    changes = joined.select(
        "company_id", "effective_date", converted.alias("new_mrr"), "subscription_event_id"
    )
    winners = monthly_winners(changes, cfg.spine_start, cfg.spine_end)
    return monthly_mrr_report(lc.spark, winners, cfg.spine_start, cfg.spine_end)


def _churn_subjects(lc: Lifecycle) -> DataFrame:
    """Converted companies: t, the months until they churned or were last seen; event, whether they churned; churn_type."""
    cfg = lc.config
    conv = lc.int_conversions.where(F.col("company_id").isNotNull() & F.col("first_paid_date").isNotNull())
    churn = lc.int_churns.where(F.col("company_id").isNotNull()).select("company_id", "churn_date", "churn_type")
    s = conv.select("company_id", "first_paid_date").join(churn, "company_id", "left")
    churned = F.col("churn_date").isNotNull() & (F.col("churn_date") >= F.col("first_paid_date"))
    dpm = F.lit(cfg.days_per_month)
    t = F.when(churned, F.floor(F.datediff("churn_date", "first_paid_date") / dpm)).otherwise(
        F.greatest(F.floor(F.datediff(F.lit(cfg.as_of_date), "first_paid_date") / dpm), F.lit(0))
    )
    return s.select(t.cast("int").alias("t"), churned.alias("event"), "churn_type")


def churn_cumulative_incidence(lc: Lifecycle) -> DataFrame:
    """The share of converted companies lost to each kind of churn by each month since conversion.

    The kinds compete: a company lost to one can't be lost to the other any more, which isn't the
    same as being seen no longer. So each month's losses count by the share still there before it.
    """
    curve = churn_survival_curve(lc)
    by_month = Window.orderBy("month")
    curve = curve.select("month", "at_risk", F.lag("survival", 1, 1.0).over(by_month).alias("before"))
    kinds = F.explode(F.array(*map(F.lit, lc.config.churn_event_types))).alias("churn_type")
    lost = _churn_subjects(lc).where("event").groupBy(F.col("t").alias("month"), "churn_type").agg(F.count("*").alias("churned"))
    rows = curve.select("*", kinds).join(lost, ["month", "churn_type"], "left").fillna(0, ["churned"])
    share = F.when(F.col("at_risk") > 0, F.col("before") * F.col("churned") / F.col("at_risk")).otherwise(0.0)
    so_far = Window.partitionBy("churn_type").orderBy("month")
    return rows.select("month", "churn_type", "at_risk", "churned", F.sum(share).over(so_far).alias("cumulative_incidence"))


def churn_survival_curve(lc: Lifecycle) -> DataFrame:
    subjects = _churn_subjects(lc)
    ends = subjects.groupBy("t").agg(
        F.count(F.when(F.col("event"), 1)).alias("churned"),
        F.count(F.when(~F.col("event"), 1)).alias("censored"),
    )
    # One row per month up to the longest follow-up: bounded by the age of the business.
    months = ends.agg(F.max("t").alias("max_t")).select(
        F.explode(F.sequence(F.lit(0), F.col("max_t"))).alias("month")
    )
    grid = months.join(ends.withColumnRenamed("t", "month"), "month", "left").select(
        "month", F.coalesce("churned", F.lit(0)).alias("churned"), F.coalesce("censored", F.lit(0)).alias("censored")
    )
    suffix = Window.orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = grid.withColumn("at_risk", F.sum(F.col("churned") + F.col("censored")).over(suffix))
    factor = F.when(F.col("at_risk") > 0, 1.0 - F.col("churned") / F.col("at_risk")).otherwise(F.lit(1.0))
    return at_risk.select(
        F.col("month").cast("int").alias("month"),
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("churned").cast("long").alias("churned"),
        F.col("censored").cast("long").alias("censored"),
        F.product(factor).over(prefix).alias("survival"),
    ).orderBy("month")


def payment_delay_days(lc: Lifecycle) -> DataFrame:
    e = lc.stg_subscription_events.where(
        F.col("payment_date").isNotNull() & F.col("subscription_start_date").isNotNull()
    )
    return e.select(
        "subscription_event_id", "company_id", "event_type",
        F.datediff("payment_date", "subscription_start_date").cast("long").alias("payment_delay_days"),
    )


def payment_failure_recovery(lc: Lifecycle) -> DataFrame:
    return failed_payments(lc).drop("billing_period", "plan_name")


def failed_payments(lc: Lifecycle) -> DataFrame:
    """Every failed payment with the next recovery or delinquent churn after it.

    Distinct failure times and the outcomes of a company are ordered together, latest first;
    each failure takes the smallest outcome seen before it in that order through a growing
    window frame (linear per company) instead of pairing every failure with every outcome.
    At equal times failures sort first, so only strictly later outcomes qualify.
    """
    e = lc.stg_subscription_events
    fails = e.where(F.col("event_type") == "payment_failed").select(
        "subscription_event_id", "company_id", F.col("created_at").alias("failed_at"), "billing_period", "plan_name"
    )
    fail_times = (
        fails.where(F.col("company_id").isNotNull() & F.col("failed_at").isNotNull())
        .select("company_id", F.col("failed_at").alias("ts"))
        .distinct()
        .select("company_id", "ts", F.lit(None).cast(_OUTCOME_TYPE).alias("outcome"), F.lit(True).alias("is_failure"))
    )
    outcomes = e.where(
        F.col("event_type").isin("payment_recovered", "delinquent_churn")
        & F.col("company_id").isNotNull() & F.col("created_at").isNotNull()
    ).select(
        "company_id", F.col("created_at").alias("ts"),
        F.struct(
            F.col("created_at").alias("ts"), F.col("subscription_event_id").alias("id"),
            F.col("event_type").alias("type"),
        ).alias("outcome"),
        F.lit(False).alias("is_failure"),
    )
    w = (
        Window.partitionBy("company_id")
        .orderBy(F.col("ts").desc(), F.col("is_failure").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookup = (
        fail_times.unionByName(outcomes)
        .withColumn("next_outcome", F.min("outcome").over(w))
        .where(F.col("is_failure"))
        .select("company_id", F.col("ts").alias("failed_at"), "next_outcome")
    )
    r = fails.join(lookup, ["company_id", "failed_at"], "left")
    o = F.col("next_outcome")
    return r.select(
        "subscription_event_id", "company_id", "failed_at",
        F.coalesce(o["type"], F.lit("open")).alias("outcome"),
        o["ts"].alias("outcome_at"),
        F.datediff(F.to_date(o["ts"]), F.to_date("failed_at")).cast("long").alias("days_to_outcome"),
        "billing_period", "plan_name",
    )


_OUTCOME_TYPE = "struct<ts:timestamp_ntz,id:bigint,type:string>"


def plan_transition_matrix(lc: Lifecycle) -> DataFrame:
    e = lc.stg_subscription_events.where(F.col("event_type").isin("upgrade", "downgrade"))
    return e.groupBy("event_type", "previous_plan_name", "plan_name").agg(
        F.count(F.lit(1)).cast("long").alias("transitions"),
        F.count_distinct("company_id").cast("long").alias("companies"),
        exact_sum("monthly_recurring_revenue_gbp").alias("mrr_gbp"),
    )


def current_mrr_by_segment(lc: Lifecycle) -> DataFrame:
    d = lc.dim_customers.select(
        "industry", F.col("current_plan_name").alias("plan"), "region", "current_mrr"
    )
    g = d.groupingSets([["industry"], ["plan"], ["region"], []], "industry", "plan", "region").agg(
        F.count(F.when(F.col("current_mrr") > 0, 1)).cast("long").alias("paying_accounts"),
        F.coalesce(exact_sum("current_mrr"), F.lit(0.0)).alias("mrr"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits: industry=4, plan=2, region=1 (a set bit means the column is aggregated away).
    seg_type = (
        F.when(F.col("gid") == 3, "industry").when(F.col("gid") == 5, "plan").when(F.col("gid") == 6, "region")
        .otherwise("all")
    )
    seg_value = (
        F.when(F.col("gid") == 3, F.col("industry")).when(F.col("gid") == 5, F.col("plan"))
        .when(F.col("gid") == 6, F.col("region"))
    )
    return g.select(
        seg_type.alias("segment_type"), seg_value.alias("segment_value"), "paying_accounts", "mrr",
        safe_divide(F.col("mrr"), F.col("paying_accounts")).alias("arpa"),
    )


def trial_funnel_by_channel(lc: Lifecycle) -> DataFrame:
    r = lc.rpt_trial_activation
    g = r.groupBy("sales_channel").agg(
        F.count(F.lit(1)).cast("long").alias("trials"),
        F.count(F.when(F.col("trial_usage_events") > 0, 1)).cast("long").alias("with_usage"),
        F.count(F.when(F.col("is_activated"), 1)).cast("long").alias("activated"),
        F.count(F.when(F.col("ever_converted"), 1)).cast("long").alias("converted"),
        F.count(F.when(F.col("is_activated") & F.col("ever_converted"), 1)).cast("long").alias("activated_converted"),
    )
    return g.select(
        "*",
        safe_divide(F.col("activated_converted"), F.col("activated")).alias("conversion_rate_activated"),
        safe_divide(
            F.col("converted") - F.col("activated_converted"), F.col("trials") - F.col("activated")
        ).alias("conversion_rate_not_activated"),
    )


def lifecycle_kpis(lc: Lifecycle) -> DataFrame:
    """Headline figures in one row, from one aggregate over the three reports' rows."""
    months = lc.fct_mrr_monthly.select(
        F.lit("m").alias("src"), "month_end", "active_customers", "mrr", "arpa",
        F.lit(None).cast("boolean").alias("converted"), F.lit(None).cast("boolean").alias("activated"),
        F.lit(None).cast("boolean").alias("voluntary"),
    )
    trials = lc.rpt_trial_activation.select(
        F.lit("t").alias("src"), F.lit(None).cast("date").alias("month_end"),
        F.lit(None).cast("long").alias("active_customers"), F.lit(None).cast("double").alias("mrr"),
        F.lit(None).cast("double").alias("arpa"), F.col("ever_converted").alias("converted"),
        F.col("is_activated").alias("activated"), F.lit(None).cast("boolean").alias("voluntary"),
    )
    churn = lc.rpt_churn_signals.select(
        F.lit("c").alias("src"), F.lit(None).cast("date").alias("month_end"),
        F.lit(None).cast("long").alias("active_customers"), F.lit(None).cast("double").alias("mrr"),
        F.lit(None).cast("double").alias("arpa"), F.lit(None).cast("boolean").alias("converted"),
        F.lit(None).cast("boolean").alias("activated"), F.col("is_voluntary_churn").alias("voluntary"),
    )
    is_month = F.col("src") == "m"
    r = months.unionByName(trials).unionByName(churn).agg(
        F.max_by(F.when(is_month, F.struct("active_customers", "mrr", "arpa")), F.when(is_month, F.col("month_end")))
        .alias("latest"),
        F.count(F.when(F.col("src") == "t", 1)).cast("long").alias("trials"),
        F.count(F.when(F.col("converted"), 1)).cast("long").alias("converted_trials"),
        F.count(F.when(F.col("activated"), 1)).cast("long").alias("activated_trials"),
        F.count(F.when(F.col("voluntary"), 1)).cast("long").alias("voluntary_churners"),
    )
    return r.select(
        F.col("latest.active_customers").cast("long").alias("active_customers"),
        F.col("latest.mrr").alias("mrr"), F.col("latest.arpa").alias("arpa"), "trials", "converted_trials",
        safe_divide(F.col("converted_trials"), F.col("trials")).alias("conversion_rate"),
        "activated_trials",
        safe_divide(F.col("activated_trials"), F.col("trials")).alias("activation_rate"),
        "voluntary_churners",
    )
