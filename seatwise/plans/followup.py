"""Follow-up of revenue at risk: retention, trial cohorts, failed payments and recognition.

* `net_revenue_retention_12m`: what customers of a year ago pay now, per month end.
* `trial_cohort_conversion`: how many trials of a start month had converted by each day.
* `churn_signal_backtest`: whether companies without recent usage did churn more often.
* `seat_expansion_events`: seat changes between consecutive billed events on the same plan.
* `dunning_effectiveness`: share of failed payments recovered within 7, 14 and 30 days.
* `payment_risk_accounts`: accounts past due or with a failed payment not made good.
* `recognised_revenue_monthly`: invoices spread over the months that they pay for.
* `mrr_reconciliation`: companies whose snapshot and event history disagree about MRR.

Usage is reduced to distinct company days before any join. Tables by month or day are bounded by
the calendar, windows per company by its billing events or months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.dates import month_start_date
from seatwise.functions.numeric import SUM_TYPE, exact_sum, round_half_away, safe_divide
from seatwise.operators.spine import month_spine
from seatwise.plans.history import clean_customers, latest_company_rows
from seatwise.plans.lifecycle import Lifecycle
from seatwise.plans.revenue import failed_payments


def net_revenue_retention_12m(lc: Lifecycle) -> DataFrame:
    cfg = lc.config
    # The panel has no gaps after a company's first month, so 12 rows back is a year earlier.
    year_ago = F.lag("mrr", 12).over(Window.partitionBy("company_id").orderBy("month_end"))
    base = lc.company_month_mrr.withColumn("base", year_ago).where("base > 0")
    sums = base.groupBy("month_end").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("base").alias("base"), exact_sum("mrr").alias("retained")
    )
    months = month_spine(lc.spark, cfg.spine_start.replace(year=cfg.spine_start.year + 1), cfg.spine_end)
    return months.join(sums, "month_end", "left").select(
        "month_end", F.coalesce("n", F.lit(0)).alias("base_companies"),
        F.coalesce("base", F.lit(0.0)).alias("base_mrr"),
        F.coalesce("retained", F.lit(0.0)).alias("retained_mrr"),
        F.when(F.col("n") > 0, F.coalesce("retained", F.lit(0.0)) / F.col("base")).alias("net_revenue_retention"),
    )


def trial_cohort_conversion(lc: Lifecycle) -> DataFrame:
    cfg = lc.config
    last = F.lit(cfg.as_of_date)
    trials = (
        lc.stg_customers.groupBy("company_id").agg(F.min("trial_start_date").alias("start"))
        .where(F.col("start").between(F.lit(cfg.spine_start), last))
    )
    paid = lc.int_conversions.where(F.col("first_paid_date") <= last).select("company_id", "first_paid_date")
    # Null for a trial that never converted.
    days = F.when(F.col("first_paid_date").isNotNull(), F.greatest(F.datediff("first_paid_date", "start"), F.lit(0)))
    counts = trials.join(paid, "company_id", "left").groupBy("start", days.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # From here on, rows are pairs of calendar days.
    grid = counts.groupBy("start").agg(F.sum("n").alias("trials")).withColumn("day", F.explode(F.sequence(F.lit(0), F.datediff(last, "start"))))
    so_far = Window.partitionBy("start").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = grid.join(counts, ["start", "day"], "left").withColumn("converted", F.sum(F.coalesce("n", F.lit(0))).over(so_far))
    cohorts = daily.groupBy(month_start_date("start").alias("cohort_month"), "day").agg(
        F.sum("trials").alias("trials"), F.sum("converted").alias("converted"), F.count("n").alias("new")
    )
    longest = F.max(F.when(F.col("new") > 0, F.col("day"))).over(Window.partitionBy())
    return cohorts.withColumn("longest", F.coalesce(longest, F.lit(0))).where("day <= longest").select(
        "cohort_month", F.col("day").alias("days_since_start"), "trials", "converted",
        (F.col("converted") / F.col("trials")).alias("conversion_rate"),
    )


def _near_month_ends(date: F.Column, months: range, least: int, most: int) -> F.Column:
    """Month ends, `months` away from the date's own, that lie `least` to `most` days after it."""
    ends = F.array(*(F.last_day(F.add_months(F.trunc(date, "month"), k)) for k in months))
    return F.explode(F.filter(ends, lambda end: F.datediff(end, date).between(least, most)))


def churn_signal_backtest(lc: Lifecycle, horizon_days: int = 90) -> DataFrame:
    cfg = lc.config
    key = ["month_end", "company_id"]
    last = F.lit(cfg.as_of_date - dt.timedelta(days=horizon_days))
    active = lc.company_month_mrr.where(F.col("is_active") & F.col("company_id").isNotNull() & (F.col("month_end") <= last))
    quiet = cfg.no_engagement_days
    days = lc.usage_cleaned.select("company_id", F.to_date("usage_at").alias("day")).distinct()
    used = days.select("company_id", _near_month_ends(F.col("day"), range(quiet // 28 + 1), 0, quiet).alias("month_end")).distinct()
    gone = lc.int_mrr_change_events.where("event_type = 'voluntary_churn'")
    before = _near_month_ends(F.col("effective_date"), range(-(horizon_days // 28) - 1, 0), -horizon_days, -1)
    gone = gone.select("company_id", before.alias("month_end")).distinct()
    marked = active.select(*key).join(used.withColumn("used", F.lit(True)), key, "left").join(gone.withColumn("gone", F.lit(True)), key, "left")
    return marked.groupBy("month_end", F.col("used").isNull().alias("flag_no_recent_engagement")).agg(
        F.count(F.lit(1)).alias("companies"), F.count("gone").alias("churned"),
        (F.count("gone") / F.count(F.lit(1))).alias("churn_rate"),
    )


def seat_expansion_events(lc: Lifecycle) -> DataFrame:
    order = ["created_at", "subscription_event_id", "seat_count", "plan_name"]
    e = lc.stg_subscription_events.where(F.col("event_type").isin(*lc.config.billed_event_types))
    e = e.dropna(subset=["company_id", "created_at", "seat_count", "plan_name"])
    previous = F.lag(F.struct("seat_count", "plan_name")).over(Window.partitionBy("company_id").orderBy(*order))
    e = e.withColumn("previous", previous).where("previous.plan_name = plan_name AND previous.seat_count != seat_count")
    return e.select(
        "subscription_event_id", "company_id", "event_type", "plan_name", F.col("created_at").alias("changed_at"),
        F.col("previous.seat_count").alias("previous_seat_count"), "seat_count",
        (F.col("seat_count") - F.col("previous.seat_count")).alias("seat_change"),
    )


def dunning_effectiveness(lc: Lifecycle) -> DataFrame:
    group = ["billing_period", "plan_name"]
    recovered = F.when(F.col("outcome") == "payment_recovered", F.col("days_to_outcome"))
    payments = failed_payments(lc).groupBy(*group, "subscription_event_id").agg(F.min(recovered).alias("days"))
    n = F.count("subscription_event_id")
    return payments.groupBy(*group).agg(
        n.alias("failed_payments"),
        *(safe_divide(F.count(F.when(F.col("days") <= limit, F.col("subscription_event_id"))), n).alias(f"recovered_{limit}d") for limit in (7, 14, 30)),
    )


def payment_risk_accounts(lc: Lifecycle) -> DataFrame:
    e = lc.stg_subscription_events.where(F.col("company_id").isNotNull() & F.col("created_at").isNotNull())
    settles = (F.col("payment_status") == "paid") | F.col("event_type").isin("payment_recovered", *lc.config.churn_event_types)
    settled = e.where(settles).groupBy("company_id").agg(F.max("created_at").alias("settled_at"))
    unpaid = e.where("event_type = 'payment_failed'").join(settled, "company_id", "left").where("settled_at IS NULL OR created_at >= settled_at")
    by_payment = unpaid.groupBy("company_id", "subscription_event_id").agg(
        F.max("invoice_amount_gbp").alias("amount"), F.min("created_at").alias("failed_at")
    )
    failures = by_payment.groupBy("company_id").agg(
        F.count("subscription_event_id").alias("open_failures"), F.min("failed_at").alias("oldest_failed_at"),
        exact_sum("amount").alias("open_amount"),
    )
    current = clean_customers(latest_company_rows(lc.raw_customers), lc.spark)
    overdue = current.where("subscription_status = 'past_due' AND company_id IS NOT NULL").select("company_id", F.lit(True).alias("overdue"))
    mrr = lc.int_latest_mrr.select("company_id", "current_mrr")
    return failures.join(overdue, "company_id", "full").join(mrr, "company_id", "left").select(
        "company_id", F.col("overdue").isNotNull().alias("is_past_due"),
        F.coalesce("open_failures", F.lit(0)).alias("open_failures"), "oldest_failed_at",
        F.datediff(F.lit(lc.config.as_of_date), F.to_date("oldest_failed_at")).cast("long").alias("days_open"),
        F.coalesce("open_amount", F.lit(0.0)).alias("open_amount"), "current_mrr",
    )


def recognised_revenue_monthly(lc: Lifecycle) -> DataFrame:
    """Annual invoices count for twelve months from their service month on, others for one."""
    cfg = lc.config
    month = month_start_date(F.coalesce("subscription_start_date", F.to_date("created_at")))
    e = lc.stg_subscription_events.where("payment_status = 'paid' AND invoice_amount_gbp IS NOT NULL").withColumn("month", month)
    monthly = ~F.coalesce(F.col("billing_period") == "annual", F.lit(False))
    best = F.min(F.struct((-F.col("invoice_amount_gbp")).alias("owed"), "month", monthly.alias("monthly"))).alias("i")
    invoices = e.where("month IS NOT NULL").groupBy("subscription_event_id").agg(best)
    invoiced = invoices.groupBy("i.month", "i.monthly").agg(F.sum((-F.col("i.owed")).cast(SUM_TYPE)).cast("double").alias("amount"))
    zero = F.lit(0.0)
    parts = F.when(F.col("monthly"), 1).otherwise(12)
    ahead = F.explode(F.sequence(F.lit(0), parts - 1)).alias("ahead")
    earned = invoiced.select("month", (F.col("amount") / parts).alias("part"), ahead)
    spine = month_spine(lc.spark, cfg.spine_start, cfg.spine_end).select(month_start_date("month_end").alias("month"), zero.alias("invoiced"), zero.alias("recognised"))
    flows = (
        spine.union(invoiced.select("month", "amount", zero))
        .union(earned.select(F.add_months("month", F.col("ahead")), zero, "part"))
        .groupBy("month").agg(F.sum("invoiced").alias("invoiced"), F.sum("recognised").alias("recognised"))
    )
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flows = flows.withColumn("deferred", F.sum(F.col("invoiced") - F.col("recognised")).over(so_far))
    wanted = F.col("month").between(F.lit(cfg.spine_start), F.lit(cfg.spine_end))
    # Adding zero turns a rounded -0.0 into 0.0.
    return flows.where(wanted).select("month", *((round_half_away(F.col(c), 4) + zero).alias(c) for c in ("invoiced", "recognised", "deferred")))


def mrr_reconciliation(lc: Lifecycle) -> DataFrame:
    status = clean_customers(latest_company_rows(lc.raw_customers), lc.spark).select("company_id", F.lit(True).alias("known"), "subscription_status")
    billed = lc.int_latest_mrr.select("company_id", "current_mrr").join(lc.int_conversions.select("company_id"), "company_id")
    history = lc.company_month_mrr.where(F.col("month_end") == F.lit(lc.config.spine_end)).select("company_id", "mrr")
    live = ~F.col("subscription_status").isin(*lc.config.churn_event_types)
    both = billed.join(history, "company_id", "full").join(status, "company_id", "left").where("company_id IS NOT NULL")
    both = both.select(
        "company_id", "known", F.coalesce(F.when(live, F.col("current_mrr")), F.lit(0.0)).alias("snapshot_mrr"),
        F.coalesce("mrr", F.lit(0.0)).alias("history_mrr"),
    )
    reason = (
        F.when(F.col("known").isNull(), "unknown_company").when(F.col("history_mrr") == 0, "only_snapshot")
        .when(F.col("snapshot_mrr") == 0, "only_history").otherwise("level")
    )
    difference = F.col("snapshot_mrr") - F.col("history_mrr")
    return both.where(F.abs(difference) > 0.005).select("company_id", "snapshot_mrr", "history_mrr", difference.alias("difference"), reason.alias("reason"))
