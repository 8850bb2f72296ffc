"""Usage analytics over deduplicated product usage.

"Usage" here is the kept usage of the lifecycle model: staged usage rows that are not
probable duplicates, one row per usage (not repeated per trial).

Skew: one company can hold a large share of all usage. Everything below first reduces usage
with a map-side partial aggregation (by company and day, or company and month), so windows
that run per company see at most one row per calendar day. Sessionisation, which needs the
individual timestamps, splits each company's history by day before ordering it (see
`seatwise.operators.sessions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.dates import month_start_date
from seatwise.functions.numeric import SUM_TYPE, exact_sum, round_half_away, safe_divide
from seatwise.operators.sessions import sessionize
from seatwise.plans.lifecycle import Lifecycle


def _usage(lc: Lifecycle) -> DataFrame:
    """Kept usage with all columns (a duplicate-numbering window over the staged usage)."""
    return lc.kept_usage


def _usage_keys(lc: Lifecycle) -> DataFrame:
    """Kept usage restricted to company, time, credits, category and users: computed by hash
    aggregation, for the analytics that need no other column."""
    return lc.kept_usage_keys


def usage_daily_rollup(lc: Lifecycle) -> DataFrame:
    u = _usage_keys(lc)
    return u.groupBy("company_id", F.to_date("usage_at").alias("usage_date"), "usage_category").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        exact_sum("credit_amount").alias("credits"),
        F.max("user_count_in_event").alias("peak_users"),
    )


def monthly_active_companies(lc: Lifecycle) -> DataFrame:
    u = _usage_keys(lc).where(F.col("usage_at").isNotNull())
    return u.groupBy(month_start_date("usage_at").alias("usage_month")).agg(
        F.count_distinct("company_id").cast("long").alias("active_companies"),
        F.count(F.lit(1)).cast("long").alias("events"),
        exact_sum("credit_amount").alias("credits"),
    ).orderBy("usage_month")


def usage_sessions(lc: Lifecycle) -> DataFrame:
    u = _usage_keys(lc).where(F.col("company_id").isNotNull() & F.col("usage_at").isNotNull())
    return sessionize(u, lc.config.session_gap_minutes)


def _company_days(lc: Lifecycle) -> DataFrame:
    """Kept usage with a company and a time, reduced to one row per company and day."""
    u = _usage_keys(lc).where(F.col("company_id").isNotNull() & F.col("usage_at").isNotNull())
    return u.groupBy("company_id", F.to_date("usage_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("credit_amount").cast(SUM_TYPE)).alias("credits"),
    )


def _dense_days(daily: DataFrame) -> DataFrame:
    """Every calendar day from each company's first to last usage day, with zeros filled in.
    The series per company is bounded by the calendar, not by its usage volume."""
    span = daily.groupBy("company_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    days = span.select("company_id", "first_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return days.join(daily, ["company_id", "day"], "left").select(
        "company_id", "day", "first_day",
        F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("credits", F.lit(0).cast(SUM_TYPE)).alias("credits"),
    )


def rolling_activity_daily(lc: Lifecycle) -> DataFrame:
    s = _dense_days(_company_days(lc)).withColumn("dn", F.datediff("day", F.lit("1970-01-01")))
    w = Window.partitionBy("company_id").orderBy("dn")
    w7, w30 = w.rangeBetween(-6, 0), w.rangeBetween(-29, 0)
    return s.select(
        "company_id", "day",
        F.sum("events").over(w7).cast("long").alias("events_7d"),
        F.sum("events").over(w30).cast("long").alias("events_30d"),
        F.count(F.when(F.col("events") > 0, 1)).over(w30).cast("long").alias("active_days_30d"),
        F.sum("credits").over(w30).cast("double").alias("credits_30d"),
    )


def usage_anomaly_days(lc: Lifecycle, baseline_days: int = 28, min_events: int = 10, sigmas: float = 3.0) -> DataFrame:
    s = _dense_days(_company_days(lc)).withColumn("dn", F.datediff("day", F.lit("1970-01-01")))
    w = Window.partitionBy("company_id").orderBy("dn").rangeBetween(-baseline_days, -1)
    e = F.col("events").cast("double")
    stats = s.select(
        "company_id", "day", "first_day", "events",
        (F.sum(e).over(w) / baseline_days).alias("baseline_mean"),
        F.sum(e * e).over(w).alias("sum_sq"),
        F.sum(e).over(w).alias("sum_e"),
    )
    var = (F.col("sum_sq") - F.col("sum_e") * F.col("sum_e") / baseline_days) / (baseline_days - 1)
    r = stats.select(
        "company_id", F.col("day").alias("usage_date"), F.col("events").cast("long").alias("events"),
        "baseline_mean", F.sqrt(F.greatest(var, F.lit(0.0))).alias("baseline_sd"), "first_day",
    )
    return r.where(
        (F.col("events") > 0)
        & (F.datediff("usage_date", "first_day") >= baseline_days)
        & (F.col("events") >= min_events)
        & (F.col("events") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
    ).drop("first_day")


def seat_utilisation_monthly(lc: Lifecycle) -> DataFrame:
    u = _usage(lc).where(F.col("company_id").isNotNull() & F.col("usage_at").isNotNull())
    g = u.groupBy("company_id", month_start_date("usage_at").alias("usage_month")).agg(
        F.max("user_count_in_event").alias("peak_users"),
        F.max("seat_count_at_time").alias("seats"),
    )
    return g.select(
        "company_id", "usage_month", "peak_users", "seats",
        round_half_away(safe_divide(F.col("peak_users"), F.col("seats")), 3).alias("utilisation"),
    )


def top_companies_by_credits(lc: Lifecycle, k: int = 10) -> DataFrame:
    """Top `k` companies by credits per month, ties at the cut kept. The rank filter lets Spark
    keep only each task's local top `k` (with ties) before the shuffle by month."""
    u = _usage_keys(lc).where(F.col("company_id").isNotNull() & F.col("usage_at").isNotNull())
    g = u.groupBy(month_start_date("usage_at").alias("usage_month"), "company_id").agg(
        exact_sum("credit_amount").alias("credits")
    ).where(F.col("credits").isNotNull())
    w = Window.partitionBy("usage_month").orderBy(F.col("credits").desc())
    return g.select("usage_month", F.rank().over(w).alias("rank"), "company_id", "credits").where(
        F.col("rank") <= k
    )


def usage_category_mix(lc: Lifecycle) -> DataFrame:
    u = _usage_keys(lc).where(F.col("usage_at").isNotNull())
    g = u.groupBy(month_start_date("usage_at").alias("usage_month"), "usage_category").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.coalesce(F.sum(F.col("credit_amount").cast(SUM_TYPE)), F.lit(0).cast(SUM_TYPE)).alias("credits"),
    )
    # One row per month and category: the month window holds a handful of rows.
    total = F.sum("credits").over(Window.partitionBy("usage_month"))
    return g.select(
        "usage_month", "usage_category", "events", F.col("credits").cast("double").alias("credits"),
        F.when(total != 0, F.col("credits").cast("double") / total.cast("double")).alias("credit_share"),
    )


# Term codes of the short academic period spelling ('AY2024-25 SP').
TERM_CODES = (("au", "Autumn"), ("sp", "Spring"), ("su", "Summer"))


def academic_term(col) -> F.Column:
    """'YYYY/YY Term' from either spelling of the academic period, else null."""
    p = F.lower(F.regexp_replace(col, r"^\p{Zs}+|\p{Zs}+$", ""))
    long_form = F.regexp_extract(p, r"^(\d{4})/(\d{2}) (autumn|spring|summer)$", 0) != ""
    short_form = F.regexp_extract(p, r"^ay(\d{4})-(\d{2}) (au|sp|su)$", 0) != ""
    code = F.regexp_extract(p, r"^ay\d{4}-\d{2} (au|sp|su)$", 1)
    term_from_code = F.when(code == TERM_CODES[0][0], TERM_CODES[0][1])
    for c, name in TERM_CODES[1:]:
        term_from_code = term_from_code.when(code == c, name)
    return (
        F.when(long_form, F.concat(
            F.regexp_extract(p, r"^(\d{4}/\d{2}) ", 1), F.lit(" "), F.initcap(F.regexp_extract(p, r" (\w+)$", 1))
        ))
        .when(short_form, F.concat(
            F.regexp_extract(p, r"^ay(\d{4})-", 1), F.lit("/"), F.regexp_extract(p, r"^ay\d{4}-(\d{2}) ", 1),
            F.lit(" "), term_from_code,
        ))
    )


def academic_term_usage(lc: Lifecycle) -> DataFrame:
    u = _usage(lc)
    return u.groupBy(academic_term(F.col("academic_period")).alias("academic_term")).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("company_id").cast("long").alias("companies"),
        exact_sum("credit_amount").alias("credits"),
    )


def approx_daily_active_companies(lc: Lifecycle, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per day (relative standard deviation
    `rsd`), merged from per-task sketches: no exact distinct set is ever shuffled."""
    u = _usage_keys(lc).where(F.col("usage_at").isNotNull())
    return u.groupBy(F.to_date("usage_at").alias("usage_date")).agg(
        F.approx_count_distinct("company_id", rsd).cast("double").alias("active_companies_estimate")
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_credit_quantiles(lc: Lifecycle) -> DataFrame:
    """Median, 90th and 99th percentile of credits per category, as nearest-rank values.

    Rows are first counted per category and credit value with a map-side aggregation. Credits come
    in quarters, so the running counts that find the ranks cover few rows, whatever the usage.
    """
    u = _usage_keys(lc).where(F.col("credit_amount").isNotNull())
    counts = u.groupBy("usage_category", "credit_amount").agg(F.count(F.lit(1)).cast("long").alias("n"))
    category = Window.partitionBy("usage_category")
    ranked = counts.withColumn("events", F.sum("n").over(category)).withColumn(
        "upto", F.sum("n").over(category.orderBy("credit_amount"))
    )
    return ranked.groupBy("usage_category", "events").agg(*[
        F.min(F.when(F.col("upto") >= F.greatest(F.lit(1), F.round(F.col("events") * q, 0)), F.col("credit_amount"))).alias(name)
        for q, name in zip(QUANTILES, ("p50", "p90", "p99"), strict=True)
    ])
