"""Plan shape: no Python in the hot path, no nested-loop joins, map-side reduction of usage."""

from __future__ import annotations

import pytest

from seatwise import jobs

QUERIES = (
    "stg_usage_events", "fct_usage_events", "dim_customers", "fct_mrr_monthly", "rpt_trial_activation",
    "rpt_churn_signals", "rpt_expansion_candidates", "rpt_customer_health", "company_month_mrr",
    "mrr_movements", "cohort_retention", "mrr_monthly_dated_fx", "payment_failure_recovery", "quality_report",
    "usage_sessions", "rolling_activity_daily", "usage_anomaly_days", "top_companies_by_credits",
    "customer_health_backfill", "lifecycle_kpis", "mrr_restatements", "activation_rule_search",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_nested_loops(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name}: {bad}"


def test_kept_usage_is_reduced_before_the_shuffle(spark, sf_small):
    from seatwise import Lifecycle

    plan = _plan(Lifecycle.from_dir(spark, sf_small).kept_usage)
    # A partial group limit below the exchange and a final one above it.
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["fct_usage_events", "rpt_customer_health", "late_arrival_profile",
                                  "payment_failure_recovery", "usage_sessions", "fct_mrr_monthly"])
def test_results_do_not_depend_on_session_time_zone(spark, sf_small, name):
    def rows():
        return sorted(map(tuple, getattr(jobs, name)(spark, sf_small).collect()),
                      key=lambda r: tuple((v is None, str(v)) for v in r))

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_lifecycle_invariants(spark, request, folder):
    from pyspark.sql import functions as F

    from seatwise import Lifecycle

    lc = Lifecycle.from_dir(spark, request.getfixturevalue(folder))
    stg = lc.stg_usage_events
    kept = stg.where(~F.col("is_probable_duplicate")).count()
    flagged = stg.where(F.col("is_probable_duplicate")).count()
    assert kept + flagged == lc.raw_usage.count()
    assert kept == lc.kept_usage.count() == lc.kept_usage_keys.count()
    expansion = {r.company_id for r in lc.rpt_expansion_candidates.select("company_id").collect()}
    health = {r.company_id for r in lc.rpt_customer_health.select("company_id").collect()}
    assert expansion <= health
    panel = lc.company_month_mrr.groupBy("month_end").agg(F.sum("mrr").alias("m"), F.count_if("is_active").alias("a"))
    totals = {r.month_end: (r.mrr, r.active_customers) for r in lc.fct_mrr_monthly.collect()}
    for r in panel.collect():
        mrr, active = totals[r.month_end]
        assert active == r.a and (mrr is None) == (r.m is None)
        assert mrr is None or abs(mrr - r.m) < 1e-6


def test_trial_usage_leaves_out_other_usage_before_it_looks_for_duplicates(spark, sf_small):
    from seatwise import Lifecycle

    plan = Lifecycle.from_dir(spark, sf_small).int_trial_usage._jdf.queryExecution().optimizedPlan().toString()
    # Children are printed below their parents.
    assert -1 < plan.rfind("Aggregate [company_id", 0, plan.find("LeftSemi")) < plan.find("LeftSemi")


def test_customers_take_trial_usage_from_usage_in_trials(spark, sf_small):
    from seatwise import Lifecycle

    assert "LeftSemi" in _plan(Lifecycle.from_dir(spark, sf_small).dim_customers)
