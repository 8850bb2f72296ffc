"""Runnable jobs: one function per published query, taking (spark, source_dir).

`source_dir` is a folder holding the raw extracts (`customer_data`, `subscription_events`,
`usage_data` and, for dated FX, `fx_rates`, as Parquet or CSV). Each job reads them with
their declared schemas and returns a lazy DataFrame; nothing runs until the caller acts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise.plans import activation, followup, patterns, quality, restatements, revenue, usage
from seatwise.plans.lifecycle import Lifecycle
from seatwise.sources import readers


def _lc(spark: SparkSession, source_dir: str) -> Lifecycle:
    return Lifecycle.from_dir(spark, source_dir)


# ---------------------------------------------------------------- raw scans

def scan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return readers.scan_customers(spark, source_dir)


def scan_subscription_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return readers.scan_subscription_events(spark, source_dir)


def scan_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return readers.scan_usage(spark, source_dir)


# ---------------------------------------------------------- lifecycle models

def stg_customers(spark, source_dir):
    return _lc(spark, source_dir).stg_customers


def stg_subscription_events(spark, source_dir):
    return _lc(spark, source_dir).stg_subscription_events


def stg_usage_events(spark, source_dir):
    return _lc(spark, source_dir).stg_usage_events


def int_trial_periods(spark, source_dir):
    return _lc(spark, source_dir).int_trial_periods


def int_trial_usage(spark, source_dir):
    return _lc(spark, source_dir).int_trial_usage


def int_conversions(spark, source_dir):
    return _lc(spark, source_dir).int_conversions


def int_churns(spark, source_dir):
    return _lc(spark, source_dir).int_churns


def int_latest_mrr(spark, source_dir):
    return _lc(spark, source_dir).int_latest_mrr


def int_mrr_change_events(spark, source_dir):
    return _lc(spark, source_dir).int_mrr_change_events


def dim_customers(spark, source_dir):
    return _lc(spark, source_dir).dim_customers


def fct_subscription_events(spark, source_dir):
    return _lc(spark, source_dir).fct_subscription_events


def fct_usage_events(spark, source_dir):
    return _lc(spark, source_dir).fct_usage_events


def fct_mrr_monthly(spark, source_dir):
    return _lc(spark, source_dir).fct_mrr_monthly


def rpt_trial_activation(spark, source_dir):
    return _lc(spark, source_dir).rpt_trial_activation


def rpt_churn_signals(spark, source_dir):
    return _lc(spark, source_dir).rpt_churn_signals


def rpt_expansion_candidates(spark, source_dir):
    return _lc(spark, source_dir).rpt_expansion_candidates


def rpt_customer_health(spark, source_dir):
    return _lc(spark, source_dir).rpt_customer_health


def company_month_mrr(spark, source_dir):
    return _lc(spark, source_dir).company_month_mrr


# ------------------------------------------------------------------ revenue

def mrr_movements(spark, source_dir):
    return revenue.mrr_movements(_lc(spark, source_dir))


def cohort_retention(spark, source_dir):
    return revenue.cohort_retention(_lc(spark, source_dir))


def mrr_monthly_dated_fx(spark, source_dir):
    return revenue.mrr_monthly_dated_fx(_lc(spark, source_dir))


def churn_survival_curve(spark, source_dir):
    return revenue.churn_survival_curve(_lc(spark, source_dir))


def churn_cumulative_incidence(spark, source_dir):
    return revenue.churn_cumulative_incidence(_lc(spark, source_dir))


def payment_delay_days(spark, source_dir):
    return revenue.payment_delay_days(_lc(spark, source_dir))


def payment_failure_recovery(spark, source_dir):
    return revenue.payment_failure_recovery(_lc(spark, source_dir))


def plan_transition_matrix(spark, source_dir):
    return revenue.plan_transition_matrix(_lc(spark, source_dir))


def current_mrr_by_segment(spark, source_dir):
    return revenue.current_mrr_by_segment(_lc(spark, source_dir))


def trial_funnel_by_channel(spark, source_dir):
    return revenue.trial_funnel_by_channel(_lc(spark, source_dir))


def lifecycle_kpis(spark, source_dir):
    return revenue.lifecycle_kpis(_lc(spark, source_dir))


# ------------------------------------------------------------------ quality

def check_unique(spark, source_dir):
    return quality.check_unique(_lc(spark, source_dir))


def check_not_null(spark, source_dir):
    return quality.check_not_null(_lc(spark, source_dir))


def check_accepted_values(spark, source_dir):
    return quality.check_accepted_values(_lc(spark, source_dir))


def check_relationships(spark, source_dir):
    return quality.check_relationships(_lc(spark, source_dir))


def check_post_trial_usage(spark, source_dir):
    return quality.check_post_trial_usage(_lc(spark, source_dir))


def check_single_currency(spark, source_dir):
    return quality.check_single_currency(_lc(spark, source_dir))


def quality_report(spark, source_dir):
    return quality.quality_report(_lc(spark, source_dir))


def usage_quarantine(spark, source_dir):
    return quality.usage_quarantine(_lc(spark, source_dir))


def event_quarantine(spark, source_dir):
    return quality.event_quarantine(_lc(spark, source_dir))


def category_spelling_profile(spark, source_dir):
    return quality.category_spelling_profile(_lc(spark, source_dir))


def late_arrival_profile(spark, source_dir):
    return quality.late_arrival_profile(_lc(spark, source_dir))


def title_case(spark, source_dir):
    return quality.title_case_table(_lc(spark, source_dir))


def source_reconciliation(spark, source_dir):
    return quality.source_reconciliation(_lc(spark, source_dir))


# -------------------------------------------------------------------- usage

def usage_daily_rollup(spark, source_dir):
    return usage.usage_daily_rollup(_lc(spark, source_dir))


def monthly_active_companies(spark, source_dir):
    return usage.monthly_active_companies(_lc(spark, source_dir))


def usage_sessions(spark, source_dir):
    return usage.usage_sessions(_lc(spark, source_dir))


def rolling_activity_daily(spark, source_dir):
    return usage.rolling_activity_daily(_lc(spark, source_dir))


def seat_utilisation_monthly(spark, source_dir):
    return usage.seat_utilisation_monthly(_lc(spark, source_dir))


def top_companies_by_credits(spark, source_dir):
    return usage.top_companies_by_credits(_lc(spark, source_dir))


def usage_category_mix(spark, source_dir):
    return usage.usage_category_mix(_lc(spark, source_dir))


def usage_anomaly_days(spark, source_dir):
    return usage.usage_anomaly_days(_lc(spark, source_dir))


def academic_term_usage(spark, source_dir):
    return usage.academic_term_usage(_lc(spark, source_dir))


def approx_daily_active_companies(spark, source_dir):
    return usage.approx_daily_active_companies(_lc(spark, source_dir))


def approx_credit_quantiles(spark, source_dir):
    return usage.approx_credit_quantiles(_lc(spark, source_dir))


# -------------------------------------------------------- build and history

def _store(spark, target: str | None = None, namespace: str | None = None):
    """The table store under `target` (default: the session's warehouse directory); a
    `namespace` keeps separate state, for example per extract folder."""
    from seatwise.plans.build import MartStore

    if namespace is None:
        return MartStore(spark, target)
    base = target or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/seatwise_marts"
    return MartStore(spark, f"{base}/{namespace}", database=f"seatwise_{namespace}")


def _namespace(source_dir: str) -> str:
    import hashlib

    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]


def publish_views(spark, source_dir):
    from seatwise.plans.build import publish_views as publish

    return publish(_lc(spark, source_dir))


def write_marts(spark, source_dir, target=None):
    from seatwise.plans.build import write_marts as write

    return write(_lc(spark, source_dir), _store(spark, target))


def lifecycle_full_build(spark, source_dir, target=None):
    from seatwise.plans.build import run_build

    return run_build(_lc(spark, source_dir), _store(spark, target))


def lifecycle_build_restart(spark, source_dir, target=None):
    """Rerun of the full build that keeps marts already finished from the same input."""
    from seatwise.plans.build import run_build

    return run_build(_lc(spark, source_dir), _store(spark, target), resume=True)


def customer_snapshot_upsert(spark, source_dir, target=None):
    from seatwise.plans.history import SnapshotStore

    store = _store(spark, target, "snapshot_" + _namespace(source_dir))
    return SnapshotStore(store).merge(readers.scan_customers(spark, source_dir))


def customer_history_scd2(spark, source_dir):
    from seatwise.plans.history import customer_history_scd2 as history

    return history(readers.scan_customers(spark, source_dir))


def customer_health_backfill(spark, source_dir):
    from seatwise.plans.history import customer_health_backfill as backfill

    return backfill(_lc(spark, source_dir))


# ---------------------------------------------------- follow-up of revenue at risk

def net_revenue_retention_12m(spark, source_dir):
    return followup.net_revenue_retention_12m(_lc(spark, source_dir))


def trial_cohort_conversion(spark, source_dir):
    return followup.trial_cohort_conversion(_lc(spark, source_dir))


def churn_signal_backtest(spark, source_dir):
    return followup.churn_signal_backtest(_lc(spark, source_dir))


def seat_expansion_events(spark, source_dir):
    return followup.seat_expansion_events(_lc(spark, source_dir))


def dunning_effectiveness(spark, source_dir):
    return followup.dunning_effectiveness(_lc(spark, source_dir))


def payment_risk_accounts(spark, source_dir):
    return followup.payment_risk_accounts(_lc(spark, source_dir))


def recognised_revenue_monthly(spark, source_dir):
    return followup.recognised_revenue_monthly(_lc(spark, source_dir))


def mrr_reconciliation(spark, source_dir):
    return followup.mrr_reconciliation(_lc(spark, source_dir))


def mrr_restatements(spark, source_dir):
    return restatements.mrr_restatements(_lc(spark, source_dir))


def activation_rule_search(spark, source_dir):
    return activation.activation_rule_search(_lc(spark, source_dir))


# ------------------------------------------------------------------- models

def churn_propensity_model(spark, source_dir):
    from seatwise.plans import models

    return models.churn_propensity_model(_lc(spark, source_dir))


def expansion_propensity_model(spark, source_dir):
    from seatwise.plans import models

    return models.expansion_propensity_model(_lc(spark, source_dir))


def account_segmentation(spark, source_dir):
    from seatwise.plans import models

    return models.account_segmentation(_lc(spark, source_dir))


def usage_forecast(spark, source_dir):
    from seatwise.plans import models

    return models.usage_forecast(_lc(spark, source_dir))


def trial_conversion_model(spark, source_dir):
    from seatwise.plans import trials

    return trials.trial_conversion_model(_lc(spark, source_dir))


# ----------------------------------------------------------------- patterns

def usage_level_changes(spark, source_dir):
    return patterns.usage_level_changes(_lc(spark, source_dir))


def usage_near_duplicates(spark, source_dir):
    return patterns.usage_near_duplicates(_lc(spark, source_dir))


def paths_to_churn_or_upgrade(spark, source_dir):
    return patterns.paths_to_churn_or_upgrade(_lc(spark, source_dir))
