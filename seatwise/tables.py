"""Jobs that store their result and return the stored table, taking (spark, source_dir, root).

`seatwise.jobs` has the same models as lazy DataFrames. `root` is shared storage for the tables; by
default they go below the session's warehouse directory, apart for each folder of extracts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from seatwise.plans import history, quality, refresh, summaries
from seatwise.plans.build import MartStore
from seatwise.plans.lifecycle import Lifecycle


def _store(spark: SparkSession, source_dir: str, root: str | None) -> MartStore:
    name = "tables_" + hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return MartStore(spark, root or f"{warehouse}/seatwise_marts/{name}", database=f"seatwise_{name}")


def _stored_mart(spark: SparkSession, source_dir: str, root: str | None, name: str) -> DataFrame:
    store = _store(spark, source_dir, root)
    store.write(name, Lifecycle.from_dir(spark, source_dir).model(name))
    return store.read(name)


def dim_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_mart(spark, source_dir, root, "dim_customers")


def fct_subscription_events(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_mart(spark, source_dir, root, "fct_subscription_events")


def fct_usage_events(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_mart(spark, source_dir, root, "fct_usage_events")


def fct_mrr_monthly(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_mart(spark, source_dir, root, "fct_mrr_monthly")


def rpt_trial_activation(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_mart(spark, source_dir, root, "rpt_trial_activation")


def rpt_churn_signals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_mart(spark, source_dir, root, "rpt_churn_signals")


def rpt_expansion_candidates(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_mart(spark, source_dir, root, "rpt_expansion_candidates")


def rpt_customer_health(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _stored_mart(spark, source_dir, root, "rpt_customer_health")


def quality_report(
    spark: SparkSession, source_dir: str, root: str | None = None, stop_on_error: bool = False
) -> DataFrame:
    """Store all check results; with `stop_on_error`, fail if a check of error severity failed."""
    store = _store(spark, source_dir, root)
    store.write("check_results", quality.quality_report(Lifecycle.from_dir(spark, source_dir)))
    report = store.read("check_results")
    if stop_on_error:
        quality.enforce(report)
    return report


def _quarantine(spark: SparkSession, source_dir: str, root: str | None, name: str, validated: DataFrame) -> DataFrame:
    store = _store(spark, source_dir, root)
    rows = quality.ValidatedRows(validated, store.root, f"validated_{name}")
    store.write(f"quarantined_{name}_reasons", rows.reasons())
    return rows.quarantined()


def usage_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store clean and rejected usage rows and the rejects' count by reason; returns the rejects."""
    return _quarantine(spark, source_dir, root, "usage", quality.usage_validation(Lifecycle.from_dir(spark, source_dir)))


def event_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The same for subscription events."""
    return _quarantine(spark, source_dir, root, "events", quality.event_validation(Lifecycle.from_dir(spark, source_dir)))


def customer_history_scd2(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Add the customer extract to the stored history and return it."""
    return history.CustomerHistory(_store(spark, source_dir, root)).add(Lifecycle.from_dir(spark, source_dir).raw_customers)


def customer_health_backfill(
    spark: SparkSession, source_dir: str, root: str | None = None, month_ends=None
) -> DataFrame:
    """Store the health report by month end, or anew for some month ends only."""
    store = _store(spark, source_dir, root)
    models = history.with_stored_inputs(Lifecycle.from_dir(spark, source_dir), store)
    return history.store_health_backfill(models, store.root, month_ends)


def account_report_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the dimension and facts, then the three account reports from them; returns their row counts."""
    lc = Lifecycle.from_dir(spark, source_dir)
    store = _store(spark, source_dir, root)
    refresh.store_layers(lc, store)
    return refresh.refresh_reports(store, lc.config.as_of_date, lc.config)


def active_companies_by_range(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store a sketch of each date's active companies and estimate the trailing ranges from them alone."""
    store = _store(spark, source_dir, root)
    store.write("active_company_sketches", summaries.active_company_sketches(Lifecycle.from_dir(spark, source_dir)))
    sketches = store.read("active_company_sketches")
    return summaries.active_companies(sketches, summaries.trailing_ranges(sketches))


def load_drift_report(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store summaries of all monthly loads and compare each load with the one before from them alone."""
    store = _store(spark, source_dir, root)
    names = ("load_text_values", "load_number_sketches")
    for name, table in zip(names, summaries.load_summaries(Lifecycle.from_dir(spark, source_dir)), strict=True):
        store.write(name, table)
    return summaries.load_drift(*map(store.read, names))
