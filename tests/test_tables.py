"""Stored tables: parts replaced one by one, quarantines, reports from stored layers (all rows made up)."""

from __future__ import annotations

import pytest

from seatwise.plans import quality
from seatwise.plans.build import MartStore
from seatwise.plans.history import CustomerHistory, store_health_backfill
from seatwise.plans.incremental import IncrementalUsageLoad
from tests.rows import customer, d, event, lifecycle, ts, usage


def _trial(company, **more):
    return event(company, "trial_start", trial_end_date=d("2026-05-10"), created_at=ts("2026-05-04 09:00:00"), **more)


def _paid(company):
    return event(company, "converted", subscription_start_date=d("2026-05-08"), monthly_recurring_revenue=90.0,
                 created_at=ts("2026-05-08 09:00:00"))


def _rows(df):
    return sorted(map(str, df.collect()))


def test_load_rewrites_only_changed_months_and_flags_anew(spark, scratch_dir):
    april, june = usage(1, "2026-04-02 10:00:00"), usage(2, "2026-06-02 10:00:00")
    late = dict(april, usage_id=10**6, created_at=ts("2026-04-02 10:00:01"))
    first = lifecycle(spark, events=[_trial(1), _trial(2)], usages=[april, june])
    second = lifecycle(spark, events=[_trial(1), _trial(2)], usages=[late])
    third = lifecycle(spark, events=[_trial(1), _trial(2), _paid(2)], usages=[])
    load = IncrementalUsageLoad(spark, MartStore(spark, scratch_dir, database="load_parts"))
    assert load.load(first.raw_usage, 0, first.raw_events)
    before = load.facts.parts()
    assert load.load(second.raw_usage, 1, second.raw_events)
    after = load.facts.parts()
    assert after["2026-06"] == before["2026-06"] and after["2026-04"] != before["2026-04"]
    flags = {r.usage_id: r.is_post_trial_unconverted_usage for r in load.fact().collect()}
    assert flags == {10**6: False, june["usage_id"]: True}
    assert load.load(third.raw_usage, 2, third.raw_events) and not load.load(third.raw_usage, 2, third.raw_events)
    assert load.facts.parts()["2026-04"] == after["2026-04"]
    assert {r.usage_id: r.is_post_trial_unconverted_usage for r in load.fact().collect()}[june["usage_id"]] is False


def test_quarantine_stores_both_sides_and_keeps_one_of_equal_rows(spark, scratch_dir):
    good, bad = usage(1, "2026-05-05 10:00:00"), usage(1, "2026-05-05 11:00:00", credit_amount=None)
    lc = lifecycle(spark, [customer(1)], [], [good, good, good, bad, bad, usage(7, "2026-05-05 10:00:00")])
    rows = quality.ValidatedRows(quality.usage_validation(lc), scratch_dir, "usage")
    assert [r.usage_id for r in rows.clean().collect()] == [good["usage_id"]]
    assert {r.reason: r.rows for r in rows.reasons().collect()} == {
        "repeated_row": 2, "bad_credits": 2, "unknown_company": 1}


def test_errors_stop_a_run_and_warnings_do_not(spark):
    columns = "model string, check_type string, column_name string, severity string, failures bigint, passed boolean"
    warned = spark.createDataFrame([("m", "single_currency", "c", "warn", 3, False)], columns)
    quality.enforce(warned)
    with pytest.raises(quality.FailedChecks, match="m.id unique"):
        quality.enforce(warned.union(spark.createDataFrame([("m", "unique", "id", "error", 1, False)], columns)))


def test_history_closes_the_version_that_a_later_extract_replaces(spark, scratch_dir):
    history = CustomerHistory(MartStore(spark, scratch_dir, database="history_parts"))
    history.add(lifecycle(spark, [customer(1, updated_at=ts("2026-01-01 00:00:00"))]).raw_customers)
    later = lifecycle(spark, [customer(1, updated_at=ts("2026-02-01 00:00:00"))]).raw_customers
    for _ in range(2):
        ranges = {r.valid_from: r.valid_to for r in history.add(later).collect()}
        assert ranges == {ts("2026-01-01 00:00:00"): ts("2026-02-01 00:00:00"), ts("2026-02-01 00:00:00"): None}


def test_one_month_end_is_replaced_alone(spark, scratch_dir):
    lc = lifecycle(spark, [customer(1)], [_trial(1), _paid(1)], [usage(1, "2026-05-09 10:00:00")])
    months = [d("2026-05-31"), d("2026-06-30")]
    assert store_health_backfill(lc, scratch_dir, months).count() == 2
    lc = lifecycle(spark, [customer(1), customer(2)], [_trial(1), _paid(1)], [])
    again = store_health_backfill(lc, scratch_dir, months[1:])
    assert {r.as_of_date: r["count"] for r in again.groupBy("as_of_date").count().collect()} == {months[0]: 1, months[1]: 2}


def test_expansion_report_reads_only_its_window_of_usage(spark, sf_small):
    from seatwise import jobs

    plan = jobs.rpt_expansion_candidates(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "usage_datetime" in line]
    assert scans and all("GreaterThanOrEqual(usage_datetime" in line for line in scans)
