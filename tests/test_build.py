"""Full build, restart after a stop, mart replacement and views (made-up clean data)."""

from __future__ import annotations

import os

import pytest

from seatwise import Lifecycle
from seatwise.plans.build import MartStore, publish_views, run_build, write_marts
from seatwise.plans.lifecycle import MART_NAMES, VIEW_NAMES
from tests.rows import customer, d, event, lifecycle, ts, usage


def _clean(spark) -> Lifecycle:
    customers, events, usages = [], [], []
    for c in range(1, 6):
        customers.append(customer(c, subscription_status="active" if c % 2 else "trial"))
        events.append(event(c, "trial_start", created_at=ts("2026-01-05 08:00:00"), trial_end_date=d("2026-01-11")))
        if c % 2:
            events.append(event(c, "converted", subscription_start_date=d("2026-01-10"),
                                monthly_recurring_revenue=100.0 * c, created_at=ts("2026-01-10 08:00:00")))
        for day in range(5, 10):
            usages.append(usage(c, f"2026-01-{day:02d} 1{c}:00:00"))
    return lifecycle(spark, customers=customers, events=events, usages=usages)


def _tables(store):
    return {m: sorted(store.read(m).collect()) for m in MART_NAMES}


def test_clean_build_then_restart(spark, scratch_dir):
    lc = _clean(spark)
    full_store = MartStore(spark, os.path.join(scratch_dir, "full"), database="build_full")
    full = sorted(run_build(lc, full_store).collect())
    assert [r.status for r in full] == ["built"] * 8
    expected_tables = _tables(full_store)

    store = MartStore(spark, os.path.join(scratch_dir, "restart"), database="build_restart")

    class Stop(Exception):
        pass

    written = []

    def stop_after_three(mart):
        written.append(mart)
        if len(written) == 3:
            raise Stop()

    with pytest.raises(Stop):
        run_build(lc, store, on_mart_written=stop_after_three)
    rerun = sorted(run_build(lc, store, resume=True).collect())
    assert rerun == full
    assert _tables(store) == expected_tables
    assert sorted(run_build(lc, store, resume=True).collect()) == full


def test_failed_error_check_skips_downstream(spark, scratch_dir, sf_small):
    lc = Lifecycle.from_dir(spark, sf_small)
    store = MartStore(spark, os.path.join(scratch_dir, "real"), database="build_real")
    status = {r.mart_name: r for r in run_build(lc, store).collect()}
    checks = {(r.model, r.check_type, r.column_name): r for r in store.read("build_check_results").collect()}
    if not checks[("stg_customers", "unique", "company_id")].passed:
        assert status["dim_customers"].status == "skipped" and status["dim_customers"].row_count is None
    for r in status.values():
        assert r.status in ("built", "skipped")
        assert (r.row_count is None) == (r.status == "skipped")


def test_write_marts_replaces(spark, scratch_dir):
    lc = _clean(spark)
    store = MartStore(spark, os.path.join(scratch_dir, "marts"), database="marts_test")
    first = {r.mart_name: r for r in write_marts(lc, store).collect()}
    second = {r.mart_name: r for r in write_marts(lc, store).collect()}
    for m in MART_NAMES:
        assert first[m].row_count == second[m].row_count == lc.model(m).count()
        assert second[m].column_count == len(lc.model(m).columns)
        assert store.read(m).columns == lc.model(m).columns


def test_publish_views(spark):
    lc = _clean(spark)
    counts = {r.view_name: r.row_count for r in publish_views(lc).collect()}
    assert set(counts) == set(VIEW_NAMES)
    for v in VIEW_NAMES:
        assert spark.table(v).count() == counts[v] == lc.model(v).count()


def test_configuration_is_part_of_the_fingerprint(spark):
    """A build resumed under another exchange rate must not take the marts of the old one."""
    from dataclasses import replace

    from seatwise.plans.build import input_fingerprint

    lc = _clean(spark)
    before = input_fingerprint(lc)
    assert input_fingerprint(lc) == before
    lc.config = replace(lc.config, eur_gbp_rate=0.9)
    assert input_fingerprint(lc) != before


def test_reports_share_the_stored_usage_by_day(spark, sf_small, scratch_dir):
    from seatwise import Lifecycle
    from seatwise.plans.build import MartStore, write_marts

    store = MartStore(spark, scratch_dir, database="seatwise_test_days")
    write_marts(Lifecycle.from_dir(spark, sf_small), store)
    assert store.read("usage_days").agg({"rows": "sum"}).first()[0] == store.read("fct_usage_events").count()
