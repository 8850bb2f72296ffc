"""Each data check finds exactly the errors planted for it (all rows made up)."""

from __future__ import annotations

import pytest

from seatwise.plans import quality, revenue
from tests.rows import customer, d, event, lifecycle, ts, usage


@pytest.fixture(scope="module")
def models(spark):
    trial = dict(trial_end_date=d("2026-01-11"), payment_status=None)
    customers = [customer(1, industry=" school"), customer(2, industry="Bakery"), customer(2, subscription_status="Lost"), customer(3, current_plan_name=None), customer(None)]
    events = [
        event(1, "trial_start", subscription_event_id=10, **trial), event(1, "converted", subscription_event_id=11, subscription_start_date=d("2026-01-11"), monthly_recurring_revenue=100.0),
        event(2, "trial_start", subscription_event_id=12, **trial), event(2, "Gift", subscription_event_id=12), event(None, "renewal", subscription_event_id=13),
        event(9, "renewal", subscription_event_id=14), event(3, "trial_start", subscription_event_id=None, **trial),
    ]
    used = [
        usage(1, "2026-02-01 10:00:00", usage_id=20), usage(2, "2026-01-12 00:00:00", usage_id=21), usage(2, "2026-01-12 00:00:01", usage_id=22),
        usage(2, "2026-01-12 00:00:01", usage_id=23), usage(8, "2026-01-09 10:00:00", usage_id=24, usage_category="magic "), usage(None, "2026-01-09 10:00:00", usage_id=24),
    ]
    return lifecycle(spark, customers, events, used)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_unique(models):
    assert _rows(quality.check_unique(models)) == [("stg_customers", "company_id", 2, 2), ("stg_subscription_events", "subscription_event_id", 12, 2), ("stg_usage_events", "usage_id", 24, 2)]


def test_not_null(models):
    assert _rows(quality.check_not_null(models)) == [
        ("stg_customers", "company_id", 1, False), ("stg_subscription_events", "company_id", 1, False), ("stg_subscription_events", "subscription_event_id", 1, False),
        ("stg_usage_events", "company_id", 1, False), ("stg_usage_events", "usage_id", 0, True),
    ]


def test_accepted_values(models):
    assert _rows(quality.check_accepted_values(models)) == [
        ("stg_customers", "industry", "Bakery", 1), ("stg_customers", "subscription_status", "lost", 1),
        ("stg_subscription_events", "event_type", "gift", 1), ("stg_usage_events", "usage_category", "Magic", 1),
    ]


def test_relationships(models):
    assert _rows(quality.check_relationships(models)) == [("stg_subscription_events", 14, 9), ("stg_usage_events", 24, 8)]


def test_post_trial_usage(models):
    """The closing midnight still belongs to the trial, and a probable duplicate counts once."""
    assert [(r.usage_id, r.company_id) for r in quality.check_post_trial_usage(models).collect()] == [(22, 2)]


def test_headline_figures(models):
    row = revenue.lifecycle_kpis(models).first()
    assert (row.active_customers, row.mrr, row.arpa) == (1, 100.0, 100.0)
    assert (row.converted_trials, row.activated_trials) == (1, 0)


def test_reconciliation(models):
    rows = {r.measure: tuple(r)[1:] for r in quality.source_reconciliation(models).collect()}
    assert rows["duplicates_removed"] == (1, 1, 0) and rows["usage_events"] == (6, 5, 1)
    assert rows["usage_category:Magic"] == (1, 1, 0) and rows["usage_category:Cognitive"] == (5, 4, 1)
    assert rows["currency:GBP"] == (7, 7, 0)
