"""Follow-up queries on small extracts with results worked out by hand (all rows made up)."""

from __future__ import annotations

from seatwise.plans import followup
from tests.rows import customer, d, event, lifecycle, ts, usage


def paid(company_id, day, mrr=100.0, kind="converted", **kw):
    return event(company_id, kind, subscription_start_date=d(day), monthly_recurring_revenue=mrr,
                 created_at=ts(f"{day} 12:00:00"), **kw)


def churn(company_id, day):
    return event(company_id, "voluntary_churn", sub_end_date=d(day), created_at=ts(f"{day} 12:00:00"), payment_status=None)


def failed(company_id, at, **kw):
    return event(company_id, "payment_failed", created_at=ts(at), **{"payment_status": "failed", **kw})


def test_retention_counts_only_customers_of_a_year_ago(spark):
    events = [paid(1, "2024-03-05"), paid(1, "2025-02-01", 150.0, "upgrade"), paid(2, "2024-03-31", 50.0),
              churn(2, "2025-01-10"), paid(3, "2024-04-01", 900.0)]
    rows = {r.month_end: r[1:] for r in followup.net_revenue_retention_12m(lifecycle(spark, (), events)).collect()}
    assert len(rows) == 24 and min(rows) == d("2024-07-31")
    assert rows[d("2025-02-28")] == (0, 0.0, 0.0, None)
    assert rows[d("2025-03-31")] == (2, 150.0, 150.0, 1.0)
    assert rows[d("2025-04-30")] == (3, 1050.0, 1050.0, 1.0)
    assert rows[d("2026-03-31")] == (2, 1050.0, 1050.0, 1.0)


def test_trial_cohorts_judge_only_days_that_have_passed(spark):
    customers = [customer(i, trial_start_date=d(day)) for i, day in ((1, "2026-06-01"), (2, "2026-06-28"), (3, "2026-06-01"), (3, "2026-06-20"))]
    events = [paid(1, "2026-06-04"), paid(2, "2026-06-27")]
    rows = {tuple(r)[1:4] for r in followup.trial_cohort_conversion(lifecycle(spark, customers, events)).collect()}
    assert rows == {(0, 3, 1), (1, 3, 1), (2, 3, 1), (3, 2, 1)}


def test_backtest_looks_back_sixty_and_ahead_ninety_days(spark):
    events = [paid(i, "2025-01-01") for i in (1, 2, 3)] + [churn(1, "2025-06-29"), churn(2, "2025-06-30")]
    # 60 and 61 days before the end of March, and one day after it.
    used = [usage(1, "2025-01-30 09:00:00"), usage(2, "2025-01-29 09:00:00"), usage(3, "2025-04-01 09:00:00")]
    rows = [r for r in followup.churn_signal_backtest(lifecycle(spark, (), events, used)).collect() if r.month_end == d("2025-03-31")]
    assert sorted(tuple(r)[1:] for r in rows) == [(False, 1, 1, 1.0), (True, 2, 0, 0.0)]


def test_seat_changes_on_the_same_plan(spark):
    events = [paid(1, "2025-01-01", seat_count=10), paid(1, "2025-02-01", kind="renewal", seat_count=12, plan_name=" large"),
              failed(1, "2025-02-02 00:00:00", seat_count=99), paid(1, "2025-03-01", kind="renewal", seat_count=12),
              paid(1, "2025-04-01", kind="upgrade", seat_count=50, plan_name="Bespoke")]
    rows = followup.seat_expansion_events(lifecycle(spark, (), events)).collect()
    assert [(r.changed_at, r.plan_name, r.previous_seat_count, r.seat_count, r.seat_change) for r in rows] == [(ts("2025-02-01 12:00:00"), "Large", 10, 12, 2)]


def test_dunning_counts_each_payment_once(spark):
    first = failed(1, "2025-01-01 10:00:00")
    events = [first, first, event(1, "payment_recovered", created_at=ts("2025-01-08 23:00:00")), failed(2, "2025-01-01 10:00:00"),
              event(2, "payment_recovered", created_at=ts("2025-01-09 01:00:00")), failed(3, "2025-01-01 10:00:00"),
              failed(4, "2025-01-01 10:00:00", billing_period=None)]
    rows = {r.billing_period: tuple(r)[2:] for r in followup.dunning_effectiveness(lifecycle(spark, (), events)).collect()}
    assert rows == {"monthly": (3, 1 / 3, 2 / 3, 2 / 3), None: (1, 0.0, 0.0, 0.0)}


def test_payment_risk(spark):
    customers = [customer(1), customer(2, subscription_status="past_due"), customer(3)]
    twice = failed(1, "2026-06-01 10:00:00", invoice_amount=40.0)
    events = [twice, twice, event(1, "payment_recovered", created_at=ts("2026-06-01 10:00:00")),
              failed(3, "2026-06-01 10:00:00"), event(3, "renewal", created_at=ts("2026-06-02 10:00:00"))]
    rows = {r.company_id: tuple(r)[1:] for r in followup.payment_risk_accounts(lifecycle(spark, customers, events)).collect()}
    assert rows == {1: (False, 1, ts("2026-06-01 10:00:00"), 29, 40.0, None), 2: (True, 0, None, None, 0.0, None)}


def test_annual_invoices_are_recognised_over_twelve_months(spark):
    annual = paid(1, "2023-05-10", invoice_amount=120.0, billing_period="annual")
    events = [annual, annual, paid(2, "2023-07-31", invoice_amount=7.0), paid(3, "2023-07-31", invoice_amount=5.0, payment_status="failed")]
    rows = {r.month: tuple(r)[1:] for r in followup.recognised_revenue_monthly(lifecycle(spark, (), events)).collect()}
    assert len(rows) == 36
    assert rows[d("2023-07-01")] == (7.0, 17.0, 90.0)
    assert rows[d("2024-04-01")] == (0.0, 10.0, 0.0)
    assert rows[d("2024-05-01")] == (0.0, 0.0, 0.0)


def test_reconciliation_names_the_reason(spark):
    customers = [customer(1), customer(2), customer(3, subscription_status="voluntary_churn"), customer(5)]
    events = [paid(1, "2025-01-01"), paid(1, "2026-01-01", 120.0, "renewal"), paid(2, "2025-01-01"), churn(2, "2025-05-01"),
              paid(3, "2025-01-01"), paid(4, "2025-01-01"), paid(4, "2026-01-01", 90.0, "renewal"), paid(5, "2025-01-01")]
    rows = {r.company_id: (r.difference, r.reason) for r in followup.mrr_reconciliation(lifecycle(spark, customers, events)).collect()}
    assert {i: rows[i] for i in (1, 2, 3)} == {1: (20.0, "level"), 2: (100.0, "only_snapshot"), 3: (-100.0, "only_history")}
    assert rows.get(4, (None, "unknown_company"))[1] == "unknown_company" and 5 not in rows
