"""Revenue queries on small extracts with results worked out by hand (all rows made up)."""

from __future__ import annotations

from seatwise.plans import revenue
from tests.rows import customer, d, event, lifecycle, ts, usage
from tests.test_followup import churn, paid


def test_mrr_movements_name_each_change(spark):
    events = [paid(1, "2025-01-10"), paid(1, "2025-02-10", 150.0, "upgrade"), paid(1, "2025-03-10", 120.0, "downgrade"),
              churn(1, "2025-04-10"), paid(1, "2025-06-10", 90.0, "reactivation")]
    rows = {r.month_end: tuple(r)[1:] for r in revenue.mrr_movements(lifecycle(spark, (), events)).collect()}
    # Opening, new, reactivated, expansion, contraction, churned, closing.
    assert rows[d("2024-12-31")] == (0, 0, 0, 0, 0, 0, 0)
    assert rows[d("2025-01-31")] == (0, 100, 0, 0, 0, 0, 100)
    assert rows[d("2025-02-28")] == (100, 0, 0, 50, 0, 0, 150)
    assert rows[d("2025-03-31")] == (150, 0, 0, 0, 30, 0, 120)
    assert rows[d("2025-04-30")] == (120, 0, 0, 0, 0, 120, 0)
    assert rows[d("2025-06-30")] == (0, 0, 90, 0, 0, 0, 90)
    assert rows[d("2026-06-30")] == (90, 0, 0, 0, 0, 0, 90)


def test_cohorts_keep_companies_and_revenue(spark):
    events = [paid(1, "2026-04-05"), paid(1, "2026-05-05", 200.0, "upgrade"), paid(2, "2026-04-20"), churn(2, "2026-06-02")]
    rows = [tuple(r) for r in revenue.cohort_retention(lifecycle(spark, (), events)).collect()]
    april = d("2026-04-01")
    assert rows == [(april, 0, 2, 2, 1.0, 200.0, 1.0), (april, 1, 2, 2, 1.0, 300.0, 1.5), (april, 2, 2, 1, 0.5, 200.0, 1.0)]


def test_survival_allows_for_companies_seen_only_for_a_while(spark):
    # Seen for 29 days, lost after 39 days, seen for 90 days.
    events = [paid(1, "2026-06-01"), paid(2, "2026-04-01"), churn(2, "2026-05-10"), paid(3, "2026-04-01")]
    rows = [tuple(r) for r in revenue.churn_survival_curve(lifecycle(spark, (), events)).collect()]
    assert rows == [(0, 3, 0, 1, 1.0), (1, 2, 1, 0, 0.5), (2, 1, 0, 1, 0.5)]


def test_payment_delay_can_be_negative_and_needs_both_dates(spark):
    events = [paid(1, "2026-01-10", payment_date=d("2026-01-13")), paid(2, "2026-03-01", payment_date=d("2026-02-28")),
              paid(3, "2026-01-10"), event(4, "converted", payment_date=d("2026-01-13"))]
    found = revenue.payment_delay_days(lifecycle(spark, (), events)).collect()
    assert {r.company_id: r.payment_delay_days for r in found} == {1: 3, 2: -1}


def test_plan_changes_count_events_companies_and_pounds(spark):
    up = dict(kind="upgrade", previous_plan_name=" small")
    events = [paid(1, "2026-01-10", **up), paid(1, "2026-03-10", **up), paid(2, "2026-01-10", currency="eur", **up),
              event(2, "downgrade", previous_plan_name="Large", plan_name="SMALL"), paid(3, "2026-01-10", kind="renewal")]
    found = {tuple(r) for r in revenue.plan_transition_matrix(lifecycle(spark, (), events)).collect()}
    assert found == {("upgrade", "Small", "Large", 3, 2, 286.0), ("downgrade", "Large", "Small", 1, 1, None)}


def test_segments_and_total_of_current_revenue(spark):
    customers = [customer(1), customer(2, industry="library"), customer(3, region=None)]
    found = revenue.current_mrr_by_segment(lifecycle(spark, customers, [paid(1, "2026-01-10"), paid(3, "2026-01-10", 50.0)])).collect()
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in found if r.segment_type != "plan"}
    assert rows == {
        ("all", None): (2, 150.0, 75.0), ("industry", "School"): (2, 150.0, 75.0), ("industry", "Library"): (0, 0.0, None),
        ("region", "London"): (1, 100.0, 100.0), ("region", None): (1, 50.0, 50.0),
    }


def test_funnel_parts_activated_trials_from_the_others(spark):
    def trial(company_id):
        return event(company_id, "trial_start", trial_end_date=d("2026-01-11"), created_at=ts("2026-01-05 08:00:00"))

    kinds = ["Cognitive", "Theoretical", "Technical", "Technical"]
    active = [usage(1, f"2026-01-0{6 + i} 09:00:00", usage_category=kind) for i, kind in enumerate(kinds)]
    events = [*map(trial, (1, 2, 3)), paid(1, "2026-01-12"), paid(3, "2026-01-12")]
    customers = [customer(1), customer(2), customer(3)]
    found = revenue.trial_funnel_by_channel(lifecycle(spark, customers, events, [*active, usage(2, "2026-01-06 09:00:00")])).collect()
    # Trials, with usage, activated, converted, both; conversion with and without activation.
    assert [tuple(r)[1:] for r in found] == [(3, 2, 1, 2, 1, 1.0, 0.5)]


def test_rates_apply_whatever_the_spelling_of_their_currency(spark):
    rate = dict(rate_date=d("2026-01-02"), currency=" eur", quote_currency="GBP", rate_to_gbp=0.8, published_at=ts("2026-01-02 16:00:00"))
    found = revenue.mrr_monthly_dated_fx(lifecycle(spark, (), [paid(1, "2026-01-10", currency="EUR")], fx=[rate])).collect()
    assert {r.month_end: r.mrr for r in found}[d("2026-01-31")] == 80.0
    # Before the first rate there is no amount in pounds.
    early = revenue.mrr_monthly_dated_fx(lifecycle(spark, (), [paid(1, "2025-12-10", currency="EUR")], fx=[rate])).collect()
    assert not {r.month_end: r.mrr for r in early}[d("2025-12-31")]
