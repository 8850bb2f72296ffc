"""Hand-built edge cases of the lifecycle rules (all rows are made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seatwise.functions.text import title_case
from seatwise.plans import quality
from tests.rows import customer, d, event, lifecycle, ts, usage


def test_title_case_and_blank_owner(spark):
    df = spark.createDataFrame([("  pRIVATE education ",), ("north-west",), (None,), ("a  b",), (" x y ",)], "v string")
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == ["Private Education", "North-west", None, "A  B", "X Y"]
    lc = lifecycle(spark, customers=[customer(1, customer_success_owner="  "), customer(2, customer_success_owner=None),
                                     customer(3, customer_success_owner=" pod-2 ")])
    rows = {r.company_id: r for r in lc.stg_customers.collect()}
    assert (rows[1].customer_success_owner, rows[1].has_cs_owner) == (None, False)
    assert (rows[2].customer_success_owner, rows[2].has_cs_owner) == (None, False)
    assert (rows[3].customer_success_owner, rows[3].has_cs_owner) == ("pod-2", True)


def test_currency_conversion(spark):
    lc = lifecycle(spark, events=[
        event(1, "renewal", monthly_recurring_revenue=100.0, currency=" eur "),
        event(2, "renewal", monthly_recurring_revenue=100.005, currency="USD"),
        event(3, "renewal", monthly_recurring_revenue=100.0, currency=None),
        event(4, "renewal", monthly_recurring_revenue=1.005 / 0.86, currency="EUR"),
    ])
    got = {r.company_id: r.monthly_recurring_revenue_gbp for r in lc.stg_subscription_events.collect()}
    assert got[1] == 86.0 and got[2] == 100.005 and got[3] == 100.0
    # Half away from zero on the double's actual value, as the scaled rounding does.
    assert got[4] == round((1.005 / 0.86) * 0.86 * 100) / 100


def test_duplicate_numbering(spark):
    same = ts("2026-02-01 10:00:30")
    lc = lifecycle(spark, usages=[
        usage(7, "2026-02-01 10:00:00", usage_id=2, usage_category=" cognitive", usage_subcategory="x", created_at=same),
        usage(7, "2026-02-01 10:00:00", usage_id=1, usage_category="COGNITIVE", usage_subcategory="y", created_at=same),
    ])
    rows = {r.usage_id: r for r in lc.stg_usage_events.collect()}
    assert rows[1].event_instance_number == 1 and not rows[1].is_probable_duplicate
    assert rows[2].event_instance_number == 2 and rows[2].is_probable_duplicate
    assert [r.usage_id for r in lc.fct_usage_events.collect()] == [1]


def test_trial_window_boundaries(spark):
    trial = event(5, "trial_start", created_at=ts("2026-01-05 14:00:00"), trial_end_date=d("2026-01-11"))
    ups = [usage(5, t) for t in ("2026-01-05 09:00:00", "2026-01-11 23:59:59", "2026-01-12 00:00:00",
                                 "2026-01-12 00:00:01")]
    lc = lifecycle(spark, customers=[customer(5, subscription_status="trial")], events=[trial], usages=ups)
    assert lc.int_trial_usage.first().trial_usage_events == 3
    assert lc.rpt_trial_activation.first().trial_usage_events == 2
    flagged = [r.usage_at for r in lc.fct_usage_events.where("is_post_trial_unconverted_usage").collect()]
    assert flagged == [ts("2026-01-12 00:00:01")]


def test_activation_rules(spark):
    trials = [event(c, "trial_start", created_at=ts("2026-01-05 08:00:00"), trial_end_date=d("2026-01-11"))
              for c in (1, 2, 3)]
    cats = ["Cognitive", "Theoretical", "Technical", "Cognitive"]
    u2 = [usage(2, f"2026-01-0{5 + i} 10:00:00", usage_category=cats[i]) for i in range(4)]
    u3 = [usage(3, f"2026-01-0{5 + i} 10:00:00", usage_category=cats[i]) for i in range(3)]
    lc = lifecycle(spark, customers=[customer(c) for c in (1, 2, 3)], events=trials, usages=u2 + u3)
    r = {x.company_id: x for x in lc.rpt_trial_activation.collect()}
    assert (r[1].trial_usage_events, r[1].trial_usage_band, r[1].is_activated) == (0, "0", False)
    assert r[1].trial_credits == 0.0 and r[1].trial_categories_touched == 0
    assert r[2].is_activated and r[2].trial_usage_band == "4-6"
    assert not r[3].is_activated


def _churned_company(spark, reactivated: bool):
    evs = [
        event(9, "converted", subscription_start_date=d("2026-01-31"), monthly_recurring_revenue=100.0,
              created_at=ts("2026-01-31 09:00:00")),
        event(9, "cancellation_scheduled", created_at=ts("2026-03-20 09:00:00")),
        event(9, "voluntary_churn", sub_end_date=d("2026-04-15"), monthly_recurring_revenue=100.0,
              created_at=ts("2026-04-15 09:00:00")),
    ]
    status = "voluntary_churn"
    if reactivated:
        evs.append(event(9, "reactivation", subscription_start_date=d("2026-05-10"), monthly_recurring_revenue=120.0,
                         created_at=ts("2026-05-10 09:00:00")))
        status = "active"
    return lifecycle(spark, customers=[customer(9, subscription_status=status)], events=evs)


def test_churn_tenure_and_notice(spark):
    lc = _churned_company(spark, reactivated=False)
    dim = lc.dim_customers.first()
    assert dim.has_churned and dim.tenure_months_at_churn == 2.4 and dim.current_mrr == 0.0
    cs = lc.rpt_churn_signals.first()
    assert cs.months_subscribed == 4 and cs.days_cancellation_to_churn == 26 and cs.is_voluntary_churn


def test_reactivated_company(spark):
    lc = _churned_company(spark, reactivated=True)
    dim = lc.dim_customers.first()
    assert dim.has_churned is False and dim.tenure_months_at_churn is None and dim.current_mrr == 120.0
    cs = lc.rpt_churn_signals.first()
    assert cs.is_voluntary_churn is False and cs.months_subscribed == 4 and cs.days_cancellation_to_churn == 26


def test_month_end_mrr(spark):
    evs = [
        event(1, "converted", subscription_start_date=d("2026-01-31"), monthly_recurring_revenue=100.0),
        event(1, "renewal", subscription_start_date=d("2026-02-28"), monthly_recurring_revenue=110.0),
        event(1, "voluntary_churn", sub_end_date=d("2026-04-15")),
        event(2, "converted", subscription_start_date=d("2026-03-10"), monthly_recurring_revenue=250.0),
        event(2, "upgrade", subscription_start_date=d("2026-05-02"), monthly_recurring_revenue=400.0),
    ]
    lc = lifecycle(spark, events=evs)
    rows = lc.fct_mrr_monthly.collect()
    assert [r.mrr for r in rows] == [100.0, 100.0, 350.0, 250.0, 400.0, 400.0]
    assert [r.active_customers for r in rows] == [1, 1, 2, 1, 1, 1]
    assert rows[2].arpa == 175.0
    totals = lc.company_month_mrr.groupBy("month_end").agg(F.sum("mrr").alias("m")).orderBy("month_end").collect()
    assert [r.m for r in totals] == [r.mrr for r in rows]


def test_same_day_churn_and_reactivation(spark):
    evs = [
        event(1, "converted", subscription_start_date=d("2026-01-10"), monthly_recurring_revenue=100.0),
        event(1, "voluntary_churn", sub_end_date=d("2026-03-15")),
        event(1, "reactivation", subscription_start_date=d("2026-03-15"), monthly_recurring_revenue=120.0),
    ]
    march = [r for r in lifecycle(spark, events=evs).fct_mrr_monthly.collect() if r.month_end == d("2026-03-31")][0]
    assert (march.mrr, march.active_customers, march.arpa) == (0.0, 0, None)


def test_first_conversion_prefers_dated(spark):
    evs = [event(1, "converted", subscription_start_date=None, plan_name="Small"),
           event(1, "converted", subscription_start_date=d("2026-02-01"), plan_name="Medium")]
    assert lifecycle(spark, events=evs).int_conversions.first().first_paid_plan == "Medium"


def _live_converted(spark, seats=900, plan="Large", upgrades=0, usages=(), status="active"):
    evs = [event(1, "converted", subscription_start_date=d("2026-01-10"), monthly_recurring_revenue=100.0)]
    evs += [event(1, "upgrade", subscription_start_date=d("2026-02-01")) for _ in range(upgrades)]
    return lifecycle(spark, customers=[customer(1, current_seat_count=seats, current_plan_name=plan,
                                                subscription_status=status)], events=evs, usages=usages)


def test_thirty_day_window(spark):
    ups = [usage(1, t) for t in ("2026-05-31 23:59:59", "2026-06-01 00:00:00", "2026-06-30 23:59:59",
                                 "2026-07-01 00:00:00")]
    assert _live_converted(spark, usages=ups).rpt_expansion_candidates.first().events_30d == 2


def test_health_window_and_recency(spark):
    ups = [usage(1, t) for t in ("2025-12-31 23:59:59", "2026-01-01 00:00:00", "2026-07-02 12:00:00")]
    h = _live_converted(spark, usages=ups).rpt_customer_health.first()
    assert h.events_180d == 2 and h.days_since_last_usage == -2
    for day, flag in (("2026-05-01", False), ("2026-04-30", True)):
        h = _live_converted(spark, usages=[usage(1, f"{day} 10:00:00")]).rpt_customer_health.first()
        assert h.flag_no_recent_engagement is flag
    assert _live_converted(spark).rpt_customer_health.first().flag_no_recent_engagement is True


@pytest.mark.parametrize("seats,plan,upgrades,ready", [
    (900, "Large", 0, True), (899, "Large", 0, False), (900, "Large", 1, False), (900, "Bespoke", 0, False),
])
def test_expansion_readiness(spark, seats, plan, upgrades, ready):
    ups = [usage(1, f"2026-06-{day:02d} 10:0{i}:00") for day, i in ((10, 0), (10, 1), (11, 0), (12, 0), (12, 1))]
    r = _live_converted(spark, seats=seats, plan=plan, upgrades=upgrades, usages=ups).rpt_expansion_candidates.first()
    assert r.flag_expansion_ready is ready
    if plan == "Bespoke":
        assert r.plan_capacity_utilisation is None


@pytest.mark.parametrize("events,band", [(8, "2-3.9"), (7, "<2")])
def test_engagement_band(spark, events, band):
    evs = [event(1, "converted", subscription_start_date=d("2026-03-10"), monthly_recurring_revenue=100.0)]
    ups = [usage(1, f"2026-04-{i + 1:02d} 10:00:00") for i in range(events)]
    lc = lifecycle(spark, customers=[customer(1)], events=evs, usages=ups)
    assert lc.rpt_churn_signals.first().engagement_band == band


def test_live_unconverted_zero_seats(spark):
    lc = lifecycle(spark, customers=[customer(1, current_seat_count=0)])
    assert lc.rpt_expansion_candidates.count() == 0
    h = lc.rpt_customer_health.first()
    assert h.peak_user_utilisation_180d is None and h.flag_low_sustained_engagement is None


def test_repeated_trial_multiplies_rows(spark):
    trials = [event(1, "trial_start", created_at=ts("2026-01-05 08:00:00"), trial_end_date=d("2026-01-11"))
              for _ in range(2)]
    lc = lifecycle(spark, customers=[customer(1)], events=trials, usages=[usage(1, "2026-01-06 10:00:00")])
    assert lc.dim_customers.count() == 2 and lc.fct_usage_events.count() == 2
    unique = [r for r in quality.quality_report(lc).collect()
              if r.model == "dim_customers" and r.check_type == "unique"][0]
    assert unique.failures == 1 and not unique.passed


def test_two_currencies_warn(spark):
    evs = [event(1, "renewal", currency="GBP"), event(1, "renewal", currency=" eur")]
    r = quality.check_single_currency(lifecycle(spark, events=evs)).collect()
    assert [(x.company_id, x.currencies) for x in r] == [(1, 2)]
