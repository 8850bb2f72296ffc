"""Usage queries and profiles on small extracts with results worked out by hand (all rows made up)."""

from __future__ import annotations

import datetime as dt

from seatwise.plans import quality
from seatwise.plans import usage as analytics
from tests.rows import customer, d, event, lifecycle, ts, usage


def _found(spark, query, usages, **kw):
    return {tuple(r) for r in query(lifecycle(spark, (), (), usages), **kw).collect()}


def test_trailing_activity_fills_quiet_days(spark):
    used = [usage(1, f"2026-01-{at}") for at in ("01 09:00:00", "01 10:00:00", "08 09:00:00")]
    rows = {r[1]: r[2:] for r in _found(spark, analytics.rolling_activity_daily, used)}
    assert len(rows) == 8
    # Events in 7 and 30 days, active days, credits.
    assert rows[d("2026-01-07")] == (2, 2, 1, 2.0) and rows[d("2026-01-08")] == (1, 3, 2, 3.0)


def test_anomalies_need_a_baseline_and_enough_events(spark):
    def on(company_id, day, n):
        at = dt.datetime(2026, 1, 1, 9) + dt.timedelta(days=day)
        return [usage(company_id, str(at + dt.timedelta(minutes=i))) for i in range(n)]

    # The first company's spike comes after 28 days, the second's a day too early, the third's has 9 events.
    used = [u for c, spike, n in ((1, 28, 10), (2, 27, 10), (3, 28, 9)) for day in range(spike) for u in on(c, day, 1)]
    used += on(1, 28, 10) + on(2, 27, 10) + on(3, 28, 9)
    assert _found(spark, analytics.usage_anomaly_days, used) == {(1, d("2026-01-29"), 10, 1.0, 0.0)}


def test_top_companies_keep_ties_at_the_cut(spark):
    used = [usage(c, "2026-01-05 09:00:00", credit_amount=x) for c, x in ((1, 5.0), (2, 3.0), (3, 3.0), (4, 1.0), (5, None))]
    january = d("2026-01-01")
    assert _found(spark, analytics.top_companies_by_credits, used, k=2) == {(january, 1, 1, 5.0), (january, 2, 2, 3.0), (january, 2, 3, 3.0)}


def test_monthly_figures_leave_probable_duplicates_out(spark):
    used = [usage(1, "2026-01-31 23:59:59"), usage(1, "2026-01-31 23:59:59", usage_category=" cognitive"),
            usage(2, "2026-01-02 09:00:00", credit_amount=3.0, usage_category="Technical"), usage(2, "2026-02-01 00:00:00")]
    january, february = d("2026-01-01"), d("2026-02-01")
    assert _found(spark, analytics.monthly_active_companies, used) == {(january, 2, 2, 4.0), (february, 1, 1, 1.0)}
    assert _found(spark, analytics.usage_category_mix, used) == {
        (january, "Cognitive", 1, 1.0, 0.25), (january, "Technical", 1, 3.0, 0.75), (february, "Cognitive", 1, 1.0, 1.0),
    }


def test_utilisation_takes_the_months_peaks(spark):
    used = [usage(1, "2026-01-02 09:00:00", user_count_in_event=2, seat_count_at_time=9),
            usage(1, "2026-01-03 09:00:00", user_count_in_event=3, seat_count_at_time=6), usage(2, "2026-01-03 09:00:00", seat_count_at_time=0)]
    assert _found(spark, analytics.seat_utilisation_monthly, used) == {(1, d("2026-01-01"), 3, 9, 0.333), (2, d("2026-01-01"), 3, 0, None)}


def test_terms_in_both_spellings(spark):
    periods = ("2025/26 Spring", " ay2025-26 SP ", "AY2025-26 AU", "Easter", None)
    used = [usage(i % 2, f"2026-01-0{i + 1} 09:00:00", academic_period=p) for i, p in enumerate(periods)]
    assert _found(spark, analytics.academic_term_usage, used) == {("2025/26 Spring", 2, 2, 2.0), ("2025/26 Autumn", 1, 1, 1.0), (None, 2, 2, 2.0)}


def test_lateness_falls_into_the_bucket_above_its_bound(spark):
    seconds = (-1, 0, 3599, 3600, 86400, 7 * 86400, 30 * 86400)
    at = ts("2026-03-28 12:00:00")
    used = [usage(1, str(at), created_at=at + dt.timedelta(seconds=s)) for s in seconds] + [usage(1, str(at), created_at=None)]
    assert _found(spark, quality.late_arrival_profile, used) == {
        ("negative", 1, 0.125, -1), ("under_1h", 2, 0.25, 3599), ("1h_to_1d", 1, 0.125, 3600), ("1d_to_7d", 1, 0.125, 86400),
        ("7d_to_30d", 1, 0.125, 7 * 86400), ("over_30d", 1, 0.125, 30 * 86400), ("unknown", 1, 0.125, None),
    }


def test_spellings_fold_to_one_cleaned_value(spark):
    lc = lifecycle(spark, [customer(1), customer(2, industry=" school"), customer(3, industry="SCHOOL"), customer(4), customer(5, industry=None)])
    found = {tuple(r)[2:] for r in quality.category_spelling_profile(lc).where("column_name = 'industry'").collect()}
    assert found == {("School", 3, 4), (None, 0, 1)}


def test_quarantined_events_name_the_first_rule_they_break(spark):
    good = event(1, "renewal")
    events = [good, good, event(None, "nonsense"), event(9, "nonsense"), event(1, "nonsense"), event(1, "Renewal "), event(1, "renewal", currency="usd")]
    found = quality.event_quarantine(lifecycle(spark, [customer(1)], events)).select("company_id", "reason").collect()
    assert sorted((r.company_id or 0, r.reason) for r in found) == [
        (0, "null_company"), (1, "bad_currency"), (1, "bad_event_type"), (1, "repeated_row"), (9, "unknown_company"),
    ]
