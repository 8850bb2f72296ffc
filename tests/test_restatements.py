"""MRR as known at each month end, on made-up events and against the report over what was recorded by then."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from seatwise import Lifecycle
from seatwise.plans.restatements import mrr_restatements
from tests.rows import d, lifecycle, ts
from tests.test_followup import churn, paid


def test_late_events_restate_earlier_months(spark):
    late = dict(paid(2, "2026-04-20", 50.0), created_at=ts("2026-05-31 23:59:59"))
    unseen = dict(paid(3, "2026-04-20", 70.0), created_at=None)
    rows = mrr_restatements(lifecycle(spark, (), [paid(1, "2026-04-05"), late, unseen, churn(1, "2026-06-30")])).collect()
    assert len(rows) == 36 * 37 // 2
    found = {(r.month_end.month, r.known_at.month): tuple(r)[2:] for r in rows if r.month_end >= d("2026-04-30")}
    assert found == {
        (4, 4): (100.0, 1, None), (4, 5): (150.0, 2, 50.0), (4, 6): (150.0, 2, 0.0),
        (5, 5): (150.0, 2, None), (5, 6): (150.0, 2, 0.0), (6, 6): (50.0, 1, None),
    }
    assert {tuple(r)[2:4] for r in rows if r.month_end < d("2026-04-30")} == {(0.0, 0)}


def test_equals_the_report_over_what_was_recorded_by_then(spark):
    rng = random.Random(5)
    events = []
    for _ in range(300):
        day = d("2026-01-01") + dt.timedelta(rng.randrange(200))
        change = churn(rng.randrange(9), str(day)) if rng.random() < 0.3 else paid(rng.choice([None, *range(8)]), str(day), rng.choice([None, 0.0, 10.5, 99.0]))
        change["created_at"] = rng.choice([None, *[ts(f"{day} 00:00:00") + dt.timedelta(rng.randrange(-40, 90)) for _ in range(9)]])
        events.append(change)
    lc = lifecycle(spark, (), events)
    found = {(r.month_end, r.known_at): (r.mrr, r.active_customers) for r in mrr_restatements(lc).collect()}
    for known_at in (d("2026-01-31"), d("2026-03-31"), d("2026-06-30")):
        known = lc.raw_events.where(F.to_date("created_at") <= F.lit(known_at))
        report = Lifecycle(spark, lc.raw_customers, known, lc.raw_usage).fct_mrr_monthly.collect()
        expected = {r.month_end: (round(r.mrr or 0.0, 2), r.active_customers) for r in report if r.month_end <= known_at}
        assert expected
        assert {m: v for (m, k), v in found.items() if k == known_at and v != (0.0, 0)} == {m: v for m, v in expected.items() if v != (0.0, 0)}
