"""Answers from stored summaries against exact ones (planted rows are made up)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from seatwise import Lifecycle, tables
from seatwise.plans import summaries
from tests.rows import event, lifecycle, ts, usage


def test_any_range_is_close_to_the_exact_count(spark, sf_small, tmp_path):
    found = tables.active_companies_by_range(spark, sf_small, str(tmp_path)).collect()
    rows = Lifecycle.from_dir(spark, sf_small).raw_usage.select("company_id", F.to_date("usage_datetime").alias("day")).distinct().collect()
    active = {}
    for row in rows:
        if row.company_id is not None and row.day is not None:
            active.setdefault(row.day, set()).add(row.company_id)
    assert len(found) == len(summaries.RANGES) * ((max(active) - min(active)).days + 1)
    for row in random.Random(1).sample(found, 300):
        exact = len(set().union(*(active.get(row.end_date - dt.timedelta(days=k), set()) for k in range(row.days))))
        assert abs(row.active_companies_estimate - exact) <= 0.05 * exact, row


def test_ranges_outside_the_data_are_empty(spark):
    used = [usage(1, "2026-01-05 10:00:00"), usage(2, "2026-01-09 10:00:00"), usage(None, "2026-01-06 10:00:00")]
    sketches = summaries.active_company_sketches(lifecycle(spark, (), (), used))
    asked = [(dt.date(2026, 1, 4), 5), (dt.date(2026, 1, 9), 30), (dt.date(2026, 1, 8), 3), (dt.date(2026, 1, 8), 4)]
    found = summaries.active_companies(sketches, spark.createDataFrame(asked, "end_date date, days int")).collect()
    assert {(r.end_date.day, r.days): round(r.active_companies_estimate, 3) for r in found} == {(4, 5): 0, (9, 30): 2, (8, 3): 0, (8, 4): 1}
    assert summaries.active_companies(sketches.limit(0), summaries.trailing_ranges(sketches.limit(0))).isEmpty()


def _distances(rows, name, months):
    """Exact distances between loads: of text shares, and of shares up to a number."""
    for before, month in zip(months, months[1:], strict=False):
        loads = [Counter(r[name] for r in rows if r["created_at"].month == m) for m in (before, month)]
        shares = [{value: n / load.total() for value, n in load.items()} for load in loads]
        values = sorted({*shares[0], *shares[1]}, key=lambda v: (v is not None, v))
        changes = [shares[1].get(v, 0) - shares[0].get(v, 0) for v in values]
        if any(isinstance(v, float | int) for v in values):
            changes = [sum(changes[: i + 1]) for i in range(len(changes))]
        yield month, max(map(abs, changes))


def test_planted_shifts_drift_and_reshuffled_loads_do_not(spark):
    rng = random.Random(4)
    used = []
    for month in (1, 2, 4, 5):
        for i in range(600):
            web = rng.random() < (0.9 if month == 4 else 0.5)
            credits = rng.choice([None, *(rng.randrange(1, 400) / 4 for _ in range(9))])
            used.append(usage(i, f"2026-{month:02d}-{1 + i % 28:02d} 10:00:00", source_system="web" if web else " IOS", user_count_in_event=rng.randrange(1, 9),
                              credit_amount=credits and credits + (30.0 if month == 5 else 0.0)))
    models = lifecycle(spark, (), [event(1, "converted", created_at=ts("2026-01-01 10:00:00"))], used)
    found = {(r.column_name, r.load_month.month): r for r in summaries.load_drift(*summaries.load_summaries(models)).collect()}
    assert len(found) == 6 * 3 and found["credit_amount", 4].previous_month.month == 2 and found["credit_amount", 4].rows == 600
    assert {key for key, row in found.items() if row.drifted} == {("source_system", 4), ("source_system", 5), ("credit_amount", 5)}
    for name in ("source_system", "credit_amount", "user_count_in_event", "usage_category"):
        for month, distance in _distances(used, name, (1, 2, 4, 5)):
            assert abs(found[name, month].distance - distance) <= 0.01, (name, month)
