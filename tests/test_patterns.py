"""Patterns in company histories against brute-force versions (all rows made up)."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np

from seatwise.plans import patterns, revenue
from tests.rows import d, event, lifecycle, ts, usage


def _cheapest(series, least=4):
    """The best cuts of all sets of cuts."""
    price = 3 * np.mean(np.diff(series) ** 2) / 2 * np.log(len(series))
    best = None
    for n in range(len(series) // least):
        for cuts in combinations(range(least, len(series) - least + 1), n):
            parts = np.split(series, cuts)
            if min(map(len, parts)) >= least:
                cost = sum(((part - part.mean()) ** 2).sum() for part in parts) + n * price
                if best is None or cost < best[0] - 1e-6:
                    best = cost, list(cuts)
    return best[1]


def test_level_changes_are_the_cheapest_cuts():
    rng = np.random.default_rng(6)
    for _ in range(40):
        levels = rng.integers(0, 12, size=4)
        series = np.repeat(levels, rng.integers(3, 7, size=4)) + rng.integers(0, 3, size=1) * rng.integers(0, 2, size=1)
        series = (series + rng.integers(0, 2, size=len(series))).astype(float)
        assert patterns.level_changes(series) == _cheapest(series), series
    assert patterns.level_changes(np.full(50, 3.0)) == [] == patterns.level_changes(np.arange(7.0))


def test_usage_drop_is_dated_by_its_week(spark):
    """Ten weeks with six uses, then one a week until the reporting date; steady and new companies give nothing."""
    start = d("2025-12-01")
    used = [usage(1, f"{start + dt.timedelta(weeks=week, days=k % 5)} 10:{k:02d}:00") for week in range(30) for k in range(6 if week < 10 else 1)]
    used += [usage(2, f"{start + dt.timedelta(weeks=week)} 10:00:00") for week in range(30)]
    used += [usage(3, "2026-06-30 10:00:00"), usage(None, "2026-01-01 10:00:00")]
    rows = patterns.usage_level_changes(lifecycle(spark, (), (), used)).collect()
    assert [tuple(r) for r in rows] == [(1, start + dt.timedelta(weeks=10), 6.0, 1.0)]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    used = []
    for _ in range(400):
        at = ts("2026-02-01 23:50:00") + dt.timedelta(seconds=rng.randrange(0, 6000, 50))
        used.append(usage(rng.choice([1, 1, 1, 2, None]), str(at), credit_amount=rng.choice([1.0, 1.5, 2.0, 2.25, None]),
                          usage_category=rng.choice(["Cognitive", None, " cognitive "]), user_count_in_event=rng.choice([3, None])))
    models = lifecycle(spark, (), (), used)
    kept = [r for r in models.kept_usage.collect() if None not in (r.company_id, r.usage_at, r.credit_amount)]
    expected = {}
    for a in kept:
        near = [b.usage_id for b in kept if b.usage_id != a.usage_id and (a.company_id, a.usage_category, a.user_count_in_event) == (b.company_id, b.usage_category, b.user_count_in_event)
                and abs((a.usage_at - b.usage_at).total_seconds()) <= 300 and abs(a.credit_amount - b.credit_amount) <= 1]
        if near:
            expected[a.usage_id] = (len(near), min(near))
    found = {r.usage_id: (r.near_duplicates, r.matched_usage_id) for r in patterns.usage_near_duplicates(models).collect()}
    assert found == expected and len(found) > 50


def _held(path, pattern):
    rest = iter(path)
    return all(kind in rest for kind in pattern)


def test_paths_equal_counts_of_all_patterns(spark):
    rng = random.Random(9)
    kinds = ["converted", "renewal", "upgrade", "payment_failed", "voluntary_churn", "delinquent_churn"]
    histories = {i: ["converted", *rng.choices(kinds, k=rng.randrange(0, 6))] for i in range(60)} | {60: ["renewal"], 61: ["upgrade"]}
    events = [event(i, kind, created_at=ts("2025-01-01 00:00:00") + dt.timedelta(days=k)) for i, path in histories.items() for k, kind in enumerate(path)]
    events += events[:5]  # rows delivered twice
    found = {(r.outcome, tuple(r.pattern)): (r.companies, r.share, r.share_others) for r in patterns.paths_to_churn_or_upgrade(lifecycle(spark, (), events)).collect()}
    expected = {}
    for outcome, ends in patterns.OUTCOMES.items():
        paths = {True: [], False: []}
        for path in histories.values():
            hit = next((k for k, kind in enumerate(path) if kind in ends), None)
            cut = [kind for k, kind in enumerate(path[:hit]) if k == 0 or kind != path[k - 1]]
            if hit is not None or "converted" in path:
                paths[hit is not None].append(cut)
        candidates = {tuple(path[i] for i in chosen) for path in paths[True] for n in range(1, len(path) + 1) for chosen in combinations(range(len(path)), n)}
        for pattern in candidates:
            n, others = (sum(_held(path, pattern) for path in paths[side]) for side in (True, False))
            if n >= 2 and 10 * n >= len(paths[True]):
                expected[outcome, pattern] = (n, n / len(paths[True]), others / len(paths[False]))
    assert found == expected and len(found) > 10


def test_competing_churn_by_hand(spark):
    """Four companies: one lost voluntarily in month 1, one for unpaid bills in month 2, two still there."""
    events = [event(i, "converted", subscription_start_date=d("2026-01-01"), created_at=ts("2026-01-01 09:00:00")) for i in range(1, 5)]
    events += [event(1, "voluntary_churn", sub_end_date=d("2026-02-05")), event(2, "delinquent_churn", sub_end_date=d("2026-03-05"))]
    models = lifecycle(spark, (), events)
    rows = {(r.month, r.churn_type): tuple(r)[2:] for r in revenue.churn_cumulative_incidence(models).collect()}
    survival = {r.month: r.survival for r in revenue.churn_survival_curve(models).collect()}
    assert len(rows) == 2 * len(survival) == 12
    assert rows[1, "voluntary_churn"] == (4, 1, 0.25) and rows[2, "delinquent_churn"] == (3, 1, 0.25) and rows[5, "voluntary_churn"] == (2, 0, 0.25)
    for month, left in survival.items():
        assert abs(left + sum(rows[month, kind][2] for kind in ("voluntary_churn", "delinquent_churn")) - 1) < 1e-12


def test_few_times_lie_near_two_stretches(spark):
    from pyspark.sql import functions as F

    from seatwise.plans.patterns import stretches_within

    near = spark.range(-1200, 1200).select("id", F.explode(stretches_within(F.col("id"), 300, 1200)).alias("stretch"))
    assert near.where("stretch = floor(id / 1200)").count() == 2400
    assert near.count() <= 1.6 * 2400
