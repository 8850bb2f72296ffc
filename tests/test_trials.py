"""The trial conversion model on made-up trials in which busy companies convert."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from seatwise.plans import trials
from tests.rows import d, event, lifecycle, ts, usage


def _trial(company_id, start, busy, converts_on=None):
    """A week's trial with usage on four days if `busy`; the day of conversion counts from the start."""
    at = ts(f"{start} 09:00:00")
    events = [event(company_id, "trial_start", created_at=at, trial_end_date=at.date() + dt.timedelta(days=6))]
    if converts_on is not None:
        events.append(event(company_id, "converted", created_at=at + dt.timedelta(days=converts_on), subscription_start_date=at.date()))
    usages = [usage(company_id, str(at + dt.timedelta(days=day, minutes=k))) for day in range(4) for k in range(5)] if busy else []
    return events, usages


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    events, usages = [], []
    for i in range(300):
        busy = i % 2 == 0
        converts = rng.randrange(5, 9) if rng.random() < (0.8 if busy else 0.1) else None
        for all_, new in zip((events, usages), _trial(i, str(d("2025-01-01") + dt.timedelta(days=i)), busy, converts), strict=True):
            all_ += new
    for i, busy in ((900, True), (901, False)):  # running at the reporting date
        for all_, new in zip((events, usages), _trial(i, "2026-06-26", busy), strict=True):
            all_ += new
    return events, usages


def test_busy_trials_score_higher_and_usage_helps_on_unseen_companies(spark, rows):
    scored = {r.company_id: r for r in trials.trial_conversion_model(lifecycle(spark, (), *rows)).collect()}
    assert set(scored) == {900, 901} and scored[900].trial_day == 4
    assert 0 < scored[901].conversion_probability < 0.35 < 0.6 < scored[900].conversion_probability < 1
    assert scored[900].holdout_log_loss < 0.95 * scored[900].base_log_loss


def test_features_hold_only_what_was_recorded_before_the_day(spark):
    events, _ = _trial(1, "2026-06-01", False, converts_on=3)
    late = usage(1, "2026-06-01 10:00:00", created_at=ts("2026-06-03 08:00:00"))
    used = [usage(1, "2026-06-01 11:00:00"), late, usage(1, "2026-05-30 11:00:00"), usage(1, "2026-06-02 11:00:00", usage_category="Technical")]
    days = {r.day: r for r in trials.trial_days(lifecycle(spark, (), events, used)).collect()}
    assert len(days) == trials.FOLLOWED_DAYS + 1 and days[0].converted_on == 3 and days[0].today == 29
    counts = {day: tuple(round(2.718281828459045 ** days[day][name] - 1) for name in trials.USAGE_FEATURES) for day in (0, 1, 2, 3, 9)}
    assert counts == {0: (0, 0, 0, 0), 1: (1, 1, 1, 1), 2: (2, 2, 2, 2), 3: (3, 2, 2, 3), 9: (3, 2, 2, 0)}
