"""Activation rules against counting trials rule by rule."""

from __future__ import annotations

import pytest

from seatwise import Lifecycle
from seatwise.plans.activation import activation_rule_search
from tests.rows import lifecycle


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_rules_equal_counting_each(spark, request, folder):
    lc = Lifecycle.from_dir(spark, request.getfixturevalue(folder))
    report = {r.company_id: r for r in lc.rpt_trial_activation.where("company_id IS NOT NULL").collect()}
    trials = [(r.trial_active_days or 0, r.trial_categories_touched or 0, r.ever_converted) for r in report.values()]
    buyers = sum(t[2] for t in trials)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in activation_rule_search(lc).collect()}
    assert set(found) == {(a, b) for a in range(1, max(t[0] for t in trials) + 1) for b in range(1, max(t[1] for t in trials) + 1)}
    for (days, categories), (activated, converted, rate, separation) in found.items():
        chosen = [t[2] for t in trials if t[0] >= days and t[1] >= categories]
        assert (activated, converted) == (len(chosen), sum(chosen))
        assert rate == (sum(chosen) / len(chosen) if chosen else None)
        others = len(trials) - buyers
        expected = sum(chosen) / buyers - (len(chosen) - sum(chosen)) / others if buyers and others else None
        assert separation == pytest.approx(expected)
    assert found[4, 3][0] == sum(bool(r.is_activated) for r in report.values())


def test_no_trials_give_no_rules(spark):
    assert activation_rule_search(lifecycle(spark)).isEmpty()
