"""The usage fact kept current batch by batch."""

from __future__ import annotations

from seatwise.plans.build import MartStore
from seatwise.plans.incremental import IncrementalUsageLoad
from tests.rows import lifecycle, usage


def test_a_batch_looks_for_duplicates_once(spark, scratch_dir, monkeypatch):
    loader = IncrementalUsageLoad(spark, MartStore(spark, scratch_dir, database="seatwise_test_once"))
    plans, replace = [], loader.facts.replace

    def noted(rows, *args):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        replace(rows, *args)

    monkeypatch.setattr(loader.facts, "replace", noted)
    models = lifecycle(spark, usages=[usage(1, "2026-02-01 10:00:00"), usage(1, "2026-02-01 10:00:00")])
    loader.load(models.raw_usage, 0, models.raw_events)
    assert loader.fact().count() == 1
    assert "Window" not in plans[0]
