"""Snapshot upsert and validity-dated history (made-up snapshot rows)."""

from __future__ import annotations

import os

from seatwise.plans.build import MartStore
from seatwise.plans.history import SnapshotStore, customer_history_scd2
from seatwise.sources.schemas import CUSTOMER_DATA
from tests.rows import _rows, customer, ts


def _df(spark, rows):
    return spark.createDataFrame(_rows(CUSTOMER_DATA, rows), CUSTOMER_DATA)


def test_upsert_is_order_independent(spark, scratch_dir):
    a = [customer(1, subscription_status="trial", updated_at=ts("2026-01-01 00:00:00")),
         customer(2, subscription_status="active", updated_at=ts("2026-01-02 00:00:00"))]
    b = [customer(1, subscription_status=" ACTIVE ", updated_at=ts("2026-02-01 00:00:00")),
         customer(3, subscription_status="paused", updated_at=None)]
    results = []
    for i, order in enumerate(([a, b], [b, a], [a, b, b, a])):
        store = SnapshotStore(MartStore(spark, os.path.join(scratch_dir, f"s{i}"), database=f"snap{i}"))
        for extract in order:
            out = store.merge(_df(spark, extract))
        results.append(sorted((r.company_id, r.subscription_status) for r in out.collect()))
    assert results[0] == results[1] == results[2] == [(1, "active"), (2, "active"), (3, "paused")]


def test_scd2_ranges(spark):
    rows = [customer(1, subscription_status="trial", updated_at=ts("2026-01-01 00:00:00")),
            customer(1, subscription_status="active", updated_at=ts("2026-02-01 00:00:00")),
            customer(1, subscription_status="active", updated_at=ts("2026-02-01 00:00:00")),
            customer(1, subscription_status="paused", current_seat_count=5, updated_at=ts("2026-02-01 00:00:00")),
            customer(2, updated_at=None)]
    got = sorted((r.subscription_status, r.valid_from, r.valid_to, r.is_current)
                 for r in customer_history_scd2(_df(spark, rows)).collect())
    jan, feb = ts("2026-01-01 00:00:00"), ts("2026-02-01 00:00:00")
    assert got == [("active", feb, None, True), ("paused", feb, None, True), ("trial", jan, feb, False)]
