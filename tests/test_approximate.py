"""Approximate analytics against exact values and their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from seatwise import Lifecycle
from seatwise.plans import usage


def test_credit_quantiles_rank_error(spark, sf_mid):
    lc = Lifecycle.from_dir(spark, sf_mid)
    est = {r.usage_category: r for r in usage.approx_credit_quantiles(lc).collect()}
    kept = lc.kept_usage.where(F.col("credit_amount").isNotNull())
    for cat, r in est.items():
        values = sorted(x[0] for x in kept.where(F.col("usage_category").eqNullSafe(F.lit(cat)))
                        .select("credit_amount").collect())
        n = len(values)
        assert r.events == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and any(abs(p / n - q) <= 0.01 + 1e-12 for p in positions), (cat, q, v)


def test_daily_active_companies_bound(spark, sf_mid):
    lc = Lifecycle.from_dir(spark, sf_mid)
    est = {r.usage_date: r.active_companies_estimate for r in usage.approx_daily_active_companies(lc).collect()}
    exact = {
        r.d: r.n for r in lc.kept_usage.where(F.col("usage_at").isNotNull())
        .groupBy(F.to_date("usage_at").alias("d")).agg(F.count_distinct("company_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert (est[day] == 0) == (n == 0)
        assert abs(est[day] - n) <= 0.05 * n
