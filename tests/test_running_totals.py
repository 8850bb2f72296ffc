"""Company totals carried on from reporting date to reporting date."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.rows import d, lifecycle


def test_running_totals_add_each_day_to_every_date_that_it_counts_towards(spark):
    dates = [d("2026-01-31"), d("2026-02-28"), d("2026-03-31")]
    days = spark.createDataFrame(
        [(1, d("2026-01-05"), 1, 7), (1, d("2026-03-01"), 2, 3), (1, d("2026-04-02"), 4, 9), (2, None, 8, 1)],
        "company_id long, usage_date date, rows long, users long",
    )
    models = lifecycle(spark)
    until = models._running_totals(days, dates, lambda m: F.col("usage_date") <= m, ["rows"], ["users"])
    assert sorted(map(tuple, until.collect())) == [(dates[0], 1, 1, 7), (dates[1], 1, 1, 7), (dates[2], 1, 3, 7)]
    since = models._running_totals(days, dates, lambda m: F.col("usage_date") >= m, ["rows"], ["users"], latest_first=True)
    assert sorted(map(tuple, since.collect())) == [(dates[0], 1, 6, 9), (dates[1], 1, 6, 9), (dates[2], 1, 4, 9)]
