"""As-of lookup against a daily table.

Spark has no as-of join. For lookup data keyed by a calendar date (exchange rates) the
lookup "latest row on or before day d" is turned into an equi-join: each row is expanded
over the days it stays current, up to a fixed horizon. The expanded table holds at most one
row per key and calendar day, so its size is bounded by the calendar span, not by the
volume of the facts that look it up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.text import upper_trim
from seatwise.operators.keyed import latest_per_key


def daily_rates(fx_rates: DataFrame, horizon: dt.date) -> DataFrame:
    """One row per currency and day from its first rate date to `horizon`: `currency`,
    `rate_day`, `rate_to_gbp`, the rate of the latest rate date on or before that day (the
    latest publication of that date wins)."""
    fx = fx_rates.select(
        upper_trim("currency").alias("currency"), "rate_date", "rate_to_gbp", "published_at"
    ).where(F.col("rate_date").isNotNull() & (F.col("rate_date") <= F.lit(horizon)))
    per_day = latest_per_key(fx, ["currency", "rate_date"], [F.col("published_at").desc_nulls_last()])
    nxt = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    spans = per_day.select(
        "currency", "rate_date", "rate_to_gbp",
        F.coalesce(F.date_sub(nxt, 1), F.lit(horizon)).alias("valid_to"),
    )
    return spans.select(
        "currency",
        F.explode(F.sequence(F.col("rate_date"), F.col("valid_to"))).alias("rate_day"),
        "rate_to_gbp",
    )
