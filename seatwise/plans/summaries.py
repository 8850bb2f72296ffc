"""Questions answered from small stored summaries instead of the usage and event rows.

* Active companies: one HyperLogLog sketch of the companies for each usage date. Sketches merge, and
  counting a company twice changes nothing, so any range of dates is covered by two overlapping
  stretches of 1, 2, 4, ... dates.
* Drift between loads: for each monthly load, the counts of every text value and a quantile sketch
  of every number. Two loads are compared by their largest difference in shares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.dates import month_start_date
from seatwise.plans.lifecycle import Lifecycle

#: 2**14 registers: a standard error of 0.8%.
SKETCH_BITS = 14
RANGES = (7, 30, 90, 365)


def active_company_sketches(lc: Lifecycle) -> DataFrame:
    """usage_date and a sketch of the companies active on it; probable duplicates make no difference."""
    days = lc.raw_usage.select("company_id", F.to_date("usage_datetime").alias("usage_date")).where("company_id IS NOT NULL AND usage_date IS NOT NULL")
    return days.groupBy("usage_date").agg(F.hll_sketch_agg("company_id", F.lit(SKETCH_BITS)).alias("companies"))


def _either(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_companies(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """`ranges` (end_date, days) with active_companies_estimate, 0 where no company was active.

    The calendar from the first to the last stored date is all that one task holds.
    """
    bounds = sketches.agg(F.min("usage_date").alias("first"), F.max("usage_date").alias("last")).where("first IS NOT NULL")
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("usage_date")).join(sketches, "usage_date", "left")
    longest = ranges.agg(F.max("days")).first()[0] or 1
    order = Window.orderBy("usage_date")
    calendar = calendar.withColumn("from_1", F.col("companies"))
    powers = range(longest.bit_length())
    for power in powers[1:]:
        half = f"from_{2 ** (power - 1)}"
        calendar = calendar.withColumn(f"from_{2 ** power}", _either(F.col(half), F.lead(half, 2 ** (power - 1)).over(order)))
    stretches = calendar.select("usage_date", F.explode(F.array(*(F.struct(F.lit(p).alias("power"), F.col(f"from_{2 ** p}").alias("sketch")) for p in powers))).alias("of"))
    stretches = stretches.select("usage_date", "of.*").where("sketch IS NOT NULL")
    # A range that starts before the first date starts there instead.
    asked = ranges.distinct().crossJoin(F.broadcast(bounds))
    start = F.greatest(F.date_sub("end_date", F.col("days") - 1), F.col("first"))
    asked = asked.withColumn("start", start).withColumn("power", F.floor(F.log2(F.datediff("end_date", "start") + 1) + 1e-9).cast("int"))
    ends = F.array("start", F.date_add("end_date", 1 - F.pow(F.lit(2), F.col("power")).cast("int")))
    both = asked.where("end_date >= start").select("end_date", "days", "power", F.explode(ends).alias("usage_date"))
    found = both.join(stretches, ["usage_date", "power"]).groupBy("end_date", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("n"))
    return ranges.distinct().join(found, ["end_date", "days"], "left").select("end_date", "days", F.coalesce("n", F.lit(0.0)).alias("active_companies_estimate"))


def trailing_ranges(sketches: DataFrame, lengths: tuple[int, ...] = RANGES) -> DataFrame:
    """The ranges of `lengths` days that end on each date from the first to the last stored one."""
    span = sketches.agg(F.min("usage_date").alias("first"), F.max("usage_date").alias("last")).where("first IS NOT NULL")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("end_date"))
    return dates.select("end_date", F.explode(F.array(*map(F.lit, lengths))).alias("days"))


#: Columns compared between loads, by staging model: texts and numbers.
WATCHED = {
    "stg_subscription_events": (
        ("event_type", "plan_name", "billing_period", "currency", "payment_status"),
        ("seat_count", "monthly_recurring_revenue_gbp", "invoice_amount_gbp"),
    ),
    "stg_usage_events": (("usage_category", "usage_subcategory", "source_system"), ("credit_amount", "user_count_in_event", "seat_count_at_time")),
}
#: Size of a quantile sketch; its ranks are off by about 0.1%.
QUANTILE_SKETCH = 3000
#: Numbers are compared by so many quantiles of each load.
STEPS = 400
_LOAD = ["table_name", "column_name", "load_month"]


def load_summaries(lc: Lifecycle) -> tuple[DataFrame, DataFrame]:
    """Summaries of all monthly loads: rows of each text value, and sketches of the numbers.

    A load is the rows recorded in one month. Both tables have table_name, column_name and load_month.
    """
    texts, numbers = [], []
    for table, (text_columns, number_columns) in WATCHED.items():
        rows = (lc.usage_cleaned if table == "stg_usage_events" else lc.stg_subscription_events).where("created_at IS NOT NULL")
        rows = rows.withColumn("load_month", month_start_date("created_at")).withColumn("table_name", F.lit(table))
        for columns, kind, found in ((text_columns, "string", texts), (number_columns, "double", numbers)):
            each = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).cast(kind).alias("value")) for name in columns))
            found.append(rows.select("table_name", "load_month", F.inline(each)))
    values = reduce(DataFrame.union, texts).groupBy(*_LOAD, "value").agg(F.count("*").alias("rows"))
    sketches = reduce(DataFrame.union, numbers).groupBy(*_LOAD).agg(
        F.count("*").alias("rows"), F.count("value").alias("filled"), F.kll_sketch_agg_double("value", F.lit(QUANTILE_SKETCH)).alias("sketch")
    )
    return values, sketches


def _changes(shares: DataFrame, sizes: DataFrame) -> DataFrame:
    """For each load but a column's first, how much the share of each value rose since the load before."""
    column = ["table_name", "column_name"]
    order = Window.partitionBy(*column).orderBy("load_month")
    pairs = sizes.withColumns({"previous_month": F.lag("load_month").over(order), "before": F.lag("rows").over(order)}).where("previous_month IS NOT NULL")
    pair = [*_LOAD, "previous_month", "rows", "before"]
    now = pairs.join(shares, _LOAD).select(*pair, "value", "share")
    then = pairs.join(shares.withColumnRenamed("load_month", "previous_month"), [*column, "previous_month"]).select(*pair, "value", -F.col("share"))
    return now.union(then).groupBy(*pair, "value").agg(F.sum("share").alias("change"))


def load_drift(values: DataFrame, sketches: DataFrame) -> DataFrame:
    """Each load beside the one before it, from their summaries alone.

    `distance` is the largest difference in the share of one text value, or in the share of rows up
    to any number, null being lowest. A load has drifted if that is over 0.1 and more than chance
    brings about between loads of these sizes.
    """
    sizes = values.groupBy(*_LOAD).agg(F.sum("rows").alias("rows"))
    shares = values.withColumnRenamed("rows", "n").join(sizes, _LOAD).select(*_LOAD, "value", (F.col("n") / F.col("rows")).alias("share"))
    pair = [*_LOAD, "previous_month", "rows", "before"]
    of_texts = _changes(shares, sizes).groupBy(*pair).agg(F.max(F.abs("change")).alias("distance"))

    # Each of the evenly spread quantiles stands for an equal share of the numbers.
    steps = F.array(*(F.lit((i + 0.5) / STEPS) for i in range(STEPS)))
    filled = F.col("filled") / F.col("rows")
    points = sketches.where("filled > 0").select(*_LOAD, F.explode(F.kll_sketch_get_quantile_double("sketch", steps)).alias("value"), (filled / STEPS).alias("share"))
    nulls = sketches.select(*_LOAD, F.lit(None).cast("double").alias("value"), (1 - filled).alias("share"))
    up_to = Window.partitionBy(*pair).orderBy(F.col("value").asc_nulls_first())
    changes = _changes(points.groupBy(*_LOAD, "value").agg(F.sum("share").alias("share")).union(nulls), sketches.select(*_LOAD, "rows"))
    of_numbers = changes.withColumn("change", F.sum("change").over(up_to)).groupBy(*pair).agg(F.max(F.abs("change")).alias("distance"))
    chance = 1.63 * F.sqrt(1 / F.col("rows") + 1 / F.col("before"))
    return of_texts.unionByName(of_numbers).select(
        *_LOAD, "previous_month", "rows", "distance", ((F.col("distance") > 0.1) & (F.col("distance") > chance)).alias("drifted")
    )
