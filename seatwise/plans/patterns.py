"""Patterns in the history of single companies.

* `usage_level_changes`: the weeks in which usage moved lastingly to another level.
* `usage_near_duplicates`: usage that repeats other usage with a slightly different time or amount.
* `paths_to_churn_or_upgrade`: the sequences of events that come before a first churn or upgrade.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.plans.lifecycle import Lifecycle


def level_changes(series: np.ndarray, least: int = 4) -> list[int]:
    """Where to cut a series into stretches of at least `least` values with levels of their own.

    The cuts minimise the squared differences from each stretch's mean, plus 3 v ln(n) for each cut,
    where v is half the mean squared difference of neighbouring values. Equal costs: fewer cuts.
    """
    n = len(series)
    if n < 2 * least:
        return []
    x = series.astype(float)
    sums, squares = (np.concatenate([[0.0], np.cumsum(values)]) for values in (x, x * x))
    price = 3 * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    slack = 1e-9 * (1 + squares[-1])
    cost, cuts, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = -price  # the first stretch needs no cut
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        total = cost[starts] + price + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        good = np.flatnonzero(total <= total.min() + slack)
        start = good[np.argmin(cuts[good] + (good > 0))]
        cost[end], cuts[end], last[end] = total[start], cuts[start] + (start > 0), start
    found, at = [], last[n]
    while at > 0:
        found.append(int(at))
        at = last[at]
    return found[::-1]


def usage_level_changes(lc: Lifecycle) -> DataFrame:
    """Each lasting change in a company's weekly usage, with the means before and after it.

    Usage is counted by company and week before it reaches Python, so a task holds a company's weeks.
    """
    after_last = lc.config.as_of_date + dt.timedelta(days=1)
    end = after_last - dt.timedelta(days=after_last.weekday())  # the Monday after the last whole week
    week = F.to_date(F.date_trunc("week", F.to_date("usage_at")))
    used = lc.kept_usage_keys.where("company_id IS NOT NULL AND usage_at IS NOT NULL").groupBy("company_id", week.alias("week")).agg(F.count("*").alias("events"))

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["week"].min()
        place = [(week - first).days // 7 for week in rows["week"]]
        series = np.zeros((end - first).days // 7)
        series[place] = rows["events"]
        cuts = level_changes(series)
        means = [part.mean() for part in np.split(series, cuts)]
        return pd.DataFrame({
            "company_id": [rows["company_id"].iloc[0]] * len(cuts), "changed_on": pd.Series([first + dt.timedelta(weeks=cut) for cut in cuts], dtype=object),
            "mean_before": means[:-1], "mean_after": means[1:],
        })

    schema = "company_id long, changed_on date, mean_before double, mean_after double"
    return used.where(F.col("week") < F.lit(end)).groupBy("company_id").applyInPandas(changes, schema)


def stretches_within(second: Column, seconds: int, length: int) -> Column:
    """The stretches of `length` seconds that lie at most `seconds` from a time: one, or two near an end."""
    return F.sequence(F.floor((second - seconds) / length), F.floor((second + seconds) / length))


def usage_near_duplicates(lc: Lifecycle, seconds: int = 300, credits: float = 1.0) -> DataFrame:
    """Kept usage that matches other usage of the company within some seconds and credits.

    Category and user count must agree. Rows meet in stretches of time, each row in its own and, near
    an end, in its neighbour's, so the work grows with the usage, also where one company has most of it.
    """
    rows = lc.kept_usage.where("company_id IS NOT NULL AND usage_at IS NOT NULL AND credit_amount IS NOT NULL")
    columns = ["usage_id", "company_id", "usage_at", "credit_amount", "usage_category", "user_count_in_event"]
    second = F.datediff(F.to_date("usage_at"), F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour("usage_at") * 3600 + F.minute("usage_at") * 60 + F.second("usage_at")
    rows = rows.select(*columns, second.alias("second"))
    length = 4 * seconds
    others = rows.select(
        *(F.col(name).alias(f"o_{name}") for name in columns),
        F.explode(stretches_within(F.col("second"), seconds, length)).alias("o_stretch"),
    )
    rows = rows.select(*columns, F.floor(F.col("second") / length).alias("stretch"))
    apart = F.expr(f"INTERVAL '{seconds}' SECOND")
    near = (F.col("o_usage_at") >= F.col("usage_at") - apart) & (F.col("o_usage_at") <= F.col("usage_at") + apart) & (F.abs(F.col("credit_amount") - F.col("o_credit_amount")) <= credits)
    # Of rows with all of these equal, one is kept, so a row meets itself where nothing differs.
    itself = (F.col("usage_at") == F.col("o_usage_at")) & (F.col("credit_amount") == F.col("o_credit_amount"))
    same = (
        (F.col("company_id") == F.col("o_company_id")) & (F.col("stretch") == F.col("o_stretch"))
        & F.col("usage_category").eqNullSafe(F.col("o_usage_category")) & F.col("user_count_in_event").eqNullSafe(F.col("o_user_count_in_event"))
    )
    return rows.join(others, same & near & ~itself).groupBy(*columns).agg(F.count("*").alias("near_duplicates"), F.min("o_usage_id").alias("matched_usage_id"))


OUTCOMES = {"churn": ("voluntary_churn", "delinquent_churn"), "upgrade": ("upgrade",)}


def _holds(path: Column, pattern: Column) -> Column:
    """Whether `path` has the elements of `pattern` in their order, with gaps allowed."""
    met = F.aggregate(path, F.lit(0), lambda n, kind: n + (F.get(pattern, n).eqNullSafe(kind)).cast("int"))
    return met == F.size(pattern)


def event_paths(lc: Lifecycle) -> DataFrame:
    """company_id and types, its event types in the order in which they were recorded."""
    rows = lc.stg_subscription_events.where("company_id IS NOT NULL AND event_type IS NOT NULL AND created_at IS NOT NULL")
    once = rows.groupBy("company_id", "subscription_event_id", "event_type").agg(F.min("created_at").alias("created_at"))
    ordered = F.array_sort(F.collect_list(F.struct("created_at", "subscription_event_id", "event_type")))
    return once.groupBy("company_id").agg(ordered.getField("event_type").alias("types"))


def paths_to_churn_or_upgrade(lc: Lifecycle, least_share: float = 0.1, least_companies: int = 2) -> DataFrame:
    """Frequent event sequences before a company's first churn or first upgrade.

    Returns outcome, pattern, companies and share of those with the outcome whose path holds the
    pattern, and share_others, the same share of converted companies without the outcome.
    """
    found = []
    for outcome, kinds in OUTCOMES.items():
        places = [F.array_position("types", kind) for kind in kinds]
        firsts = [F.when(place > 0, place) for place in places]
        paths = event_paths(lc).withColumn("hit", F.coalesce(F.least(*firsts) if len(firsts) > 1 else firsts[0], F.lit(0)))
        before = F.when(F.col("hit") > 0, F.slice("types", F.lit(1), F.col("hit").cast("int") - 1)).otherwise(F.col("types"))
        paths = paths.withColumn("before", before).withColumn("path", F.filter("before", lambda kind, i: (i == 0) | (kind != F.get(F.col("before"), i - 1))))
        ended = paths.where("hit > 0").select(F.transform("path", lambda kind: F.array(kind)).alias("sequence"), F.size("path").alias("n")).cache()
        companies, longest = ended.agg(F.count("*"), F.max("n")).first()
        if not companies:
            continue
        search = PrefixSpan(minSupport=max(0.0, least_share - 1e-9), maxPatternLength=max(1, longest), sequenceCol="sequence")
        frequent = search.findFrequentSequentialPatterns(ended.select("sequence")).select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("companies"))
        frequent = frequent.where((F.col("companies") >= least_companies) & (F.col("companies") >= least_share * companies - 1e-9))
        ended.unpersist()
        others = paths.where("hit = 0 AND array_contains(types, 'converted')").groupBy("path").agg(F.count("*").alias("n"))
        total = others.agg(F.sum("n")).first()[0]
        # A path can only hold patterns that begin with one of its types.
        begun = others.withColumn("first", F.explode(F.array_distinct("path"))).join(frequent.withColumn("first", F.get("pattern", F.lit(0))), "first")
        held = begun.where(_holds(F.col("path"), F.col("pattern"))).groupBy("pattern").agg(F.sum("n").alias("others"))
        found.append(frequent.join(held, "pattern", "left").select(
            F.lit(outcome).alias("outcome"), "pattern", "companies", (F.col("companies") / companies).alias("share"),
            (F.coalesce("others", F.lit(0)) / F.lit(total)).cast("double").alias("share_others"),
        ))
    if not found:
        return lc.spark.createDataFrame([], "outcome string, pattern array<string>, companies long, share double, share_others double")
    return found[0] if len(found) == 1 else found[0].union(found[1])
