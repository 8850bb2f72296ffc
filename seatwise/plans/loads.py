"""Stored marts brought up to date load by load.

A load of the raw extracts is kept as it arrives. Only companies with rows in the load can change, so
the marts are computed anew for these companies, from all their rows so far, and take the place of
their stored rows; other companies' rows are carried over as they are. Month-end MRR, which sums up all
companies, is computed from all events. A load counts as applied once all marts are stored: after a
stop, applying it again ends with the same tables, and an applied load is never applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.config import LifecycleConfig
from seatwise.plans.build import MartStore, store_usage_days
from seatwise.plans.lifecycle import MART_NAMES, Lifecycle
from seatwise.plans.parts import PartTable
from seatwise.sources.schemas import CUSTOMER_DATA, SUBSCRIPTION_EVENTS, USAGE_DATA

EXTRACTS = {"customer_data": CUSTOMER_DATA, "subscription_events": SUBSCRIPTION_EVENTS, "usage_data": USAGE_DATA}
#: Marts whose rows sum up all companies.
TOTALS = ("fct_mrr_monthly",)
CHANGES_SCHEMA = "mart_name string, rows_before bigint, rows_after bigint, removed bigint, added bigint"


def _of_companies(rows: DataFrame, companies: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of `companies`, or with `left_anti` all others; a null company is one of its own."""
    return rows.join(companies, rows["company_id"].eqNullSafe(companies["changed_id"]), how)


def _changes(before: DataFrame, after: DataFrame, companies: DataFrame | None) -> tuple[int, int]:
    """How many rows, counted with repeats, only `before` and only `after` hold, among those of `companies`.

    Rows are compared by a 128-bit hash, so that not all their columns travel."""

    def hashed(rows: DataFrame, sign: int) -> DataFrame:
        values = [*rows.columns, *(F.col(c).isNull() for c in rows.columns)]
        hashes = [F.xxhash64(F.lit(seed), *values).alias(f"hash_{seed}") for seed in (1, 2)]
        if companies is not None:
            rows = _of_companies(rows.select("company_id", *hashes), companies)
            hashes = ["hash_1", "hash_2"]
        return rows.select(*hashes, F.lit(sign).alias("n"))

    more = hashed(before, -1).union(hashed(after, 1)).groupBy("hash_1", "hash_2").agg(F.sum("n").alias("n"))
    none = F.lit(0)
    return tuple(more.agg(*[F.coalesce(F.sum(F.greatest(n, none)), none) for n in (-F.col("n"), F.col("n"))]).first())


class LoadedMarts:
    """The eight marts over all loads so far, in the tables of `store`."""

    def __init__(self, store: MartStore, config: LifecycleConfig | None = None) -> None:
        self.store = store
        self.config = config
        self.arrived = {name: PartTable(store.spark, store.root, f"arrived_{name}", schema) for name, schema in EXTRACTS.items()}
        self.applied = PartTable(store.spark, store.root, "applied_loads", "load string")

    def apply(self, load: str, customers: DataFrame, events: DataFrame, usage: DataFrame) -> DataFrame:
        """Add the load named `load` (letters, digits, dashes) and report what it changed in each mart.

        Returns mart_name, rows_before, rows_after, removed and added: the rows found only before or
        only after, counted with repeats, so a changed row is one of each.
        """
        spark = self.store.spark
        if load in self.applied.parts():
            sizes = [(mart, self.store.read(mart).count()) for mart in MART_NAMES]
            return spark.createDataFrame([(mart, n, n, 0, 0) for mart, n in sizes], CHANGES_SCHEMA)
        for table, rows in zip(self.arrived.values(), (customers, events, usage), strict=True):
            table.replace(rows, F.lit(load), [load])
        new = [table.read([load]).select(F.col("company_id").alias("changed_id")) for table in self.arrived.values()]
        self.store.write("changed_companies", new[0].union(new[1]).union(new[2]).distinct())
        companies = self.store.read("changed_companies")

        everything = [table.read() for table in self.arrived.values()]
        totals = Lifecycle(spark, *everything, self.config)
        changed = totals
        if self.applied.parts():
            changed = Lifecycle(spark, *(_of_companies(rows, companies) for rows in everything), self.config)
        fresh: dict[str, DataFrame] = {}
        report = []
        for mart in MART_NAMES:
            rows = totals.model(mart) if mart in TOTALS else changed.reading(fresh).model(mart)
            if not self.store.exists(mart):
                n = self.store.write(mart, rows)
                fresh[mart] = self.store.read(mart)
                report.append((mart, 0, n, 0, n))
            else:
                self.store.write(f"{mart}_changed", rows)
                rows = fresh[mart] = self.store.read(f"{mart}_changed")
                before = self.store.read(mart)
                total = mart in TOTALS
                current = rows if total else _of_companies(before, companies, "left_anti").unionByName(rows)
                counts = before.count(), *_changes(before, rows, None if total else companies)
                # A mart that is stored already when a stopped load is applied again stays the same.
                report.append((mart, counts[0], self.store.write(mart, current), *counts[1:]))
            if mart == "fct_usage_events":
                fresh["fct_usage_day_category"] = store_usage_days(changed.reading(fresh), self.store, "usage_days_changed")
        self.applied.replace(spark.createDataFrame([(load,)], "load string"), F.lit(load), [load])
        return spark.createDataFrame(report, CHANGES_SCHEMA)
