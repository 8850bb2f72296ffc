"""Keeping company state across extracts: snapshot upsert, validity-dated history, backfills.

* `latest_company_rows` / `SnapshotStore.merge`: a current-company table with one latest row
  per company. The winner per company is chosen by a total order (latest `updated_at`, then
  latest `created_at`, then every column in source order, nulls lowest), so merging extracts
  in any order, or the same extract twice, gives the same table; companies absent from an
  extract keep their row.
* `customer_history_scd2`: every distinct snapshot version with its validity range.
* `customer_health_backfill`: the health report recomputed at each month end of the spine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.text import lower_trim, title_case
from seatwise.operators.keyed import latest_per_key
from seatwise.plans.build import MartStore, store_usage_days
from seatwise.plans.lifecycle import Lifecycle
from seatwise.plans.parts import PartTable
from seatwise.sources.schemas import CUSTOMER_DATA


def latest_company_rows(raw_customers: DataFrame) -> DataFrame:
    """One raw row per company_id: the greatest under the snapshot's total order."""
    order = [F.col("updated_at").desc_nulls_last(), F.col("created_at").desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in raw_customers.columns]
    return latest_per_key(raw_customers, ["company_id"], order)


def clean_customers(lc_like_raw: DataFrame, spark) -> DataFrame:
    """The staging cleaning of the customer snapshot applied to `lc_like_raw`."""
    empty = spark.createDataFrame([], "x int")
    return Lifecycle(spark, lc_like_raw, empty, empty).stg_customers


class SnapshotStore:
    """The stored current-company table (raw winning rows), merged one extract at a time."""

    TABLE = "current_companies_raw"

    def __init__(self, store: MartStore) -> None:
        self.store = store

    def current_raw(self) -> DataFrame | None:
        if self.store.exists(self.TABLE):
            return self.store.read(self.TABLE)
        return None

    def merge(self, extract: DataFrame) -> DataFrame:
        """Upsert `extract` by company_id and return the cleaned current-company table."""
        extract = extract.select(*CUSTOMER_DATA.fieldNames())
        current = self.current_raw()
        merged = extract if current is None else current.select(*CUSTOMER_DATA.fieldNames()).unionByName(extract)
        self.store.write(self.TABLE, latest_company_rows(merged))
        return clean_customers(self.store.read(self.TABLE), self.store.spark)


def customer_history_scd2(raw_customers: DataFrame) -> DataFrame:
    versions = raw_customers.where(F.col("updated_at").isNotNull()).distinct()
    # Distinct version times per company: the window holds one row per version time.
    times = versions.select(F.col("company_id").alias("cid"), F.col("updated_at").alias("valid_from")).distinct()
    nxt = F.lead("valid_from").over(Window.partitionBy("cid").orderBy("valid_from"))
    ranges = times.select("cid", "valid_from", nxt.alias("valid_to"))
    v = versions.join(
        ranges, (F.col("updated_at") == F.col("valid_from")) & F.col("company_id").eqNullSafe(F.col("cid"))
    )
    return v.select(
        "company_id",
        lower_trim("subscription_status").alias("subscription_status"),
        title_case("current_plan_name").alias("current_plan_name"),
        "current_seat_count", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


class CustomerHistory:
    """The stored history: every snapshot version seen so far, with the time it was valid.

    Adding an extract closes the versions that it replaces; adding it again changes nothing."""

    VERSIONS, HISTORY = "customer_versions", "customer_history"

    def __init__(self, store: MartStore) -> None:
        self.store = store

    def add(self, extract: DataFrame) -> DataFrame:
        versions = extract.select(*CUSTOMER_DATA.fieldNames())
        if self.store.exists(self.VERSIONS):
            versions = versions.unionByName(self.store.read(self.VERSIONS))
        self.store.write(self.VERSIONS, versions.where(F.col("updated_at").isNotNull()).distinct())
        self.store.write(self.HISTORY, customer_history_scd2(self.store.read(self.VERSIONS)))
        return self.store.read(self.HISTORY)


def backfill_month_ends(lc: Lifecycle) -> list:
    """The month ends of the configured spine (a bounded, data-independent list)."""
    import datetime as dt

    cfg = lc.config
    out, y, m = [], cfg.spine_start.year, cfg.spine_start.month
    while (y, m) <= (cfg.spine_end.year, cfg.spine_end.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def customer_health_backfill(lc: Lifecycle, month_ends=None) -> DataFrame:
    """`rpt_customer_health` recomputed as of every month end of the spine, in one plan.

    Only the usage windows, the churn-signal period end and the recency move with the month
    end; statuses, plans, seats, MRR and churn come from the current snapshot and the full
    event history. Usage of a company and day is added up once and carried on from month end to
    month end, so usage is read once.
    """
    return lc.customer_health_over(month_ends or backfill_month_ends(lc))


def with_stored_inputs(lc: Lifecycle, store: MartStore) -> Lifecycle:
    """The same models with customers and usage by day stored: every part of the health report reads them."""
    store.write("backfill_customers", lc.dim_customers)
    days = store_usage_days(lc, store, "backfill_usage_days")
    return lc.reading({"dim_customers": store.read("backfill_customers"), "fct_usage_day_category": days})


def store_health_backfill(lc: Lifecycle, root: str, month_ends=None) -> DataFrame:
    """Store the health report of each month end as its own part and return the whole table.

    With `month_ends`, only those are computed and replaced."""
    month_ends = month_ends or backfill_month_ends(lc)
    reports = customer_health_backfill(lc, month_ends)
    table = PartTable(lc.spark, root, "customer_health_by_month_end", reports.schema)
    table.replace(reports, F.col("as_of_date").cast("string"), [str(day) for day in month_ends])
    return table.read()
