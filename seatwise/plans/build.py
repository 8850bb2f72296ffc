"""Building and publishing the lifecycle model.

* `publish_views` registers the nine staging and intermediate models as temporary views.
  Over a folder of extracts, every read computes them from the files that lie there then.
* `MartStore` keeps each mart as a catalog table over versioned Parquet folders under a
  shared root. A new version is written to a fresh folder and the table is then pointed at
  it in one catalog operation, so readers see either the previous complete version or the
  new one, never a partial write. A build log (a small Parquet table next to the marts)
  records every finished mart with the fingerprint of the input it was built from.
* `run_build` is the dependency-ordered full build: it runs each declared data check right
  after the model it tests, skips marts downstream of a failed error-level check, writes the
  built marts and stores the check results. With `resume=True` a rerun after a stop keeps
  marts that finished from unchanged input and builds only the rest.

The root folder should be shared storage visible to every executor (the default is the
session's warehouse directory).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.plans.lifecycle import MART_NAMES, VIEW_NAMES, Lifecycle
from seatwise.plans.parts import read_if_stored
from seatwise.plans.quality import ERROR, declared_checks, model_checks_frame
from seatwise.plans.views import register_live_views

# Models each model reads directly; the raw extracts are the roots.
MODEL_INPUTS: dict[str, tuple[str, ...]] = {
    "stg_customers": (),
    "stg_subscription_events": (),
    "stg_usage_events": (),
    "int_trial_periods": ("stg_subscription_events",),
    "int_trial_usage": ("stg_usage_events", "int_trial_periods"),
    "int_conversions": ("stg_subscription_events",),
    "int_churns": ("stg_subscription_events",),
    "int_latest_mrr": ("stg_subscription_events",),
    "int_mrr_change_events": ("stg_subscription_events",),
    "dim_customers": (
        "stg_customers", "int_trial_periods", "int_conversions", "int_churns", "int_trial_usage", "int_latest_mrr",
    ),
    "fct_subscription_events": ("stg_subscription_events",),
    "fct_usage_events": ("stg_usage_events", "int_trial_periods", "int_conversions"),
    "fct_mrr_monthly": ("int_mrr_change_events",),
    "rpt_trial_activation": ("int_trial_periods", "stg_customers", "fct_usage_events", "int_conversions"),
    "rpt_churn_signals": ("dim_customers", "fct_usage_events", "fct_subscription_events"),
    "rpt_expansion_candidates": ("dim_customers", "fct_usage_events", "fct_subscription_events"),
    "rpt_customer_health": ("dim_customers", "fct_usage_events", "rpt_churn_signals", "rpt_expansion_candidates"),
}

BUILD_STATUS_SCHEMA = "mart_name string, status string, row_count bigint"


def upstream(model: str) -> set[str]:
    """Every model `model` reads, directly or through other models."""
    seen: set[str] = set()
    stack = list(MODEL_INPUTS[model])
    while stack:
        m = stack.pop()
        if m not in seen:
            seen.add(m)
            stack.extend(MODEL_INPUTS[m])
    return seen


def register_views(lc: Lifecycle) -> None:
    """Register the nine staging and intermediate models as temporary views.

    Models of extracts that came from no folder are views of their DataFrames."""
    if lc.source_dir:
        register_live_views(lc.spark, lc.source_dir, lc.config)
        return
    for name in VIEW_NAMES:
        lc.model(name).createOrReplaceTempView(name)


def publish_views(lc: Lifecycle) -> DataFrame:
    """Register the views and return (view_name, row_count) as they read now."""
    spark = lc.spark
    register_views(lc)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in VIEW_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def input_fingerprint(lc: Lifecycle) -> str:
    """Order-independent fingerprint of the configuration and the three raw extracts (row count and hash sum)."""
    parts = [repr(lc.config)]
    for df in (lc.raw_customers, lc.raw_events, lc.raw_usage):
        row = df.agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns, *(F.col(c).isNull() for c in df.columns)).cast("decimal(38,0)")).alias("h")
        ).first()
        parts.append(f"{row['n']}:{row['h']}")
    return "|".join(parts)


class MartStore:
    """Mart tables over versioned folders, swapped atomically in the session catalog."""

    LOG_SCHEMA = "mart_name string, version_path string, row_count bigint, input_fingerprint string, built_at timestamp_ntz, version bigint"

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "seatwise") -> None:
        self.spark = spark
        base = root or spark.conf.get("spark.sql.warehouse.dir")
        self.root = base.rstrip("/") + ("" if root else "/seatwise_marts")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_build_log"

    def table_name(self, mart: str) -> str:
        return f"{self.database}.{mart}"

    def _point_table(self, mart: str, path: str) -> None:
        name = self.table_name(mart)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")

    def write(self, mart: str, df: DataFrame, fingerprint: str = "") -> int:
        """Write `df` as the new version of `mart` and switch the table to it."""
        path = f"{self.root}/{mart}/v_{dt.datetime.now():%Y%m%d%H%M%S}_{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        row_count = self.spark.read.parquet(path).count()
        self._point_table(mart, path)
        log = self.spark.createDataFrame(
            [(mart, path, row_count, fingerprint, dt.datetime.now(), self._next_version(mart))], self.LOG_SCHEMA
        )
        log.write.mode("append").parquet(self.log_path)
        return row_count

    def _next_version(self, mart: str) -> int:
        """One more than the mart's last version: clocks don't decide which is current."""
        log = read_if_stored(self.spark, self.LOG_SCHEMA, self.log_path)
        last = None if log is None else log.where(F.col("mart_name") == mart).agg(F.max("version")).first()[0]
        return (last or 0) + 1

    def _latest_logged(self, mart: str) -> str | None:
        log = read_if_stored(self.spark, self.LOG_SCHEMA, self.log_path)
        if log is None:
            return None
        row = log.where(F.col("mart_name") == mart).agg(F.max_by("version_path", "version").alias("p")).first()
        return None if row is None else row["p"]

    def exists(self, mart: str) -> bool:
        """Whether a version of `mart` exists (in this session's catalog or in the log)."""
        return self.spark.catalog.tableExists(self.table_name(mart)) or self._latest_logged(mart) is not None

    def read(self, mart: str) -> DataFrame:
        """The current version of `mart`; a new session re-registers it from the log."""
        name = self.table_name(mart)
        if not self.spark.catalog.tableExists(name):
            path = self._latest_logged(mart)
            if path is not None:
                self._point_table(mart, path)
        return self.spark.table(name)

    def finished(self, fingerprint: str) -> dict[str, tuple[str, int]]:
        """Marts whose latest logged version was built from input `fingerprint`."""
        log = read_if_stored(self.spark, self.LOG_SCHEMA, self.log_path)
        if log is None:
            return {}
        latest = (
            log.groupBy("mart_name")
            .agg(F.max_by(F.struct("version_path", "row_count", "input_fingerprint"), "version").alias("v"))
            .where(F.col("v.input_fingerprint") == fingerprint)
            .collect()
        )
        return {r["mart_name"]: (r["v"]["version_path"], r["v"]["row_count"]) for r in latest}

    def restore(self, mart: str, path: str) -> None:
        """Point the table at an already written version (after a restart in a new session)."""
        self._point_table(mart, path)


def store_usage_days(lc: Lifecycle, store: MartStore, name: str = "usage_days") -> DataFrame:
    """Store the usage fact's sums by company, day and category, which all reports on usage read."""
    store.write(name, lc.fct_usage_day_category)
    return store.read(name)


def write_marts(lc: Lifecycle, store: MartStore) -> DataFrame:
    """Write all eight marts, each replacing its previous table, and report what reads back.

    Reports are computed from the dimension and facts stored before them."""
    rows, tables = [], {}
    for mart in MART_NAMES:
        n = store.write(mart, lc.reading(tables).model(mart))
        tables[mart] = store.read(mart)
        rows.append((mart, n, len(tables[mart].columns)))
        if mart == "fct_usage_events":
            tables["fct_usage_day_category"] = store_usage_days(lc.reading(tables), store)
    return lc.spark.createDataFrame(rows, "mart_name string, row_count bigint, column_count bigint")


def _run_checks(lc: Lifecycle, model: str, tables: dict[str, DataFrame]) -> list[tuple]:
    """Run the declared checks of `model` (one small job) and return their result rows."""
    model_checks = [c for c in declared_checks() if c[0] == model]
    if not model_checks:
        return []
    rows = model_checks_frame(lc, model, model_checks, tables).collect()
    return [(r.model, r.check_type, r.column_name, r.severity, int(r.failures), int(r.failures) == 0) for r in rows]


def run_build(
    lc: Lifecycle,
    store: MartStore,
    resume: bool = False,
    on_mart_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Full build in dependency order; returns (mart_name, status, row_count).

    Staging and intermediate models become views. Marts read the marts stored before them.
    With `resume`, marts logged as finished from the same input are kept (their checks are
    rerun on the stored table) instead of being rebuilt. `on_mart_written` is called after
    each mart is written, for progress reporting.
    """
    spark = lc.spark
    register_views(lc)
    fingerprint = input_fingerprint(lc)
    done = store.finished(fingerprint) if resume else {}
    failed: set[str] = set()
    check_rows: list[tuple] = []
    status: list[tuple] = []
    tables: dict[str, DataFrame] = {}

    for model in ("stg_customers", "stg_subscription_events", "stg_usage_events"):
        results = _run_checks(lc, model, tables)
        check_rows += results
        if any(sev == ERROR and not ok for _, _, _, sev, _, ok in results):
            failed.add(model)
    for model in VIEW_NAMES:
        if upstream(model) & failed:
            failed.add(model)

    for mart in MART_NAMES:
        if upstream(mart) & failed:
            failed.add(mart)
            status.append((mart, "skipped", None))
            continue
        if mart in done:
            path, n = done[mart]
            store.restore(mart, path)
        else:
            n = store.write(mart, lc.reading(tables).model(mart), fingerprint)
            if on_mart_written is not None:
                on_mart_written(mart)
        tables[mart] = store.read(mart)
        if mart == "fct_usage_events":
            tables["fct_usage_day_category"] = store_usage_days(lc.reading(tables), store)
        status.append((mart, "built", n))
        results = _run_checks(lc, mart, tables)
        check_rows += results
        if any(sev == ERROR and not ok for _, _, _, sev, _, ok in results):
            failed.add(mart)

    checks = spark.createDataFrame(
        check_rows, "model string, check_type string, column_name string, severity string, failures bigint, passed boolean"
    )
    store.write("build_check_results", checks, fingerprint)
    return spark.createDataFrame(status, BUILD_STATUS_SCHEMA)
