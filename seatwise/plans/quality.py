"""Data-quality checks, quarantine and profiling of the lifecycle data.

A check returns offending rows (or counts) and passes when there are none. `quality_report`
runs the declared checks of the staging models and marts (uniqueness, non-null keys,
accepted values, relationships and two business rules) and reports each with its severity
and failure count. All checks are aggregates or anti-joins, so they distribute like any
other Spark job; their results are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.config import EVENT_TYPES, INDUSTRIES, PLAN_NAMES, SUBSCRIPTION_STATUSES, USAGE_CATEGORIES
from seatwise.functions.text import lower_trim, title_case, upper_trim
from seatwise.plans.lifecycle import Lifecycle
from seatwise.plans.parts import PartTable

ERROR = "error"
WARN = "warn"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _checked(lc: Lifecycle, model: str) -> DataFrame:
    """The rows a staging check reads. Usage checks need only ids, companies and categories,
    which the cleaned usage rows carry without the duplicate numbering."""
    return lc.usage_cleaned if model == "stg_usage_events" else lc.model(model)


# ------------------------------------------------------------------ single checks


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of `column` occurring in two or more rows, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def unexpected_values(df: DataFrame, column: str, allowed) -> DataFrame:
    """Distinct non-null values of `column` outside `allowed`, with their row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null `key` has no parent row (a left anti join)."""
    parent_keys = parent.where(F.col(key).isNotNull()).select(key).distinct()
    return child.where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")


ACCEPTED_VALUES = (
    ("stg_customers", "industry", INDUSTRIES),
    ("stg_customers", "subscription_status", SUBSCRIPTION_STATUSES),
    ("stg_customers", "current_plan_name", PLAN_NAMES),
    ("stg_subscription_events", "event_type", EVENT_TYPES),
    ("stg_usage_events", "usage_category", USAGE_CATEGORIES),
)
STAGING_KEYS = (
    ("stg_customers", "company_id"),
    ("stg_subscription_events", "subscription_event_id"),
    ("stg_usage_events", "usage_id"),
)
NOT_NULL_KEYS = (
    ("stg_customers", "company_id"),
    ("stg_subscription_events", "subscription_event_id"),
    ("stg_subscription_events", "company_id"),
    ("stg_usage_events", "usage_id"),
    ("stg_usage_events", "company_id"),
)


def check_unique(lc: Lifecycle) -> DataFrame:
    return _union([
        duplicate_values(_checked(lc, model), col).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"),
            F.col(col).cast("long").alias("value"), F.col("occurrences").cast("long").alias("occurrences"),
        )
        for model, col in STAGING_KEYS
    ])


def check_not_null(lc: Lifecycle) -> DataFrame:
    frames = []
    for model in ("stg_customers", "stg_subscription_events", "stg_usage_events"):
        cols = [c for m, c in NOT_NULL_KEYS if m == model]
        counts = _checked(lc, model).agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in cols
        ])).alias("s"))
        frames.append(stacked.select(F.lit(model).alias("model"), "s.column_name", "s.null_rows"))
    return _union(frames).withColumn("passed", F.col("null_rows") == 0)


def check_accepted_values(lc: Lifecycle) -> DataFrame:
    return _union([
        unexpected_values(_checked(lc, model), col, allowed).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"),
            F.col(col).alias("value"), F.col("occurrences").cast("long").alias("occurrences"),
        )
        for model, col, allowed in ACCEPTED_VALUES
    ])


def check_relationships(lc: Lifecycle) -> DataFrame:
    customers = lc.stg_customers
    ev = orphans(lc.stg_subscription_events.select("subscription_event_id", "company_id"), customers, "company_id")
    us = orphans(lc.usage_cleaned.select("usage_id", "company_id"), customers, "company_id")
    return ev.select(
        F.lit("stg_subscription_events").alias("model"), F.col("subscription_event_id").alias("row_id"), "company_id"
    ).unionByName(us.select(F.lit("stg_usage_events").alias("model"), F.col("usage_id").alias("row_id"), "company_id"))


def check_post_trial_usage(lc: Lifecycle) -> DataFrame:
    """Usage by never-converted companies after their trial's closing midnight (error)."""
    return lc.fct_usage_events.where(F.col("is_post_trial_unconverted_usage"))


def check_single_currency(lc: Lifecycle) -> DataFrame:
    """Companies billed in more than one currency (warning)."""
    return (
        lc.fct_subscription_events.where(F.col("currency").isNotNull())
        .groupBy("company_id")
        .agg(F.count_distinct("currency").cast("long").alias("currencies"))
        .where(F.col("currencies") > 1)
    )


# ------------------------------------------------------------------ the report

MART_KEYS = (
    ("dim_customers", "company_id"),
    ("fct_subscription_events", "subscription_event_id"),
    ("fct_usage_events", "usage_id"),
    ("fct_mrr_monthly", "month_end"),
    ("rpt_trial_activation", "company_id"),
    ("rpt_churn_signals", "company_id"),
    ("rpt_expansion_candidates", "company_id"),
    ("rpt_customer_health", "company_id"),
)
MART_NOT_NULL_EXTRA = (("dim_customers", "current_mrr"), ("fct_mrr_monthly", "mrr"))


def declared_checks() -> list[tuple[str, str, str, str]]:
    """All declared checks as (model, check_type, column_name, severity), in run order."""
    checks: list[tuple[str, str, str, str]] = []
    checks += [("stg_customers", "unique", "company_id", ERROR), ("stg_customers", "not_null", "company_id", ERROR)]
    checks += [("stg_customers", "accepted_values", c, ERROR) for c in
               ("industry", "subscription_status", "current_plan_name")]
    for model, key, cat in (
        ("stg_subscription_events", "subscription_event_id", "event_type"),
        ("stg_usage_events", "usage_id", "usage_category"),
    ):
        checks += [
            (model, "unique", key, ERROR), (model, "not_null", key, ERROR),
            (model, "not_null", "company_id", ERROR), (model, "relationships", "company_id", ERROR),
            (model, "accepted_values", cat, ERROR),
        ]
    for model, key in MART_KEYS:
        checks += [(model, "unique", key, ERROR), (model, "not_null", key, ERROR)]
    checks += [(m, "not_null", c, ERROR) for m, c in MART_NOT_NULL_EXTRA]
    checks += [
        ("fct_usage_events", "post_trial_usage", "is_post_trial_unconverted_usage", ERROR),
        ("fct_subscription_events", "single_currency", "currency", WARN),
    ]
    return checks


def check_failures(lc: Lifecycle, model: str, check_type: str, column: str, tables=None) -> DataFrame:
    """One-row DataFrame with the failure count of one declared check.

    `tables` maps model names to DataFrames to check instead of the lazy models (for example
    marts read back from storage)."""
    tables = tables or {}
    df = tables[model] if model in tables else _checked(lc, model)
    if check_type == "unique":
        return duplicate_values(df, column).agg(F.count(F.lit(1)).alias("failures"))
    if check_type == "not_null":
        return df.agg(F.count(F.when(F.col(column).isNull(), 1)).alias("failures"))
    if check_type == "accepted_values":
        allowed = next(a for m, c, a in ACCEPTED_VALUES if m == model and c == column)
        return unexpected_values(df, column, allowed).agg(F.count(F.lit(1)).alias("failures"))
    if check_type == "relationships":
        parent = tables["stg_customers"] if "stg_customers" in tables else lc.stg_customers
        return orphans(df, parent, column).agg(F.count(F.lit(1)).alias("failures"))
    if check_type == "post_trial_usage":
        return df.agg(F.count(F.when(F.col("is_post_trial_unconverted_usage"), 1)).alias("failures"))
    if check_type == "single_currency":
        return (
            df.where(F.col("currency").isNotNull()).groupBy("company_id")
            .agg(F.count_distinct("currency").alias("n")).where(F.col("n") > 1)
            .agg(F.count(F.lit(1)).alias("failures"))
        )
    raise ValueError(f"unknown check type {check_type}")


def _key_checks(df: DataFrame, key: str, extra_not_null: list[str], flag: str | None) -> DataFrame:
    """One pass over a model for its key checks: unique and not-null on `key`, not-null on
    `extra_not_null`, and the count of rows where `flag` is true. Rows are first reduced to
    one per key value (map-side), then to a single row."""
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"nn_{c}") for c in extra_not_null],
        *([F.count(F.when(F.col(flag), 1)).alias("flagged")] if flag else []),
    )
    return per_key.agg(
        F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias(f"nn_{key}"),
        *[F.coalesce(F.sum(f"nn_{c}"), F.lit(0)).alias(f"nn_{c}") for c in extra_not_null],
        *([F.coalesce(F.sum("flagged"), F.lit(0)).alias("flagged")] if flag else []),
    )


def model_checks_frame(lc: Lifecycle, model: str, model_checks: list, tables=None) -> DataFrame:
    """Failure counts of the declared checks of one model (model, check_type, column_name,
    severity, failures), with the key checks in one aggregation pass."""
    tables = tables or {}
    df = tables[model] if model in tables else _checked(lc, model)
    key = next((col for _, kind, col, _ in model_checks if kind == "unique"), None)
    others_nn = [col for _, kind, col, _ in model_checks if kind == "not_null" and col != key]
    flag = next((col for _, kind, col, _ in model_checks if kind == "post_trial_usage"), None)
    one_pass = [c for c in model_checks if key is not None and c[1] in ("unique", "not_null", "post_trial_usage")]
    frames = []
    if one_pass:
        agg = _key_checks(df, key, others_nn, flag)
        rows = []
        for _, kind, col, sev in one_pass:
            v = {"unique": F.col("unique"), "post_trial_usage": F.col("flagged")}.get(kind, F.col(f"nn_{col}"))
            rows.append(F.struct(F.lit(kind).alias("check_type"), F.lit(col).alias("column_name"),
                                 F.lit(sev).alias("severity"), v.cast("long").alias("failures")))
        frames.append(agg.select(F.explode(F.array(*rows)).alias("c")).select(
            F.lit(model).alias("model"), "c.check_type", "c.column_name", "c.severity", "c.failures"
        ))
    for m, kind, col, sev in model_checks:
        if (m, kind, col, sev) in one_pass:
            continue
        frames.append(check_failures(lc, m, kind, col, tables).select(
            F.lit(m).alias("model"), F.lit(kind).alias("check_type"), F.lit(col).alias("column_name"),
            F.lit(sev).alias("severity"), F.col("failures").cast("long").alias("failures"),
        ))
    return _union(frames)


def quality_report(lc: Lifecycle, tables=None) -> DataFrame:
    """All declared checks with severity, failure count and pass flag.

    Uniqueness, not-null and flag checks of one model share a single aggregation pass, so
    each model is computed once for them; accepted values, relationships and the currency
    rule run as their own aggregates."""
    tables = tables or {}
    by_model: dict[str, list] = {}
    for c in declared_checks():
        by_model.setdefault(c[0], []).append(c)
    frames = [model_checks_frame(lc, model, model_checks, tables) for model, model_checks in by_model.items()]
    return _union(frames).withColumn("passed", F.col("failures") == 0)


# ------------------------------------------------------------------ quarantine


# Equal rows are counted in slices of at most two to this power neighbouring input rows.
SLICE_BITS = 17


def _first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _split_by_rules(df: DataFrame, customers: DataFrame, rules_before_repeat) -> DataFrame:
    """Every row of `df` with the first rule it breaks; of equal rows, all but one are repeats.

    Equal rows are counted, in slices of the input, and written out again by their counts. So a row
    with any number of copies is reduced before the shuffle and no task holds all its copies.
    """
    known = customers.where(F.col("company_id").isNotNull()).select("company_id").distinct().withColumn(
        "_known", F.lit(True)
    )
    cols = df.columns
    piece = F.shiftright(F.monotonically_increasing_id(), SLICE_BITS)
    counted = df.withColumn("_slice", piece).groupBy(*cols, "_slice").agg(F.count(F.lit(1)).alias("_copies"))
    first_slice = F.row_number().over(Window.partitionBy(*cols).orderBy("_slice")) == 1
    copies = counted.withColumn("_first", first_slice).join(known, "company_id", "left").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))
    )
    rules = [
        ("null_company", F.col("company_id").isNull()),
        ("unknown_company", F.col("_known").isNull()),
        *rules_before_repeat,
        ("repeated_row", ~F.col("_first") | (F.col("_copy") > 1)),
    ]
    return copies.select(*cols, _first_failed_rule(rules).alias("reason"))


def usage_validation(lc: Lifecycle) -> DataFrame:
    """Every raw usage row with `reason`, the first rule it breaks (null when it passes)."""
    cat = lower_trim("usage_category")
    return _split_by_rules(lc.raw_usage, lc.raw_customers, [
        ("null_time", F.col("usage_datetime").isNull()),
        ("bad_category", cat.isNull() | ~cat.isin("cognitive", "theoretical", "technical")),
        ("bad_credits", F.col("credit_amount").isNull() | (F.col("credit_amount") < 0)),
    ])


def event_validation(lc: Lifecycle) -> DataFrame:
    """Every raw event row with `reason`, the first rule it breaks (null when it passes)."""
    et = lower_trim("event_type")
    cur = upper_trim("currency")
    return _split_by_rules(lc.raw_events, lc.raw_customers, [
        ("bad_event_type", et.isNull() | ~et.isin(*EVENT_TYPES)),
        ("bad_currency", cur.isNotNull() & ~cur.isin("GBP", "EUR")),
    ])


class ValidatedRows:
    """Validated rows of one extract, stored as two tables in one write: clean and quarantined."""

    def __init__(self, validated: DataFrame, root: str, name: str) -> None:
        self.table = PartTable(validated.sparkSession, root, name, validated.schema)
        part = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
        self.table.replace(validated, part, ["clean", "quarantined"])

    def clean(self) -> DataFrame:
        return self.table.read(["clean"]).drop("reason")

    def quarantined(self) -> DataFrame:
        return self.table.read(["quarantined"])

    def reasons(self) -> DataFrame:
        """Quarantined rows by reason."""
        return self.quarantined().groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


class FailedChecks(RuntimeError):
    """Data checks of error severity failed."""


def enforce(report: DataFrame) -> None:
    """Fail with the names of the error-level checks in `report` that didn't pass; warnings pass."""
    failed = report.where((F.col("severity") == ERROR) & ~F.col("passed")).collect()
    if failed:
        raise FailedChecks(", ".join(f"{r.model}.{r.column_name} {r.check_type} ({r.failures})" for r in failed))


def usage_quarantine(lc: Lifecycle) -> DataFrame:
    return usage_validation(lc).where(F.col("reason").isNotNull())


def event_quarantine(lc: Lifecycle) -> DataFrame:
    return event_validation(lc).where(F.col("reason").isNotNull())


# ------------------------------------------------------------------ profiles

TITLE_CASED = (
    ("customer_data", "industry"), ("customer_data", "current_plan_name"),
    ("subscription_events", "plan_name"), ("subscription_events", "previous_plan_name"),
    ("usage_data", "usage_category"),
)
PROFILED = (
    ("customer_data", "industry", title_case), ("customer_data", "subscription_status", lower_trim),
    ("customer_data", "current_plan_name", title_case), ("customer_data", "sales_channel", lower_trim),
    ("subscription_events", "event_type", lower_trim), ("subscription_events", "plan_name", title_case),
    ("subscription_events", "previous_plan_name", title_case), ("subscription_events", "billing_period", lower_trim),
    ("subscription_events", "currency", upper_trim), ("subscription_events", "payment_status", lower_trim),
    ("usage_data", "usage_category", title_case), ("usage_data", "source_system", lower_trim),
)


def _raw(lc: Lifecycle, table: str) -> DataFrame:
    return {"customer_data": lc.raw_customers, "subscription_events": lc.raw_events, "usage_data": lc.raw_usage}[table]


def title_case_table(lc: Lifecycle) -> DataFrame:
    """Every distinct raw spelling of the title-cased columns with its title-cased form."""
    return _union([
        _raw(lc, t).where(F.col(c).isNotNull()).select(F.col(c).alias("raw_value")).distinct().select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "raw_value",
            title_case("raw_value").alias("title_value"),
        )
        for t, c in TITLE_CASED
    ])


def category_spelling_profile(lc: Lifecycle) -> DataFrame:
    frames = []
    for t, c, rule in PROFILED:
        # Pre-aggregate by raw spelling (a small domain) before folding to the cleaned value.
        spellings = _raw(lc, t).groupBy(F.col(c).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
        cleaned = rule(F.col("raw"))
        frames.append(
            spellings.groupBy(cleaned.alias("cleaned_value")).agg(
                F.count("raw").cast("long").alias("raw_spellings"), F.sum("n").cast("long").alias("rows")
            ).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "cleaned_value", "raw_spellings",
                     "rows")
        )
    return _union(frames)


LATENESS_BUCKETS = (
    ("under_1h", 3600), ("1h_to_1d", 86400), ("1d_to_7d", 7 * 86400), ("7d_to_30d", 30 * 86400),
)


def late_arrival_profile(lc: Lifecycle) -> DataFrame:
    u = lc.raw_usage
    # The difference of two times without a zone, counted from a fixed instant: no clock change plays in.
    lateness = F.unix_micros(F.timestamp_micros(F.lit(0)) + (F.col("created_at") - F.col("usage_datetime")))
    bucket = F.when(lateness.isNull(), "unknown").when(lateness < 0, "negative")
    for name, upper in LATENESS_BUCKETS:
        bucket = bucket.when(lateness < F.lit(upper * 1_000_000), name)
    bucket = bucket.otherwise("over_30d")
    b = u.select(bucket.alias("bucket"), lateness.alias("lateness"))
    g = b.groupBy("bucket").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.max("lateness").alias("max_micros"),
    )
    total = F.sum("rows").over(Window.partitionBy())
    return g.select(
        "bucket", "rows", (F.col("rows") / total).alias("share"),
        F.floor(F.col("max_micros") / F.lit(1_000_000)).cast("long").alias("max_lateness_seconds"),
    )


def source_reconciliation(lc: Lifecycle) -> DataFrame:
    def count_of(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    def pair(measure: str, src: DataFrame, mdl: DataFrame) -> DataFrame:
        return count_of(src).select(F.lit(measure).alias("measure"), F.col("n").alias("source_count")).join(
            count_of(mdl).select(F.lit(measure).alias("measure"), F.col("n").alias("model_count")), "measure"
        )

    stg = lc.usage_cleaned
    totals = [
        pair("customers", lc.raw_customers, lc.dim_customers),
        pair("subscription_events", lc.raw_events, lc.fct_subscription_events),
        pair("usage_events", lc.raw_usage, lc.fct_usage_events),
    ]
    # Each duplicate group keeps exactly one row, so flagged rows = staged rows - groups, and
    # raw rows - unflagged rows is the same count taken from the raw side.
    raw_n = lc.raw_usage.agg(F.count(F.lit(1)).alias("raw")).withColumn("measure", F.lit("duplicates_removed"))
    staged_n = stg.agg(F.count(F.lit(1)).alias("staged")).withColumn("measure", F.lit("duplicates_removed"))
    groups_n = lc.kept_usage_keys.agg(F.count(F.lit(1)).alias("kept")).withColumn("measure", F.lit("duplicates_removed"))
    dups = (
        staged_n.join(raw_n, "measure").join(groups_n, "measure")
        .select("measure", (F.col("staged") - F.col("kept")).alias("source_count"),
                (F.col("raw") - F.col("kept")).alias("model_count"))
    )

    def by_value(prefix: str, col: str, src: DataFrame, mdl: DataFrame) -> DataFrame:
        label = F.concat(F.lit(prefix + ":"), F.coalesce(F.col(col), F.lit("null")))
        s = src.groupBy(label.alias("measure")).agg(F.count(F.lit(1)).alias("source_count"))
        m = mdl.groupBy(label.alias("measure")).agg(F.count(F.lit(1)).alias("model_count"))
        return s.join(m, "measure", "full")

    parts = totals + [
        dups,
        by_value("usage_category", "usage_category", stg, lc.fct_usage_events),
        by_value("currency", "currency", lc.stg_subscription_events, lc.fct_subscription_events),
    ]
    r = _union([p.select("measure", "source_count", "model_count") for p in parts])
    return r.select(
        "measure",
        F.coalesce("source_count", F.lit(0)).cast("long").alias("source_count"),
        F.coalesce("model_count", F.lit(0)).cast("long").alias("model_count"),
    ).withColumn("difference", F.col("source_count") - F.col("model_count"))
