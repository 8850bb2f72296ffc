"""The staging and intermediate models as SQL views over the location of the extracts.

Spark keeps a view made from SQL as text and resolves it anew for every query. So a view reads the
files that lie in the folder at that moment, also those that arrived after it was registered, while
a view of a DataFrame would keep the list of files that it was made from. The views compute what the
models of `Lifecycle` compute, and read each other by name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from seatwise.config import LifecycleConfig
from seatwise.functions.text import SPACE_SEPARATORS
from seatwise.sources.readers import source_path
from seatwise.sources.schemas import SOURCE_SCHEMAS

#: What makes usage rows probable duplicates of each other, and the order of such rows.
DUPLICATE_KEY = ("company_id", "usage_at", "credit_amount", "usage_category", "user_count_in_event")
DUPLICATE_ORDER = ("created_at", "usage_id", "usage_subcategory", "seat_count_at_time", "academic_period", "source_system")

STG_CUSTOMERS = """
SELECT company_id, company_name, {title:industry} AS industry, {filled:region} AS region,
    trial_start_date, {lower:subscription_status} AS subscription_status, {title:current_plan_name} AS current_plan_name,
    current_seat_count, organisation_size_band, {lower:sales_channel} AS sales_channel,
    {filled:customer_success_owner} AS customer_success_owner,
    {filled:customer_success_owner} IS NOT NULL AS has_cs_owner, created_at, updated_at
FROM {customer_data}
"""

STG_SUBSCRIPTION_EVENTS = """
WITH cleaned AS (
    SELECT subscription_event_id, company_id, {lower:event_type} AS event_type, {title:plan_name} AS plan_name,
        {title:previous_plan_name} AS previous_plan_name, payment_date, subscription_start_date, sub_end_date,
        trial_end_date, {lower:billing_period} AS billing_period, seat_count, monthly_recurring_revenue, invoice_amount,
        {upper:currency} AS currency, {lower:payment_status} AS payment_status, created_at
    FROM {subscription_events}
)
SELECT *,
    IF(currency <=> 'EUR', round(monthly_recurring_revenue * {rate} * 100, 0) / 100, monthly_recurring_revenue) AS monthly_recurring_revenue_gbp,
    IF(currency <=> 'EUR', round(invoice_amount * {rate} * 100, 0) / 100, invoice_amount) AS invoice_amount_gbp
FROM cleaned
"""

#: Duplicates are numbered hour by hour; each hour starts after the rows of the hours before.
STG_USAGE_EVENTS = """
WITH cleaned AS (
    SELECT usage_id, company_id, usage_datetime AS usage_at, credit_amount, {title:usage_category} AS usage_category,
        {filled:usage_subcategory} AS usage_subcategory, user_count_in_event, seat_count_at_time, academic_period,
        {lower:source_system} AS source_system, created_at, date_trunc('hour', created_at) AS recorded_hour
    FROM {usage_data}
),
hours AS (
    SELECT {key}, recorded_hour, coalesce(sum(count(*)) OVER (
        PARTITION BY {key} ORDER BY recorded_hour NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS rows_before
    FROM cleaned GROUP BY {key}, recorded_hour
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {key}, recorded_hour ORDER BY {order}) AS row_in_hour FROM cleaned
)
SELECT n.* EXCEPT (recorded_hour, row_in_hour), rows_before + row_in_hour AS event_instance_number,
    rows_before + row_in_hour > 1 AS is_probable_duplicate
FROM numbered n JOIN hours h ON {same_key} AND n.recorded_hour <=> h.recorded_hour
"""

INT_TRIAL_PERIODS = """
SELECT company_id, created_at AS trial_started_at, trial_end_date
FROM stg_subscription_events WHERE event_type = 'trial_start'
"""

#: Usage at the midnight that closes a trial still belongs to it.
INT_TRIAL_USAGE = """
WITH days AS (
    SELECT company_id, CAST(usage_at AS date) AS day, usage_at = date_trunc('day', usage_at) AS at_midnight,
        usage_category, count(*) AS events, sum(CAST(credit_amount AS decimal(32, 10))) AS credits
    FROM stg_usage_events WHERE NOT is_probable_duplicate GROUP BY ALL
)
SELECT t.company_id, coalesce(sum(events), 0) AS trial_usage_events,
    round(CAST(coalesce(sum(credits), 0) AS double) * 10, 0) / 10 AS trial_credits,
    count(DISTINCT usage_category) AS trial_categories_touched
FROM int_trial_periods t LEFT JOIN days d
    ON t.company_id = d.company_id AND day >= CAST(trial_started_at AS date)
    AND (day <= trial_end_date OR (at_midnight AND day = date_add(trial_end_date, 1)))
GROUP BY t.company_id
"""

INT_CONVERSIONS = """
SELECT company_id, first.* FROM (
    SELECT company_id, min_by(
        struct(subscription_start_date AS first_paid_date, plan_name AS first_paid_plan, billing_period AS first_billing_period,
            monthly_recurring_revenue_gbp AS first_mrr, seat_count AS first_paid_seats),
        struct(subscription_start_date IS NULL, subscription_start_date, subscription_event_id IS NULL, subscription_event_id)
    ) AS first
    FROM stg_subscription_events WHERE event_type = 'converted' GROUP BY company_id
)
"""

INT_CHURNS = """
SELECT company_id, last.* FROM (
    SELECT company_id, max_by(
        struct(event_type AS churn_type, coalesce(sub_end_date, CAST(created_at AS date)) AS churn_date,
            monthly_recurring_revenue_gbp AS mrr_at_churn),
        struct(created_at, subscription_event_id)
    ) AS last
    FROM stg_subscription_events WHERE event_type IN ({churns}) GROUP BY company_id
)
"""

INT_LATEST_MRR = """
SELECT company_id, last.* FROM (
    SELECT company_id, max_by(
        struct(monthly_recurring_revenue_gbp AS current_mrr, billing_period AS current_billing_period,
            plan_name AS latest_billed_plan, CAST(created_at AS date) AS mrr_as_of_date),
        struct(created_at, subscription_event_id)
    ) AS last
    FROM stg_subscription_events WHERE event_type IN ({billed}) GROUP BY company_id
)
"""

INT_MRR_CHANGE_EVENTS = """
SELECT company_id,
    coalesce(IF(event_type IN ({churns}), sub_end_date, subscription_start_date), CAST(created_at AS date)) AS effective_date,
    IF(event_type IN ({churns}), 0D, monthly_recurring_revenue_gbp) AS new_mrr, event_type
FROM stg_subscription_events WHERE event_type IN ({levels}, {churns})
"""

#: In the order in which they read each other.
VIEWS = {
    "stg_customers": STG_CUSTOMERS,
    "stg_subscription_events": STG_SUBSCRIPTION_EVENTS,
    "stg_usage_events": STG_USAGE_EVENTS,
    "int_trial_periods": INT_TRIAL_PERIODS,
    "int_trial_usage": INT_TRIAL_USAGE,
    "int_conversions": INT_CONVERSIONS,
    "int_churns": INT_CHURNS,
    "int_latest_mrr": INT_LATEST_MRR,
    "int_mrr_change_events": INT_MRR_CHANGE_EVENTS,
}


class _Cleaned:
    """Cleaning rules for `str.format`: `{lower:name}` is the column `name`, trimmed and in lower case."""

    def __init__(self, rule: str) -> None:
        self.rule = rule

    def __format__(self, column: str) -> str:
        return self.rule.format(f"btrim({column}, '{SPACE_SEPARATORS}')")


def _extract(spark: SparkSession, source_dir: str, name: str) -> str:
    """The extract's files as a subquery with the declared types; a value of another type fails the query."""
    path = source_path(spark, source_dir, name)
    kind, options = ("csv", """ WITH ('header' = 'true', 'escape' = '"')""") if path.endswith(".csv") else ("parquet", "")
    columns = ", ".join(f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}" for field in SOURCE_SCHEMAS[name])
    escaped = path.replace("`", "``")
    return f"(SELECT {columns} FROM {kind}.`{escaped}`{options})"


def view_definitions(spark: SparkSession, source_dir: str, config: LifecycleConfig | None = None) -> dict[str, str]:
    """The SQL of each view over the extracts in `source_dir`."""
    config = config or LifecycleConfig()
    values = {
        "title": _Cleaned("initcap({0})"), "lower": _Cleaned("lower({0})"), "upper": _Cleaned("upper({0})"), "filled": _Cleaned("nullif({0}, '')"),
        **{name: _extract(spark, source_dir, name) for name in ("customer_data", "subscription_events", "usage_data")},
        "rate": f"{config.eur_gbp_rate!r}D", "key": ", ".join(DUPLICATE_KEY),
        "order": ", ".join(f"{name} NULLS LAST" for name in DUPLICATE_ORDER),
        "same_key": " AND ".join(f"n.{name} <=> h.{name}" for name in DUPLICATE_KEY),
        "churns": ", ".join(f"'{kind}'" for kind in config.churn_event_types),
        "billed": ", ".join(f"'{kind}'" for kind in config.billed_event_types),
        "levels": ", ".join(f"'{kind}'" for kind in config.level_event_types),
    }
    return {name: sql.format(**values).strip() for name, sql in VIEWS.items()}


def register_live_views(spark: SparkSession, source_dir: str, config: LifecycleConfig | None = None) -> None:
    """Register all views for this session; each read of one computes it from the files as they are then."""
    for name, sql in view_definitions(spark, source_dir, config).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
