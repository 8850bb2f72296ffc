"""The customer-lifecycle model: staging, intermediate models, marts and reports.

`Lifecycle` wraps the three raw extracts and exposes every model as a lazily built
DataFrame. Nothing is computed until an action runs; each property builds its logical plan
once per instance, so models that feed several others share one plan object.

Layers:

* staging (`stg_*`): one row per raw row, text normalised, dates typed, money converted to
  GBP, probable duplicate usage numbered and flagged (never dropped);
* intermediate (`int_*`): company-grain facts derived from the event log (trial windows,
  trial usage, first conversion, latest churn, latest billed MRR) and the dated MRR changes;
* marts: `dim_customers`, `fct_subscription_events`, `fct_usage_events`, `fct_mrr_monthly`;
* reports: `rpt_trial_activation`, `rpt_churn_signals`, `rpt_expansion_candidates`,
  `rpt_customer_health`.

Joins between models follow the business definitions exactly, including their row
multiplication: a company that appears twice in the snapshot, or that started two trials,
yields the repeated rows the definitions imply.

Scale notes. Usage is the largest input and activity per company is heavily skewed. Every
report that summarises usage per company reads `usage_day_category`, a pre-aggregate of the
kept usage by company, day and category, which Spark computes with a map-side partial
aggregation, so a hot company is reduced inside each map task before any shuffle. The
per-company windows of the reports then hold at most one row per day and category. Company-
grain tables grow with the customer base, so no broadcast is forced; adaptive execution picks
broadcast or sort-merge joins from runtime sizes and splits skewed partitions.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.config import LifecycleConfig
from seatwise.functions.bands import band_metric
from seatwise.functions.dates import midnight_after, month_boundaries_between
from seatwise.functions.numeric import SUM_TYPE, round_half_away, safe_divide
from seatwise.functions.text import blank_to_null, lower_trim, title_case, upper_trim
from seatwise.functions.money import normalise_currency
from seatwise.operators.intervals import interval_join, last_event_before
from seatwise.operators.keyed import first_per_key, flag_duplicates
from seatwise.operators.monthly_state import (
    company_month_panel, monthly_mrr_report, monthly_winners,
)
from seatwise.sources.readers import (
    scan_customers, scan_fx_rates, scan_subscription_events, scan_usage,
)

# Key of probable duplicate usage rows: same company, time, credits, cleaned category and users.
USAGE_DUPLICATE_KEY = ("company_id", "usage_at", "credit_amount", "usage_category", "user_count_in_event")
# Order of the rows inside a duplicate group: created_at, then usage_id (both ascending, nulls
# last). Rows still tied are ordered by their remaining cleaned columns, so the kept row is
# the same on every run and engine.
USAGE_INSTANCE_ORDER = (
    "created_at", "usage_id", "usage_subcategory", "seat_count_at_time", "academic_period", "source_system",
)

MART_NAMES = (
    "dim_customers", "fct_subscription_events", "fct_usage_events", "fct_mrr_monthly",
    "rpt_trial_activation", "rpt_churn_signals", "rpt_expansion_candidates", "rpt_customer_health",
)
VIEW_NAMES = (
    "stg_customers", "stg_subscription_events", "stg_usage_events", "int_trial_periods", "int_trial_usage",
    "int_conversions", "int_churns", "int_latest_mrr", "int_mrr_change_events",
)


class Lifecycle:
    """All lifecycle models over one set of raw extracts."""

    def __init__(
        self,
        spark: SparkSession,
        customers: DataFrame,
        events: DataFrame,
        usage: DataFrame,
        config: LifecycleConfig | None = None,
        fx_rates: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.raw_customers = customers
        self.raw_events = events
        self.raw_usage = usage
        self.raw_fx_rates = fx_rates
        self.config = config or LifecycleConfig()
        self.usage_is_stored = False
        #: The folder that the extracts were read from, if they came from one.
        self.source_dir: str | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, config: LifecycleConfig | None = None) -> "Lifecycle":
        """Read the extracts `customer_data`, `subscription_events`, `usage_data` (and
        `fx_rates` when present) from `source_dir` with their declared schemas."""
        try:
            fx = scan_fx_rates(spark, source_dir)
        except AnalysisException:
            # The exchange-rate extract is optional; only the dated-FX revenue needs it.
            fx = None
        models = cls(
            spark,
            scan_customers(spark, source_dir),
            scan_subscription_events(spark, source_dir),
            scan_usage(spark, source_dir),
            config,
            fx,
        )
        models.source_dir = source_dir
        return models

    def reading(self, stored: dict[str, DataFrame]) -> "Lifecycle":
        """The same models, with those named in `stored` read from their tables, not computed.

        The reports then take usage from a stored `fct_usage_events`, too, or from its sums by day if
        `fct_usage_day_category` is stored as well."""
        models = Lifecycle(
            self.spark, self.raw_customers, self.raw_events, self.raw_usage, self.config, self.raw_fx_rates
        )
        for name, table in stored.items():
            setattr(models, name, table)
        if "fct_usage_events" in stored:
            models.usage_is_stored = True
        if "fct_usage_events" in stored and "fct_usage_day_category" not in stored:
            models.fct_usage_day_category = stored["fct_usage_events"].groupBy("company_id", "usage_date", "usage_category").agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum(F.col("credit_amount").cast(SUM_TYPE)).alias("credits"),
                F.max("user_count_in_event").alias("peak_users"),
                F.max("usage_at").alias("last_usage_at"),
            )
        return models

    # ------------------------------------------------------------------ staging

    @cached_property
    def stg_customers(self) -> DataFrame:
        c = self.raw_customers
        owner = blank_to_null("customer_success_owner")
        return c.select(
            "company_id",
            "company_name",
            title_case("industry").alias("industry"),
            blank_to_null("region").alias("region"),
            F.col("trial_start_date").cast("date").alias("trial_start_date"),
            lower_trim("subscription_status").alias("subscription_status"),
            title_case("current_plan_name").alias("current_plan_name"),
            "current_seat_count",
            "organisation_size_band",
            lower_trim("sales_channel").alias("sales_channel"),
            owner.alias("customer_success_owner"),
            owner.isNotNull().alias("has_cs_owner"),
            F.col("created_at").cast("timestamp_ntz").alias("created_at"),
            F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
        )

    @cached_property
    def stg_subscription_events(self) -> DataFrame:
        e = self.raw_events.select(
            "subscription_event_id",
            "company_id",
            lower_trim("event_type").alias("event_type"),
            title_case("plan_name").alias("plan_name"),
            title_case("previous_plan_name").alias("previous_plan_name"),
            F.col("payment_date").cast("date").alias("payment_date"),
            F.col("subscription_start_date").cast("date").alias("subscription_start_date"),
            F.col("sub_end_date").cast("date").alias("sub_end_date"),
            F.col("trial_end_date").cast("date").alias("trial_end_date"),
            lower_trim("billing_period").alias("billing_period"),
            "seat_count",
            "monthly_recurring_revenue",
            "invoice_amount",
            upper_trim("currency").alias("currency"),
            lower_trim("payment_status").alias("payment_status"),
            F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        )
        return normalise_currency(e, ["monthly_recurring_revenue", "invoice_amount"], self.config.eur_gbp_rate)

    @cached_property
    def usage_cleaned(self) -> DataFrame:
        """Usage rows with cleaned text, before duplicate numbering."""
        u = self.raw_usage
        return u.select(
            "usage_id",
            "company_id",
            F.col("usage_datetime").cast("timestamp_ntz").alias("usage_at"),
            "credit_amount",
            title_case("usage_category").alias("usage_category"),
            blank_to_null("usage_subcategory").alias("usage_subcategory"),
            "user_count_in_event",
            "seat_count_at_time",
            "academic_period",
            lower_trim("source_system").alias("source_system"),
            F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        )

    @cached_property
    def stg_usage_events(self) -> DataFrame:
        """Every usage row with its number inside its duplicate group (by created_at, then
        usage_id, nulls last). A group of many identical copies is numbered in bounded
        pieces, so no task holds a whole hot group (see `number_within_slices`)."""
        return flag_duplicates(self.usage_cleaned, USAGE_DUPLICATE_KEY, list(USAGE_INSTANCE_ORDER))

    @cached_property
    def kept_usage(self) -> DataFrame:
        """Usage without probable duplicates: the first instance of each duplicate group.

        Written as a top-1 per group so that Spark plans a partial WindowGroupLimit before
        the shuffle: a group of many copies is cut down inside each map task.
        """
        return first_per_key(
            self.usage_cleaned, USAGE_DUPLICATE_KEY, [F.col(c).asc_nulls_last() for c in USAGE_INSTANCE_ORDER]
        )

    # ------------------------------------------------------------- intermediate

    def _events_of(self, *types: str) -> DataFrame:
        return self.stg_subscription_events.where(F.col("event_type").isin(*types))

    @cached_property
    def int_trial_periods(self) -> DataFrame:
        return self._events_of("trial_start").select(
            "company_id",
            F.col("created_at").alias("trial_started_at"),
            "trial_end_date",
        )

    @cached_property
    def trial_multiplicity(self) -> DataFrame:
        """Trial rows per non-null company: how often each usage row repeats in the usage fact."""
        return (
            self.int_trial_periods.where(F.col("company_id").isNotNull())
            .groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("trial_rows"))
        )

    @cached_property
    def kept_usage_keys(self) -> DataFrame:
        """One row per kept usage, holding only the duplicate-key columns.

        Every duplicate group keeps exactly one row, and all rows of a group share these
        columns, so the distinct keys are the kept usage restricted to them. Spark computes
        this with hash aggregation and a map-side partial aggregate: a group of many copies
        collapses inside each map task and no sort is needed. Reports that read only these
        columns (company, time, credits, category, users) use this instead of `kept_usage`.
        """
        return self.usage_cleaned.select(*USAGE_DUPLICATE_KEY).distinct()

    @cached_property
    def usage_day_category(self) -> DataFrame:
        """Kept usage pre-aggregated by company, usage date and category.

        Carries everything the per-company reports need: row counts (usage ids are never
        null in the extract, so rows and ids count alike), exact credit sums, peak users,
        the latest timestamp, and the part of the day at exactly midnight (trial windows that
        close at midnight include it). Rows with a null time keep a null date and never fall
        in a window.
        """
        u = self.kept_usage_keys.withColumn("usage_date", F.to_date("usage_at"))
        at_midnight = F.col("usage_at") == F.col("usage_date").cast("timestamp_ntz")
        return u.groupBy("company_id", "usage_date", "usage_category").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("credit_amount").cast(SUM_TYPE)).alias("credits"),
            F.max("user_count_in_event").alias("peak_users"),
            F.max("usage_at").alias("last_usage_at"),
            F.count(F.when(at_midnight, 1)).alias("midnight_rows"),
            F.sum(F.when(at_midnight, F.col("credit_amount").cast(SUM_TYPE))).alias("midnight_credits"),
        )

    @cached_property
    def fct_usage_day_category(self) -> DataFrame:
        """`usage_day_category` as seen through `fct_usage_events`: counts and credits are
        multiplied by the company's trial rows, as the fact repeats usage once per trial."""
        mult = F.coalesce(F.col("trial_rows"), F.lit(1))
        d = self.usage_day_category.join(self.trial_multiplicity, "company_id", "left")
        return d.select(
            "company_id", "usage_date", "usage_category",
            (F.col("rows") * mult).alias("rows"),
            (F.col("credits") * mult.cast(SUM_TYPE)).cast(SUM_TYPE).alias("credits"),
            "peak_users",
            "last_usage_at",
        )

    def usage_days_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """`fct_usage_day_category` of some days. Duplicates share their time, so the scan reads these days only."""
        if self.usage_is_stored:
            return self.fct_usage_day_category.where(F.col("usage_date").between(first, last))
        opening, closing = (dt.datetime.combine(day, dt.time()) for day in (first, last + dt.timedelta(days=1)))
        usage = self.raw_usage.where(
            (F.col("usage_datetime") >= F.lit(str(opening)).cast("timestamp_ntz"))
            & (F.col("usage_datetime") < F.lit(str(closing)).cast("timestamp_ntz"))
        )
        return Lifecycle(self.spark, self.raw_customers, self.raw_events, usage, self.config).fct_usage_day_category

    def _within_trials(self, usage: DataFrame, day: F.Column) -> DataFrame:
        """The rows of `usage` whose `day` lies in a trial of their company or is the day after one."""
        trials = self.int_trial_periods.select(
            F.col("company_id").alias("_trial_company"),
            F.to_date("trial_started_at").alias("_first_day"),
            F.date_add("trial_end_date", 1).alias("_closing_day"),
        )
        within = (F.col("company_id") == F.col("_trial_company")) & day.between(F.col("_first_day"), F.col("_closing_day"))
        return usage.join(trials, within, "left_semi")

    @cached_property
    def _trial_usage_models(self) -> "Lifecycle":
        """The same models over the usage in trials alone.

        Most usage lies outside of trials and is left out before duplicates are looked for. Duplicates
        share their company and time, so a group of them stays or goes as a whole."""
        usage = self._within_trials(self.raw_usage, F.to_date(F.col("usage_datetime").cast("timestamp_ntz")))
        return Lifecycle(self.spark, self.raw_customers, self.raw_events, usage, self.config)

    @cached_property
    def int_trial_usage(self) -> DataFrame:
        cfg_zero = F.lit(0).cast(SUM_TYPE)
        t = self.int_trial_periods.select(
            "company_id",
            F.to_date("trial_started_at").alias("start_day"),
            "trial_end_date",
            F.date_add("trial_end_date", 1).alias("closing_day"),
        )
        d = self._trial_usage_models.usage_day_category.select(
            "company_id", "usage_date", "usage_category", "rows", "credits", "midnight_rows", "midnight_credits"
        )
        j = interval_join(t, d, "company_id", "start_day", "closing_day", "usage_date")
        in_days = F.col("usage_date") <= F.col("trial_end_date")
        at_close = F.col("usage_date") == F.col("closing_day")
        ev = F.when(in_days, F.col("rows")).when(at_close, F.col("midnight_rows"))
        cr = F.when(in_days, F.col("credits")).when(at_close, F.col("midnight_credits"))
        touched = F.when(in_days | (at_close & (F.col("midnight_rows") > 0)), F.col("usage_category"))
        return j.groupBy("company_id").agg(
            F.coalesce(F.sum(ev), F.lit(0)).cast("long").alias("trial_usage_events"),
            round_half_away(F.coalesce(F.sum(cr), cfg_zero).cast("double"), 1).alias("trial_credits"),
            F.count_distinct(touched).cast("long").alias("trial_categories_touched"),
        )

    @cached_property
    def company_event_facts(self) -> DataFrame:
        """First conversion, latest churn and latest billed event of every company, from one
        aggregation over the event log (one scan and one shuffle instead of three).

        Each fact is a conditional `min_by`/`max_by`: rows of other types carry a null
        ordering and are ignored. Orderings put a null date or id last, as the definitions
        require, by leading with a "has value" flag. Partial aggregation runs map-side, so a
        company with many events is reduced before the shuffle.
        """
        cfg = self.config
        e = self.stg_subscription_events
        et = F.col("event_type")

        def when_type(types, col):
            return F.when(et.isin(*types), col)

        # Earliest subscription_start_date, then the smaller event id, nulls last.
        first_order = F.struct(
            F.col("subscription_start_date").isNull(), F.col("subscription_start_date"),
            F.col("subscription_event_id").isNull(), F.col("subscription_event_id"),
        )
        # Latest created_at, then the larger event id, nulls last.
        latest_order = F.struct(
            F.col("created_at").isNotNull(), F.col("created_at"),
            F.col("subscription_event_id").isNotNull(), F.col("subscription_event_id"),
        )
        conversion = F.struct(
            F.lit(True).alias("found"),
            F.col("subscription_start_date").alias("first_paid_date"),
            F.col("plan_name").alias("first_paid_plan"),
            F.col("billing_period").alias("first_billing_period"),
            F.col("monthly_recurring_revenue_gbp").alias("first_mrr"),
            F.col("seat_count").alias("first_paid_seats"),
        )
        churn = F.struct(
            F.lit(True).alias("found"),
            F.col("event_type").alias("churn_type"),
            F.coalesce(F.col("sub_end_date"), F.to_date("created_at")).alias("churn_date"),
            F.col("monthly_recurring_revenue_gbp").alias("mrr_at_churn"),
        )
        billed = F.struct(
            F.lit(True).alias("found"),
            F.col("monthly_recurring_revenue_gbp").alias("current_mrr"),
            F.col("billing_period").alias("current_billing_period"),
            F.col("plan_name").alias("latest_billed_plan"),
            F.to_date("created_at").alias("mrr_as_of_date"),
        )
        return e.groupBy("company_id").agg(
            F.min_by(when_type(["converted"], conversion), when_type(["converted"], first_order)).alias("conv"),
            F.max_by(when_type(cfg.churn_event_types, churn), when_type(cfg.churn_event_types, latest_order))
            .alias("churn"),
            F.max_by(when_type(cfg.billed_event_types, billed), when_type(cfg.billed_event_types, latest_order))
            .alias("billed"),
        )

    def _fact(self, name: str, columns) -> DataFrame:
        f = self.company_event_facts.where(F.col(f"{name}.found"))
        return f.select("company_id", *[F.col(f"{name}.{c}").alias(c) for c in columns])

    @cached_property
    def int_conversions(self) -> DataFrame:
        return self._fact(
            "conv", ["first_paid_date", "first_paid_plan", "first_billing_period", "first_mrr", "first_paid_seats"]
        )

    @cached_property
    def int_churns(self) -> DataFrame:
        return self._fact("churn", ["churn_type", "churn_date", "mrr_at_churn"])

    @cached_property
    def int_latest_mrr(self) -> DataFrame:
        return self._fact("billed", ["current_mrr", "current_billing_period", "latest_billed_plan", "mrr_as_of_date"])

    @cached_property
    def mrr_changes(self) -> DataFrame:
        """Dated MRR level changes, carrying the event id used to break ties."""
        cfg = self.config
        e = self._events_of(*cfg.level_event_types, *cfg.churn_event_types)
        is_churn = F.col("event_type").isin(*cfg.churn_event_types)
        created_day = F.to_date("created_at")
        return e.select(
            "company_id",
            F.when(is_churn, F.coalesce("sub_end_date", created_day))
            .otherwise(F.coalesce("subscription_start_date", created_day))
            .alias("effective_date"),
            F.when(is_churn, F.lit(0.0)).otherwise(F.col("monthly_recurring_revenue_gbp")).alias("new_mrr"),
            "event_type",
            "subscription_event_id",
            "currency",
            "monthly_recurring_revenue",
            "created_at",
        )

    @cached_property
    def int_mrr_change_events(self) -> DataFrame:
        return self.mrr_changes.select("company_id", "effective_date", "new_mrr", "event_type")

    # -------------------------------------------------------------------- marts

    @cached_property
    def dim_customers(self) -> DataFrame:
        cfg = self.config
        c = self.stg_customers
        trials = self.int_trial_periods.select("company_id", "trial_end_date")
        facts = self.company_event_facts.where(F.col("company_id").isNotNull()).select(
            "company_id",
            F.when(F.col("conv.found"), F.lit(True)).alias("_converted"),
            F.col("conv.first_paid_date").alias("first_paid_date"),
            F.col("conv.first_paid_plan").alias("first_paid_plan"),
            F.col("conv.first_billing_period").alias("first_billing_period"),
            F.col("churn.churn_type").alias("churn_type"),
            F.col("churn.churn_date").alias("churn_date"),
            F.col("billed.current_mrr").alias("current_mrr"),
            F.col("billed.current_billing_period").alias("current_billing_period"),
        )
        # The event facts hold one row per company, so joining them once is the same as
        # joining the conversion, churn and latest-MRR models one after another.
        j = (
            c.join(trials, "company_id", "left")
            .join(facts, "company_id", "left")
            .join(self.int_trial_usage, "company_id", "left")
        )
        churned = F.col("subscription_status").isin(*cfg.churn_event_types)
        converted = F.col("_converted").isNotNull()
        return j.select(
            "company_id", "company_name", "industry", "region", "organisation_size_band", "sales_channel",
            "customer_success_owner", "has_cs_owner", "subscription_status", "current_plan_name",
            "current_seat_count", "trial_start_date", "trial_end_date", "trial_usage_events", "trial_credits",
            "trial_categories_touched",
            converted.alias("ever_converted"),
            "first_paid_date", "first_paid_plan", "first_billing_period",
            F.datediff("first_paid_date", "trial_start_date").cast("long").alias("days_to_convert"),
            churned.alias("has_churned"),
            "churn_type", "churn_date",
            F.when(
                churned,
                round_half_away(F.datediff("churn_date", "first_paid_date") / F.lit(cfg.days_per_month), 1),
            ).alias("tenure_months_at_churn"),
            F.when(converted & ~churned, F.col("current_mrr")).otherwise(F.lit(0.0)).alias("current_mrr"),
            "current_billing_period",
        )

    @cached_property
    def fct_subscription_events(self) -> DataFrame:
        return self.stg_subscription_events.select(
            "subscription_event_id", "company_id", "event_type", "plan_name", "previous_plan_name", "payment_date",
            "subscription_start_date", "sub_end_date", "trial_end_date", "billing_period", "seat_count",
            "monthly_recurring_revenue", "monthly_recurring_revenue_gbp", "invoice_amount", "invoice_amount_gbp",
            "currency", "payment_status", "created_at",
        )

    @cached_property
    def trial_close_flags(self) -> DataFrame:
        """Per non-null company: one row per trial (its last day) and the conversion marker.

        A converted company without a trial gets one row with a null trial end, so the usage
        fact repeats its usage once and flags it false.
        """
        trials = self.int_trial_periods.where(F.col("company_id").isNotNull()).select("company_id", "trial_end_date")
        conv = self.int_conversions.where(F.col("company_id").isNotNull()).select(
            "company_id", F.lit(True).alias("converted")
        )
        return trials.join(conv, "company_id", "full")

    @cached_property
    def fct_usage_events(self) -> DataFrame:
        u = self.kept_usage.join(self.trial_close_flags, "company_id", "left")
        flag = F.when(F.col("converted").isNotNull(), F.lit(False)).otherwise(
            F.col("usage_at") > midnight_after("trial_end_date")
        )
        return u.select(
            "usage_id", "company_id", "usage_at",
            F.to_date("usage_at").alias("usage_date"),
            F.trunc(F.to_date("usage_at"), "month").cast("timestamp_ntz").alias("usage_month"),
            "credit_amount", "usage_category", "usage_subcategory", "user_count_in_event", "seat_count_at_time",
            "academic_period", "source_system",
            flag.alias("is_post_trial_unconverted_usage"),
        )

    @cached_property
    def mrr_winners(self) -> DataFrame:
        cfg = self.config
        return monthly_winners(self.mrr_changes, cfg.spine_start, cfg.spine_end)

    @cached_property
    def fct_mrr_monthly(self) -> DataFrame:
        cfg = self.config
        return monthly_mrr_report(self.spark, self.mrr_winners, cfg.spine_start, cfg.spine_end)

    @cached_property
    def company_month_mrr(self) -> DataFrame:
        cfg = self.config
        p = company_month_panel(self.spark, self.mrr_winners, cfg.spine_start, cfg.spine_end)
        return p.select(
            "month_end", "company_id", F.col("value").alias("mrr"),
            F.coalesce(F.col("value") > 0, F.lit(False)).alias("is_active"),
        )

    # ------------------------------------------------------------------ reports

    @cached_property
    def rpt_trial_activation(self) -> DataFrame:
        cfg = self.config
        t = self.int_trial_periods.select(
            "company_id", F.to_date("trial_started_at").alias("start_day"), "trial_end_date"
        )
        if self.usage_is_stored:
            days = self._within_trials(self.fct_usage_day_category, F.col("usage_date"))
        else:
            days = self._trial_usage_models.fct_usage_day_category
        d = days.select("company_id", "usage_date", "usage_category", "rows", "credits")
        j = interval_join(t, d, "company_id", "start_day", "trial_end_date", "usage_date")
        usage = j.groupBy("company_id").agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("trial_usage_events"),
            round_half_away(F.coalesce(F.sum("credits"), F.lit(0).cast(SUM_TYPE)).cast("double"), 1).alias(
                "trial_credits"
            ),
            F.count_distinct("usage_category").cast("long").alias("trial_categories_touched"),
            F.count_distinct("usage_date").cast("long").alias("trial_active_days"),
        )
        customers = self.stg_customers.select("company_id", "sales_channel", "has_cs_owner")
        conv = self.int_conversions.select("company_id", F.lit(True).alias("_converted"))
        r = (
            self.int_trial_periods.select("company_id")
            .join(customers, "company_id")
            .join(usage, "company_id", "left")
            .join(conv, "company_id", "left")
        )
        events = F.col("trial_usage_events")
        band = (
            F.when(events == 0, "0").when(events <= 3, "1-3").when(events <= 6, "4-6")
            .when(events <= 10, "7-10").when(events.isNotNull(), "11+")
        )
        return r.select(
            "company_id", "sales_channel", "has_cs_owner", "trial_usage_events", "trial_credits",
            "trial_categories_touched", "trial_active_days",
            band.alias("trial_usage_band"),
            (
                (F.col("trial_active_days") >= cfg.activation_min_days)
                & (F.col("trial_categories_touched") >= cfg.activation_min_categories)
            ).alias("is_activated"),
            F.col("_converted").isNotNull().alias("ever_converted"),
        )

    # The three reports below are computed for a list of reporting dates at once: every
    # company-grain input carries an `as_of_date` column (a bounded explode of the configured
    # dates, never a join against data). Usage in windows that grow from date to date is added up
    # once and carried on (`_running_totals`); a 30-day window holds a day for one or two month
    # ends. The regular reports are the one-date case; the month-end backfill passes the whole spine.

    @staticmethod
    def _dates_array(dates) -> F.Column:
        return F.array(*[F.lit(d) for d in dates])

    def _with_dates(self, df: DataFrame, dates) -> DataFrame:
        return df.select(F.explode(self._dates_array(dates)).alias("as_of_date"), "*")

    def _running_totals(self, days: DataFrame, dates, counts, sums=(), maxima=(), latest_first=False) -> DataFrame:
        """Company totals of `days` for each reporting date m with days for which `counts(m)` holds.

        A day that counts towards a date must count towards all later dates, or with `latest_first`
        all earlier ones. So days are added up by the first date that they count towards, and the
        totals run on from there: no day is repeated for every date."""
        ordered = self._dates_array(sorted(set(dates), reverse=latest_first))
        first = F.array_position(F.transform(ordered, lambda m: F.coalesce(counts(m), F.lit(False))), True)
        added = days.withColumn("_first", first.cast("int")).where("_first > 0").groupBy("company_id", "_first").agg(
            *[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in maxima]
        )
        order = Window.partitionBy("company_id").orderBy("_first")
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        following = F.coalesce(F.lead("_first").over(order), F.size(ordered) + 1)
        return added.select(
            "company_id",
            *[F.sum(c).over(so_far).alias(c) for c in sums], *[F.max(c).over(so_far).alias(c) for c in maxima],
            F.slice(ordered, F.col("_first"), following - F.col("_first")).alias("_dates"),
        ).select(F.explode("_dates").alias("as_of_date"), "company_id", *sums, *maxima)

    def _churn_signals(self, dates) -> DataFrame:
        conv = self._with_dates(
            self.dim_customers.where(F.col("ever_converted")).select(
                "company_id", "first_paid_date", "has_churned", "churn_type", "churn_date"
            ),
            dates,
        )
        end = F.coalesce(F.col("churn_date"), F.col("as_of_date"))
        tenure = conv.select(
            "as_of_date", "company_id",
            F.greatest(F.lit(1), month_boundaries_between("first_paid_date", end) + 1).cast("long").alias(
                "months_subscribed"
            ),
        )
        d = self.fct_usage_day_category.where(F.col("company_id").isNotNull()).groupBy("company_id", "usage_date").agg(
            F.sum("rows").alias("rows")
        )
        # All rows of a company have the same period; its usage repeats with them, its active days don't.
        periods = (
            self.dim_customers.where(F.col("ever_converted"))
            .groupBy("company_id", "first_paid_date", "churn_date")
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("last_day", F.coalesce("churn_date", F.lit(max(dates))))
        )
        used = interval_join(periods, d, "company_id", "first_paid_date", "last_day", "usage_date").select(
            "company_id", "usage_date", "first_paid_date", "churn_date",
            (F.col("rows") * F.col("copies")).alias("events_post_conversion"),
            F.lit(1).alias("active_days_post_conversion"),
        )
        # Each usage day counts towards the reporting dates whose subscribed period holds it.
        post = self._running_totals(
            used, dates,
            lambda m: (F.col("usage_date") >= F.col("first_paid_date"))
            & (F.col("usage_date") <= F.coalesce(F.col("churn_date"), m)),
            sums=["events_post_conversion", "active_days_post_conversion"],
        )
        cancels = self.fct_subscription_events.where(F.col("event_type") == "cancellation_scheduled").select(
            "company_id", F.to_date("created_at").alias("cancel_day")
        )
        anchors = self.dim_customers.where(F.col("ever_converted")).select("company_id", "churn_date")
        notice = last_event_before(
            anchors, cancels, "company_id", "churn_date", "cancel_day", "cancellation_scheduled_date"
        ).groupBy("company_id").agg(F.max("cancellation_scheduled_date").alias("cancellation_scheduled_date"))
        r = (
            conv.join(tenure, ["as_of_date", "company_id"])
            .join(post, ["as_of_date", "company_id"], "left")
            .join(notice, "company_id", "left")
        )
        events = F.coalesce(F.col("events_post_conversion"), F.lit(0))
        rate = events / F.col("months_subscribed")
        voluntary = F.col("churn_type") == "voluntary_churn"
        return r.select(
            "as_of_date", "company_id", "first_paid_date", "months_subscribed",
            events.cast("long").alias("events_post_conversion"),
            F.coalesce(F.col("active_days_post_conversion"), F.lit(0)).cast("long").alias(
                "active_days_post_conversion"
            ),
            round_half_away(rate, 2).alias("events_per_month"),
            band_metric(rate, [2, 4, 6], ["<2", "2-3.9", "4-5.9", "6+"]).alias("engagement_band"),
            "has_churned", "churn_type",
            F.coalesce(F.col("has_churned") & voluntary, F.lit(False)).alias("is_voluntary_churn"),
            "churn_date", "cancellation_scheduled_date",
            F.when(
                voluntary & F.col("cancellation_scheduled_date").isNotNull(),
                F.datediff("churn_date", "cancellation_scheduled_date").cast("long"),
            ).alias("days_cancellation_to_churn"),
        )

    @cached_property
    def rpt_churn_signals(self) -> DataFrame:
        return self._churn_signals([self.config.as_of_date]).drop("as_of_date")

    @cached_property
    def plan_seat_caps(self) -> DataFrame:
        """Seat cap per standard plan (a configured lookup, a handful of rows)."""
        rows = [(name, int(cap)) for name, cap in self.config.plan_seat_caps]
        return self.spark.createDataFrame(rows, "current_plan_name string, plan_seat_cap bigint")

    def _expansion_candidates(self, dates, usage_days: DataFrame | None = None) -> DataFrame:
        cfg = self.config
        c = self.dim_customers.where(
            F.col("subscription_status").isin(*cfg.live_statuses) & F.col("ever_converted")
        ).select(
            "company_id", "company_name", "industry", "sales_channel", "current_plan_name", "current_seat_count",
            "current_mrr", "current_billing_period", "subscription_status",
        )
        caps = self._with_dates(c.join(F.broadcast(self.plan_seat_caps), "current_plan_name", "left"), dates)
        # Usage dates m - (window - 1) .. m count towards reporting date m.
        span = cfg.expansion_window_days - 1
        in_window = F.filter(
            self._dates_array(dates),
            lambda m: (F.col("usage_date") >= F.date_sub(m, span)) & (F.col("usage_date") <= m),
        )
        usage_days = self.fct_usage_day_category if usage_days is None else usage_days
        d = usage_days.select(
            "company_id", "usage_date", "rows", "credits", "peak_users", F.explode(in_window).alias("as_of_date")
        )
        usage = d.groupBy("as_of_date", "company_id").agg(
            F.sum("rows").cast("long").alias("events_30d"),
            F.count_distinct("usage_date").cast("long").alias("active_days_30d"),
            F.sum("credits").alias("credits_30d"),
            F.max("peak_users").alias("max_concurrent_users_30d"),
        )
        upgrades = self.fct_subscription_events.groupBy("company_id").agg(
            F.count(F.when(F.col("event_type") == "upgrade", 1)).alias("previous_upgrades")
        )
        r = caps.join(usage, ["as_of_date", "company_id"], "left").join(upgrades, "company_id", "left")
        capacity = safe_divide(F.col("current_seat_count"), F.col("plan_seat_cap"))
        peak = F.coalesce(F.col("max_concurrent_users_30d"), F.lit(0))
        events = F.coalesce(F.col("events_30d"), F.lit(0)).cast("long")
        days = F.coalesce(F.col("active_days_30d"), F.lit(0)).cast("long")
        ups = F.coalesce(F.col("previous_upgrades"), F.lit(0)).cast("long")
        return r.select(
            "as_of_date",
            "company_id", "company_name", "industry", "sales_channel", "current_plan_name", "current_billing_period",
            "current_seat_count",
            F.col("plan_seat_cap").cast("long").alias("plan_seat_cap"),
            "current_mrr",
            round_half_away(capacity, 3).alias("plan_capacity_utilisation"),
            events.alias("events_30d"),
            days.alias("active_days_30d"),
            round_half_away(F.coalesce(F.col("credits_30d"), F.lit(0).cast(SUM_TYPE)).cast("double"), 1).alias(
                "credits_30d"
            ),
            peak.cast("long").alias("max_concurrent_users_30d"),
            round_half_away(safe_divide(peak, F.col("current_seat_count")), 3).alias("seat_utilisation_30d"),
            ups.alias("previous_upgrades"),
            (
                F.coalesce(capacity >= F.lit(cfg.expansion_min_capacity), F.lit(False))
                & (events >= cfg.expansion_min_events)
                & (days >= cfg.expansion_min_active_days)
                & (ups == 0)
            ).alias("flag_expansion_ready"),
        )

    @cached_property
    def rpt_expansion_candidates(self) -> DataFrame:
        last = self.config.as_of_date
        first = last - dt.timedelta(days=self.config.expansion_window_days - 1)
        return self._expansion_candidates([last], self.usage_days_between(first, last)).drop("as_of_date")

    def customer_health_over(self, dates, statuses=None) -> DataFrame:
        """`rpt_customer_health` for each reporting date in `dates`, with an `as_of_date` column.

        `statuses` widens the accounts covered (default: the live statuses)."""
        cfg = self.config
        c = self._with_dates(
            self.dim_customers.where(F.col("subscription_status").isin(*(statuses or cfg.live_statuses))).select(
                "company_id", "company_name", "industry", "sales_channel", "subscription_status",
                "current_plan_name", "current_seat_count", "current_mrr", "current_billing_period",
                "customer_success_owner",
            ),
            dates,
        )
        # The window opens at midnight `health_window_days` before the reporting date and has
        # no upper bound, so usage recorded after the reporting date is counted too.
        d = self.fct_usage_day_category.select(
            "company_id", "usage_date", F.col("rows").alias("events_180d"), F.col("credits").alias("credits_180d"),
            "last_usage_at", F.col("peak_users").alias("max_users_180d"),
        )
        usage = self._running_totals(
            d, dates, lambda m: F.col("usage_date") >= F.date_sub(m, cfg.health_window_days),
            sums=["events_180d", "credits_180d"], maxima=["last_usage_at", "max_users_180d"], latest_first=True,
        )
        churn = self._churn_signals(dates).select("as_of_date", "company_id", "events_per_month", "engagement_band")
        exp = self._expansion_candidates(dates).select(
            "as_of_date", "company_id", "seat_utilisation_30d", "events_30d", "active_days_30d", "flag_expansion_ready"
        )
        keys = ["as_of_date", "company_id"]
        r = c.join(usage, keys, "left").join(churn, keys, "left").join(exp, keys, "left")
        events = F.coalesce(F.col("events_180d"), F.lit(0)).cast("long")
        since = F.datediff(F.col("as_of_date"), F.to_date("last_usage_at")).cast("long")
        return r.select(
            "as_of_date",
            "company_id", "company_name", "industry", "sales_channel", "subscription_status", "current_plan_name",
            "current_seat_count", "current_mrr", "current_billing_period", "customer_success_owner",
            events.alias("events_180d"),
            round_half_away(F.coalesce(F.col("credits_180d"), F.lit(0).cast(SUM_TYPE)).cast("double"), 1).alias(
                "credits_180d"
            ),
            "last_usage_at",
            since.alias("days_since_last_usage"),
            round_half_away(
                safe_divide(F.coalesce(F.col("max_users_180d"), F.lit(0)), F.col("current_seat_count")), 3
            ).alias("peak_user_utilisation_180d"),
            ((events == 0) | (since > cfg.no_engagement_days)).alias("flag_no_recent_engagement"),
            "events_per_month", "engagement_band",
            (F.col("engagement_band") == "<2").alias("flag_low_sustained_engagement"),
            (F.col("subscription_status") == "past_due").alias("flag_past_due"),
            "seat_utilisation_30d",
            F.col("events_30d").cast("long").alias("events_30d"),
            F.col("active_days_30d").cast("long").alias("active_days_30d"),
            F.coalesce(F.col("flag_expansion_ready"), F.lit(False)).alias("flag_expansion_ready"),
        )

    @cached_property
    def rpt_customer_health(self) -> DataFrame:
        return self.customer_health_over([self.config.as_of_date]).drop("as_of_date")

    # ---------------------------------------------------------------- catalogue

    def model(self, name: str) -> DataFrame:
        """A model by name (any staging, intermediate, mart or report model)."""
        if name not in VIEW_NAMES + MART_NAMES + ("company_month_mrr",):
            raise KeyError(name)
        return getattr(self, name)
