"""Parameters of the lifecycle models.

`as_of_date` is the reporting date ("today" for every report) and `eur_gbp_rate` the fixed
EUR to GBP rate used for revenue normalisation. The remaining fields are business rules the
models apply: the first month of the MRR spine, plan seat caps, usage bands and the
thresholds of the health and expansion flags.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class LifecycleConfig:
    as_of_date: dt.date = dt.date(2026, 6, 30)
    eur_gbp_rate: float = 0.86
    # First month of the month-end MRR spine (the product launch month).
    spine_start: dt.date = dt.date(2023, 7, 1)
    # Seat capacity of each standard plan; other plans have no cap.
    plan_seat_caps: tuple[tuple[str, int], ...] = (("Small", 100), ("Medium", 500), ("Large", 1000))
    # Days per month used to express tenure in months.
    days_per_month: float = 30.44
    # Trailing usage windows of the expansion and health reports, in days.
    expansion_window_days: int = 30
    health_window_days: int = 180
    # A live account is flagged as disengaged after this many days without usage.
    no_engagement_days: int = 60
    # Trial activation: at least this many active days and distinct categories.
    activation_min_days: int = 4
    activation_min_categories: int = 3
    # Expansion readiness thresholds.
    expansion_min_capacity: float = 0.90
    expansion_min_events: int = 5
    expansion_min_active_days: int = 3
    # Session gap of the usage sessionisation, in minutes.
    session_gap_minutes: int = 30
    # Statuses of live (not churned, not in trial) accounts.
    live_statuses: tuple[str, ...] = ("active", "past_due", "paused")
    churn_event_types: tuple[str, ...] = ("voluntary_churn", "delinquent_churn")
    # Events that set a new MRR level, and those that also carry billing (renewals).
    level_event_types: tuple[str, ...] = ("converted", "reactivation", "upgrade", "downgrade")
    billed_event_types: tuple[str, ...] = ("converted", "renewal", "upgrade", "downgrade", "reactivation")
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def spine_end(self) -> dt.date:
        """Last day of the month holding `as_of_date`."""
        nxt = dt.date(self.as_of_date.year + (self.as_of_date.month == 12), self.as_of_date.month % 12 + 1, 1)
        return nxt - dt.timedelta(days=1)


# Allowed values of the cleaned categorical columns.
INDUSTRIES = ("School", "Private Education", "Library", "University", "Training Provider", "Further Education", "Other")
SUBSCRIPTION_STATUSES = ("trial", "active", "past_due", "paused", "voluntary_churn", "delinquent_churn")
PLAN_NAMES = ("Small", "Medium", "Large", "Bespoke")
EVENT_TYPES = (
    "trial_start", "converted", "renewal", "upgrade", "downgrade", "voluntary_churn",
    "delinquent_churn", "reactivation", "payment_failed", "payment_recovered", "cancellation_scheduled",
)
USAGE_CATEGORIES = ("Cognitive", "Theoretical", "Technical")
