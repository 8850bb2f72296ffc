"""Builders of small raw extracts for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from seatwise import Lifecycle
from seatwise.sources.schemas import CUSTOMER_DATA, FX_RATES, SUBSCRIPTION_EVENTS, USAGE_DATA


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def _rows(schema, rows):
    names = schema.fieldNames()
    return [tuple(r.get(n) for n in names) for r in rows]


def customer(company_id, **kw):
    base = dict(company_id=company_id, company_name=f"Org {company_id}", industry="School", region="London",
                trial_start_date=d("2026-01-05"), subscription_status="active", current_plan_name="Large",
                current_seat_count=900, organisation_size_band="51-200", sales_channel="inbound",
                customer_success_owner="pod-1", created_at=ts("2026-01-05 10:00:00"),
                updated_at=ts("2026-01-05 10:00:00"))
    base.update(kw)
    return base


_event_ids = iter(range(1, 10**9))


def event(company_id, event_type, **kw):
    base = dict(subscription_event_id=next(_event_ids), company_id=company_id, event_type=event_type,
                plan_name="Large", previous_plan_name=None, payment_date=None, subscription_start_date=None,
                sub_end_date=None, trial_end_date=None, billing_period="monthly", seat_count=900,
                monthly_recurring_revenue=None, invoice_amount=None, currency="GBP", payment_status="paid",
                created_at=ts("2026-01-05 14:00:00"))
    base.update(kw)
    return base


_usage_ids = iter(range(1, 10**9))


def usage(company_id, at, **kw):
    base = dict(usage_id=next(_usage_ids), company_id=company_id, usage_datetime=ts(at), credit_amount=1.0,
                usage_category="Cognitive", usage_subcategory="Puzzles", user_count_in_event=3,
                seat_count_at_time=900, academic_period="2025/26 Spring", source_system="web",
                created_at=ts(at) + dt.timedelta(seconds=30))
    base.update(kw)
    return base


def lifecycle(spark, customers=(), events=(), usages=(), fx=(), config=None) -> Lifecycle:
    c = spark.createDataFrame(_rows(CUSTOMER_DATA, customers), CUSTOMER_DATA)
    e = spark.createDataFrame(_rows(SUBSCRIPTION_EVENTS, events), SUBSCRIPTION_EVENTS)
    u = spark.createDataFrame(_rows(USAGE_DATA, usages), USAGE_DATA)
    f = spark.createDataFrame(_rows(FX_RATES, fx), FX_RATES)
    return Lifecycle(spark, c, e, u, config, f)
