"""Declared schemas of the raw extracts, in source column order."""

from pyspark.sql.types import (
    DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_DATA = _schema(
    ("company_id", LongType()),
    ("company_name", StringType()),
    ("industry", StringType()),
    ("region", StringType()),
    ("trial_start_date", DateType()),
    ("subscription_status", StringType()),
    ("current_plan_name", StringType()),
    ("current_seat_count", LongType()),
    ("organisation_size_band", StringType()),
    ("sales_channel", StringType()),
    ("customer_success_owner", StringType()),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

SUBSCRIPTION_EVENTS = _schema(
    ("subscription_event_id", LongType()),
    ("company_id", LongType()),
    ("event_type", StringType()),
    ("plan_name", StringType()),
    ("previous_plan_name", StringType()),
    ("payment_date", DateType()),
    ("subscription_start_date", DateType()),
    ("sub_end_date", DateType()),
    ("trial_end_date", DateType()),
    ("billing_period", StringType()),
    ("seat_count", LongType()),
    ("monthly_recurring_revenue", DoubleType()),
    ("invoice_amount", DoubleType()),
    ("currency", StringType()),
    ("payment_status", StringType()),
    ("created_at", TimestampNTZType()),
)

USAGE_DATA = _schema(
    ("usage_id", LongType()),
    ("company_id", LongType()),
    ("usage_datetime", TimestampNTZType()),
    ("credit_amount", DoubleType()),
    ("usage_category", StringType()),
    ("usage_subcategory", StringType()),
    ("user_count_in_event", LongType()),
    ("seat_count_at_time", LongType()),
    ("academic_period", StringType()),
    ("source_system", StringType()),
    ("created_at", TimestampNTZType()),
)

FX_RATES = _schema(
    ("rate_date", DateType()),
    ("currency", StringType()),
    ("quote_currency", StringType()),
    ("rate_to_gbp", DoubleType()),
    ("published_at", TimestampNTZType()),
)

SOURCE_SCHEMAS = {
    "customer_data": CUSTOMER_DATA,
    "subscription_events": SUBSCRIPTION_EVENTS,
    "usage_data": USAGE_DATA,
    "fx_rates": FX_RATES,
}
