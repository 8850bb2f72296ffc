"""Typed readers of the raw extracts and writers of the published tables."""

from seatwise.sources.schemas import CUSTOMER_DATA, FX_RATES, SUBSCRIPTION_EVENTS, USAGE_DATA, SOURCE_SCHEMAS
from seatwise.sources.readers import (
    SchemaMismatchError, read_source, scan_customers, scan_fx_rates, scan_subscription_events, scan_usage,
    source_path,
)

__all__ = [
    "CUSTOMER_DATA", "FX_RATES", "SUBSCRIPTION_EVENTS", "USAGE_DATA", "SOURCE_SCHEMAS",
    "SchemaMismatchError", "read_source", "scan_customers", "scan_fx_rates", "scan_subscription_events",
    "scan_usage", "source_path",
]
