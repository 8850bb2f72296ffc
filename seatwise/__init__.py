"""seatwise: subscription lifecycle analytics on Spark.

The package turns three raw extracts of a seat-based subscription business (a customer
snapshot, a billing/lifecycle event log and a product usage log, plus an optional daily FX
table) into cleaned staging models, company-grain intermediate models, marts and reports:
monthly recurring revenue, trial activation, churn signals, expansion candidates, account
health, data-quality checks and usage analytics.

Every model is a lazy DataFrame built with the DataFrame API, so Catalyst prunes columns,
pushes filters into the Parquet scans and plans the shuffles.
"""

from seatwise.config import LifecycleConfig
from seatwise.plans.lifecycle import Lifecycle

__all__ = ["LifecycleConfig", "Lifecycle"]
