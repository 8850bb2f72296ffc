"""Reusable relational operators built from DataFrame primitives.

* `keyed`: numbering within groups, first/latest row per key (row_number top-1, which Spark
  plans as a WindowGroupLimit so each map task keeps only its local winners before the shuffle).
* `spine`: month-end calendars of bounded, configured length.
* `monthly_state`: month-end state of step functions (MRR levels) in linear work.
* `asof`: as-of lookup against a calendar-bounded daily table (exchange rates).
* `sessions`: sessionisation that never sends one company's whole history to one task.
"""

from seatwise.operators.keyed import first_per_key, latest_per_key, number_within_groups
from seatwise.operators.spine import month_spine

__all__ = ["first_per_key", "latest_per_key", "number_within_groups", "month_spine"]
