"""Column expressions shared by the models: text cleaning, rounding, date arithmetic, bands."""

from seatwise.functions.text import blank_to_null, lower_trim, title_case, trim_spaces, upper_trim
from seatwise.functions.numeric import exact_sum, round_half_away, safe_divide
from seatwise.functions.dates import day_start, midnight_after, month_boundaries_between, month_start_date
from seatwise.functions.bands import band_metric

__all__ = [
    "blank_to_null", "lower_trim", "title_case", "trim_spaces", "upper_trim",
    "exact_sum", "round_half_away", "safe_divide",
    "day_start", "midnight_after", "month_boundaries_between", "month_start_date",
    "band_metric",
]
