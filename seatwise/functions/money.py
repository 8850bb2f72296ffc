"""Reporting-currency normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.numeric import round_half_away
from seatwise.functions.text import upper_trim


def normalise_currency(
    df: DataFrame,
    amounts: Sequence[str],
    rate: float,
    currency: str = "currency",
    converted: str = "EUR",
    suffix: str = "_gbp",
    places: int = 2,
) -> DataFrame:
    """Add `<amount><suffix>` for each amount: amount x `rate` rounded half away from zero to
    `places` when the cleaned currency is `converted`, otherwise the amount unchanged (any
    other currency, null included, counts as the reporting currency)."""
    is_converted = upper_trim(currency) == converted
    return df.withColumns({
        f"{a}{suffix}": F.when(is_converted, round_half_away(F.col(a) * F.lit(rate), places)).otherwise(F.col(a))
        for a in amounts
    })
