"""Numeric helpers: rounding half away from zero, exact money sums and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money and credits are summed as decimals so the total does not depend on the order in
# which partitions are combined; the scale keeps every digit a double literal can carry here.
SUM_TYPE = DecimalType(32, 10)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, places: int) -> Column:
    """Round a double half away from zero to `places` decimals.

    The value is scaled, rounded to an integer and scaled back, so a double such as 1.005
    (stored as 1.00499...) rounds to 1.0 exactly as its binary value says.
    """
    scale = float(10 ** places)
    return F.round(_col(c).cast("double") * F.lit(scale), 0) / F.lit(scale)


def exact_sum(c) -> Column:
    """Order-independent sum of a double column, returned as a double (null if all null)."""
    return F.sum(_col(c).cast(SUM_TYPE)).cast("double")


def safe_divide(num, den) -> Column:
    """Floating-point division that yields null for a zero or null divisor."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)
