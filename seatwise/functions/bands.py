"""Banding of a metric into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_metric(value: Column, upper_bounds: Sequence[float], labels: Sequence[str], inclusive: bool = False) -> Column:
    """Label of the first band whose upper bound holds the value.

    `labels` has one more entry than `upper_bounds`; the last label takes everything above the
    last bound. Bounds are exclusive unless `inclusive` is set. A null value gives null.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("labels must have one more entry than upper_bounds")
    expr = None
    for bound, label in zip(upper_bounds, labels):
        cond = value <= F.lit(bound) if inclusive else value < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(value.isNotNull(), F.lit(labels[-1]))
