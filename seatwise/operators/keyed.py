"""Numbering and top-1 selection within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add `name`, the 1-based position of each row in its key group under `order`.

    Nulls in the key columns form groups of their own (null equals null).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def _top1(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    rn = "__rank_in_key"
    return number_within_groups(df, keys, order, rn).where(F.col(rn) == 1).drop(rn)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Earliest row per key under `order` (pass explicit null ordering in `order`)."""
    return _top1(df, keys, order)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Latest row per key; `order` lists the descending sort, most significant first."""
    return _top1(df, keys, order)


def number_within_slices(
    df: DataFrame, keys: Sequence[str], slice_of: Column, order: Sequence[str], name: str
) -> DataFrame:
    """`number_within_groups` ordered by `order` (ascending, nulls last), one slice of a group at a time.

    `slice_of` must not fall as `order` rises, and be null where the first order column is. Rows are
    numbered inside their slice; the rows of earlier slices are counted with a map-side aggregation
    and added. So a group that holds much of the table spreads over as many tasks as it has slices.
    """
    part, rows, before = "__slice", "__slice_rows", "__rows_before"
    sliced = df.withColumn(part, slice_of)
    earlier = Window.partitionBy(*keys).orderBy(F.col(part).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(*keys, part).agg(F.count(F.lit(1)).alias(rows)).withColumn(
        before, F.coalesce(F.sum(rows).over(earlier), F.lit(0))
    )
    within = Window.partitionBy(*keys, part).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    numbered = sliced.withColumn(name, F.row_number().over(within))
    same = [numbered[c].eqNullSafe(offsets[c]) for c in (*keys, part)]
    position = (offsets[before] + numbered[name]).cast("long").alias(name)
    return numbered.join(offsets, same).select(*(numbered[c] for c in df.columns), position)


def flag_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    number: str = "event_instance_number", flag: str = "is_probable_duplicate") -> DataFrame:
    """Number rows within groups of equal `keys` by `order` (ascending, nulls last; a timestamp
    first) and flag every row after the first as a probable duplicate. Nothing is dropped. Rows
    are numbered hour by hour, so no task holds a whole group."""
    day = F.datediff(F.to_date(order[0]), F.lit("1970-01-01").cast("date"))
    hour = day * 24 + F.hour(order[0])
    numbered = number_within_slices(df, keys, hour, order, number)
    return numbered.withColumn(flag, F.col(number) > 1)
