"""Marts updated load by load against marts computed from all rows at once."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
import pytest

from seatwise import Lifecycle
from seatwise.plans.build import MartStore
from seatwise.plans.lifecycle import MART_NAMES
from seatwise.plans.loads import LoadedMarts


@pytest.mark.parametrize("folder", ["odd_dir"])
def test_marts_after_two_loads_equal_a_full_build(spark, request, scratch_dir, folder):
    lc = Lifecycle.from_dir(spark, request.getfixturevalue(folder))
    extracts = [lc.raw_customers, lc.raw_events, lc.raw_usage]
    # Some companies get new rows in the second load, others none; a null company does.
    late = [F.coalesce((F.col("company_id") % 5 == 0) & (F.xxhash64(*rows.columns) % 2 == 0), F.lit(True)) for rows in extracts]
    marts = LoadedMarts(MartStore(spark, scratch_dir, database=f"loads_{uuid.uuid4().hex[:8]}"))
    first = [rows.where(~is_late) for rows, is_late in zip(extracts, late, strict=True)]
    second = [rows.where(is_late) for rows, is_late in zip(extracts, late, strict=True)]
    before = {r.mart_name: r for r in marts.apply("a", *first).collect()}
    report = {r.mart_name: r for r in marts.apply("b", *second).collect()}
    assert list(report) == list(MART_NAMES)
    for mart in MART_NAMES:
        found, expected = marts.store.read(mart), lc.model(mart)
        assert found.columns == expected.columns
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty(), mart
        old = Lifecycle(spark, *first).model(mart)
        row = report[mart]
        assert (before[mart].removed, before[mart].added) == (0, before[mart].rows_after)
        assert tuple(row)[1:] == (old.count(), expected.count(), old.exceptAll(expected).count(), expected.exceptAll(old).count()), mart
    again = marts.apply("b", *second).collect()
    assert all(r.rows_before == r.rows_after == report[r.mart_name].rows_after and r.removed == r.added == 0 for r in again)


def test_changes_count_repeats_and_tell_nulls_apart(spark):
    from seatwise.plans.loads import _changes

    schema = "company_id long, a string, b string"
    before = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, "y", "z"), (3, "old", None)], schema)
    after = spark.createDataFrame([(1, "x", None), (1, None, "x"), (2, "y", "z"), (2, "y", "z")], schema)
    assert _changes(before, after, None) == (2, 2)
    assert _changes(before, after, spark.createDataFrame([(1,)], "changed_id long")) == (1, 1)
