"""The SQL views equal the DataFrame models and read what lies in the folder (appended rows are made up)."""

from __future__ import annotations

import os
import shutil

import pytest

from seatwise import Lifecycle, jobs
from seatwise.plans.views import VIEWS, register_live_views
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
def test_views_equal_the_models(spark, request, folder):
    source = request.getfixturevalue(folder)
    register_live_views(spark, source)
    models = Lifecycle.from_dir(spark, source)
    for name in VIEWS:
        view, model = spark.table(name), models.model(name)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in model.schema], name
        assert_same_rows(view.collect(), model.collect(), model.columns, name)


def test_views_read_files_that_arrive_later(spark, odd_dir, scratch_dir):
    """One extract is Parquet, the others CSV."""
    tables = {name: spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(200) for name in ("customer_data", "subscription_events", "usage_data")}
    tables["customer_data"].write.parquet(f"{scratch_dir}/customer_data.parquet")
    for name in ("subscription_events", "usage_data"):
        tables[name].write.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{scratch_dir}/{name}.csv", header=True)
    before = {r.view_name: r.row_count for r in jobs.publish_views(spark, scratch_dir).collect()}
    assert set(before) == set(VIEWS) and before["stg_customers"] == before["stg_usage_events"] == 200
    tables["customer_data"].limit(5).write.mode("append").parquet(f"{scratch_dir}/customer_data.parquet")
    part = next(f for f in os.listdir(f"{scratch_dir}/usage_data.csv") if f.endswith(".csv"))
    shutil.copy(f"{scratch_dir}/usage_data.csv/{part}", f"{scratch_dir}/usage_data.csv/part-later.csv")
    assert spark.table("stg_customers").count() == 205 and spark.table("stg_usage_events").count() == 400
    assert spark.sql("SELECT count_if(is_probable_duplicate) AS n FROM stg_usage_events").first().n >= 200
