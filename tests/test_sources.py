"""Typed scans: declared schema, failure on malformed extracts (made-up files)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seatwise.sources import SchemaMismatchError, read_source, scan_usage
from seatwise.sources.schemas import CUSTOMER_DATA, USAGE_DATA


def test_scan_keeps_rows_and_types(spark, sf_small):
    df = scan_usage(spark, sf_small)
    assert df.schema == USAGE_DATA
    raw = spark.read.parquet(os.path.join(sf_small, "usage_data.parquet"))
    assert df.count() == raw.count()


def test_missing_column_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "customer_data.parquet")
    spark.createDataFrame([(1, "x")], "company_id bigint, company_name string").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_source(spark, path, CUSTOMER_DATA)


def test_wrong_type_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "usage_data.parquet")
    bad = spark.createDataFrame([("1",)], "usage_id string")
    for f in USAGE_DATA.fields[1:]:
        bad = bad.withColumn(f.name, F.lit(None).cast(f.dataType))
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_source(spark, path, USAGE_DATA)


def test_csv_malformed_value_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "usage_data.csv")
    header = ",".join(USAGE_DATA.fieldNames())
    with open(path, "w") as f:
        f.write(header + "\n")
        f.write('1,2,2026-01-01 10:00:00,1.5,"Cognitive, x",,3,4,2025/26 Spring,web,2026-01-01 10:00:05\n')
        f.write("2,not-a-number,2026-01-01 10:00:00,1.5,Cognitive,,3,4,,web,2026-01-01 10:00:05\n")
    df = read_source(spark, path, USAGE_DATA)
    with pytest.raises(Exception):
        df.collect()


def test_csv_reads_quoted_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "usage_ok.csv")
    with open(path, "w") as f:
        f.write(",".join(USAGE_DATA.fieldNames()) + "\n")
        f.write('1,2,2026-01-01 10:00:00,1.5,"Cognitive ""x""",,3,4,2025/26 Spring,web,2026-01-01 10:00:05\n')
    row = read_source(spark, path, USAGE_DATA).first()
    assert row.usage_category == 'Cognitive "x"' and row.company_id == 2


def test_csv_extracts_give_the_same_models(spark, sf_small, scratch_dir):
    """CSV extracts read with the declared schemas give the same models as the Parquet ones."""
    from seatwise import Lifecycle

    for name in ("customer_data", "subscription_events", "usage_data"):
        (spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).write
         .option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .csv(os.path.join(scratch_dir, f"{name}.csv")))
    from_csv = Lifecycle.from_dir(spark, scratch_dir)
    from_parquet = Lifecycle.from_dir(spark, sf_small)
    for model in ("dim_customers", "fct_mrr_monthly", "rpt_customer_health"):
        assert sorted(from_csv.model(model).collect()) == sorted(from_parquet.model(model).collect()), model
