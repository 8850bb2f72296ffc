"""Scans of the raw extracts with their declared schemas.

Parquet and CSV extracts are both supported. The declared schema is always applied (never
an inferred one) and a malformed extract fails the whole read:

* Parquet: the file schema is checked against the declaration before the scan, so a missing
  column or a column of another type raises `SchemaMismatchError` instead of reading as null.
* CSV: the header must name the declared columns in order and any value that does not parse
  as its declared type aborts the read (`FAILFAST`).

Values are returned as they are: no trimming, case change or null conversion.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatwise.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatchError(ValueError):
    """The extract does not carry the declared columns and types."""


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds anything at `path`, in whatever file system it names."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def source_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of extract `name` in a folder of extracts: `<name>.csv` if that alone exists, else `<name>.parquet`."""
    parquet, csv = (f"{source_dir.rstrip('/')}/{name}.{kind}" for kind in ("parquet", "csv"))
    return csv if not _exists(spark, parquet) and _exists(spark, csv) else parquet


def _check_parquet_schema(found: StructType, declared: StructType, path: str) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in found_types:
            raise SchemaMismatchError(f"{path}: missing column {field.name!r}")
        if found_types[field.name] != field.dataType:
            raise SchemaMismatchError(
                f"{path}: column {field.name!r} is {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one extract at `path` with `schema`, failing on malformed data."""
    if path.lower().endswith(".csv") or path.lower().endswith(".csv.gz"):
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]")
            .csv(path)
        )
    found = spark.read.parquet(path).schema
    _check_parquet_schema(found, schema, path)
    return spark.read.schema(schema).parquet(path)


def scan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_path(spark, source_dir, "customer_data"), SOURCE_SCHEMAS["customer_data"])


def scan_subscription_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_path(spark, source_dir, "subscription_events"), SOURCE_SCHEMAS["subscription_events"])


def scan_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_path(spark, source_dir, "usage_data"), SOURCE_SCHEMAS["usage_data"])


def scan_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_path(spark, source_dir, "fx_rates"), SOURCE_SCHEMAS["fx_rates"])
