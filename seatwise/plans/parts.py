"""Tables kept in parts that are replaced one by one.

A `PartTable` is a set of Parquet folders, each holding one named part of the table: a month, a
reporting date or a micro-batch. Replacing parts writes new folders and then records them in a small
log, in one append. Readers take the latest folder of every part, so they never see half a change,
and doing a replacement again after a stop leaves the same table. Other parts are not touched.
Earlier folders are kept; remove those that the log no longer names once no reader needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_stored(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if there is no such path; other failures are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class PartTable:
    LOG_SCHEMA = "part string, path string, version bigint"

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType | str) -> None:
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{name}"
        self.schema = schema

    def parts(self) -> dict[str, str | None]:
        """Every part ever written with its current folder, None where it holds no rows."""
        log = read_if_stored(self.spark, self.LOG_SCHEMA, f"{self.folder}/log")
        if log is None:
            return {}
        latest = log.groupBy("part").agg(F.max(F.struct("version", "path")).alias("last"))
        return {row["part"]: row["last"]["path"] for row in latest.collect()}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The whole table, or only the named parts."""
        current = self.parts()
        paths = [current.get(part) for part in (current if parts is None else parts)]
        paths = [path for path in paths if path]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, part: Column, parts: Iterable[str] | None = None) -> None:
        """Replace `parts`, or the whole table, by `rows`; each belongs to the part that `part` names.

        A part without rows becomes empty. Parts are written by several tasks where they are large. Rows
        of a single part are written where they are; those of several are gathered by part before.
        """
        path = f"{self.folder}/{uuid.uuid4().hex}"
        parts = None if parts is None else set(parts)
        rows = rows.withColumn("_part", part)
        if parts is None or len(parts) > 1:
            rows = rows.hint("rebalance", "_part")
        rows.write.partitionBy("_part").parquet(path)
        written = self.spark.read.schema("_part string").parquet(path).distinct().collect()
        written = {row["_part"] for row in written}
        parts = written | set(self.parts() if parts is None else parts)
        log = read_if_stored(self.spark, self.LOG_SCHEMA, f"{self.folder}/log")
        last = None if log is None else log.agg(F.max("version")).first()[0]
        entries = [(p, f"{path}/_part={p}" if p in written else None, (last or 0) + 1) for p in parts]
        self.spark.createDataFrame(entries, self.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.folder}/log"
        )


def month_of(time: Column) -> Column:
    """The part that a row belongs to in a table kept by month: `2026-06`, or `none` without a time."""
    return F.coalesce(F.substring(F.to_date(time).cast("string"), 1, 7), F.lit("none"))
