"""Incremental load of the deduplicated usage fact.

New usage rows arrive in batches (in creation order, cut anywhere). `IncrementalUsageLoad` keeps,
by month of usage, the first instance of every duplicate group and the usage fact made of them. A
batch rewrites only the months that it changes:

* the months of its own rows, in which the first instances are chosen anew: a late row with an
  earlier creation time displaces a later one, and a duplicate of an earlier batch is dropped;
* the months in which companies used the product whose trials or conversion changed since the last
  batch, as their rows are flagged anew.

A batch is recorded after its tables are stored. One that was recorded changes nothing when it is
loaded again, and one that was stopped before is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.config import LifecycleConfig
from seatwise.plans.build import MartStore
from seatwise.plans.lifecycle import Lifecycle
from seatwise.plans.parts import PartTable, month_of
from seatwise.sources.schemas import CUSTOMER_DATA, SUBSCRIPTION_EVENTS, USAGE_DATA
from seatwise.streaming.jobs import first_raw_rows


class IncrementalUsageLoad:
    def __init__(self, spark: SparkSession, store: MartStore, config: LifecycleConfig | None = None) -> None:
        self.spark = spark
        self.config = config or LifecycleConfig()
        nothing = [spark.createDataFrame([], s) for s in (CUSTOMER_DATA, SUBSCRIPTION_EVENTS, USAGE_DATA)]
        models = Lifecycle(spark, *nothing, self.config)
        self.firsts = PartTable(spark, store.root, "usage_first_instances", USAGE_DATA)
        self.flags = PartTable(spark, store.root, "usage_trial_states", models.trial_close_flags.schema)
        self.batches = PartTable(spark, store.root, "usage_batches", "batch_id bigint")
        self.facts = PartTable(spark, store.root, "usage_fact", models.fct_usage_events.schema)

    def last_batch(self) -> int:
        return max(map(int, self.batches.parts()), default=-1)

    def _changed_companies(self, states: DataFrame) -> DataFrame:
        """Companies whose trial and conversion rows differ from those of the last batch."""
        both = states.withColumn("n", F.lit(1)).unionByName(self.flags.read().withColumn("n", F.lit(-1)))
        differing = both.groupBy(*states.columns).agg(F.sum("n").alias("n")).where("n != 0")
        return differing.select("company_id").distinct()

    def load(self, batch: DataFrame, batch_id: int, events: DataFrame) -> bool:
        """Apply usage batch `batch_id`; returns False when it was applied before."""
        if batch_id <= self.last_batch():
            return False
        month = month_of(F.col("usage_datetime"))
        batch = batch.select(*USAGE_DATA.fieldNames())
        customers = self.spark.createDataFrame([], CUSTOMER_DATA)
        states = Lifecycle(self.spark, customers, events, batch, self.config).trial_close_flags
        reflagged = self.firsts.read().join(self._changed_companies(states), "company_id", "left_semi")
        # A few values: the months of the calendar.
        months = [r["m"] for r in batch.select(month.alias("m")).union(reflagged.select(month)).distinct().collect()]
        self.firsts.replace(first_raw_rows(self.firsts.read(months).unionByName(batch)), month, months)
        models = Lifecycle(self.spark, customers, events, self.firsts.read(months), self.config)
        # The first instances hold no duplicates any more.
        fact = models.reading({"kept_usage": models.usage_cleaned}).fct_usage_events
        self.facts.replace(fact, month_of(F.col("usage_at")), months)
        self.flags.replace(states, F.lit("all"), ["all"])
        self.batches.replace(self.spark.range(0).toDF("batch_id"), F.lit(str(batch_id)), [str(batch_id)])
        return True

    def fact(self) -> DataFrame:
        """The stored usage fact."""
        return self.facts.read()
