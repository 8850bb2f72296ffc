"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and returns what it keeps, with the columns of the
`documents` table; the last one returns packed sequences. `run` stores every stage's result in the
session's checkpoint folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import mixing, near_duplicates, packing, repeated_lines, toxicity
from seatwise.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are likelier harmless than toxic, judged by a model of all labels."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels, F.lit(True))
    scored = toxicity.toxicity_scores(docs, model, threshold=0.5, carry=tuple(docs.columns))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier; those with nothing else left go."""
    cut = repeated_lines.without_repeated_lines(docs)
    changed = F.col("removed_lines") > 0
    cut = cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    n_chars = F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, the first by doc_id, of each near-duplicate group."""
    copies = near_duplicates.near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """A sample in which large sources, languages and text forms weigh less than in the corpus."""
    return mixing.mixing_weights(docs).where("kept").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens as pieces of sequences of at most 4096."""
    return packing.packed_sequences(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
