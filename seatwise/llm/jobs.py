"""One function of (spark, source_dir) per text job, with production parameters.

`source_dir` holds the Parquet tables `documents`, `labels`, `benchmark` and `conversations`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.llm import chat, filter_audit, language, licences, line_quality, mixing, near_duplicates
from seatwise.llm import packing, quality, repeated_lines, search, toxicity
from seatwise.llm.storage import stored


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id: stable over runs and machines."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality.quality_verdicts(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 4096 tokens; ids are checked, not returned."""
    return packing.packed_sequences(_table(spark, source_dir, "documents"), packing.default_tokenizer()).drop("ids")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; fold 2 of 4 is held out from training."""
    docs = _table(spark, source_dir, "documents")
    model = language.fit_languages(docs, _fold(4) != 2)
    scored = language.predict_languages(docs, model)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document; fold 1 of 3 is held out from training."""
    docs = _table(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, source_dir, "labels"), _fold(3) != 1)
    scored = toxicity.toxicity_scores(docs, model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document is weighted and drawn when sources, languages and text forms are evened out."""
    mixed = mixing.mixing_weights(_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "mix_weight", "probability", "kept")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation, its rows in order of `turn`, as one formatted text.

    Rows with equal turns are ordered by role and text; a null turn comes first. Rows with a null
    conv_id form one conversation. Returns conv_id, formatted and loss_spans.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.withColumn("message_id", F.row_number().over(order)).select(
        F.col("conv_id").alias("tree_id"), "message_id", (F.col("message_id") - 1).alias("parent_id"),
        F.lit(0.0).alias("score"), "role", "text",
    )
    messages = stored(messages, "conversation-messages")
    made = chat.format_conversations(messages)
    return made.select(F.col("tree_id").alias("conv_id"), "formatted", "loss_spans")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum up what they say and what of it is to be learnt.

    Returns conv_id, n_turns, turns_sha256 (of role, new line, text, new line for each turn),
    loss_chars, loss_sha256 (of all text to be learnt) and formatted_chars.
    """
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                turns = chat.parse_turns(text)
                learnt = "".join(chat.unescape(text[span["start"] : span["end"]]) for span in spans)
                said = "".join(f"{role}\n{said}\n" for role, said in turns)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learnt)]
                rows.append((conv_id, len(turns), digests[0], len(learnt), digests[1], len(text)))
            if rows:
                ids, *sums = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, sums)], names=list(names))

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(F.col("conv_id").cast("long"), "formatted", "loss_spans").mapInArrow(run, schema)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the runs of 50 words or more that stand earlier in the corpus."""
    return repeated_lines.without_repeated_lines(_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 0.85."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"))


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence families that every document names."""
    docs = _table(spark, source_dir, "documents")
    return licences.document_licences(docs, licences.fit_licences(docs))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, from its lines; fold 0 of 5 is held out from training."""
    docs = _table(spark, source_dir, "documents")
    model = line_quality.fit_line_quality(docs, _table(spark, source_dir, "labels"), _fold(5) != 0)
    scored = line_quality.line_quality_scores(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove from each source in all 120 orders, alone and together."""
    return filter_audit.audit_filters(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that resemble each benchmark item most."""
    return search.ranked_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
