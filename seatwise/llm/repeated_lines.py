"""Removal of runs of lines that occur earlier in the corpus.

The corpus is read as one sequence of line ids per document. Prefix doubling ranks all suffixes of
these sequences by their first 1, 2, 4, ... lines, as in building a suffix array: the ranks of a
round are pairs of ranks of the round before, sorted in a distributed way. Suffixes that agree on
their first m lines form an interval of the suffix array; two overlapping ranks name it. All but
the first suffix of an interval start a later copy, and its lines go.

A line is removed if it lies in a run of consecutive lines, `min_words` words or more in all, that
also starts earlier: in a document with a smaller doc_id or further up in its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.storage import stored
from seatwise.llm.words import NEWLINE, owners, span_hashes, texts_of

_BUCKETS = 256


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """The lines that hold a word: their number in the text, position among such lines and hash.

    `ahead` is the number of lines from this one on that hold `min_words` words together, `back`
    the same for the lines that end here; 0 if the document has too few.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(2)):
                words, word_ends, _ = texts.spans()
                starts, ends, bounds = texts.spans(NEWLINE)
                first, last = np.searchsorted(words, starts), np.searchsorted(words, ends)
                full = last > first
                owner = owners(bounds)[full]
                first, last, begun = first[full], last[full], starts[full]
                breaks = np.flatnonzero(texts.buf == 0x0A)
                number = np.searchsorted(breaks, begun) - np.searchsorted(breaks, texts.offsets[owner])
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                place = np.arange(len(owner))
                end = np.searchsorted(last, first + min_words)
                ahead = np.where(end < bounds[owner + 1], end - place + 1, 0)
                start = np.searchsorted(first, last - min_words, side="right") - 1
                back = np.where(start >= bounds[owner], place - start + 1, 0)
                hashes = span_hashes(texts.buf, words[first], word_ends[last - 1]).view(np.int64)
                at = pa.array(owner + texts.first)
                longs = (number, place - bounds[owner], hashes, ahead, back)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(x.astype(np.int64)) for x in longs)],
                    names=["doc_id", "version", "number", "place", "line", "ahead", "back"],
                )

    schema = "doc_id long, version long, number long, place long, line long, ahead long, back long"
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(run, schema)


def _dense_ranks(keys: DataFrame, bucket) -> DataFrame:
    """Number distinct (a, b) from 1 on in sorted order; `bucket` maps a to 0..255 and never falls as a grows."""
    keys = stored(keys.distinct().withColumn("bucket", bucket), "line-keys")
    sizes = {r.bucket: r["count"] for r in keys.groupBy("bucket").count().collect()}
    before, offsets = 0, []
    for i in range(_BUCKETS):
        offsets.append(before)
        before += sizes.get(i, 0)
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("a", "b"))
    offset = F.element_at(F.array(*(F.lit(x).cast("long") for x in offsets)), F.col("bucket") + 1)
    return keys.select("a", "b", (offset + within).alias("rank"))


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, version (a hash of the text) and number of each line to be removed."""
    lines = stored(_lines(docs, min_words), "lines")
    document = ["doc_id", "version"]
    common = lines.groupBy("line").count().where("count > 1").select("line")
    # Runs of lines that all occur elsewhere, if a window of enough words fits into them.
    in_doc = Window.partitionBy(*document).orderBy("place")
    runs = lines.dropDuplicates([*document, "place"]).join(common, "line").withColumn("run", F.col("place") - F.row_number().over(in_doc))
    in_run = Window.partitionBy(*document, "run")
    ends = F.max("place").over(in_run)
    fits = (F.col("ahead") > 0) & (F.col("place") + F.col("ahead") - 1 <= F.col("run_end"))
    starts_run = F.min("place").over(in_run)
    runs = runs.withColumns({"run_end": ends, "run_start": starts_run}).withColumn("useful", F.max(fits).over(in_run)).where("useful")
    runs = stored(runs.drop("useful"), "line-runs")
    longest = runs.agg(F.max(F.greatest("ahead", "back"))).first()[0]
    if longest is None:
        return runs.select(*document, "number")

    ranks = runs.select(*document, "run", "place", F.col("line").alias("a"), F.lit(0).cast("long").alias("b"))
    bucket = (F.shiftrightunsigned("a", 56).cast("int") + 128) % _BUCKETS
    rounds = 0
    while True:
        dense = _dense_ranks(ranks.select("a", "b"), bucket)
        ranks = stored(ranks.join(dense, ["a", "b"]).drop("a", "b").withColumnRenamed("rank", f"rank_{rounds}"), "line-ranks")
        rounds += 1
        if 2**rounds > longest:
            break
        last = f"rank_{rounds - 1}"
        width = (ranks.agg(F.max(last)).first()[0] // _BUCKETS) + 1
        bucket = F.floor(F.col("a") / width).cast("int")
        following = F.lead(last, 2 ** (rounds - 1), 0).over(Window.partitionBy(*document, "run").orderBy("place"))
        ranks = ranks.withColumns({"a": F.col(last), "b": following})

    # Windows of just enough words, from every line on and up to every line, cover each run fully.
    forward = runs.where(fits).select(*document, F.col("place").alias("start"), F.col("ahead").alias("size"))
    fits_back = (F.col("back") > 0) & (F.col("place") - F.col("back") + 1 >= F.col("run_start"))
    backward = runs.where(fits_back).select(*document, (F.col("place") - F.col("back") + 1).alias("start"), F.col("back").alias("size"))
    windows = forward.union(backward).distinct().withColumn("power", F.floor(F.log2("size") + 1e-9).cast("int"))
    at_power = F.element_at(F.array(*(F.col(f"rank_{k}") for k in range(rounds))), F.col("power") + 1)
    ranks = ranks.drop("run")
    head = windows.join(ranks.withColumnRenamed("place", "start"), [*document, "start"]).select(*windows.columns, at_power.alias("head"))
    head = head.withColumn("place", F.col("start") + F.col("size") - F.pow(F.lit(2), F.col("power")).cast("long"))
    named = stored(head.join(ranks, [*document, "place"]).select(*document, "start", "size", "head", at_power.alias("tail")), "line-windows")
    position = F.struct(*document, "start")
    interval = ["size", "head", "tail"]
    earliest = named.groupBy(*interval).agg(F.min(position).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = named.join(earliest, interval).where(position > F.col("first"))
    gone = later.select(*document, F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("place")).distinct()
    return gone.join(runs.select(*document, "place", "number"), [*document, "place"]).select(*document, "number")


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """`docs` without the lines that copy an earlier run; adds removed_lines, their number.

    Lines are compared without the white space around them. Lines without a word never count and
    stay. A null text stays null and a row without doc_id stays as it is. Rows that repeat doc_id
    and text are treated alike and aren't copies of each other. Other columns are kept; one named
    removed_lines is replaced.
    """
    gone = later_copies(docs, min_words).groupBy("doc_id", "version").agg(F.collect_list("number").alias("_gone"))
    gone = gone.select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), "_gone")

    @F.pandas_udf("string")
    def cut(texts, gone):
        def left(text, numbers):
            if numbers is None:
                return None
            numbers = set(numbers)
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in numbers)

        return texts.combine(gone, left)

    joined = docs.join(gone, (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    changed = cut(F.when(F.col("_gone").isNotNull(), F.col("text")), F.col("_gone"))
    return joined.withColumns(
        {"text": F.coalesce(changed, F.col("text")), "removed_lines": F.coalesce(F.size("_gone"), F.lit(0)).cast("long")}
    ).drop("_doc_id", "_version", "_gone")
