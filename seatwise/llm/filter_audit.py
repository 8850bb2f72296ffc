"""How corpus filters interact: what each removes, in every order in which they could run.

Every document has a mask of the filters that it fails. Documents with equal masks behave alike, so
they are counted first, in one cell for each part of the corpus and mask. Each cell then folds its
mask along all orders of the filters, and the cells' results are summed place by place.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
#: The orders number the factorial of the filters: 720 for six.
MOST_FILTERS = 6


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each of four filters: A too short, B repetitive, C shouted, D holds symbols.

    Words are runs of characters other than ASCII white space and differ by case.
    """
    line = F.trim(F.translate(text, "\t\n\x0b\f\r", "     "))
    words = F.when(line == "", F.array().cast("array<string>")).otherwise(F.split(line, " +"))
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    return {
        "A": n < 200,
        "B": 100 * distinct.cast("long") < 50 * n.cast("long"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def copies_of_earlier(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, digest and more) with `copy`: whether a row with a smaller doc_id has the same digest.

    Only the first id of each digest is looked up, so no task gathers a group of copies.
    """
    firsts = docs.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marked = docs.join(firsts, ["digest", "doc_id"], "left")
    return marked.withColumn("copy", F.col("is_first").isNull() & F.col("doc_id").isNotNull()).drop("is_first")


def filter_interactions(cells: DataFrame, names: str) -> DataFrame:
    """The audit of the filters `names`, one letter each, over cells of documents.

    `cells` has part, mask (bit i is set where filter i fails), documents, good and toxic. Returns a
    row for each part, filter_order and step: kept documents after the step; those removed by it;
    `redundant` ones, which fail its filter but were removed before; `unique_fails`, which fail no
    other filter; the good and toxic ones removed; and `shapley`, the filter's removals summed over
    all orders.
    """
    if not 0 < len(set(names)) == len(names) <= MOST_FILTERS:
        raise ValueError(f"name one to {MOST_FILTERS} filters, each by a letter of its own")
    orders = F.array(*(F.array(*(F.lit(2 ** names.index(name)) for name in order)) for order in permutations(names)))
    mask = F.col("mask")

    def fold(order: Column) -> Column:
        """What the steps of one order do to the cell; `alive` is 1 until a filter removes it."""
        start = F.struct(F.lit(1).alias("alive"), F.array().cast("array<struct<alive:int,fails:int,alone:int>>").alias("steps"))

        def step(state: Column, bit: Column) -> Column:
            fails = (mask.bitwiseAND(bit) != 0).cast("int")
            done = F.struct(state["alive"].alias("alive"), fails.alias("fails"), (mask == bit).cast("int").alias("alone"))
            return F.struct((state["alive"] * (1 - fails)).alias("alive"), F.concat(state["steps"], F.array(done)).alias("steps"))

        return F.aggregate(order, start, step, lambda state: state["steps"])

    def weighted(step: Column) -> Column:
        removed = step["alive"] * step["fails"]
        return F.struct(
            (step["alive"] * (1 - step["fails"]) * F.col("documents")).alias("kept"),
            (removed * F.col("documents")).alias("removed"),
            ((1 - step["alive"]) * step["fails"] * F.col("documents")).alias("redundant"),
            (step["alone"] * F.col("documents")).alias("unique_fails"),
            (removed * F.col("good")).alias("good_lost"),
            (removed * F.col("toxic")).alias("toxic_lost"),
        )

    folded = F.transform(F.flatten(F.transform(orders, fold)), weighted)
    each = cells.select("part", F.posexplode(folded).alias("place", "of"))
    sums = each.groupBy("part", "place").agg(*(F.sum(f"of.{name}").alias(name) for name in COUNTS))
    spelt = F.array(*(F.lit("".join(order)) for order in permutations(names)))
    at = F.floor(F.col("place") / len(names)).cast("int")
    named = sums.withColumn("filter_order", F.get(spelt, at)).withColumn("step", F.col("place") % len(names) + 1)
    filter_of = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return named.withColumn("shapley", F.sum("removed").over(filter_of)).select("part", "filter_order", "step", *COUNTS, "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None) -> DataFrame:
    """`filter_interactions` of documents (doc_id, text, source), by default for `text_filters`.

    A last filter E removes texts that a smaller doc_id has as well, whether that one is removed or
    not. `labels` (doc_id, quality, toxic) tells which documents are good or toxic; unknown ones are
    neither. A null text is empty; a null source belongs to the part with the empty name. Rows that
    repeat a doc_id all count, and none of them is a copy of another. Rows without a doc_id are
    copies of nothing. An empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    filters = filters or text_filters(text)
    failed = reduce(Column.__add__, (F.coalesce(fails, F.lit(False)).cast("int") * 2**i for i, fails in enumerate(filters.values())))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text.cast("binary"), 256).alias("digest"), failed.alias("mask"))
    known = labels.groupBy("doc_id").agg(*(F.max((F.col(name) == 1).cast("int")).alias(as_) for name, as_ in (("quality", "good"), ("toxic", "toxic"))))
    rows = copies_of_earlier(rows).join(known, "doc_id", "left")
    mask = F.col("mask") + F.col("copy").cast("int") * 2 ** len(filters)
    cells = rows.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("documents"), *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("good", "toxic"))
    )
    return filter_interactions(cells, "".join(filters) + "E")
