"""Formatting reply trees as training conversations.

Self-joins that double their reach with each step find the ancestors of every leaf, so a thread of
n messages takes about log2(n) joins. The branches of a tree are ranked by the mean score of their
messages, and each chosen branch, from root to leaf, becomes one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.storage import stored

_TURN = re.compile(r"<s>\[([^\]]*)\]\n(.*?)</s>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break up control strings: a backslash follows each `<`, `[` and `]` of the text."""
    return re.sub(r"([<\[\]])", r"\1\\", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[\]])\\", r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation of (role, text) turns, and the spans (in code points) of what a model should learn to say.

    A turn is written `<s>[role]`, a new line, the text, `</s>` and a new line. The texts of
    assistant turns are to be learnt.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        # A role can't hold a bare "]", which ends it.
        head, body = f"<s>[{escape(role).replace(']', chr(0))}]\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</s>\n"]
        at += len(head) + len(body) + 5
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that `format_turns` wrote."""
    return [(unescape(role.replace(chr(0), "]")), unescape(text)) for role, text in _TURN.findall(formatted)]


def _with_tree_keys(messages: DataFrame) -> DataFrame:
    """Put tree_id into a struct: joins match structs that hold a null, but no bare nulls."""
    return messages.withColumn("tree_id", F.struct("tree_id"))


def branch_messages(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best `branches` root-to-leaf paths of each tree.

    `messages` has tree_id, message_id (unique in its tree), parent_id and score. A message whose
    parent is null or missing is a root. Messages with a null tree_id form a tree of their own. Returns tree_id, leaf_id, message_id, distance (replies
    between the message and the leaf) and branch_score, the mean score with nulls as 0. Equal
    scores go to the longer branch, then the smaller leaf_id. Raises ValueError if parents form a
    cycle.
    """
    nodes = stored(_with_tree_keys(messages).select("tree_id", "message_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "messages")
    parents = nodes.where("parent_id IS NOT NULL").select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = nodes.join(parents, ["tree_id", "message_id"], "left_anti")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    up = nodes.join(known, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("parent_id").alias("above"))
    found = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("distance"))
    reach, total = 1, nodes.count()
    up = stored(up, "ancestors")
    while not up.isEmpty():
        if reach > total:
            raise ValueError("the parents of some messages form a cycle")
        further = found.join(up, ["tree_id", "message_id"]).select("tree_id", "leaf_id", F.col("above").alias("message_id"), F.col("distance") + reach)
        found = stored(found.union(further), "branches")
        onward = up.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("top"))
        up = stored(up.join(onward, ["tree_id", "above"]).select("tree_id", "message_id", F.col("top").alias("above")), "ancestors")
        reach *= 2
    scores = found.join(nodes.select("tree_id", "message_id", "score"), ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("branch_score"), F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), F.desc("n"), "leaf_id"))
    best = scores.withColumn("rank", rank).where(F.col("rank") <= branches).select("tree_id", "leaf_id", "branch_score")
    return found.join(best, ["tree_id", "leaf_id"]).withColumn("tree_id", F.col("tree_id.tree_id"))


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation for each chosen branch of a reply tree.

    Takes the columns of `branch_messages` and role and text, null ones as empty. Returns tree_id,
    leaf_id, branch_score, formatted and loss_spans. Other columns are ignored.
    """
    said = _with_tree_keys(messages).select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (
        _with_tree_keys(branch_messages(messages, branches))
        .join(said, ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id", "branch_score")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("at"), "role", "text"))).alias("turns"))
        .withColumn("tree_id", F.col("tree_id.tree_id"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(3).to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s in made]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([text for text, _ in made], pa.string()), pa.array(spans, spans_type)],
                names=["tree_id", "leaf_id", "branch_score", "formatted", "loss_spans"],
            )

    kinds = dict(turns.dtypes)
    schema = f"tree_id {kinds['tree_id']}, leaf_id {kinds['leaf_id']}, branch_score double, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    return turns.mapInArrow(run, schema)
