"""The filter audit against a plain simulation of every order. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from seatwise.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, mask int, kept long, digest string"
LABELS = "doc_id long, quality int, toxic int"

LONG = " ".join(f"word{i}" for i in range(220))
TEXTS = [
    None, "", "", LONG, LONG, LONG, LONG.upper(), "a b " * 150, "few words & a sign", f"{LONG} | x", "ÄÖ é x\t\x0b\n", " \n\t ",
    "same same " * 120, "same same " * 120, LONG + " " + LONG, "A" * 3 + "b" * 147, "A" * 4 + "b" * 146, LONG.title(), "x" * 200_000, "word " * 50_000,
]


def _failures(rows):
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        yield doc_id, source or "", {name for name, bad in fails.items() if bad}


def _simulated(rows, labels):
    out, shapley = Counter(), Counter()
    failures = list(_failures(rows))
    for doc_id, part, fails in failures:
        quality, toxic = labels.get(doc_id, (0, 0))
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                key = (part, "".join(order), step)
                removed = name in fails and not gone
                out[*key, "redundant"] += name in fails and gone
                gone = gone or removed
                out[*key, "kept"] += not gone
                out[*key, "removed"] += removed
                out[*key, "unique_fails"] += fails == {name}
                out[*key, "good_lost"] += removed and quality == 1
                out[*key, "toxic_lost"] += removed and toxic == 1
                shapley[part, name] += removed
    return out, shapley, {part for _, part, _ in failures}


def test_audit_equals_a_simulation_of_all_orders(spark):
    rows = [(i * 7 % 20, text, [None, "", "web", "books"][i % 4]) for i, text in enumerate(TEXTS)]
    rows += [(3, LONG, "web"), (3, LONG, "web"), (None, LONG, "books")]  # a repeated row and one without an id
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 20, 2)} | {3: (1, 1)}
    docs = spark.createDataFrame([(*row, "x", 1, 1, "x") for row in rows], SCHEMA).repartition(3)
    known = spark.createDataFrame([(i, *both) for i, both in labels.items()] + [(3, None, None)], LABELS)
    found = filter_audit.audit_filters(docs, known).collect()
    expected, shapley, parts = _simulated(rows, labels)
    assert len(found) == 600 * len(parts)
    for row in found:
        got = {name: row[name] for name in filter_audit.COUNTS}
        assert got == {name: expected[row.part, row.filter_order, row.step, name] for name in got}, row
        assert row.shapley == shapley[row.part, row.filter_order[row.step - 1]]


def test_other_filters_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (2, "b", "s"), (3, "b", None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], LABELS)
    found = filter_audit.audit_filters(docs, labels, {"X": F.col("text") == "b"}).where("part = 's' AND filter_order = 'XE'")
    assert {(r.step, r.kept, r.removed, r.redundant) for r in found.collect()} == {(1, 1, 1, 0), (2, 1, 0, 0)}
    assert filter_audit.audit_filters(docs.limit(0), labels).isEmpty()
    with pytest.raises(ValueError, match="one to"):
        filter_audit.filter_interactions(docs, "AA")
