"""Line labels and document quality. All texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm import line_quality

DOCS = "doc_id long, text string, score string, good int, predicted string"


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(4)
    bounds = np.array([0, 0, 1, 8, 10, 10])
    good, turns = rng.normal(size=10) * 3, rng.normal(size=(2, 2))
    likely, pairs = line_quality.marginals(good, turns, bounds)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        total, single, double = 0.0, np.zeros(b - a), np.zeros((b - a, 2, 2))
        for labels in product((0, 1), repeat=b - a):
            weight = np.exp(sum(good[a + i] * y for i, y in enumerate(labels)) + sum(turns[x, y] for x, y in zip(labels, labels[1:], strict=False)))
            total += weight
            single += weight * np.array(labels)
            for i in range(1, b - a):
                double[i, labels[i - 1], labels[i]] += weight
        if b > a:
            np.testing.assert_allclose(likely[a:b], single / total)
            np.testing.assert_allclose(pairs[a:b], double / total)


def _texts(n: int, seed: int) -> list[tuple[str, int]]:
    """Prose, and lines of menus, symbols or one repeated word."""
    rng = random.Random(seed)
    words = ["river", "stone", "walks", "under", "a", "the", "bright", "old", "gate", "slowly", "and", "sang"]

    def prose() -> str:
        return " ".join(rng.choices(words, k=rng.randrange(8, 20))).capitalize() + "."

    def junk() -> str:
        return rng.choice([" | ".join(rng.choices(words, k=6)), "$$$ ### " * 4, "gate " * 12, "BUY NOW!!! " * 3])

    out = []
    for i in range(n):
        good = i % 4 > 0
        lines = [(prose if good != (rng.random() < 0.1) else junk)() for _ in range(rng.randrange(3, 25))]
        out.append(("\n".join(lines), int(good)))
    return out


@pytest.fixture(scope="module")
def trained(spark):
    texts = _texts(400, 1)
    docs = spark.createDataFrame([(i, text, "x", 1, "x") for i, (text, _) in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, good if i % 9 else None) for i, (_, good) in enumerate(texts)], "doc_id long, quality int")
    return line_quality.fit_line_quality(docs, labels, F.lit(True), most_documents=300, most_lines=3_000)


def test_unseen_documents_are_told_apart(spark, trained):
    texts = _texts(200, 2)
    docs = spark.createDataFrame([(i, text, "x", 1, "x") for i, (text, _) in enumerate(texts)], DOCS).repartition(3)
    found = {r.doc_id: r.predicted for r in line_quality.line_quality_scores(docs, trained).collect()}
    right = [found[i] == good for i, (_, good) in enumerate(texts)]
    assert len(found) == 200 and np.mean(right) >= 0.97


def test_odd_texts_get_scores(spark, trained):
    long = "\n".join(text for text, good in _texts(4_000, 3) if good)
    texts = [None, "", " \n \n", "x", long, long, "\n\n\n$", "é" * 300_000]
    rows = [(i if i < 6 else None, text, None, None, None) for i, text in enumerate(texts)] + [(5, long, None, None, None)]
    found = line_quality.line_quality_scores(spark.createDataFrame(rows, DOCS), trained).collect()
    scores = [r.score for r in found]
    assert len(found) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[4] == scores[5] == scores[-1] > 0.9
    assert line_quality.line_quality_scores(spark.createDataFrame([], DOCS), trained).isEmpty()


def test_without_both_kinds_of_labels_the_score_is_their_share(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (2, 1)], "doc_id long, quality int")
    for known, score in ((labels, 1.0), (labels.limit(0), 0.5)):
        model = line_quality.fit_line_quality(docs, known, F.lit(True))
        assert {r.score for r in line_quality.line_quality_scores(docs, model).collect()} == {score}
