"""Ranked search against scores of every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from seatwise.llm import search

DOCS = "doc_id long, text string, score long, item_id long, rank string, n int"
QUERIES = "item_id long, text string, doc_id long"


def _terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(docs, queries, limit):
    terms = {i: Counter(_terms(text)) for i, (_, text) in enumerate(docs)}
    n_docs, length = sum(bool(t) for t in terms.values()), sum(t.total() for t in terms.values())
    holders = Counter(term for counts in terms.values() for term in counts)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(_terms(text))
    for item, wanted in asked.items():
        scored = []
        for i, counts in terms.items():
            norm = 50 + 50 * counts.total() * n_docs // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm))
                for t in wanted
            )
            if score > 0 and docs[i][0] is not None and item is not None:
                scored.append((-score, docs[i][0]))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:limit], 1):
            yield item, rank, doc_id, -score


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    words = [rng.choice("bcdfg") + rng.choice("aeiouäé") + rng.choice("klmn") for _ in range(90)]
    texts = [" ".join(rng.choices(words, weights=range(1, 91), k=rng.randrange(1, 90))) for _ in range(400)]
    texts += [None, "", " ... ", "Bäk-bäk BÄK b", texts[3], texts[3], texts[3].upper(), " ".join(texts) * 30]
    docs = [(i * 37 % 1009, text) for i, text in enumerate(texts)] + [(5000, texts[9]), (5000, texts[9]), (None, texts[9])]
    queries = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 25)))) for i in range(30)]
    queries += [(90, None), (91, "?!"), (92, "unheard"), (0, texts[0]), (None, texts[1]), (93, texts[3])]
    return docs, queries


@pytest.mark.parametrize(("limit", "parts", "most_terms", "postings"), [(50, 4, 10**6, 10**6), (7, 3, 60, 500), (1000, 1, 10**6, 2000)])
def test_search_equals_scores_of_all_documents(spark, corpus, monkeypatch, limit, parts, most_terms, postings):
    monkeypatch.setattr(search, "MOST_TERMS", most_terms)
    docs, queries = corpus
    rows = spark.createDataFrame([(*row, 1, 1, "x", 1) for row in docs], DOCS).repartition(parts)
    asked = spark.createDataFrame([(*row, 1) for row in queries], QUERIES)
    found = search.ranked_documents(rows, asked, limit, segment_postings=postings)
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(docs, queries, limit))


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.ranked_documents(docs.limit(0), queries).isEmpty()
    assert search.ranked_documents(docs, queries.limit(0)).isEmpty()
    assert [tuple(r) for r in search.ranked_documents(docs, queries).select("item_id", "rank", "doc_id").collect()] == [(1, 1, 1)]
