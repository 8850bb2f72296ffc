"""Ranked lexical search of many queries over all documents.

One pass over the texts keeps what the queries' terms need: how often each stands in each document,
and the documents' lengths. The second pass turns the documents of a task into segments. A segment
has one posting list for each term, sorted by document, with a sparse table that gives the greatest
impact within any stretch of the list. A query's search starts with the interval of all documents.
The greatest impacts of its terms within an interval sum up to a bound on every score there. The
most promising intervals are split first, each at the document with the greatest single impact,
which is scored exactly; intervals that can't reach the best results so far are never looked into.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.storage import stored
from seatwise.llm.words import ASCII_LOWER, Texts, owners, span_hashes, texts_of

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BREAKS = np.isin(np.arange(256), [i for i in range(128) if not chr(i).isalnum()])
#: Terms of queries that are searched for together; more queries take more rounds.
MOST_TERMS = 200_000
#: Intervals of one query that are split at once.
AT_ONCE = 64


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term and the text that it stands in."""
    starts, ends, bounds = texts.spans(_BREAKS)
    return span_hashes(texts.buf, starts, ends, ASCII_LOWER), owners(bounds)


def _query_terms(queries: DataFrame) -> DataFrame:
    """item_id and term, once for each term of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                hashes, owner = _terms(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + texts.first)), pa.array(hashes.view(np.int64))], names=["item_id", "term"])

    rows = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "item_id long, term long").distinct()


def occurrences(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, n (all terms of the text), and the places in `terms` (sorted) that occur, with counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                hashes, owner = _terms(texts)
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                pairs, counts = np.unique(owner[known] * len(terms) + place[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (pairs % len(terms), counts)]
                sizes = np.bincount(owner, minlength=len(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(sizes), *lists], names=["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def _holders(found: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            sums += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=n_terms)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], names=["term", "documents"])

    sums = np.zeros(n_terms, dtype=np.int64)
    for row in found.select("terms").mapInArrow(run, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toLocalIterator():
        sums[row.term] = row.documents
    return sums


@dataclass
class Statistics:
    """What the scores need to know of the whole corpus."""

    documents: int  # with at least one term
    length: int  # all their terms
    holders: np.ndarray  # documents that hold each term

    def weights(self) -> np.ndarray:
        """floor(1000 ln((2N + 2) / (2 df + 1))) for each term."""
        top = 2 * self.documents + 2
        return np.array([math.floor(1000 * math.log(top / (2 * int(n) + 1))) for n in self.holders], dtype=np.int64)

    def impacts(self, weights: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What terms add to the scores of documents with `sizes` terms, by integer division."""
        norm = 50 + 50 * sizes * self.documents // max(self.length, 1)
        return weights * (1_000_000_000 * counts // (1000 * counts + 20 * norm))


class Segment:
    """Posting lists of some documents, one after the other, with their sparse tables of maxima."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_documents: int, n_terms: int) -> None:
        self.n = n_documents
        keys = terms * self.n + documents
        order = np.argsort(keys, kind="stable")
        self.keys, self.impacts = keys[order], impacts[order]
        self.bounds = np.searchsorted(self.keys, np.arange(n_terms + 1) * self.n)
        longest = int(np.diff(self.bounds).max(initial=1))
        # tables[k][i] is the place of the greatest impact among the 2**k postings from i on.
        self.tables = [np.arange(len(self.keys), dtype=np.int32)]
        for k in range(longest.bit_length() - 1):
            last = self.tables[-1]
            later = np.minimum(np.arange(len(last)) + (1 << k), len(last) - 1)
            self.tables.append(np.where(self.impacts[last[later]] > self.impacts[last], last[later], last))
        self.tables = np.stack(self.tables)

    def greatest(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest impact between each start and end, 0 if there is none, and its place."""
        size = ends - starts
        level = np.frexp(np.maximum(size, 1))[1] - 1
        first = self.tables[level, np.minimum(starts, len(self.keys) - 1)]
        second = self.tables[level, np.maximum(ends - (1 << level), 0)]
        a, b = self.impacts[first], self.impacts[second]
        return np.where(size > 0, np.maximum(a, b), 0), np.where(a >= b, first, second)

    def best(self, terms: np.ndarray, limit: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, at least `least`, of the `limit` best for a query; ties at the end all stay."""
        starts, ends = self.bounds[terms][None, :], self.bounds[terms + 1][None, :]
        peaks, places = self.greatest(starts, ends)
        documents, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        bounds = peaks.sum(axis=1)
        while True:
            open_ = np.flatnonzero(bounds >= least)
            if not len(open_):
                return documents, scores
            if len(open_) > AT_ONCE:
                order = np.argpartition(-bounds[open_], AT_ONCE)
                now, rest = open_[order[:AT_ONCE]], open_[order[AT_ONCE:]]
            else:
                now, rest = open_, open_[:0]
            s, e = starts[now], ends[now]
            split = self.keys[places[now, peaks[now].argmax(axis=1)]] % self.n
            wanted = terms * self.n + split[:, None]
            at = np.searchsorted(self.keys, wanted)
            there = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            found = np.where(there, self.impacts[np.minimum(at, len(self.keys) - 1)], 0).sum(axis=1)
            documents, scores = np.concatenate([documents, split]), np.concatenate([scores, found])
            if len(scores) >= limit:
                least = max(least, int(np.partition(scores, len(scores) - limit)[len(scores) - limit]))
                good = scores >= least
                documents, scores = documents[good], scores[good]
            new_starts, new_ends = np.concatenate([s, at + there]), np.concatenate([at, e])
            new_peaks, new_places = self.greatest(new_starts, new_ends)
            starts, ends = np.concatenate([starts[rest], new_starts]), np.concatenate([ends[rest], new_ends])
            peaks, places = np.concatenate([peaks[rest], new_peaks]), np.concatenate([places[rest], new_places])
            bounds = peaks.sum(axis=1)


def _segments(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.Table]:
    """Batches of occurrences put together until they hold enough postings."""
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column(2).flatten())
        if postings >= enough:
            yield pa.Table.from_batches(held).combine_chunks()
            held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _search(found: DataFrame, queries: dict[int, np.ndarray], statistics: Statistics, limit: int, segment_postings: int) -> DataFrame:
    """item_id, doc_id and score of each task's best documents."""
    weights = statistics.weights()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for item in queries}
        for table in _segments(batches, segment_postings):
            ids, sizes = (table.column(i).to_numpy() for i in (0, 1))
            lists = [table.column(i).combine_chunks() for i in (2, 3)]
            terms, counts = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in lists)
            if not len(terms):
                continue
            owner = np.repeat(np.arange(len(ids)), np.diff(lists[0].offsets.to_numpy()))
            segment = Segment(terms, owner, statistics.impacts(weights[terms], counts, sizes[owner]), len(ids), len(weights))
            for item, wanted in queries.items():
                held, scores = best[item]
                documents, new = segment.best(wanted, limit, max(1, int(scores.min())) if len(scores) >= limit else 1)
                held, scores = np.concatenate([held, ids[documents]]), np.concatenate([scores, new])
                order = np.lexsort((held, -scores))[:limit]
                best[item] = held[order], scores[order]
        for item, (held, scores) in best.items():
            if len(held):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), item)), pa.array(held), pa.array(scores)], names=["item_id", "doc_id", "score"])

    return found.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, limit: int = 50, segment_postings: int = 1_000_000) -> DataFrame:
    """The `limit` best documents (doc_id, text) for each query (item_id, text) that score above 0.

    Returns item_id, rank (from 1), doc_id and score; equal scores are ranked by doc_id. Null and
    empty texts have no terms: such a document is never found, and such a query finds nothing. Rows
    that repeat a doc_id count and rank as documents of their own. Rows without a doc_id count in
    the statistics but aren't returned. Rows that repeat an item_id are one query with all their
    terms; rows without one are left out. Other columns are ignored. `segment_postings` bounds the
    memory of a task; the result doesn't depend on it.
    """
    wanted = stored(_query_terms(queries.where("item_id IS NOT NULL")), "query-terms")
    rounds = max(1, math.ceil(wanted.count() / MOST_TERMS))
    each = []
    for i in range(rounds):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == i).toArrow()
        if not len(rows):
            continue
        hashes = rows.column("term").to_numpy().view(np.uint64)
        terms = np.unique(hashes)
        order = np.argsort(rows.column("item_id").to_numpy(), kind="stable")
        items, firsts = np.unique(rows.column("item_id").to_numpy()[order], return_index=True)
        places = np.searchsorted(terms, hashes[order])
        found = stored(occurrences(docs, terms), "query-term-occurrences")
        totals = found.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        statistics = Statistics(totals[0], totals[1] or 0, _holders(found, len(terms)))
        each.append(_search(found, dict(zip(items.tolist(), np.split(places, firsts[1:]), strict=True)), statistics, limit, segment_postings))
    if not each:
        return wanted.select("item_id", F.lit(0).alias("rank"), F.col("term").alias("doc_id"), F.col("term").alias("score")).limit(0)
    best = each[0]
    for more in each[1:]:
        best = best.union(more)
    # First among some of the documents, so that no task gathers what all tasks found for a query.
    by_score = [F.col("score").desc(), F.col("doc_id")]
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item_id"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*by_score))).where(F.col("rank") <= limit)
    return best.select("item_id", "rank", "doc_id", "score")
