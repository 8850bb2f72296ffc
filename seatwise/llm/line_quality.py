"""Document quality from lines: a linear-chain conditional random field labels each line good or bad.

A line is judged by its own dense features, those of the lines before and after it, and by what its
neighbours are labelled. Forward-backward marginals say how likely each line is good; weighted by
the lines' lengths they give the document's quality, which a logistic curve then calibrates.
Neither language, source nor doc_id is a feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.storage import stored
from seatwise.llm.words import ASCII_LOWER, NEWLINE, Texts, owners, repeated, span_hashes, texts_of, word_windows

FEATURES = ("words", "word_length", "symbols", "capitals", "digits", "shouting", "letters", "repeated_phrases", "repeated_line", "echoes", "ends_sentence")
_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES, [i for i in range(256) if i >= 128 or chr(i).isalpha()])
_MARKS = {
    "symbols": np.isin(_BYTES, list(b"#*$%&|<>@^~={}[]\\_")),
    "capitals": np.isin(_BYTES, np.arange(65, 91)),
    "digits": np.isin(_BYTES, np.arange(48, 58)),
    "shouting": np.isin(_BYTES, list(b"!?")),
    "letters": _LETTER,
}
_SENTENCE_END = np.isin(_BYTES, list(b".!?:\"'"))


@dataclass
class Lines:
    """Lines with at least one word, text by text; text i has lines bounds[i] to bounds[i + 1]."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def lines_of(texts: Texts) -> Lines:
    starts, ends, _ = texts.spans(NEWLINE)
    word_starts, word_ends, word_bounds = texts.spans()
    line_of = np.searchsorted(starts, word_starts, side="right") - 1
    used, line_of = np.unique(line_of, return_inverse=True)
    starts, ends = starts[used], ends[used]
    bounds = np.searchsorted(starts, texts.offsets)
    n_words, lengths = np.bincount(line_of, minlength=len(used)), ends - starts

    def per_line(marked: np.ndarray) -> np.ndarray:
        where = np.flatnonzero(marked)
        return np.searchsorted(where, ends) - np.searchsorted(where, starts)

    words = span_hashes(texts.buf, word_starts, word_ends, ASCII_LOWER)
    windows, at = word_windows(words, word_bounds, 3)
    again, _ = repeated(windows, owners(word_bounds)[at])
    phrase = np.zeros(len(words) + 2, dtype=bool)
    for k in range(3):
        phrase[at[again] + k] = True
    echo = np.flatnonzero((words[1:] == words[:-1]) & (line_of[1:] == line_of[:-1]))
    whole = span_hashes(texts.buf, starts, ends) if len(starts) else np.zeros(0, dtype=np.uint64)
    columns = {name: per_line(mark[texts.buf]) / np.maximum(lengths, 1) for name, mark in _MARKS.items()}
    columns |= {
        "words": np.log1p(n_words) / 5,
        "word_length": np.log1p(np.bincount(line_of, weights=word_ends - word_starts, minlength=len(used)) / np.maximum(n_words, 1)) / 3,
        "repeated_phrases": np.bincount(line_of[phrase[: len(words)]], minlength=len(used)) / np.maximum(n_words, 1),
        "repeated_line": repeated(whole, owners(bounds))[0].astype(float),
        "echoes": np.bincount(line_of[echo], minlength=len(used)) / np.maximum(n_words, 1),
        "ends_sentence": _SENTENCE_END[texts.buf[word_ends[np.searchsorted(line_of, np.arange(len(used)), side="right") - 1] - 1]].astype(float),
    }
    features = np.column_stack([np.sqrt(columns[name]) for name in FEATURES]).astype(np.float32)
    return Lines(features.reshape(-1, len(FEATURES)), lengths, bounds)


def with_neighbours(lines: Lines) -> np.ndarray:
    """Each line's features, those of the line before and the line after in its text, and a constant."""
    x, first, last = lines.features, np.zeros(len(lines.features), dtype=bool), np.zeros(len(lines.features), dtype=bool)
    some = np.diff(lines.bounds) > 0
    first[lines.bounds[:-1][some]] = True
    last[lines.bounds[1:][some] - 1] = True
    before, after = np.roll(x, 1, axis=0), np.roll(x, -1, axis=0)
    before[first], after[last] = x[first], x[last]
    return np.column_stack([x, before, after, np.ones(len(x), dtype=np.float32)])


def _running_products(steps: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Products of the 2 x 2 matrices from each chain's first to each place, up to a factor.

    The span behind each place doubles, so a chain of n lines takes log n passes.
    """
    out, span = steps.copy(), 1
    while True:
        far = np.flatnonzero(places >= span)
        if not len(far):
            return out
        product = np.matmul(out[far - span], out[far])
        out[far] = product / product.sum(axis=(1, 2), keepdims=True)
        span *= 2


def marginals(good: np.ndarray, turns: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each line is good, and each pair of labels of a line and the one before it.

    `good` scores a line as good over bad, `turns` a step from the label before (row) to the next
    (column). A first line has no pair.
    """
    sizes = np.diff(bounds)
    places = np.arange(len(good)) - np.repeat(bounds[:-1], sizes)
    left = np.repeat(sizes, sizes) - 1 - places
    good = np.clip(good, -30, 30)
    emit = np.column_stack([np.exp(-np.maximum(good, 0)), np.exp(np.minimum(good, 0))])
    steps = np.where((places > 0)[:, None, None], np.exp(turns - turns.max()), 1.0) * emit[:, None, :]
    forward = _running_products(steps, places)[:, 0]
    # Products from each place to the chain's last, which is the first when seen from the end.
    ahead = _running_products(steps[::-1].transpose(0, 2, 1), left[::-1])[::-1].transpose(0, 2, 1).sum(axis=2)
    backward = np.ones_like(forward)
    inner = np.flatnonzero(left > 0)
    backward[inner] = ahead[inner + 1]
    both = forward * backward
    pairs = np.zeros((len(good), 2, 2))
    later = np.flatnonzero(places > 0)
    pairs[later] = forward[later - 1][:, :, None] * steps[later] * backward[later][:, None, :]
    pairs[later] /= pairs[later].sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pairs


@dataclass(frozen=True)
class LineModel:
    weights: np.ndarray
    turns: np.ndarray
    #: Slope and offset of the logistic curve from a document's quality to its score.
    slope: float = 1.0
    offset: float = 0.0

    def quality(self, lines: Lines) -> np.ndarray:
        """Log-odds of the share of each text, by length, that stands in good lines."""
        likely, _ = marginals(with_neighbours(lines) @ self.weights, self.turns, lines.bounds)
        sums = np.concatenate([[0.0], np.cumsum(likely * lines.lengths)])
        total = np.concatenate([[0.0], np.cumsum(lines.lengths)])
        a, b = lines.bounds[:-1], lines.bounds[1:]
        # A text without words is like a line whose features are all 0.
        empty = 1 / (1 + np.exp(-self.weights[-1]))
        share = np.where(b > a, (sums[b] - sums[a]) / np.maximum(total[b] - total[a], 1), empty)
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def scores(self, lines: Lines) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.quality(lines) + self.offset)))


def _fit_field(lines: Lines, labels: np.ndarray, weights: np.ndarray, rounds: int = 100) -> LineModel:
    """Maximise the likelihood that all lines of a document have its label, by gradient ascent.

    Each document counts by its weight, however many lines it has.
    """
    sizes = np.diff(lines.bounds)
    x = with_neighbours(lines).astype(np.float64)
    y, share = np.repeat(labels, sizes), np.repeat(weights / np.maximum(sizes, 1), sizes)
    share /= weights.sum()
    later = np.ones(len(x), dtype=bool)
    later[lines.bounds[:-1][sizes > 0]] = False
    told = np.zeros((2, 2))
    for label in (0, 1):
        told[label, label] = share[later & (y == label)].sum()
    values, speed, size = np.zeros(x.shape[1] + 4), 0.0, 0.0
    for i in range(1, rounds + 1):
        likely, pairs = marginals(x @ values[:-4], values[-4:].reshape(2, 2), lines.bounds)
        slope = np.concatenate([x.T @ (share * (y - likely)), (told - (pairs * share[:, None, None]).sum(axis=0)).ravel()]) - 1e-4 * values
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        values = values + 0.2 * (speed / (1 - 0.9**i)) / (np.sqrt(size / (1 - 0.99**i)) + 1e-8)
    return LineModel(values[:-4], values[-4:].reshape(2, 2))


def _fit_curve(quality: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope (never below 0) and offset of a logistic curve, by Newton's method with a weak prior."""
    x, values = np.column_stack([quality, np.ones(len(quality))]), np.array([1.0, 0.0])
    weights = weights * len(weights) / weights.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ values, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 0.1 * (values - [1.0, 0.0])
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        values = values + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return max(float(values[0]), 0.0), float(values[1])


def _joined(parts: list[Lines]) -> Lines:
    bounds = np.cumsum([0, *(n for part in parts for n in np.diff(part.bounds))])
    return Lines(np.concatenate([p.features for p in parts]), np.concatenate([p.lengths for p in parts]), bounds)


def _chosen(known: DataFrame, most: int) -> DataFrame:
    """At most `most` rows of `known` (doc_id, good), as many of each kind as there are, with weights that restore their shares."""
    sizes = {row.good: row["count"] for row in known.groupBy("good").count().collect()}
    rows = []
    for good, size in sorted(sizes.items()):
        room = min(size, max(most // 2, most - (sum(sizes.values()) - size)))
        first = known.where(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(room)
        rows += [(row.doc_id, good, size / room) for row in first.select("doc_id").collect()]
    return known.sparkSession.createDataFrame(rows, "doc_id long, good int, weight double")


def fit_line_quality(docs: DataFrame, labels: DataFrame, usable: Column, most_documents: int = 4_000, most_lines: int = 20_000) -> LineModel | float:
    """Learn from the documents whose `labels.quality` is known and for which `usable` holds.

    The sample is bounded to `most_documents`, the first of each kind by a hash of doc_id, and to
    `most_lines`: documents that would go beyond are passed over. Two thirds of them teach the
    field, the others the curve. If either part lacks one of the kinds, there is no model but the
    share of good documents, 0.5 without any label.
    """
    known = labels.where(usable & F.col("quality").isNotNull()).groupBy(F.col("doc_id").cast("long")).agg((F.max("quality") == 1).cast("int").alias("good"))
    chosen = _chosen(known, most_documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                lines = lines_of(texts)
                sizes = np.diff(lines.bounds)
                lists = [pa.array([part.tobytes() for part in np.split(values, lines.bounds[1:-1])], pa.binary()) for values in (lines.features, lines.lengths)]
                yield pa.RecordBatch.from_arrays([*(c.slice(texts.first, len(texts)) for c in batch.columns[1:]), pa.array(sizes), *lists], names=["doc_id", "good", "weight", "n", "features", "lengths"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select(F.col("text").cast("string"), "doc_id", "good", "weight")
    found = stored(rows.mapInArrow(run, "doc_id long, good int, weight double, n long, features binary, lengths binary"), "line-features")
    order = [F.xxhash64("doc_id", F.lit(7)), F.col("doc_id")]
    taken, room = [], most_lines
    for row in found.select("doc_id", "n").orderBy(*order).collect():
        if row.n <= room:
            taken.append(row.doc_id)
            room -= row.n
    table = found.join(F.broadcast(found.sparkSession.createDataFrame([(i,) for i in taken], "doc_id long")), "doc_id").orderBy(*order).collect()
    parts = []
    for part in ([row for i, row in enumerate(table) if i % 3], table[::3]):
        each = [Lines(np.frombuffer(r.features, np.float32).reshape(-1, len(FEATURES)), np.frombuffer(r.lengths, np.int64), np.array([0, r.n])) for r in part]
        parts.append((each, np.array([r.good for r in part]), np.array([r.weight for r in part])))
    if any(len(set(good.tolist())) < 2 for _, good, _ in parts):
        return sum(r.good * r.weight for r in table) / sum(r.weight for r in table) if table else 0.5
    (first, good, weight), (second, other_good, other_weight) = parts
    field = _fit_field(_joined(first), good, weight)
    return LineModel(field.weights, field.turns, *_fit_curve(field.quality(_joined(second)), other_good, other_weight))


def line_quality_scores(docs: DataFrame, model: LineModel | float, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from `threshold` on, else 0) for every row.

    Null texts and texts without words score as a single line without any feature. Repeated rows
    each get a result. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                scores = np.full(len(texts), model) if isinstance(model, float) else model.scores(lines_of(texts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(scores)], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
