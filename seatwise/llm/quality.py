"""Document quality rules, applied as a short-circuit cascade.

A sample gives each rule's cost and the share of documents that it rejects. Rules then run in
order of rejections per cost, each on the documents that all rules before it let pass. Statistics
that are already known cost a rule nothing; others are worked out only for the documents that still
need them. The order decides how fast a verdict is reached, never what it is: a document is kept if
no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.words import EXACT, NEWLINE, Texts, owners, repeated, span_hashes, texts_of, word_windows

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
#: Endings of broken-off lines and beginnings of list items, in UTF-8.
ELLIPSES = ("...", "…")
BULLETS = ("-", "*", "•")
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


class Measures:
    """Statistics of a group of texts, each worked out when a rule first asks for it."""

    def __init__(self, texts: Texts, chosen: np.ndarray | None = None):
        self._all = texts
        self._chosen = chosen

    def __len__(self) -> int:
        return len(self._all) if self._chosen is None else int(self._chosen.sum())

    @cached_property
    def texts(self) -> Texts:
        return self._all if self._chosen is None else _select(self._all, self._chosen)

    def where(self, keep: np.ndarray) -> Measures:
        """The measures of the texts that `keep` marks, with all statistics that are known by now."""
        chosen = np.ones(len(self._all), dtype=bool) if self._chosen is None else self._chosen.copy()
        chosen[chosen] = keep
        fewer = Measures(self._all, chosen)
        fewer.__dict__.update({name: self.__dict__[name][keep] for name in STATISTICS if name in self.__dict__})
        return fewer

    @cached_property
    def _words(self):
        return self.texts.spans()

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self._words[2])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points inside words."""
        buf = self.texts.buf
        return self.texts.count(~(_CONTINUES[buf] | (buf == 0x20) | ((buf >= 0x09) & (buf <= 0x0D))))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.texts.count(_SYMBOLS[self.texts.buf])

    @cached_property
    def n_upper(self) -> np.ndarray:
        return self.texts.count(_UPPER[self.texts.buf])

    @cached_property
    def _lines(self):
        starts, ends, bounds = self.texts.spans(NEWLINE)
        with_word = np.searchsorted(self._words[0], ends) > np.searchsorted(self._words[0], starts)
        return starts[with_word], ends[with_word], owners(bounds)[with_word]

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Lines that hold a word."""
        return np.bincount(self._lines[2], minlength=len(self.texts))

    def _lines_with(self, marks: tuple[str, ...], at_end: bool) -> np.ndarray:
        starts, ends, owner = self._lines
        found = np.zeros(len(starts), dtype=bool)
        for mark in map(str.encode, marks):
            first = ends - len(mark) if at_end else starts
            same = ends - starts >= len(mark)
            for k, byte in enumerate(mark):
                same[same] = self.texts.buf[first[same] + k] == byte
            found |= same
        return np.bincount(owner[found], minlength=len(self.texts))

    @cached_property
    def n_broken_lines(self) -> np.ndarray:
        """Lines with a word that end in an ellipsis."""
        return self._lines_with(ELLIPSES, at_end=True)

    @cached_property
    def n_bullets(self) -> np.ndarray:
        """Lines with a word that begin like a list item."""
        return self._lines_with(BULLETS, at_end=False)

    @cached_property
    def n_lettered(self) -> np.ndarray:
        """Words that hold a letter; any character beyond ASCII counts as one."""
        starts, ends, bounds = self._words
        letters = np.concatenate([[0], np.cumsum(_LETTERS[self.texts.buf])])
        return np.bincount(owners(bounds)[letters[ends] > letters[starts]], minlength=len(self.texts))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that are equal to an earlier line of the text."""
        starts, ends, owner = self._lines
        _, later = repeated(span_hashes(self.texts.buf, starts, ends, EXACT), owner)
        return np.bincount(owner[later], minlength=len(self.texts))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside three-word windows that the text holds more than once."""
        starts, ends, bounds = self._words
        owner = owners(bounds)
        windows, at = word_windows(span_hashes(self.texts.buf, starts, ends, EXACT), bounds, 3)
        again, _ = repeated(windows, owner[at])
        covered = np.zeros(len(starts), dtype=bool)
        for k in range(3):
            covered[at[again] + k] = True
        return np.bincount(owner[covered], minlength=len(self.texts))


#: The statistics that every verdict comes with, and all there are.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS = (*REPORTED, "n_upper", "n_lines", "n_broken_lines", "n_bullets", "n_lettered")


@dataclass(frozen=True)
class Rule:
    """`rejects` gets the measures of some texts and returns True for those to reject."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


#: Fewer than 50 words, or more than half of the words in repeated three-word windows.
BASE_RULES = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repetitive", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 100 * m.n_symbols > 5 * m.word_chars),
    Rule("repeated_lines", lambda m: (m.n_lines >= 4) & (2 * m.n_dup_lines > m.n_lines)),
    Rule("word_length", lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words)),
    Rule("shouting", lambda m: 2 * m.n_upper > m.word_chars),
    Rule("few_letters", lambda m: 2 * m.n_lettered < m.n_words),
    Rule("broken_lines", lambda m: (m.n_lines >= 4) & (10 * m.n_broken_lines > 3 * m.n_lines)),
    Rule("list_only", lambda m: (m.n_lines >= 4) & (10 * m.n_bullets > 9 * m.n_lines)),
)


def _select(texts: Texts, keep: np.ndarray) -> Texts:
    """The texts that `keep` marks, gathered into a buffer of their own."""
    lengths = np.diff(texts.offsets)
    offsets = np.concatenate([[0], np.cumsum(lengths[keep])])
    return Texts(texts.buf[np.repeat(keep, lengths)], offsets, texts.first)


def measured(texts: Texts) -> Measures:
    """Measures with all reported statistics worked out."""
    measures = Measures(texts)
    for name in REPORTED:
        getattr(measures, name)
    return measures


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> tuple[Rule, ...]:
    """Rules by falling rejections per second, measured on about `sample_rows` documents.

    The sample is taken by a hash of doc_id and serves the order alone. A rule's cost is what it adds
    to the statistics that every verdict comes with. Ties keep the given order.
    """
    total = docs.count()
    if not total or len(rules) < 2:
        return rules
    share = min(1.0, sample_rows / total)
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < F.lit(int(share * 1_000_000) + 1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                known = measured(texts)
                for i, rule in enumerate(rules):
                    fresh = known.where(np.ones(len(texts), dtype=bool))
                    began = time.process_time()
                    rejected = int(rule.rejects(fresh).sum())
                    spent = time.process_time() - began
                    yield pa.RecordBatch.from_pydict({"rule": [i], "rejected": [float(rejected)], "cost": [spent]})

    sampled = docs.where(chosen).select(F.col("text").cast("string"))
    totals = sampled.mapInArrow(measure, "rule long, rejected double, cost double").groupBy("rule").agg(
        F.sum("rejected").alias("rejected"), F.sum("cost").alias("cost")
    )
    gain = {r.rule: r.rejected / max(r.cost, 1e-6) for r in totals.collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i)))


def judge(measures: Measures, rules: tuple[Rule, ...]) -> np.ndarray:
    """True for the texts that no rule rejects; each rule sees only what those before it let pass."""
    verdict = np.zeros(len(measures), dtype=bool)
    left = np.arange(len(measures))
    for rule in rules:
        if not len(left):
            break
        passed = ~rule.rejects(measures)
        if not passed.all():
            measures, left = measures.where(passed), left[passed]
    verdict[left] = True
    return verdict


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> DataFrame:
    """Per document: doc_id, its text statistics, `base_failed` and `kept`.

    A null text counts as empty: no words, so the base rules reject it. Repeated rows each get
    their own result. Columns other than doc_id and text are ignored.
    """
    ordered = order_rules(docs, tuple(r for r in rules if r not in BASE_RULES), sample_rows)
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                measures = measured(texts)
                failed = np.logical_or.reduce([rule.rejects(measures) for rule in BASE_RULES])
                kept = np.zeros(len(texts), dtype=bool)
                kept[~failed] = judge(measures.where(~failed), ordered)
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(getattr(measures, name).astype(np.int64)) for name in REPORTED), pa.array(failed), pa.array(kept)],
                    names=["doc_id", *REPORTED, "base_failed", "kept"],
                )

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in REPORTED) + ", base_failed boolean, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, schema)
