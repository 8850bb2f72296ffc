"""Licence notices in documents: a trained classifier names the family, known notices confirm it.

Texts are read by sentences, which may be wrapped over several lines, and by single lines, in windows of
WINDOW words where one is longer. Sparse logistic regression over hashed words and word pairs gives each
window the probabilities of the licence families and of the unknown class. It learns from known
notices, written in several ways and set among other words, against lines of the corpus and notices
that are denied ("not released under"). Held-out lines of the corpus set how sure it must be. A family
counts only where the text also holds most words of one of its known notices, close together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.words import ASCII_LOWER, NEWLINE, SPACE, Texts, mix, owners, span_hashes, texts_of

#: Notices by which works are commonly placed under each family of licences.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "Licensed under Apache-2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD 3-Clause License.",
        "Licensed under BSD.",
        "SPDX-License-Identifier: BSD",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Text is available under the CC BY 3.0 licence.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Text is available under the CC BY-NC 3.0 licence.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the CC BY-SA 3.0 licence.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Released under CC0 1.0.",
        "This work is dedicated to the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GPL version 2 or later.",
        "Released under the GPL.",
        "Licensed under GPL.",
        "Licensed under GPLv2.",
        "Licensed under GPLv3.",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Released under the LGPL version 3.",
        "Licensed under LGPL.",
        "Licensed under LGPLv2.1.",
        "Licensed under LGPLv3.",
        "SPDX-License-Identifier: LGPL-2.1",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "This project is licensed under the terms of the MIT license.",
        "Licensed under MIT.",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "Released under the MPL 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}
#: How each family is called in short, and ways to place a work under it.
SHORT_NAMES = {
    "Apache": "Apache", "BSD": "BSD", "CC-BY": "CC BY", "CC-BY-NC": "CC BY-NC", "CC-BY-SA": "CC BY-SA",
    "CC0": "CC0", "GPL": "GPL", "LGPL": "LGPL", "MIT": "MIT", "MPL": "MPL",
}
PHRASES = (
    "{} licensed", "subject to the {} license", "{} applies to this file", "distributed under the terms of the {} license",
    "covered by the {} license", "available under the {} license",
)
#: Words that name a licence. A passage must hold all those that a notice has.
NAMES = {
    "Apache": "apache",
    "BSD": "bsd",
    "CC-BY": "cc by creative commons attribution",
    "CC-BY-NC": "cc by nc creative commons attribution noncommercial",
    "CC-BY-SA": "cc by sa creative commons attribution sharealike",
    "CC0": "cc0",
    "GPL": "gnu general gpl gplv2 gplv3",
    "LGPL": "gnu lesser general lgpl lgplv2 lgplv3",
    "MIT": "mit",
    "MPL": "mozilla mpl",
}
CELLS = 1 << 14
#: The most words that are classified together, and how far apart such windows start.
WINDOW = 24
STEP = 8
#: The least probability of a family that is looked for, and the part of held-out windows that may pass as notices.
LEAST_SHARE = 0.1
FALSE_ALARMS = 0.01
#: The part of a notice's words that a passage must hold.
AGREEMENT = 0.75
#: How many times as long as the notice a passage may be.
STRETCH = 2
#: Words before a notice that are judged with it.
LEAD = 3
_BLOCK = 1 << 14
_GRANTS = re.compile(r"\b(licensed|released|available|distributed|covered|dedicated|governed|subject|permitted|granted|applies)\b", re.IGNORECASE)
_BREAKS = np.isin(np.arange(256), [i for i in range(128) if not chr(i).isalnum()])
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))
_STOPS = np.isin(np.arange(256), list(b".!?"))


@dataclass(frozen=True)
class LicenceModel:
    #: CELLS x classes and one value per class: the families and, last, the unknown class.
    weights: np.ndarray
    bias: np.ndarray
    threshold: float


@dataclass(frozen=True)
class _Notice:
    family: str
    words: np.ndarray
    names: np.ndarray
    #: The most words that a passage may have.
    reach: int


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and starts of the words that don't begin with a digit, and each text's first."""
    starts, ends, _ = texts.spans(_BREAKS)
    named = ~_DIGITS[texts.buf[starts]]
    starts, ends = starts[named], ends[named]
    hashes = span_hashes(texts.buf, starts, ends, ASCII_LOWER)
    for british, american in _SPELLINGS:
        hashes[hashes == british] = american
    return hashes, starts, np.searchsorted(starts, texts.offsets)


def _hashes(text: str) -> np.ndarray:
    return _words(next(texts_of(pa.array([text]))))[0]


_SPELLINGS: list[tuple] = []
_SPELLINGS += [tuple(_hashes(pair)) for pair in ("licence license", "licenced licensed")]


def _templates(family: str) -> list[str]:
    return NOTICES[family] + [phrase.format(SHORT_NAMES[family]) for phrase in PHRASES]


def _known_notices() -> Iterator[_Notice]:
    versions = _hashes("version v")
    for family in NOTICES:
        for notice in _templates(family):
            words = _hashes(notice)
            words = words[~np.isin(words, versions)]
            yield _Notice(family, np.unique(words), np.intersect1d(words, _hashes(NAMES[family])), STRETCH * len(words))


#: Those with more names come first: they are the more precise ones.
_NOTICES = sorted(_known_notices(), key=lambda notice: -len(notice.names))
_FAMILIES = {family: i for i, family in enumerate(NOTICES)}
_VOCABULARY = np.unique(np.concatenate([notice.words for notice in _NOTICES]))


def _sentences(texts: Texts, starts: np.ndarray, bounds: np.ndarray, wrapped: bool = True) -> np.ndarray:
    """For each word, the index of the first word of its sentence.

    A line without a word ends a sentence, too; if sentences aren't `wrapped`, the end of any line does.
    """
    buf = texts.buf
    stops = np.zeros(len(buf) + 1, dtype=np.int64)
    np.cumsum(_STOPS[buf[:-1]] & SPACE[buf[1:]], out=stops[1:-1])
    lines = np.cumsum(NEWLINE[buf])
    first = np.zeros(len(starts), dtype=bool)
    first[bounds[:-1][bounds[:-1] < len(starts)]] = True
    first[1:] |= (np.diff(stops[starts]) > 0) | (np.diff(lines[starts]) > int(wrapped))
    return np.maximum.accumulate(np.where(first, np.arange(len(starts)), 0))


def _passages(
    hashes: np.ndarray, sentences: np.ndarray, predicted: np.ndarray | None = None
) -> list[tuple[int, int, str]]:
    """First word, end and family of the passages that agree with a notice.

    `predicted` tells for each word and family whether the classifier found that family there. A
    passage needs such a word; without `predicted`, all passages are returned.
    Where several notices claim the same name of a licence, or the same words if they have no name,
    the one with the most names counts, then the one with the most words found.
    """
    if not len(hashes):
        return []
    near = np.arange(len(hashes))
    if predicted is not None:
        reach = max(notice.reach for notice in _NOTICES)
        marked = np.concatenate([[0], np.cumsum(predicted.any(axis=1))])
        near = near[marked[np.minimum(near + reach, len(hashes))] > marked[np.maximum(near - reach, 0)]]
    at = near[np.isin(hashes[near], _VOCABULARY)]
    words, sentence = hashes[at], sentences[at]
    order = np.argsort(words, kind="stable")
    before = np.full(len(at), -1)
    again = words[order[1:]] == words[order[:-1]]
    before[order[1:][again]] = at[order[:-1][again]]
    present = set(np.unique(words).tolist())
    found = []
    for notice in _NOTICES:
        if not present.issuperset(notice.names.tolist()) or len(present.intersection(notice.words.tolist())) < AGREEMENT * len(notice.words):
            continue
        own = np.flatnonzero(np.isin(words, notice.words))
        where, name = at[own], np.isin(words[own], notice.names)
        # A word counts for the passages in which it is the first of its kind, by where they start.
        low = np.searchsorted(where, np.maximum(np.maximum(before[own], where - notice.reach) + 1, sentence[own]))

        def held(counted: np.ndarray, low: np.ndarray = low) -> np.ndarray:
            size = len(low) + 1
            return np.cumsum(np.bincount(low[counted], minlength=size) - np.bincount(np.flatnonzero(counted) + 1, minlength=size))[:-1]

        total = held(np.ones(len(own), dtype=bool))
        for i in np.flatnonzero((total >= AGREEMENT * len(notice.words)) & (held(name) == len(notice.names))):
            inside = i + np.flatnonzero(low[i : i + notice.reach] <= i)
            if predicted is not None and not predicted[where[i] : where[inside[-1]] + 1, _FAMILIES[notice.family]].any():
                continue
            claimed = where[inside[name[inside]]] if len(notice.names) else where[inside]
            found.append((-len(notice.names), -total[i], where[inside[-1]] - where[i], where[i], notice.family, claimed))
    taken = np.zeros(len(hashes), dtype=bool)
    chosen = []
    for _, _, size, first, family, claimed in sorted(found, key=lambda passage: passage[:5]):
        if not taken[claimed].any():
            taken[claimed] = True
            chosen.append((int(first), int(first + size) + 1, family))
    return chosen


def _windows(sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the windows that cover all sentences; `sentences` as _sentences returns them."""
    first = np.flatnonzero(sentences == np.arange(len(sentences)))
    size = np.diff(np.append(first, len(sentences)))
    spare = np.maximum(size - WINDOW, 0)
    count = 1 + -(-spare // STEP)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(first, count) + np.minimum(nth * STEP, np.repeat(spare, count))
    return start, np.minimum(start + WINDOW, np.repeat(first + size, count))


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of a text: its words, and its pairs of neighbouring words."""
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    return (hashes % np.uint64(CELLS)).astype(np.int64), (pairs % np.uint64(CELLS)).astype(np.int64)


def _probabilities(hashes: np.ndarray, start: np.ndarray, end: np.ndarray, model: LicenceModel) -> np.ndarray:
    """The probability of each class, the unknown one last, for the windows `start` to `end`."""
    out = np.empty((len(start), len(model.bias)), dtype=np.float32)
    for i in range(0, len(start), _BLOCK):
        a, b = start[i : i + _BLOCK], end[i : i + _BLOCK]
        low, high = a.min(), b.max()
        words, pairs = _cells(hashes[low:high])
        # Up to each word: the weights of the words and pairs before it.
        sums = np.zeros((high - low + 1, len(model.bias)))
        np.cumsum(model.weights[words], axis=0, out=sums[1:])
        joined = np.zeros_like(sums)
        np.cumsum(model.weights[pairs], axis=0, out=joined[1:-1])
        scores = sums[b - low] - sums[a - low] + joined[b - low - 1] - joined[a - low]
        scores = scores / np.sqrt(2 * (b - a) - 1)[:, None] + model.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        out[i : i + _BLOCK] = scores / scores.sum(axis=1, keepdims=True)
    return out


def _predicted(hashes: np.ndarray, sentences: np.ndarray, model: LicenceModel) -> np.ndarray:
    """For each word and family, whether the word lies in a window that is taken for a notice of the family."""
    held = np.zeros((len(hashes), len(_FAMILIES)), dtype=bool)
    if not len(hashes):
        return held
    start, end = _windows(sentences)
    found = _probabilities(hashes, start, end, model)
    window, family = np.nonzero((found[:, :-1] >= LEAST_SHARE) & (found[:, -1:] <= 1 - model.threshold))
    for a, b, i in zip(start[window], end[window], family, strict=True):
        held[a:b, i] = True
    return held


def _ordinary(lines: list[str]) -> list[np.ndarray]:
    """The words of those lines that have any and agree with no notice."""
    found = []
    for texts in texts_of(pa.array(lines, pa.string())):
        hashes, starts, bounds = _words(texts)
        passages = _passages(hashes, _sentences(texts, starts, bounds))
        noted = set(np.searchsorted(bounds, [first for first, _, _ in passages], side="right") - 1)
        found += [hashes[a:b] for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a and i not in noted]
    return found


def _examples(ordinary: list[np.ndarray]) -> Iterator[tuple[int, float, np.ndarray]]:
    """Class, weight and words of the training examples: known notices, denied ones and ordinary text."""
    unknown = len(_FAMILIES)
    ordinary = ordinary or [_hashes("none")]
    nth = 0
    for family, label in _FAMILIES.items():
        for notice in _templates(family):
            denials = {_GRANTS.sub(f"{no} \\1", notice, count=1) for no in ("not", "isn't", "never", "no longer")} - {notice}
            for of_class, form in [(label, notice), *((unknown, denied) for denied in sorted(denials))]:
                words = _hashes(form)
                for around in (0, 0, 4, 12, WINDOW):
                    # Other words before and after, as far as a window has room for them.
                    nth += 1
                    room = min(around, max(WINDOW - len(words), 0))
                    before = nth % (room + 1)
                    other = [ordinary[(nth * k) % len(ordinary)] for k in (7, 11)]
                    yield of_class, 2.0, np.concatenate([other[0][:before], words, other[1][: room - before]])
                for a in range(STEP, len(words) - WINDOW // 2, STEP):
                    yield of_class, 2.0, words[a : a + WINDOW]
    for i, words in enumerate(ordinary):
        start = i * STEP % max(len(words) - WINDOW, 1)
        yield unknown, 1.0, words[start : start + (WINDOW if i % 3 else 3 + i % WINDOW)]


def fit_licences(docs: DataFrame, most_documents: int = 3000, most_characters: int = 2000) -> LicenceModel:
    """Train on known notices and on one line from each of at most `most_documents` documents.

    The documents are the first by a hash of doc_id, and a line is read up to `most_characters`.
    Lines that agree with a notice are left out. Half of the lines are held out to set the threshold,
    which at most FALSE_ALARMS of their windows pass.
    """
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[A-Za-z0-9]"))
    nth = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.greatest(F.size(lines), F.lit(1))) + 1
    line = F.substring(F.try_element_at(lines, nth.cast("int")), 1, most_characters)
    one = docs.join(F.broadcast(ids), "doc_id").select(line.alias("line"))
    other = _ordinary(sorted(r.line for r in one.where("line IS NOT NULL").collect()))
    train, checked = other[::2], other[1::2]
    rows = []
    for label, weight, words in _examples(train):
        cells = np.concatenate(_cells(words))
        found, counts = np.unique(cells, return_counts=True)
        rows.append((float(label), weight, Vectors.sparse(CELLS, found.tolist(), (counts / np.sqrt(len(cells))).tolist())))
    data = docs.sparkSession.createDataFrame(rows, ["label", "weight", "features"]).coalesce(1)
    fitted = LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-5, maxIter=60, standardization=False).fit(data)
    model = LicenceModel(fitted.coefficientMatrix.toArray().T.astype(np.float32), fitted.interceptVector.toArray(), 0.5)
    if checked:
        hashes, sizes = np.concatenate(checked), [len(words) for words in checked]
        known = 1 - _probabilities(hashes, *_windows(np.repeat(np.cumsum(sizes) - sizes, sizes)), model)[:, -1]
        model = LicenceModel(model.weights, model.bias, float(max(0.5, np.quantile(known, 1 - FALSE_ALARMS))))
    return model


def document_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Per document: doc_id, licences (families found, sorted), notices (how many) and score.

    The score is the highest probability to be a notice among the confirmed ones, 0 without one. Null
    and empty texts have no notice. Repeated rows each get a result. Columns other than doc_id and text
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for texts in texts_of(batch.column(1), 1 << 20):
                hashes, starts, bounds = _words(texts)
                owner = owners(bounds)
                found: list[set] = [set() for _ in range(len(texts))]
                count, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
                sentences = _sentences(texts, starts, bounds)
                # A line of its own may hold a notice that its sentence drowns.
                lines = _sentences(texts, starts, bounds, wrapped=False)
                predicted = _predicted(hashes, sentences, model) | _predicted(hashes, lines, model)
                passages = _passages(hashes, sentences, predicted) if predicted.any() else []
                for first, end, family in passages:
                    # What stands just before a notice may deny it.
                    first = max(first - LEAD, sentences[first])
                    known = 1 - _probabilities(hashes, np.array([first]), np.array([end]), model)[0, -1]
                    if known >= model.threshold:
                        found[owner[first]].add(family)
                        count[owner[first]] += 1
                        score[owner[first]] = max(score[owner[first]], known)
                names = pa.array([sorted(x) for x in found], pa.list_(pa.string()))
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, names, pa.array(count), pa.array(score)], names=["doc_id", "licences", "notices", "score"])

    schema = "doc_id long, licences array<string>, notices long, score double"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
