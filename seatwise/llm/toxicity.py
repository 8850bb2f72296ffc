"""Toxicity scores from gradient-boosted trees over dense text features.

Features: how densely insults of a fixed lexicon and words learned from the labels occur, insults
close to a second-person pronoun, insults spelt with look-alike characters, and the shares of
capitals, exclamation marks and symbols. Isotonic regression turns the trees' margins into
probabilities. Neither language, source nor doc_id is a feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.storage import stored
from seatwise.llm.words import ASCII_LOWER, Texts, folding, mix, owners, span_hashes, texts_of

#: Insults, lower case.
INSULTS = "clown disgusting dumb filth fool idiot imbecile loser moron pathetic scum stupid trash vermin worthless".split()
#: Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre usted ustedes tú ti".split()
#: Characters written in place of letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

FEATURES = ("words", "insults", "insult_rate", "addressed", "disguised", "learned", "learned_rate", "capitals", "exclamations", "symbols")
#: Learned terms are word beginnings of these many bytes, so that inflected forms count together.
PREFIXES = range(4, 10)
#: By chance alone, about one term in e**10 seems to mark toxic texts this clearly.
EVIDENCE = 10

_BREAKS = np.isin(np.arange(256), [i for i in range(128) if not chr(i).isalnum() and chr(i) not in "@$"])
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_EXCLAMATION = np.isin(np.arange(256), [33])
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&@^~|<>"))
_UNMASKED = folding({**{i: i + 32 for i in range(65, 91)}, **{ord(a): ord(b) for a, b in LOOKALIKES.items()}})


def _hashes(words: list[str]) -> np.ndarray:
    data = [word.encode() for word in words]
    ends = np.cumsum([len(word) for word in data])
    starts = ends - [len(word) for word in data]
    return np.sort(span_hashes(np.frombuffer(b"".join(data), np.uint8), starts, ends, ASCII_LOWER))


_INSULTS, _SECOND_PERSON = _hashes(INSULTS), _hashes(SECOND_PERSON)


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted table."""
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _features(texts: Texts, terms: np.ndarray) -> np.ndarray:
    starts, ends, bounds = texts.spans(_BREAKS)
    owner = owners(bounds)
    words = span_hashes(texts.buf, starts, ends, ASCII_LOWER)
    insult = _among(words, _INSULTS)
    disguised = _among(span_hashes(texts.buf, starts, ends, _UNMASKED), _INSULTS) & ~insult
    near = np.zeros(len(words) + 6, dtype=bool)
    spoken_to = np.flatnonzero(_among(words, _SECOND_PERSON))
    near[(spoken_to[:, None] + np.arange(7)).ravel()] = True  # three words to either side, shifted by three
    learned = np.zeros(len(words), dtype=bool)
    for size in PREFIXES if len(terms) else ():
        long = np.flatnonzero(ends - starts >= size)
        learned[long] |= _among(span_hashes(texts.buf, starts[long], starts[long] + size, ASCII_LOWER), terms)

    def count(marks: np.ndarray) -> np.ndarray:
        return np.bincount(owner[marks], minlength=len(texts)).astype(np.float64)

    n = np.maximum(np.diff(bounds), 1)
    size = np.maximum(np.diff(texts.offsets), 1)
    return np.column_stack([
        np.log1p(np.diff(bounds)), count(insult), count(insult) / n, count((insult | disguised) & near[3:-3]),
        count(disguised), count(learned), count(learned) / n, texts.count(_UPPER[texts.buf]) / size,
        texts.count(_EXCLAMATION[texts.buf]) / size, texts.count(_SYMBOL[texts.buf]) / size,
    ])


def text_features(docs: DataFrame, terms: np.ndarray, carry: list[str]) -> DataFrame:
    """The columns named in `carry` and one double column for each of FEATURES.

    A null text counts as empty. Only the texts go to Python, once; what is carried stays with Spark.
    """

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        values = [_features(texts, terms) for texts in texts_of(column)]
        flat = np.concatenate(values).ravel() if values else np.zeros(0)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * len(FEATURES), pa.int32()), pa.array(flat))

    made = docs.select(*carry, features(F.col("text").cast("string")).alias("_features"))
    return made.select(*carry, *(F.col("_features")[i].alias(name) for i, name in enumerate(FEATURES)))


def learn_terms(sample: DataFrame, most: int = 400) -> np.ndarray:
    """Hashes of the word beginnings that mark toxic documents of `sample` (text, toxic) best.

    A term counts once for a text, however many copies the text has. It must be four times as
    frequent in toxic texts as in the others, by more than chance brings about among so many terms.
    """
    sample = sample.dropDuplicates(["text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                toxic = np.array(batch.column(1).slice(texts.first, len(texts)).to_pylist(), dtype=bool)
                starts, ends, bounds = texts.spans(_BREAKS)
                owner, found = owners(bounds), []
                for size in PREFIXES:
                    long = np.flatnonzero(ends - starts >= size)
                    hashes = span_hashes(texts.buf, starts[long], starts[long] + size, ASCII_LOWER)
                    found.append((hashes, owner[long]))
                hashes, doc = (np.concatenate(column) for column in zip(*found, strict=True))
                _, once = np.unique(mix(hashes + mix(doc.astype(np.uint64))), return_index=True)
                terms, inverse = np.unique(hashes[once], return_inverse=True)
                bad = np.bincount(inverse, weights=toxic[doc[once]], minlength=len(terms)).astype(np.int64)
                good = np.bincount(inverse, minlength=len(terms)) - bad
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(bad), pa.array(good)], names=["term", "bad", "good"])

    n = sample.groupBy("toxic").count().collect()
    bad, good = (sum(r["count"] for r in n if bool(r.toxic) == toxic) for toxic in (True, False))
    counts = sample.select("text", "toxic").mapInArrow(run, "term long, bad long, good long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    lift = (F.col("bad") + 0.5) / (bad + 1) / ((F.col("good") + 0.5) / (good + 1))
    n = F.col("bad") + F.col("good")
    # Log-likelihood of the counts, over that of a term which favours neither kind.
    evidence = F.col("bad") * F.log(F.col("bad") / n * (bad + good) / max(bad, 1)) + F.col("good") * F.log(F.greatest("good", F.lit(0.5)) / n * (bad + good) / max(good, 1))
    best = counts.where((F.col("bad") >= 3) & (lift >= 4) & (evidence >= EVIDENCE)).orderBy(evidence.desc(), "term").limit(most)
    return np.sort(np.array([r.term for r in best.select("term").collect()], dtype=np.int64).view(np.uint64))


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    #: The score of every text where the labels gave nothing to learn from.
    constant: float = 0.0


def _margins(features: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    return trees.transform(assembled).withColumn("margin", vector_to_array("rawPrediction")[1])


def _chosen(known: DataFrame, most: int) -> DataFrame:
    """At most `most` rows of `known` (doc_id, toxic), with `weight` and `aside`, true for about half of each kind."""
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    rows = []
    for toxic, size in sorted(sizes.items()):
        others = sum(sizes.values()) - size
        room = min(size, max(most // 2, most - others))
        first = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(room)
        found = first.select("doc_id", (F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(2)) == 0).alias("aside")).collect()
        # Of a few documents, all may fall into one half by their hashes.
        uneven = len({r.aside for r in found}) == 1
        rows += [(r.doc_id, toxic, size / room, i % 2 == 0 if uneven else r.aside) for i, r in enumerate(found)]
    return known.sparkSession.createDataFrame(rows, f"doc_id {dict(known.dtypes)['doc_id']}, toxic double, weight double, aside boolean")


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, most_documents: int = 20_000) -> ToxicityModel:
    """Learn from the documents whose `labels.toxic` is known and for which `usable` holds.

    The sample is bounded to `most_documents`, the first of each kind by a hash of doc_id. Rare kinds
    are taken whole, up to half of the sample, and weights restore the true shares. Half of each
    kind teaches the terms and the calibration, the rest the trees. If a kind has fewer than two
    documents, every text gets the commoner kind as its score; without labels, 0.
    """
    known = labels.where(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = _chosen(known.withColumn("toxic", F.col("toxic").cast("double")), most_documents)
    sample = stored(
        docs.select(F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "toxic", "weight", "aside"),
        "toxicity-sample",
    )
    kinds = sample.groupBy("toxic", "aside").agg(F.sum("weight").alias("documents")).collect()
    if len(kinds) < 4:
        share = sum(r.toxic * r.documents for r in kinds) / (sum(r.documents for r in kinds) or 1.0)
        return ToxicityModel(np.zeros(0, np.uint64), None, None, float(share > 0.5))
    terms = learn_terms(sample.where("aside"))
    rows = stored(text_features(sample, terms, ["toxic", "weight", "aside"]), "toxicity-features")
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where("NOT aside"))
    trees = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=20, maxDepth=4, stepSize=0.3, seed=11, maxMemoryInMB=64).fit(assembled)
    margins = _margins(rows.where("aside"), trees).select("margin", "toxic", "weight")
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic", weightCol="weight").fit(margins)
    return ToxicityModel(terms, trees, calibration)


def toxicity_scores(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The columns named in `carry`, score (0 to 1) and predicted (1 from `threshold` on, else 0).

    Null and empty texts get the score of a text without any feature. Repeated rows each get a
    result. Other columns are ignored, whatever their names.
    """
    # Carried columns travel under neutral names, so that none clashes with a feature.
    safe = {f"_{i}": name for i, name in enumerate(carry)}
    rows = docs.select("text", *(F.col(name).alias(alias) for alias, name in safe.items()))
    if model.trees is None:
        scored = rows.withColumn("prediction", F.lit(float(model.constant)))
    else:
        margins = _margins(text_features(rows, model.terms, list(safe)), model.trees).select(*safe, "margin")
        scored = model.calibration.transform(margins)
    score = F.col("prediction").alias("score")
    flag = (F.col("prediction") >= threshold).cast("int").alias("predicted")
    return scored.select(*(F.col(alias).alias(name) for alias, name in safe.items()), score, flag)
