"""Language identification with a string kernel.

A text is seen as the set of its byte n-grams of two to four bytes (a blended spectrum), and two
texts are as alike as the sets overlap: |A & B| / sqrt(|A| |B|). Kernel ridge regression learns one
scorer per language. A few landmark texts stand in for the whole training sample (the Nystrom
approximation), so scoring a batch is two matrix products. Long texts are scored in segments, each
weighted by its length, so that every part of a text counts and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.words import ASCII_LOWER, mix, texts_of

SIZES = (2, 3, 4)
#: n-grams are hashed into so many cells, and texts cut into segments of so many bytes.
CELLS = 8192
SEGMENT = 4096


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: CELLS x landmarks: the landmarks' n-gram sets, scaled by the roots of their sizes.
    landmarks: np.ndarray
    #: landmarks x languages.
    weights: np.ndarray


def _presence(buf: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per segment `buf[offsets[i]:offsets[i + 1]]`: 1 for each n-gram cell that occurs in it."""
    seen = np.zeros((len(offsets) - 1, CELLS), dtype=np.float32)
    flat = seen.reshape(-1)
    row = np.repeat(np.arange(len(offsets) - 1) * CELLS, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(buf))
    codes = ASCII_LOWER[buf]
    grams = codes
    for size in range(2, max(SIZES) + 1):
        grams = grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :]
        inside = left[: len(grams)] >= size
        flat[row[: len(grams)][inside] + (mix(grams[inside]) % np.uint64(CELLS)).astype(np.int64)] = 1
    return seen


def _kernel(seen: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    return (seen @ landmarks) / np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))


def _segments(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the segments of all texts, and each segment's text."""
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // SEGMENT))
    owner = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.append(offsets[owner] + nth * SEGMENT, offsets[-1]), owner


def fit_languages(
    docs: DataFrame, usable: Column, per_language: int = 400, landmarks: int = 192, ridge: float = 0.1
) -> LanguageModel:
    """Learn from documents with a `lang` for which `usable` holds.

    The training sample is bounded: `per_language` documents of each language, the first by a hash
    of doc_id, and one segment of each. The driver gets those segments alone.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language)
    nth = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.ceil(F.length("text") / SEGMENT))
    rows = (
        known.select("doc_id", "text")
        .join(F.broadcast(chosen.select("doc_id", F.col("lang").alias("language"))), "doc_id")
        .select("language", F.substring("text", (nth * SEGMENT + 1).cast("int"), F.lit(SEGMENT)).alias("text"))
        .collect()
    )
    languages = sorted({r.language for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((CELLS, 0), np.float32), np.zeros((0, 0), np.float32))
    rows.sort(key=lambda r: (r.language, r.text))
    data = [r.text.encode() for r in rows]
    seen = _presence(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    picked = np.random.default_rng(7).permutation(len(rows))[:landmarks]
    base = (seen[picked] / np.sqrt(np.maximum(seen[picked].sum(axis=1, keepdims=True), 1))).T
    values, vectors = np.linalg.eigh(_kernel(seen[picked], base).astype(np.float64))
    strong = values > 1e-6 * values.max()
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    features = _kernel(seen, base) @ whiten
    target = np.array([[r.language == language for language in languages] for r in rows], dtype=np.float64)
    # Languages count alike, however many documents each has.
    weight = (1 / target.sum(axis=0))[target.argmax(axis=1)][:, None] * len(rows) / len(languages)
    solved = np.linalg.solve(features.T @ (features * weight) + ridge * np.eye(features.shape[1]), features.T @ (target * weight))
    return LanguageModel(languages, np.ascontiguousarray(base, np.float32), (whiten @ solved).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred and score (0 to 1).

    A text that is null or holds no letter is `und` with score 0, as is every text if the model
    knows no language. Ties go to the language first by name. Repeated rows each get a result.
    Columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for texts in texts_of(batch.column(1), 1 << 20):
                total = np.zeros((len(texts), max(1, len(model.languages))))
                bounds, owner = _segments(texts.offsets)
                for i in range(0, len(owner) if model.languages else 0, 256):
                    part = bounds[i : i + 257]
                    seen = _presence(texts.buf[part[0] : part[-1]], part - part[0])
                    scores = _kernel(seen, model.landmarks) @ model.weights
                    np.add.at(total, owner[i : i + 256], scores * np.diff(part)[:, None])
                best = total.argmax(axis=1)
                score = np.clip(total.max(axis=1) / np.maximum(np.diff(texts.offsets), 1), 0, 1)
                names = pa.array(model.languages or ["und"])
                ids = batch.column(0).slice(texts.first, len(texts))
                letters = batch.column(2).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids, letters, names.take(pa.array(best)), pa.array(score.astype(np.float64))],
                    names=["doc_id", "letters", "lang_pred", "score"],
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), has_letter.alias("letters"))
    scored = columns.mapInArrow(score, "doc_id long, letters boolean, lang_pred string, score double")
    return scored.select(
        "doc_id",
        F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )
