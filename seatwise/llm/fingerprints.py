"""Context-triggered piecewise hashing: short signatures that stay alike when texts are edited.

A rolling hash over seven bytes cuts a text wherever it hits a trigger value, so an edit moves no
cut but those beside it. Each piece gives one character. The block size, three times a power of
two, sets how rare cuts are; a fingerprint holds the signature at its block size and at twice that,
so texts of somewhat different lengths share one. Signatures are compared by edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.words import EXACT, mix, span_hashes, texts_of

WINDOW = 7
PIECES = 64
_DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def _rolling(buf: np.ndarray) -> np.ndarray:
    """For each byte, a hash of the seven bytes that end there."""
    out = np.zeros(len(buf), dtype=np.uint64)
    codes = EXACT[buf]
    for k in range(min(WINDOW, len(buf))):
        out[k:] += codes[: len(buf) - k] * np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 2**64))
    return mix(out)


def _signature(buf: np.ndarray, rolling: np.ndarray, block: int, most: int) -> str:
    cuts = np.flatnonzero(rolling % np.uint64(block) == block - 1) + 1
    # The last piece takes all that is left.
    cuts = np.unique(np.concatenate([cuts[: most - 1], [len(buf)]]))
    hashes = span_hashes(buf, np.concatenate([[0], cuts[:-1]]), cuts, EXACT)
    return _DIGITS[(hashes % np.uint64(64)).astype(np.int64)].tobytes().decode()


def fingerprint(buf: np.ndarray) -> str:
    """`block:signature:signature at twice the block` of a text's bytes; `3::` for an empty one."""
    if not len(buf):
        return "3::"
    rolling = _rolling(buf)
    block = 3
    while block * PIECES < len(buf):
        block *= 2
    while block > 3 and np.count_nonzero(rolling % np.uint64(block) == block - 1) < PIECES // 2 - 1:
        block //= 2
    return f"{block}:{_signature(buf, rolling, block, PIECES)}:{_signature(buf, rolling, 2 * block, PIECES // 2)}"


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace each text column named in `texts` by its fingerprint, under the name given there.

    A null text has the fingerprint of an empty one. Equal texts have equal fingerprints. Other
    columns stay as they are.
    """
    others = [name for name in docs.columns if name not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(len(texts)):
                prints: list[str] = []
                for group in texts_of(batch.column(len(others) + i)):
                    bounds = group.offsets
                    prints += [fingerprint(group.buf[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                found.append(pa.array(prints, pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], *found], names=[*others, *texts.values()])

    schema = docs.select(*others, *(F.lit("").alias(name) for name in texts.values())).schema
    return docs.select(*others, *(F.col(name).cast("string") for name in texts)).mapInArrow(run, schema)


def _alike(a: Column, b: Column) -> Column:
    """1 less the edit distance over the longer length, or 0 if no seven characters in a row are shared."""

    def runs(signature: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(signature) - WINDOW + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(signature, i, F.lit(WINDOW)))

    longer = F.greatest(F.length(a), F.length(b))
    short = F.least(F.length(a), F.length(b)) < WINDOW
    shared = F.when(short, F.lit(True)).otherwise(F.arrays_overlap(runs(a), runs(b)))
    return F.when((longer > 0) & shared, 1 - F.levenshtein(a, b) / longer).otherwise(0.0)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    Signatures at a common block size are compared; without one the result is 0. Equal fingerprints
    give 1, also those of empty texts. Null if either is null.
    """
    x, y = F.split(a, ":"), F.split(b, ":")
    x_block, y_block = x[0].cast("long"), y[0].cast("long")
    return (
        F.when(a == b, 1.0)
        .when(x_block == y_block, F.greatest(_alike(x[1], y[1]), _alike(x[2], y[2])))
        .when(x_block == 2 * y_block, _alike(x[1], y[2]))
        .when(2 * x_block == y_block, _alike(x[2], y[1]))
        .when(a.isNotNull() & b.isNotNull(), 0.0)
    )
