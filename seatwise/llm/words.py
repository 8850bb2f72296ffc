"""Vectorised scanning of Arrow text columns: word positions and 64-bit hashes of their bytes.

A word is a run of bytes between separators, by default ASCII white space (space and 0x09-0x0D).
Texts are read straight from the Arrow buffers, so no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NEWLINE = np.zeros(256, dtype=bool)
NEWLINE[0x0A] = True

_SEED = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _SEED.integers(1, 2**64 - 1, size=256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)
_BLOCK = 1 << 17


def folding(pairs: dict[int, int]) -> np.ndarray:
    """Byte codes under which each key of `pairs` hashes like its value."""
    codes = _BYTE_CODES.copy()
    for byte, same_as in pairs.items():
        codes[byte] = _BYTE_CODES[same_as]
    return codes


EXACT = _BYTE_CODES
#: A-Z hash like a-z; other letters keep their case.
ASCII_LOWER = folding({upper: upper + 32 for upper in range(65, 91)})


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can be used on its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least `n` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers = tuple(tables)
    return _powers


def span_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = EXACT) -> np.ndarray:
    """64-bit hashes of `buf[start:end]` for spans in ascending order."""
    out = np.empty(len(starts), dtype=np.uint64)
    for i in range(0, len(starts), _BLOCK):
        s, e = starts[i : i + _BLOCK], ends[i : i + _BLOCK]
        low, high = int(s[0]), int(e.max())
        power, inverse = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(codes[buf[low:high]] * power[: high - low], out=sums[1:])
        out[i : i + _BLOCK] = mix((sums[e - low] - sums[s - low]) * inverse[s - low])
    return out


@dataclass
class Texts:
    """Some texts of a column, one after the other in `buf`; text i is `buf[offsets[i]:offsets[i + 1]]`.

    A null is an empty text. `first` is the index of text 0 in its column.
    """

    buf: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and the index of each text's first word (one more at the end)."""
        inside = np.zeros(len(self.buf) + 2, dtype=bool)
        np.logical_not(separators[self.buf], out=inside[1:-1])
        before, after = inside[:-2].copy(), inside[2:].copy()
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.buf))]
        before[edges] = False
        after[edges - 1] = False
        starts = np.flatnonzero(inside[1:-1] & ~before)
        ends = np.flatnonzero(inside[1:-1] & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Bytes of each text that `marked`, a mask over `buf`, holds."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.offsets))


def texts_of(column: pa.Array | pa.ChunkedArray, limit: int = 1 << 20) -> Iterator[Texts]:
    """The column's texts in groups of about `limit` bytes; a longer text is a group of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, where, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(where, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    buf = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(column):
        j = int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1
        j = min(max(j, i + 1), i + 60_000, len(column))
        yield Texts(buf[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i)
        i = j


def owners(bounds: np.ndarray) -> np.ndarray:
    """For items dealt out by `bounds` (as `Texts.spans` returns them), the text of each item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def word_windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `size` words within a text, and the index of each window's first word."""
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= np.repeat(bounds[1:], np.diff(bounds)))
    windows = hashes[starts] * np.uint64(3)
    for k in range(1, size):
        windows = mix(windows + hashes[starts + k] * np.uint64(2 * k + 3))
    return windows, starts


def repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the items whose hash occurs more than once in their text, and of those it occurs before."""
    order = np.lexsort((hashes, owner)) if len(hashes) else np.zeros(0, dtype=np.int64)
    h, o = hashes[order], owner[order]
    same = (h[1:] == h[:-1]) & (o[1:] == o[:-1])
    again = np.zeros(len(hashes), dtype=bool)
    later = again.copy()
    later[order[1:][same]] = True
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again, later
