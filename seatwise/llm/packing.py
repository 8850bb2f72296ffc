"""Packing tokenised documents into training sequences by multiway number partitioning.

Each task tokenises its documents and deals them out in blocks. Within a block, documents longer
than a sequence first give off full sequences; what remains of each makes one item or two. The largest
differencing method of Karmarkar and Karp then splits the items over the fewest sequences that
could hold them: every item starts as a partial partition, and the two partitions with the largest
spread are merged again and again, the fullest parts of one with the emptiest of the other. If a
sequence ends up over capacity, the block is split anew over more sequences.

No text is shuffled. A block is bounded, so memory doesn't grow with a partition.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.words import ASCII_LOWER, EXACT, Texts, span_hashes, texts_of

#: Items that are packed together, and the words whose ids a task remembers.
BLOCK_ITEMS = 1024
REMEMBERED_WORDS = 500_000
#: A special token of the vocabulary, put between words so that their ids can be told apart.
SEPARATOR = "<|startoftext|>"


def partition(sizes: list[int], parts: int) -> np.ndarray:
    """Split items into `parts` groups of near-equal total size by differencing; returns each item's group."""
    if parts == 1:
        return np.zeros(len(sizes), dtype=np.int64)
    # A partial partition is a node with its non-empty parts alone, sorted by falling total.
    heap = [(-size, node, np.array([size])) for node, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a, a_sums = heapq.heappop(heap)
        _, b, b_sums = heapq.heappop(heap)
        size = min(parts, len(a_sums) + len(b_sums))
        sums = np.zeros(size, dtype=np.int64)
        sums[: len(a_sums)] = a_sums
        sums[size - len(b_sums) :] += b_sums[::-1]
        order = np.argsort(-sums, kind="stable")
        place = np.empty(size, dtype=np.int32)
        place[order] = np.arange(size, dtype=np.int32)
        merges.append((a, b, place[: len(a_sums)], place[size - len(b_sums) :][::-1]))
        sums = sums[order]
        spread = int(sums[0] - (sums[-1] if size == parts else 0))
        heapq.heappush(heap, (-spread, len(sizes) + len(merges) - 1, sums))
    # From the last merge back to the items: where each node's parts ended up.
    ended = {heap[0][1]: np.arange(parts)}
    for node in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        a, b, a_place, b_place = merges[node - len(sizes)]
        groups = ended.pop(node)
        ended[a], ended[b] = groups[a_place], groups[b_place]
    return np.array([ended[item][0] for item in range(len(sizes))], dtype=np.int64)


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items, none over `capacity`, in as few near-equal sequences as differencing can fill."""
    parts = max(1, -(-sum(sizes) // capacity))
    while True:
        group = partition(sizes, parts)
        if np.bincount(group, weights=sizes).max(initial=0) <= capacity:
            order = np.argsort(group, kind="stable")
            bounds = np.searchsorted(group[order], np.arange(parts + 1))
            return [order[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True) if a < b]
        parts += 1


class WordTokens:
    """Token ids of whole texts, with each distinct word tokenised once.

    Right for lower-casing vocabularies that drop white space, mark word ends with `</w>` and keep
    letters and punctuation apart. A word's closing ASCII punctuation is a word of its own here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._separator = vocabulary[SEPARATOR]
        self._closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, dtype=np.uint64)
        self._first = np.zeros(0, dtype=np.int64)
        self._length = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.int32)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        if all(word.isalpha() for word in words):
            ids = self._encode(" ".join(words))
            ends = np.flatnonzero(self._closes[ids]) + 1
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=0)
        if any(SEPARATOR in word for word in words):
            parts = [self._encode(word) for word in words]
            return np.concatenate(parts), np.array([len(part) for part in parts])
        ids = self._encode(SEPARATOR.join(words))
        between = ids == self._separator
        return ids[~between], np.diff(np.flatnonzero(between), prepend=-1, append=len(ids)) - 1

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        letters = np.array([word.isalpha() for word in words])
        for chosen in (letters, ~letters):
            if chosen.any():
                ids, lengths = self._encode_words([words[i] for i in np.flatnonzero(chosen)])
                at = np.searchsorted(self._known, hashes[chosen])
                self._known = np.insert(self._known, at, hashes[chosen])
                self._first = np.insert(self._first, at, len(self._ids) + np.cumsum(lengths) - lengths)
                self._length = np.insert(self._length, at, lengths)
                self._ids = np.concatenate([self._ids, ids])

    def __call__(self, texts: Texts) -> list[np.ndarray]:
        """The ids of each text."""
        raw = texts.buf.tobytes()
        starts, ends, bounds = texts.spans()
        # Special tokens are written "<|...|>": they keep their case and stay in one piece.
        special = b"<|" in raw
        if not special:
            starts, ends, bounds = _split_punctuation(texts.buf, starts, ends, bounds)
        hashes = span_hashes(texts.buf, starts, ends, EXACT if special else ASCII_LOWER)
        distinct, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        new = ~np.isin(distinct, self._known, assume_unique=True)
        if new.any():
            self._learn(distinct[new], [raw[starts[i] : ends[i]].decode() for i in where[new]])
        at = np.searchsorted(self._known, distinct)[inverse]
        lengths = self._length[at]
        ids = self._ids[_ranges(self._first[at], lengths)]
        ends_of = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        return [ids[a:b] for a, b in zip(ends_of[:-1], ends_of[1:], strict=True)]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One tokeniser per worker process, so that later tasks find the words of earlier ones."""
    return WordTokens(path)


_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_PUNCTUATION = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def _split_punctuation(
    buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Make the ASCII punctuation that follows a word's last letter a word of its own."""
    cut = ends.copy()
    moving = np.flatnonzero(_PUNCTUATION[buf[ends - 1]]) if len(ends) else np.zeros(0, dtype=np.int64)
    while len(moving):
        cut[moving] -= 1
        moving = moving[(cut[moving] > starts[moving]) & _PUNCTUATION[buf[np.maximum(cut[moving], 1) - 1]]]
    split = (cut > starts) & (cut < ends)
    split[split] = _LETTER[buf[cut[split] - 1]]
    at = np.flatnonzero(split)
    new_starts = np.insert(starts, at + 1, cut[at])
    new_ends = np.insert(ends, at, cut[at])
    return new_starts, new_ends, bounds + np.searchsorted(at, bounds)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def packed_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every document, closed by `end_id`, into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before the piece), length,
    ids_crc32 (a checksum for readers of the stored sequences), doc_tokens (with the closing token),
    sequence_id, offset (the piece's place in its sequence) and the ids.
    Each token lies in exactly one piece. An empty or null text has its closing token alone. Rows
    that repeat a doc_id are packed as documents of their own. Columns other than doc_id and text
    are ignored.
    """

    def tokenised(batches: Iterator[pa.RecordBatch]):
        tokens = word_tokens(tokenizer_path)
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                doc_ids = batch.column(0).slice(texts.first, len(texts)).to_pylist()
                for doc_id, ids in zip(doc_ids, tokens(texts), strict=True):
                    yield doc_id, np.append(ids, np.int32(end_id))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        items: list[tuple] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, rows, items
            for members in pack([len(piece) for _, _, piece, _ in items], capacity) if items else ():
                offset = 0
                for doc_id, start, piece, total in (items[i] for i in members):
                    rows.append((doc_id, start, piece, total, sequence, offset))
                    offset += len(piece)
                sequence += 1
            if rows:
                doc_id, start, ids, total, number, offset = zip(*rows, strict=True)
                lengths = np.array([len(piece) for piece in ids])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                    pa.array(np.concatenate(ids).astype(np.int32)),
                )
                checks = [ids_crc32(piece) for piece in ids]
                longs = [pa.array(x, pa.int64()) for x in (doc_id, start, lengths, checks, total, number, offset)]
                yield pa.RecordBatch.from_arrays(
                    [*longs, lists],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"],
                )
            rows, items = [], []

        for doc_id, ids in tokenised(batches):
            full = len(ids) // capacity * capacity
            for start in range(0, full, capacity):
                rows.append((doc_id, start, ids[start : start + capacity], len(ids), sequence, 0))
                sequence += 1
            # Halves of a sequence at most: large items would leave gaps that nothing fills.
            for start in range(full, len(ids), capacity // 2 or 1):
                items.append((doc_id, start, ids[start : start + (capacity // 2 or 1)], len(ids)))
            if len(items) >= BLOCK_ITEMS or len(rows) >= BLOCK_ITEMS:
                yield from flush()
        yield from flush()

    schema = (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
        "ids array<int>"
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def ids_crc32(ids: np.ndarray) -> int:
    """Checksum of token ids written as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(np.asarray(ids).astype("<u4").tobytes())


def default_tokenizer() -> str:
    """The word-level BPE vocabulary of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
