"""Near-duplicate documents by SetSketch registers and exact confirmation.

A document is the set of its five-word shingles. Its sketch holds, for each of 100 registers, the
logarithm of the smallest exponential variate that any shingle draws there, truncated to 16 bits.
Equal registers are likelier the more alike two sets are, so documents that share a band of five
registers are candidates. A pair's registers then give a maximum-likelihood estimate of its
similarity, and what may reach the threshold is confirmed on the full sets.

Documents with equal sets count as one, so groups of exact copies stay cheap. Documents with too many
shingles that no candidate shares can't have a link and drop out. In each band the others are
compared with one leader first, the document with the fewest such shingles. Documents that this
leaves in different components are then joined on their rarest shingles alone, and never with the
rest of a large component that they belong to. Its work grows with a component times the documents
outside it that resemble it closely without having been linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.components import components
from seatwise.llm.storage import stored
from seatwise.llm.words import ASCII_LOWER, Texts, mix, owners, repeated, span_hashes, texts_of, word_windows

SHINGLE = 5
BANDS, ROWS = 20, 5
REGISTERS = BANDS * ROWS
#: Registers hold logarithms to this base.
BASE = 1.001


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, text by text, and the index of each text's first.

    A text of one to four words has one shingle, the whole sequence.
    """
    starts, ends, bounds = texts.spans()
    words = span_hashes(texts.buf, starts, ends, ASCII_LOWER)
    hashes, at = word_windows(words, bounds, SHINGLE)
    owner = owners(bounds)[at]
    for size in range(1, SHINGLE):
        few = np.flatnonzero(np.diff(bounds) == size)
        if len(few):
            whole = np.full(len(few), size, dtype=np.uint64)
            for k in range(size):
                whole = mix(whole + words[bounds[few] + k])
            hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, few])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The registers of each set, one row per set.

    Every element draws points in time at the rate of one per register, each for a random register.
    A register keeps its earliest point. Points that come too late to matter are never drawn.
    """
    sizes = np.diff(bounds)
    limit = (math.log(REGISTERS) + 9) / np.maximum(sizes, 1)
    earliest = np.repeat(limit, REGISTERS)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    state, time = hashes, np.zeros(len(hashes))
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
        time = time - np.log(uniform) / REGISTERS
        early = time < limit[owner]
        state, time, owner = state[early], time[early], owner[early]
        register = (mix(state ^ np.uint64(0xD6E8FEB86659FD93)) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, owner * REGISTERS + register, time)
    values = np.clip((4 - np.log(earliest)) / math.log(BASE), 0, 65535)
    return values.astype(np.uint16).reshape(len(sizes), REGISTERS)


def _bands(registers: np.ndarray) -> np.ndarray:
    parts = registers.reshape(-1, BANDS, ROWS).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        out = mix(out * np.uint64(31) + parts[:, :, k])
    return out.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of sketched sets of known sizes.

    A register of a is greater than b's if the earliest point of the union comes from a shingle of
    a alone; the sizes tie that chance to the similarity.
    """
    grid = np.linspace(0, 1, 101)
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (a_sizes / (a_sizes + b_sizes))[:, None]

    def chance(share: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(share, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)

    only_a, only_b = chance(u - (1 - u) * grid), chance((1 - u) - u * grid)
    both = np.maximum(1 - only_a - only_b, 1e-9)
    fits = more * np.log(only_a) + less * np.log(only_b) + (REGISTERS - more - less) * np.log(both)
    return grid[fits.argmax(axis=1)]


def _sums(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each set's hashes modulo 2**64."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes, out=sums[1:])
    return (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _sketched(docs: DataFrame) -> DataFrame:
    """doc_id, n (set size), a checksum of the set (x, y), sketch and bands; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                hashes, bounds = shingle_sets(texts)
                registers = sketches(hashes, bounds)
                x, y = (_sums(h, bounds) for h in (hashes, mix(hashes)))
                sizes = np.diff(bounds)
                places = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
                bands = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(_bands(registers[sizes > 0]).reshape(-1)))
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), pa.array(x), pa.array(y), pa.array([r.tobytes() for r in registers], pa.binary()), bands],
                    names=["doc_id", "n", "x", "y", "sketch", "bands"],
                )

    schema = "doc_id long, n long, x long, y long, sketch binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _shingles(texts: DataFrame) -> DataFrame:
    """shingle and doc_id, a row for each shingle of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in texts_of(batch.column(1)):
                hashes, bounds = shingle_sets(group)
                at = pa.array(owners(bounds) + group.first)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column(0).take(at)], names=["shingle", "doc_id"])

    return texts.select("doc_id", "text").mapInArrow(run, "shingle long, doc_id long")


def _own_shingles(texts: DataFrame) -> DataFrame:
    """doc_id and own, the number of its shingles that no other row of `texts` holds."""
    single = _shingles(texts).groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    return single.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))


def _pairs_apart(placed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents in different components that could reach the threshold.

    `placed` has doc_id, n and component. Two sets of n and m shingles that share k of them also
    share one of the n - k + 1 rarest of the first and the m - k + 1 rarest of the second, if both
    are sorted alike. So edited passages, not the text that a large group has in common, decide
    which documents meet. A shingle's place thus limits the size of the sets, `reach`, that its
    document can meet there.

    A pair has a document outside the component that holds a shingle most often. Only those are
    joined with the others, so a large component is never joined with itself.
    """
    each = _shingles(texts.join(placed.select("doc_id"), "doc_id"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("documents"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("documents", "shingle"))
    ranked = each.join(counts, "shingle").withColumn("place", place).where("documents > 1").join(placed, "doc_id")
    reach = F.floor(F.lit(100 + percent) * (F.col("n") - F.col("place") + 1) / percent + 1e-9) - F.col("n")
    ranked = ranked.where(100 * (F.col("place") - 1) <= (100 - percent) * F.col("n")).withColumn("reach", reach)
    ranked = stored(ranked.drop("documents", "place"), "rare-shingles")

    smallest = ranked.groupBy("shingle").agg(F.min("n").alias("smallest"))
    within = ranked.join(smallest, "shingle").where("reach >= smallest").drop("smallest")
    held = within.groupBy("shingle", "component").agg(F.count("*").alias("documents"))
    most = held.groupBy("shingle").agg(F.max(F.struct("documents", "component")).alias("most"), F.count("*").alias("components"))
    most = most.where("components > 1").select("shingle", F.col("most.component").alias("largest"))
    meeting = stored(within.join(most, "shingle"), "meeting-shingles")
    other = meeting.select("shingle", *(F.col(name).alias(f"o_{name}") for name in ("doc_id", "n", "component", "reach")))
    near = (F.col("o_n") <= F.col("reach")) & (F.col("n") <= F.col("o_reach"))
    found = meeting.where("component <> largest").join(other, "shingle").where(near & (F.col("component") != F.col("o_component")))
    return found.select(F.least("doc_id", "o_doc_id").alias("a"), F.greatest("doc_id", "o_doc_id").alias("b")).distinct()


def _can_link(n: Column, own: Column, other_n: Column, other_own: Column, percent: int) -> Column:
    """Whether two sets could reach the threshold if they shared all shingles that aren't their own."""
    return (100 + percent) * F.least(n - own, other_n - other_own) >= percent * (n + other_n)


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    deviation = math.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    least = percent / 100 - 5 * deviation

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.array(batch.column(i).to_pylist(), dtype=np.int64) for i in (2, 3)]
            registers = [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, REGISTERS) for i in (4, 5)]
            likely = np.flatnonzero(estimated_similarity(*registers, *sizes) >= least)
            for i in range(0, len(likely), 512):
                some = pa.array(likely[i : i + 512])
                sets = []
                for column in (6, 7):
                    found = [(group.first, *shingle_sets(group)) for group in texts_of(batch.column(column).take(some))]
                    sets += [(hashes, owners(bounds) + first) for first, hashes, bounds in found]
                hashes, owner = (np.concatenate(part) for part in zip(*sets, strict=True))
                _, shared = repeated(hashes, owner)
                both = np.bincount(owner[shared], minlength=len(some))
                union = np.bincount(owner, minlength=len(some)) - both
                linked = some.filter(pa.array(100 * both >= percent * union))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(linked), batch.column(1).take(linked)], names=["a", "b"])

    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"), F.col("text").alias(f"text_{name}"))

    full = pairs.join(side("a"), "a").join(side("b"), "b")
    columns = [f"{kind}_{name}" for kind in ("n", "sketch", "text") for name in ("a", "b")]
    return full.select("a", "b", *columns).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if they share `percent` of the shingles that either has. component_id
    is the smallest doc_id that links lead to; the document with that id is the one kept. Texts
    that are null or have no word link with nothing, so each is kept. Rows that repeat a doc_id
    must repeat its text too; they get equal results. Columns other than doc_id and text are ignored.
    """
    sketched = stored(_sketched(docs), "sketches")
    kinds = ["n", "x", "y"]
    classes = stored(sketched.where("n > 0").groupBy(*kinds).agg(F.min("doc_id").alias("first")), "set-classes")
    firsts = classes.select(F.col("first").alias("doc_id"))
    banded = sketched.dropDuplicates(["doc_id"]).join(firsts, "doc_id").select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    members = stored(banded.join(shared, "band"), "band-members")

    chosen = members.select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
    texts = stored(texts.join(sketched.select("doc_id", "n", "sketch").dropDuplicates(["doc_id"]), "doc_id"), "candidate-texts")
    own = texts.select("doc_id", "n").join(_own_shingles(texts), "doc_id", "left").select("doc_id", "n", F.coalesce("own", F.lit(0)).alias("own"))
    own = own.where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n"))
    members = stored(members.join(own, "doc_id"), "linkable-members")

    by_rank = F.min(F.struct((F.col("own") / F.col("n")).alias("rank"), "doc_id", "n", "own")).alias("leader")
    leaders = members.groupBy("band").agg(by_rank, F.count("*").alias("size")).where("size > 1").select("band", "leader")
    led = members.join(leaders, "band").where(F.col("doc_id") != F.col("leader.doc_id"))
    led = led.where(_can_link(F.col("n"), F.col("own"), F.col("leader.n"), F.col("leader.own"), percent))
    stars = stored(_confirmed(led.select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), texts, percent), "star-links")

    # Documents that share a band but ended in different components.
    joined = components(stars)
    placed = members.join(joined, F.col("doc_id") == F.col("node"), "left").select("band", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    placed = stored(placed.join(apart, "band").drop("band").distinct(), "apart-documents")
    more = _confirmed(_pairs_apart(placed, texts, percent), texts, percent)
    ends = components(stars.union(more)).select(F.col("node").alias("first"), "component")

    named = classes.join(ends, "first", "left").select(*kinds, F.coalesce("component", "first").alias("component"))
    found = sketched.select("doc_id", *kinds).join(named, kinds, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
