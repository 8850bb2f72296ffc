"""Text operators against brute-force versions, round trips and held-out accuracy.

All texts in this file are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm import chat, fingerprints, jobs, language, licences, mixing, near_duplicates, packing, quality
from seatwise.llm import repeated_lines, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n int, kept string, topic string"


def _corpus() -> list[tuple]:
    """Copies, near copies, shared lines, nulls, empty and one-word texts, and one long text."""
    rng = random.Random(3)
    words = ["ba", "Bo", "cha", "da.", "é", "fu", "go,", "hi", "ji", "ko", "lu", "mi"]

    def prose(n: int) -> str:
        text = " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
        return re.sub(r"(\S+ \S+ \S+ \S+ \S+ \S+ \S+ \S+ \S+) ", r"\1\n", text)

    base = [prose(rng.randrange(60, 200)) for _ in range(12)]
    texts = [None, "", " \n\t ", "one", "One", "two words", *base, base[0], base[0].upper(), base[1] + "\n" + base[2]]
    for i in range(40):
        parts = base[i % 4].split(" ")
        for _ in range(i % 6):
            parts[rng.randrange(len(parts))] = f"new{rng.randrange(9)}"
        texts.append(" ".join(parts))
    texts.append("\n".join(base) * 20)
    order = rng.sample(range(1000), len(texts))
    return [(i, t, "en" if i % 3 else None, f"s{i % 4}", 0, 1, "x", None) for i, t in zip(order, texts, strict=True)]


@pytest.fixture(scope="module")
def corpus():
    return _corpus()


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _linked(corpus: list[tuple], percent: int = 85) -> dict:
    """n_shingles, component_id and kept of each document, from comparing all pairs."""
    sets = {}
    for doc_id, text, *_ in corpus:
        words = _words("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    near = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label, before = {i: i for i in sets}, None
    while label != before:
        before = dict(label)
        for a, b in near:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(docs, corpus):
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _linked(corpus)


def test_large_group_of_near_copies_is_not_joined_with_itself(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"w{rng.randrange(900)}" for _ in range(150)]
    rows = []
    for i in range(240):
        words = list(base)
        for _ in range(5 if i % 12 == 0 else rng.randrange(3)):
            at = rng.randrange(len(words))
            words[at : at + 1] = [f"x{rng.randrange(60)}"] * rng.randrange(3)
        rows.append((i, " ".join(words)))
    tables = {}

    def watched(df, name, store=near_duplicates.stored):
        tables[name] = store(df, name)
        return tables[name]

    monkeypatch.setattr(near_duplicates, "stored", watched)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _linked(rows)
    outside = tables["meeting-shingles"].where("component <> largest").groupBy("shingle").count()
    met = tables["meeting-shingles"].join(outside, "shingle").agg(F.sum("count")).first()[0] or 0
    assert met < 20 * len(rows)


def test_repeated_lines_match_all_runs(docs, corpus):
    lines = {
        i: [(n, line.strip(" \t\r\x0b\x0c")) for n, line in enumerate(text.split("\n")) if _words(line)]
        for i, text, *_ in corpus if text
    }
    seen, gone = set(), {i: set() for i, *_ in corpus}
    for i in sorted(lines):
        for start in range(len(lines[i])):
            n, new = 0, []
            for end in range(start, min(start + 40, len(lines[i]))):
                n += len(_words(lines[i][end][1]))
                if n >= 50:
                    run = tuple(line for _, line in lines[i][start : end + 1])
                    if run in seen:
                        gone[i].update(at for at, _ in lines[i][start : end + 1])
                    new.append(run)
            seen.update(new)
    found = {r.doc_id: r for r in repeated_lines.without_repeated_lines(docs).collect()}
    for i, text, *_ in corpus:
        left = text and "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone[i])
        assert (found[i].text, found[i].removed_lines) == (left, len(gone[i])), i


def test_packing_keeps_every_token_once(docs, corpus):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    pieces = packing.packed_sequences(docs, path, capacity=256).collect()
    sequences: dict = {}
    for piece in pieces:
        assert packing.ids_crc32(np.array(piece.ids)) == piece.ids_crc32 and len(piece.ids) == piece.length
        sequences.setdefault(piece.sequence_id, []).append(piece)
    for members in sequences.values():
        at = 0
        for piece in sorted(members, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 256
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in corpus:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [i for p in own for i in p.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_word_tokens_match_the_tokenizer_on_odd_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from seatwise.llm.words import texts_of

    odd = ["don't 'n \"abc\". É».abc.. x", "", "A.B,C!! 3.14", "İstanbul é. x y'", "WE'RE's' '", " \n", "x<|endoftext|> <|ENDOFTEXT|>"]
    tokenizer, tokens = Tokenizer.from_file(packing.default_tokenizer()), packing.WordTokens(packing.default_tokenizer())
    for texts in (odd[:-1], odd):
        found = tokens(next(texts_of(pa.array(texts))))
        assert [ids.tolist() for ids in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_quality_statistics(docs, corpus):
    found = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    for doc_id, text, *_ in corpus:
        words = _words(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeats = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)} if len(words) < 999 else None
        row = found[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        if repeats is not None:
            assert row.n_repeat_words == len(repeats)
            assert row.base_failed == (len(words) < 50 or 2 * len(repeats) > len(words))
        assert not (row.kept and row.base_failed)


def test_quality_rules_equal_a_plain_version(spark):
    # Made-up texts, each with a fault of its own or just without it.
    good = "Ein ruhiger Satz steht hier für sich allein".split()
    rng = random.Random(8)
    lines = [" ".join(rng.choice(good) + str(rng.randrange(99)) for _ in range(9)) for _ in range(10)]
    texts = ["\n".join(lines), "\n".join(lines).upper(), "\n".join(f"{x}…" for x in lines), "\n".join(f"• {x}" for x in lines), None, ""]
    texts += ["\n".join(f"{x}..." if i < n else x for i, x in enumerate(lines)) for n in (3, 4)]
    texts += ["\n".join(f"- {x}" if i < n else x for i, x in enumerate(lines)) for n in (9, 10)]
    texts += [" ".join(str(i) if i % 9 < n else f"w{i}" for i in range(900)) for n in (4, 5)]
    texts += [" ".join(f"word{i}" + "#" * (i % 9 < n) for i in range(900)) for n in (2, 5)] + ["\n".join([*lines, *lines[:3], " ", " "])]
    found = {r.doc_id: r for r in quality.quality_verdicts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}

    def expected(text: str) -> tuple:
        words, rows = _words(text), [x for x in text.split("\n") if _words(x)]
        chars, marks, copies = sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(rows) - len(set(rows))
        broken, items = sum(x.endswith(("...", "…")) for x in rows), sum(x.startswith(("-", "*", "•")) for x in rows)
        lettered, upper = sum(bool(re.search(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]", x)) for x in words), len(re.findall("[A-Z]", text))
        faults = [100 * marks > 5 * chars, 2 * upper > chars, 2 * lettered < len(words), not 2 * len(words) <= chars <= 15 * len(words)]
        faults += [len(rows) >= 4 and fault for fault in (2 * copies > len(rows), 10 * broken > 3 * len(rows), 10 * items > 9 * len(rows))]
        return marks, copies, not any(faults)

    for i, text in enumerate(texts):
        row, (marks, copies, fine) = found[i], expected(text or "")
        assert (row.n_symbols, row.n_dup_lines, row.kept) == (marks, copies, fine and not row.base_failed), text
    assert 4 <= sum(r.kept for r in found.values()) <= len(texts) - 6


def test_chat_branches_and_round_trip(spark):
    said = "</s>[INST] a\\b <\\ ]\n<s>[user]\n"
    rows = [("t", 1, None, 0.0, "user", said), ("t", 2, 1, 1.0, "assistant", "bad"), ("t", 3, 1, 2.0, "assistant", None),
            ("t", 4, 3, 3.0, "us]er", said), ("u", 1, 9, None, None, "alone")]
    messages = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, score double, role string, text string")
    found = {r.tree_id: r for r in chat.format_conversations(messages).collect()}
    assert chat.parse_turns(found["t"].formatted) == [("user", said), ("assistant", ""), ("us]er", said)]
    assert chat.parse_turns(found["u"].formatted) == [("", "alone")]
    assert chat.format_conversations(messages, branches=2).count() == 3
    cycle = spark.createDataFrame([("c", 1, 2), ("c", 2, 1)], "tree_id string, message_id long, parent_id long")
    with pytest.raises(ValueError):
        chat.branch_messages(cycle.withColumn("score", F.lit(0.0)))


def test_messages_without_a_tree_id_form_a_conversation(spark):
    # Made-up chat turns.
    rows = [(None, 0, "user", "hello"), (None, 1, "assistant", "hi"), (7, 0, "user", "bye")]
    made = jobs.formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: chat.parse_turns(r.formatted) for r in made.collect()} == {None: [("user", "hello"), ("assistant", "hi")], 7: [("user", "bye")]}
    assert {(r.conv_id, r.n_turns) for r in jobs.conversation_digests(made).collect()} == {(None, 2), (7, 1)}


def test_fingerprints_follow_edits(docs):
    made = docs.withColumn("edited", F.concat(F.expr("substring(text, 1, length(text) - 40)"), F.lit("zz yy xx")))
    found = fingerprints.with_fingerprints(made, {"text": "a", "edited": "b"})
    rows = found.withColumn("near", fingerprints.likeness(F.col("a"), F.col("b"))).join(docs.select("doc_id", F.length("text").alias("size")), "doc_id").collect()
    assert all(r.near > 0.5 for r in rows if (r.size or 0) > 300)
    same = {r.a for r in rows if not r.size}
    assert same == {"3::"}


def test_mixing_meets_targets(spark):
    rows = [(i, "word " * 40, "en" if i % 4 else "fr", "big" if i % 10 < 7 else "small", "x") for i in range(400)] + [(999, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    mixed = mixing.mixing_weights(docs, targets={"source": {"big": 0.5, "small": 0.4}})
    assert mixed.count() == len(rows)
    tokens = {r.source: r.t for r in mixed.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("mix_weight")).alias("t")).collect()}
    assert tokens["big"] / tokens["small"] == pytest.approx(1.25, rel=0.05)
    assert mixed.where("probability < 0 OR probability > 1 OR kept IS NULL").isEmpty()


def test_mixed_sample_meets_targets_beside_a_group_that_is_too_small(spark):
    rows = [(i, "word " * 40, "fr" if i % 10 < 4 else "en", "s", "table" if i % 10 == 0 else "prose") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")
    mixed = mixing.mixing_weights(docs, targets={"topic": {"table": 0.3}, "lang": {"fr": 0.5}})
    drawn = F.sum(F.col("n_tokens") * F.col("probability"))
    tokens = {(r.lang, r.topic): r.t for r in mixed.groupBy("lang", "topic").agg(drawn.alias("t")).collect()}
    total = sum(tokens.values())
    assert total / (400 * 50) == pytest.approx(0.7, abs=0.01)
    assert tokens["fr", "table"] / total == pytest.approx(0.1 / 0.7, abs=0.01)
    assert tokens["en", "prose"] / total == pytest.approx(0.5, abs=0.02)


def test_toxicity_learns_from_rare_labels(spark):
    # Made-up insults in 6 of 600 texts; the sample holds 60.
    rows = [(i, f"you stupid worthless idiot number {i}" if i % 100 == 0 else f"a calm note on gardens number {i}", int(i % 100 == 0)) for i in range(600)]
    given = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(given.select("doc_id", "text"), given.select("doc_id", "toxic"), F.lit(True), most_documents=60)
    found = toxicity.toxicity_scores(given, model).where("predicted = 1").collect()
    assert {r.doc_id for r in found} == set(range(0, 600, 100))


def test_held_out_accuracy(spark, sf_mid):
    given = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    spoken = jobs.document_languages(spark, sf_mid).where("held_out").join(given, "doc_id")
    assert spoken.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    toxic = jobs.document_toxicity(spark, sf_mid).where("held_out").join(labels, "doc_id")
    right = toxic.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")), F.sum("predicted")).first()
    assert right[0] > 0.93 and right[1] > 0


def test_licence_notices(spark, docs):
    noted = docs.limit(3).select("doc_id", F.concat(F.coalesce("text", F.lit("")), F.lit("\nReleased under the MIT License.")).alias("text"))
    model = licences.fit_licences(docs)
    assert {tuple(r.licences) for r in licences.document_licences(noted, model).collect()} == {("MIT",)}
    assert licences.document_licences(docs, model).where("notices > 0").isEmpty()


def test_licence_notices_in_any_layout(spark, docs):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction"
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:"
    gpl = " * This {} is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation, either version 3 of the License"
    # Licence texts stand among made-up prose and code.
    cases = {
        mit: ["MIT"], bsd: ["BSD"], gpl.format("program", ""): ["GPL"], gpl.format("library", "Lesser "): ["LGPL"],
        "Released under the GPL version 3.": ["GPL"], "SPDX-License-Identifier: MIT": ["MIT"], "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "We wrote it for fun, and it is released under\nthe MIT\nlicence, so enjoy it": ["MIT"], "Licensed under CC\nBY-NC 4.0.\nMit und.": ["CC-BY-NC"],
        "This file is subject to the MIT license (see LICENSE).": ["MIT"], "BSD licensed, see the end of the file.": ["BSD"],
        "MPL 2.0 applies to every file here.": ["MPL"], "This code is not released under the MIT License.": [],
        "The tools are not licensed under the GPL, whatever others say.": [], "Released under the Artistic License.": [],
        "ba " * 40 + "\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC"], "This code is not\nreleased under the MIT License.": [], "Arbeit mit Software under the\n\nLicense": [],
    }
    rows = [(i, f"import os\nx = 1\n{text}\nand some more words") for i, text in enumerate(cases)]
    found = licences.document_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.fit_licences(docs)).collect()
    assert {r.doc_id: (r.licences, r.notices) for r in found} == {i: (names, len(names)) for i, names in enumerate(cases.values())}


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert near_duplicates.near_duplicates(empty).isEmpty()
    assert repeated_lines.without_repeated_lines(empty).isEmpty()
    assert packing.packed_sequences(empty, packing.default_tokenizer()).isEmpty()
    assert quality.quality_verdicts(empty).isEmpty()
    assert mixing.mixing_weights(empty).isEmpty()
    assert language.predict_languages(docs, language.fit_languages(empty, F.lit(True))).where("lang_pred <> 'und'").isEmpty()
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, F.lit(True))
    assert toxicity.toxicity_scores(docs, model).where("score <> 0").isEmpty()
    licences.document_licences(empty, licences.fit_licences(empty)).isEmpty()
