"""Corpus operators against brute-force versions, round trips and held-out labels, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadrank.llm import chat, decontamination, jaccard, licenses, mixing, neighbours, quality, sharding, tokens, warc
from leadrank.llm.components import components
from leadrank.llm.store import new_folder

DOCS = "doc_id long, text string, source string, slot int"
RANDOM = random.Random(3)
VOCABULARY = ["the", "An", "été", "von", "x1", "low", "cat,", "Ñu", "run", "sat."] + [f"w{i}" for i in range(300)]


def prose(n):
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


def edited(text, places):
    words = text.split(" ")
    for p in places:
        words[p % len(words)] = f"new{p}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies around the border of similarity, short, empty, null and long texts."""
    base = [prose(n) for n in (12, 60, 60, 200, 3000)]
    near = [edited(base[1], [k]) for k in range(12)] + [edited(base[3], range(0, 40, s)) for s in (5, 8, 10, 20, 39)]
    odd = [None, "", " \t\n", "one", "One", "one two", "  one\vtwo ", "a b c d e", "A B c d e f", "\x00  x", base[2].upper()]
    return base + near + odd + base[:3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # the column slot clashes with one that sharding adds
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", i) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(50)}, 200: 200, 201: 200}


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root)) < len(root) - 10


def test_search_in_two_parts_finds_links_between_them():
    a = np.arange(50)
    sets = [a, np.append(a[:48], [90, 91]), a + 1000, a + 1001]
    assert jaccard.search_links(sets, np.array([0, 1, 0, 0])) == [(1, 0)]
    assert jaccard.search_links(sets, np.zeros(4)) == [(1, 0), (3, 2)]


def test_near_duplicates_of_groups_larger_than_a_task(spark, monkeypatch):
    """Chains, copies and strays that share a passage, with room for only a few sets in each search."""
    base, draw, rows = prose(60).split(), random.Random(5), []
    for i in range(120):
        w = list(base)
        if i % 3 == 0:  # near copies, a few words off
            w[draw.randrange(60)] = f"own{i}"
        elif i % 3 == 1:  # each some words further from the text
            w[: i // 6] = [f"new{k}" for k in range(i // 6)]
        else:
            w[i % 40 :] = [f"far{i % 7}x{k}" for k in range(60 - i % 40)]
        rows.append((i, " ".join(w)))
    sets = [{tuple(t.lower().split()[k : k + 5]) for k in range(56)} for _, t in rows]
    root = list(range(120))
    for i in range(120):
        for j in range(i):
            if root[i] != root[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    assert 3 < len(set(root)) < 110
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for room in (700, 5000, 3_000_000):
        monkeypatch.setattr(jaccard, "GROUP_SHINGLES", room)
        assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()} == dict(enumerate(root))


def test_benchmark_passages_match_plain_search(spark, docs, texts, monkeypatch):
    items = [(1, " ".join(texts[1].split()[5:30])), (2, "ONE"), (10, texts[3]), (3, None), (None, texts[1]), (4, "!?"), (5, prose(15)), (6, "one two")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for i, t in items:
        w = words(t) if i is not None else []
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)  # several blocks
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    for r in found.collect():
        w, hit, named = words(texts[r.doc_id]), set(), set()
        for pattern, ids in windows.items():
            for k in range(len(w) - len(pattern) + 1):
                if tuple(w[k : k + len(pattern)]) == pattern:
                    hit |= set(range(k, k + len(pattern)))
                    named |= ids
        assert {p for s in r.spans for p in range(s.start, s.end)} == hit
        assert (r["items"], r.n_words) == (sorted(named), len(w))


def test_quality_on_held_out_rows(spark):
    good = [(i, prose(80)) for i in range(120)]
    bad = [(i, " ".join(w.upper() + "!!" for w in prose(80).split())) for i in range(120, 200)]
    rows = spark.createDataFrame(good + bad + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(200)] + [(901, None)], "doc_id long, quality int")
    model = quality.train(rows, labels.where(~quality.held_out()))
    scores = {r.doc_id: r.score for r in quality.score(rows, model).collect()}
    assert all((scores[i] >= 0.5) == (i < 120) for i in range(200))
    assert scores[900] == scores[901] and 0.5 < scores[900] <= 1  # no labelled text is empty; most are good
    empty = spark.createDataFrame([(i, "") for i in range(300, 310)], "doc_id long, text string")
    model = quality.train(rows.union(empty), labels.union(empty.selectExpr("doc_id", "0")))
    assert quality.score(rows, model).where("doc_id >= 900 AND score < 0.1").count() == 2
    assert sorted(r.doc_id for r in quality.keep_good(rows, labels).collect()) == [*range(120), 900, 901]
    assert quality.score(rows, quality.train(rows, labels.limit(0))).count() == 202


def test_shards_are_balanced_and_gapless(spark, docs, texts):
    rows = [(i, prose(RANDOM.randint(1, 60))) for i in range(3000)] + [(i, "copy " * 20) for i in range(3000, 4500)]
    out = sharding.into_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    size, slots = Counter(), defaultdict(list)
    for r in out:
        size[r.shard] += len(r.text.encode()) + 1
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in out) == list(range(4500))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 8
    few = sharding.into_shards(docs)
    assert few.columns == ["doc_id", "text", "source", "shard", "slot"] and few.count() == len(texts)


def test_mixture_meets_its_targets(spark):
    rows = [(i, prose(RANDOM.randint(0, 90)), RANDOM.choice(["a", "b", "c", "d", None])) for i in range(2000)] + [(5000, prose(40), "tiny"), (5001, None, "none")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mixture(frame).collect()
    assert sorted(out) == sorted(mixing.mixture(frame.repartition(5)).collect()) or {r.doc_id: r.taken for r in out} == {
        r.doc_id: r.taken for r in mixing.mixture(frame.repartition(5)).collect()
    }
    taken, target = Counter(), {}
    for r in out:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(r.size for r in out))
    assert target["tiny"] == 120 and target["none"] == 0
    assert all(abs(taken[s] - t) <= 0.03 * t + 64 for s, t in target.items())


def test_mixed_documents_meet_the_targets(spark):
    # sources far above and below their targets, in documents of several blocks; some rows share an id or have none
    count = {"a": 2500, "b": 900, "c": 400, "d": 1200, None: 300}
    sources = [s for s, n in count.items() for _ in range(n)]
    rows = [(None if i % 50 == 0 else i - i % 40 % 2, "w " * RANDOM.randint(1, 700), s) for i, s in enumerate(sources)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = {r.source: r.target for r in mixing.mixture(frame).select("source", "target").distinct().collect()}
    out = mixing.mixed_documents(frame)
    size = {r[0]: r[1] for r in out.groupBy("source").agg(F.sum(F.length("text") / 2)).collect()}
    assert out.columns == frame.columns and size.keys() == target.keys()
    assert {s: size[s] / t for s, t in target.items()} == pytest.approx(dict.fromkeys(target, 1.0), abs=0.1)


def test_permutation_is_one_to_one():
    for n in (1, 2, 5, 64, 1000):
        at = np.arange(n)
        assert sorted(mixing.permuted(at, np.full(n, n), np.full(n, 9, np.uint64))) == list(range(n))


def test_archives_with_records_inside_payloads(spark):
    # a payload that looks like records, made up to mislead the reader
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [None, "", "x" + fake * 3, fake, "WARC/1.1\r\n" * 200, "WARC/1.1\r\n" * 200, "é" * 700, "é" * 700, "é" * 300, "é" * 300]
    path = new_folder(spark, "test-archives")
    frame = spark.createDataFrame([(i, f"http://a/{i}\n", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    warc.write_archives(frame.coalesce(2), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path, payload=True).collect()}
    assert sorted(got) == list(range(len(pages)))
    for i, page in enumerate(pages):
        data = (page or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        refers = {4: 5, 6: 7}.get(i)
        assert (got[i].refers_to, got[i].payload) == (refers, None if refers else page or "")


def test_archives_split_otherwise_between_readings(spark):
    """Payloads with magic lines are found again even if Spark deals out the files in another way, as when cores are lost."""
    # a payload full of magic lines, made up to mislead the reader
    pages = [(i % 11, f"http://a/{i}", f"page {i} " + "WARC/1.1\r\nx" * 50 + "y" * 2000) for i in range(12)]
    path = new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4), path)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        found = warc.read_archives(spark, path, payload=True)  # the first reading is done
        spark.conf.set("spark.sql.files.minPartitionNum", "13")
        got = sorted((r.page_id, r.payload) for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == sorted((i, html) for i, _, html in pages)


def test_chat_round_trip(spark):
    # made-up turns that contain the template's own markup
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "", None, "a\nb<|", "<\\\\|x"]
    turns = [(c, t, r, said[(c + t) % 6]) for c in range(6) for t, r in enumerate(["system", "user", "assistant", "user", "assistant", "user"][: c + 1])]
    turns += [(9, 0, None, "x"), (9, 1, "odd\\n\nrole", "y"), (9, 2, "\x00\\b<\\|", "z")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat.read_examples(chat.training_examples(frame)).collect()}
    for c in {t[0] for t in turns}:
        own = [(r or "", x or "") for k, _, r, x in turns if k == c]
        assert [tuple(t) for t in read[c].turns] == own
        assert read[c].replies == [x for r, x in own if r == "assistant"]


def test_licenses(spark):
    mit = "Permission" + licenses.SENTENCES["mit-grant"][10:] + ":\n\nThe " + licenses.SENTENCES["mit-notice"][4:] + "."
    cases = [mit, "Hi.\nReleased under the MIT License.\nBye", "the mit license is short", None, "", "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0."]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "doc_id long, text string")
    assert [r.licenses for r in licenses.scan_licenses(frame).orderBy("doc_id").collect()] == [["MIT"], ["MIT"], [], [], [], ["Apache-2.0", "CC-BY-NC-4.0"]]


def test_licenses_in_wrapped_notices(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    apache = """Copyright 2020 A. Writer
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance
with the License."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    plain = "A title\nReleased under the MIT License\nand a line after it"
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([gpl, apache, bsd, plain])], "doc_id long, text string")
    got = [r.licenses for r in licenses.scan_licenses(frame).orderBy("doc_id").collect()]
    assert got == [["GPL-3.0-or-later"], ["Apache-2.0"], ["BSD-2-Clause"], ["MIT"]]


def test_common_licenses_are_told_apart(spark):
    two = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    advertising = """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
     This product includes software developed by the University.
"""
    names = """3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    three = two + names.format("the copyright holder")
    gnu = """ * This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} as published by the Free Software Foundation{} either
 * version {} of the License, or (at your option) any later version."""
    kernel = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    cases = [
        (two, ["BSD-2-Clause"]),
        (three, ["BSD-3-Clause"]),
        (two + names.format("Example Inc."), ["BSD-3-Clause"]),
        (three + "\n" + three, ["BSD-3-Clause"]),
        (three + "\n" + two, ["BSD-2-Clause", "BSD-3-Clause"]),
        (two + advertising + names.format("the University"), ["BSD-4-Clause"]),
        (gnu.format("program", "General Public License", ";", "2"), ["GPL-2.0-or-later"]),
        (gnu.format("program", "General Public License", ",", "3"), ["GPL-3.0-or-later"]),
        (gnu.format("library", "Lesser General Public License", ";", "2.1"), ["LGPL-2.1-or-later"]),
        (gnu.format("library", "Library General Public License", ";", "2"), ["LGPL-2.0-or-later"]),
        (gnu.format("program", "Affero General Public License", ",", "3"), ["AGPL-3.0-or-later"]),
        (kernel, ["GPL-2.0-only"]),
        (mpl, ["MPL-2.0"]),
        (isc, ["ISC"]),
    ]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    assert [r.licenses for r in licenses.scan_licenses(frame).orderBy("doc_id").collect()] == [found for _, found in cases]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_section_tokens_add_up(docs, texts):
    encoding, lengths = tokens._encoding(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    totals, covered = Counter(), Counter()
    for r in tokens.section_tokens(docs).collect():
        totals[r.doc_id] += r.n_tokens
        covered[r.doc_id] += r.n_bytes
    for i, t in enumerate(texts):
        assert totals[i] == len(encoding.encode_ordinary(t or "")) and covered[i] == len((t or "").encode())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_tokens_of_very_long_white_space():
    encoding, _ = tokens._encoding(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    assert len(tokens._encode(encoding, " " * 1_500_000 + "x")) == 1_500_000


def test_tokens_across_borders():
    ends, sections = np.array([2, 7, 9]), np.array([3, 6, 9])
    assert [list(tokens.allot(ends, sections, rule)) for rule in tokens.RULES] == [[0, 0, 2], [0, 2, 2], [0, 1, 2]]


def test_neighbours_against_all_pairs(spark):
    random = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in random.normal(size=(400, 8))]
    vectors[50:90] = [vectors[40]] * 40  # ties
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [1.0]]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    matrix = np.array(vectors)
    assert sorted(got) == list(range(0, 400, 20))
    for q, found in got.items():
        score = (matrix * matrix[q]).sum(1)
        assert found == [i for i in np.lexsort((np.arange(400), -score)) if i != q][:10]


@pytest.mark.parametrize("spread, least", [(0.05, 4), (3.0, 4), (3.0, None)])
def test_neighbours_are_found_in_tables_of_many_leaves(spark, monkeypatch, spread, least):
    """Vectors in clusters, for which few leaves are opened, and without: small leaves stand for a large table."""
    monkeypatch.setattr(neighbours, "LEAF", 4)
    if least:
        monkeypatch.setattr(neighbours, "OPENED", least)
    random = np.random.default_rng(4)
    matrix = random.normal(size=(200, 24))[np.arange(6000) % 200] + spread * random.normal(size=(6000, 24))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).collect():
        got[r.query_id].add(r.vec_id)
    true = {q: set(np.argsort(-(matrix @ matrix[q]))[:21]) - {q} for q in range(0, 6000, 20)}
    assert sum(len(got[q] & t) for q, t in true.items()) >= 0.9 * 20 * len(true)


def test_empty_tables_give_empty_results(spark, empty):
    assert jaccard.near_duplicates(empty).count() == 0
    assert decontamination.find_passages(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert sharding.into_shards(empty).count() == 0
    assert mixing.mixture(empty).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    assert chat.training_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    path = new_folder(spark, "no-archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
