"""Packing, token counts, fingerprints, languages, licences, URLs and archives."""

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import fingerprints, language_id, license_scan, packing, token_counts, url_filter, warc, winnowing
from tillroll.llm.word_tokens import word_tokenizer

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXT = st.text(st.sampled_from("ab Étſİß'sl1₂\n\t▁　\u00a0!<>|endoftxΣςé̂日"), max_size=40)


def ids(text):
    return np.array(Tokenizer.from_file(WORDS).encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_word_tokens_are_those_of_the_library():
    whole = Tokenizer.from_file(WORDS)

    @settings(max_examples=300, deadline=None)
    @given(TEXT)
    def same(text):
        assert word_tokenizer(WORDS).encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    same()


def test_prefix_counts_are_those_of_the_library():
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    counter = token_counts.prefix_counter(PIECES)

    @settings(max_examples=200, deadline=None)
    @given(TEXT, st.integers(0, 12))
    def same(text, budget):
        counts = [len(model.encode(text[:i])) for i in range(1, len(text) + 1)]
        assert counter.prefix_counts(text) == counts
        longest = counter.longest_prefix(text, budget)
        assert longest == 0 or counts[longest - 1] <= budget
        if counts and counts[-1] <= budget:
            assert longest == len(text)

    same()


def test_long_texts_without_spaces_are_cut_in_one_pass():
    counter, chance = token_counts.PrefixCounter(PIECES), random.Random(8)
    model, encoded = counter.model, []

    class Watched:
        def encode(self, text, **options):
            encoded.append(len(text))
            return model.encode(text, **options)

    counter.model = Watched()
    # Made-up texts: Chinese characters, random letters and digits, code without spaces, one letter.
    kinds = ["".join(map(chr, range(0x4E00, 0x5200))), "abcdefghijklmnopqrstuvwxyzABCDEFXYZ0123456789+/", ["function(", "return", "this.", "value", ");", "x=", "0"], "a"]
    for kind in kinds:
        text = "".join(chance.choices(kind, k=20_000))
        encoded.clear()
        cut = counter.longest_prefix(text, 1000)
        # The whole text once, then only pairs of pieces.
        assert sum(n > 100 for n in encoded) == 1
        assert len(model.encode(text[:cut])) <= 1000
        assert all(len(model.encode(text[:i])) > 1000 for i in range(cut + 1, cut + 60))
        assert counter.prefix_counts(text[:300]) == [len(model.encode(text[:i])) for i in range(1, 301)]


def test_token_counts_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, " "), (3, "é b")], "doc_id long, text string")
    found = [tuple(r)[:3] for r in token_counts.count_tokens(rows, PIECES).collect()]
    assert found == [(1, 0, 0), (2, 0, 0), (3, 1, 1), (3, 4, 2)]


def best_fit(lengths, capacity):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, g in enumerate(gaps) if g >= n]
        if fits:
            gaps[min(fits, key=gaps.__getitem__)] -= n
        else:
            gaps.append(capacity - n)
    return len(gaps)


def test_plans_hold_every_piece_and_are_no_worse_than_best_fit():
    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.integers(1, 40), max_size=80))
    def good(lengths):
        plan = packing.plan_sequences(Counter(lengths), 40)
        held = Counter()
        for times, kinds in plan:
            assert times > 0 and sum(n * k for n, k in kinds.items()) <= 40
            held += Counter({n: k * times for n, k in kinds.items()})
        assert held == Counter(lengths)
        assert sum(times for times, _ in plan) <= best_fit(lengths, 40) + 1

    good()


def test_packed_documents_give_back_their_tokens(spark):
    chance = random.Random(4)
    texts = [(i, " ".join(chance.choices(["lorem", "x", "Ipsum!", "42"], k=chance.randrange(60)))) for i in range(80)]
    texts += [(100, None), (101, ""), (102, "x " * 150), (102, "x " * 150)]
    rows = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), WORDS, 64, with_ids=True).collect()
    for doc_id, text in dict(texts).items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        if doc_id != 102:
            assert b"".join(p.ids for p in pieces) == ids(text or "") + b"\0" * 4
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.length == len(p.ids) // 4 for p in pieces)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), WORDS).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=60), st.binary(max_size=40), st.binary(max_size=40))
def test_shared_passages_share_a_fingerprint(shared, before, after):
    k, window = 4, 8
    whole, _ = winnowing.fingerprint(before + shared + after, k, window)
    alone, places = winnowing.fingerprint(shared, k, window)
    if len(shared) >= k + window - 1:
        assert set(whole.tolist()) & set(alone.tolist())
    assert len(alone) == len(places) and (len(alone) > 0) == (len(shared) > 0)


def test_equal_hashes_keep_the_rightmost():
    _, places = winnowing.fingerprint(b"a" * 20, 4, 8)
    assert places.tolist() == list(range(7, 17))


def test_each_document_meets_its_successor(spark):
    texts = [(7, "seven " * 30), (3, "three " * 50), (None, "none"), (9, None), (20, "x"), (5, "five " * 40)]
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(spark.createDataFrame(texts, "doc_id long, text string"), rows_per_range=2).collect()}
    order = [None, 3, 5, 7, 9, 20]
    text = {i: t or "" for i, t in texts}
    for i, after in zip(order, order[1:] + order[:1]):
        n = len(text[i]) // 4
        assert rows[i].edited == text[i][: len(text[i]) - n] + text[after][:n]
        assert rows[i].near_next == winnowing.likeness(*(winnowing.fingerprint(text[x].encode())[0] for x in (i, after)))
    assert fingerprints.compare_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_languages_of_unseen_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 1
    models = language_id.learn(documents.where(~held_out))
    found = language_id.identify(documents.where(held_out), models).join(documents, "doc_id")
    right, kept, n = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.avg(F.col("accepted").cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.98 and kept > 0.99
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 _ !"), (4, "zxqj vkxq qzxw jjkx qqxz wvkq xzzj " * 20)], "doc_id long, text string")
    assert [(r.language == "und", r.accepted) for r in language_id.identify(odd, models).collect()] == [(True, False)] * 3 + [(False, False)]
    nothing = language_id.learn(documents.where("false"))
    assert [r.accepted for r in language_id.identify(odd, nothing).collect()] == [False, False, False, True]


def test_character_models_sum_to_one():
    models = language_id._fit([Counter({"abba": 3, "bab": 2, "cab": 1}), Counter({"cc": 5, "a": 4})], ["x", "y"])
    words = ["".join(w) for n in range(1, 10) for w in itertools.product("abc", repeat=n)]
    # Together, all words are certain, but for longer ones and those with letters never seen.
    total = np.exp2(-models.bits(words)).sum(axis=0)
    assert (total > 0.8).all() and (total <= 1 + 1e-9).all()


def test_number_signs_are_no_letters(spark):
    texts = spark.createDataFrame([(1, "en", "the cat sat on the mat"), (2, "en", "a dog ran to the cat"), (1, "fr", "le chat est sur le lit"), (1, "fr", "un chien est parti")],
                                  "doc_id long, lang string, text string")
    models = language_id.learn(texts)
    odd = spark.createDataFrame([(1, "\u00bd \u00b2 \u2460"), (2, "\u00b2the\u00b2 \u2460cat"), (3, "le lit\u00bd")], "doc_id long, text string")
    assert [r.language for r in language_id.identify(odd, models).collect()] == ["und", "en", "fr"]


def test_rows_without_or_with_repeated_ids_teach_their_own_language(spark):
    rows = [(None if i % 2 else 7, lang, f"{text} {i}") for i in range(20) for lang, text in (("en", "the cat sat on the mat"), ("fr", "le chat est sur le lit"))]
    models = language_id.learn(spark.createDataFrame(rows * 3, "doc_id long, lang string, text string"))
    found = language_id.identify(spark.createDataFrame(rows, "doc_id long, lang string, text string"), models).collect()
    assert [r.language for r in found] == [lang for _, lang, _ in rows]


def test_licences_by_dice(spark):
    texts = [
        (1, "Intro\nlicensed under the apache license -- version 2.0\nEnd"), (2, "released under the mit license"), (3, None), (4, ""),
        (5, "This is about licences in general, under the sea."), (6, "Released under the MIT License.\nReleased under the MIT license!"),
        (7, "\n".join(license_scan.TEMPLATES["MIT"][2].split(", "))),
    ]
    rows = license_scan.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    # The paragraphs of 1 and 6 come near enough as well.
    assert {(r.doc_id, r.license, r.passages) for r in rows} == {(1, "Apache-2.0", 2), (2, "MIT", 1), (6, "MIT", 3), (7, "MIT", 1)}
    assert all(r.dice == 1 for r in rows if r.doc_id in (1, 2, 6))


def test_licence_notices_inside_other_text(spark):
    # Invented notices and names.
    header = license_scan.TEMPLATES["GPL-3.0"][1].replace("modify it under", "modify\n# it under").replace("Free Software", "Free\n# Software")
    by_nc = "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."
    texts = [
        (1, "Copyright (c) 2020 Jane Smith and contributors. Released under the MIT License."),
        (2, f"We took these pictures on a long walk.\nThey are free to share. {by_nc} Please write to us before printing them in a book."),
        (3, f"#!/bin/sh\n# backup - copies folders\n# Copyright (C) 2020 Jane Smith\n#\n# {header}\n#\n# It comes without any warranty at all.\nset -e\ncp -r a b"),
        (4, "Text is shared as follows: Licensed under CC BY 4.0. The code is not, it was Released under the MIT License. by us in 2020."),
        (5, "One of many long lines, licensed under the very new Apache License and its Version 2.0 we think."),
        (6, "The first part of it is here: Released under the MIT License.\nReleased under the MIT License."),
    ]
    rows = license_scan.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.dice, r.passages) for r in rows} == {
        (1, "MIT", 1, 1), (2, "CC-BY-NC-4.0", 1, 1), (3, "GPL-3.0", 1, 1), (4, "CC-BY-4.0", 1, 1), (4, "MIT", 1, 1), (6, "MIT", 1, 1),
    }
    found = {r.doc_id: r.passage for r in rows}
    assert (found[1], found[2]) == ("Released under the MIT License.", by_nc)


def test_nearest_of_overlapping_licence_finds_stay(spark):
    chance = random.Random(7)
    texts = []
    for number in range(60):
        starts = [chance.randrange(1 + 3 * number) for _ in range(number)]
        texts.append((number, [(chance.choice([-1.0, -0.9, -0.8]), i, "MIT", s, s + chance.randrange(6)) for i, s in enumerate(starts)]))
    finds = spark.createDataFrame(texts, "id int, found array<struct<distance:double,shortness:int,license:string,start:int,end:int>>")
    stay = {r.id: sorted(map(tuple, r.stay)) for r in finds.select("id", license_scan._apart(F.col("found")).alias("stay")).collect()}
    for number, found in texts:
        expected = []
        for find in sorted(found):
            if all(find[4] < kept[3] or kept[4] < find[3] for kept in expected):
                expected.append(find)
        assert stay[number] == sorted(expected)


def test_licence_notices_in_a_long_text(spark):
    text = "\n".join(f"File {i}: Released under the MIT License." for i in range(20_000)) + "\nReleased under the MIT License.\n"
    rows = license_scan.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.license, r.dice, r.passage) for r in rows] == [("MIT", 1, "Released under the MIT License.")]


def test_look_alike_licences_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    root = "Licensed under the {} license. See the LICENSE file in the project root for license information."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    third = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    cc = "This work is licensed under a Creative Commons {} License."
    expected = [
        (gnu.format("program", "General Public License", "2"), {"GPL-2.0"}), (gnu.format("program", "General Public License", "3"), {"GPL-3.0"}),
        (gnu.format("program", "Affero General Public License", "3"), {"AGPL-3.0"}),
        (gnu.format("library", "Lesser General Public License", "2.1"), {"LGPL-2.1"}), (gnu.format("library", "Lesser General Public License", "3"), {"LGPL-3.0"}),
        (gnu.format("library", "Library General Public License", "2"), {"LGPL-2.0"}),
        (f"{bsd}\n\n1. Source code keeps this notice.", {"BSD"}), (f"{bsd}\n\n3. {third}", {"BSD", "BSD-3-Clause"}),
        (root.format("MIT"), {"MIT"}), (root.format("Example"), set()),
        ("Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.", {"MIT"}),
        (cc.format("Attribution 3.0 Unported"), {"CC-BY-3.0"}), (cc.format("Attribution-NoDerivatives 4.0 International"), {"CC-BY-ND-4.0"}),
        (cc.format("Attribution-NonCommercial-ShareAlike 4.0 International"), {"CC-BY-NC-SA-4.0"}),
        ("This work is licensed under the GNU General Public License.", {"GPL"}), ("Licensed under the Apache License, Version 1.1.", {"Apache-1.1"}),
    ]
    expected += [(text, {name}) for name, texts in license_scan.TEMPLATES.items() for text in texts]
    # Alone in the text, and between other words.
    texts = [(2 * i + j, t) for i, (text, _) in enumerate(expected) for j, t in enumerate((text, f"Some words before. {text} And some after."))]
    found = {i: set() for i, _ in texts}
    for r in license_scan.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect():
        found[r.doc_id].add(r.license)
    assert [(text, found[i]) for i, text in texts] == [(text, expected[i // 2][1]) for i, text in texts]


def test_rules_decide_over_learned_verdicts(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("good.net", "/en/", "allow")]
    urls = ["http://A.Good.NET/en/1", "http://good.net/de/", "http://notgood.net/en/", "http://net?x=/en/", "no scheme", None, "x://net/a?b#c", "http://a.org/"]
    rows = url_filter.judge(spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id int, url string, length int"), rules).collect()
    found = {r.page_id: (r.host, r.path, r.rule) for r in rows}
    assert found == {
        0: ("a.good.net", "/en/1", "good.net/en/"), 1: ("good.net", "/de/", "net/"), 2: ("notgood.net", "/en/", "net/"),
        3: ("net", "", None), 4: ("", "", None), 5: ("", "", None), 6: ("net", "/a", "net/"), 7: ("a.org", "/", None),
    }
    assert {r.verdict for r in rows if r.rule == "net/"} == {"block"} and all(r.length == 1 for r in rows)
    assert url_filter.judge(spark.createDataFrame([], "url string"), rules).count() == 0


@pytest.mark.parametrize("range_bytes", [100, 5000, 1 << 25])
def test_archives_give_back_their_payloads(spark, scratch_dir, range_bytes):
    chance = random.Random(6)
    noise = bytes(chance.randrange(256) for _ in range(40_000)).replace(b"ab", warc.MAGIC)
    pages = [(1, "http://a/\r\nX: y", b"same" * 400), (2, None, b"same" * 400), (3, "http://c/", b"tiny"), (4, "u", b"tiny"), (5, "u", None),
             (6, "u", noise + warc.MAGIC * 50), (None, "u", b"same" * 400), (7, "é", b"\r\n\r\nWARC/1.1\r\n" * 200)]
    captures = spark.createDataFrame([(i, u, None if p is None else bytearray(p)) for i, u, p in pages], "capture_id long, url string, payload binary")
    warc.write_archives(warc.mark_revisits(captures), f"{scratch_dir}/archives")
    rows = warc.read_archives(spark, f"{scratch_dir}/archives", range_bytes=range_bytes).collect()
    found = {r.record_id: r for r in rows}
    assert len(rows) == len(found) == len(pages)
    for i, _, payload in pages:
        r = found[f"<urn:capture:{'' if i is None else i}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload or b""), hashlib.sha1(payload or b"").hexdigest())
        if i == 1:
            assert (r.record_type, r.refers_to, r.payload, r.target_uri) == ("revisit", "<urn:capture:2>", None, "http://a/%0D%0AX: y")
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload or b"")
