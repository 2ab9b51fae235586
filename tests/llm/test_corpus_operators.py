"""Corpus operators against brute force, the libraries themselves and exact round trips, on rows made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
import sentencepiece

from lumenflow.llm import (
    decontamination,
    edited_counts,
    exact_dedup,
    lattice_scores,
    license_scan,
    pieces,
    repeated_spans,
    shingle_join,
    toxicity,
    web_archive,
)
from lumenflow.llm.components import components
from lumenflow.llm.words import WordHashes, shingle_set, split_words, word_hashes

SCHEMA = "doc_id long, text string, n long, words string"
ODD = [None, "", " \n\t ", "one", "One", "a b c d", "a  b\tc\nd", "▁x ▁ y z", "\x00 null", "é́ 😀 <s>", "w" * 5000, "x " * 3000]


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies with changed words, short texts, and a passage that many share."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["er", "th", "on", "ka", "lo", "mi"]) for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(40))
    texts = list(ODD)
    for size in [6, 7, 8, 9, 10, 12, 20, 30, 60, 150, 400]:
        for _ in range(5):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for changes in (0, 1, 1, 2, size // 30 + 1):
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(len(copy))] = word()
                texts.append(" ".join(copy[rng.randint(0, 1):]))
    return texts + [passage + " " + " ".join(word() for _ in range(rng.randint(2, 40))) for _ in range(60)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, 1, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def test_shingle_components_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        w = (text or "").encode().lower().split()
        sets[i * 3] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.shingle_components(docs).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in sets}


def test_word_hashes_tell_words_apart_wherever_they_stand(texts):
    long_words = ["x" * 200_000 + "y", "y" + "x" * 200_000, "ab " * 60_000 + "end"]
    word_of, hash_of = {}, {}
    for text in [*texts, *long_words, " ".join(reversed(long_words))]:
        words, hashes = split_words(text), word_hashes(text).tolist()
        assert len(words) == len(hashes)
        for word, value in zip(words, hashes):
            assert word_of.setdefault(value, word) == word and hash_of.setdefault(word, value) == value


def test_sketches_never_exceed_the_true_difference(texts):
    sets = [shingle_set(word_hashes(text)) for text in texts]
    first, second = np.triu_indices(len(sets), 1)
    found = shingle_join.sketch_distances([shingle_join.parity_sketch(s) for s in sets], first, second)
    true = [len(np.setxor1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(first, second)]
    assert (found <= true).all() and found.max() > 100


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.id: r.component for r in components(edges).collect()} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_exact_duplicates(docs, texts):
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i * 3))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs).collect()} == want


def test_new_texts_are_grouped_apart_from_known_ones(spark):
    old = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    new = spark.createDataFrame([(5, "ab"), (6, "new"), (7, "n e w"), (8, "x")], "doc_id long, text string")
    index, shards = exact_dedup.build_index(exact_dedup.group_winners(exact_dedup.fingerprints(old)))
    found = exact_dedup.resolve(exact_dedup.fingerprints(new), index, shards).collect()
    assert {r.doc_id: r.keep_id for r in found} == {5: 1, 6: 7, 7: 7, 8: 8}


def test_pieces_equal_the_library(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    found = {r.doc_id: (r.ids, r.decoded) for r in pieces.encode_documents(docs, pieces.default_model()).collect()}
    assert found == {i * 3: (ids := model.encode(t or ""), model.decode(ids)) for i, t in enumerate(texts)}


def test_lattice_sums_all_spellings(docs, texts):
    model = pieces.default_model()
    lattice = lattice_scores.Lattice(model)
    names = lattice_scores.load_model(model)
    weights = {names.id_to_piece(int(i)): w for i, w in zip(lattice.ids, lattice.logs, strict=True)}

    def every_way(text):
        return 1.0 if not text else sum(math.exp(weights[text[:k]]) * every_way(text[k:])
                                        for k in range(1, len(text) + 1) if text[:k] in weights)

    found = lattice.log_probabilities([b"erthon", b"a"])
    assert found == pytest.approx([math.log(every_way("▁erthon")), math.log(every_way("▁a"))])
    rows = lattice_scores.score_documents(docs, ~lattice_scores.held_out(), model).collect()
    assert len(rows) == len(texts) and all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows} == {i * 3: len((t or "").encode().split()) + 1 for i, t in enumerate(texts)}


def test_word_counts_per_kind_fit_texts_of_that_kind(spark):
    # Made-up texts in two made-up languages; the last one is scored without telling its language.
    words = {"a": "red green blue grey pink", "b": "uno dos tres cuatro cinco"}
    rows = [(i, " ".join([words["ab"[i % 2]]] * 4), "ab"[i % 2], True) for i in range(40)]
    rows += [(100, "tres uno cinco dos", None, False), (101, None, "b", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, learn boolean")
    model = pieces.default_model()
    alone = {r.doc_id: r for r in lattice_scores.score_documents(docs, F.col("learn"), model).collect()}
    kinds = {r.doc_id: r for r in lattice_scores.score_documents(docs, F.col("learn"), model, F.col("lang")).collect()}
    assert kinds[100].score > alone[100].score + 0.5
    assert all(abs(kinds[i].base_score - alone[i].base_score) < 1e-9 and kinds[i].score < 0 for i in alone)
    assert kinds[101].n_tokens == 1 and kinds[100].n_known == 5


def test_leaks_survive_changed_words(spark):
    rng = random.Random(2)
    item = [f"w{rng.randrange(10 ** 6)}" for _ in range(30)]
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    other = [f"v{i}" for i in range(50)]
    rows = [(1, " ".join(other + item)), (2, " ".join(other[:9] + changed + other)), (3, " ".join(other)), (4, None),
            (5, " ".join(item[:8])), (6, " ".join(item[6:]))]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.position) for r in found} == {(1, 9, 50), (2, 9, 9), (6, 9, -6)}


def test_leaks_with_words_replaced_at_random(spark):
    rng = random.Random(4)
    items = {i: [f"w{rng.randrange(10 ** 6)}" for _ in range(size)] for i, size in enumerate([16, 16, 20, 30, 40] * 40)}
    rows = []
    for i, item in items.items():
        kept = set(rng.sample(range(len(item)), math.ceil(len(item) * rng.uniform(0.6, 0.75))))
        rows.append((i, " ".join(["before"] * 5 + [w if at in kept else "other" for at, w in enumerate(item)])))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert all(r.doc_id == r.item_id and r.position == 5 for r in found)
    assert len(found) >= 0.99 * len(items)


def test_leaks_of_parts_and_with_words_put_in_or_left_out(spark):
    item = [f"w{i}" for i in range(60)]
    around = [f"v{i}" for i in range(20)]
    rows = [(1, around + item[:30] + around), (2, around + item[:30] + ["new"] + item[30:]), (3, item[:29] + item[31:] + around),
            (4, around + item[20:28] + around), (5, around + item[40:54])]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.matched for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {1: 30, 2: 60, 3: 58, 5: 14}


def test_short_items_leak_word_for_word(spark):
    items = [(1, "What is the capital of France?"), (2, "Who wrote Faust?"), (3, "Name four large old towns"), (4, "Why?"), (5, " ")]
    docs = spark.createDataFrame([(1, "Quiz: what is the capital of France? Paris."), (2, "What is the capital of Spain?"),
                                  (3, "who wrote faust?"), (4, "Name four large old rivers, and why? So."), (5, "")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.position, r.overlap) for r in found} == {(1, 1, 1, 1.0), (3, 2, 0, 1.0), (4, 4, 6, 1.0)}


def test_repeated_spans_stay_in_the_first_document(spark):
    passage = "".join(f" part {i} of the passage," for i in range(12))
    rows = [(1, "Start." + passage + " end one."), (2, "Other words" + passage + " end two."), (3, "Clean. Text."), (4, None)]
    found = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.kept_in) for r in found] == [(2, [1])]
    assert found[0].text.startswith("Other words part 0") and found[0].text.endswith("end two.") and "part 5" not in found[0].text


def test_spans_repeated_within_a_document_stay_once(spark):
    passage = "".join(f"part {i} of the passage, " for i in range(12))
    rows = [(1, passage + "Between. " + passage + "End."), (2, "Other. " + passage), (3, passage[:60]), (4, "Own text, " * 3),
            (5, "One. Two. " + passage), (5, "".join(f"sentence {i} of another row, " for i in range(20)))]
    found = remove(spark, rows)
    assert found == {1: (passage + "Between. End.", [1]), 2: ("Other. ", [1]), 5: ("One. Two. ", [1])}


def test_repeated_spans_without_usual_marks(spark):
    rng = random.Random(5)
    def some(count):
        return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(count))
    # Made-up strings of characters stand for Chinese and Hindi texts.
    chinese = "".join("".join(chr(rng.randrange(0x4e00, 0x9000)) for _ in range(9)) + "\u3002" for _ in range(12))
    hindi = "".join(" ".join(chr(rng.randrange(0x915, 0x939)) * 3 for _ in range(6)) + "\u0964 " for _ in range(12))
    for passage in (some(80), some(40) + ". " + some(40), "again " * 80, chinese, hindi):
        found = remove(spark, [(1, some(7) + " " + passage + " " + some(13)), (2, some(12) + " " + passage + " " + some(5))])
        assert len(found[2][0]) < 0.5 * len(passage) + 150 and found[2][1] == [1]
    text = " \n a  b " + some(99) + "\u3000" + chinese + " "
    assert "".join(repeated_spans.sentences(text)) == text


def remove(spark, rows):
    found = repeated_spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.doc_id for r in found}) == len(found)
    return {r.doc_id: (r.text, r.kept_in) for r in found}


def test_licenses_inside_long_texts():
    index, hashes = license_scan.TemplateIndex(license_scan.TEMPLATES), WordHashes()
    for name, text in license_scan.TEMPLATES.items():
        for before in (0, 1, 7, 64, 501):
            found = index.find(license_scan.notice_shingles("filler " * before + text + " more" * 99, hashes))
            assert name in {n for n, share, _ in found if share == 1}
    assert index.find(license_scan.notice_shingles("licensed to drive a car in town", hashes)) == []


@pytest.mark.parametrize(("notice", "licenses"), [
    ("Licensed under the MIT License.", {"MIT"}),
    ("Licensed under CC BY 4.0.", {"CC-BY-4.0"}),
    ("This text is shared under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", {"CC-BY-SA-3.0"}),
    ("See https://creativecommons.org/licenses/by-nc-nd/4.0/", {"CC-BY-NC-ND-4.0"}),
    ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
    ("Distributed under the terms of the GNU Lesser General Public License v2.1 or later", {"LGPL-2.1"}),
    ("SPDX-License-Identifier: AGPL-3.0-or-later", {"AGPL-3.0"}),
    ("Dual-licensed under MIT or Apache-2.0.", {"MIT", "Apache-2.0"}),
    ("Licensed under the Apache License, Version 2.0.", {"Apache-2.0"}),
    ("Released under the 3-clause BSD license.", {"BSD-3-Clause"}),
    ("Available under the ISC License", {"ISC"}),
    ("Subject to use under the Mozilla Public License 2.0", {"MPL-2.0"}),
    ("""This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
     Public License as published by the Free Software Foundation; either version 2.1 of the License""", {"LGPL-2.1", "LGPL (header)"}),
    ("He studied under MIT professors and was licensed to drive under the old law.", set()),
])
def test_licenses_in_usual_wordings(notice, licenses):
    found = license_scan.LicenseIndex().find("Some words before. " + notice + " And after.", WordHashes())
    assert {name for name, *_ in found} == licenses


def test_containment_equals_brute_force():
    rng, hashes = random.Random(12), WordHashes()
    changed = lambda text: " ".join(w if rng.random() > 0.04 else "other" for w in text.replace("{", "").replace("}", "").split())
    for templates, length in ((license_scan.TEMPLATES, 5), (license_scan.NOTICES, 2)):
        index, some = license_scan.TemplateIndex(templates, length), rng.sample(sorted(templates), min(20, len(templates)))
        text = " ".join("filler " * rng.randint(0, 70) + changed(templates[name]) for name in some)
        shingles, expected = license_scan.notice_shingles(text, hashes, length), {}
        for size, _, names, *_ in index.classes:
            for name in names:
                mine = set(index.shingles[name].tolist())
                for first in range(0, len(shingles), size):
                    window = shingles[first:first + 2 * size]
                    share = len(mine & set(window.tolist())) / len(mine)
                    if share >= 0.75 and all(np.isin(group, window).any() for group in index.decisive[name]):
                        expected[name] = max(share, expected.get(name, 0))
        assert {name: share for name, share, _ in index.find(shingles)} == expected and len(expected) > 5


def test_edited_counts_equal_a_new_encoding():
    rng = random.Random(1)
    counter = edited_counts.TokenCounter(edited_counts.default_ranks())
    for _ in range(60):
        text = "".join(rng.choice(["a", " ", "  ", "\n", "'", "s", "1", ".", "b'll", "word "]) for _ in range(rng.randint(0, 900)))
        tree = edited_counts.TokenTree(text, counter)
        for _ in range(10):
            at, length = rng.randint(0, len(text) + 2), rng.choice([0, 1, 20, 200])
            new = rng.choice(["", " ", "'s", " \n ", "it's 12 ", " xx" * rng.randint(1, 300)])
            text = text[:at] + new + text[at + length:]
            tree.edit(at, length, new)
            assert tree.text() == text and tree.total == len(counter.encoding.encode_ordinary(text))


def test_archive_round_trip(spark, tmp_path):
    long = "p" * 1500
    rows = [(1, "http://b.example.com/x?q=1", long), (2, "http://a.example.com/", long), (3, None, None), (4, "no url", "é"), (5, "http://[bad", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    found = web_archive.read_archive(pages, folder, web_archive.write_archive(pages, folder)).collect()
    payload = {i: (html or "").encode() for i, _, html in rows}
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in found} == {
        i: (len(p), hashlib.sha1(p).hexdigest(), 5 if i in (1, 2) else None) for i, p in payload.items()}


def test_toxic_examples_are_found(spark):
    # Invented words stand for insults.
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["tree", "house", "river", "sky"]) for _ in range(30)) + (" grumf blarg" if i % 4 == 0 else ""), i % 4 == 0)
            for i in range(400)] + [(1000, None, False), (1001, "", False)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    scores = toxicity.score_documents(docs, toxicity.fit(docs, labels)).collect()
    assert all(r.predicted == int(y) for r, (_, _, y) in zip(sorted(scores), rows, strict=True))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (shingle_join.shingle_components(empty), exact_dedup.exact_duplicates(empty),
                  pieces.encode_documents(empty, pieces.default_model()), decontamination.find_leaks(empty, benchmark),
                  repeated_spans.remove_repeated_spans(empty), license_scan.scan_licenses(empty),
                  toxicity.score_documents(empty, toxicity.fit(empty, labels)),
                  lattice_scores.score_documents(empty, ~lattice_scores.held_out(), pieces.default_model())):
        assert found.count() == 0


def test_whole_table_runs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert exact_dedup.documents_exact_dedup(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()
