"""Lexical search, spelling variants and quality rules against brute force, on rows made up for the tests."""

import collections
import math
import random
import re

import pytest

from lumenflow.llm import lexical_search, quality_rules, spelling_variants

SCHEMA = "doc_id long, text string, item_id string, score double, n long"
ODD = [None, "", " \n\t ", "one", "É́ 😀 <s> Éa", "w" * 5000, "the " * 3000, "The of\x00the_of"]


def rows(texts):
    return [(i * 3, text, "clash", 0.5, 1) for i, text in enumerate(texts)]


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    words = ["".join(rng.choice(["er", "th", "on", "ka", "É"]) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, weights=range(1, 301), k=rng.choice([3, 20, 20, 200]))) for _ in range(200)]
    return [*ODD, *texts, *texts[:60], *[texts[0]] * 50]


def terms(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(texts, items, k):
    bags = [(i * 3, collections.Counter(terms(text))) for i, text in enumerate(texts)]
    bags = [(i, bag, bag.total()) for i, bag in bags if bag]
    size, length = len(bags), sum(n for _, _, n in bags)
    holding = collections.Counter(term for _, bag, _ in bags for term in bag)
    weight = {t: math.floor(1000 * math.log((2 * size + 2) / (2 * df + 1))) for t, df in holding.items()}
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, bag, n in bags:
            norm = 100 - 25 + 25 * n * size // length
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 12 * norm)) for t in terms(text) if t in bag)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_chars,scores", [(2_000_000, 2_000_000), (200, 300)])
def test_search_equals_scoring_every_document(spark, monkeypatch, block_chars, scores):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(lexical_search, "SCORES", scores)
    texts = made_up_texts()
    items = [(2**60 + i, text) for i, text in enumerate([*texts[8:30], texts[8], "the the of", "no such words", "..."])]
    docs = spark.createDataFrame(rows(texts), SCHEMA).repartition(3)
    table = spark.createDataFrame([(i, t, 1) for i, t in [*items, items[0], (5, None)]], "item_id long, text string, doc_id int")
    found = lexical_search.search_documents(docs, table, k=7)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(texts, items, 7)


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame(rows(ODD), SCHEMA), spark.createDataFrame([(None, "one")], "item_id long, text string")
    assert [r.doc_id for r in lexical_search.search_documents(docs, items).collect()] == [9]
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("list_words,bucket_words", [(50_000, 100_000), (4, 30)])
def test_spellings_equal_comparing_all_words(spark, monkeypatch, list_words, bucket_words):
    monkeypatch.setattr(spelling_variants, "LIST_WORDS", list_words)
    monkeypatch.setattr(spelling_variants, "BUCKET_WORDS", bucket_words)
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))): 5 * 6 ** rng.randint(0, 6) for _ in range(400)}
    counts |= {"x" * 3000: 5, "x" * 2999 + "y": 50, "x" * 2998: 5, "abcdef": 7, "bcdef" + "g": 9, "aaaaaa": 8, "aaaaaaa": 40, "aaaaaaaa": 200}
    want = []
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and v != w and one_edit(v, w)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if counts[f] >= 5 * counts[w]}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        want.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    assert max(map(len, near.values())) > 3 and any(form.get(f) in form for f in form.values())
    found = spelling_variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_words_of_whole_texts(spark):
    texts = [*ODD, "Étoile étoile ÉTOILE étoiles-étoiles", "étoiles " * 4, "abcdef1abcdef_ABCDEF abcdeF\nAbcdef", "short " * 9]
    docs = spark.createDataFrame([*rows(texts), (None, "étoiles", "x", 1.0, 1)], SCHEMA)
    assert dict(map(tuple, spelling_variants.count_words(docs).collect())) == {"étoiles": 7, "abcdef": 5}
    assert [tuple(r) for r in spelling_variants.document_spellings(docs).collect() if r.word == "abcdef"] == [
        ("abcdef", None, "abcdef", 5, 0, None)]
    assert spelling_variants.document_spellings(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [*made_up_texts(), "a b c a b c a b", "a a a a", "a b a b", "x\ny\nx\n \n \nx z\r\nx", "#1 * $%&|<>", "1 2 3 1 2"])
def test_text_statistics(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = collections.Counter(runs)
    covered = {i + step for i, run in enumerate(runs) if seen[run] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    assert quality_rules.count_text(text)[:5] == (
        len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_repeated_words_with_many_distinct_ones(monkeypatch):
    words = [str(i).encode() for i in [*range(2_200_000), 5, 6, 7, 1, 2]]
    assert quality_rules.repeated_words(words) == 6


def prose(rng, junk):
    words = ["".join(rng.choice(["er", "th", "on", "ka", "lo"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(60, 200))]
    return " ".join(w + rng.choice(["|", "###", "$%"]) if junk and rng.random() < 0.6 else w for w in words) + "."


def test_quality_of_documents_that_were_never_labelled(spark):
    rng = random.Random(9)
    junk = [rng.random() < 0.2 for _ in range(600)]
    texts = [prose(rng, bad) for bad in junk]
    docs = spark.createDataFrame(rows([*texts, *ODD]), SCHEMA)
    labels = spark.createDataFrame([(i * 3, int(not bad), "x") for i, bad in enumerate(junk[:300])] + [(0, None, "x"), (0, int(not junk[0]), "x")],
                                   "doc_id long, quality int, text string")
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs, labels).collect()}
    assert len(found) == 608 and not any(found[i * 3].kept for i in range(600, 608))
    right = sum(found[i * 3].kept != junk[i] for i in range(300, 600))
    assert right >= 0.97 * 300
    plain = quality_rules.judge_documents(docs, labels.limit(0)).where("kept").count()
    assert plain == 600
    assert quality_rules.judge_documents(docs, labels.where("quality = 1")).where("kept").count() == 600
    assert quality_rules.judge_documents(docs.limit(0), labels).count() == 0
