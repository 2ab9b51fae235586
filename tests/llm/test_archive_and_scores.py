"""Large ids in archives and lattice scores that don't depend on table sizes, on rows made up for the tests."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from lumenflow.llm import lattice_scores, pieces, web_archive


def test_archives_keep_large_ids_and_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "LEAST_READ_BYTES", 1000)
    first = 2 ** 53 + 1
    rows = [(first + i, f"http://h{i}.example.com/", "same" * 400 if i % 3 else f"{i}" * 900, "clash") for i in range(0, 200, 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, key string")
    folder = f"file://{tmp_path}/archive"
    found = web_archive.read_archive(pages, folder, web_archive.write_archive(pages, folder))
    last = max(i for i, _, html, _ in rows if html.startswith("same"))
    assert {r.page_id: r.refers_to for r in found.collect()} == {
        i: last if html.startswith("same") and i != last else None for i, _, html, _ in rows}
    assert found.rdd.getNumPartitions() > 1


def test_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    assert web_archive.read_archive(pages, folder, web_archive.write_archive(pages, folder)).count() == 0


def test_scores_do_not_depend_on_the_table_of_common_words(spark, monkeypatch):
    rng = random.Random(6)
    word = lambda: "w" + str(int(rng.paretovariate(0.7)) % 500)
    texts = {i: " ".join(word() for _ in range(rng.randint(0, 200))) + " tail tail" * (i % 3) for i in range(80)} | {80: None, 81: "z" * 3000}
    docs = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in texts.items()], "doc_id long, text string, lang string")
    learn = F.col("doc_id") % 4 != 0

    def scores(common):
        monkeypatch.setattr(lattice_scores, "COMMON_WORDS", common)
        return {r.doc_id: r for r in lattice_scores.score_documents(docs, learn, pieces.default_model(), F.col("lang")).collect()}

    large, small, none = scores(200_000), scores(20), scores(0)
    counts = collections.Counter(w for i, t in texts.items() if i % 4 for w in [*(t or "").split(), None])
    total = sum(counts.values())
    for i, text in texts.items():
        tokens = [*(text or "").split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        for found in (large[i], small[i], none[i]):
            assert (found.n_tokens, found.n_known, found.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
            assert found.base_score == pytest.approx(base) and found.score == pytest.approx(large[i].score)
