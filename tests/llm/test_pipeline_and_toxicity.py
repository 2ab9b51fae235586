"""Toxicity against brute force, and the whole pipeline from raw documents to ids, on rows made up for the tests."""

import random

import numpy as np
import pytest

import corpus_pipeline
from lumenflow.llm import toxicity
from lumenflow.llm.pieces import default_model, load_model

PLAIN = ["tree", "house", "river", "sky", "stone", "cloud"]


def prose(rng, words=30):
    return " ".join(rng.choice(PLAIN) + str(rng.randrange(10)) + rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(words))


@pytest.mark.parametrize("block", [256, 4])
def test_neighbours_equal_comparing_all_examples(monkeypatch, block):
    monkeypatch.setattr(toxicity, "BLOCK", block)
    rng = random.Random(8)
    idf = {term: rng.uniform(1, 4) for term in "abcdef"} | {toxicity.OTHER: 1.0}
    bags = [{t: rng.randint(1, 3) for t in rng.sample(list(idf), rng.randint(1, 4))} for _ in range(90)]
    index = toxicity.ExampleIndex(idf, [(i, i % 3 == 0, bag) for i, bag in enumerate([*bags, *bags[:30]])])

    def vector(bag):
        out = np.array([(1 + np.log(bag[t])) * idf[t] if t in bag else 0.0 for t in idf])
        return out / np.linalg.norm(out)

    every = np.array([vector(bag) for bag in [*bags, *bags[:30]]])
    for _ in range(60):
        bag = {t: rng.randint(1, 3) for t in rng.sample(list(idf), rng.randint(1, 3))}
        cosines = every @ vector(bag)
        least = np.sort(cosines)[-toxicity.NEIGHBOURS]
        want = {i for i, c in enumerate(cosines) if c > 0 and c >= least - 1e-9}
        places, found = index.nearest(bag)
        assert set(index.ids[places].tolist()) == want
        assert np.allclose(found, cosines[index.ids[places]]) and (np.diff(found) <= 1e-9).all()


def test_a_sample_of_examples_stands_for_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_CLASS", 40)
    rng = random.Random(1)
    # Invented words stand for insults.
    rows = [(i, " ".join(rng.choices(PLAIN, k=20)) + (" grumf blarg" if i % 5 == 0 else ""), i % 5 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "clash", 0.1) for i, t, _ in [*rows, (-1, None, 0), (-2, "", 0), (-3, "...", 0)]],
                                 "doc_id long, text string, toxic string, score double")
    labels = spark.createDataFrame([(i, int(y), "clash") for i, _, y in rows], "doc_id long, toxic int, text string")
    scores = {r.doc_id: r for r in toxicity.score_documents(docs, toxicity.fit(docs, labels)).collect()}
    assert all(scores[i].predicted == y for i, _, y in rows)
    assert all(abs(scores[i].score - 0.2) < 1e-9 for i in (-1, -2, -3))


def test_from_raw_documents_to_ids(spark, tmp_path):
    rng = random.Random(2)
    good = [prose(rng) for _ in range(40)]
    item = prose(rng, 20)
    near = good[0].split()
    near = " ".join([*near, "end"])
    texts = {i: text for i, text in enumerate(good)}
    texts |= {100 + i: prose(rng) + " grumf blarg" for i in range(20)}  # invented insults
    texts |= {200: good[1], 201: good[1].replace(" ", "  "), 202: near, 203: prose(rng) + " " + item, 204: prose(rng) + " one"}
    texts |= {300: None, 301: "", 302: "short"}
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 100)) for i in [*range(30), *range(100, 115)]], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "one"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of the two texts equal but for white space the longer one stays, and so does one of the two empty texts.
    assert set(found) == {*range(40), 201, 204, 300, 302} - {1}
    model = load_model(default_model())
    for doc_id, row in found.items():
        assert row.ids == model.encode(texts[doc_id] or "") and row.decoded == model.decode(row.ids)


def test_pipeline_of_empty_tables(spark, tmp_path):
    schemas = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
               "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
