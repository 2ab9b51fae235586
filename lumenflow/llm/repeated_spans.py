"""Passages that repeat within or across documents, found as runs of consecutive sentences.

A sentence ends at . , ; : ! ?, their like in other scripts or a line end, so a passage pasted into the middle of a
sentence still holds whole ones. A long sentence is cut further after words that their hashes choose, so equal passages are
cut alike wherever they stand. From every sentence starts one run: the shortest with at least MIN_SENTENCES sentences and MIN_WORDS
words. Runs are joined on their hashes over all documents. The first place of a repeated run, in the document with the smallest
id, keeps it; all later places that don't overlap it lose the sentences that it covers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm.words import mix, split_words
from lumenflow.session import materialize
from lumenflow.sources.tables import table_path

MIN_SENTENCES = 3
MIN_WORDS = 20
#: A run with more than one in so many of all rows is joined without a shuffle; there are fewer than so many of them.
HOT_RUNS = 1000
RUN_SCHEMA = "run long, doc_id long, first int, sentences int"
CLEANED_SCHEMA = "doc_id long, text string, removed_sentences int, removed_words int, kept_in array<long>"
#: A sentence of more words is cut after one in CUT_RATE of its words, and after so many words at the latest.
LONG_SENTENCE, CUT_RATE = 10, 6
_END = r".,;:!?\r\n\u3002\u3001\uff0c\uff0e\uff1b\uff1a\uff01\uff1f\uff61\uff64\u0964\u0965\u060c\u061b\u061f\u06d4\u1362\u104a\u104b\u17d4"
_SENTENCE = re.compile(rf"[^{_END}]*(?:[{_END}]\s*)+|[^{_END}]+$")
#: Thai to Burmese, Khmer, kana and Chinese characters: scripts without spaces between words.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"\s*(?:[{_UNSPACED}]|[^\s{_UNSPACED}]+)\s*")
_COUNTED = re.compile(rf"[{_UNSPACED}]{{1,2}}|[^\s{_UNSPACED}]+")


def count_words(sentence: str) -> int:
    """Number of words; in scripts without spaces, two characters count as one."""
    return len(sentence.split() if sentence.isascii() else _COUNTED.findall(sentence))


def sentences(text: str | None) -> list[str]:
    """The text cut into sentences and parts of long ones; joined, they are the text again."""
    parts = []
    for sentence in _SENTENCE.findall(text) if text else ():
        words = _WORD.findall(sentence) if len(sentence) > LONG_SENTENCE else ()
        if len(words) <= LONG_SENTENCE:
            parts.append(sentence)
            continue
        start = 0
        for at, word in enumerate(words, 1):
            if (at - start == LONG_SENTENCE or at == len(words)
                    or zlib.crc32(word.strip().lower().encode("utf-8", "replace")) % CUT_RATE == 0):
                parts.append("".join(words[start:at]))
                start = at
    return parts


def sentence_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(index of the text, first sentence, number of sentences, hash) of every run. Sentences without words
    belong to the run around them and don't count."""
    owner, place, hashes, words = [], [], [], []
    for i, text in enumerate(texts):
        for j, sentence in enumerate(sentences(text)):
            if found := split_words(sentence):
                owner.append(i)
                place.append(j)
                hashes.append(xxhash.xxh3_64_intdigest(b" ".join(found)))
                words.append(count_words(sentence))
    owner, place, words = (np.array(x, np.int64) for x in (owner, place, words))
    hashes = np.array(hashes, np.uint64)
    start = np.arange(len(owner))
    run, count, last = np.zeros(len(owner), np.uint64), np.zeros(len(owner), np.int64), start.copy()
    open_, step = start, 0
    while len(open_):
        # Runs that would leave their text end without a result.
        open_ = open_[open_ + step < len(owner)]
        open_ = open_[owner[np.minimum(open_ + step, len(owner) - 1)] == owner[open_]]
        run[open_] = mix(run[open_] + hashes[open_ + step])
        count[open_] += words[open_ + step]
        last[open_] = open_ + step
        step += 1
        if step >= MIN_SENTENCES:
            open_ = open_[count[open_] < MIN_WORDS]
    full = (count >= MIN_WORDS) & (last - start + 1 >= MIN_SENTENCES)
    return owner[full], place[full], (place[last] - place + 1)[full], run[full]


def _run_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for at in range(0, len(batch), 500):
            owner, first, count, run = sentence_runs(batch["text"].iloc[at:at + 500].tolist())
            yield pd.DataFrame({"run": run.view(np.int64), "doc_id": ids[at + owner], "first": first,
                                "sentences": count})


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, marks in batch[["doc_id", "text", "marks"]].itertuples(index=False):
            parts = sentences(text)
            covered = np.zeros(len(parts) + 1, np.int64)
            # Another row with the same id may hold a run at a place where this one doesn't.
            _, first, _, run = sentence_runs([text])
            own = set(zip(first.tolist(), run.view(np.int64).tolist(), strict=True))
            marks = [mark for mark in marks if (mark["first"], mark["run"]) in own]
            if not marks:
                continue
            for mark in marks:
                covered[mark["first"]] += 1
                covered[mark["first"] + mark["sentences"]] -= 1
            gone = np.cumsum(covered)[:-1] > 0
            rows.append((doc_id, "".join(p for p, g in zip(parts, gone, strict=True) if not g), int(gone.sum()),
                         sum(count_words(p) for p, g in zip(parts, gone, strict=True) if g),
                         sorted({mark["keeper"] for mark in marks})))
        yield pd.DataFrame(rows, columns=["doc_id", "text", "removed_sentences", "removed_words", "kept_in"])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """The documents that lose sentences: (doc_id, text, removed_sentences, removed_words, kept_in).

    ``text`` is what stays, possibly empty; ``kept_in`` lists the documents that keep the removed passages, which may
    be the document itself. Documents without an id or a text, and those whose
    text is too short for a run, are never changed; rows that share a doc_id count as one document.
    Further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    runs = materialize(docs.mapInPandas(_run_rows, RUN_SCHEMA), "sentence-runs")
    shared = materialize(runs.groupBy("run").agg(
        F.min(F.struct("doc_id", "first", "sentences")).alias("kept"), F.count("*").alias("copies")).where("copies > 1").select(
        "run", F.col("kept.doc_id").alias("keeper"), (F.col("kept.first") + F.col("kept.sentences")).alias("kept_end"), "copies"),
        "shared-runs")
    is_hot = F.col("copies") * HOT_RUNS > runs.count()
    hot = F.broadcast(shared.where(is_hot))
    repeats = runs.join(hot, "run").unionByName(
        runs.join(hot, "run", "left_anti").join(shared.where(~is_hot), "run"))
    marks = repeats.where("doc_id > keeper OR first >= kept_end").groupBy("doc_id").agg(
        F.collect_set(F.struct("run", "first", "sentences", "keeper")).alias("marks"))
    return docs.join(marks, "doc_id").mapInPandas(_remove, CLEANED_SCHEMA)


def documents_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the whole table that repeat passages of their own or of earlier documents, without these passages."""
    return remove_repeated_spans(spark.read.parquet(table_path(data_dir, "documents")))
