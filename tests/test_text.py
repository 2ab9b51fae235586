"""Tokenizer and counts against Python's own whitespace split; approximate reports within bounds."""

from collections import Counter

from lumenflow.operators import text as txt
from lumenflow.sources.tables import read_table


def _python_tokens(line: str) -> list[str]:
    return line.removeprefix("﻿").split()


def test_word_count_equals_python_counter(spark, sf_small):
    lines = read_table(spark, sf_small, "corpus_lines")
    want = Counter(t for r in lines.select("line").collect() for t in _python_tokens(r.line))
    got = {r.word: r["count"] for r in txt.word_count(lines).collect()}
    assert got == dict(want)


def test_tokenize_positions_and_odd_separators(spark):
    # made-up lines with unusual separators: NBSP, ideographic space, tab, CR, unit separator, zero width space
    lines = [(1, "f", 1, "﻿Hello,  world again　end"), (2, "f", 2, "a\tb\rc\x1fd e​f"),
             (3, "f", 3, "   "), (4, "f", 4, "")]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    got = sorted((r.line_id, r.position, r.token) for r in txt.tokenize(df).collect())
    want = sorted((i, p + 1, t) for i, _, _, line in lines for p, t in enumerate(_python_tokens(line)))
    assert got == want
    assert {r.line for r in txt.repeated_lines(df.unionByName(df)).collect()} == {lines[0][3], lines[1][3]}


def test_bigrams_never_span_lines(spark, sf_tiny):
    lines = read_table(spark, sf_tiny, "corpus_lines")
    want = Counter()
    for r in lines.collect():
        toks = _python_tokens(r.line)
        want.update(zip(toks, toks[1:]))
    got = {(r.first, r.second): r["count"] for r in txt.bigram_count(lines).collect()}
    assert got == dict(want)


def test_frequent_words_and_vocabulary_within_bounds(spark, sf_small):
    lines = read_table(spark, sf_small, "corpus_lines")
    exact = Counter(t for r in lines.select("line").collect() for t in _python_tokens(r.line))
    n = sum(exact.values())
    top = txt.frequent_words(lines).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r.approx_count - exact[r.word]) <= 0.001 * n
    hundredth = sorted(exact.values(), reverse=True)[99]
    must = {w for w, c in exact.items() if c > hundredth + 0.002 * n}
    assert must <= {r.word for r in top}
    vocab = txt.vocabulary_size(lines).first()
    assert vocab.n_tokens == n and vocab.n_lines == lines.count()
    assert abs(vocab.approx_distinct - len(exact)) <= 0.03 * len(exact)


def test_file_stats_add_up(spark, sf_tiny):
    lines = read_table(spark, sf_tiny, "corpus_lines")
    stats = txt.text_file_stats(lines).collect()
    assert sum(r.n_lines for r in stats) == lines.count()
    assert sum(r.n_tokens for r in stats) == sum(len(_python_tokens(r.line)) for r in lines.collect())


def test_random_lines_tokenize_like_python(spark):
    import random

    rng = random.Random(17)
    whitespace = [chr(c) for c in (*range(0x9, 0xE), *range(0x1C, 0x20), 0x20, 0x85, 0xA0, 0x1680,
                                   *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
    # look-alikes that are not separators, plus ordinary characters of several scripts
    other = ["a", "Z", "9", ".", ",", "é", "中", "文", "​", "﻿", "᠎", "-", "'", "😀"]
    lines = []
    for i in range(3000):
        n = rng.randint(0, 30)
        text = "".join(rng.choice(whitespace if rng.random() < 0.35 else other) for _ in range(n))
        if rng.random() < 0.1:
            text = "﻿" + text
        lines.append((i, "f", i + 1, text))
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    got = {}
    for r in txt.tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.position, r.token))
    for i, _, _, text in lines:
        want = list(enumerate(_python_tokens(text), start=1))
        assert sorted(got.get(i, [])) == want, repr(text)


def test_frequent_word_summaries_merge_within_bounds(spark, sf_small):
    lines = read_table(spark, sf_small, "corpus_lines").repartition(16)
    exact = Counter(t for r in lines.select("line").collect() for t in _python_tokens(r.line))
    n = sum(exact.values())
    eps = 0.01  # sketches of 400 words, so every partition's is cut
    top = txt.frequent_words(lines, k=100, max_error=eps).collect()
    for r in top:
        assert abs(exact[r.word] - r.approx_count) <= eps * n
    hundredth = sorted(exact.values(), reverse=True)[99]
    assert {w for w, c in exact.items() if c > hundredth + 2 * eps * n} <= {r.word for r in top}
