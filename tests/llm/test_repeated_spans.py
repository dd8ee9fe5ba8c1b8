import random

import pytest
from pyspark.sql import functions as F

from stockflow.llm import repeated_spans as r

from .brute import by_id, documents, prose, words


def expected(texts, window):
    first, out = {}, {}
    split = {i: words(t) for i, t in texts.items()}
    for i in sorted(texts):
        for a in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][a:a + window]), i)
    for i, w in split.items():
        gone = set()
        for a in range(len(w) - window + 1):
            if first[tuple(w[a:a + window])] < i:
                gone.update(range(a, a + window))
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


@pytest.mark.parametrize("stream_words", [1_000_000, 300])
def test_removes_what_an_earlier_document_has(spark, monkeypatch, stream_words):
    monkeypatch.setattr(r, "STREAM_WORDS", stream_words)
    rng = random.Random(4)
    passages = [prose(i, rng.choice([49, 50, 51, 60, 130])) for i in range(12)] + [["la"] * 80]
    texts = {1: None, 2: "", 3: "short text"}
    for i in range(10, 100):
        w = prose(i + 500, rng.randrange(0, 60))
        for _ in range(rng.randrange(0, 4)):
            p = rng.choice(passages)
            a = rng.choice([0, 0, 5])
            w += p[a:len(p) - rng.choice([0, 0, 3])] + prose(rng.randrange(10**6), rng.randrange(0, 9))
        texts[i * 2] = rng.choice([" ", "\n", " \t"]).join(w)
    texts[300], texts[301] = texts[20], texts[20].upper()
    got = by_id(r.without_repeated_spans(documents(spark, texts)))
    want = expected(texts, 50)
    assert {i: (x.n_words, x.n_removed, x.kept_text) for i, x in got.items()} == want
    assert sum(n > 0 for _, n, _ in want.values()) > 20


def test_odd_rows(spark):
    text = " ".join(prose(1, 70))
    df = documents(spark, {4: text, 6: text + " z", None: text}).union(documents(spark, {6: text + " z"}))
    df = df.withColumn("owner", F.lit(1)).withColumn("start", F.lit(1))
    got = sorted((x.doc_id or 0, x.n_removed, x.kept_text) for x in r.without_repeated_spans(df).collect())
    assert got == [(0, 0, text), (4, 0, text), (6, 70, "z"), (6, 70, "z")]
    assert r.without_repeated_spans(df.limit(0)).collect() == []


def test_matching_statistics():
    rng = random.Random(9)
    for _ in range(60):
        texts = [[rng.choice("abc") for _ in range(rng.randrange(0, 25))] for _ in range(3)]
        automaton = r.SuffixAutomaton()
        for t in texts:
            automaton.add(t)
        runs = {tuple(t[a:b]) for t in texts for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
        query = [rng.choice("abcd") for _ in range(40)]
        want = [max([e - a for a in range(e) if tuple(query[a:e]) in runs], default=0) for e in range(1, 41)]
        assert automaton.matches(query) == want
