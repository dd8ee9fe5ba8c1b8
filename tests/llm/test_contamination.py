import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from stockflow.llm import contamination as c

from .brute import by_id, documents, lower_ascii, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def expected(texts, items):
    out = {}
    for i, text in texts.items():
        w, hit, found = words(text), set(), set()
        for item, phrase in items:
            p = words(phrase)
            for s in ([p[j:j + 13] for j in range(max(1, len(p) - 12))] if p else []):
                for at in range(len(w) - len(s) + 1):
                    if w[at:at + len(s)] == s:
                        hit.update(range(at, at + len(s)))
                        found.add(str(item))
        names = ",".join(sorted(found))
        out[i] = (len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(),
                  bool(hit) and 20 * len(hit) >= len(w))
    return out


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_hits_equal_plain_search(spark, monkeypatch):
    rng = random.Random(5)
    items = [(i, " ".join(prose(i, rng.choice([1, 3, 12, 13, 14, 40]), 12 if i % 2 else 500))) for i in range(30)]
    items += [(100, items[5][1]), (101, "É 2nd; part"), (102, None), (103, ""), (104, "...")]
    texts = {1: None, 2: "", 3: " . ", 4: "xé é 2ND  part!", 5: "2nd part"}
    for i in range(10, 90):
        w = prose(i + 1000, rng.randrange(1, 200), rng.choice([12, 500]))
        for _ in range(rng.randrange(0, 3)):
            phrase = words(rng.choice(items)[1])
            a = rng.randrange(0, 5)
            at = rng.randrange(len(w))
            w[at:at] = phrase[a:]
        texts[i] = rng.choice([" ", ", ", "-"]).join(w).title()
    want = expected(texts, items)
    for part_bytes in (1 << 24, 1500):
        monkeypatch.setattr(c, "PHRASE_BYTES", part_bytes)
        got = by_id(c.contamination(documents(spark, texts).repartition(3), benchmark(spark, items)))
        assert {i: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for i, r in got.items()} == want
    assert sum(w[4] for w in want.values()) > 5


def test_no_rows_repeated_rows_and_clashing_columns(spark):
    df = documents(spark, {1: "a b c", None: "b"}).union(documents(spark, {1: "a b c"})).withColumn("spans", F.lit(1))
    items = benchmark(spark, [(7, "B c"), (7, "B c")]).withColumn("doc_id", F.lit(1))
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in c.contamination(df, items).collect())
    assert got == [(0, 1, 0), (1, 3, 2), (1, 3, 2)]
    assert [r.n_hit for r in c.contamination(df, items.limit(0)).collect()] == [0, 0, 0]
    assert c.contamination(df.limit(0), items).collect() == []


def test_index_finds_and_locates_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.r_[rng.integers(1, 5, 3000), 0]
    phrases = np.array([[1, 2, 3], [4, 4, 0], [2, 0, 0], [9, 1, 0]])
    sizes = np.array([3, 2, 1, 2])
    index = c.FMIndex(text)
    for phrase, size, low, high in zip(phrases, sizes, *index.search(phrases, sizes)):
        want = [i for i in range(len(text) - size + 1) if (text[i:i + size] == phrase[:size]).all()]
        assert sorted(index.locate(np.arange(low, high))) == want
