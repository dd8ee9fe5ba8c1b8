import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stockflow.llm import ranked_search as r

from .brute import documents, lower_ascii, prose


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def expected(texts, items, best):
    """Scores of every document for every item, term by term."""
    counts = {i: Counter(terms(t)) for i, t in texts.items()}
    sizes = {i: sum(c.values()) for i, c in counts.items() if c}
    total, length = len(sizes), sum(sizes.values())
    having = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, n in sizes.items():
            m = 100 - 50 + 50 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * having[t] + 1)))
                        * (1_000_000_000 * counts[i][t] // (1000 * counts[i][t] + 20 * m))
                        for t in set(terms(text)) if counts[i][t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def search(docs, items, **more):
    return sorted(map(tuple, r.ranked_search(docs, items, **more).collect()))


def test_ranks_equal_scoring_every_document(spark, monkeypatch):
    rng = random.Random(8)
    texts = {1: None, 2: "", 3: "...", 4: "Été été-ÉTÉ w1!", 5: "w1 " * 3000, 6: "w2"}
    for i in range(7, 400):
        texts[i] = rng.choice([" ", ", ", "-"]).join(prose(i % 150, rng.choice([1, 5, 60, 400]), rng.choice([30, 900]))).title()
    items = {i: " ".join(prose(i + 7000, rng.choice([1, 3, 40]), 900)) for i in range(30)}
    items |= {50: "W1 w1 w2", 51: None, 52: "?", 53: "nowhere", 54: "été"}
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = expected(texts, items, 50)
    assert len({row[0] for row in want}) > 25
    docs = documents(spark, texts).repartition(3).cache()
    assert search(docs, queries) == want
    monkeypatch.setattr(r, "PLACES", 16)  # terms then share places, and bounds are loose
    monkeypatch.setattr(r, "STEP", 5)
    monkeypatch.setattr(r, "QUERY_BYTES", 2000)
    assert search(docs, queries, best=7) == expected(texts, items, 7)


def test_odd_rows(spark):
    df = documents(spark, {1: "a b", None: "a", 3: "c"})
    df = df.union(df).withColumn("score", F.lit("x"))
    items = spark.createDataFrame([("q", "A"), ("q", "A"), ("q", "zz b"), (None, "c")], "item_id string, text string")
    got = search(df, items.where("item_id = 'q'"))
    assert [row[:3] for row in got] == [("q", 1, 1), ("q", 2, 1)]
    assert [row[:3] for row in search(df, items.where("item_id is null").withColumn("doc_id", F.lit(1)))] == [(None, 1, 3), (None, 2, 3)]
    assert search(df.limit(0), items) == search(df, items.limit(0)) == []
