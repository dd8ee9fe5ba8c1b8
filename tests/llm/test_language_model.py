import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stockflow.llm.language_model import Spelling, score_texts, seat

from .brute import by_id, documents, lower_ascii, prose, words


def test_counts_and_base_score_equal_a_plain_count(spark):
    rng = random.Random(7)
    texts = {i: " ".join(w.upper() if rng.random() < .1 else w for w in prose(i, rng.randrange(0, 60), 90)) for i in range(60)}
    texts |= {100: None, 101: "", 102: "Éa éa \t e"}
    df = documents(spark, texts).union(documents(spark, {5: texts[5], None: "w1 new"})).withColumn("block", F.lit(1))
    tokens = [(i, words(lower_ascii(t or "")) + ["\n"]) for i, t in [*texts.items(), (5, texts[5]), (None, "w1 new")]]
    count = Counter(w for i, t in tokens if i is None or i % 3 for w in t)
    total = sum(count.values())
    want = sorted((-1 if i is None else i, len(t), sum(count[w] > 0 for w in t), total,
                   round(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t), 6)) for i, t in tokens)
    rows = score_texts(df, F.col("doc_id") % 3 == 0).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id,
                   r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    assert all(r.score < 0 for r in rows)


def test_predicts_held_out_texts_better_than_word_frequencies(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    total = score_texts(df, F.col("doc_id") % 7 == 2).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]


def test_nothing_to_learn_from(spark):
    df = documents(spark, {1: "a b a", 2: None})
    got = by_id(score_texts(df, F.lit(True)))
    assert (got[1].n_known, got[1].train_tokens, got[2].n_tokens) == (0, 0, 1) and got[1].score < got[2].score < 0
    assert score_texts(df.limit(0), F.lit(False)).collect() == []


def test_spelling_shares_one_unit_of_probability():
    codes = np.array([(32 << 16) | (32 << 8) | 97, (32 << 16) | (97 << 8) | 98, (97 << 16) | (98 << 8) | 32])
    model = Spelling(codes, np.array([10., 6., 6.]), 1)
    chances = np.exp(model.log.astype(float))
    assert (chances.sum(axis=-1) <= 1.0001).all() and chances.min() > 0
    known, strange, odd = model(pa.array(["ab", "ba", "é"]))
    assert known > strange > odd


def test_more_customers_open_more_tables():
    seeds = np.arange(4000, dtype=np.uint64)
    few, many, none = (seat(np.full(4000, n), np.full(4000, 2.0), 0.5, seeds).mean() for n in (5., 500., 0.))
    assert none == 0 and 1 < few < many < 500
    # Two customers: the second opens a table with chance 2 / (2 + 1 - 0.5).
    assert abs(seat(np.full(4000, 2.), np.full(4000, 2.0), 0.5, seeds).mean() - 1.8) < 0.03


def test_scrambled_texts_score_lower(spark):
    # Made-up sentences in which each word is followed by one of two others.
    rng = random.Random(11)
    follow = {w: rng.sample(range(60), 2) for w in range(60)}
    texts = {}
    for i in range(300):
        walk = [rng.randrange(60)]
        while len(walk) < 40:
            walk.append(rng.choice(follow[walk[-1]]))
        texts[i] = " ".join(f"w{w}" for w in walk)
    for i in range(20):
        mixed = texts[i].split()
        rng.shuffle(mixed)
        texts[1000 + i] = " ".join(mixed)
    got = by_id(score_texts(documents(spark, texts), (F.col("doc_id") < 20) | (F.col("doc_id") >= 1000)))
    assert all(got[i].score > got[1000 + i].score + 10 for i in range(20))


def test_every_letter_has_a_positive_chance_in_every_context():
    rng = np.random.default_rng(0)
    for seed in range(12):
        codes = np.unique(rng.integers(97, 123, (400, 3)) @ np.array([1 << 16, 1 << 8, 1]))
        spelling = Spelling(codes, rng.integers(1, 2000, len(codes)).astype(float), seed)
        chances = np.exp(spelling.log.astype(float))
        assert np.isfinite(spelling.log).all() and (chances > 0).all()
        # The first place stands for all letters that no word has, so the others leave it a share.
        assert (chances[..., 1:].sum(axis=-1) < 1).all()
        assert np.isfinite(spelling(pa.array(["琪q", "abc", "é", ""]))).all()
