import random
from itertools import combinations

import numpy as np
import pytest

from stockflow.llm.near_duplicates import estimated_similarity, near_duplicates, registers
from stockflow.llm.tables import likely_among
from stockflow.llm.text import mix

from .brute import by_id, documents, lower_ascii, prose, reachable, words


def shingles(text):
    w = words(lower_ascii(text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(texts, threshold):
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    return sets, reachable(texts, links)


@pytest.mark.parametrize("threshold", [80, 85])
def test_groups_equal_comparing_all_pairs(spark, threshold):
    rng = random.Random(threshold)
    texts, next_id = {}, 10
    for group in range(12):
        base = prose(group, rng.choice([6, 7, 9, 60, 150, 400]))
        for _ in range(rng.choice([1, 2, 5, 30])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 50)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts[next_id] = " ".join(copy)
            next_id += rng.randrange(1, 4)
    texts |= {1: None, 2: "", 3: " \t\n", 4: "One two", 5: "one  TWO", 6: "ÀB c", 7: "àb c", 8: "one two three"}
    sets, group = expected(texts, threshold)
    got = by_id(near_duplicates(documents(spark, texts), threshold))
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_repeated_rows_missing_ids_extra_columns_and_no_rows(spark):
    from pyspark.sql import functions as F
    text = " ".join(prose(1, 40))
    df = documents(spark, {7: text, 9: text, 4: None}).union(documents(spark, {7: text, None: text}))
    df = df.withColumn("component_id", F.lit("other")).withColumn("band", F.lit(1))
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(df).collect())
    assert got == [(0, 7, False), (4, 4, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert near_duplicates(df.limit(0)).collect() == []


def test_estimate_is_close_to_the_true_similarity():
    values = mix(np.arange(3000, dtype=np.uint64))
    for shared in (200, 600, 900):
        a, b = values[:1000], values[1000 - shared:2000 - shared]
        sketch = registers(np.r_[a, b], np.repeat([0, 1], 1000), 2)
        found = estimated_similarity(sketch[:1], sketch[1:], np.array([1000.]), np.array([1000.]))[0]
        assert abs(found - shared / (2000 - shared)) < 0.12


def test_short_texts_with_a_word_added(spark):
    texts = {}
    for i in range(30):
        base = prose(i, 8 + i % 3)
        texts[2 * i], texts[2 * i + 1] = " ".join(base), " ".join([*base, "more"])
    _, group = expected(texts, 80)
    assert group[1] == 0
    assert {i: r.component_id for i, r in by_id(near_duplicates(documents(spark, texts), 80)).items()} == group


def test_rows_without_a_partner_stay_out_of_the_join(spark):
    rows = spark.range(-2000, 20000).selectExpr("cast(id as int) doc_id", "'text' text")
    wanted = [-1999, -1, 0, 5, 63, 64, 19999]
    found = likely_among(rows, "doc_id", spark.createDataFrame([(i,) for i in wanted * 2], "node long"))
    ids = [r.doc_id for r in found.collect()]
    assert found.columns == ["doc_id", "text"] and set(wanted) <= set(ids) and len(ids) == len(set(ids)) < 20
