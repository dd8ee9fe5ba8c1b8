import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import vector_duplicates as v

from .brute import by_id, reachable

SCHEMA = "vec_id long, embedding array<float>, label int"


def clusters(seed, groups, noise, dim=32):
    rng = np.random.default_rng(seed)
    rows = []
    for size in groups:
        centre = rng.normal(size=dim)
        for _ in range(size):
            x = (centre + rng.normal(size=dim) * noise).astype(np.float32)
            rows += [x] * (1 + (rng.random() < 0.1))
    return [(3 * i + 1, x.tolist(), int(rng.integers(0, 2)) if len(groups) > 5 else 1) for i, x in enumerate(rows)]


def expected(rows, threshold=0.93):
    x = np.array([e for _, e, _ in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids, label = np.array([i for i, *_ in rows]), np.array([r[2] for r in rows])
    linked = (x @ x.T >= threshold) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    pairs = {(int(ids[a]), int(ids[b])) for a, b in zip(*np.nonzero(linked)) if a < b}
    return {int(i): int(n) for i, n in zip(ids, linked.sum(axis=1))}, pairs


@pytest.mark.parametrize("block", [2000, 20])
def test_close_vectors_are_all_linked(spark, monkeypatch, block):
    monkeypatch.setattr(v, "BLOCK_VECTORS", block)
    rows = clusters(1, [1] * 100 + [3] * 10 + [70], 0.08)
    got = by_id(v.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)), "vec_id")
    counts, pairs = expected(rows)
    assert {i: r.n_links for i, r in got.items()} == counts
    group = reachable(list(counts), pairs)
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.kept == (i == group[i]) for i, r in got.items())


def test_recall_near_the_threshold(spark):
    rows = clusters(2, [2] * 300, 0.26)
    counts, pairs = expected(rows)
    got = by_id(v.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)), "vec_id")
    assert all(got[i].n_links <= n for i, n in counts.items())
    assert sum(r.n_links for r in got.values()) >= 0.95 * 2 * len(pairs) > 100


def test_odd_vectors_link_with_nothing(spark):
    one, nan, inf = [1.0, 2.0], float("nan"), float("inf")
    rows = [(1, one, 1), (2, one, 1), (3, [2.0, 4.0], 1), (4, one, None), (5, None, 1), (6, [], 1), (7, [0.0, 0.0], 1),
            (8, [1.0, nan], 1), (9, [1.0, inf], 1), (10, [1.0, None], 1), (11, one, 2), (None, one, 1), (12, [1e30, 2e30], 1),
            (13, [1.0], 1)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("doc_id", F.lit(1)).withColumn("keys", F.lit(1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in v.near_duplicate_vectors(df).collect()}
    linked = {1: (3, 1, True), 2: (3, 1, False), 3: (3, 1, False), 12: (3, 1, False)}
    assert got == {i: linked.get(i, (0, i, True)) for i, *_ in rows}
    assert v.near_duplicate_vectors(df.limit(0)).collect() == []


def test_recall_with_a_strong_common_direction(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        centre = 2 + rng.normal(size=32)
        rows += [(2 * i + j, (centre + rng.normal(size=32) * 0.5).astype(np.float32).tolist(), 1) for j in range(2)]
    counts, pairs = expected(rows)
    got = by_id(v.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)), "vec_id")
    assert sum(r.n_links for r in got.values()) >= 0.95 * 2 * len(pairs) > 100
